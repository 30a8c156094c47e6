"""Rating factors fitted by the balance principle (Bailey's minimum bias method).

Each cell's payouts are modelled as its premium times one factor each for line of business, age band
and state. The factors are rescaled one dimension at a time until fitted and actual payouts agree
for every level of every dimension.

With sparse cells, the basic method can take hundreds of iterations to converge. To accelerate it,
each iteration is followed by a line search along the update direction that minimises the Poisson
deviance, whose minimum is exactly the balanced solution.
"""

import math
from itertools import product

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, lit, ln, when

from policybook.functions.money import MONEY_TOTAL_TYPE, safe_divide, total
from policybook.operators.joins import skew_safe_join
from policybook.plans.marts import Marts
from policybook.sources.scratch import materialize

FACTORS = {
    "policy_type": "type_factor",
    "age_band": "age_factor",
    "state_code": "state_factor",
}

# A fitted total is balanced when it is within either tolerance of the actual total.
RELATIVE_TOLERANCE = 0.004
DOLLAR_TOLERANCE = 0.8
MAX_ITERATIONS = 2_000

# Candidate step sizes along the last update (near) and the last two updates combined (far).
_EXTRAPOLATION_STEPS = list(product((0, 0.5, 1, 3, 16), (0, 0.25, 0.5, 1, 2, 4, 16)))
_FITTED = " * ".join(["double(premium)", *FACTORS.values()])


def rating_relativities(marts: Marts) -> DataFrame:
    """Return each rating cell with its premium, payouts, three factors and fitted payouts."""
    amount_columns = ("annual_premium_amount", "total_settlement_paid")
    cells = materialize(
        marts.policy_summary(
            *FACTORS, *amount_columns, where=col("annual_premium_amount") > 0
        )
        .groupBy(*FACTORS)
        .agg(
            total("annual_premium_amount").alias("premium"),
            greatest(F.sum("total_settlement_paid"), lit(0))
            .cast(MONEY_TOTAL_TYPE)
            .alias("paid"),
        )
    )
    rated_cells = cells.withColumns(
        {n: lit(1.0) for f in FACTORS.values() for n in (f, f"last_{f}")}
    )
    for _ in range(MAX_ITERATIONS):
        rebalanced = materialize(_rebalance_factors(rated_cells, cells))
        near_step, far_step, is_unbalanced = _find_best_extrapolation(rebalanced) or (
            0.0,
            0.0,
            False,
        )
        rated_cells = _extrapolate_factors(
            rebalanced.withColumns({"near": lit(near_step), "far": lit(far_step)})
        )
        if not is_unbalanced:
            return rated_cells.selectExpr(
                *cells.columns, *FACTORS.values(), f"{_FITTED} AS fitted_paid"
            )
    raise ArithmeticError(
        f"the rating factors did not balance in {MAX_ITERATIONS} sweeps"
    )


def _rebalance_factors(rated_cells: DataFrame, cells: DataFrame) -> DataFrame:
    """Balance each dimension in turn, retaining the factors from the previous two iterations."""
    history_exprs = [f"{f} AS last_{f}" for f in FACTORS.values()]
    history_exprs += [f"last_{f} AS earlier_{f}" for f in FACTORS.values()]
    rated_cells = rated_cells.selectExpr(
        *cells.columns, *FACTORS.values(), *history_exprs
    )
    scale = coalesce(safe_divide(F.sum("paid"), F.sum(expr(_FITTED))), lit(1.0))
    for dimension, factor in FACTORS.items():
        level_scales = rated_cells.groupBy(dimension).agg(scale.alias("scale"))
        rated_cells = skew_safe_join(
            rated_cells, level_scales, dimension, null_safe=True, like=cells
        )
        rated_cells = rated_cells.withColumn(factor, col(factor) * col("scale")).drop(
            "scale"
        )
    return rated_cells


def _find_best_extrapolation(rebalanced: DataFrame) -> Row | None:
    """Select the best step sizes in one aggregation: balanced first, then lowest deviance."""
    steps_sql = ", ".join(
        f"({near}D AS near, {far}D AS far)" for near, far in _EXTRAPOLATION_STEPS
    )
    candidates = _extrapolate_factors(
        rebalanced.selectExpr("*", f"inline(array({steps_sql}))")
    )
    fitted = expr(_FITTED)
    paid = col("paid").cast("double")
    log_term = coalesce(-paid * ln(fitted / paid), lit(math.inf))
    deviance = fitted - paid + when(paid > 0, log_term).otherwise(0)
    tolerance = greatest(RELATIVE_TOLERANCE * F.sum(paid), lit(DOLLAR_TOLERANCE))
    return (
        candidates.groupingSets(
            [["near", "far", name] for name in FACTORS], "near", "far", *FACTORS
        )
        .agg(
            (F.abs(F.sum(fitted - paid)) > tolerance).alias("is_off"),
            F.sum(deviance).alias("loss"),
        )
        .groupBy("near", "far")
        .agg(F.max("is_off").alias("is_off"), F.sum("loss").alias("loss"))
        .orderBy("is_off", "loss", "near", "far")
        .drop("loss")
        .first()
    )


def _extrapolate_factors(rebalanced: DataFrame) -> DataFrame:
    def extrapolate(name: str) -> Column:
        multiplier_sql = (
            f"power({name} / last_{name}, near) * power({name} / earlier_{name}, far)"
        )
        return expr(f"if({name} > 0, {name} * {multiplier_sql}, 0D)")

    return rebalanced.withColumns(
        {factor: extrapolate(factor) for factor in FACTORS.values()}
    )
