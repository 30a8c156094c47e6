"""Customer segmentation by k-means on policy and claim totals.

A single k-means run can converge to a poor local optimum, especially when many customers share one
point, as all those without a policy do. Several runs are therefore fitted together: each iteration
updates all of them in one aggregation over the distinct points, weighted by customer count.
"""

import json
import logging
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    explode,
    expr,
    from_json,
    inline,
    lit,
    ln,
    min_by,
    pmod,
    try_divide,
    when,
    xxhash64,
)

from policybook.functions.money import MONEY_TOTAL_TYPE, or_zero
from policybook.models.evaluation import FitResult
from policybook.operators.frames import with_pushdown_barrier, constant_table, sum_by
from policybook.plans.marts import Marts
from policybook.sources.scratch import materialize

logger = logging.getLogger(__name__)

PROFILE_COLUMNS = {
    "policy_count": "bigint",
    "total_annual_premium": MONEY_TOTAL_TYPE,
    "claim_count": "bigint",
    "total_settlement_paid": MONEY_TOTAL_TYPE,
}
NUM_INITIALIZATIONS = 10
MAX_PASSES = 300
# A run has converged when no centre moves by more than this many standard deviations.
TOLERANCE = 0.01

_SCALED_COLUMNS = [f"scaled_{name}" for name in PROFILE_COLUMNS]


def cluster_customers(marts: Marts, num_clusters: int = 6) -> FitResult:
    """Cluster customers by k-means on the standardised logarithms of their four totals.

    The fitted pipeline stores the scaling and the centres, so it can also assign new customers.
    """
    profiles = materialize(_customer_profiles(marts))
    feature_stats = profiles.selectExpr(
        *[
            f"(avg({_log1p_sql(name)}) AS mean, stddev_pop({_log1p_sql(name)}) AS spread)"
            for name in PROFILE_COLUMNS
        ]
    ).first()
    if feature_stats[0].mean is None:
        return FitResult(
            profiles.withColumn("cluster", lit(0)), _unexplained_variance_ratio
        )
    scaler = _build_scaler(feature_stats)
    points = materialize(
        sum_by(scaler.transform(profiles), _SCALED_COLUMNS, {"customers": lit(1)})
    )
    centres = _fit_best_centres(points, _initialize_centres(points, num_clusters))
    pipeline = PipelineModel([scaler, _build_cluster_assigner(centres)])
    results = pipeline.transform(profiles).select(*profiles.columns, "cluster")
    parameters = constant_table(
        profiles.sparkSession,
        [
            (cluster, name, *stats, coordinate)
            for cluster, centre in enumerate(centres)
            for name, stats, coordinate in zip(
                PROFILE_COLUMNS, feature_stats, centre, strict=True
            )
        ],
        ["cluster", "total", "log_mean", "log_spread", "scaled_centre"],
    )
    return FitResult(results, _unexplained_variance_ratio, pipeline, parameters)


def _initialize_centres(points: DataFrame, num_clusters: int) -> dict[int, list]:
    """Choose each run's initial centres by k-means++, capped at the number of distinct points.

    Each point derives an exponential variate from its hash, with its weight as the rate. Taking the
    minimum gives a weighted random sample that does not depend on the partitioning.
    """
    centres_by_run: dict[int, list] = {
        run_id: [] for run_id in range(NUM_INITIALIZATIONS)
    }
    weight = col("customers") * coalesce("distance", lit(1.0))
    for seed in range(num_clusters):
        rounded = [F.round(feature, 6) for feature in _SCALED_COLUMNS]
        uniform = (
            pmod(xxhash64(lit(seed), "start", *rounded), lit(2**40)) + 0.5
        ) / 2**40
        sampled_point = min_by(array(*_SCALED_COLUMNS), -ln(uniform) / weight)
        samples = (
            _nearest_centres(points, centres_by_run)
            .filter(weight > 0)
            .groupBy("start")
            .agg(sampled_point)
        )
        for run_id, point in samples.collect():
            centres_by_run[run_id].append(point)
    return centres_by_run


def _fit_best_centres(
    points: DataFrame, centres_by_run: Mapping[int, list]
) -> np.ndarray:
    """Run Lloyd's algorithm from each initialisation and return the lowest-inertia centres.

    A run that would produce an empty cluster stops and keeps its previous centres.
    """
    weight = col("customers")
    means = array(
        *[F.sum(weight * col(feature)) / F.sum(weight) for feature in _SCALED_COLUMNS]
    )
    aggregates = [means.alias("mean"), F.sum(weight * col("distance")).alias("scatter")]
    active_runs = dict(centres_by_run)
    run_results = {}
    for _ in range(MAX_PASSES):
        cluster_stats = (
            _nearest_centres(points, active_runs)
            .groupBy("start", "cluster")
            .agg(*aggregates)
            .collect()
        )
        for run_id in list(active_runs):
            centres, run_stats = active_runs.pop(run_id), sorted(
                row for row in cluster_stats if row.start == run_id
            )
            if len(run_stats) == len(centres):
                run_results[run_id] = (sum(row.scatter for row in run_stats), centres)
                if (
                    np.abs(np.subtract([row.mean for row in run_stats], centres)).max()
                    > TOLERANCE
                ):
                    active_runs[run_id] = [row.mean for row in run_stats]
        if not active_runs:
            break
    else:
        logger.warning(
            "%d k-means runs were still moving after %d passes",
            len(active_runs),
            MAX_PASSES,
        )
    return np.array(sorted(min(run_results.values())[1]))


def _nearest_centres(
    points: DataFrame, centres_by_run: Mapping[int, list]
) -> DataFrame:
    """Return one row per point and run, with the nearest ``cluster`` and squared ``distance``."""
    # Pass the centres as data rather than code, so every iteration reuses the same compiled plan.
    centres_json = json.dumps(
        [
            {"start": run_id, "centres": centres}
            for run_id, centres in centres_by_run.items()
        ]
    )
    schema = "array<struct<start: int, centres: array<array<double>>>>"
    distances = [
        " + ".join(
            f"power({feature} - centres[{cluster}][{i}], 2)"
            for i, feature in enumerate(_SCALED_COLUMNS)
        )
        for cluster in range(max(map(len, centres_by_run.values())))
    ]
    points_with_centres = points.select(
        "*", inline(from_json(lit(centres_json), schema))
    )
    distances = expr(f"CAST(array({', '.join(distances)}) AS array<double>)")
    return with_pushdown_barrier(
        points_with_centres, {"distances": distances}
    ).selectExpr(
        "*",
        "array_min(distances) AS distance",
        "array_position(distances, array_min(distances)) AS cluster",
    )


def _build_cluster_assigner(centres: np.ndarray) -> SQLTransformer:
    """Build a transformer that adds the index of the nearest centre as ``cluster``."""
    candidates = []
    for cluster, centre in enumerate(centres.tolist()):
        distance = " + ".join(
            f"power({feature} - ({coordinate!r}D), 2)"
            for feature, coordinate in zip(_SCALED_COLUMNS, centre)
        )
        candidates.append(f"struct({distance} AS distance, {cluster} AS cluster)")
    nearest = f"array_min(array({', '.join(candidates)})).cluster"
    return SQLTransformer(statement=f"SELECT *, {nearest} AS cluster FROM __THIS__")


def _customer_profiles(marts: Marts) -> DataFrame:
    policy_measures = {
        "policy_count": lit(1),
        "total_annual_premium": col("annual_premium_amount"),
    }
    claim_measures = {
        "claim_count": lit(1),
        "total_settlement_paid": col("settlement_amount"),
    }
    return (
        marts.table("dim_customers")
        .select("customer_id")
        .dropna()
        .distinct()
        .join(
            sum_by(marts.table("fct_policies"), ["customer_id"], policy_measures),
            "customer_id",
            "left",
        )
        .join(marts.per_customer("fct_claims", claim_measures), "customer_id", "left")
        .withColumns(
            {name: or_zero(name).cast(dtype) for name, dtype in PROFILE_COLUMNS.items()}
        )
    )


def _build_scaler(feature_stats: Sequence[tuple[float, float]]) -> SQLTransformer:
    """Build a transformer that standardises each log feature by its mean and standard deviation."""
    select_exprs = []
    for name, scaled_name, (mean, stddev) in zip(
        PROFILE_COLUMNS, _SCALED_COLUMNS, feature_stats, strict=True
    ):
        scaled_sql = (
            f"({_log1p_sql(name)} - {mean!r}D) / {stddev!r}D" if stddev else "0D"
        )
        select_exprs.append(f"{scaled_sql} AS {scaled_name}")
    return SQLTransformer(
        statement=f"SELECT *, {', '.join(select_exprs)} FROM __THIS__"
    )


def _unexplained_variance_ratio(results: DataFrame) -> DataFrame:
    """Return the ratio of within-cluster to total sum of squares, averaged over the features."""
    sums_of_squares = [
        expr(f"count(*) * var_pop({_log1p_sql(name)})").alias(name)
        for name in PROFILE_COLUMNS
    ]
    cluster_rollup = results.rollup("cluster").agg(*sums_of_squares)
    is_overall = col("cluster").isNull()
    ratios = [
        try_divide(F.sum(when(~is_overall, col(n))), F.sum(when(is_overall, col(n))))
        for n in PROFILE_COLUMNS
    ]
    return cluster_rollup.select(explode(array(*ratios)).alias("share")).agg(
        lit("share of variance unexplained").alias("measure"),
        avg("share").alias("model"),
        lit(1.0).alias("baseline"),
    )


def _log1p_sql(column: str) -> str:
    return f"log1p(greatest({column}, 0))"
