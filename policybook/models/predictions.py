"""Predictive models for claim frequency, payouts, settlement time and lapses.

Each model is fitted on the ``train`` split only, evaluated on the ``test`` split and applied to all
rows, including the ``score`` split, whose outcome is not yet known. Records with a duplicate id are
excluded because the correct version cannot be determined.
"""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_if,
    datediff,
    day,
    lit,
    ln,
    percentile_approx,
    to_date,
    when,
)

from policybook.functions import labels
from policybook.functions.logic import all_not_null
from policybook.functions.money import MONEY_TYPE, safe_divide
from policybook.models.evaluation import (
    FitResult,
    constant_baseline_evaluator,
    ranking_quality,
)
from policybook.models.glm import Formula, NumericFeature
from policybook.operators.frames import first_per_key
from policybook.operators.joins import skew_safe_join
from policybook.operators.skew import materialize_unless_small
from policybook.plans.staging import Book
from policybook.quality.checks import Unique
from policybook.sources.schemas import CLAIMS, CUSTOMERS, POLICIES, Feed
from policybook.sources.scratch import materialize

# Time-based test splits: policies use start years with a fully observed first year, and claims
# use filing dates from CLAIM_TEST_FROM onwards.
FREQUENCY_TEST_FROM = date(2023, 1, 1)
FREQUENCY_TEST_UNTIL = date(2025, 1, 1)
CLAIM_TEST_FROM = date(2024, 1, 1)
# All lapses fall in one period, so the test split holds policies that started early in a month.
LAPSE_TEST_START_DAYS = 9

_LOG_AMOUNT = NumericFeature("ln(claim_amount)", typical=7, spread=6, step=0.25)
_LOG_PREMIUM = NumericFeature(
    "ln(annual_premium_amount)", typical=7.5, spread=4, step=0.5
)

FREQUENCY_FORMULA = Formula(
    family="poisson",
    label="first_year_claims",
    prior=0.5,
    categories={
        "type": "policy_type",
        "type_and_age": "policy_type, string(age div 10)",
        "state": "state_code",
        "segment": "customer_segment",
    },
    numbers={
        "log_premium": _LOG_PREMIUM,
        "log_coverage": NumericFeature(
            "ln(coverage_amount)", typical=12, spread=4, step=1
        ),
        # 0 for a personal policy. Attributes a group plan's high claim count to its size rather
        # than to the policyholder's age or state.
        "group_size": NumericFeature(
            "log1p(abs(annual_premium_amount) / 1e5)", 0, spread=2, step=0.5
        ),
    },
    shrinkage=12,
)

# A log link keeps the payout share positive and lets it exceed 1 for overpaid claims.
PAYOUT_SHARE_FORMULA = Formula(
    family="poisson",
    label="double(actual_payout) / claim_amount",
    prior=0.7,
    categories={
        "category": "claim_category",
        "type": "policy_type",
        "soon_after_start": "string(datediff(claim_date, policy_start_date) BETWEEN 0 AND 59)",
    },
    numbers={
        "log_amount": _LOG_AMOUNT,
        "coverage_used": NumericFeature(
            "try_divide(claim_amount, coverage_amount)", 0, 1, step=0.25
        ),
    },
    shrinkage=10,
)

# Fitted on a log scale, where the mean approximates the median, which minimises absolute error.
SETTLEMENT_DAYS_FORMULA = Formula(
    family="gaussian",
    label="log1p(actual_days)",
    prior=3.0,
    categories={
        "category": "claim_category",
        "type": "policy_type",
        "state": "state_code",
    },
    numbers={"log_amount": _LOG_AMOUNT},
    shrinkage=5,
)

LAPSE_FORMULA = Formula(
    family="binomial",
    label="int(lapsed)",
    prior=0.05,
    categories={"type": "policy_type", "segment": "customer_segment"},
    numbers={
        "failure_rate": NumericFeature(
            "sqrt(failures / (payments + 2)) * 4", 0, spread=4, step=0.25
        ),
        "recent_trouble": NumericFeature(
            "log1p(recent_failures)", typical=0, spread=2, step=0.5
        ),
        "log_years_held": NumericFeature(
            "log1p(days_held / 365)", typical=1, spread=2, step=0.5
        ),
        "age_in_decades": NumericFeature("age / 10", typical=5, spread=2, step=1),
        "log_premium": _LOG_PREMIUM,
    },
    shrinkage=100,
)


def claim_frequency(book: Book) -> FitResult:
    """Fit a model of the expected claim count in a policy's first year."""
    start_date = col("policy_start_date")
    policies = _records_with_unique_id(book, POLICIES).filter(start_date.isNotNull())
    first_year_counts = (
        skew_safe_join(
            book.claims, policies.select("policy_id", start_date), "policy_id", "inner"
        )
        .filter(datediff("claim_date", start_date).between(0, 364))
        .groupBy("policy_id")
        .agg(count("*").alias("first_year_claims"))
    )
    split = when(start_date < FREQUENCY_TEST_FROM, "train").when(
        start_date < FREQUENCY_TEST_UNTIL, "test"
    )
    policies_with_counts = policies.join(first_year_counts, "policy_id", "left").fillna(
        {"first_year_claims": 0}
    )
    policyholders = _deduplicated_attributes(
        book, CUSTOMERS, "age", "state_code", "customer_segment"
    )
    dataset = (
        skew_safe_join(
            policies_with_counts, policyholders, "customer_id", like=book.policies
        )
        .drop("customer_id", "policy_number", "policy_status")
        .withColumn("split", split.otherwise("score"))
    )

    def poisson_deviance(expected: Column) -> Column:
        observed = col("first_year_claims")
        log_term = when(
            observed > 0, observed * ln(safe_divide(observed, expected))
        ).otherwise(0)
        return 2 * (log_term - observed + expected)

    evaluator = constant_baseline_evaluator(
        "mean Poisson deviance",
        col("expected_claims"),
        avg("first_year_claims"),
        poisson_deviance,
    )
    columns = [
        "policy_id",
        "split",
        "first_year_claims",
        "prediction AS expected_claims",
    ]
    return _fit(FREQUENCY_FORMULA, dataset, columns, evaluator)


def claim_payout(book: Book) -> FitResult:
    """Fit a model of a claim's final payout, accounting for the probability of denial."""
    paid = col("settlement_amount")
    actual_payout = when(col("claim_status") == labels.DENIED, 0)
    actual_payout = actual_payout.when(labels.is_settled() & (paid >= 0), paid).cast(
        MONEY_TYPE
    )
    claims = _claims_as_filed(book, actual_payout, "actual_payout").filter(
        col("claim_amount") > 0
    )
    policy_attributes = _deduplicated_attributes(
        book, POLICIES, "policy_type", "coverage_amount", "policy_start_date"
    )
    dataset = skew_safe_join(claims, policy_attributes, "policy_id", like=book.claims)

    payout_share = safe_divide("actual_payout", "claim_amount")
    evaluator = constant_baseline_evaluator(
        "mean squared error of the share paid",
        safe_divide("expected_payout", "claim_amount"),
        avg(payout_share),
        lambda prediction: (prediction - payout_share) ** 2,
    )
    prediction_sql = "prediction * claim_amount AS expected_payout"
    columns = ["claim_id", "split", "claim_amount", "actual_payout", prediction_sql]
    return _fit(PAYOUT_SHARE_FORMULA, dataset, columns, evaluator)


def settlement_time(book: Book) -> FitResult:
    """Fit a model of days to settlement, using only features available at filing time."""
    days = col("days_to_settlement")
    claims = _claims_as_filed(
        book, when(labels.is_settled() & (days >= 0), days), "actual_days"
    )
    policy_attributes = skew_safe_join(
        _deduplicated_attributes(book, POLICIES, "policy_type", "customer_id"),
        _deduplicated_attributes(book, CUSTOMERS, "state_code"),
        "customer_id",
        like=book.policies,
    ).drop("customer_id")
    dataset = skew_safe_join(claims, policy_attributes, "policy_id", like=book.claims)

    evaluator = constant_baseline_evaluator(
        "mean absolute error in days",
        col("predicted_days"),
        percentile_approx("actual_days", 0.5),
        lambda prediction: F.abs(prediction - col("actual_days")),
    )
    prediction_sql = "greatest(expm1(prediction), 0D) AS predicted_days"
    columns = ["claim_id", "split", "actual_days", prediction_sql]
    return _fit(SETTLEMENT_DAYS_FORMULA, dataset, columns, evaluator)


def policy_lapse(book: Book, policy_updates: DataFrame, as_of: date) -> FitResult:
    """Fit a model of whether an active policy lapses after ``as_of``, using payments up to then."""
    start_date = col("policy_start_date")
    transaction_date = col("transaction_date")
    payment_stats = (
        book.transactions.filter(
            labels.is_premium_payment() & (transaction_date <= as_of)
        )
        .groupBy("policy_id")
        .agg(
            count("*").alias("payments"),
            count_if(labels.is_failed()).alias("failures"),
            count_if(labels.is_failed() & (transaction_date > lit(as_of) - 365)).alias(
                "recent_failures"
            ),
        )
    )
    lapses = (
        policy_updates.filter(col("policy_status") == labels.LAPSED)
        .filter(to_date("changed_at") > as_of)
        .groupBy("policy_id")
        .agg(lit(True).alias("lapsed"))
    )
    policies = (
        _records_with_unique_id(book, POLICIES)
        .filter(labels.is_active())
        .select(
            "policy_id",
            "customer_id",
            "policy_type",
            "annual_premium_amount",
            datediff(lit(as_of), start_date).alias("days_held"),
            when(day(start_date) <= LAPSE_TEST_START_DAYS, "test")
            .otherwise("train")
            .alias("split"),
        )
        .join(payment_stats, "policy_id", "left")
        .join(lapses, "policy_id", "left")
        .fillna({"lapsed": False})
    )
    policyholders = _deduplicated_attributes(book, CUSTOMERS, "age", "customer_segment")
    dataset = skew_safe_join(policies, policyholders, "customer_id", like=book.policies)

    evaluator = partial(
        ranking_quality, outcome="lapsed", probability="lapse_probability"
    )
    columns = ["policy_id", "split", "lapsed", "prediction AS lapse_probability"]
    return _fit(LAPSE_FORMULA, dataset, columns, evaluator)


def _fit(
    formula: Formula,
    dataset: DataFrame,
    columns: Sequence[str],
    evaluator: Callable[[DataFrame], DataFrame],
) -> FitResult:
    """Fit on the train split, score all rows and select ``columns`` from the result."""
    dataset = materialize(dataset)
    train_df = dataset.filter(col("split") == "train")
    pipeline = formula.fit(train_df)
    results = pipeline.transform(dataset).selectExpr(*columns)
    return FitResult(
        results, evaluator, pipeline, formula.coefficients(train_df, pipeline)
    )


def _claims_as_filed(book: Book, outcome: Column, outcome_name: str) -> DataFrame:
    """Return claims with their outcome and split, excluding other columns set after filing."""
    claim_date = col("claim_date")
    split = when(outcome.isNull(), "score").when(claim_date < CLAIM_TEST_FROM, "train")
    return (
        _records_with_unique_id(book, CLAIMS)
        .filter(claim_date.isNotNull())
        .select(
            "claim_id",
            "policy_id",
            "claim_date",
            "claim_category",
            "claim_amount",
            outcome.alias(outcome_name),
            split.otherwise("test").alias("split"),
        )
    )


def _records_with_unique_id(book: Book, feed: Feed) -> DataFrame:
    """Return the records whose id is non-null and occurs exactly once."""
    records = book[feed].filter(all_not_null(feed.id))
    duplicate_ids = Unique(feed.staging_view, feed.id).repeated_values(records)
    return skew_safe_join(
        records, materialize_unless_small(duplicate_ids), feed.id, "left_anti"
    )


def _deduplicated_attributes(book: Book, feed: Feed, *columns: str) -> DataFrame:
    """Return one row of attributes per id, resolving duplicates deterministically."""
    order_by = [asc_nulls_last(column) for column in columns]
    return first_per_key(book[feed].select(feed.id, *columns), [feed.id], order_by)
