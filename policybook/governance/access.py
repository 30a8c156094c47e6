"""Row-level security views that restrict each role to customers in its granted states.

The views only filter rows; access to the underlying mart files must be enforced by storage.
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from policybook.functions.money import MONEY_TYPE, or_zero, total
from policybook.operators.frames import sum_by, union_all
from policybook.operators.joins import skew_safe_join
from policybook.plans.build import CONTROL_COLUMNS
from policybook.plans.marts import BOOK_MARTS, Marts

# Maps each role to its granted state codes, or to ``UNRESTRICTED``.
Grants = Mapping[str, Sequence[str]]
UNRESTRICTED = ("*",)


def role_view_name(role: str, mart: str) -> str:
    """Return the view name for a role and mart, e.g. ``west_fct_claims``."""
    # SQL identifiers are case-insensitive, so roles differing only in case would share views.
    if not re.fullmatch(r"[a-z][a-z0-9_]*", role):
        raise ValueError(
            f"a role's name must be a lower-case SQL name, unlike {role!r}"
        )
    return f"{role}_{mart}"


def publish_role_views(marts: Marts, grants: Grants) -> None:
    """Register five temp views per role. The views never materialize, duplicate or modify rows."""
    for role, states in grants.items():
        for name in BOOK_MARTS:
            filter_by_states(marts, name, states).createOrReplaceTempView(
                role_view_name(role, name)
            )


def filter_by_states(marts: Marts, name: str, states: Sequence[str]) -> DataFrame:
    """Filter a mart by exact state code, using the customer's if the mart has no state column."""
    df = marts.table(name)
    is_granted = col("state_code").isin(list(states))
    if tuple(states) == UNRESTRICTED:
        return df
    if "state_code" in df.columns:
        return df.filter(is_granted)
    customers_df = marts.table("dim_customers", is_granted).select("customer_id")
    return skew_safe_join(df, customers_df, "customer_id", "left_semi").select(
        *df.columns
    )


def build_access_report(spark: SparkSession, roles: Sequence[str]) -> DataFrame:
    """Return the row count, distinct customer count and control total for each role view."""

    def summarize_view(role: str, name: str) -> DataFrame:
        amount = CONTROL_COLUMNS.get(name, lit(None).cast(MONEY_TYPE))
        measures = {"rows": lit(1), "amount": amount}
        return sum_by(
            spark.table(role_view_name(role, name)), ["customer_id"], measures
        ).select(
            lit(role).alias("role"),
            lit(name).alias("table_name"),
            or_zero(F.sum("rows")).alias("visible_rows"),
            count("customer_id").alias("visible_customers"),
            total("amount").alias("control_total"),
        )

    return union_all(
        summarize_view(role, name) for role in roles for name in BOOK_MARTS
    )
