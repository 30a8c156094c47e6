"""Tests that sketches and samples stay within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from policybook.catalog import JOBS
from policybook.plans.staging import Book
from policybook.quality.audits import audit_sample
from policybook.reports.claims import amount_quantiles
from tests.support import assert_same_rows, collect_rows, sample_folder, sql_rows


@pytest.fixture(params=["sf0.1", "awkward", "empty"])
def source(request) -> str:
    is_sample = request.param.startswith("sf")
    return (
        sample_folder(request.param)
        if is_sample
        else request.getfixturevalue(request.param)
    )


def assert_distinct_count_close(estimate: int, exact: int) -> None:
    assert abs(estimate - exact) <= (max(0.05 * exact, 2) if exact else 0)


def test_column_profile(spark, source):
    profile = collect_rows(JOBS["column_profile"](spark, source))
    assert len({row[:2] for row in profile}) == 33
    for table, column, row_count, null_count, approx_distinct in profile:
        sql = f"SELECT count(*), count(*) - count({column}), count(DISTINCT {column}) FROM {table}"
        [exact] = sql_rows(source, sql)
        assert (row_count, null_count) == exact[:2]
        assert_distinct_count_close(approx_distinct, exact[2])


def test_heavy_hitters(spark, source):
    heavy_hitters = JOBS["heavy_hitter_keys"](spark, source).collect()
    for table in ("raw_transactions", "raw_claims", "raw_policies"):
        key = "customer_id" if table == "raw_policies" else "policy_id"
        sql = f"SELECT {key}, count(*) FROM {table} WHERE {key} IS NOT NULL GROUP BY 1"
        exact = Counter(dict(sql_rows(source, sql)))
        total, reported = exact.total(), {
            row.key_value: row for row in heavy_hitters if row[0] == table
        }
        assert {
            value for value, count in exact.items() if 1000 * count >= total
        } <= reported.keys()
        for value, row in reported.items():
            assert row.keyed_rows == total
            assert (
                2000 * exact[value]
                >= total
                >= 2000 * abs(row.approx_rows - exact[value])
            )


def test_paying_customers(spark, source):
    exact = sql_rows(
        source,
        """SELECT grain, date_trunc(nullif(grain, 'all'), transaction_date)::DATE, policy_type,
                  count(*), count(DISTINCT customer_id)
           FROM raw_transactions JOIN raw_policies USING (policy_id),
                unnest(['month', 'year', 'all']) AS grains(grain)
           WHERE transaction_type = 'Premium Payment' AND transaction_status = 'Completed'
             AND transaction_date IS NOT NULL AND customer_id IS NOT NULL
           GROUP BY ALL""",
    )
    estimates = {
        row[:4]: row[4]
        for row in collect_rows(JOBS["approx_paying_customers"](spark, source))
    }
    assert len(estimates) == len(exact)
    for row in exact:
        assert_distinct_count_close(estimates[row[:4]], row[4])


def test_claim_quantiles(spark, source):
    sql = """SELECT claim_category, list_sort(list(claim_amount)) FROM raw_claims
             WHERE claim_amount IS NOT NULL GROUP BY 1"""
    exact = dict(sql_rows(source, sql))
    estimates = collect_rows(JOBS["approx_claim_quantiles"](spark, source))
    assert len(estimates) == 5 * len(exact)
    for category, percentile, count, amount in estimates:
        amounts = exact[category]
        min_rank = bisect_left(amounts, amount) + 1
        max_rank = bisect_right(amounts, amount)
        tolerance = 0.001 * count + 1
        assert count == len(amounts) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_quantiles_stay_accurate_when_group_exceeds_sketch_size(spark):
    amounts = spark.range(3_000_000).select(
        lit("Medical").alias("claim_category"),
        (col("id") * 1_000_003 % 3_000_000).cast("decimal(18,2)").alias("claim_amount"),
    )
    for row in amount_quantiles(amounts).collect():
        assert abs(row.approx_amount - 30_000 * row.percentile) <= 3_000


def test_audit_sample(large, source):
    sql = """SELECT claim_category, year(claim_date), list_sort(list(DISTINCT claim_id))
             FROM raw_claims WHERE claim_status = 'Settled' AND claim_id IS NOT NULL GROUP BY ALL"""
    strata = {(category, year): ids for category, year, ids in sql_rows(source, sql)}
    sampled_rows = collect_rows(JOBS["claim_audit_sample"](large, source))
    sizes = {
        key: min(len(ids), max(5, math.ceil(len(ids) / 50)))
        for key, ids in strata.items()
    }
    assert Counter(row[:2] for row in set(sampled_rows)) == sizes

    in_lower_half = []
    for category, year, claim_id, *stratum_stats in sampled_rows:
        ids, size = strata[category, year], sizes[category, year]
        assert claim_id in ids and stratum_stats == [len(ids), size, len(ids) / size]
        if len(ids) >= 100:
            in_lower_half.append(claim_id < ids[len(ids) // 2])
    if len(in_lower_half) >= 200:
        assert 0.4 < sum(in_lower_half) / len(in_lower_half) < 0.6

    repartitioned = Book.from_source(large, source).claims.repartition(
        5, "claim_amount"
    )
    assert_same_rows(audit_sample(repartitioned), sampled_rows)
