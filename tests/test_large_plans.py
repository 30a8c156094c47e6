"""Tests for cluster-scale query plans, with broadcast joins disabled and skewed keys."""

from collections import Counter
from datetime import date

import pytest

from policybook.catalog import JOBS
from policybook.governance.releases import diff_tables
from policybook.metrics.slicing import query_metrics
from policybook.operators import skew
from policybook.plans.marts import open_marts
from tests.support import (
    NO_BROADCAST_CONF,
    new_session,
    physical_plan,
    make_records,
    collect_rows,
    write_source,
)


@pytest.fixture
def large(spark):
    return new_session(
        spark, NO_BROADCAST_CONF | {"spark.sql.maxMetadataStringLength": "2000"}
    )


@pytest.fixture(scope="module")
def skewed(tmp_path_factory) -> str:
    """Write a source with skewed foreign keys.

    One customer has a third of the policies; one policy has a third of the claims and transactions.
    """

    def get_parent_id(row_id: int) -> int:
        return row_id if row_id % 3 else 0

    return write_source(
        tmp_path_factory.mktemp("skewed"),
        raw_customers=make_records("customer_id", *[(n,) for n in range(900)]),
        raw_policies=make_records(
            "policy_id customer_id", *[(n, get_parent_id(n)) for n in range(900)]
        ),
        raw_claims=make_records(
            "claim_id policy_id", *[(n, get_parent_id(n)) for n in range(900)]
        ),
        raw_transactions=make_records(
            "transaction_id policy_id", *[(n, get_parent_id(n)) for n in range(900)]
        ),
    )


@pytest.fixture(scope="module")
def copied(tmp_path_factory) -> str:
    """Write a source where a third of the policies are exact duplicates of one row."""
    policies = make_records(
        "policy_id customer_id", *[(n, n) if n % 3 else (0, 0) for n in range(900)]
    )
    return write_source(tmp_path_factory.mktemp("copied"), raw_policies=policies)


@pytest.mark.parametrize("book", ["skewed", "copied"])
@pytest.mark.parametrize(
    ("job", "pushed"),
    [
        ("slice_filtered_metric", "EqualNullSafe(policy_status,Active)"),
        ("metric_active_policies", "EqualNullSafe(policy_status,Active)"),
        ("credibility_loss_ratios", "GreaterThan(annual_premium,0.00)"),
    ],
)
def test_job_filter_is_pushed_down_to_scan(request, large, book, job, pushed):
    plan = physical_plan(JOBS[job](large, request.getfixturevalue(book)))
    assert "_salt" in plan and pushed in plan


def test_metric_filter_is_pushed_down_to_scan(large, copied):
    filters = {"metric_time": lambda day: day >= date(2025, 1, 1)}
    plan = physical_plan(
        query_metrics(open_marts(large, copied), ["loss_ratio"], where=filters)
    )
    assert "GreaterThanOrEqual(policy_start_date,2025-01-01)" in plan


def test_result_filter_is_pushed_down_through_salted_joins(large, skewed):
    facts = open_marts(large, skewed).table("fct_transactions")
    plan = physical_plan(facts.filter("transaction_date = DATE '2025-01-01'"))
    assert "_salt" in plan and "EqualTo(transaction_date,2025-01-01)" in plan
    one_customer = JOBS["customer_360"](large, skewed).filter("customer_id = 5")
    assert "EqualTo(customer_id,5)" in physical_plan(one_customer)


def test_mart_quality_checks_scan_each_child_table_once(large, skewed):
    plan = physical_plan(JOBS["quality_mart_layer"](large, skewed))
    assert (
        plan.count("raw_claims.parquet") == plan.count("raw_transactions.parquet") == 1
    )


@pytest.mark.parametrize(
    ("job", "keys"),
    [
        ("customer_360", {"customer_id": 1, "policy_id": 1}),
        ("metric_query", {"customer_id": 2, "policy_id": 2}),
        ("quality_mart_layer", {"customer_id": 2, "policy_id": 3}),
    ],
)
def test_skew_detection_samples_each_table_key_once(
    large, skewed, monkeypatch, job, keys
):
    probe_calls, original_probe = [], skew._probe

    def spy_on_probe(df, on, order):
        probe_calls.append((df.columns[0], *on))
        return original_probe(df, on, order)

    monkeypatch.setattr(skew, "_probe", spy_on_probe)
    JOBS[job](large, skewed)
    assert len(set(probe_calls)) == len(probe_calls)
    assert Counter(key for _, key in probe_calls) == keys


def test_quantile_sketches_are_merged_in_two_stages(large, skewed):
    assert (
        physical_plan(JOBS["approx_claim_quantiles"](large, skewed)).count("Exchange")
        == 2
    )


def test_diff_tables_uses_single_shuffle(large):
    old = large.range(900).selectExpr("id", "id AS size", "'a' AS label")
    new = large.range(1, 901).selectExpr(
        "id", "id AS size", "if(id = 7, NULL, 'a') AS label"
    )
    diff = diff_tables(old, new.union(new.filter("id = 8")))
    assert physical_plan(diff).count("Exchange") == 1
    assert sorted(collect_rows(diff)) == [
        (0, "removed", 1, 0, None),
        (7, "changed", 1, 1, "label"),
        (8, "changed", 1, 2, ""),
        (900, "added", 0, 1, None),
    ]


def test_diff_tables_salts_hot_keys(large):
    key_expr = "CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN 1 ELSE id END AS key"
    old = large.range(900).selectExpr(key_expr, "id AS size", "id % 2 AS kind")
    new = large.range(900).selectExpr(
        key_expr, "if(id = 3, -1, id) AS size", "if(id < 4, 1, id % 2)"
    )
    diff = diff_tables(old, new.toDF(*old.columns))
    assert "_salt" in physical_plan(diff)
    assert Counter(collect_rows(diff)) == Counter(
        [(None, "changed", 300, 300, "size"), (2, "changed", 1, 1, "kind")]
    )
