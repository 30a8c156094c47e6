"""Test metric slicing rules and hand-calculated results for the ``tidy`` dataset."""

from datetime import date

import pytest

from policybook.catalog import JOBS
from policybook.metrics.definitions import METRICS, MetricRequestError
from policybook.metrics.slicing import list_metric_requests, query_metrics
from policybook.plans.marts import Marts, open_marts
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    physical_plan,
    collect_rows,
)


@pytest.fixture
def marts(spark, tidy) -> Marts:
    return open_marts(spark, tidy)


@pytest.fixture(scope="module")
def built(spark, awkward, tmp_path_factory) -> str:
    target = str(tmp_path_factory.mktemp("built"))
    JOBS["marts_build"](spark, awkward, target)
    return target


def test_loss_ratios_count_each_premium_once_and_sort_descending(spark, tidy):
    assert collect_rows(JOBS["loss_ratio_by_policy_type"](spark, tidy)) == [
        ("Auto", 5, 5850, 526_200, pytest.approx(89.9487, abs=1e-4)),
        ("Home", 2, 4000, 36_000, 9.0),
        ("Life", 1, 600, 3_800, pytest.approx(6.33333, abs=1e-5)),
    ]


def test_rollups_are_sorted_and_include_grand_total(spark, tidy):
    active_counts = collect_rows(JOBS["active_policy_rollup"](spark, tidy))
    assert active_counts == [("ALL", 7), ("Auto", 4), ("Home", 2), ("Life", 1)]
    assert collect_rows(JOBS["settlement_time_rollup"](spark, tidy)) == [
        ("ALL", 10, 41.6, 26, 56),
        ("Collision", 6, 36.8, 26, 45),
        ("Mortality", 1, 56.0, 56, 56),
        ("Property", 3, 46.3, 45, 48),
    ]


def test_customer_360_sorts_by_cost_descending(spark, tidy):
    customers = JOBS["customer_360"](spark, tidy).collect()
    assert [row.customer_id for row in customers] == [3, 1, 4, 6, 2, 5]


def test_metrics_without_dimensions_return_grand_totals(marts):
    expected = (8, 7, 12, 10, 10_450, 566_000, 41.6, 566_000 / 10_450)
    assert_same_rows(query_metrics(marts, list(METRICS)), [expected])


def test_filtered_policy_and_claim_metrics_join_on_shared_dimension(marts):
    metrics = ["policy_count", "active_policies", "claim_count"]
    oregon_filter = {"policy__state_code": lambda state: state == "OR"}
    result = query_metrics(marts, metrics, ["policy__policy_status"], oregon_filter)
    assert result.columns == ["policy_status", *metrics]
    assert_same_rows(result, [("Active", 3, 3, 7), ("Lapsed", 1, None, 1)])


def test_claim_metrics_group_by_claim_and_policy_dimensions(marts):
    dimensions = ["policy__policy_type", "claim__claim_date__year"]
    result = query_metrics(marts, ["average_time_to_claim_settlement"], dimensions)
    means = {"Auto": 253 / 6, "Home": 124 / 3, "Life": 39.0}
    assert_same_rows(
        result,
        [(policy_type, date(2024, 1, 1), days) for policy_type, days in means.items()],
    )


def test_policy_before_calendar_start_is_counted_under_null_dimension(marts):
    result = query_metrics(marts, ["policy_count"], ["metric_time__is_weekend"])
    assert_same_rows(result, [(None, 1), (True, 3), (False, 4)])


@pytest.mark.parametrize(
    ("metrics", "dimensions", "message"),
    [
        (["profit"], [], "unknown metric"),
        ([], [], "at least one"),
        (["claim_count"], ["claim__colour"], "unknown dimension"),
        (
            ["claim_count", "loss_ratio"],
            ["claim__claim_category"],
            "once for every claim",
        ),
        (["loss_ratio"], ["claim"], "once for every claim"),
    ],
)
def test_invalid_requests_are_rejected(marts, metrics, dimensions, message):
    with pytest.raises(MetricRequestError, match=message):
        query_metrics(marts, metrics, dimensions)


@pytest.mark.parametrize("entity", ["customer", "policy"])
def test_metrics_by_entity_sum_to_grand_totals(spark, awkward, entity):
    metrics = [
        "policy_count",
        "claim_count",
        "total_annual_premium",
        "total_settlement_amount",
    ]
    marts = open_marts(spark, awkward)
    summed_df = query_metrics(marts, metrics, [entity]).groupBy().sum(*metrics)
    assert collect_rows(summed_df) == collect_rows(query_metrics(marts, metrics))


def test_entity_grouping_combines_with_dimensions_and_filters(marts):
    customer_filter = {"customer": lambda customer: customer == 1}
    result = query_metrics(
        marts, ["claim_count"], ["customer", "policy__policy_type"], customer_filter
    )
    assert_same_rows(result, [(1, "Auto", 3), (1, "Home", 2)])


def test_lists_71_basic_metric_requests():
    assert len(list_metric_requests(list(METRICS))) == 71


@pytest.mark.parametrize(
    "job",
    [
        "metric_query",
        "slice_by_entity",
        "loss_ratio_by_policy_type",
        "settlement_time_rollup",
        "customer_360",
        "slice_by_calendar",
    ],
)
def test_results_from_materialized_marts_match_raw_tables(spark, awkward, built, job):
    assert_matches_sql(JOBS[job](spark, built), job, awkward)


def test_loss_ratio_reads_only_settled_claims_and_no_transactions(spark, tidy):
    plan = physical_plan(JOBS["loss_ratio_by_policy_type"](spark, tidy))
    assert "EqualNullSafe(claim_status,Settled)" in plan
    assert "claim_amount" not in plan
    assert "transaction" not in plan
