"""Test the declared data quality checks and that only passing data is published."""

from collections import Counter
from datetime import datetime

import pytest

from policybook.plans import certification
from policybook.plans.queries import certified_book_publish
from policybook.quality import queries, suite
from policybook.quality.checks import (
    AcceptedValues,
    NotNull,
    Relationship,
    Rule,
    Unique,
)
from policybook.quality.runner import CHECK_RESULTS, ChecksFailedError, run_checks
from policybook.quality.suite import LAYERS, declared_checks
from policybook.sources.schemas import CUSTOMERS, FEEDS
from policybook.sources.tables import read_table
from policybook.sources.warehouse import Warehouse
from tests.support import assert_same_rows, make_records, collect_rows, write_source


def test_suite_has_expected_check_counts():
    assert [len(declared_checks(layer)) for layer in LAYERS] == [19, 24, 51]
    assert Counter(check.name for check in set(declared_checks())) == {
        "not_null": 54,
        "unique": 21,
        "relationships": 12,
        "accepted_values": 1,
        "rule": 6,
    }


def test_custom_check_failure_counts_match_listed_violations(spark):
    agents = spark.sql(
        "VALUES (1, NULL, 'N', 5), (2, 1, 'X', -1), (2, 9, NULL, -2), (NULL, 9, 'N', NULL) "
        "AS agents(id, office, region, bonus)"
    )
    tables = {"agents": agents, "offices": spark.sql("SELECT 1L AS office")}
    expected_failures = {
        NotNull("agents", "id"): 1,
        Unique("agents", "id"): 1,
        Relationship("agents", "office", "offices"): 2,
        AcceptedValues("agents", "region", ("N", "S")): 1,
        Rule("agents", "bonus", "bonus >= 0", scope="office = 9"): 1,
    }
    results = run_checks(list(expected_failures), tables.get).select(
        "check_name", "failures"
    )
    assert_same_rows(
        results, [(check.name, count) for check, count in expected_failures.items()]
    )
    assert {
        check: check.offenders(tables.get).count() for check in expected_failures
    } == expected_failures


def test_added_checks_apply_to_certification_and_violation_listings(
    spark, tmp_path, monkeypatch
):
    added_checks = (
        Rule("dim_customers", "age", "age >= 18"),
        Rule("dim_customers", "age", "age <= 120"),
        AcceptedValues("stg_customers", "state_code", ("OR",)),
    )
    monkeypatch.setattr(suite, "_CHECKS", (*declared_checks(), *added_checks))
    customers = [
        (1, "A", "OR", 17),
        (2, "B", "OR", 999),
        (3, "C", "ZZ", 40),
        (4, "D", "OR", 40),
    ]
    rows = make_records("customer_id customer_name state age", *customers)
    source = write_source(tmp_path, raw_customers=rows)

    verdicts_df = certification.assign_verdicts(
        read_table(spark, source, "raw_customers"), CUSTOMERS, {}
    )
    assert [row.verdict for row in verdicts_df.collect()] == ["broken_rule"] * 3 + [
        "certified"
    ]
    assert_same_rows(queries.check_rule(spark, source).select("row_id"), [(1,), (2,)])


def test_strict_report_writes_results_before_raising(spark, awkward, tidy, tmp_path):
    queries.quality_report(spark, tidy, str(tmp_path), layer="raw", strict=True)
    with pytest.raises(ChecksFailedError, match="raw_claims.claim_id unique"):
        queries.quality_report(spark, awkward, str(tmp_path), layer="raw", strict=True)
    assert (
        not Warehouse(spark, str(tmp_path))
        .read(CHECK_RESULTS)
        .filter("NOT passed")
        .isEmpty()
    )


def test_freshness_thresholds_are_inclusive(spark, tmp_path):
    load_times = [
        "2026-03-02 12:00:00",
        "2026-03-01 12:00:00",
        "2026-03-01 11:59:59",
        None,
    ]
    tables = {
        feed.raw_table: [{"loaded_at": loaded_at}]
        for feed, loaded_at in zip(FEEDS, load_times)
    }
    source = write_source(tmp_path, **tables)
    report = queries.source_freshness(
        spark, source, checked_at=datetime(2026, 3, 3, 12)
    )
    assert [row.status for row in report.collect()] == [
        "pass",
        "warn",
        "error",
        "error",
    ]


def test_certified_marts_pass_checks_and_are_preserved_after_failed_publish(
    spark, sample, tidy, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path))
    totals = certified_book_publish(spark, sample, warehouse.root)
    verdict_counts = dict(
        collect_rows(totals.filter("table_name = 'raw_claims'"), "verdict", "row_count")
    )
    assert warehouse.read(CHECK_RESULTS).filter("passed").count() == 51

    failing_checks = [Rule("fct_policies", "coverage_amount", "coverage_amount < 0")]
    monkeypatch.setattr(certification, "declared_checks", lambda layer: failing_checks)
    with pytest.raises(ChecksFailedError):
        certified_book_publish(spark, tidy, warehouse.root)

    assert warehouse.read("fct_claims").count() == verdict_counts.pop("certified")
    quarantined_counts = warehouse.read("quarantined_claims").groupBy("verdict").count()
    assert_same_rows(quarantined_counts, verdict_counts.items())
