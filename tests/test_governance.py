"""Tests for the warehouse catalog, release diffs, role-based views and retention purges."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from policybook.governance import access, queries, releases
from policybook.governance.sql_access import register_tables
from policybook.plans.marts import open_marts
from policybook.sources.warehouse import Warehouse
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_records,
    collect_rows,
    write_source,
)


def test_all_columns_are_documented_and_queryable_from_new_session(
    spark, awkward, tmp_path
):
    catalog = queries.warehouse_sql_catalog(spark, awkward, str(tmp_path))
    assert_matches_sql(catalog.drop("description"), "warehouse_columns", awkward)
    comments = collect_rows(
        catalog.filter("layer = 'marts'"), "table_name", "description"
    )
    assert len(set(comments)) == 68 and all(" " in comment for _, comment in comments)

    session = spark.newSession()
    assert (
        len(register_tables(session, str(tmp_path)))
        == len(session.catalog.listTables())
        == 14
    )
    assert_matches_sql(session.sql("SELECT * FROM fct_claims"), "fct_claims", awkward)
    assert all(row.comment for row in session.sql("DESCRIBE dim_dates").collect())
    assert Warehouse(spark, str(tmp_path)).version() == 1

    report = Warehouse(spark, str(tmp_path / "report"))
    assert not releases.compare_builds(spark, str(tmp_path), str(tmp_path), report)


def test_register_tables_raises_without_a_build(spark, tmp_path):
    with pytest.raises(LookupError, match="build it first"):
        register_tables(spark, str(tmp_path))


def test_diff_detects_changed_values_row_counts_and_value_combinations(spark):
    old = [
        (1, "a", 1),
        (2, "a", 1),
        (3, "a", 1),
        (4, "a", 1),
        (4, "b", 2),
        (None, "a", None),
    ]
    new = [
        (1, "a", 1),
        (3, "a", 1),
        (3, "a", 1),
        (4, "a", 2),
        (4, "b", 1),
        (None, "a", 0),
    ]
    schema = "id long, label string, n int"
    builds = (
        spark.createDataFrame(rows, schema) for rows in (old, [*new, (5, "a", 1)])
    )
    assert_same_rows(
        releases.diff_tables(*builds),
        [
            (2, "removed", 1, 0, None),
            (3, "changed", 1, 2, ""),
            (4, "changed", 2, 2, ""),
            (5, "added", 0, 1, None),
            (None, "changed", 1, 1, "n"),
        ],
    )


def test_role_views_expose_only_allowed_states(large, tidy):
    access.publish_role_views(open_marts(large, tidy), {"north": ["VT"], "visitor": []})
    visible = large.sql("SELECT policy_id FROM north_fct_claims")
    assert_same_rows(visible, [(5,), (6,), (7,), (8,)])
    assert large.table("visitor_fct_claims").isEmpty()
    with pytest.raises(ValueError):
        access.role_view_name("North; DROP", "fct_claims")


@pytest.fixture
def ageing(tmp_path) -> str:
    """Write a source with inactive customers 1 and 2.

    Customer 2's policy shares its ID with another customer's active policy.
    """
    old_date = "2019-01-01"
    return write_source(
        tmp_path / "source",
        raw_customers=make_records(
            "customer_id loaded_at",
            (1, old_date),
            (2, old_date),
            (3, old_date),
            (4, None),
        ),
        raw_policies=make_records(
            "policy_id customer_id policy_status annual_premium loaded_at",
            *[
                (10, 1, "Lapsed", 1, old_date),
                (20, 2, "Expired", 2, old_date),
                (20, 3, "Active", 4, old_date),
            ],
        ),
        raw_claims=make_records(
            "policy_id claim_status claim_amount loaded_at",
            *[
                (10, "Denied", 1, old_date),
                (20, "Settled", 2, old_date),
                (99, "Settled", 4, old_date),
            ],
        ),
    )


def test_purge_hard_deletes_rows_and_is_idempotent(spark, ageing, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    assert_same_rows(
        queries.retention_purge(spark, ageing, warehouse.root),
        [
            ("raw_customers", 2, 2, 0),
            ("raw_policies", 2, 1, 4),
            ("raw_claims", 1, 2, 6),
            ("raw_transactions", 0, 0, 0),
        ],
    )
    files = [
        pq.read_table(file).to_pydict()
        for file in Path(warehouse.root).rglob("*.parquet")
    ]
    assert {value for file in files for value in file.get("customer_id", [])} == {
        3,
        4,
        None,
    }
    with pytest.raises(LookupError, match="forgotten"):
        warehouse.snapshot(version=1)
    rerun_report = queries.retention_purge(
        spark, ageing, warehouse.root, date(2021, 1, 1)
    )
    assert collect_rows(rerun_report, "purged_rows") == [(0,)] * 4


def test_interrupted_purge_produces_same_tables_on_retry(
    spark, ageing, tmp_path, monkeypatch, caplog
):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Warehouse, "forget_history", lambda self: 1 / 0)
        queries.retention_purge(spark, ageing, warehouse.root)
    queries.retention_purge(spark, ageing, warehouse.root)
    claims = warehouse.read("fct_claims").select("policy_id", "customer_id")
    assert_same_rows(claims, [(20, 3), (99, None)])
    assert "remove these folders" in caplog.text
