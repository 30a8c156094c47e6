"""Tests for building the warehouse from CSV files. Malformed lines are synthetic test data."""

import csv
import gzip
from pathlib import Path

import pytest

from policybook.plans import build, extract, queries
from policybook.plans.marts import MART_COLUMNS, open_marts
from policybook.reports.queries import loss_ratio_by_policy_type
from policybook.sources.deliveries import read_delivery
from policybook.sources.schemas import CLAIMS, CUSTOMERS, FEEDS
from policybook.sources.tables import read_csv_export
from policybook.sources.warehouse import Warehouse
from tests.books import make_clean_book
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    new_session,
    collect_rows,
)


@pytest.fixture
def delivery(tmp_path) -> Path:
    folder = tmp_path / "delivery"
    folder.mkdir()
    for feed in FEEDS:
        with open(folder / f"raw_{feed.name}_full.csv", "w", newline="") as file:
            writer = csv.DictWriter(file, list(feed.columns))
            writer.writeheader()
            writer.writerows(make_clean_book()[feed.raw_table])
    return folder


def add_malformed_files(delivery: Path) -> None:
    (delivery / "customers").mkdir()
    lines = [
        CUSTOMERS.header,
        '7,"Doe, ""J""",WA,40.0,',
        "",
        "8,too,few",
        "x9,Roe,WA,old,Standard",
    ]
    (delivery / "customers" / "late.csv.gz").write_bytes(
        gzip.compress("\n".join(lines).encode())
    )
    (delivery / "customers" / "headless.csv").write_text("10,Poe,WA,1,\n11,Moe,WA,2,\n")
    (delivery / "agents.csv").write_text("agent_id\n1\n")


def test_interrupted_build_resumes_and_rerun_is_idempotent(
    spark, delivery, tidy, tmp_path, monkeypatch
):
    target = str(tmp_path / "warehouse")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(build, "DerivedMarts", lambda book: 1 / 0)
        queries.book_build(spark, str(delivery), target)
    assert not set(MART_COLUMNS) & set(
        Warehouse(spark, target).snapshot().table_names()
    )

    resumed = queries.book_build(
        spark, str(delivery), target, steps=["models", "checks"]
    ).collect()
    assert len(resumed) == 14
    assert sum(row.check_count for row in resumed) == 94
    assert sum(row.failed_checks for row in resumed) == 0
    assert spark.table("stg_claims").count() == 12

    assert_same_rows(
        queries.book_build(spark, str(delivery), target), map(tuple, resumed)
    )
    assert_matches_sql(
        loss_ratio_by_policy_type(spark, target), "loss_ratio_by_policy_type", tidy
    )


def test_new_load_invalidates_marts_and_check_results(spark, delivery, tmp_path):
    target = str(tmp_path / "warehouse")
    queries.book_build(spark, str(delivery), target)
    (delivery / "more_customers.csv").write_text(
        f"{CUSTOMERS.header}\n1,,WA,30,\n,B,WA,30,\n"
    )

    def run_step(step: str) -> dict[str, tuple]:
        tables = queries.book_build(
            spark, str(delivery), target, steps=[step]
        ).collect()
        return {row.table_name: row[2:] for row in tables}

    load_summary = run_step("load")
    assert (
        load_summary["raw_customers"] == (8, 0, 0)
        and "dim_customers" not in load_summary
    )
    assert open_marts(spark, target).table("dim_customers").count() == 8
    assert run_step("checks")["raw_customers"] == (8, 3, 3)
    assert run_step("models")["dim_customers"] == (8, 0, 0)


def test_load_report_lists_each_file_under_its_feed(spark, tmp_path):
    folder = tmp_path / "a delivery" / "claims"
    folder.mkdir(parents=True)
    claim_csv = f"{CLAIMS.header}\n1,1,C1,2025-01-01,Theft,5,Open,,,\n"
    files = {
        "B.CSV": claim_csv,
        "lapsed_policies.csv": claim_csv,
        "notes.txt": "a\nb\n",
        "empty.csv": "",
    }
    for name, content in files.items():
        (folder / name).write_text(content)
    report = queries.extract_load(spark, str(folder.parent))
    assert_same_rows(
        report.selectExpr(
            "feed", "substring_index(file_id, '/', -1)", "accepted", "loaded_rows"
        ),
        [
            ("claims", "B.CSV", True, 1),
            ("claims", "lapsed_policies.csv", True, 1),
            ("claims", "notes.txt", False, 0),
            ("claims", "empty.csv", False, 0),
        ],
    )


def test_csv_export_supports_multiline_quoted_fields(spark, tmp_path):
    name = 'A\n99,B,WA,1,\r"C"'
    with open(tmp_path / "customers.csv", "w", newline="") as file:
        rows = [CUSTOMERS.columns, [1, name, "WA", 30, ""], [2, " D ", "", "", ""]]
        csv.writer(file, lineterminator="\n").writerows(rows)
    expected = [(1, name, "WA", 30, None), (2, " D ", None, None, None)]
    assert_same_rows(read_csv_export(spark, str(tmp_path), CUSTOMERS), expected)


@pytest.mark.parametrize("record", ["1,A,WA", "1,A,WA,old,"])
def test_invalid_record_in_csv_export_raises(spark, tmp_path, record):
    (tmp_path / "customers.csv").write_text(f"{CUSTOMERS.header}\n{record}\n")
    with pytest.raises(Exception, match="MALFORMED|cannot read age"):
        read_csv_export(spark, str(tmp_path), CUSTOMERS).collect()


def test_invalid_lines_are_quarantined_with_location_and_reason(
    spark, delivery, tmp_path
):
    add_malformed_files(delivery)
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    queries.extract_load(spark, str(delivery), warehouse.root)
    staged = queries.stg_customers(spark, str(delivery), warehouse.root)

    assert collect_rows(staged.filter("customer_id > 6")) == [
        (7, 'Doe, "J"', "WA", 40, None)
    ]
    rejected = warehouse.read(extract.REJECTED_LINES)
    assert_same_rows(
        rejected.selectExpr("substring_index(file_id, '/', -1)", "line_no", "reason"),
        [
            ("late.csv.gz", 4, "malformed_record"),
            ("headless.csv", 2, "wrong_header"),
            ("agents.csv", 2, "unknown_feed"),
        ],
    )
    parse_errors = warehouse.read(extract.UNREADABLE_RECORDS)
    assert collect_rows(parse_errors, "line_no", "unreadable_columns") == [
        (5, ["customer_id", "age"])
    ]


def test_strict_load_fails_on_parse_errors_without_committing(
    spark, delivery, tmp_path
):
    add_malformed_files(delivery)
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    with pytest.raises(
        extract.UnreadableValueError, match="line 5: cannot read customer_id, age"
    ):
        queries.stg_customers(spark, str(delivery), warehouse.root, strict=True)
    assert warehouse.version() == 0


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    (tmp_path / "claims.csv").write_text("".join(f"{n}\n" for n in range(1, 5001)))
    session = new_session(spark, {"spark.sql.files.maxPartitionBytes": "1000"})
    lines = read_delivery(session, str(tmp_path)).select("line_no", "line_text")
    assert_same_rows(lines, [(n, str(n)) for n in range(1, 5001)])


def test_rebuild_fully_overwrites_marts(spark, awkward, tidy, tmp_path):
    queries.marts_build(spark, awkward, str(tmp_path))
    assert_matches_sql(
        queries.marts_build(spark, tidy, str(tmp_path)), "marts_build", tidy
    )
    for mart in MART_COLUMNS:
        assert_matches_sql(Warehouse(spark, str(tmp_path)).read(mart), mart, tidy)


def test_unknown_build_step_raises(spark, tmp_path):
    with pytest.raises(ValueError):
        queries.book_build(spark, str(tmp_path), steps=["seed"])
