"""Tests for the command-line interface."""

import pytest

from policybook.catalog import JOBS
from policybook.cli import main
from tests.support import collect_rows


def test_every_job_is_listed_with_a_description(capsys):
    assert main(["list", "jobs"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(JOBS)
    assert all(line.endswith(".") for line in lines)


def test_metrics_are_filtered_and_written(spark, tidy, tmp_path):
    command = "metrics active_policies --group-by policy__policy_type --where policy__state_code VT"
    output = str(tmp_path / "answer")
    options = [
        "--between",
        "2022-01-01",
        "2024-12-31",
        "--source",
        tidy,
        "--output",
        output,
    ]
    assert main([*command.split(), *options]) == 0
    assert sorted(collect_rows(spark.read.parquet(output))) == [
        ("Auto", 2),
        ("Home", 1),
    ]


def test_failed_checks_return_exit_code_1(spark, tidy, awkward, tmp_path):
    command = [
        "run",
        "quality_report",
        "--layer",
        "raw",
        "--strict",
        "--target",
        str(tmp_path),
    ]
    assert main([*command, "--source", tidy]) == 0
    assert main([*command, "--source", awkward]) == 1


def test_diff_returns_exit_code_1_when_builds_differ(spark, tidy, empty, tmp_path):
    published = str(tmp_path / "published")
    candidate = str(tmp_path / "candidate")
    JOBS["marts_build"](spark, tidy, published)
    JOBS["marts_build"](spark, empty, candidate)
    assert (
        main(["diff", published, candidate, "--target", str(tmp_path / "report")]) == 1
    )


@pytest.mark.parametrize(
    "command",
    ["run customer_360 --strict", "metrics loss_ratio --group-by claim__claim_status"],
)
def test_usage_error_exits_with_code_2(spark, tidy, command):
    with pytest.raises(SystemExit, match="2"):
        main([*command.split(), "--source", tidy])
