"""The command line: run a job, ask for metrics, compact or compare warehouses, or list names."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from policybook.catalog import JOBS
from policybook.governance.releases import compare_builds
from policybook.metrics.definitions import (
    METRIC_TIME,
    METRICS,
    MetricRequestError,
    get_basic_dimensions,
    get_entity_dimensions,
)
from policybook.metrics.slicing import query_metrics
from policybook.plans.build import BUILD_STEPS
from policybook.plans.extract import UnreadableValueError
from policybook.plans.marts import open_marts
from policybook.quality.runner import ChecksFailedError
from policybook.quality.suite import LAYERS
from policybook.session import create_session
from policybook.sources.warehouse import Warehouse
from policybook.streaming.runner import TriggerConfig

logger = logging.getLogger("policybook")

EXIT_BAD_DATA = 1


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI. Return 0 on success, 1 for bad data or differing builds; exit 2 on bad usage."""
    parser = _parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(_listing(args.what)))
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logger.setLevel(logging.INFO)
    options = _job_options(parser, args) if args.command == "run" else {}
    spark = create_session(args.master)
    if args.command == "compact":
        Warehouse(spark, args.target).compact()
        return 0
    if args.command == "diff":
        report_warehouse = Warehouse(spark, args.target)
        return int(
            compare_builds(spark, args.published, args.candidate, report_warehouse)
        )
    try:
        if args.command == "run":
            result_df = JOBS[args.job](spark, args.source, **options)
        else:
            result_df = _query_requested_metrics(spark, args)
    except MetricRequestError as error:
        parser.error(str(error))
    except (ChecksFailedError, UnreadableValueError) as error:
        logger.error("%s", error)
        return EXIT_BAD_DATA

    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.rows, truncate=40)
    return 0


def _parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--source", required=True, help="folder to read")
    common.add_argument("--master", help="Spark master; by default spark-submit's")
    common.add_argument(
        "--output", help="new folder to write the result to, as Parquet"
    )
    common.add_argument(
        "--rows", type=int, default=100, help="rows to print without --output"
    )

    parser = argparse.ArgumentParser(prog="policybook", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    run = commands.add_parser("run", parents=[common], help="run a job or report")
    run.add_argument("job", choices=JOBS, metavar="JOB", help="see `list jobs`")
    run.add_argument("--target", help="warehouse folder to write")
    run.add_argument("--strict", action="store_true", help="exit with 1 on bad data")
    run.add_argument(
        "--steps", nargs="+", choices=BUILD_STEPS, help="parts of book_build to run"
    )
    run.add_argument("--layer", choices=LAYERS, help="only this layer's checks")
    run.add_argument(
        "--checked-at", type=datetime.fromisoformat, help="time of a freshness check"
    )
    run.add_argument("--first", type=date.fromisoformat, help="first day of the period")
    run.add_argument("--last", type=date.fromisoformat, help="last day of the period")
    run.add_argument("--as-of", type=date.fromisoformat, help="valuation day")
    run.add_argument(
        "--cutoff", type=date.fromisoformat, help="first day that is retained"
    )
    run.add_argument("--year", type=int, help="year to value or forecast")
    run.add_argument(
        "--every", help="keep a stream running, with a batch every '5 minutes', say"
    )
    run.add_argument(
        "--files-per-batch", type=int, help="most files in one batch of a stream"
    )

    metrics = commands.add_parser(
        "metrics", parents=[common], help="query governed metrics"
    )
    metrics.add_argument(
        "names", nargs="+", metavar="METRIC", help="see `list metrics`"
    )
    metrics.add_argument("--group-by", nargs="+", default=[], metavar="DIMENSION")
    metrics.add_argument(
        "--where",
        nargs="+",
        action="append",
        default=[],
        metavar=("DIMENSION", "VALUE"),
    )
    metrics.add_argument(
        "--between", nargs=2, type=date.fromisoformat, metavar=("FIRST", "LAST")
    )

    compact = commands.add_parser(
        "compact", help="merge the small files that streams leave"
    )
    compact.add_argument("--target", required=True, help="warehouse folder")
    compact.add_argument("--master", help="Spark master; by default spark-submit's")

    diff = commands.add_parser("diff", help="compare the marts of two warehouses")
    diff.add_argument("published", help="warehouse in use")
    diff.add_argument("candidate", help="warehouse that would replace it")
    diff.add_argument(
        "--target", required=True, help="warehouse to write the differences to"
    )
    diff.add_argument("--master", help="Spark master; by default spark-submit's")

    listing = commands.add_parser("list", help="list jobs, metrics or dimensions")
    listing.add_argument("what", choices=["jobs", "metrics", "dimensions"])
    return parser


def _job_options(
    parser: argparse.ArgumentParser, args: argparse.Namespace
) -> dict[str, object]:
    date_options = ("checked_at", "first", "last", "as_of", "cutoff", "year")
    option_names = ("target", "strict", "steps", "layer", *date_options)
    options = {
        name: getattr(args, name) for name in option_names if getattr(args, name)
    }
    if args.every or args.files_per_batch:
        options["pace"] = TriggerConfig(args.files_per_batch, args.every)
    if (
        unsupported := options.keys()
        - inspect.signature(JOBS[args.job]).parameters.keys()
    ):
        parser.error(f"{args.job} does not take {', '.join(sorted(unsupported))}")
    return options


def _query_requested_metrics(
    spark: SparkSession, args: argparse.Namespace
) -> DataFrame:
    filters = {
        dimension: lambda column, values=values: column.cast("string").isin(values)
        for dimension, *values in args.where
    }
    if args.between:
        filters[METRIC_TIME] = lambda day: day.between(*args.between)
    df = query_metrics(
        open_marts(spark, args.source), args.names, args.group_by, filters
    )
    return df.orderBy(*df.columns[: len(args.group_by)]) if args.group_by else df


def _listing(category: str) -> list[str]:
    if category == "jobs":
        entries = {
            name: inspect.getdoc(job).splitlines()[0] for name, job in JOBS.items()
        }
    elif category == "metrics":
        entries = {name: metric.description for name, metric in METRICS.items()}
    else:
        entries = {
            name: ", ".join(
                [
                    *get_basic_dimensions(metric.model),
                    *get_entity_dimensions(metric.model),
                    METRIC_TIME,
                ]
            )
            for name, metric in METRICS.items()
        }
    width = max(map(len, entries))
    return [f"{name:<{width}}  {text}" for name, text in entries.items()]
