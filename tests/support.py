"""Helpers for building small source folders and comparing results."""

import math
import os
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from policybook.plain_sql import load_statement
from policybook.sources.schemas import SOURCE_TABLES

# Disable broadcast joins so that small test tables exercise the large-table code paths.
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

_ARROW_TYPES = {
    "bigint": (pa.int64(), int),
    "int": (pa.int32(), int),
    "string": (pa.string(), str),
    "decimal(18,2)": (pa.decimal128(18, 2), lambda value: Decimal(str(value))),
    "date": (pa.date32(), lambda value: date.fromisoformat(str(value))),
    "timestamp_ntz": (
        pa.timestamp("us"),
        lambda value: datetime.fromisoformat(str(value)),
    ),
}
_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def sample_folder(name: str) -> str:
    """Return the path to a generated dataset, such as ``sf0.01``."""
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


def write_file(
    folder: Path, table: str, rows: Sequence[Mapping], file_stem: str = "part-0"
) -> None:
    """Add a Parquet file to a source table. Columns missing from a row are written as null."""
    assert all(row.keys() <= SOURCE_TABLES[table].keys() for row in rows)
    columns = {}
    for name, data_type in SOURCE_TABLES[table].items():
        arrow_type, convert = _ARROW_TYPES[data_type]
        values = [None if row.get(name) is None else convert(row[name]) for row in rows]
        columns[name] = pa.array(values, arrow_type)
    table_folder = Path(folder) / f"{table}.parquet"
    table_folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), table_folder / f"{file_stem}.parquet")


def write_source(folder: Path, files: int = 1, **tables: Sequence[Mapping]) -> str:
    """Write each source table round-robin across ``files`` files. Omitted tables are empty."""
    assert tables.keys() <= SOURCE_TABLES.keys()
    for table in SOURCE_TABLES:
        for index in range(files):
            write_file(
                folder, table, tables.get(table, [])[index::files], f"part-{index}"
            )
    return str(folder)


def make_records(columns: str, *rows: Sequence) -> list[dict]:
    """Convert row tuples to dicts keyed by the space-separated names in ``columns``."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def connect(source: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view over each source table."""
    connection = duckdb.connect()
    for table in SOURCE_TABLES:
        path = Path(source) / f"{table}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {table} AS FROM '{files}'")
    return connection


def sql_rows(source: str, sql: str) -> list[tuple]:
    with connect(source) as connection:
        return connection.sql(sql).fetchall()


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that the rows are equal, ignoring order and allowing a small float tolerance."""
    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_is_close, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, name: str, source: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as reference SQL query ``name``."""
    with connect(source) as connection:
        expected = connection.sql(load_statement(name))
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, types))
        assert_same_rows(df, expected.fetchall())


def new_session(spark: SparkSession, conf: Mapping[str, str]) -> SparkSession:
    """Create a session on the same cluster with isolated temp views and the given config."""
    session = spark.newSession()
    for key, value in conf.items():
        session.conf.set(key, value)
    return session


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _sort_key(row: tuple) -> tuple:
    non_floats = [(v is None, v) for v in row if not isinstance(v, float)]
    return (
        [v is None for v in row],
        non_floats,
        [round(v, 6) for v in row if isinstance(v, float)],
    )


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
