"""Helpers for building small test inputs and comparing results."""

import math
from collections.abc import Iterable, Mapping, Sequence
from contextlib import AbstractContextManager
from datetime import date, datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedmetrics.catalog import Query, load_expected_sql
from feedmetrics.operators.validation import get_accepted_lines
from feedmetrics.session import build_session
from feedmetrics.sources.storage import StoragePath
from feedmetrics.sources.tables import SCHEMAS, create_small_dataframe, table_path

DAY = date(2024, 1, 10)
ARRIVAL_TIME = datetime(2024, 1, 11, 6)

_DUCKDB_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def build_local_session(checkpoint_dir: str) -> SparkSession:
    session = build_session(
        "feedmetrics-tests",
        {
            # Allow two attempts per task so that retries can be tested.
            "spark.master": "local[*,2]",
            "spark.checkpoint.dir": checkpoint_dir,
            "spark.driver.memory": "4g",
            # Test inputs are too small to benefit from the JVM's optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def table(spark: SparkSession, name: str, rows: Sequence[tuple]) -> DataFrame:
    return create_small_dataframe(spark, rows, SCHEMAS[name])


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write all input tables to `data_dir` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), table_path(str(data_dir), name), 500
        )
    return str(data_dir)


def feed(spark: SparkSession, lines: Iterable[str]) -> DataFrame:
    """Build a `feed_lines` DataFrame for a single source file, with IDs starting at 1."""
    rows = [
        (i, 1, i, "relay", DAY, ARRIVAL_TIME, line) for i, line in enumerate(lines, 1)
    ]
    return table(spark, "feed_lines", rows)


def accepted(spark: SparkSession, lines: Iterable[str]) -> DataFrame:
    return get_accepted_lines(feed(spark, lines))


def line(store: str = "S1", region: str = "North", visitors: object = 5) -> str:
    return f"{store},{region},{visitors},25,2020-01-15"


def sorted_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Return sorted tuples, nulls first. Ignore float values so rounding cannot affect order."""
    collected_rows = rows.collect() if isinstance(rows, DataFrame) else rows

    def sort_key(row: tuple) -> list:
        return [
            (True,) if isinstance(cell, float) else (cell is not None, cell)
            for cell in row
        ]

    return sorted(map(tuple, collected_rows), key=sort_key)


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    actual_sorted = sorted_rows(actual)
    expected_sorted = sorted_rows(expected)
    for actual_row, expected_row in zip(actual_sorted, expected_sorted):
        rows_match = actual_row == expected_row or all(
            (
                math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
                if isinstance(a, float) and isinstance(b, float)
                else a == b
            )
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"{actual_row} is not {expected_row}"
    assert len(actual_sorted) == len(
        expected_sorted
    ), f"{len(actual_sorted)} rows instead of {len(expected_sorted)}"


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(table_path(data_dir, name)).create_view(name)
    return connection


def expected_rows(query: Query, data_dir: str) -> list[tuple]:
    """Run the query's reference SQL in DuckDB and return the rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(load_expected_sql(query)).fetchall()


def assert_matches_sql(spark: SparkSession, query: Query, data_dir: str) -> None:
    """Assert that the query's column names, types and rows match its reference SQL."""
    actual_df = query(spark, data_dir)
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(load_expected_sql(query))
        types = [
            _DUCKDB_TYPES.get(str(dtype), str(dtype).lower())
            for dtype in expected.types
        ]
        assert actual_df.dtypes == list(zip(expected.columns, types))
        assert_same_rows(actual_df, expected.fetchall())


def read_visible_files(directory: Path) -> dict[str, str]:
    """Return file contents by name, skipping hidden files (prefixed with `_` or `.`)."""
    files = (
        file for file in directory.iterdir() if not file.name.startswith(("_", "."))
    )
    return {file.name: file.read_bytes().decode() for file in sorted(files)}


def list_parquet_files(directory: Path) -> set[Path]:
    """Recursively list the Parquet files in a directory."""
    return set(directory.rglob("*.parquet"))


class Stop(Exception):
    """Raised to simulate the application being killed."""


def fail_at_version(version: int, *, committed: bool = False) -> AbstractContextManager:
    """Raise `Stop` just before this table version is committed, or just after if `committed`."""
    original_create = StoragePath.create

    def create_or_fail(path: StoragePath, text: str) -> None:
        is_target_manifest = str(path).endswith(f"/_versions/{version}")
        if committed or not is_target_manifest:
            original_create(path, text)
        if is_target_manifest:
            raise Stop

    return patch.object(StoragePath, "create", create_or_fail)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
