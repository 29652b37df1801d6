"""Read the Parquet input tables and write plain Parquet output."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedmetrics.operators.validation import get_accepted_lines
from feedmetrics.session import overridden

SCHEMAS = {
    "feed_lines": """
        line_id bigint, file_id bigint, line_no bigint, sender string, feed_date date,
        received_at timestamp_ntz, line string""",
    "line_fixes": "fix_id bigint, line_id bigint, fixed_at timestamp_ntz, line string",
    "store_records": """
        record_id bigint, store_id string, region string, visitors bigint, daily_revenue bigint,
        opening_date date, business_date date, sent_at timestamp_ntz""",
    "store_register": "store_id string, region string, opening_date date, updated_at timestamp_ntz",
    "region_subtotals": """
        subtotal_id bigint, region string, total_visitors bigint, store_count bigint,
        business_date date, sent_at timestamp_ntz""",
    "report_lines": """
        report_line_id bigint, site_id bigint, run_id bigint, finished_at timestamp_ntz,
        file_index int, line_no bigint, line string""",
    "region_routes": "region string, route int",
    "feed_files": "file_id bigint, path string, modified_at timestamp_ntz, content binary",
}

# A task that writes to more partitions than this falls back to sorting its remaining rows.
_OPEN_FILES_PER_TASK = 64


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding a schema inference job."""
    schema = StructType.fromDDL(SCHEMAS[table_name])
    return (
        spark.read.schema(schema)
        .parquet(table_path(data_dir, table_name))
        .select(*schema.names)
    )


def read_accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `feed_lines` rows that pass validation, with their parsed fields."""
    return get_accepted_lines(read_table(spark, data_dir, "feed_lines"))


def write_table(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    *,
    is_sorted: bool = False,
) -> DataFrame:
    """Overwrite a Parquet table and return a DataFrame that reads the new files.

    Each task keeps one file open per output partition instead of first sorting by partition.
    Set `is_sorted` if the rows are already sorted by partition and their order must be preserved.
    """
    max_writers = 0 if is_sorted else _OPEN_FILES_PER_TASK
    conf = (
        {"spark.sql.maxConcurrentOutputFileWriters": str(max_writers)}
        if partition_by
        else {}
    )
    with overridden(rows.sparkSession, conf):
        rows.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
            path, partitionBy=[*partition_by] or None
        )
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few tuples, using Arrow so the executors do not need Python."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
