"""Import delivered files into the `feed_lines` table, the input to most other jobs.

Each import adds one `import_no=N` partition. Alongside the lines, it contains a manifest at
`_import/files` with each file's path, status, problem and line count. The partition is written to a
hidden staging directory and then renamed, so the lines and the manifest become visible together.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmetrics.operators.lookup import join_lookup, broadcast_if_small
from feedmetrics.operators.ordering import with_running_total
from feedmetrics.sources.deliveries import UnpackedDeliveries, read_deliveries, unpacked
from feedmetrics.sources.storage import StoragePath, validate_no_path_overlap
from feedmetrics.sources.tables import (
    read_table,
    create_small_dataframe,
    table_path,
    write_table,
)
from feedmetrics.sources.workspace import new_scratch_path

_IMPORT, _FILES = "import_no=", "_import/files"
_FILES_SCHEMA = """
    file_id bigint, path string, modified_at timestamp_ntz, status string, problem string,
    line_count bigint, last_line_id bigint"""
_LINE_COLUMNS = ("file_id", "line_no", "sender", "feed_date", "received_at", "line")


def import_deliveries(deliveries: DataFrame, data_dir: str) -> int:
    """Append lines from files not yet in the import log and return the number of lines added.

    New files are detected regardless of modification time. Their lines get the next available IDs
    in arrival order, and previously assigned IDs never change.
    """
    spark = deliveries.sparkSession
    table_dir = StoragePath(spark, table_path(data_dir, "feed_lines"))
    previous_imports = _list_previous_imports(table_dir)
    import_log = read_import_log(spark, data_dir)
    if previous_imports:
        join_keys = ["file_id", "path"]
        new_files = broadcast_if_small(
            deliveries.select(*join_keys, "modified_at").join(
                import_log, join_keys, "anti"
            )
        )
        if new_files.isEmpty():
            return 0
        # Filter on modification time to avoid reading files that predate the oldest new file.
        min_modified_at = new_files.agg(F.min("modified_at").cast("string")).first()[0]
        is_before_cutoff = F.col("modified_at") < F.lit(min_modified_at).cast(
            "timestamp_ntz"
        )
        recent_files = deliveries.filter(
            F.col("modified_at").isNull() | ~is_before_cutoff
        )
        deliveries = recent_files.join(new_files, join_keys, "semi")

    staging_dir = table_dir / f"_draft-{uuid4().hex}"
    with unpacked(deliveries) as batch:
        lines_added = _write_import(
            batch,
            str(staging_dir),
            import_log.agg(F.max("last_line_id")).first()[0] or 0,
        )
    staging_dir.rename(table_dir / f"{_IMPORT}{max(previous_imports, default=-1) + 1}")
    return lines_added


def import_files(spark: SparkSession, input_path: str, data_dir: str) -> int:
    """Run `import_deliveries` on the files in `input_path` and its subdirectories."""
    validate_no_path_overlap(spark, input_path, table_path(data_dir, "feed_lines"))
    return import_deliveries(read_deliveries(spark, input_path), data_dir)


def read_import_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all files submitted for import, with `problem` set for skipped or corrupt files."""
    table_dir = StoragePath(spark, table_path(data_dir, "feed_lines"))
    manifest_paths = [
        f"{table_dir}/{_IMPORT}{import_no}/{_FILES}"
        for import_no in _list_previous_imports(table_dir)
    ]
    if not manifest_paths:
        return create_small_dataframe(spark, [], _FILES_SCHEMA)
    return spark.read.schema(_FILES_SCHEMA).parquet(*manifest_paths)


def _list_previous_imports(table_dir: StoragePath) -> list[int]:
    names = [name for name in table_dir.sizes() if not name.startswith(("_", "."))]
    if not all(name.startswith(_IMPORT) for name in names):
        raise ValueError(
            f"{table_dir} holds lines that no import wrote; use a new data folder"
        )
    return [int(name.removeprefix(_IMPORT)) for name in names]


def _write_import(
    batch: UnpackedDeliveries, output_dir: str, max_existing_id: int
) -> int:
    """Write the lines and manifest, deriving IDs from per-file offsets to avoid sorting lines."""
    modified_day = F.unix_date(F.col("modified_at").cast("date"))
    sort_cols = ["modified_at", "path", "file_id"]
    running_totals = with_running_total(
        batch.files, [], sort_cols, F.col("line_count"), band=modified_day
    )
    last_line_id = (F.col("running_total") + max_existing_id).alias("last_line_id")
    manifest = write_table(
        running_totals.select(*batch.files.columns, last_line_id),
        f"{output_dir}/{_FILES}",
    )

    id_offsets = manifest.select(
        "file_id", F.expr("last_line_id - line_count AS id_offset")
    )
    line_id = (F.col("id_offset") + F.col("line_no")).alias("line_id")
    lines = join_lookup(batch.lines, id_offsets, ["file_id"]).select(
        line_id, *_LINE_COLUMNS
    )
    lines.write.mode("append").parquet(output_dir)
    return manifest.agg(F.sum("line_count")).first()[0] or 0


def import_feed_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Import delivered files into `feed_lines` in a separate data directory and return the table."""
    output = output or new_scratch_path(spark, "tables")
    import_deliveries(read_table(spark, data_dir, "feed_files"), output)
    return read_table(spark, output, "feed_lines")
