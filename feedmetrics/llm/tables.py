"""Corpus table loading and transformations shared by all operators."""

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmetrics.operators.lookup import broadcast_if_small
from feedmetrics.sources.tables import table_path
from feedmetrics.sources.workspace import checkpoint

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
}

# Minimum on-disk size that justifies a separate task.
_MIN_TASK_BYTES = 2**20

_log = logging.getLogger(__name__)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with all its columns, which should include those listed in `SCHEMAS`."""
    return _repartition_if_needed(spark.read.parquet(table_path(data_dir, name)))


def _repartition_if_needed(df: DataFrame) -> DataFrame:
    """Deal the rows out anew if the table has too few row groups to keep half of the cores busy.

    A row group is read by one task, however large it is. Counting those tasks reads no column.
    """
    file_size = df.metadataColumn("_metadata")["file_size"].alias("size")
    task_files = df.select(F.spark_partition_id().alias("task"), file_size).distinct()
    n_tasks, total_bytes = task_files.agg(
        F.count_distinct("task"), F.sum_distinct("size")
    ).first()
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    target_partitions = min(n_cores, (total_bytes or 0) // _MIN_TASK_BYTES)
    return (
        checkpoint(df.repartition(target_partitions))
        if 2 * n_tasks < target_partitions
        else df
    )


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def digest(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest of a text."""
    return F.unhex(F.sha2(text, 256))


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per non-null `key`, logging a warning if any rows are dropped.

    Duplicates are resolved by row content, so the result is deterministic. If all keys are unique
    and non-null, the input is returned unchanged after a single scan of the key column.
    """
    invalid_keys = (
        df.groupBy(key).count().filter(F.col(key).isNull() | (F.col("count") > 1))
    )
    n_dropped = invalid_keys.agg(F.sum("count") - F.count(key)).first()[0]
    if not n_dropped:
        return df
    _log.warning("leaving out %d rows whose %s is null or repeated", n_dropped, key)
    row = F.struct("*")
    packed = df.filter(F.col(key).isNotNull()).select(key, row.alias("row"))
    deduplicated = packed.groupBy(key).agg(
        F.max_by("row", F.to_json("row")).alias("row")
    )
    return deduplicated.select("row.*")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once so Spark does not recompute it in lambdas."""
    return F.transform(F.array(value), func)[0]


def rewrite_texts(
    docs: DataFrame, changes: DataFrame, rewrite: Callable[[Column, Column], Column]
) -> DataFrame:
    """Apply `rewrite(text, change)` to the documents listed in `changes` (doc_id, change).

    Returns every document as a `doc` struct, which avoids column name collisions, along with its
    `change`, if any, and its new `text`.
    """
    packed = docs.select("doc_id", F.struct("*").alias("doc"))
    joined = packed.join(broadcast_if_small(changes), "doc_id", "left")
    text = F.col("doc.text").cast("string")
    change = F.col("change")
    new_text = F.when(change.isNull(), text).otherwise(rewrite(text, change))
    return joined.select("doc", "change", new_text.alias("text"))


def unpack_documents(
    df: DataFrame, extra_columns: Mapping[str, Column] | None = None
) -> DataFrame:
    """Flatten the output of `rewrite_texts`, updating `text` and, if present, `n_chars`."""
    schema = df.schema["doc"].dataType
    columns = {name: F.col("doc")[name] for name in schema.names}
    columns["text"] = F.col("text")
    if "n_chars" in columns:
        length = F.length("text").cast(schema["n_chars"].dataType)
        columns["n_chars"] = F.when(
            F.col("change").isNull(), columns["n_chars"]
        ).otherwise(length)
    columns |= extra_columns or {}
    return df.select(*(column.alias(name) for name, column in columns.items()))
