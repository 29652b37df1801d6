"""Exact deduplication by three-stage aggregation, using only built-in Spark functions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmetrics.functions.text import pushdown_barrier
from feedmetrics.llm.staging import staging
from feedmetrics.llm.tables import deduplicate_by_key, read_corpus_table
from feedmetrics.operators.lookup import join_lookup
from feedmetrics.sources.workspace import checkpoint

_WHITE_SPACE = " \t\n\v\f\r"

DUPLICATE_GROUPS_SQL = r"""
WITH normalised AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY content ORDER BY n_chars DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       doc_id = keep_id AS kept,
       sha256(content) AS text_sha256
FROM normalised
"""


def _sha256(content: Column) -> Column:
    return F.sha2(content, 256)


def group_copies(
    docs: DataFrame, salts: int = 64, digest: Callable[[Column], Column] = _sha256
) -> DataFrame:
    """Group documents whose text is identical after removing ASCII whitespace.

    Returns doc_id, keep_id, group_size, kept and digest for every document. Each group keeps the
    longest original text, with ties broken by smallest id. Null, empty and blank texts form one
    group. Rows with a null id are dropped, and the rest are deduplicated by id.

    To limit skew, rows are aggregated within each task, then by digest and salt, then across salts.
    Even a group present in every task sends a single reducer only tasks / `salts` rows in the first
    shuffle and `salts` rows in the second. Every stage compares the full content, so a `digest`
    collision never produces false duplicates.
    """
    normalised = _contents(deduplicate_by_key(docs, "doc_id"))
    normalised = normalised.select(
        "*", pushdown_barrier(digest(F.col("content")).alias("digest"))
    )
    with staging(docs.sparkSession, "exact-dedup") as tables:
        groups = tables.store(
            _drop_content_unless_collision(_aggregate_duplicates(normalised, salts))
        )
        singletons = checkpoint(
            groups.filter("group_size = 1").select("keep_id", "group_size", "digest")
        )
        duplicate_groups = groups.filter("group_size > 1")
        if duplicate_groups.filter(F.col("rival_content").isNotNull()).isEmpty():
            duplicates = join_lookup(
                normalised.select("doc_id", "digest"), duplicate_groups, ["digest"]
            )
        else:
            duplicates = join_lookup(
                normalised.drop("rank"), duplicate_groups, ["digest"]
            ).filter(
                F.col("rival_content").isNull()
                | (F.col("rival_content") == F.col("content"))
            )
    columns = [
        "doc_id",
        "keep_id",
        "group_size",
        F.expr("doc_id = keep_id AS kept"),
        "digest",
    ]
    return (
        singletons.withColumn("doc_id", F.col("keep_id"))
        .select(columns)
        .union(duplicates.select(columns))
    )


def _contents(docs: DataFrame) -> DataFrame:
    """Remove whitespace from each text and add a rank that sorts the document to keep first."""
    text = content = F.coalesce(F.col("text").cast("string"), F.lit(""))
    for character in _WHITE_SPACE:
        content = F.replace(content, F.lit(character))
    rank = F.struct((-F.length(text)).alias("shortness"), "doc_id")
    return docs.select("doc_id", content.alias("content"), rank.alias("rank"))


def _aggregate_duplicates(normalised: DataFrame, salts: int) -> DataFrame:
    # The salt is constant per partition, so the first partial aggregation deduplicates map-side.
    salted = normalised.withColumn("salt", F.spark_partition_id() % salts)
    partial_aggregates = salted.groupBy("digest", "content", "salt").agg(
        F.min("rank").alias("rank"), F.count("*").alias("group_size")
    )
    return (
        partial_aggregates.repartition("digest")
        .groupBy("digest", "content")
        .agg(
            F.min("rank")["doc_id"].alias("keep_id"),
            F.sum("group_size").alias("group_size"),
        )
    )


def _drop_content_unless_collision(groups: DataFrame) -> DataFrame:
    """Drop the content unless it is needed to resolve a digest collision between groups."""
    has_collision = F.expr("count(*) OVER (PARTITION BY digest) > 1")
    collision_content = F.when(has_collision, F.col("content")).alias("rival_content")
    return groups.select("digest", "keep_id", "group_size", collision_content)


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the canonical document id and duplicate group size for every document."""
    groups = group_copies(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumnRenamed("digest", "text_sha256")
