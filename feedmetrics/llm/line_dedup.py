"""Corpus-wide removal of exact and near-duplicate lines."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmetrics.functions.text import pushdown_barrier, trim
from feedmetrics.llm.arrays import mix64, lengths_to_offsets, text_bytes
from feedmetrics.llm.banding import BlockSize, with_cluster_keys
from feedmetrics.llm.shingles import ShingleBag, Shingles, hash_shingles
from feedmetrics.llm.staging import staging
from feedmetrics.llm.tables import (
    bind_once,
    deduplicate_by_key,
    read_corpus_table,
    rewrite_texts,
    unpack_documents,
    sanitize_text,
)
from feedmetrics.operators.lookup import join_lookup
from feedmetrics.sources.workspace import checkpoint


@dataclass(frozen=True)
class CharacterShingles:
    """Jaccard similarity over sets of `width`-character shingles.

    With the default LSH settings, a pair collides in at least one band with probability 99.8% at
    the threshold and 99.99% at a similarity of 0.85.
    """

    threshold: float = 0.8
    width: int = 7
    bands: int = 20
    rows_per_band: int = 6

    def bags(self, texts: pa.Array) -> Iterator[ShingleBag]:
        return self._shingles(texts).bags(weighted=False)

    def signatures(self, texts: pa.Array) -> np.ndarray:
        """Compute MinHash signatures, using odd multipliers to permute the 32-bit hashes."""
        hashes, offsets = self._shingles(texts)
        n_permutations = self.bands * self.rows_per_band
        multipliers = (
            mix64(np.arange(1, n_permutations + 1, dtype=np.uint64)).astype(np.uint32)
            | 1
        )
        permuted = hashes.astype(np.uint32) | 1
        min_hashes = np.empty((n_permutations, len(texts)), np.uint32)
        for multiplier, row in zip(multipliers, min_hashes):
            permuted *= multiplier
            np.minimum.reduceat(permuted, offsets[:-1], out=row)
        return min_hashes.T

    def _shingles(self, texts: pa.Array) -> Shingles:
        joined = str(text_bytes(texts)[0].data, "utf-8")
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4").astype(np.uint64)
        return hash_shingles(
            code_points,
            lengths_to_offsets(pc.utf8_length(texts).to_numpy()),
            self.width,
        )


def find_duplicate_lines(
    docs: DataFrame,
    measure: CharacterShingles = CharacterShingles(),
    block: BlockSize = BlockSize(),
) -> DataFrame:
    """Return doc_id, line_no (zero-based), kept_doc_id and kept_line_no for each duplicate line.

    Texts are split on line feeds, and lines are trimmed of spaces and control characters before
    comparison. In each cluster of directly or transitively matching lines, the first by doc_id and
    line_no is kept. Blank lines are always kept to preserve layout. Lines shorter than a shingle
    match only exact duplicates. Rows with a null doc_id are dropped, and the rest are deduplicated
    by doc_id.
    """
    return _find_duplicate_lines(deduplicate_by_key(docs, "doc_id"), measure, block)


def remove_repeated_lines(
    docs: DataFrame,
    measure: CharacterShingles = CharacterShingles(),
    block: BlockSize = BlockSize(),
    drop_emptied: bool = False,
    list_as: str | None = None,
) -> DataFrame:
    """Remove the lines identified by `find_duplicate_lines`, preserving all document columns.

    The remaining lines keep their order and whitespace, and null texts stay null. With
    `drop_emptied`, a document is dropped if the removal leaves only blank lines. If `list_as` is
    set, a column with that name holds the removed line numbers.
    """
    docs = deduplicate_by_key(docs, "doc_id")
    line_numbers = F.sort_array(F.collect_list("line_no")).alias("change")
    changes = (
        _find_duplicate_lines(docs, measure, block).groupBy("doc_id").agg(line_numbers)
    )
    rewritten = rewrite_texts(docs, changes, _remove_lines)
    if drop_emptied:
        rewritten = rewritten.filter(
            F.col("change").isNull() | F.col("text").rlike(r"\S")
        )
    extra_columns = {list_as: F.coalesce("change", F.array())} if list_as else {}
    return unpack_documents(rewritten, extra_columns)


def _find_duplicate_lines(
    docs: DataFrame, measure: CharacterShingles, block: BlockSize
) -> DataFrame:
    lines = (
        docs.select(
            "doc_id",
            F.posexplode(_split_lines(sanitize_text())).alias("line_no", "text"),
        )
        .select(
            "doc_id", "line_no", pushdown_barrier(trim(F.col("text")).alias("text"))
        )
        .filter(F.col("text") != "")
    )
    line_key = F.struct("doc_id", "line_no")
    with staging(docs.sparkSession, "line-dedup") as tables:
        clustered = tables.store(with_cluster_keys(lines, measure, tables, block))
        clusters = clustered.groupBy("class_key").agg(
            F.min(line_key).alias("kept"), F.count("*").alias("lines")
        )
        duplicates = join_lookup(
            clustered, clusters.filter("lines > 1").drop("lines"), ["class_key"]
        )
        return checkpoint(
            duplicates.filter(line_key != F.col("kept")).select(
                "doc_id",
                "line_no",
                F.col("kept.doc_id").alias("kept_doc_id"),
                F.col("kept.line_no").alias("kept_line_no"),
            )
        )


def _split_lines(text: Column) -> Column:
    return F.split(text, "\n")


def _remove_lines(text: Column, removed: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        line_numbers = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), removed)
        return F.array_join(
            F.transform(line_numbers, lambda line_no: lines[line_no]), "\n"
        )

    return bind_once(_split_lines(text), join_remaining_lines)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all documents with exact and near duplicates of earlier corpus lines removed."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    n_removed = F.size("removed_lines").cast("bigint")
    return remove_repeated_lines(docs, list_as="removed_lines").withColumn(
        "n_removed", n_removed
    )
