"""Near-duplicate document detection using ProbMinHash over weighted word shingles.

See Ertl, "ProbMinHash: A Class of Locality-Sensitive Hash Algorithms for the (Probability) Jaccard
Similarity" (2020), and Moulton and Jiang, "Maximally Consistent Sampling and the Jaccard Index of
Probability Distributions" (2018).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from feedmetrics.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
)
from feedmetrics.llm.banding import BlockSize, with_cluster_keys
from feedmetrics.llm.shingles import ShingleBag, hash_shingles
from feedmetrics.llm.staging import staging
from feedmetrics.llm.tables import deduplicate_by_key, read_corpus_table, sanitize_text
from feedmetrics.operators.lookup import join_lookup, broadcast_if_small
from feedmetrics.sources.workspace import checkpoint


@dataclass(frozen=True)
class WordShingles:
    """Probability Jaccard similarity over frequency-weighted `width`-word shingles.

    Weights are log-scaled so that a single phrase repeated in two unrelated texts does not make
    them similar. Texts are lowercased and split on whitespace. With the default LSH settings, a
    pair at the threshold collides in at least one band with probability 99.99%.
    """

    threshold: float = 0.8
    width: int = 5
    bands: int = 32
    rows_per_band: int = 6

    def bags(self, texts: pa.Array) -> Iterator[ShingleBag]:
        words = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(pc.utf8_lower(texts)))
        encoded = words.flatten().cast(pa.large_binary()).dictionary_encode()
        vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        word_hashes = hashes[encoded.indices.to_numpy()]
        return hash_shingles(word_hashes, words.offsets.to_numpy(), self.width).bags(
            weighted=True
        )

    def signatures(self, texts: pa.Array) -> np.ndarray:
        return prob_min_hash([*self.bags(texts)], self.bands * self.rows_per_band)


def prob_min_hash(
    bags: Sequence[ShingleBag], n_registers: int, arrivals_per_batch: int = 2**18
) -> np.ndarray:
    """Compute each bag's ProbMinHash signature: the earliest-arriving shingle in each register.

    Each shingle is a Poisson process, seeded by its hash and with its weight as the rate, whose
    arrivals are assigned to random registers. A process stops once its arrival time reaches the
    maximum over its bag's registers, since it can no longer update any of them. Most shingles of a
    long text stop after their first arrival.
    """
    shingles = np.concatenate([bag.shingles for bag in bags])
    rates = np.concatenate([bag.weights for bag in bags])
    bag_indices = offsets_to_parent_indices(
        lengths_to_offsets([len(bag.shingles) for bag in bags])
    )
    min_times = np.full(len(bags) * n_registers, np.inf)
    signatures = np.zeros(len(bags) * n_registers, np.uint64)

    elapsed, n_drawn = np.zeros(len(shingles)), 0
    while len(shingles):
        batch_size = max(min(n_drawn // 2, arrivals_per_batch // len(shingles)), 1)
        counters = np.arange(n_drawn + 1, n_drawn + batch_size + 1, dtype=np.uint64)[
            :, None
        ]
        bits = mix64(shingles + counters * GOLDEN_GAMMA).view(np.int64)
        wait_times = -np.log(((bits & 0xFFFFFFFFFF) + 0.5) * 2.0**-40)
        # Accumulate sequentially so that floating-point results do not depend on the batch size.
        wait_times[0] += elapsed
        for row in range(1, batch_size):
            wait_times[row] += wait_times[row - 1]
        arrival_times = (wait_times / rates).ravel()
        registers = (
            bag_indices * n_registers
            + ((((bits >> 40) & 0xFFFFFF) * n_registers) >> 24)
        ).ravel()
        np.minimum.at(min_times, registers, arrival_times)
        (min_indices,) = (arrival_times == min_times[registers]).nonzero()
        signatures[registers[min_indices]] = shingles[min_indices % len(shingles)]

        stop_limits = min_times.reshape(-1, n_registers).max(axis=1)
        (active,) = (
            arrival_times[-len(shingles) :] < stop_limits[bag_indices]
        ).nonzero()
        shingles = shingles[active]
        rates = rates[active]
        bag_indices = bag_indices[active]
        elapsed = wait_times[-1][active]
        n_drawn = n_drawn + batch_size
    return signatures.reshape(-1, n_registers)


def group_near_copies(
    docs: DataFrame,
    measure: WordShingles = WordShingles(),
    block: BlockSize = BlockSize(),
) -> DataFrame:
    """Cluster documents that are near duplicates, either directly or transitively.

    Returns one row per document: doc_id, class_id (the cluster's smallest doc_id), class_size and
    kept (whether doc_id equals class_id). Each match is verified by exact full-text similarity.

    A text with fewer words than a shingle matches only texts with the same words, so null, empty
    and blank texts form one cluster. Rows with a null doc_id are dropped, and the rest are
    deduplicated by doc_id.
    """
    return _cluster_documents(deduplicate_by_key(docs, "doc_id"), measure, block)


def drop_near_duplicates(
    docs: DataFrame,
    measure: WordShingles = WordShingles(),
    block: BlockSize = BlockSize(),
) -> DataFrame:
    """Return the documents that `group_near_copies` marks as kept, preserving all columns."""
    docs = deduplicate_by_key(docs, "doc_id")
    duplicate_ids = (
        _cluster_documents(docs, measure, block).filter(~F.col("kept")).select("doc_id")
    )
    packed = docs.select("doc_id", F.struct("*").alias("doc"))
    return packed.join(broadcast_if_small(duplicate_ids), "doc_id", "left_anti").select(
        "doc.*"
    )


def _cluster_documents(
    docs: DataFrame, measure: WordShingles, block: BlockSize
) -> DataFrame:
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    with staging(docs.sparkSession, "near-dedup") as tables:
        clustered = tables.store(with_cluster_keys(texts, measure, tables, block))
        clusters = clustered.groupBy("class_key").agg(
            F.min("doc_id").alias("class_id"), F.count("*").alias("class_size")
        )
        class_id = F.coalesce("class_id", "doc_id")
        return checkpoint(
            join_lookup(
                clustered, clusters.filter("class_size > 1"), ["class_key"], "left"
            ).select(
                "doc_id",
                class_id.alias("class_id"),
                F.coalesce("class_size", F.lit(1)).alias("class_size"),
                (class_id == F.col("doc_id")).alias("kept"),
            )
        )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether the document is kept."""
    return group_near_copies(read_corpus_table(spark, data_dir, "documents"))
