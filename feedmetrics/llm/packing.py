"""Pack documents into training sequences using best-fit decreasing bin packing."""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmetrics.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    iter_text_chunks,
)
from feedmetrics.llm.tables import deduplicate_by_key, read_corpus_table, sanitize_text
from feedmetrics.llm.words import BYTE_BPE_FILE, CHUNK_BYTES, byte_bpe, read_vocabulary
from feedmetrics.sources.workspace import distribute_package

CONTEXT_LENGTH = 2048

_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)
_ID_TYPE = np.dtype("<u4")


def pack_documents(
    docs: DataFrame,
    window: int = CONTEXT_LENGTH,
    end_id: int = 1,
    tokenizer_path: str | None = None,
    docs_per_shard: int = 4096,
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most `window` tokens.

    `end_id` is appended to each document's token ids, so a null or empty text yields one token.
    Only documents longer than `window` are split, into full-length chunks and a remainder. Rows
    with a null doc_id are dropped, and the rest are deduplicated by doc_id.

    Returns one row per chunk: doc_id, start (in the document), length, doc_tokens, ids (unsigned
    little-endian 32-bit integers), sequence_id and offset (in the sequence, without gaps).

    Chunks are hash-partitioned into shards of about `docs_per_shard` documents. Each shard is
    packed independently, longest chunk first with ties broken by doc_id, so the result does not
    depend on input partitioning. Sequence ids are unique but not consecutive.
    """
    if window < 1:
        raise ValueError("a window must hold at least one token")
    distribute_package(docs.sparkSession)
    definition = read_vocabulary(tokenizer_path, BYTE_BPE_FILE)
    docs = deduplicate_by_key(docs, "doc_id")
    n_shards = docs.count() // docs_per_shard + 1
    n_partitions = min(
        n_shards, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return (
        docs.select(F.col("doc_id").cast("bigint"), sanitize_text().alias("text"))
        .mapInArrow(
            partial(_tokenize_and_chunk, definition, window, end_id), _PIECES_SCHEMA
        )
        .withColumn("shard", F.pmod(F.xxhash64("doc_id", "start"), F.lit(n_shards)))
        .repartitionById(n_partitions, (F.col("shard") % n_partitions).cast("int"))
        .sortWithinPartitions("shard", F.desc("length"), "doc_id", "start")
        .mapInArrow(
            partial(_pack_chunks, window, n_shards),
            f"{_PIECES_SCHEMA}, sequence_id bigint, offset bigint",
        )
    )


def assemble_sequences(
    chunks: DataFrame, window: int = CONTEXT_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Build one row per sequence: sequence_id, doc_ids, offsets, n_tokens, n_padding and ids.

    Sequences are padded to `window`, except those whose length is a power of two.
    """
    sorted_chunks = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = chunks.groupBy("sequence_id").agg(
        sorted_chunks.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    padding = F.when(F.bit_count("n_tokens") == 1, 0).otherwise(
        window - F.col("n_tokens")
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, chunk_ids: F.concat(acc, chunk_ids)
    )
    n_bytes = ((F.col("n_tokens") + padding) * _ID_TYPE.itemsize).cast("int")
    return sequences.select(
        "sequence_id",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
        "n_tokens",
        padding.alias("n_padding"),
        F.rpad(ids, n_bytes, F.lit(np.array(pad_id, _ID_TYPE).tobytes())).alias("ids"),
    )


def build_packing_manifest(chunks: DataFrame) -> DataFrame:
    """Return each chunk's sequence and offset, replacing its token ids with a CRC32 checksum."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


class BestFitBins:
    """Bins indexed by remaining capacity, with O(log window) best-fit lookup.

    Leaf c of the segment tree holds c if any bin has exactly that remaining capacity, and 0
    otherwise. Each internal node holds the maximum of its children.
    """

    def __init__(self, window: int) -> None:
        self._window, self._opened = window, 0
        self._first_leaf = 1 << window.bit_length()
        self._tree = [0] * (2 * self._first_leaf)
        self._with_room = defaultdict(list)

    def place(self, length: int) -> tuple[int, int]:
        """Assign a chunk to the best-fitting bin and return the bin id and the offset within it."""
        if self._tree[1] >= length:
            capacity = self._tightest(length)
            bin_id = self._with_room[capacity].pop()
            self._refresh(capacity)
        else:
            capacity, bin_id = self._window, self._opened
            self._opened += 1
        if capacity > length:
            self._with_room[capacity - length].append(bin_id)
            self._refresh(capacity - length)
        return bin_id, self._window - capacity

    def _tightest(self, length: int) -> int:
        node = 1
        while node < self._first_leaf:
            node = 2 * node if self._tree[2 * node] >= length else 2 * node + 1
        return self._tree[node]

    def _refresh(self, capacity: int) -> None:
        node = self._first_leaf + capacity
        self._tree[node] = capacity if self._with_room[capacity] else 0
        while node := node // 2:
            self._tree[node] = max(self._tree[2 * node], self._tree[2 * node + 1])


def _tokenize_and_chunk(
    definition: bytes, window: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        doc_ids = batch["doc_id"]
        for texts in iter_text_chunks(batch["text"], CHUNK_BYTES):
            encoded = byte_bpe(definition).encode(texts)
            text_offsets = encoded.offsets.to_numpy().astype(np.int64)
            ids = np.insert(encoded.values.to_numpy(), text_offsets[1:], end_id).astype(
                _ID_TYPE
            )
            doc_tokens = np.diff(text_offsets) + 1

            chunk_offsets = lengths_to_offsets(-(-doc_tokens // window))
            doc_indices = offsets_to_parent_indices(chunk_offsets)
            start = (np.arange(len(doc_indices)) - chunk_offsets[doc_indices]) * window
            length = np.minimum(doc_tokens[doc_indices] - start, window)
            byte_offsets = (lengths_to_offsets(length) * _ID_TYPE.itemsize).astype(
                np.int32
            )
            buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.take(doc_indices),
                    "start": start,
                    "length": length,
                    "doc_tokens": doc_tokens[doc_indices],
                    "ids": pa.Array.from_buffers(
                        pa.binary(), len(doc_indices), buffers
                    ),
                }
            )
            doc_ids = doc_ids[len(texts) :]


def _pack_chunks(
    window: int, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    current_shard = bins = None
    for batch in batches:
        sequence_ids, offsets = [], []
        for shard, length in zip(
            batch["shard"].to_pylist(), batch["length"].to_pylist()
        ):
            if shard != current_shard:
                current_shard, bins = shard, BestFitBins(window)
            bin_id, offset = bins.place(length)
            sequence_ids.append(bin_id * shards + shard)
            offsets.append(offset)
        yield (
            batch.drop_columns("shard")
            .append_column("sequence_id", pa.array(sequence_ids, pa.int64()))
            .append_column("offset", pa.array(offsets, pa.int64()))
        )


def packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus and return a manifest mapping document tokens to sequence positions."""
    return build_packing_manifest(
        pack_documents(read_corpus_table(spark, data_dir, "documents"))
    )
