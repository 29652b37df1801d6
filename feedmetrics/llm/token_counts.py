"""Exact token counts, updated incrementally after edits without re-encoding whole documents."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from feedmetrics.llm.arrays import lengths_to_offsets, iter_text_chunks
from feedmetrics.llm.tables import deduplicate_by_key, read_corpus_table, sanitize_text
from feedmetrics.llm.words import (
    BYTE_BPE_FILE,
    CHUNK_BYTES,
    ByteBpe,
    byte_bpe,
    read_vocabulary,
)
from feedmetrics.sources.workspace import distribute_package

# Pre-token runs per leaf: the initial size, and the maximum allowed after edits.
_LEAF_WORDS, _MOST_LEAF_WORDS = 24, 96

_COUNTED_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "n_tokens": pa.int64(),
        "tree": pa.binary(),
    }
)
_EDIT_METRICS = ("n_tokens_before", "n_edits", "n_chars_reencoded")
_EDITED_SCHEMA = pa.schema(
    [*_COUNTED_SCHEMA, *((name, pa.int64()) for name in _EDIT_METRICS)]
)


def count_tokens(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Encode each full text once and return doc_id, text, n_tokens and the `tree` for later edits.

    Null texts become empty and have no tokens. Rows with a null doc_id are dropped, and the rest
    are deduplicated by doc_id. The result can be persisted and passed to `apply_edits` later.
    """
    distribute_package(docs.sparkSession)
    definition = read_vocabulary(tokenizer_path, BYTE_BPE_FILE)
    return (
        deduplicate_by_key(docs, "doc_id")
        .select(F.col("doc_id").cast("bigint"), sanitize_text().alias("text"))
        .mapInArrow(
            partial(_build_trees, definition), from_arrow_schema(_COUNTED_SCHEMA)
        )
    )


def apply_edits(
    counted_docs: DataFrame, edits: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Apply edits to the output of `count_tokens`, re-encoding only the affected segments.

    An edit (doc_id, edit_no, start, n_deleted, inserted) replaces `n_deleted` code points at
    `start` with `inserted`. Edits are sorted by those columns, nulls first, and each is applied to
    the result of the previous one; duplicate edits are not removed. Offsets are clamped to the
    text bounds, and nulls are treated as 0 or an empty string. Edits to unknown documents are
    ignored.

    Returns all documents with the `count_tokens` columns, ready for more edits, plus
    n_tokens_before, n_edits and n_chars_reencoded. Each task processes one document at a time and
    streams its edits.
    """
    distribute_package(counted_docs.sparkSession)
    definition = read_vocabulary(tokenizer_path, BYTE_BPE_FILE)
    sort_columns = ["edit_no", "start", "n_deleted", "inserted"]
    valid_edits = edits.where(F.col("doc_id").isNotNull()).select(
        "doc_id", *sort_columns
    )
    return (
        counted_docs.select("doc_id", "text", "tree")
        .unionByName(valid_edits, allowMissingColumns=True)
        .repartition("doc_id")
        .sortWithinPartitions("doc_id", F.col("tree").isNull(), *sort_columns)
        .mapInArrow(
            partial(_edit_batches, definition), from_arrow_schema(_EDITED_SCHEMA)
        )
    )


class TokenTree:
    """A segment tree whose leaves are runs of whole pre-tokens, in text order.

    Node 1 is the root, and node n has children 2n and 2n + 1. Each node stores the code point and
    token counts of its subtree. Leaves may be empty.
    """

    def __init__(self, char_counts: list[int], token_counts: list[int]) -> None:
        self._chars = char_counts
        self._tokens = token_counts

    @classmethod
    def of_leaves(
        cls, char_counts: Sequence[int], token_counts: Sequence[int]
    ) -> TokenTree:
        return cls(_build_sum_tree(char_counts), _build_sum_tree(token_counts))

    @classmethod
    def from_bytes(cls, data: bytes) -> TokenTree:
        return cls(*np.frombuffer(data, "<u4").reshape(2, -1).tolist())

    def to_bytes(self) -> bytes:
        return np.array([self._chars, self._tokens], "<u4").tobytes()

    @property
    def n_tokens(self) -> int:
        return self._tokens[1]

    def replace(
        self, text: str, start: int, end: int, inserted: str, tokenizer: ByteBpe
    ) -> int:
        """Update the counts for replacing `text[start:end]` with `inserted`.

        Returns the number of code points re-encoded.
        """
        # Word boundaries depend on both adjacent characters, so widen the range by one each way.
        first, region_start = self._leaf_at(max(start - 1, 0))
        last, last_start = self._leaf_at(max(min(end, len(text) - 1), 0))
        region = (
            text[region_start:start]
            + inserted
            + text[end : last_start + self._chars[last]]
        )

        words = tokenizer.WORD_BOUNDARY.split(region)
        n_leaves = last - first + 1
        leaf_size = -(-len(words) // n_leaves)
        if leaf_size > _MOST_LEAF_WORDS:
            leaf_size = _LEAF_WORDS
        segments = [
            "".join(words[i : i + leaf_size]) for i in range(0, len(words), leaf_size)
        ]
        segments += [""] * (n_leaves - len(segments))
        char_counts = [*map(len, segments)]
        token_counts = [*map(tokenizer.count, segments)]

        if len(segments) == n_leaves:
            for node, counts in enumerate(zip(char_counts, token_counts), first):
                self._set_leaf(node, *counts)
        else:
            self._chars = _replace_leaves(self._chars, first, last, char_counts)
            self._tokens = _replace_leaves(self._tokens, first, last, token_counts)
        return len(region)

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """Return the leaf containing the code point at `position`, and the leaf's start offset."""
        node, start = 1, 0
        while 2 * node < len(self._chars):
            node *= 2
            if position >= start + self._chars[node]:
                start += self._chars[node]
                node += 1
        return node, start

    def _set_leaf(self, node: int, n_chars: int, n_tokens: int) -> None:
        char_delta = n_chars - self._chars[node]
        token_delta = n_tokens - self._tokens[node]
        while node:
            self._chars[node] += char_delta
            self._tokens[node] += token_delta
            node //= 2


def _build_sum_tree(leaves: Sequence[int]) -> list[int]:
    size = 1 << max(len(leaves) - 1, 0).bit_length()
    nodes = [0] * size + [*leaves] + [0] * (size - len(leaves))
    for node in range(size - 1, 0, -1):
        nodes[node] = nodes[2 * node] + nodes[2 * node + 1]
    return nodes


def _replace_leaves(
    nodes: list[int], first: int, last: int, leaves: list[int]
) -> list[int]:
    """Replace nodes `first` through `last` with `leaves`, then rebuild without empty leaves."""
    spliced = nodes[len(nodes) // 2 : first] + leaves + nodes[last + 1 :]
    return _build_sum_tree([size for size in spliced if size])


def _build_trees(
    definition: bytes, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tokenizer = byte_bpe(definition)
    for batch in batches:
        counts, trees = [], []
        for texts in iter_text_chunks(batch["text"], CHUNK_BYTES):
            words, text_offsets = tokenizer.split(texts)
            char_offsets = lengths_to_offsets(pc.utf8_length(words).to_numpy())
            token_offsets = tokenizer.cache.ids_of(words).offsets.to_numpy()
            offsets = np.stack([char_offsets, token_offsets])
            for start, end in pairwise(text_offsets.tolist()):
                leaves = np.diff(offsets[:, [*range(start, end, _LEAF_WORDS), end]])
                tree = TokenTree.of_leaves(*leaves.tolist())
                counts.append(tree.n_tokens)
                trees.append(tree.to_bytes())
        yield pa.record_batch(
            [batch["doc_id"], batch["text"], counts, trees], schema=_COUNTED_SCHEMA
        )


def _edit_batches(
    definition: bytes, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    buffer, buffer_size = [], 0
    for _, doc_rows in groupby(rows, itemgetter("doc_id")):
        doc = next(doc_rows)
        if doc["tree"] is None:
            continue
        buffer.append(_edit_document(doc, doc_rows, byte_bpe(definition)))
        buffer_size += len(buffer[-1]["text"]) + len(buffer[-1]["tree"])
        if buffer_size >= CHUNK_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, _EDITED_SCHEMA)
            buffer, buffer_size = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _EDITED_SCHEMA)


def _edit_document(doc: dict, edits: Iterator[dict], tokenizer: ByteBpe) -> dict:
    text = doc["text"]
    tree = TokenTree.from_bytes(doc["tree"])
    metrics = {"n_tokens_before": tree.n_tokens, "n_edits": 0, "n_chars_reencoded": 0}
    for edit in edits:
        start = min(max(edit["start"] or 0, 0), len(text))
        end = min(start + max(edit["n_deleted"] or 0, 0), len(text))
        inserted = edit["inserted"] or ""
        metrics["n_chars_reencoded"] += tree.replace(
            text, start, end, inserted, tokenizer
        )
        metrics["n_edits"] += 1
        text = text[:start] + inserted + text[end:]
    state = {"text": text, "n_tokens": tree.n_tokens, "tree": tree.to_bytes()}
    return {"doc_id": doc["doc_id"], **state, **metrics}


def token_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its token count and the segment tree for incremental updates."""
    return count_tokens(read_corpus_table(spark, data_dir, "documents"))
