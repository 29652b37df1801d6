import struct
import zlib
from collections import defaultdict
from random import Random

import pytest

from feedmetrics.llm.packing import (
    CONTEXT_LENGTH,
    BestFitBins,
    assemble_sequences,
    pack_documents,
    packing,
    build_packing_manifest,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    with_dirty_data,
    make_documents,
    random_text,
)
from tests.support import sorted_rows


def as_bytes(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def check_manifest(chunks, tokens_by_doc, window):
    """Assert each token is in exactly one chunk and sequences have no gaps; return their lengths."""
    doc_offsets = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        ids = tokens_by_doc[chunk.doc_id]
        assert (chunk.start, chunk.doc_tokens) == (doc_offsets[chunk.doc_id], len(ids))
        assert chunk.length == min(window, len(ids) - chunk.start)
        assert chunk.ids_crc32 == zlib.crc32(
            as_bytes(ids[chunk.start :][: chunk.length])
        )
        doc_offsets[chunk.doc_id] += chunk.length
    assert doc_offsets == {doc_id: len(ids) for doc_id, ids in tokens_by_doc.items()}
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) <= window
    return [*sequence_lengths.values()]


@pytest.mark.parametrize("window", [1, 7, 64, 100])
def test_places_each_chunk_in_best_fit_bin(window):
    rng = Random(window)
    bins = BestFitBins(window)
    free_space = []
    for length in sorted((rng.randint(1, window) for _ in range(400)), reverse=True):
        best_fit = min(
            (space for space in free_space if space >= length), default=window
        )
        bin_id, offset = bins.place(length)
        if bin_id == len(free_space):
            free_space.append(window)
        assert free_space[bin_id] == best_fit == window - offset
        free_space[bin_id] -= length


def test_packing_edge_case_and_long_documents_is_order_independent(
    spark, token_ids, as_if_large
):
    rng = Random(1)
    boundary_texts = ["a" + " a" * 62, "a" + " a" * 63, "a" + " a" * 126]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        random_text(rng, 5000),
        *(random_text(rng, 5) for _ in range(40)),
    ]
    docs = make_documents(spark, texts)
    chunks, dirty_input_chunks = (
        build_packing_manifest(
            pack_documents(df, window=64, docs_per_shard=20)
        ).collect()
        for df in (docs, with_dirty_data(docs))
    )
    check_manifest(
        chunks, {doc_id: [*token_ids(text), 1] for doc_id, text in enumerate(texts)}, 64
    )
    assert sorted(chunks) == sorted(dirty_input_chunks)


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark, token_ids):
    texts = [" a" * 8, " b" * 7, " c" * 6, " d"]
    a, b, c, d = ([*token_ids(text), 1] for text in texts)
    chunks = pack_documents(make_documents(spark, texts), window=12)
    assert sorted_rows(assemble_sequences(chunks, window=12, pad_id=9)) == [
        (0, [0, 3], [0, 9], 11, 1, as_bytes([*a, *d, 9])),
        (1, [1], [0], 8, 0, as_bytes(b)),
        (2, [2], [0], 7, 5, as_bytes(c + [9] * 5)),
    ]


def test_handles_empty_table(spark):
    assert assemble_sequences(pack_documents(make_documents(spark, []))).collect() == []


def test_sample_corpus_needs_little_padding(spark, data_dir, sample_texts, token_ids):
    tokens_by_doc = {
        doc_id: [*token_ids(text), 1] for doc_id, text in sample_texts.items()
    }
    lengths = check_manifest(
        packing(spark, data_dir).collect(), tokens_by_doc, CONTEXT_LENGTH
    )
    assert sum(lengths) > 0.99 * CONTEXT_LENGTH * len(lengths)
