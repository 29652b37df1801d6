from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from feedmetrics.llm.sentence_pieces import (
    MODEL_FILE,
    PieceAutomaton,
    PieceEncoder,
    decode_pieces,
    encode_pieces,
    sentence_pieces,
)
from feedmetrics.llm.words import read_vocabulary
from feedmetrics.sources.tables import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    with_dirty_data,
    make_documents,
    random_text,
)

FRAGMENTS = [*"aeinst .=-\n▁é漢🙂\x00", "  ", "the", "ing", "tion", "<s>", "<0x41>"]


@pytest.fixture(scope="module")
def definition():
    return read_vocabulary(None, MODEL_FILE)


@pytest.fixture(scope="module")
def library(definition):
    return SentencePieceProcessor(model_proto=definition)


@pytest.fixture(scope="module")
def encoder(definition):
    return PieceEncoder(definition)


def test_automaton_output_links_yield_all_suffix_matches():
    pieces = ["he", "she", "his", "hers", "e", "ushe!"]
    automaton = PieceAutomaton({text: i for i, text in enumerate(pieces)})
    text, state = "ushers hishe", 0
    for end, character in enumerate(text, 1):
        state = match = automaton.step(state, character)
        matched_ids = set()
        while match:
            matched_ids.add(automaton.piece[match])
            match = automaton.output[match]
        assert matched_ids - {None} == {
            i for i, p in enumerate(pieces) if text[:end].endswith(p)
        }


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join) | st.text())
)
def test_bpe_encoding_matches_sentencepiece(encoder, library, texts):
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == [
        *map(library.encode, texts)
    ]


def test_segmentation_without_merges_maximizes_score(definition, library):
    def compute_best_score(word):
        prefix_ids = {
            end: library.piece_to_id(word[:end]) for end in range(1, len(word) + 1)
        }
        known_ids = {
            end: piece for end, piece in prefix_ids.items() if piece != library.unk_id()
        }
        scores = (
            library.get_score(p) + compute_best_score(word[end:])
            for end, p in known_ids.items()
        )
        return max(scores, default=0.0)

    unconstrained_encoder = PieceEncoder(definition, follow_merges=False)
    rng = Random(1)
    for word in [*random_text(rng, 150, "aeinorst").split(), "▁international"]:
        ids = unconstrained_encoder.best_split(word)
        assert "".join(map(library.id_to_piece, ids)) == word
        assert sum(map(library.get_score, ids)) == compute_best_score(word)


def test_edge_case_and_long_texts_round_trip(spark, library, as_if_large):
    texts = [*EDGE_CASE_TEXTS, random_text(Random(2), 2000) * 100]
    docs = with_dirty_data(make_documents(spark, texts))
    rows = decode_pieces(encode_pieces(docs)).collect()
    assert len(rows) == 3 * len(texts)
    for row in rows:
        assert row.piece_ids == library.encode(row.text or "")
        assert (row.decoded_text, row.change) == (row.text or "", "mine")


def test_flags_text_that_does_not_round_trip(spark):
    encoded = encode_pieces(make_documents(spark, ["a b", "a▁b", None]))
    assert collect_by_id(encoded, "round_trip") == {0: True, 1: False, 2: True}


def test_decodes_arbitrary_id_lists(spark, library):
    word_id = library.piece_to_id("▁the")
    lead_byte_id = library.piece_to_id("<0xC3>")
    id_lists = [
        None,
        [],
        [1, word_id, word_id, 2],
        [word_id, lead_byte_id],
        [word_id, None, -1, 10**6],
    ]
    encoded = create_small_dataframe(
        spark, [*enumerate(id_lists)], "doc_id int, piece_ids array<int>"
    )
    texts = ["", "", "the the", "the\ufffd", "the ⁇  ⁇  ⁇ "]
    assert collect_by_id(decode_pieces(encoded), "decoded_text") == dict(
        enumerate(texts)
    )


def test_handles_empty_table(spark):
    assert decode_pieces(encode_pieces(make_documents(spark, []))).collect() == []


def test_sample_corpus_matches_sentencepiece(spark, data_dir, sample_texts, library):
    actual = collect_by_id(
        sentence_pieces(spark, data_dir), "piece_ids", "n_pieces", "round_trip"
    )
    expected = {doc_id: library.encode(text) for doc_id, text in sample_texts.items()}
    assert actual == {doc_id: (ids, len(ids), True) for doc_id, ids in expected.items()}
