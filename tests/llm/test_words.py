import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedmetrics.llm.arrays import iter_text_chunks
from feedmetrics.llm.words import (
    BYTE_BPE_FILE,
    ID_LIST_TYPE,
    ByteBpe,
    WordCache,
    read_vocabulary,
)

EDGE_CASE_WHITESPACE = "\xa0\x85\x1c\u180e\u2003\u200b\u2028\u3000"
FRAGMENTS = [*"ab1 \n\t.,!'é漢", *EDGE_CASE_WHITESPACE, "'s", "the", "<|endoftext|>"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text()


@pytest.fixture(scope="module")
def tokenizer():
    return ByteBpe(read_vocabulary(None, BYTE_BPE_FILE))


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(TEXTS))
def test_per_word_encoding_matches_full_text_encoding(tokenizer, token_ids, texts):
    assert tokenizer.encode(pa.array(texts, pa.string())).to_pylist() == [
        *map(token_ids, texts)
    ]
    for text in texts:
        words = tokenizer.WORD_BOUNDARY.split(text)
        assert [token for word in words for token in token_ids(word)] == token_ids(text)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe(read_vocabulary(None, "word_bpe_49k.json"))


def test_full_cache_retains_oldest_entries():
    encoded_words = []

    def encode(words):
        encoded_words.extend(words)
        return pa.array([[ord(word)] for word in words], ID_LIST_TYPE)

    cache = WordCache(encode, capacity=4)
    for letters in ("abab", "bcde", "abe"):
        ids = cache.ids_of(pa.array([*letters], pa.large_string()))
        assert ids.to_pylist() == [[ord(letter)] for letter in letters]
    assert "".join(encoded_words) == "abcdee"


def test_texts_are_not_split_across_chunks():
    texts = ["", "abc", "d" * 50, "", "é", "fghij"]
    chunks = [
        chunk.to_pylist()
        for chunk in iter_text_chunks(pa.array(["skipped", *texts])[1:], 8)
    ]
    assert chunks == [texts[:3], texts[3:]]
