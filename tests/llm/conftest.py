import pytest
from tokenizers import Tokenizer

from feedmetrics.llm.tables import read_corpus_table
from feedmetrics.llm.words import BYTE_BPE_FILE, read_vocabulary
from feedmetrics.session import overridden
from tests.llm.support import LARGE_INPUT_SETTINGS, collect_by_id


@pytest.fixture
def as_if_large(spark):
    with overridden(spark, LARGE_INPUT_SETTINGS):
        yield


@pytest.fixture(scope="session")
def sample_texts(spark, data_dir) -> dict[int, str]:
    return collect_by_id(read_corpus_table(spark, data_dir, "documents"), "text")


@pytest.fixture(scope="session")
def token_ids():
    """Return a reference encoder that calls the tokenizer library directly on the full text."""
    tokenizer = Tokenizer.from_buffer(read_vocabulary(None, BYTE_BPE_FILE))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
