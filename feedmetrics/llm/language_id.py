"""Language identification using a byte-level bidirectional GRU."""

from collections.abc import Iterator
from itertools import pairwise
from string import ascii_letters
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmetrics.llm import gru
from feedmetrics.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    text_bytes,
)
from feedmetrics.llm.tables import read_corpus_table, sanitize_text
from feedmetrics.sources.workspace import distribute_package

UNDETERMINED = "und"

# Training and inference both split texts into fixed-size windows. Batches are large enough to
# amortize NumPy overhead and small enough for the hidden states to fit in the CPU cache.
_WINDOW_BYTES = 64
_WINDOWS_PER_BATCH = 1024

# Byte values included when pooling probabilities: ASCII letters and all non-ASCII bytes.
_IS_POOLED = np.array(
    [chr(byte).isalpha() or byte >= 0x80 for byte in range(256)] + [False]
)

# UTF-8 lead bytes of the letters in each script family. Symbols and emoji are not included.
_SCRIPTS = {
    "Latin": [*ascii_letters.encode(), *range(0xC3, 0xCA)],
    "Greek": range(0xCE, 0xD0),
    "Cyrillic": range(0xD0, 0xD4),
    "Armenian": range(0xD4, 0xD7),
    "Hebrew": [0xD7],
    "Arabic": range(0xD8, 0xDE),
    "Indic and Thai": [0xE0],
    "Georgian, Ethiopic and Khmer": [0xE1],
    "Han and Kana": range(0xE3, 0xEA),
    "Hangul": range(0xEA, 0xEE),
}

# A script is known if its lead bytes make up at least this fraction of any language's sample.
_MIN_SCRIPT_SHARE = 0.01


class LanguageModel(NamedTuple):
    """Picklable model holding the language labels, the network and the known scripts."""

    languages: tuple[str, ...]
    network: gru.BidirectionalGru
    scripts: tuple[str, ...]


def fit_language_model(
    labelled_docs: DataFrame,
    sample_rows: int = 8000,
    sample_bytes: int = 1024,
    max_languages: int = 256,
    hidden_size: int = 16,
    steps: int = 300,
    seed: int = 0,
) -> LanguageModel:
    """Train a model to predict `lang` from `text` using backpropagation through time.

    Training uses a class-balanced sample of at most `sample_rows` rows, with a random excerpt of
    at most `sample_bytes` from each. Rows with a null language or no letters are skipped; if none
    remain, the model always predicts `und`. Raises ValueError if there are more than
    `max_languages` labels. Training is deterministic for the same rows and seed.
    """
    sample = _sample_excerpts(
        labelled_docs, sample_rows, sample_bytes, max_languages, seed
    )
    rng = np.random.default_rng(seed)
    network = gru.BidirectionalGru.random(max(len(sample), 1), hidden_size, rng)
    if len(sample) > 1:
        gru.train(network, _iter_training_batches([*sample.values()], rng), steps)
    return LanguageModel(tuple(sample), network, _detect_scripts(sample))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add each text's most probable language (`lang_pred`) and its `score` from 0 to 1.

    Probabilities are averaged over all letters, so a mixed-language text scores roughly the
    fraction written in its main language. Letters in scripts unknown to the model count towards no
    language. Ties are broken alphabetically. Null texts and texts without letters get `und` with
    score 0. Only the `text` column is read, and no rows are dropped.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    distribute_package(docs.sparkSession)

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict_language(texts: pa.Array) -> pa.Array:
        pooled = _pooled_probabilities(model.network, texts)
        languages = pa.array(model.languages).take(pooled.argmax(axis=1))
        scores = pooled.max(axis=1) * _share_in_scripts(model.scripts, texts)
        return pa.StructArray.from_arrays([languages, scores], ["lang", "score"])

    prediction = predict_language(sanitize_text())
    return docs.withColumns(
        {
            "lang_pred": F.when(_has_letter(), prediction["lang"]).otherwise(
                UNDETERMINED
            ),
            "score": F.when(_has_letter(), prediction["score"]).otherwise(0.0),
        }
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return rows whose text contains a letter and scores at least `min_score`, unchanged.

    If the model has no languages, scoring is skipped and only texts without letters are dropped.
    """
    if not model.languages:
        return docs.filter(_has_letter())
    scored = identify_languages(docs.select("text", F.struct("*").alias("doc")), model)
    return scored.filter(_has_letter() & (F.col("score") >= min_score)).select("doc.*")


def label_language_spans(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_spans`: (start, end, lang) spans of code points with the same predicted language.

    The spans cover the entire text. Null and empty texts have no spans.
    """
    distribute_package(docs.sparkSession)
    languages = model.languages or (UNDETERMINED,)
    span_type = pa.struct({"start": pa.int64(), "end": pa.int64(), "lang": pa.string()})

    @F.arrow_udf("array<struct<start: bigint, end: bigint, lang: string>>")
    def predict_spans(texts: pa.Array) -> pa.Array:
        spans = []
        for labels in _predict_character_labels(model.network, texts):
            bounds = [*np.flatnonzero(np.diff(labels, prepend=-1)), len(labels)]
            spans.append(
                [
                    (start, end, languages[labels[start]])
                    for start, end in pairwise(bounds)
                ]
            )
        return pa.array(spans, pa.list_(span_type))

    return docs.withColumn("lang_spans", predict_spans(sanitize_text()))


def _has_letter() -> Column:
    return F.coalesce(F.col("text").cast("string").rlike(r"\p{L}"), F.lit(False))


def _sample_excerpts(
    labelled_docs: DataFrame,
    max_rows: int,
    excerpt_bytes: int,
    max_languages: int,
    seed: int,
) -> dict[str, list[bytes]]:
    """Return a stratified sample of excerpts, keyed by language in alphabetical order."""
    valid_docs = labelled_docs.filter(F.col("lang").isNotNull() & _has_letter())
    hashed = valid_docs.select(
        F.col("lang").cast("string"),
        F.col("text").cast("binary").alias("bytes"),
        F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(2**52)).alias("draw"),
    )
    language_stats = hashed.groupBy("lang").agg(F.count("*"), F.min("draw"))
    language_stats = language_stats.limit(max_languages + 1).collect()
    if len(language_stats) > max_languages:
        raise ValueError(f"the column lang has more than {max_languages} values")
    if not language_stats:
        return {}

    # Each language's minimum hash always passes the filter and ranks first, so no language is lost.
    rows_per_language = max_rows / len(language_stats)
    bounds = {
        lang: (min_hash, max(min_hash, int(2**52 * min(rows_per_language / count, 1))))
        for lang, count, min_hash in language_stats
    }
    bounds_map = F.map_from_arrays(
        F.lit([*bounds]), F.lit([[*pair] for pair in bounds.values()])
    )
    min_hash, max_hash = (bounds_map[F.col("lang")][i] for i in (0, 1))
    start = (
        F.col("draw") % F.greatest(F.length("bytes") - excerpt_bytes + 1, F.lit(1)) + 1
    )
    excerpts = hashed.filter(F.col("draw") <= max_hash).select(
        ((F.col("draw") - min_hash) / (max_hash + 1)).alias("rank"),
        "lang",
        F.substring("bytes", start.cast("int"), F.lit(excerpt_bytes)).alias("excerpt"),
    )
    sample = {}
    for _, lang, excerpt in (
        excerpts.orderBy(*excerpts.columns).limit(max_rows).collect()
    ):
        sample.setdefault(lang, []).append(bytes(excerpt))
    return dict(sorted(sample.items()))


def _detect_scripts(sample: dict[str, list[bytes]]) -> tuple[str, ...]:
    """Return the scripts used by any sampled language, ignoring rare uses such as quotations."""
    texts = (
        np.frombuffer(b"".join(excerpts), np.uint8) for excerpts in sample.values()
    )
    byte_freqs = [np.bincount(text, minlength=256) / len(text) for text in texts]
    return tuple(
        name
        for name, lead_bytes in _SCRIPTS.items()
        if any(freqs[lead_bytes].sum() >= _MIN_SCRIPT_SHARE for freqs in byte_freqs)
    )


def _iter_training_batches(
    excerpts: list[list[bytes]], rng: np.random.Generator, batch_size: int = 96
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of random windows and their labels, sampling languages uniformly.

    About 20% of the windows are truncated to mimic the last window of a text.
    """
    language_offsets = lengths_to_offsets([len(group) for group in excerpts])
    data, offsets = text_bytes(
        pa.array([excerpt for group in excerpts for excerpt in group])
    )
    while True:
        labels = rng.integers(len(excerpts), size=batch_size)
        excerpt_indices = rng.integers(
            language_offsets[labels], language_offsets[labels + 1]
        )
        begin = offsets[excerpt_indices]
        end = offsets[excerpt_indices + 1]
        short_lengths = rng.integers(4, _WINDOW_BYTES, batch_size)
        lengths = np.minimum(
            np.where(rng.random(batch_size) < 0.2, short_lengths, _WINDOW_BYTES),
            end - begin,
        )
        window_starts = rng.integers(begin, end - lengths + 1)
        yield _extract_windows(data, window_starts, window_starts + lengths), labels


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    positions = np.arange(_WINDOW_BYTES)[:, None] + starts
    return np.where(
        positions < ends, data.take(positions, mode="clip"), np.intp(gru.PAD)
    )


def _predict_windows(
    network: gru.BidirectionalGru, texts: pa.Array
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (text indices, windows, probabilities) batches covering every byte in order."""
    data, offsets = text_bytes(texts)
    window_offsets = lengths_to_offsets(-(-np.diff(offsets) // _WINDOW_BYTES))
    text_indices = offsets_to_parent_indices(window_offsets)
    starts = (
        offsets[text_indices]
        + (np.arange(len(text_indices)) - window_offsets[text_indices]) * _WINDOW_BYTES
    )
    for batch_start in range(0, len(text_indices), _WINDOWS_PER_BATCH):
        batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
        windows = _extract_windows(
            data, starts[batch], offsets[text_indices[batch] + 1]
        )
        yield text_indices[batch], windows, network.probabilities(windows)


def _pooled_probabilities(network: gru.BidirectionalGru, texts: pa.Array) -> np.ndarray:
    sums = np.zeros((len(texts), len(network.bias)))
    for text_indices, windows, probabilities in _predict_windows(network, texts):
        probabilities *= _IS_POOLED[windows][:, None]
        np.add.at(sums, text_indices, probabilities.sum(axis=0).T)
    return sums / np.maximum(sums.sum(axis=1, keepdims=True), 1e-30)


def _share_in_scripts(scripts: tuple[str, ...], texts: pa.Array) -> np.ndarray:
    """Return the fraction of each text's letters that belong to `scripts`, or 1 if it has no letters."""
    is_letter, is_unknown = np.zeros((2, 256), bool)
    for name, lead_bytes in _SCRIPTS.items():
        is_letter[lead_bytes], is_unknown[lead_bytes] = True, name not in scripts
    data, offsets = text_bytes(texts)
    shares = np.ones(len(texts))
    for row, (start, end) in enumerate(pairwise(offsets.tolist())):
        if n_unknown := np.count_nonzero(is_unknown.take(data[start:end])):
            shares[row] -= n_unknown / np.count_nonzero(is_letter.take(data[start:end]))
    return shares


def _predict_character_labels(
    network: gru.BidirectionalGru, texts: pa.Array
) -> Iterator[np.ndarray]:
    """Yield each text's per-character labels, as predicted at the characters' lead bytes."""
    label_batches = [np.empty(0, np.int16)]
    for _, windows, probabilities in _predict_windows(network, texts):
        label_batches.append(
            probabilities.argmax(axis=1).T[windows.T != gru.PAD].astype(np.int16)
        )
    labels, (data, offsets) = np.concatenate(label_batches), text_bytes(texts)
    for start, end in pairwise(offsets):
        yield labels[start:end][data[start:end] & 0xC0 != 0x80]


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding 25% out of training to measure accuracy."""
    bucket = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    docs = read_corpus_table(spark, data_dir, "documents")
    docs = docs.select("doc_id", "text", "lang", bucket.eqNullSafe(2).alias("held_out"))
    model = fit_language_model(docs.filter(~F.col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )
