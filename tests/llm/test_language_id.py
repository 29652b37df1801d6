import zlib
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedmetrics.llm import gru
from feedmetrics.llm.language_id import (
    fit_language_model,
    identify_languages,
    filter_by_language_score,
    label_language_spans,
    language_id,
)
from feedmetrics.llm.tables import read_corpus_table
from feedmetrics.sources.tables import create_small_dataframe, table_path
from tests.llm.support import (
    collect_by_id,
    with_dirty_data,
    make_documents,
    random_text,
    with_conflicting_columns,
)

# Two of the languages share an alphabet and differ only in character order.
SYLLABLES = {"up": ["abc", "def"], "down": ["cba", "fed"], "greek": ["αβ", "γδ", "ε"]}


def generate_language_text(lang, n_words, seed=0):
    return random_text(Random(seed), n_words, SYLLABLES[lang])


@pytest.fixture(scope="module")
def labelled(spark):
    sizes = {"up": 300, "down": 20, "greek": 1}
    rows = [
        (generate_language_text(lang, 40, i), lang)
        for lang, size in sizes.items()
        for i in range(size)
    ]
    invalid_rows = [(None, "void"), ("123", "digits"), ("abc", None)]
    return create_small_dataframe(
        spark, rows + invalid_rows, "text string, lang string"
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled, sample_rows=60, steps=80)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    network = gru.BidirectionalGru(
        *(weights.astype(float) for weights in gru.BidirectionalGru.random(3, 4, rng))
    )
    windows = rng.integers(5, size=(7, 3))
    labels = np.array([0, 2, 1])
    windows[4:, 1] = gru.PAD
    for weights, gradient in zip(
        network, network.loss_and_gradients(windows, labels)[1]
    ):
        delta = 1e-6 * rng.standard_normal(weights.shape)
        weights += delta
        loss_plus, _ = network.loss_and_gradients(windows, labels)
        weights -= 2 * delta
        loss_minus, _ = network.loss_and_gradients(windows, labels)
        weights += delta
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-5
        )


def test_learns_rare_languages_and_character_order(spark, model):
    assert model.languages == ("down", "greek", "up")
    docs = make_documents(
        spark,
        [generate_language_text(lang, 8, seed=999) for lang in SYLLABLES],
        lang="wrong",
    )
    predictions = collect_by_id(identify_languages(docs, model), "lang_pred", "score")
    assert [predictions[doc_id][0] for doc_id in range(3)] == [*SYLLABLES]
    assert all(0.9 < score <= 1 for _, score in predictions.values())


def test_prediction_uses_full_text(spark, model):
    prefix = generate_language_text("up", 20_000)
    suffix = generate_language_text("down", 60_000)
    (row,) = identify_languages(
        make_documents(spark, [f"{prefix} {suffix}"]), model
    ).collect()
    assert (row.lang_pred, row.score) == ("down", pytest.approx(0.75, abs=0.03))


def test_language_spans_cover_every_position(spark, model):
    greek = generate_language_text("greek", 60)
    latin = generate_language_text("up", 60)
    docs = make_documents(spark, [greek + latin, None, ""])
    spans = collect_by_id(label_language_spans(docs, model), "lang_spans")
    labels = [span.lang for span in spans[0] for _ in range(span.start, span.end)]
    true_labels = ["greek"] * len(greek) + ["up"] * len(latin)
    assert np.mean([a == b for a, b in zip(labels, true_labels, strict=True)]) > 0.9
    assert spans[1] == spans[2] == []


def test_all_rows_without_letters_are_undetermined(spark, model):
    docs = with_dirty_data(make_documents(spark, [None, "", " \n", "12 + 3 €🙂"]))
    predictions = identify_languages(docs, model).select("lang_pred", "score").collect()
    assert predictions == [("und", 0.0)] * 12


def test_filter_keeps_high_confidence_rows_unchanged(spark, model):
    mixed_text = " ".join(generate_language_text(lang, 300) for lang in SYLLABLES)
    docs = with_conflicting_columns(
        make_documents(spark, [generate_language_text("up", 9), mixed_text, None, "42"])
    )
    assert (
        filter_by_language_score(docs, model).collect()
        == docs.filter("doc_id = 0").collect()
    )


def test_unseen_scripts_do_not_count_toward_any_language(spark, model):
    latin = generate_language_text("up", 40)
    texts = [
        "Привет, мир",
        "漢字かな",
        "مرحبا",
        f"{latin} да 🙂 “…”",
        "한국어 " * 400 + latin,
    ]
    docs = make_documents(spark, texts)
    scores = collect_by_id(identify_languages(docs, model), "score")
    assert model.scripts == ("Latin", "Greek")
    assert scores[0] == scores[1] == scores[2] == 0 < scores[4] < 0.5 < 0.9 < scores[3]
    assert collect_by_id(filter_by_language_score(docs, model), "text") == {3: texts[3]}


def test_training_ignores_script_of_short_foreign_quotation(spark):
    docs = make_documents(spark, [f"{generate_language_text('up', 40)} да"])
    assert fit_language_model(docs).scripts == ("Latin",)


def test_model_is_independent_of_partitioning(labelled, model):
    retrained = fit_language_model(labelled.repartition(5), sample_rows=60, steps=80)
    assert all(map(np.array_equal, model.network, retrained.network))


def test_model_without_labels_predicts_undetermined_and_keeps_prose(spark, model):
    docs = make_documents(spark, ["some words", "42"], lang=None)
    untrained_model = fit_language_model(docs)
    assert collect_by_id(identify_languages(docs, untrained_model), "lang_pred") == {
        0: "und",
        1: "und",
    }
    assert collect_by_id(filter_by_language_score(docs, untrained_model), "text") == {
        0: "some words"
    }
    assert identify_languages(make_documents(spark, []), model).collect() == []


def test_rejects_too_many_languages(labelled):
    with pytest.raises(ValueError, match="more than 2"):
        fit_language_model(labelled, max_languages=2)


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, data_dir, tmp_path
):
    docs = read_corpus_table(spark, data_dir, "documents")
    true_labels = collect_by_id(docs, "lang")
    held_out_ids = [
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    ]
    masked_lang = F.when(F.col("doc_id").isin(held_out_ids), "leaked").otherwise(
        F.col("lang")
    )
    docs.withColumn("lang", masked_lang).write.parquet(
        table_path(str(tmp_path), "documents")
    )

    predictions = collect_by_id(
        language_id(spark, str(tmp_path)), "held_out", "lang_pred"
    )
    assert {
        doc_id for doc_id, (is_held_out, _) in predictions.items() if is_held_out
    } == set(held_out_ids)
    assert {lang for _, lang in predictions.values()} <= {*true_labels.values(), "und"}
    assert (
        np.mean(
            [predictions[doc_id][1] == true_labels[doc_id] for doc_id in held_out_ids]
        )
        > 0.97
    )
