from random import Random

import corpus_pipeline
from feedmetrics.llm.tables import read_corpus_table
from feedmetrics.sources.tables import table_path
from tests.llm.support import (
    collect_by_id,
    with_dirty_data,
    make_documents,
    random_text,
)

STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]


def run_on(spark, docs, base_dir):
    docs.write.parquet(table_path(str(base_dir), "documents"))
    return corpus_pipeline.run_pipeline(spark, str(base_dir), f"{base_dir}/out")


def test_each_stage_transforms_previous_stage_output(spark, token_ids, tmp_path):
    rng = Random(1)
    article, footer, unique_text, note = (
        random_text(rng, n_words) for n_words in (3000, 12, 30, 20)
    )
    rewrapped = article.replace(" a", "\na")
    # The credential is fake test data.
    secret_text = f"{note} password=made-up-123"
    texts = [
        f"{article}\n{footer}",
        f"{unique_text}\n{footer}",
        footer,
        rewrapped,
        secret_text,
        None,
        "",
        "1 + 1",
    ]
    docs = with_dirty_data(make_documents(spark, texts))
    chunks = run_on(spark, docs, tmp_path).collect()

    stages = [spark.read.parquet(f"{tmp_path}/out/{name}") for name in STAGE_NAMES[:-1]]
    assert all(stage.dtypes == docs.dtypes for stage in stages)
    assert {row.text for row in stages[0].collect()} == set(texts[:5])
    assert collect_by_id(stages[1], "text") == {
        0: texts[0],
        1: unique_text,
        3: rewrapped,
        4: secret_text,
    }
    assert collect_by_id(stages[2], "text") == {
        0: texts[0],
        1: unique_text,
        4: secret_text,
    }
    final_texts = {0: texts[0], 1: unique_text, 4: f"{note} password=[REDACTED]"}
    assert collect_by_id(stages[3], "text", "n_chars") == {
        doc_id: (t, len(t)) for doc_id, t in final_texts.items()
    }
    n_tokens = sum(len(token_ids(text)) + 1 for text in final_texts.values())
    assert sum(chunk.length for chunk in chunks) == n_tokens


def test_all_stages_handle_long_repeated_patterns(spark, token_ids, tmp_path):
    # The credentials are fake test data.
    patterns = [
        "a",
        " ",
        "\n",
        "\x00",
        "🙂",
        "'s",
        "://a:",
        "token=",
        "user=ab pwd=abcd ",
    ]
    texts = [f"begin{i}{pattern * 20_000}end{i}" for i, pattern in enumerate(patterns)]
    chunks = run_on(spark, make_documents(spark, texts), tmp_path)
    final_texts = collect_by_id(
        spark.read.parquet(f"{tmp_path}/out/secret_scan"), "text"
    )
    assert final_texts[0] == "begin[REDACTED]nd0", "0aa...ae is a hex key"
    assert [final_texts[doc_id] for doc_id in range(1, 7)] == texts[1:7]
    assert final_texts[7] == "begin7token=[REDACTED]" and "abcd" not in final_texts[8]
    token_counts = collect_by_id(chunks.groupBy("doc_id").sum("length"), "sum(length)")
    assert token_counts == {
        doc_id: len(token_ids(text)) + 1 for doc_id, text in final_texts.items()
    }


def test_handles_empty_corpus(spark, tmp_path):
    assert run_on(spark, make_documents(spark, []), tmp_path).collect() == []


def test_retains_most_of_sample_corpus(spark, data_dir, tmp_path):
    chunks = corpus_pipeline.run_pipeline(spark, data_dir, str(tmp_path))
    input_count = read_corpus_table(spark, data_dir, "documents").count()
    counts = [
        spark.read.parquet(f"{tmp_path}/{name}").count() for name in STAGE_NAMES[:-1]
    ]
    assert counts[0] > 0.98 * input_count and counts[1] > 0.8 * input_count
    assert (
        counts[1]
        >= counts[2]
        == counts[3]
        == chunks.select("doc_id").distinct().count()
    )
