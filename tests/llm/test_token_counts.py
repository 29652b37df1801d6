from random import Random

from feedmetrics.llm.tables import read_corpus_table
from feedmetrics.llm.token_counts import apply_edits, count_tokens
from feedmetrics.sources.tables import create_small_dataframe, write_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    with_dirty_data,
    make_documents,
    random_text,
    with_conflicting_columns,
)

EDITS_SCHEMA = (
    "doc_id bigint, edit_no int, start bigint, n_deleted bigint, inserted string"
)
INSERTIONS = [
    "",
    "",
    " ",
    "\n",
    "  ",
    "'s",
    ".",
    "é",
    "🙂",
    "\u00a0",
    "7",
    "<|endoftext|>",
    "|>",
]


def test_token_counts_stay_exact_across_persisted_batches_of_random_edits(
    spark, token_ids, tmp_path, as_if_large
):
    rng = Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(rng, rng.randint(0, 300), "ab.,' \n") for _ in range(80)),
    ]
    counts_df = count_tokens(make_documents(spark, texts))
    texts = [text or "" for text in texts]
    for batch_no in range(3):
        edits = []
        for edit_no in range(1200):
            doc_id = rng.randrange(len(texts))
            start = rng.randint(0, len(texts[doc_id]))
            n_deleted = rng.choice([0, 0, 1, 1, 2, 9, 400])
            inserted = (
                random_text(rng, 250) if rng.random() < 0.04 else rng.choice(INSERTIONS)
            )
            edits.append((doc_id, edit_no, start, n_deleted, inserted))
            texts[doc_id] = (
                texts[doc_id][:start] + inserted + texts[doc_id][start + n_deleted :]
            )
        rng.shuffle(edits)
        edited_df = apply_edits(
            counts_df, create_small_dataframe(spark, edits, EDITS_SCHEMA)
        )
        counts_df = write_table(edited_df, f"{tmp_path}/{batch_no}")
        expected = {
            doc_id: (text, len(token_ids(text))) for doc_id, text in enumerate(texts)
        }
        assert collect_by_id(counts_df, "text", "n_tokens") == expected


def test_editing_long_text_reencodes_only_surrounding_context(spark, token_ids):
    text = random_text(Random(2), 100_000)
    edits_df = create_small_dataframe(
        spark, [(0, 0, 300_000, 3, "new words")], EDITS_SCHEMA
    )
    (row,) = apply_edits(
        count_tokens(make_documents(spark, [text])), edits_df
    ).collect()
    assert row.text == f"{text[:300_000]}new words{text[300_003:]}"
    assert (row.n_tokens_before, row.n_tokens) == (
        len(token_ids(text)),
        len(token_ids(row.text)),
    )
    assert row.n_chars_reencoded < 500


def test_apply_edits_handles_edge_case_edits_and_dirty_rows(spark):
    edits = [
        (0, 1, 99, 99, "!"),
        (0, 1, 99, 99, "!"),
        (0, None, -5, None, ">"),
        (1, 1, None, 99, None),
        (1, 2, 0, -1, "anew"),
        (2, 1, 0, 0, "b"),
        (2, 1, 0, 0, "a"),
        (9, 1, 0, 0, "no such document"),
        (None, 1, 0, 0, "no document"),
    ]
    counts_df = count_tokens(
        with_dirty_data(make_documents(spark, ["one", "two", None, "untouched"]))
    )
    edits = with_conflicting_columns(create_small_dataframe(spark, edits, EDITS_SCHEMA))
    edited_by_id = collect_by_id(apply_edits(counts_df, edits), "text", "n_edits")
    assert edited_by_id == {
        0: (">one!!", 3),
        1: ("anew", 2),
        2: ("ba", 2),
        3: ("untouched", 0),
    }


def test_empty_tables(spark):
    counts_df = count_tokens(make_documents(spark, []))
    assert (
        apply_edits(
            counts_df, create_small_dataframe(spark, [], EDITS_SCHEMA)
        ).collect()
        == []
    )


def test_sample_corpus_counts_match_reference_tokenizer(
    spark, data_dir, sample_texts, token_ids
):
    counts = collect_by_id(
        count_tokens(read_corpus_table(spark, data_dir, "documents")), "n_tokens"
    )
    assert counts == {
        doc_id: len(token_ids(text)) for doc_id, text in sample_texts.items()
    }
