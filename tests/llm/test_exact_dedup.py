from hashlib import sha256

import duckdb
from pyspark.sql import functions as F

from feedmetrics.llm.exact_dedup import DUPLICATE_GROUPS_SQL, exact_dedup, group_copies
from feedmetrics.llm.tables import deduplicate_by_key
from feedmetrics.sources.tables import create_small_dataframe, table_path
from tests.llm.support import collect_by_id, with_dirty_data, make_documents
from tests.support import assert_same_rows, physical_plan, sorted_rows

TEXTS = [
    "a b",
    "ab",
    "a\tb",
    "a\r\n\v\fb",
    "A b",
    "a\u00a0b",
    None,
    "",
    " ",
    "🙂 é",
    "🙂é\n",
]
EXPECTED_GROUPS = {
    **dict.fromkeys([0, 1, 2, 3], (3, 4)),
    4: (4, 1),
    5: (5, 1),
    **dict.fromkeys([6, 7, 8], (8, 3)),
    **dict.fromkeys([9, 10], (9, 2)),
}


def test_keeps_longest_original_text_and_breaks_ties_by_smallest_id(spark):
    groups = group_copies(make_documents(spark, TEXTS))
    assert collect_by_id(groups, "keep_id", "group_size") == EXPECTED_GROUPS
    assert {
        doc_id for doc_id, is_kept in collect_by_id(groups, "kept").items() if is_kept
    } == {3, 4, 5, 8, 9}
    assert collect_by_id(groups, "digest")[10] == sha256("🙂é".encode()).hexdigest()
    assert "Python" not in physical_plan(groups)


def test_hash_collisions_do_not_merge_distinct_texts(spark, as_if_large):
    groups = group_copies(make_documents(spark, TEXTS), salts=2, digest=F.length)
    assert collect_by_id(groups, "keep_id", "group_size") == EXPECTED_GROUPS


def test_handles_skewed_group_and_long_texts_with_different_suffixes(
    spark, as_if_large
):
    long_prefix = "word " * 300_000
    docs = make_documents(
        spark,
        [
            long_prefix + "a",
            long_prefix + "b",
            long_prefix + " a",
            *["hot"] * 500,
            "h o t",
        ],
    )
    groups = collect_by_id(
        group_copies(docs.repartition(9), salts=4), "keep_id", "group_size"
    )
    assert groups == {
        0: (2, 2),
        1: (1, 1),
        2: (2, 2),
        **dict.fromkeys(range(3, 504), (503, 501)),
    }


def test_ignores_duplicate_rows_null_ids_and_extra_columns(spark):
    groups = group_copies(with_dirty_data(make_documents(spark, TEXTS)))
    assert collect_by_id(groups, "keep_id", "group_size") == EXPECTED_GROUPS


def test_deduplicate_by_key_is_deterministic_and_logs_warning(spark, caplog):
    rows = [(1, "b"), (1, "a"), (None, "c"), (2, None)]
    for ordered_rows in (rows, rows[::-1]):
        deduplicated = deduplicate_by_key(
            create_small_dataframe(spark, ordered_rows, "doc_id bigint, text string"),
            "doc_id",
        )
        assert sorted_rows(deduplicated) == [(1, "b"), (2, None)]
    assert "leaving out 2 rows" in caplog.text


def test_empty_input_returns_no_rows(spark):
    assert group_copies(make_documents(spark, [])).collect() == []


def test_sample_corpus_matches_reference_sql(spark, data_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(table_path(data_dir, "documents")).create_view(
            "documents"
        )
        expected = connection.sql(DUPLICATE_GROUPS_SQL)
        result = exact_dedup(spark, data_dir)
        assert result.columns == expected.columns
        assert_same_rows(result, expected.fetchall())
