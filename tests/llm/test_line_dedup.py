from random import Random

import numpy as np
import pyarrow as pa
import pytest

from feedmetrics.llm.banding import BlockSize
from feedmetrics.llm.line_dedup import (
    CharacterShingles,
    find_duplicate_lines,
    line_dedup,
    remove_repeated_lines,
)
from tests.llm.support import (
    collect_by_id,
    with_dirty_data,
    make_documents,
    find_connected_components,
    random_text,
    replace_random_words,
)
from tests.support import sorted_rows


def shingle_set(line):
    return {line[start : start + 7] for start in range(max(len(line) - 6, 1))}


def jaccard(left, right):
    intersection_size = len(left & right)
    return intersection_size / (len(left) + len(right) - intersection_size)


def test_minhash_estimates_jaccard_and_lsh_bands_find_similar_pairs():
    rng, measure = Random(1), CharacterShingles()
    lines = [random_text(rng, 40) for _ in range(3000)]
    variants = [replace_random_words(rng, line, 2) for line in lines]
    similarities = np.array(
        [jaccard(shingle_set(a), shingle_set(b)) for a, b in zip(lines, variants)]
    )
    matches = measure.signatures(pa.array(lines)) == measure.signatures(
        pa.array(variants)
    )
    errors = matches.mean(axis=1) - similarities
    assert abs(errors.mean()) < 0.003 and errors.std() < 0.04
    has_matching_band = (
        matches.reshape(len(lines), measure.bands, -1).all(axis=2).any(axis=1)
    )
    assert (
        has_matching_band[(similarities >= 0.8) & (similarities < 0.83)].mean() > 0.99
    )


def test_keeps_first_line_per_cluster_and_preserves_layout(spark):
    notice = "All rights reserved by the Example Publishing House of Springfield"
    texts = [
        f"Title\n\n{notice}, 2020.\n\nTitle\n",
        f"  {notice}, 2021.\r\nÉté 🙂\r\n \r\nlast",
        f"{notice}, 2020.",
        None,
        "",
        "title\nÉté 🙂",
    ]
    docs = with_dirty_data(make_documents(spark, texts))
    cleaned = remove_repeated_lines(docs, list_as="removed")
    assert cleaned.columns == [*docs.columns, "removed"]
    assert collect_by_id(cleaned, "text", "n_chars", "removed", "change") == {
        0: (f"Title\n\n{notice}, 2020.\n\n", len(notice) + 16, [4], "mine"),
        1: ("Été 🙂\r\n \r\nlast", 14, [0], "mine"),
        2: ("", 0, [0], "mine"),
        3: (None, 0, [], "mine"),
        4: ("", 0, [], "mine"),
        5: ("title", 5, [1], "mine"),
    }
    assert collect_by_id(
        remove_repeated_lines(docs, drop_emptied=True), "text"
    ).keys() == {0, 1, 3, 4, 5}


@pytest.mark.parametrize("block_texts", [12, 3])
def test_lines_in_hot_buckets_match_brute_force(spark, as_if_large, block_texts):
    rng = Random(2)
    originals = [random_text(rng, n_words) for n_words in (12, 20, 20, 45)]

    def make_line():
        return replace_random_words(
            rng, rng.choice(originals), rng.choice([0, 1, 1, 2, 9])
        )

    docs = [[make_line() for _ in range(rng.randint(1, 9))] for _ in range(90)]
    long_line = random_text(rng, 50_000)
    docs.append([long_line, f"{long_line} again", long_line[:150_000]])
    line_keys = [
        (doc_id, line_no)
        for doc_id, lines in enumerate(docs)
        for line_no in range(len(lines))
    ]
    shingle_sets = [shingle_set(line) for lines in docs for line in lines]
    roots = find_connected_components(shingle_sets, lambda a, b: jaccard(a, b) >= 0.8)
    expected = [
        (*line_keys[i], *line_keys[root]) for i, root in enumerate(roots) if i != root
    ]

    docs_df = make_documents(spark, map("\n".join, docs))
    assert (
        sorted_rows(find_duplicate_lines(docs_df, block=BlockSize(block_texts)))
        == expected
    )


def test_handles_empty_table_and_blank_documents(spark):
    assert remove_repeated_lines(make_documents(spark, [])).collect() == []
    assert find_duplicate_lines(make_documents(spark, [None, "\n \n"])).collect() == []


def test_removes_duplicate_lines_from_sample_corpus(spark, data_dir, sample_texts):
    actual = collect_by_id(line_dedup(spark, data_dir), "text", "removed_lines")
    assert actual.keys() == sample_texts.keys()
    retained_lines = []
    for doc_id, (text, removed) in actual.items():
        lines = [
            line
            for i, line in enumerate(sample_texts[doc_id].split("\n"))
            if i not in removed
        ]
        assert text == "\n".join(lines)
        retained_lines += filter(str.strip, lines)
    distinct_lines = {
        line for text in sample_texts.values() for line in text.split("\n")
    }
    assert (
        0.9 * len(distinct_lines)
        < len(retained_lines)
        == len(set(retained_lines))
        < len(distinct_lines)
    )
