from collections import Counter
from math import log10
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from feedmetrics.llm.arrays import mix64
from feedmetrics.llm.banding import BlockSize
from feedmetrics.llm.near_dedup import (
    WordShingles,
    drop_near_duplicates,
    group_near_copies,
    near_dedup,
    prob_min_hash,
)
from feedmetrics.llm.shingles import ShingleBag, probability_jaccard
from tests.llm.support import (
    collect_by_id,
    with_dirty_data,
    make_documents,
    find_connected_components,
    random_text,
    with_conflicting_columns,
    replace_random_words,
)


def shingle_weights(text):
    words = (text or "").lower().split()
    counts = Counter(
        " ".join(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )
    return {shingle: 1 + log10(count) for shingle, count in counts.items()}


def are_similar(x, y):
    if x.keys().isdisjoint(y):
        return False
    weights = Counter((x.get(shingle, 0), y.get(shingle, 0)) for shingle in x | y)
    similarity = sum(
        count / sum(n * max(xj / xi, yj / yi) for (xj, yj), n in weights.items())
        for (xi, yi), count in weights.items()
        if xi and yi
    )
    return similarity >= 0.8 - 1e-12


def brute_force_components(texts):
    return dict(
        enumerate(
            find_connected_components([*map(shingle_weights, texts)], are_similar)
        )
    )


@pytest.mark.parametrize("shingles", [3, 40, 3000])
def test_prob_min_hash_estimates_probability_jaccard(shingles):
    rng = np.random.default_rng(shingles)
    hashes = np.sort(mix64(np.arange(shingles + shingles // 3, dtype=np.uint64)))
    overlapping = (hashes[:shingles], hashes[-shingles:])
    left, right = (
        ShingleBag(subset, rng.integers(1, 9, shingles)) for subset in overlapping
    )
    left_sig, right_sig = prob_min_hash([left, right], 8000)
    assert np.mean(left_sig == right_sig) == pytest.approx(
        probability_jaccard(left, right), abs=0.02
    )


def test_signatures_are_independent_of_batching():
    rng = Random(1)
    texts = ["", "one", *(random_text(rng, n_words) for n_words in (5, 9, 4000))]
    unbatched = [WordShingles().signatures(pa.array([text]))[0] for text in texts]
    assert np.array_equal(WordShingles().signatures(pa.array(texts)), unbatched)


def test_grouping_applies_threshold_and_weights_and_handles_edge_cases(spark):
    rng = Random(2)
    words = random_text(rng, 14).split()
    phrase = random_text(rng, 5)
    texts = [
        " ".join(words),
        " ".join(words[:12]),  # Shares 8 of 10 shingles
        " ".join(words[3:]),  # Shares 7 of 10 shingles
        "\n  ".join(words).upper(),
        f"{phrase} " * 200 + "one",
        f"{phrase} " * 200
        + "other",  # Shares only 5 of 7 shingles, but they have higher weights
        None,
        "",
        " \n",
        "two words",
        "Two  words",
        "two words more",
        f"{phrase} " * 200
        + random_text(rng, 30),  # Shares most words, but is not a near-duplicate
    ]
    groups = collect_by_id(
        group_near_copies(make_documents(spark, texts)),
        "class_id",
        "class_size",
        "kept",
    )
    class_ids = [0, 0, 2, 0, 4, 4, 6, 6, 6, 9, 9, 11, 12]
    expected = [
        (root, class_ids.count(root), doc_id == root)
        for doc_id, root in enumerate(class_ids)
    ]
    assert groups == dict(enumerate(expected))


@pytest.mark.parametrize(
    "block", [*map(BlockSize, (512, 9, 2)), BlockSize(text_bytes=4000)]
)
def test_hot_groups_chains_and_shared_passages_match_brute_force(
    spark, as_if_large, block
):
    rng = Random(3)
    original = random_text(rng, 120)
    passage = random_text(rng, 80)
    chain = [random_text(rng, 100)]
    for _ in range(25):
        chain.append(replace_random_words(rng, chain[-1], 1))
    overlapping_texts = [f"{passage} {random_text(rng, 14)}" for _ in range(50)]
    texts = [
        *[original] * 40,
        *(replace_random_words(rng, original, rng.randint(1, 4)) for _ in range(70)),
        *chain,
        *overlapping_texts,
        *(replace_random_words(rng, text, 1) for text in overlapping_texts[:15]),
    ]
    rng.shuffle(texts)
    groups = group_near_copies(make_documents(spark, texts), block=block)
    assert collect_by_id(groups, "class_id") == brute_force_components(texts)


def test_dedup_compares_long_texts_in_full_and_preserves_columns(spark):
    rng = Random(4)
    prefix = random_text(rng, 60_000)
    suffix = random_text(rng, 40_000)
    texts = [
        f"{prefix} {suffix}",
        f"{prefix} {random_text(rng, 40_000)}",
        f"new {prefix} {suffix}",
    ]
    docs = make_documents(spark, texts)
    expected = with_conflicting_columns(docs.filter("doc_id < 2")).collect()
    assert sorted(drop_near_duplicates(with_dirty_data(docs)).collect()) == sorted(
        expected
    )


def test_handles_empty_table(spark):
    assert group_near_copies(make_documents(spark, [])).collect() == []


def test_sample_corpus_matches_brute_force(spark, data_dir, sample_texts):
    doc_ids = sorted(sample_texts)
    expected = brute_force_components([sample_texts[doc_id] for doc_id in doc_ids])
    actual = collect_by_id(near_dedup(spark, data_dir), "class_id")
    assert actual == {doc_ids[i]: doc_ids[root] for i, root in expected.items()}
