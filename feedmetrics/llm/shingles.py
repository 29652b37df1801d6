"""Convert texts to weighted shingle sets and compute their exact similarity.

Each shingle is represented by its 64-bit hash.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from feedmetrics.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
)

# Allow for floating-point error when a similarity is exactly at the threshold.
_ROUNDING_TOLERANCE = 1e-12

# Groups up to this size are compared directly. Larger ones are prefiltered with matrix products.
_SMALL_GROUP_SIZE = 4
_COLUMNS_PER_BATCH = 2048


class ShingleBag(NamedTuple):
    """A text's distinct shingles in ascending order, with their weights (each at least 1)."""

    shingles: np.ndarray
    weights: np.ndarray


class Shingles(NamedTuple):
    """The concatenated shingle hashes of several texts, with per-text offsets."""

    hashes: np.ndarray
    offsets: np.ndarray

    def bags(self, weighted: bool) -> Iterator[ShingleBag]:
        """Yield one bag per text. Weights are 1 + log10(count) if `weighted`, otherwise 1."""
        for start, end in pairwise(self.offsets.tolist()):
            sorted_hashes = np.sort(self.hashes[start:end])
            is_boundary = np.ones(len(sorted_hashes) + 1, bool)
            np.not_equal(sorted_hashes[1:], sorted_hashes[:-1], out=is_boundary[1:-1])
            (bounds,) = is_boundary.nonzero()
            weights = (
                1 + np.log10(np.diff(bounds)) if weighted else np.ones(len(bounds) - 1)
            )
            yield ShingleBag(sorted_hashes[bounds[:-1]], weights)


def hash_shingles(units: np.ndarray, offsets: np.ndarray, width: int) -> Shingles:
    """Hash each sliding window of `width` units in a text, padding shorter texts to one shingle."""
    lengths = np.diff(offsets)
    if (padding := np.maximum(width - lengths, 0)).any():
        units = np.insert(units, np.repeat(offsets[1:], padding), GOLDEN_GAMMA)
        lengths = lengths + padding
    n_windows = max(len(units) - width + 1, 0)
    hashes = units[:n_windows].copy()
    for shift in range(1, width):
        hashes *= GOLDEN_GAMMA
        hashes += units[shift : shift + n_windows]
    within_text = np.ones(len(units), bool)
    within_text[np.cumsum(lengths)[:, None] - np.arange(1, width)] = False
    return Shingles(
        mix64(hashes[within_text[:n_windows]]), lengths_to_offsets(lengths - width + 1)
    )


def probability_jaccard(left: ShingleBag, right: ShingleBag) -> float:
    """Compute the sum over shared shingles i of 1 / sum over all j of max(x_j / x_i, y_j / y_i).

    This is the probability that weighted sampling picks the same shingle from both bags. With
    equal weights, it reduces to the standard Jaccard similarity.
    """
    indices = right.shingles.searchsorted(left.shingles)
    is_shared = right.shingles.take(indices, mode="clip") == left.shingles
    x_total = float(left.weights.sum())
    y_total = float(right.weights.sum())
    if x_total == len(left.weights) and y_total == len(right.weights):
        n_shared = np.count_nonzero(is_shared)
        return n_shared / (x_total + y_total - n_shared)

    # After sorting by x / y, the maximum is y_j / y_i for j <= i and x_j / x_i for j > i.
    x = left.weights[is_shared]
    y = right.weights[indices[is_shared]]
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    x_suffix_sum = x_total - np.cumsum(x)
    y_prefix_sum = y_total - y.sum() + np.cumsum(y)
    return float(np.sum(1 / (x_suffix_sum / x + y_prefix_sum / y)))


def merge_similar_clusters(
    bags: Sequence[ShingleBag], labels: np.ndarray, n_probes: int, threshold: float
) -> np.ndarray:
    """Merge the clusters of similar bags under the smaller label and return the updated labels.

    Each of the first `n_probes` bags is compared with all later bags, skipping pairs that already
    share a label. A group of near-duplicates therefore costs one comparison per member.
    """
    labels = labels.copy()
    if len(bags) <= _SMALL_GROUP_SIZE:
        is_candidate = np.ones((n_probes, len(bags)), bool)
    else:
        is_candidate = _prefilter_pairs(bags, n_probes, threshold)
    for i in range(n_probes):
        (candidate_offsets,) = (
            is_candidate[i, i + 1 :] & (labels[i + 1 :] != labels[i])
        ).nonzero()
        for j in (candidate_offsets + i + 1).tolist():
            low, high = sorted((labels[i], labels[j]))
            if (
                low != high
                and probability_jaccard(bags[i], bags[j])
                >= threshold - _ROUNDING_TOLERANCE
            ):
                labels[labels == high] = low
    return labels


def _prefilter_pairs(
    bags: Sequence[ShingleBag], n_probes: int, threshold: float
) -> np.ndarray:
    """Return a mask of candidate pairs, using an upper bound that is exact for equal weights.

    If the shared shingles account for fractions a and b of the two bags' total weights, the
    similarity is at most 1 / (1/a + 1/b - 1).
    """
    bag_indices = offsets_to_parent_indices(
        lengths_to_offsets([len(bag.shingles) for bag in bags])
    )
    fractions = np.concatenate(
        [bag.weights / bag.weights.sum() for bag in bags], dtype=np.float32
    )
    shingles = np.concatenate([bag.shingles for bag in bags])
    order = np.argsort(shingles)
    is_duplicate = np.diff(shingles[order]) == 0
    equals_prev = np.append(False, is_duplicate)
    equals_next = np.append(is_duplicate, False)
    is_shared = equals_prev | equals_next
    columns = np.cumsum(~equals_prev[is_shared]) - 1
    bag_indices = bag_indices[order[is_shared]]
    fractions = fractions[order[is_shared]]

    a, b = np.zeros((2, n_probes, len(bags)), np.float32)
    batch_starts = np.flatnonzero(np.diff(columns // _COLUMNS_PER_BATCH, prepend=-1))
    for start, end in pairwise([*batch_starts, len(columns)]):
        batch_columns = columns[start:end] % _COLUMNS_PER_BATCH
        weight_matrix = np.zeros((len(bags), batch_columns[-1] + 1), np.float32)
        weight_matrix[bag_indices[start:end], batch_columns] = fractions[start:end]
        indicator_matrix = (weight_matrix > 0).astype(np.float32)
        a += weight_matrix[:n_probes] @ indicator_matrix.T
        b += indicator_matrix[:n_probes] @ weight_matrix.T
    # The margin allows for float32 rounding error.
    return a * b > (threshold - 1e-3) * (a + b - a * b)
