"""Approximate vector similarity search using passes sorted by random projections.

Passes run in rounds. After each round, the local density around a vector gives an estimate of the
probability that one of its neighbours was missed. Only vectors for which this is still too high
enter the next round, since an edge meets the recall target once either endpoint does.

See Charikar, "Similarity Estimation Techniques from Rounding Algorithms" (2002), and for the
per-vector stopping criterion, Aumüller et al., "PUFFINN" (2019).
"""

import math
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmetrics.functions.numbers import integer_divide
from feedmetrics.llm.components import connected_components, find_component_roots
from feedmetrics.llm.staging import StagingTables
from feedmetrics.llm.vectors import normalize_vectors
from feedmetrics.operators.lookup import Lookup, join_lookup
from feedmetrics.operators.ordering import number_rows

_KEY_BITS = 64

# Each tile covers this many windows of a pass's sort order, plus one overlapping the next tile.
_WINDOWS_PER_TILE = 4

_VECTOR_SPACE_KEYS = ["label", "length"]
_MATCHES_SCHEMA = "node bigint, other bigint, partners bigint, depth tinyint"


@dataclass(frozen=True)
class ProjectionSearchConfig:
    """Cosine similarity threshold and recall settings for the random projection search.

    Each pass compares a vector with the `window` vectors on either side of it. Passes continue
    until a pair exactly at the threshold is found with probability about `recall`. A round has as
    many passes as uniformly distributed vectors would need, and at least `min_passes`. A label that
    fits in one window is compared exhaustively in the first pass and skipped in later ones.
    """

    threshold: float = 0.93
    window: int = 512
    min_passes: int = 12
    recall: float = 0.999
    seed: int = 0

    @property
    def agreement(self) -> float:
        """Per-bit collision probability for a pair at the threshold."""
        return 1 - math.acos(self.threshold) / math.pi

    @property
    def tile_rows(self) -> int:
        return _WINDOWS_PER_TILE * self.window

    def passes_for(self, n_vectors: int) -> int:
        # Two vectors are within a window if they share a key prefix that selects half a window.
        miss_prob = 1 - self.agreement ** math.log2(max(2 * n_vectors / self.window, 1))
        n_passes = math.ceil(math.log(1 - self.recall, miss_prob)) if miss_prob else 1
        return max(n_passes, self.min_passes)

    def bits(self, unit_vectors: np.ndarray, pass_no: int) -> np.ndarray:
        """Return each vector's sign bits for the random hyperplanes of the given pass."""
        rng = np.random.default_rng([self.seed, pass_no])
        return (
            unit_vectors @ rng.standard_normal((unit_vectors.shape[1], _KEY_BITS)) > 0
        )


class SimilarityGraph(NamedTuple):
    """Neighbour counts (`partners`) of matched nodes and component `roots` of non-root nodes."""

    partners: DataFrame
    roots: DataFrame


def build_similarity_graph(
    vectors: DataFrame, config: ProjectionSearchConfig, tables: StagingTables
) -> SimilarityGraph:
    """Build the graph of materialized, distinct vectors (node, label, length, embedding, copies).

    Neighbour counts are weighted by `copies`, and a pair is counted only in the first pass that
    places it within a window. A label switches to all-pairs comparison of its uncertain vectors
    once that would shuffle no more data than their passes already have.
    """
    active = vectors.withColumns(
        {"ranks": F.array().cast("array<bigint>"), "doubt": F.lit(1.0)}
    )
    matches, n_passes = [], 0
    while True:
        ranked, passes = _with_next_pass_ranks(active, n_passes, config, tables)
        # Materialize each pass to release its shuffle files, so they do not accumulate on disk.
        round_matches = _union_all(
            [
                tables.store(_compare_in_pass(ranked, pass_no, config))
                for pass_no in passes
            ]
        )
        matches.append(tables.store(_aggregate_by_node(round_matches)))
        uncertain = tables.store(_find_uncertain_vectors(ranked, matches[-1], config))
        n_passes = passes.stop
        roots = _find_roots(_union_all(matches), tables)
        if (
            uncertain.isEmpty()
            or (
                labels := _find_unresolved_labels(uncertain, roots, config)
            ).table.isEmpty()
        ):
            break
        uncertain = labels.attach_to(uncertain)
        small_groups = uncertain.filter(F.col("blocks") <= n_passes)
        matches.append(
            tables.store(_aggregate_by_node(_compare_all_pairs(small_groups, config)))
        )
        active = uncertain.filter(F.col("blocks") > n_passes).drop("blocks")
        if active.isEmpty():
            roots = _find_roots(_union_all(matches), tables)
            break
    matched_nodes = _union_all(matches).filter("partners > 0")
    return SimilarityGraph(
        matched_nodes.groupBy("node").agg(F.sum("partners").alias("partners")), roots
    )


def _find_roots(matches: DataFrame, tables: StagingTables) -> DataFrame:
    edges = matches.select("node", F.explode("others").alias("other"))
    return connected_components(edges.filter("node != other"), tables)


def _aggregate_by_node(matches: DataFrame) -> DataFrame:
    """Aggregate a round's tile results by node. Each tile has at most one row per node."""
    return matches.groupBy("node").agg(
        F.sum("partners").alias("partners"),
        F.collect_set("other").alias("others"),
        F.avg("depth").alias("depth"),
        F.count("depth").alias("passes"),
    )


def _union_all(dfs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, dfs)


def _with_next_pass_ranks(
    vectors: DataFrame,
    first_pass: int,
    config: ProjectionSearchConfig,
    tables: StagingTables,
) -> tuple[DataFrame, range]:
    """Append each node's sort positions for the next round to `ranks`. Only keys are sorted."""
    large_groups = Lookup(
        vectors.groupBy(_VECTOR_SPACE_KEYS)
        .count()
        .filter(F.col("count") > config.window),
        _VECTOR_SPACE_KEYS,
    )
    max_size = large_groups.table.agg(F.max("count")).first()[0]
    passes = range(
        first_pass, first_pass + (config.passes_for(max_size) if max_size else 1)
    )

    @F.arrow_udf("array<bigint>")
    def compute_sort_keys(embeddings: pa.Array) -> pa.Array:
        keys = np.zeros((len(embeddings), len(passes)), np.int64)
        lengths = embeddings.value_lengths().to_numpy()
        for length in np.unique(lengths):
            (rows,) = (lengths == length).nonzero()
            unit_vectors = normalize_vectors(embeddings.take(rows))
            packed = [
                np.packbits(config.bits(unit_vectors, pass_no), axis=1)
                for pass_no in passes
            ]
            keys[rows] = np.hstack(packed).view(">i8")
        offsets = np.arange(len(embeddings) + 1, dtype=np.int32) * len(passes)
        return pa.ListArray.from_arrays(offsets, keys.ravel())

    keys = vectors.select(
        "node", *_VECTOR_SPACE_KEYS, compute_sort_keys("embedding").alias("keys")
    )
    pass_keys = F.when(F.col("count").isNull(), F.slice("keys", 1, 1)).otherwise(
        F.col("keys")
    )
    entries = large_groups.attach_to(tables.store(keys), "left").select(
        "node", *_VECTOR_SPACE_KEYS, F.posexplode(pass_keys).alias("pass_no", "key")
    )
    # Break ties differently in each pass so that vectors with equal keys get new candidates.
    sort_columns = [
        "pass_no",
        *_VECTOR_SPACE_KEYS,
        "key",
        F.xxhash64("key", "node"),
        "node",
    ]
    numbered = number_rows(entries, sort_columns, path=tables.new_path()).rows
    positions = numbered.groupBy("node").agg(
        F.sort_array(F.collect_list("position")).alias("places")
    )
    ranked = vectors.join(positions, "node").withColumn(
        "ranks", F.concat("ranks", "places")
    )
    return tables.store(ranked.drop("places")), passes


def _compare_in_pass(
    ranked: DataFrame, pass_no: int, config: ProjectionSearchConfig
) -> DataFrame:
    """Compare each vector with the next `window` vectors in the pass's sort order."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("rank")
        unit_vectors = normalize_vectors(tile["embedding"].combine_chunks())
        n_owned = np.count_nonzero(tile["is_own"].to_numpy())
        depths = _required_prefix_bits(
            config.bits(unit_vectors, pass_no), n_owned, config.window
        )
        return _summarize_new_matches(
            tile,
            *_find_window_edges(unit_vectors, n_owned, config),
            depths,
            config.window,
        )

    owner_tile = integer_divide(F.col("rank"), config.tile_rows)
    overlap_tile = integer_divide(F.col("rank") - config.window, config.tile_rows)
    return (
        ranked.withColumn("rank", F.get("ranks", pass_no))
        .filter(F.col("rank").isNotNull())
        .withColumn("tile", F.explode(F.sequence(overlap_tile, owner_tile)))
        .withColumns(
            {
                "is_own": F.col("tile") == owner_tile,
                "ranks": F.slice("ranks", 1, pass_no),
            }
        )
        .drop("doubt")
        .groupBy(*_VECTOR_SPACE_KEYS, "tile")
        .applyInArrow(compare_tile, _MATCHES_SCHEMA)
    )


def _find_window_edges(
    unit_vectors: np.ndarray, n_owned: int, config: ProjectionSearchConfig
) -> np.ndarray:
    """Return endpoints of the edges from each of the first `n_owned` rows to its next `window` rows."""
    edges = [np.empty((2, 0), np.intp)]
    for start in range(0, n_owned, config.window):
        end = min(start + config.window, n_owned)
        cosines = unit_vectors[start:end] @ unit_vectors[start : end + config.window].T
        endpoints = np.array(
            np.divmod(np.flatnonzero(cosines >= config.threshold), cosines.shape[1])
        )
        distance = endpoints[1] - endpoints[0]
        edges.append(endpoints[:, (distance > 0) & (distance <= config.window)] + start)
    return np.concatenate(edges, axis=1)


def _required_prefix_bits(bits: np.ndarray, n_owned: int, window: int) -> np.ndarray:
    """Return the common prefix length that guarantees a neighbour is in each owned row's window.

    This is one bit longer than the prefix shared with the row at the window boundary, or 0 if the
    tile contains no such row.
    """
    rows = np.arange(len(bits))
    boundaries = np.where(rows + window < len(bits), rows + window, rows - window)
    prefix_mask = np.logical_and.accumulate(
        bits == bits.take(boundaries, axis=0, mode="clip"), axis=1
    )
    return np.where(
        (rows < n_owned) & (boundaries >= 0), prefix_mask.sum(axis=1) + 1, 0
    )


def _summarize_new_matches(
    tile: pa.Table, left: np.ndarray, right: np.ndarray, depths: np.ndarray, window: int
) -> pa.Table:
    """Return neighbour counts and spanning edges for pairs not compared in any pass in `ranks`."""
    ranks = tile["ranks"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    for previous_ranks in ranks.T:
        is_new = np.abs(previous_ranks[right] - previous_ranks[left]) > window
        left, right = left[is_new], right[is_new]

    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    n_neighbours = np.zeros(len(tile), np.int64)
    np.add.at(n_neighbours, left, copies[right])
    np.add.at(n_neighbours, right, copies[left])
    columns = {
        "node": nodes,
        "other": pa.array(
            nodes[find_component_roots(len(tile), left, right)], mask=n_neighbours == 0
        ),
        "partners": n_neighbours,
        "depth": pa.array(depths.astype(np.int8), mask=depths == 0),
    }
    return pa.table(columns).filter((n_neighbours > 0) | (depths > 0))


def _find_uncertain_vectors(
    ranked: DataFrame, round_stats: DataFrame, config: ProjectionSearchConfig
) -> DataFrame:
    """Return vectors whose miss probability (`doubt`) still exceeds 1 - recall after a round."""
    pass_miss_prob = 1 - F.pow(config.agreement, "depth")
    round_miss_probs = round_stats.select(
        "node", F.pow(pass_miss_prob, "passes").alias("missed")
    )
    return (
        ranked.join(
            round_miss_probs.filter(F.col("missed") > 1 - config.recall), "node"
        )
        .withColumn("doubt", F.col("doubt") * F.col("missed"))
        .filter(F.col("doubt") > 1 - config.recall)
        .drop("missed")
    )


def _find_unresolved_labels(
    uncertain: DataFrame, roots: DataFrame, config: ProjectionSearchConfig
) -> Lookup:
    """Return the labels that need more passes, with their number of `blocks` of uncertain vectors.

    Members of a component larger than the window fill each other's windows and never meet the
    stopping criterion. They do not make a label unresolved, but remain candidates for its other
    vectors. Edges within and between such components are computed exactly by `count_neighbours`
    and `find_cross_group_edges`.
    """
    large_components = (
        roots.groupBy("root").count().filter(F.col("count") >= config.window)
    )
    members = uncertain.select("node", *_VECTOR_SPACE_KEYS).join(roots, "node", "left")
    labels = (
        join_lookup(
            members.withColumn("root", F.coalesce("root", "node")),
            large_components,
            ["root"],
            "left",
        )
        .groupBy(_VECTOR_SPACE_KEYS)
        .agg(
            F.ceil(F.count("*") / config.tile_rows).alias("blocks"),
            F.bool_or(F.col("count").isNull()).alias("has_outsider"),
        )
    )
    return Lookup(
        labels.filter("has_outsider").drop("has_outsider"), _VECTOR_SPACE_KEYS
    )


def _compare_all_pairs(
    uncertain: DataFrame, config: ProjectionSearchConfig
) -> DataFrame:
    """Compare each block of a label with itself and all later blocks, using one tile per pair."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        unit_vectors = normalize_vectors(tile["embedding"].combine_chunks())
        blocks = tile["block"].to_numpy()
        low, high = (
            np.flatnonzero(blocks == tile[side][0].as_py()) for side in ("low", "high")
        )
        low_matches, high_matches = np.nonzero(
            unit_vectors[low] @ unit_vectors[high].T >= config.threshold
        )
        left, right = low[low_matches], high[high_matches]
        is_unique = (blocks[left] != blocks[right]) | (left < right)
        return _summarize_new_matches(
            tile, left[is_unique], right[is_unique], np.zeros(len(tile)), config.window
        )

    block_pair = {"low": F.least("block", "met"), "high": F.greatest("block", "met")}
    return (
        uncertain.withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
        .withColumn("met", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns(block_pair)
        .drop("doubt", "blocks", "met")
        .groupBy(*_VECTOR_SPACE_KEYS, *block_pair)
        .applyInArrow(compare_tile, _MATCHES_SCHEMA)
    )
