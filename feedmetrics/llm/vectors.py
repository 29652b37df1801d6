"""Vector normalization and exact neighbour counts within and across groups of any size."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmetrics.llm.staging import StagingTables
from feedmetrics.llm.tables import bind_once
from feedmetrics.operators.lookup import join_lookup

# Margin added to the core's cosine threshold to absorb floating-point error.
_TOLERANCE = 1e-9

# Margin by which an angle must exceed its bound before a candidate is pruned. For angles near 0,
# arccos loses half its significant digits.
_ANGLE_TOLERANCE = 1e-5


def normalize_vectors(vectors: pa.ListArray) -> np.ndarray:
    """Convert non-zero vectors of equal dimension to a float64 matrix with L2-normalized rows."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    # Scaling by a power of two is exact, and prevents overflow or underflow when squaring.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def count_neighbours(
    members: DataFrame, threshold: float, block_size: int, staging: StagingTables
) -> DataFrame:
    """For each `node`, sum the `copies` of its neighbours with the same `root`.

    Two nodes are neighbours if their cosine similarity is at least `threshold`. Vectors within half
    the threshold angle of their group's centroid form its core. By the triangle inequality they are
    all neighbours, so they need no comparison. Only non-core vectors are compared with the group,
    in tiles of about `block_size` by `block_size` vectors that return only counts.
    """
    core_threshold = math.cos(math.acos(threshold) / 2) + _TOLERANCE
    with_centroids = join_lookup(members, _compute_centroids(members), ["root"])
    in_core = F.coalesce(_cosine_to_centroid() >= core_threshold, F.lit(False))
    members = staging.store(
        with_centroids.withColumn("in_core", in_core).drop("centre")
    )
    group_stats = members.groupBy("root").agg(
        F.sum(F.when(F.col("in_core"), F.col("copies"))).alias("core_copies"),
        F.ceil(F.count_if(~F.col("in_core")) / block_size).alias("rows"),
        F.ceil(F.count("*") / block_size).alias("columns"),
    )
    members = join_lookup(members, group_stats, ["root"])

    def assign_tiles(
        df: DataFrame, row: Column, column: Column, is_probe: bool
    ) -> DataFrame:
        tile_columns = (
            row.alias("row"),
            column.alias("column"),
            F.lit(is_probe).alias("is_probe"),
        )
        return df.select(
            "root", *tile_columns, "node", "embedding", "copies", "in_core"
        )

    def count_in_tile(tile: pa.Table) -> pa.Table:
        return _count_neighbours_in_tile(tile, threshold)

    non_core_counts = (
        assign_tiles(
            members.filter("NOT in_core"),
            _hash_block_id("rows"),
            _explode_block_ids("columns"),
            True,
        )
        .union(
            assign_tiles(
                members.filter("rows > 0"),
                _explode_block_ids("rows"),
                _hash_block_id("columns"),
                False,
            )
        )
        .groupBy("root", "row", "column")
        .applyInArrow(count_in_tile, "node bigint, partners bigint")
    )
    core_counts = members.filter("in_core").selectExpr(
        "node", "core_copies - copies AS partners"
    )
    return (
        non_core_counts.union(core_counts)
        .groupBy("node")
        .agg(F.sum("partners").alias("partners"))
    )


def find_cross_group_edges(
    members: DataFrame,
    blocking_keys: list[str],
    threshold: float,
    block_size: int,
    staging: StagingTables,
) -> DataFrame:
    """Find all edges between groups with equal `blocking_keys`, as (node, root, other, partners).

    A group lies within its radius of its centroid. By the triangle inequality, a vector more than
    the threshold angle beyond that radius has no neighbour in the group and is pruned. The rest are
    compared in tiles of about `block_size` by `block_size` vectors. A node gets one row per tile in
    which it has neighbours, with their summed `copies` in `partners`.
    """
    max_angle = math.acos(threshold) + _ANGLE_TOLERANCE
    neighbouring_groups = _find_neighbouring_groups(
        members, blocking_keys, max_angle, block_size, staging
    )
    pair_keys = {"low": F.least("root", "other"), "high": F.greatest("root", "other")}
    candidates = staging.store(
        join_lookup(members.drop(*blocking_keys), neighbouring_groups, ["root"])
        .filter(
            F.coalesce(_angle_to_centroid() <= F.col("radius") + max_angle, F.lit(True))
        )
        .drop("centre", "radius")
        .withColumns(pair_keys)
    )
    is_low = F.col("root") == F.col("low")
    grid_sizes = candidates.groupBy(*pair_keys).agg(
        F.ceil(F.count_if(is_low) / block_size).alias("rows"),
        F.ceil(F.count_if(~is_low) / block_size).alias("columns"),
    )
    candidates = join_lookup(
        candidates, grid_sizes.filter("rows > 0 AND columns > 0"), [*pair_keys]
    )

    def count_in_tile(tile: pa.Table) -> pa.Table:
        unit_vectors = normalize_vectors(tile["embedding"].combine_chunks())
        copies = tile["copies"].to_numpy()
        low_mask = tile["root"].to_numpy() == tile["low"].to_numpy()
        adjacency = unit_vectors[low_mask] @ unit_vectors[~low_mask].T >= threshold
        counts = np.empty(len(tile), np.int64)
        counts[low_mask], counts[~low_mask] = (
            adjacency @ copies[~low_mask],
            copies[low_mask] @ adjacency,
        )
        edges = tile.select(["node", "root", "other"])
        return edges.append_column("partners", pa.array(counts)).filter(counts > 0)

    def assign_tiles(df: DataFrame, row: Column, column: Column) -> DataFrame:
        return df.select("*", row.alias("row"), column.alias("column"))

    return staging.store(
        assign_tiles(
            candidates.filter(is_low),
            _hash_block_id("rows"),
            _explode_block_ids("columns"),
        )
        .union(
            assign_tiles(
                candidates.filter(~is_low),
                _explode_block_ids("rows"),
                _hash_block_id("columns"),
            )
        )
        .groupBy(*pair_keys, "row", "column")
        .applyInArrow(
            count_in_tile, "node bigint, root bigint, other bigint, partners bigint"
        )
    )


def _find_neighbouring_groups(
    members: DataFrame,
    blocking_keys: list[str],
    max_angle: float,
    block_size: int,
    staging: StagingTables,
) -> DataFrame:
    """Per `root`, return the `centre` and `radius` of each `other` possibly within `max_angle`."""
    radius = F.max(F.coalesce(_angle_to_centroid(), F.lit(math.pi)))
    groups = staging.store(
        join_lookup(members, _compute_centroids(members), ["root"])
        .groupBy("root", *blocking_keys)
        .agg(F.first("centre").alias("centre"), radius.alias("radius"))
    )
    block_counts = groups.groupBy(blocking_keys).agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )

    def find_pairs_in_tile(tile: pa.Table) -> pa.Table:
        roots, radii, block_ids = (
            tile[name].to_numpy() for name in ("root", "radius", "block")
        )
        components = tile["centre"].combine_chunks().flatten().fill_null(0)
        centroids = components.to_numpy().reshape(len(tile), -1)
        low, high = (
            np.flatnonzero(block_ids == tile[side][0].as_py())
            for side in ("low", "high")
        )
        angles = np.arccos(np.clip(centroids[low] @ centroids[high].T, -1, 1))
        low_matches, high_matches = np.nonzero(
            angles <= radii[low, None] + radii[high] + max_angle
        )
        left, right = low[low_matches], high[high_matches]
        pairs = roots[
            np.array([left, right])[
                :, (block_ids[left] != block_ids[right]) | (left < right)
            ]
        ]
        return pa.table({"root": pairs.ravel(), "other": pairs[::-1].ravel()})

    tile_keys = {"low": F.least("block", "met"), "high": F.greatest("block", "met")}
    return (
        join_lookup(groups, block_counts, blocking_keys)
        .select(
            "*",
            _hash_block_id("blocks", "root").alias("block"),
            _explode_block_ids("blocks").alias("met"),
        )
        .withColumns(tile_keys)
        .groupBy(*blocking_keys, *tile_keys)
        .applyInArrow(find_pairs_in_tile, "root bigint, other bigint")
        .join(groups.select(F.col("root").alias("other"), "centre", "radius"), "other")
    )


def _hash_block_id(block_count_column: str, key: str = "node") -> Column:
    return F.pmod(F.xxhash64(key), block_count_column)


def _explode_block_ids(block_count_column: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(block_count_column) - 1))


def _cosine_to_centroid() -> Column:
    """Return the cosine similarity to the centroid, or null if the group's mean vector is zero."""
    return _array_sum(
        F.zip_with(_l2_normalize("embedding"), "centre", lambda x, y: x * y)
    )


def _angle_to_centroid() -> Column:
    def clamped_acos(cosine: Column) -> Column:
        return F.acos(F.when(F.abs(cosine) > 1, F.signum(cosine)).otherwise(cosine))

    return bind_once(_cosine_to_centroid(), clamped_acos)


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def _l2_normalize(vector: Column | str) -> Column:
    """Scale a vector to unit L2 norm. A zero vector yields null components."""
    return F.aggregate(
        vector,
        F.lit(0.0),
        lambda norm, x: F.hypot(norm, x),
        lambda norm: F.transform(vector, lambda x: F.try_divide(x, norm)),
    )


def _compute_centroids(members: DataFrame) -> DataFrame:
    """Compute each group's centroid as the normalized mean of its unit vectors."""
    components = members.select(
        "root", F.posexplode(_l2_normalize("embedding")).alias("axis", "value")
    )
    means = components.groupBy("root", "axis").agg(F.avg("value").alias("value"))
    mean_vector = F.sort_array(F.collect_list(F.struct("axis", "value")))["value"]
    return means.groupBy("root").agg(_l2_normalize(mean_vector).alias("centre"))


def _count_neighbours_in_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Count all neighbours of probe (non-core) vectors, and non-core neighbours of core vectors."""
    unit_vectors = normalize_vectors(tile["embedding"].combine_chunks())
    nodes, copies, is_probe = (
        tile[name].to_numpy() for name in ("node", "copies", "is_probe")
    )
    adjacency = unit_vectors[is_probe] @ unit_vectors[~is_probe].T >= threshold
    adjacency &= nodes[is_probe, None] != nodes[~is_probe]
    counts = np.empty(len(tile), np.int64)
    counts[is_probe] = adjacency @ copies[~is_probe]
    counts[~is_probe] = (copies[is_probe] @ adjacency) * tile["in_core"].to_numpy()[
        ~is_probe
    ]
    return pa.table({"node": nodes, "partners": counts})
