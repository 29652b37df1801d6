"""Cluster similar texts, using LSH banding to find candidates and exact comparison to verify them.

Candidate pairs are never materialized. Texts that share an LSH bucket join a candidate group keyed
by the bucket's smallest member (`leader`), and the task that processes a group emits only spanning
edges. A group too large for one task is first clustered block by block. Its outliers, the members
outside its largest cluster, are then compared with all members, tile by tile, so that no match is
missed. A group with many outliers is first split by its members' rare shingles.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmetrics.llm.arrays import GOLDEN_GAMMA, mix64, iter_text_chunks
from feedmetrics.llm.components import connected_components
from feedmetrics.llm.rare_shingles import group_by_rare_shingles
from feedmetrics.llm.shingles import ShingleBag, merge_similar_clusters
from feedmetrics.llm.staging import StagingTables
from feedmetrics.llm.tables import digest
from feedmetrics.operators.lookup import Lookup, join_lookup
from feedmetrics.sources.workspace import distribute_package

# Bytes of text to shingle at a time, so that the arrays fit in the CPU cache.
_CHUNK_BYTES = 2**17

# Number of band-entry shards per input partition, which bounds the size of each shard.
_SHARDS_PER_PARTITION = 4

# One in this many members of a large group is replicated to a second block to connect the blocks.
_VISITING = 8

# Above this many outlier blocks, counting shingles is cheaper than exhaustive comparison.
_MAX_OUTLIER_BLOCKS = 8

_EDGES_PER_BATCH = 50_000


class SimilarityMeasure(Protocol):
    """A text similarity measure: signatures find candidates, and shingle bags verify them."""

    threshold: float
    bands: int

    def signatures(self, texts: pa.Array) -> np.ndarray:
        """Return one signature per text. The per-position match probability equals similarity."""

    def bags(self, texts: pa.Array) -> Iterator[ShingleBag]:
        """Yield the weighted shingles of each text."""


class BlockSize(NamedTuple):
    """Approximate size limits for one comparison block. They do not affect recall."""

    texts: int = 512
    text_bytes: int = 2**20

    def blocks_for(self, num_texts: Column, num_bytes: Column) -> Column:
        num_blocks = F.ceil(
            F.greatest(num_texts / self.texts, num_bytes / self.text_bytes)
        )
        return F.least(num_blocks, num_texts)


def with_cluster_keys(
    df: DataFrame,
    measure: SimilarityMeasure,
    staging: StagingTables,
    block_size: BlockSize = BlockSize(),
) -> DataFrame:
    """Replace the `text` column, which must not contain nulls, with the cluster key `class_key`.

    Rows get the same key if their texts are transitively similar. Identical texts are deduplicated
    before comparison, so exact duplicates add no candidates.
    """
    distribute_package(df.sparkSession)
    # Identify each text by its hash (`handle`) until needed. A collision only adds a candidate.
    texts = df.select(F.xxhash64("text").alias("handle"), "text")
    groups = staging.store(_find_candidate_groups(texts, measure))
    candidate_texts = join_lookup(
        texts, groups.select("handle").distinct(), ["handle"]
    ).distinct()
    candidates = staging.store(
        candidate_texts.withColumns(
            {
                "node": F.monotonically_increasing_id(),
                "digest": digest("text"),
                "size": F.octet_length("text"),
            }
        )
    )
    roots = _cluster_candidates(groups, candidates, measure, staging, block_size)
    clusters = candidates.select("node", "digest").join(roots, "node", "left")
    clusters = clusters.select("digest", F.coalesce("root", "node").alias("root"))

    digests = df.withColumn("digest", digest("text")).drop("text")
    cluster_key = F.coalesce(F.unhex(F.hex("root")), "digest")
    keyed = join_lookup(digests, clusters, ["digest"], "left").withColumn(
        "class_key", cluster_key
    )
    return keyed.drop("digest", "root")


def _find_candidate_groups(texts: DataFrame, measure: SimilarityMeasure) -> DataFrame:
    """Return the distinct (leader, handle) pairs of all LSH buckets with more than one text.

    Most buckets hold one text, so entries are shuffled as arrays, which is far cheaper than one row
    each. Within a batch, a bucket's smallest handle is its head. Only heads are sent to the
    bucket's shard, so a hot bucket contributes one entry per batch. The other members inherit the
    leader from their head.
    """
    shards = _SHARDS_PER_PARTITION * max(texts.rdd.getNumPartitions(), 1)
    entry_schema = "shard bigint, buckets array<bigint>, heads array<bigint>, members array<bigint>"
    collisions = (
        texts.mapInArrow(partial(_build_band_entries, measure, shards), entry_schema)
        .groupBy("shard")
        .applyInArrow(
            _find_bucket_collisions,
            "bucket bigint, head bigint, handle bigint, leader bigint",
        )
    )
    leader = F.min("leader").over(Window.partitionBy("bucket", "head"))
    return collisions.select(leader.alias("leader"), "handle").distinct()


def _compute_band_keys(measure: SimilarityMeasure, texts: pa.Array) -> np.ndarray:
    bands = measure.signatures(texts).reshape(len(texts), measure.bands, -1)
    keys = np.arange(measure.bands, dtype=np.uint64)
    for row in range(bands.shape[2]):
        keys = mix64(keys * GOLDEN_GAMMA + bands[:, :, row])
    return keys.ravel().view(np.int64)


def _build_band_entries(
    measure: SimilarityMeasure, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        handles, first_indices = np.unique(
            batch["handle"].to_numpy(), return_index=True
        )
        texts = batch["text"].take(first_indices)
        keys = np.concatenate(
            [
                _compute_band_keys(measure, t)
                for t in iter_text_chunks(texts, _CHUNK_BYTES)
            ]
        )
        order = np.argsort(keys)
        keys, members = keys[order], handles[order // measure.bands]
        starts, sizes = _find_runs(keys)
        heads = np.minimum.reduceat(members, starts)
        yield _group_by_shard(keys[starts], shards, keys[starts], heads, None)

        has_collision = np.repeat(sizes > 1, sizes)
        columns = [
            column[has_collision] for column in (keys, np.repeat(heads, sizes), members)
        ]
        order = np.argsort(columns[1])
        yield _group_by_shard(
            columns[1][order], shards, *(column[order] for column in columns)
        )


def _find_runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(sorted_values))


def _group_by_shard(
    hashes: np.ndarray, shards: int, *columns: np.ndarray | None
) -> pa.RecordBatch:
    """Range-partition by `hashes`, which must be ascending, into one row of arrays per shard."""
    shard_ids = ((hashes >> 32) * shards) >> 32
    starts, _ = _find_runs(shard_ids)
    offsets = np.append(starts, len(shard_ids)).astype(np.int32)
    null_lists = pa.nulls(len(starts), pa.list_(pa.int64()))
    lists = [
        null_lists if c is None else pa.ListArray.from_arrays(offsets, c)
        for c in columns
    ]
    return pa.record_batch(
        [shard_ids[starts], *lists], ["shard", "buckets", "heads", "members"]
    )


def _find_bucket_collisions(entries: pa.Table) -> pa.Table:
    """Return bucket collisions within and across batches, with the smallest head as leader."""

    def flatten(table: pa.Table, *names: str) -> list[np.ndarray]:
        return [table[name].combine_chunks().flatten().to_numpy() for name in names]

    names = ["bucket", "head", "handle", "leader"]
    local_entries = entries.filter(entries["members"].is_valid())
    within_batches = pa.table(
        flatten(local_entries, "buckets", "heads", "members", "heads"), names
    )

    buckets, heads = flatten(
        entries.filter(entries["members"].is_null()), "buckets", "heads"
    )
    order = np.argsort(buckets)
    buckets, heads = buckets[order], heads[order]
    starts, sizes = _find_runs(buckets)
    min_heads = np.minimum.reduceat(heads, starts)
    max_heads = np.maximum.reduceat(heads, starts)
    has_collision = np.repeat(min_heads != max_heads, sizes)
    columns = (buckets, heads, heads, np.repeat(min_heads, sizes))
    across_batches = pa.table([column[has_collision] for column in columns], names)
    collisions = pa.concat_tables([within_batches, across_batches])
    return collisions.group_by(names, use_threads=False).aggregate([])


def _cluster_candidates(
    groups: DataFrame,
    candidates: DataFrame,
    measure: SimilarityMeasure,
    staging: StagingTables,
    block_size: BlockSize,
) -> DataFrame:
    """Return the cluster `root` of each candidate `node`, omitting the roots themselves."""

    def find_edges(tiles: DataFrame) -> DataFrame:
        tile_keys = ["leader", "row", "column"]
        return staging.store(
            tiles.join(candidates.select("node", "text"), "node")
            .repartition(*tile_keys)
            .sortWithinPartitions(*tile_keys, F.desc("is_probe"), "node")
            .select(*tile_keys, "is_probe", "label", "text")
            .mapInArrow(
                partial(_find_edges_in_tiles, measure), "node bigint, other bigint"
            )
        )

    members = groups.join(candidates.select("handle", "node", "size"), "handle").drop(
        "handle"
    )
    num_blocks = block_size.blocks_for(F.count("*"), F.sum("size")).alias("blocks")
    large_groups = Lookup(
        members.groupBy("leader").agg(num_blocks).filter("blocks > 1"), ["leader"]
    )
    edges = find_edges(_build_diagonal_tiles(large_groups.attach_to(members, "left")))
    roots = connected_components(edges, staging)
    if large_groups.table.isEmpty():
        return roots

    labeled = large_groups.attach_to(members).join(roots, "node", "left")
    label = F.coalesce("root", "node").alias("label")
    labeled = staging.store(labeled.select("leader", "node", "size", label))
    grids = _plan_tile_grids(labeled, block_size)
    if not grids.table.filter(F.col("rows") > _MAX_OUTLIER_BLOCKS).isEmpty():
        labeled = _split_oversized_groups(
            grids.attach_to(labeled), candidates, measure, staging
        )
        grids = _plan_tile_grids(labeled, block_size)
    outlier_edges = find_edges(_build_outlier_tiles(grids.attach_to(labeled)))
    if outlier_edges.isEmpty():
        return roots
    return connected_components(outlier_edges.union(roots), staging)


def _block_id(num_blocks: Column | str, salt: int = 0) -> Column:
    return F.pmod(F.xxhash64("leader", "node", F.lit(salt)), num_blocks)


def _build_diagonal_tiles(members: DataFrame) -> DataFrame:
    num_blocks = F.coalesce("blocks", F.lit(1))
    replica_block = F.when(
        _block_id(F.lit(_VISITING), 1) == 0, _block_id(num_blocks, 2)
    ).otherwise(_block_id(num_blocks))
    return members.select(
        "leader",
        F.explode(
            F.array_distinct(F.array(_block_id(num_blocks), replica_block))
        ).alias("row"),
        F.lit(0).alias("column"),
        F.lit(True).alias("is_probe"),
        "node",
        F.col("node").alias("label"),
    )


def _plan_tile_grids(labeled: DataFrame, block_size: BlockSize) -> Lookup:
    """Return the largest cluster (`inside`) and tile grid size of each multi-cluster group."""
    clusters = labeled.groupBy("leader", "label").agg(
        F.count("*").alias("texts"), F.sum("size").alias("size")
    )
    count = F.sum("texts")
    size = F.sum("size")
    largest = F.max(F.struct("texts", "size", "label"))
    grids = clusters.groupBy("leader").agg(
        largest["label"].alias("inside"),
        block_size.blocks_for(count - largest["texts"], size - largest["size"]).alias(
            "rows"
        ),
        block_size.blocks_for(count, size).alias("columns"),
    )
    return Lookup(grids.filter("rows > 0"), ["leader"])


def _split_oversized_groups(
    members: DataFrame,
    candidates: DataFrame,
    measure: SimilarityMeasure,
    staging: StagingTables,
) -> DataFrame:
    """Split candidate groups with too many outliers by regrouping on rare shingles."""
    is_oversized = F.col("rows") > _MAX_OUTLIER_BLOCKS
    oversized = members.filter(is_oversized).select("node", "size", "label").distinct()
    texts = (
        candidates.join(oversized, "node", "left_semi")
        .select("node", "text")
        .repartition("node")
    )
    groups = group_by_rare_shingles(texts, measure.bags, measure.threshold, staging)
    unchanged = members.filter(~is_oversized).select("leader", *oversized.columns)
    return staging.store(unchanged.unionByName(groups.join(oversized, "node")))


def _build_outlier_tiles(members: DataFrame) -> DataFrame:
    """Build a tile grid per group, with outliers along the rows and all members along columns."""

    def explode_range(count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))

    def to_tiles(
        df: DataFrame, row: Column, column: Column, is_probe: bool
    ) -> DataFrame:
        tile_cols = (
            row.alias("row"),
            column.alias("column"),
            F.lit(is_probe).alias("is_probe"),
        )
        return df.select("leader", *tile_cols, "node", "label")

    outliers = to_tiles(
        members.filter("label != inside"),
        _block_id("rows"),
        explode_range("columns"),
        True,
    )
    return outliers.union(
        to_tiles(members, explode_range("rows"), _block_id("columns"), False)
    )


def _find_edges_in_tiles(
    measure: SimilarityMeasure, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_members() -> Iterator[tuple]:
        for batch in filter(len, batches):
            bags = chain.from_iterable(
                map(measure.bags, iter_text_chunks(batch["text"], _CHUNK_BYTES))
            )
            yield from zip(*(column.to_pylist() for column in batch.columns[:-1]), bags)

    def to_record_batch(edges: set[tuple[int, int]]) -> pa.RecordBatch:
        endpoints = np.array([*edges], np.int64).reshape(-1, 2)
        return pa.record_batch({"node": endpoints[:, 0], "other": endpoints[:, 1]})

    edges = set()
    for _, tile in groupby(iter_members(), itemgetter(0, 1, 2)):
        *_, is_probe, labels, bags = zip(*tile)
        merged = merge_similar_clusters(
            bags, np.array(labels), sum(is_probe), measure.threshold
        )
        edges.update(
            (old, new) for old, new in zip(labels, merged.tolist()) if old != new
        )
        if len(edges) >= _EDGES_PER_BATCH:
            yield to_record_batch(edges)
            edges = set()
    yield to_record_batch(edges)
