"""Connected components using distributed union-find."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmetrics.llm.staging import StagingTables
from feedmetrics.operators.lookup import Lookup
from feedmetrics.sources.workspace import distribute_package

_EDGES_SCHEMA = "node bigint, parent bigint"


def connected_components(
    input_edges: DataFrame, staging: StagingTables, links_per_task: int = 250_000
) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its connected component.

    `input_edges` is a materialized table of (node, other). Roots are omitted from the result. Each
    iteration partitions the edges by node, runs union-find within each partition, and then points
    every edge at its grandparent. Path lengths at least halve, and the edge count never grows. A
    task receives at most one edge per node from any other task, regardless of component size or
    node degree.
    """
    distribute_package(input_edges.sparkSession)
    num_partitions = input_edges.count() // links_per_task + 1
    edges = input_edges.select("node", F.col("other").alias("parent")).mapInArrow(
        _contract_each_batch, _EDGES_SCHEMA
    )
    while True:
        edges = staging.store(
            edges.repartition(num_partitions, "node").mapInArrow(
                _contract_partition, _EDGES_SCHEMA
            )
        )
        unconverged = staging.store(_find_unconverged_nodes(edges))
        if unconverged.isEmpty():
            return edges.withColumnRenamed("parent", "root")
        with_grandparent = Lookup(unconverged, ["parent"]).attach_to(edges, "left")
        edges = with_grandparent.select(
            "node", F.coalesce("grandparent", "parent").alias("parent")
        )


def find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest reachable node for each node from 0 to `num_nodes` - 1."""
    roots = np.arange(num_nodes)
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return the smallest parent of each node with multiple parents, or a parent and children."""
    endpoints = F.array(
        F.struct(F.col("node").alias("end"), F.col("parent").alias("above")),
        F.struct(
            F.col("parent").alias("end"), F.lit(None).cast("bigint").alias("above")
        ),
    )
    return (
        edges.select(F.inline(endpoints))
        .groupBy(F.col("end").alias("parent"))
        .agg(F.min("above").alias("grandparent"), F.count("*").alias("degree"))
        .filter(F.col("grandparent").isNotNull() & (F.col("degree") > 1))
        .drop("degree")
    )


def _contract_edges(edges: pa.Table | pa.RecordBatch) -> pa.RecordBatch:
    endpoints = np.concatenate([edges["node"].to_numpy(), edges["parent"].to_numpy()])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    roots = nodes[find_component_roots(len(nodes), *np.split(node_indices, 2))]
    return pa.record_batch(
        {"node": nodes[nodes != roots], "parent": roots[nodes != roots]}
    )


def _contract_each_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return map(_contract_edges, batches)


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if partition_batches := list(batches):
        yield _contract_edges(pa.Table.from_batches(partition_batches))
