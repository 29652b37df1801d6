"""Exact prefix filtering to prune large groups of candidates below the similarity threshold.

Texts generated from the same template collide in LSH bands but differ in their rare shingles. See
Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008).
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmetrics.llm.arrays import iter_text_chunks
from feedmetrics.llm.shingles import ShingleBag
from feedmetrics.llm.staging import StagingTables
from feedmetrics.operators.lookup import join_lookup

_CHUNK_BYTES = 2**19

# Tolerance on the bounds to allow for floating-point rounding in the sums.
_TOLERANCE = 1e-9


def group_by_rare_shingles(
    texts: DataFrame,
    bags: Callable[[pa.Array], Iterator[ShingleBag]],
    threshold: float,
    tables: StagingTables,
) -> DataFrame:
    """Assign `texts` (node, text) to groups (leader, node) so that every similar pair shares one.

    Each text's shingles are ordered rarest first. If two texts have fractions a and b of their
    weights remaining at their first shared shingle, their similarity is at most
    1 / (1/a + 1/b - 1). A text therefore joins a shingle's group only if this bound reaches the
    threshold against the group's leader, the text with the largest remaining fraction. For most
    templates, no text qualifies.
    """
    schema = "node bigint, shingle bigint, share double"
    shingles = tables.store(texts.mapInArrow(partial(_explode_shingles, bags), schema))
    shared_shingles = shingles.groupBy("shingle").count().filter(F.col("count") > 1)
    frequency_window = Window.partitionBy("node").orderBy(F.desc("count"), "shingle")
    prefix_shingles = tables.store(
        join_lookup(shingles, shared_shingles, ["shingle"])
        .select("node", "shingle", F.sum("share").over(frequency_window).alias("left"))
        .filter(F.col("left") >= threshold - _TOLERANCE)
    )
    leader = F.max(F.struct("left", "node"))
    groups = prefix_shingles.groupBy("shingle").agg(
        leader["node"].alias("leader"),
        leader["left"].alias("most_left"),
        F.count("*").alias("texts"),
    )
    upper_bound = 1 / (1 / F.col("left") + 1 / F.col("most_left") - 1)
    members = join_lookup(prefix_shingles, groups.filter("texts > 1"), ["shingle"])
    return (
        members.filter(upper_bound >= threshold - _TOLERANCE)
        .select("leader", "node")
        .distinct()
    )


def _explode_shingles(
    bags: Callable[[pa.Array], Iterator[ShingleBag]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        nodes = batch["node"].to_numpy()
        for texts in iter_text_chunks(batch["text"], _CHUNK_BYTES):
            shingles, weights = zip(*bags(texts))
            yield pa.record_batch(
                {
                    "node": np.repeat(nodes[: len(texts)], [*map(len, shingles)]),
                    "shingle": np.concatenate(shingles).view(np.int64),
                    "share": np.concatenate([w / w.sum() for w in weights]),
                }
            )
            nodes = nodes[len(texts) :]
