"""Near-duplicate embedding detection using multi-pass sorted random projections."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmetrics.llm.components import connected_components
from feedmetrics.llm.projections import ProjectionSearchConfig, build_similarity_graph
from feedmetrics.llm.staging import StagingTables, staging
from feedmetrics.llm.tables import digest, deduplicate_by_key, read_corpus_table
from feedmetrics.llm.vectors import count_neighbours, find_cross_group_edges
from feedmetrics.operators.lookup import Lookup, join_lookup
from feedmetrics.sources.workspace import checkpoint, distribute_package

# Brute-force (all-pairs) DuckDB reference query for validating results on small tables.
VECTOR_GROUPS_SQL = """
WITH RECURSIVE comparable AS (
    SELECT vec_id, label, len(embedding) AS length, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
      AND list_bool_or([x != 0 FOR x IN embedding])
), links AS (
    SELECT one.vec_id, other.vec_id AS partner
    FROM comparable AS one JOIN comparable AS other USING (label, length)
    WHERE one.vec_id != other.vec_id AND list_cosine_similarity(one.vector, other.vector) >= 0.93
), paths AS (
    SELECT vec_id, vec_id AS reached FROM embeddings
    UNION
    SELECT paths.vec_id, partner FROM paths JOIN links ON links.vec_id = reached
)
SELECT vec_id,
       (SELECT count(*) FROM links WHERE links.vec_id = paths.vec_id) AS n_links,
       min(reached) AS component_id,
       vec_id = min(reached) AS kept
FROM paths
GROUP BY vec_id
"""


def cluster_similar_vectors(
    embeddings: DataFrame, config: ProjectionSearchConfig = ProjectionSearchConfig()
) -> DataFrame:
    """Cluster vectors of the same `label` and length whose cosine similarity meets the threshold.

    Returns one row per vector: vec_id, n_links (number of direct neighbours), component_id (the
    smallest vec_id in its connected component) and kept (whether vec_id equals component_id). A
    vector has no neighbours if its label is null, or if it is null, empty, all zeros or contains a
    null or non-finite value. Rows with a null id are dropped, and the rest are deduplicated by id.

    Each pass sorts the distinct vectors by the signs of random projections and compares nearby rows
    by double-precision cosine similarity; vectors in dense regions get extra passes. Tasks emit
    counts and spanning edges rather than all pairs. Exact duplicates are compared as one vector and
    counted exactly. A component larger than the search window gets an exact neighbour recount and
    an exact comparison with every other oversized component of the same label.
    """
    distribute_package(embeddings.sparkSession)
    vectors = deduplicate_by_key(embeddings, "vec_id").select(
        F.col("vec_id").cast("bigint"),
        "label",
        "embedding",
        F.when(
            _is_comparable(), digest(F.to_json(F.struct("label", "embedding")))
        ).alias("digest"),
    )
    with staging(embeddings.sparkSession, "embedding-dedup") as tables:
        distinct_vectors = tables.store(
            vectors.filter(_is_comparable())
            .groupBy("digest", "label", "embedding")
            .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
            .withColumn("length", F.size("embedding"))
        )
        degrees, roots = build_similarity_graph(
            distinct_vectors.drop("digest"), config, tables
        )
        nodes = distinct_vectors.join(roots, "node", "left")
        nodes = nodes.withColumn("root", F.coalesce("root", "node"))
        n_links = (F.zeroifnull("partners") + F.col("copies") - 1).alias("n_links")
        linked_nodes = (
            _resolve_oversized_components(nodes, degrees, config, tables)
            .select("digest", "root", n_links)
            .filter("n_links > 0")
        )
        component_id = F.coalesce("root", "vec_id")
        return checkpoint(
            join_lookup(
                vectors.select("vec_id", "digest"), linked_nodes, ["digest"], "left"
            ).select(
                "vec_id",
                F.coalesce("n_links", F.lit(0)).alias("n_links"),
                component_id.alias("component_id"),
                (component_id == F.col("vec_id")).alias("kept"),
            )
        )


def _is_comparable() -> Column:
    # Spark sorts NaN above infinity, so one comparison rules out both.
    all_finite = F.forall(
        "embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
    )
    return (
        F.col("label").isNotNull()
        & all_finite
        & F.exists("embedding", lambda x: x != 0)
    )


def _resolve_oversized_components(
    nodes: DataFrame,
    degrees: DataFrame,
    config: ProjectionSearchConfig,
    tables: StagingTables,
) -> DataFrame:
    """Return nodes with `partners` and `root`, exact among components larger than the window.

    Neighbours are counted around each component's own centre before merging, which preserves the
    dense core of a compact component. Cross-component edges are not double counted: if an earlier
    pass had found one, the two components would already be merged.
    """
    blocking_keys = ["label", "length"]
    component_sizes = nodes.groupBy("root", *blocking_keys).count()
    oversized = Lookup(
        component_sizes.filter(F.col("count") > config.window).drop("count"), ["root"]
    )
    if oversized.table.isEmpty():
        return nodes.join(degrees, "node", "left")
    candidates = tables.store(
        oversized.attach_to(nodes.select("root", "node", "embedding", "copies"))
    )
    exact_degrees = count_neighbours(
        candidates.drop(*blocking_keys), config.threshold, config.tile_rows, tables
    )
    degrees = (
        degrees.union(exact_degrees)
        .groupBy("node")
        .agg(F.max("partners").alias("partners"))
    )

    shared_blocks = Lookup(
        oversized.table.groupBy(blocking_keys)
        .count()
        .filter("count > 1")
        .drop("count"),
        blocking_keys,
    )
    if shared_blocks.table.isEmpty():
        return nodes.join(degrees, "node", "left")
    candidates = shared_blocks.attach_to(candidates)
    cross_edges = find_cross_group_edges(
        candidates, blocking_keys, config.threshold, config.tile_rows, tables
    )
    degrees = degrees.union(cross_edges.select("node", "partners"))
    merged_roots = connected_components(
        cross_edges.selectExpr("root AS node", "other"), tables
    )
    return (
        join_lookup(
            nodes,
            merged_roots.selectExpr("node AS root", "root AS united"),
            ["root"],
            "left",
        )
        .withColumn("root", F.coalesce("united", "root"))
        .join(
            degrees.groupBy("node").agg(F.sum("partners").alias("partners")),
            "node",
            "left",
        )
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate cluster and whether it is the canonical record."""
    return cluster_similar_vectors(read_corpus_table(spark, data_dir, "embeddings"))
