"""Small test corpora and plain Python reference implementations for the corpus operators."""

from collections.abc import Callable, Iterable, Sequence
from itertools import combinations
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmetrics.llm.tables import SCHEMAS
from feedmetrics.operators.lookup import BROADCAST_BYTES_CONF, ROWS_PER_SALT_CONF
from feedmetrics.sources.tables import create_small_dataframe

# Simulate tables too large for memory: run many tasks, disable broadcasts and force salted joins.
LARGE_INPUT_SETTINGS = {
    "spark.sql.shuffle.partitions": "5",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "17",
    BROADCAST_BYTES_CONF: "0",
    ROWS_PER_SALT_CONF: "20",
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "a",
    "  two  spaces,\ttabs \n and\r\nends \n",
    "it's 3.14, isn't it?! 'll 're",
    "no-break\xa0 space\u2003  \u3000 x\x85 \x1c y\u2028\nz",
    "é è, ß. 漢字かな 🙂🙂 e\u0301 \x00 \ufffd",
    "before  <|endoftext|> after<|endoftext|>",
    " " * 70 + "=" * 70 + "a" * 300,
]

# Names that the operators use for intermediate and output columns.
_CONFLICTING_COLUMN_NAMES = """
    change class_id class_key content digest doc end handle host ids kept kind label lang_pred
    length line_no n_tokens node path paths piece_ids rank root row salt score shard start
    tree""".split()


def make_documents(
    spark: SparkSession, texts: Iterable[str | None], lang: str = "en"
) -> DataFrame:
    """Create a documents DataFrame with three partitions and sequential IDs starting at 0."""
    rows = [
        (doc_id, text, lang, "web", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    return create_small_dataframe(spark, rows, SCHEMAS["documents"]).repartition(
        3, "doc_id"
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    names = [
        name
        for name in [*_CONFLICTING_COLUMN_NAMES, "dotted.name"]
        if name not in df.columns
    ]
    return df.select("*", *(F.lit("mine").alias(name) for name in names))


def with_dirty_data(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Add a duplicate and a null-key copy of every row, plus columns with conflicting names."""
    null_key_df = df.withColumn(key, F.lit(None).cast("bigint"))
    return with_conflicting_columns(df.union(df).union(null_key_df))


def collect_by_id(df: DataFrame, *columns: str, key: str = "doc_id") -> dict:
    """Map each ID to its column value (a tuple for multiple columns), asserting IDs are unique."""
    rows = df.select(key, *columns).collect()
    values_by_id = {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(values_by_id) == len(rows)
    return values_by_id


def random_text(
    rng: Random, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def replace_random_words(rng: Random, text: str, num_replacements: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = random_text(rng, 1)
    return " ".join(words)


def find_connected_components(
    items: Sequence, has_edge: Callable[[object, object], bool]
) -> list[int]:
    """Return the smallest index in each item's connected component by comparing all pairs."""
    component_ids = list(range(len(items)))
    for i, j in combinations(range(len(items)), 2):
        if component_ids[i] != component_ids[j] and has_edge(items[i], items[j]):
            low, high = sorted((component_ids[i], component_ids[j]))
            component_ids = [
                low if component_id == high else component_id
                for component_id in component_ids
            ]
    return component_ids
