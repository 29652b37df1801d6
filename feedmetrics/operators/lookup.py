"""Skew-tolerant joins between a large DataFrame and a lookup table with few rows per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from feedmetrics.functions.numbers import integer_divide
from feedmetrics.sources.workspace import checkpoint

# Session configs and their defaults: the maximum lookup table size to broadcast, and the maximum
# rows per key that a task should receive when the table is too large to broadcast.
BROADCAST_BYTES_CONF = "spark.feedmetrics.lookup.broadcastBytes"
ROWS_PER_SALT_CONF = "spark.feedmetrics.lookup.rowsPerSalt"
_DEFAULTS = {BROADCAST_BYTES_CONF: 32 * 2**20, ROWS_PER_SALT_CONF: 500_000}

# Only this many of the most frequent keys are salted. Any other has under 1/10,000 of the rows.
_MAX_SALTED_KEYS = 10_000


class Lookup:
    """A lookup table that is checkpointed and measured once, then reused across joins."""

    def __init__(self, lookup_df: DataFrame, keys: Sequence[str]) -> None:
        self.table = checkpoint(lookup_df)
        self._keys = [*keys]
        self._is_small = _measure_bytes(self.table) <= _get_int_conf(
            lookup_df, BROADCAST_BYTES_CONF
        )

    def refresh(self, lookup_df: DataFrame) -> None:
        """Replace the values for the same keys. The size is assumed unchanged, not remeasured."""
        self.table = checkpoint(lookup_df)

    def attach_to(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Inner or left join `df` to the lookup table without sending a hot key to a single task.

        A small table is broadcast, so `df` is not shuffled at all. With a large one, the hot
        keys are salted.
        """
        if self._is_small:
            return df.join(F.broadcast(self.table), self._keys, how)
        return _salted_join(df, self.table, self._keys, how)


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to `lookup_df` through a single-use `Lookup`."""
    return Lookup(lookup_df, keys).attach_to(df, how)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint one side of a unique-key join, and broadcast it if its measured size allows."""
    df = checkpoint(df)
    is_small = _measure_bytes(df) <= _get_int_conf(df, BROADCAST_BYTES_CONF)
    return F.broadcast(df) if is_small else df


def _get_int_conf(df: DataFrame, name: str) -> int:
    return int(df.sparkSession.conf.get(name, str(_DEFAULTS[name])))


def _measure_bytes(df: DataFrame) -> int:
    row_bytes = F.lit(8 * (1 + len(df.columns)))
    for field in df.schema:
        if isinstance(
            field.dataType, StringType | BinaryType | ArrayType | MapType | StructType
        ):
            row_bytes += F.coalesce(
                F.octet_length(F.col(field.name).cast("string")), F.lit(0)
            )
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: list[str], how: str
) -> DataFrame:
    # Identify hot keys by hash, so the broadcast size does not depend on key length.
    df, lookup_df = (
        side.withColumn("_key", F.xxhash64(*keys)) for side in (df, lookup_df)
    )
    salts_needed = (
        integer_divide(F.count("*") - 1, _get_int_conf(df, ROWS_PER_SALT_CONF)) + 1
    )
    salt_counts = (
        df.groupBy("_key").agg(salts_needed.alias("_salts")).filter(F.col("_salts") > 1)
    )
    hot_keys = F.broadcast(
        checkpoint(salt_counts.orderBy(F.desc("_salts")).limit(_MAX_SALTED_KEYS))
    )

    # Salt on partition id and row content, so duplicates spread out and retries are deterministic.
    num_salts = F.coalesce("_salts", F.lit(1))
    row_salt = F.pmod(F.xxhash64(F.spark_partition_id(), *df.columns), num_salts)
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    salted_df = df.join(hot_keys, "_key", "left").withColumn("_salt", row_salt)
    replicated_df = lookup_df.join(hot_keys, "_key", "left").withColumn(
        "_salt", all_salts
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop(
        "_key", "_salts", "_salt"
    )
