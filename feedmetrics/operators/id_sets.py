"""Exact bitmap sets of row ids, used to track which rows a job has already ingested.

Each row of a set stores 64 consecutive ids as a bitmap, so sequential ids need 1/64 as many rows
to store, shuffle and compare.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmetrics.operators.lookup import join_lookup

ID_SET_SCHEMA = "id_block bigint, id_bits bigint"


def build_id_set(df: DataFrame, id_column: str, *group_keys: Column | str) -> DataFrame:
    """Build an id set from `id_column`, or one set per group if `group_keys` are given."""
    return df.groupBy(*group_keys, _id_block(id_column)).agg(
        F.bit_or(_id_bitmask(id_column)).alias("id_bits")
    )


def exclude_known_ids(df: DataFrame, id_column: str, known_ids: DataFrame) -> DataFrame:
    """Return the rows whose id is not in `known_ids`, which is an id set or a union of id sets.

    Only the ids are compared. If there are few new ids, the full rows are not shuffled.
    """
    incoming_ids = df.select(
        _id_block(id_column), _id_bitmask(id_column).alias("offered")
    )
    new_bits = F.bit_or("offered").bitwiseAND(
        F.bitwise_not(F.zeroifnull(F.bit_or("id_bits")))
    )
    new_ids = (
        incoming_ids.unionByName(known_ids, allowMissingColumns=True)
        .groupBy("id_block")
        .agg(new_bits.alias("id_bits"))
        .filter(F.col("id_bits") != 0)
    )
    candidates = join_lookup(
        df.select("*", _id_block(id_column)), new_ids, ["id_block"]
    )
    return candidates.filter(
        F.col("id_bits").bitwiseAND(_id_bitmask(id_column)) != 0
    ).select(*df.columns)


def _id_block(id_column: str) -> Column:
    return F.shiftright(F.col(id_column).cast("bigint"), 6).alias("id_block")


def _id_bitmask(id_column: str) -> Column:
    bit_index = F.col(id_column).bitwiseAND(63).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
