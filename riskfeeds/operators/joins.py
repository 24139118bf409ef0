"""Equi-joins that handle skewed join keys."""

from collections.abc import Sequence
from functools import reduce
from operator import mul
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfeeds.operators.records import union_all
from riskfeeds.session import get_shuffle_partitions

SHARD = "_shard"
COPIES = "_copies"
ROWS_PER_KEY_SETTING = "spark.riskfeeds.rowsPerKey"
DEFAULT_ROWS_PER_KEY = 50_000


class HotKey(NamedTuple):
    """A skewed join key whose rows on ``side`` are salted across ``shards`` tasks."""

    key: str
    side: int
    shards: int


def get_max_rows_per_key(spark: SparkSession) -> int:
    """Return the maximum number of input or output rows a key can have before it is split."""
    return int(spark.conf.get(ROWS_PER_KEY_SETTING, str(DEFAULT_ROWS_PER_KEY)))


def find_hot_keys(sides: Sequence[DataFrame], key: str) -> list[HotKey]:
    """Return the join keys whose input or output row count exceeds ``spark.riskfeeds.rowsPerKey``.

    The list is sorted heaviest first and capped at the number of shuffle partitions, so a key cut off by the cap
    accounts for no more than an average partition's work.
    """
    spark = sides[0].sparkSession
    max_rows = get_max_rows_per_key(spark)
    num_partitions = get_shuffle_partitions(spark)
    side_indices = range(len(sides))
    keys = union_all(
        sides[index].select(key, F.lit(index).alias("side")) for index in side_indices
    )
    counts = F.array(*(F.count_if(F.col("side") == index) for index in side_indices))
    estimated_rows = reduce(
        mul, (F.greatest(F.col("counts")[index], F.lit(1.0)) for index in side_indices)
    )
    max_count = F.array_max("counts")
    hot_keys_df = (
        keys.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(counts.alias("counts"))
        .where(estimated_rows > max_rows)
        .orderBy(estimated_rows.desc(), key)
        .limit(num_partitions)
        .select(
            key,
            F.array_position("counts", max_count) - 1,
            F.ceil(
                F.least(estimated_rows / max_rows, max_count, F.lit(num_partitions))
            ),
        )
    )
    return [HotKey(*row) for row in hot_keys_df.collect()]


def add_salt_columns(
    df: DataFrame, key: str, side: int, hot_keys: Sequence[HotKey]
) -> DataFrame:
    """Add the salt (``SHARD``) to join on along with the key, and each row's replication count (``COPIES``).

    A hot key's largest side is salted by row hash, which is deterministic across task retries. Rows should
    include a line id so that duplicate lines spread across shards. The other sides are replicated to every shard.
    All other keys use shard 0.
    """
    if not hot_keys:
        return df.withColumns({COPIES: F.lit(1), SHARD: F.lit(0)})
    arrow_table = pa.table(list(zip(*hot_keys)), names=[key, "_side", "_shards"])
    hot_keys_df = df.sparkSession.createDataFrame(
        arrow_table, f"{key} string, _side int, _shards int"
    )
    hashed_shard = F.array(F.pmod(F.hash(*df.columns), "_shards"))
    all_shards = F.sequence(F.lit(0), F.coalesce("_shards", F.lit(1)) - 1)
    shards = F.when(F.col("_side") == side, hashed_shard).otherwise(all_shards)
    joined = df.join(F.broadcast(hot_keys_df), key, "left")
    return joined.select(
        *df.columns, F.size(shards).alias(COPIES), F.explode(shards).alias(SHARD)
    )


def salted_join(sides: Sequence[DataFrame], key: str) -> DataFrame:
    """Inner-join any number of DataFrames on one string key, shuffling each once and salting hot keys.

    Adaptive query execution (AQE) cannot handle this skew: it does not split chained joins on the same key, and it
    measures input bytes rather than the fan-out from duplicate keys. The inputs are read twice, so
    they should be materialized.
    """
    hot_keys = find_hot_keys(sides, key)
    if not hot_keys:
        return reduce(lambda joined, side: joined.join(side, key), sides)
    # An explicit partition count prevents AQE from coalescing the shards.
    num_partitions = get_shuffle_partitions(sides[0].sparkSession)
    salted_sides = (
        add_salt_columns(side, key, index, hot_keys).repartition(
            num_partitions, key, SHARD
        )
        for index, side in enumerate(sides)
    )
    return reduce(
        lambda joined, side: joined.join(side, [key, SHARD]), salted_sides
    ).drop(SHARD, COPIES)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with few rows per key.

    AQE splits a skewed partition only if both inputs come directly from the join's own shuffle and nothing
    downstream relies on its partitioning. An input just aggregated by the same key prevents
    that. Adding the key's hash to the join keys forces a dedicated shuffle.
    """
    if any(df.schema[key].dataType != lookup_df.schema[key].dataType for key in keys):
        raise TypeError(
            f"{keys} must have the same types on both sides, or equal keys would hash differently"
        )
    key_hash = F.hash(*keys)
    joined = df.withColumn("_route", key_hash).join(
        lookup_df.withColumn("_route", key_hash), [*keys, "_route"], how
    )
    return joined.drop("_route")


def prefilter_by_keys(
    large_df: DataFrame, keys_df: DataFrame, key: str, most_keys: int = 100_000
) -> DataFrame:
    """Filter ``large_df`` to the keys in ``keys_df`` with a broadcast semi-join, to avoid shuffling it.

    An outer join cannot broadcast its preserved side, so even a few rows would shuffle the whole large table.
    With more than ``most_keys`` distinct keys, ``large_df`` is returned unfiltered.
    """
    keys = keys_df.select(key).distinct().limit(most_keys + 1).toArrow()
    if keys.num_rows > most_keys:
        return large_df
    return large_df.join(
        F.broadcast(large_df.sparkSession.createDataFrame(keys)), key, "left_semi"
    )


def join_group_totals(df: DataFrame, totals: DataFrame, *group_cols: str) -> DataFrame:
    """Join each group's totals to its few summary rows, using a null-safe match on the group columns."""
    group_key = F.struct(*group_cols)
    keyed_totals = totals.withColumn("_group", group_key).drop(*group_cols)
    return (
        df.withColumn("_group", group_key).join(keyed_totals, "_group").drop("_group")
    )
