"""Skew-tolerant joins between a large fact table and a dimension table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    col,
    explode,
    expr,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from airshed.operators.reshape import unique_column_name
from airshed.operators.sizing import fits_broadcast, materialize_if_large

SALT_COLUMN = "_salt"

_BLOOM_WORDS = 1 << 20


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    few_match: bool = False,
) -> DataFrame:
    """Join facts to a dimension with few rows per key, using an inner, left, semi or anti join.

    The dimension is broadcast if it is small enough. Otherwise a shuffle join is used, with skewed keys
    salted. With ``few_match``, a Bloom filter lets facts that definitely have no match skip the
    shuffle; the join keys must then have the same types in both tables.
    """
    dimension = materialize_if_large(dimension)
    if fits_broadcast(dimension):
        return facts.join(broadcast(dimension), list(keys), how)
    if not few_match:
        return _join_with_salt(facts, dimension, keys, how)
    candidates, unmatched = split_by_keys(facts, dimension, *keys)
    joined = _join_with_salt(candidates, dimension, keys, how)
    return (
        joined
        if how == "inner" or "semi" in how
        else joined.unionByName(unmatched, allowMissingColumns=True)
    )


def _join_with_salt(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    facts, dimension = salt_skewed_keys(facts, dimension, keys)
    return facts.join(dimension, [*keys, SALT_COLUMN], how).drop(SALT_COLUMN)


def salt_skewed_keys(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    sizes: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Add ``SALT_COLUMN`` to both tables to split each skewed key of ``facts`` into even buckets.

    Each fact row gets one salt, hashed from its values and partition id, so salts are stable across task
    retries and duplicate rows still spread out. Dimension rows of a skewed key are replicated once per
    salt. Pass ``sizes``, a precomputed ``count`` per key, to avoid an extra scan of the facts.
    """
    skewed_keys = broadcast(
        _find_skewed_keys(
            facts.groupBy(*keys).count() if sizes is None else sizes, keys
        )
    )

    def with_salt_count(df: DataFrame) -> DataFrame:
        join_condition = [col(key).eqNullSafe(col(f"_hot_{key}")) for key in keys]
        return df.join(skewed_keys, join_condition, "left").fillna({"_salts": 1})

    hashed_salt = pmod(xxhash64(*facts.columns, spark_partition_id()), col("_salts"))
    exploded_salts = explode(expr("sequence(0L, _salts - 1)"))
    return (
        with_salt_count(facts).select(*facts.columns, hashed_salt.alias(SALT_COLUMN)),
        with_salt_count(dimension).select(
            *dimension.columns, exploded_salts.alias(SALT_COLUMN)
        ),
    )


def split_by_keys(
    df: DataFrame, keys_df: DataFrame, *keys: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``keys`` may be in ``keys_df`` and rows whose keys definitely are not.

    Only the first DataFrame needs to be joined to ``keys_df``, so the second avoids the shuffle.
    """
    flag = unique_column_name(df, "likely")
    flagged = flag_by_keys(df, keys_df, *keys, flag=flag)
    return flagged.filter(col(flag)).drop(flag), flagged.filter(~col(flag)).drop(flag)


def flag_by_keys(df: DataFrame, keys_df: DataFrame, *keys: str, flag: str) -> DataFrame:
    """Add a ``flag`` column: true if a row's ``keys`` may be in ``keys_df``, false if they definitely are not.

    Broadcasts a Bloom filter of at most ``_BLOOM_WORDS`` rows; more keys only raise the false positive rate.
    """
    word_column = unique_column_name(df, "word")
    mask_column = unique_column_name(df, "mask")
    word_index = pmod(xxhash64(*keys), lit(_BLOOM_WORDS))
    bits = expr(
        " | ".join(
            f"shiftleft(1L, hash({', '.join(keys)}, {seed}) & 63)" for seed in range(3)
        )
    )
    bloom_filter = keys_df.groupBy(word_index.alias(word_column)).agg(
        bit_or(bits).alias(mask_column)
    )
    probed = df.join(broadcast(bloom_filter), word_index == col(word_column), "left")
    return probed.withColumn(
        flag, col(mask_column).bitwiseAND(bits).eqNullSafe(bits)
    ).drop(word_column, mask_column)


def _find_skewed_keys(sizes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys with more than one bucket's share of the rows, and the number of salts each needs.

    There are four buckets per shuffle partition, which bounds the number of skewed keys.
    """
    num_buckets = 4 * int(sizes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = ceil(col("count") / sizes.select(F.sum("count")).scalar() * num_buckets)
    return sizes.select(
        *[col(key).alias(f"_hot_{key}") for key in keys], num_salts.alias("_salts")
    ).filter("_salts > 1")
