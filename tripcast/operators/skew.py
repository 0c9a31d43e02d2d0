"""Join helpers that stay efficient and balanced with low-cardinality or skewed keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bit_or,
    broadcast,
    col,
    concat_ws,
    expr,
    isnotnull,
    lit,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)

# Minimum share of rows for a hot key, so at most 1 / HOT_KEY_SHARE keys are ever collected.
HOT_KEY_SHARE = 0.005
MAX_BROADCAST_BYTES = 64 << 20
# Maximum number of 64-bit words in a Bloom filter, regardless of the number of keys.
BLOOM_FILTER_WORDS = 1 << 20


def salt_count(df: DataFrame) -> int:
    """Return the number of salt buckets for a hot key: a few per core in the cluster."""
    return 4 * df.sparkSession.sparkContext.defaultParallelism


def fits_broadcast(df: DataFrame) -> bool:
    """Check if ``df`` can be broadcast, using its size as text plus a generous per-row overhead."""
    string_cols = (col(name).cast("string") for name in df.columns)
    row_bytes = octet_length(concat_ws("", *string_cols)) + 16 * (len(df.columns) + 2)
    return df.select(zeroifnull(F.sum(row_bytes))).first()[0] <= MAX_BROADCAST_BYTES


def make_join_prefilter(
    lookup: DataFrame, key: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that drops rows whose ``key`` is not in ``lookup`` ahead of a join.

    Prefiltering only helps if it needs no shuffle, so it is a no-op when there are too many keys
    to broadcast.
    """
    keys_df = lookup.select(key).distinct()
    if not fits_broadcast(keys_df):
        return lambda df: df
    return lambda df: df.join(broadcast(keys_df), key, "left_semi")


def apply_bloom_filter(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Drop most rows whose ``key`` is not in ``lookup``, without shuffling ``df``.

    Uses a blocked Bloom filter in a broadcast table: each key sets three bits of one word.
    Matching rows are always kept. False positives increase with the number of keys and must be
    removed by the subsequent join.
    """
    word_index = pmod(xxhash64(key), lit(BLOOM_FILTER_WORDS))
    mask = expr(
        " | ".join(f"shiftleft(1L, int(xxhash64({key}, {n}) & 63))" for n in range(3))
    )
    bloom_df = lookup.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        mask.bitwiseAND(col("_bits")) == mask
    )
    return df.join(broadcast(bloom_df), might_contain, "left_semi")


def skew_join(
    facts: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``facts`` to ``lookup`` with an inner or semi join that tolerates key skew.

    A small lookup is broadcast, so the facts are read once and not shuffled. Otherwise, a scan of
    the key column finds the hot keys, and only their lookup rows are broadcast. The remaining
    facts are shuffled only if they pass a Bloom filter on the lookup's keys.
    """
    facts = facts.filter(isnotnull(key))
    if fits_broadcast(lookup):
        return facts.join(broadcast(lookup), key, how)
    hot_keys = lit(facts.freqItems([key], HOT_KEY_SHARE).first()[0])
    is_hot = array_contains(hot_keys, col(key))
    hot_df = facts.filter(is_hot).join(broadcast(lookup.filter(is_hot)), key, how)
    return hot_df.union(
        apply_bloom_filter(facts.filter(~is_hot), lookup, key).join(lookup, key, how)
    )


def with_group_min(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Add ``leader``, the minimum ``value_col`` within each group of non-null ``keys``.

    Each group is aggregated and joined back by salt bucket, so no single task processes all of a
    large group.
    """
    salted_df = df.withColumn("_salt", pmod(xxhash64(value_col), salt_count(df)))
    partial_df = salted_df.groupBy(*keys, "_salt").agg(F.min(value_col).alias("leader"))
    group_min_df = partial_df.withColumn(
        "leader", F.min("leader").over(Window.partitionBy(*keys))
    )
    return salted_df.join(group_min_df, [*keys, "_salt"]).drop("_salt")
