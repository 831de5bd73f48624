"""Joins that tolerate skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.rows import filter_no_pushdown

BITMAP_FILTER_WORDS = 1 << 20


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large DataFrame to a lookup table with one or a few rows per key, using null-safe equality.

    Spark broadcasts `lookup_df` if it is below the broadcast threshold, but never `df`, regardless of its
    estimated size. Above the threshold, adaptive query execution splits skewed partitions, provided that
    no adjacent aggregation or window reuses the join's shuffle. Null-safe equality guarantees this because
    it shuffles on its own derived key.
    """
    if how == "inner":
        joined_df = lookup_join(
            df, lookup_df.withColumn("_found", F.lit(True)), keys, "left"
        )
        return filter_no_pushdown(joined_df, F.col("_found")).drop("_found")
    key_aliases = {key: f"_lookup_{key}" for key in _as_list(keys)}
    join_condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def with_exists_flag(
    df: DataFrame, lookup_df: DataFrame, keys: str | Sequence[str], flag_col: str
) -> DataFrame:
    """Flag whether each row's key exists in `lookup_df`, whose keys must be unique and non-null."""
    joined_df = lookup_join(
        df, lookup_df.select(*_as_list(keys), F.lit(True).alias(flag_col)), keys, "left"
    )
    return joined_df.withColumn(flag_col, F.isnotnull(flag_col))


def prefilter_by_bitmap(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Drop most rows whose key is not in `lookup_df`, so that a later join does not shuffle them.

    Matching rows are always kept, along with a few false positives. Only a bitmap of the key hashes is
    broadcast, which has at most `BITMAP_FILTER_WORDS` rows regardless of the lookup table's size.
    """
    word_index = f"pmod(xxhash64({key}), {BITMAP_FILTER_WORDS})"
    bit_mask = f"shiftleft(1L, hash({key}))"
    bitmap_df = lookup_df.groupBy(F.expr(f"{word_index} AS _word")).agg(
        F.expr(f"bit_or({bit_mask}) AS _bits")
    )
    return df.join(
        F.broadcast(bitmap_df),
        F.expr(f"{word_index} = _word AND _bits & {bit_mask} != 0"),
        "left_semi",
    )


def _as_list(keys: str | Sequence[str]) -> Sequence[str]:
    return [keys] if isinstance(keys, str) else keys
