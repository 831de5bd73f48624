"""Consecutive global row indexes, computed without a window.

Rows are sorted and indexed within slices (partitions or file splits). If the slices cover disjoint ranges
of the sort key, a row's global index is its local index plus a per-slice offset. Only one row per slice is
collected and broadcast: one per shuffle partition, or one per file split up to `MAX_SLICES`.
"""

from collections.abc import Sequence
from itertools import accumulate, pairwise

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from starmart.storage.scratch import checkpointed

MAX_SLICES = 2_000_000
OFFSETS_SCHEMA = pa.schema({"_slice": pa.int64(), "_shift": pa.int64()})


def with_row_index(
    df: DataFrame, order_by: Sequence[Column | str], index_col: str
) -> DataFrame:
    """Add a zero-based row index using a single shuffle. `order_by` must uniquely order the rows."""
    indexed_df = checkpointed(
        _assign_local_index(
            df.repartitionByRange(*order_by), F.spark_partition_id(), order_by
        )
    )
    return _apply_slice_offsets(
        indexed_df, sorted(_summarize_slices(indexed_df, "_place").collect()), index_col
    )


def with_local_index(df: DataFrame, order_by: Column | str) -> DataFrame:
    """Index rows within each partition or file split, without a shuffle, for use by `local_to_global_index`."""
    try:
        file_metadata = df.metadataColumn("_metadata")
        split_cols = [file_metadata["file_path"], file_metadata["file_block_start"]]
    except AnalysisException:
        split_cols = []
    return _assign_local_index(
        df, F.xxhash64(F.spark_partition_id(), *split_cols), [order_by]
    )


def local_to_global_index(
    indexed_df: DataFrame, order_by: str, index_col: str
) -> DataFrame:
    """Add the same index as `with_row_index` to rows stored after `with_local_index` and possibly filtered since.

    Falls back to a shuffle only if the slices overlap, have gaps in their local indexes or exceed `MAX_SLICES`.
    """
    slice_stats = sorted(_summarize_slices(indexed_df, order_by).take(MAX_SLICES + 1))
    are_contiguous = all(
        stats.last_place - stats.first_place + 1 == stats.size for stats in slice_stats
    )
    are_disjoint = all(
        previous.highest < current.lowest for previous, current in pairwise(slice_stats)
    )
    if len(slice_stats) <= MAX_SLICES and are_contiguous and are_disjoint:
        return _apply_slice_offsets(indexed_df, slice_stats, index_col)
    return with_row_index(indexed_df.drop("_slice", "_place"), [order_by], index_col)


def _assign_local_index(
    df: DataFrame, slice_id: Column, order_by: Sequence[Column | str]
) -> DataFrame:
    sorted_df = df.withColumn("_slice", slice_id).sortWithinPartitions(*order_by)
    return sorted_df.withColumn("_place", F.monotonically_increasing_id())


def _summarize_slices(indexed_df: DataFrame, order_by: str) -> DataFrame:
    """Return one row of statistics per slice. `lowest` comes first so that collected rows sort by it."""
    stats_df = indexed_df.groupBy("_slice").agg(
        F.count("*").alias("size"),
        F.min("_place").alias("first_place"),
        F.max("_place").alias("last_place"),
        F.min(order_by).alias("lowest"),
        F.max(order_by).alias("highest"),
    )
    return stats_df.select(
        "lowest", "highest", "size", "first_place", "last_place", "_slice"
    )


def _apply_slice_offsets(
    indexed_df: DataFrame, slice_stats: list[Row], index_col: str
) -> DataFrame:
    cumulative_sizes = accumulate(stats.size for stats in slice_stats)
    offsets = [
        {"_slice": stats["_slice"], "_shift": count - 1 - stats.last_place}
        for stats, count in zip(slice_stats, cumulative_sizes, strict=True)
    ]
    offsets_df = indexed_df.sparkSession.createDataFrame(
        pa.Table.from_pylist(offsets, OFFSETS_SCHEMA)
    )
    joined_df = indexed_df.join(F.broadcast(offsets_df), "_slice")
    return joined_df.withColumn(index_col, F.expr("_place + _shift")).drop(
        "_slice", "_place", "_shift"
    )
