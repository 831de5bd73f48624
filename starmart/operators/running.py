"""Skew-tolerant window functions: running aggregates, row numbers, lag and lead.

A standard window sends each group to a single task. Here rows are range-partitioned by (keys, order_by),
so a large group spans many partitions, identified by `_slice`. Windows are evaluated per partition, and the
few groups that cross a boundary are corrected from a carryover table with at most two rows per partition.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starmart.operators.joins import lookup_join
from starmart.storage.scratch import checkpointed

CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
PRECEDING_FRAME = (Window.unboundedPreceding, -1)
UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class WindowMeasure:
    """A window function decomposed so that it can be computed per partition.

    `inside` computes the partition-local value and `summary` aggregates a partition. `across` combines the
    partition summaries into a carryover, which may be null, and `merge` applies it to the local value.
    """

    inside: Callable[[WindowSpec], Column]
    summary: Column
    across: Callable[[str, WindowSpec], Column]
    merge: Callable[[Column, Column], Column]


def running_sum(value: Column | str) -> WindowMeasure:
    """Return a measure for the cumulative sum, including the current row. Values must be non-null."""
    return _build_aggregate_measure(
        F.sum,
        value,
        CUMULATIVE_FRAME,
        PRECEDING_FRAME,
        lambda local, carryover: local + F.coalesce(carryover, F.lit(0)),
    )


def running_min(value: Column | str) -> WindowMeasure:
    """Return a measure for the running minimum."""
    return _build_aggregate_measure(
        F.min, value, CUMULATIVE_FRAME, PRECEDING_FRAME, F.least
    )


def running_max(value: Column | str) -> WindowMeasure:
    """Return a measure for the running maximum. For structs that start with the sort key, this is the latest one."""
    return _build_aggregate_measure(
        F.max, value, CUMULATIVE_FRAME, PRECEDING_FRAME, F.greatest
    )


def group_sum(value: Column | str) -> WindowMeasure:
    """Return a measure for the sum over the whole group."""
    return _build_aggregate_measure(
        F.sum,
        value,
        UNBOUNDED_FRAME,
        UNBOUNDED_FRAME,
        lambda local, carryover: F.coalesce(carryover, local),
    )


def row_number() -> WindowMeasure:
    """Return a measure for the one-based row number within the group."""
    return running_sum(F.lit(1))


def lag(value: Column | str) -> WindowMeasure:
    """Return a measure for the previous row's value, or null on the first row. Values must be non-null."""
    return _build_offset_measure(F.lag, F.max_by, value)


def lead(value: Column | str) -> WindowMeasure:
    """Return a measure for the next row's value, or null on the last row. Values must be non-null."""
    return _build_offset_measure(F.lead, F.min_by, value)


def with_window_measures(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    measures: Mapping[str, WindowMeasure],
) -> DataFrame:
    """Add one column per measure, computed per group in ascending `order_by`. Empty `keys` means a single group.

    `order_by` must uniquely order the rows of a group. Spark resamples range boundaries for every plan, so the
    partitioned data is checkpointed: both consumers and any retried task then see the same partitions, and
    the result's lineage no longer includes the input.
    """
    partitioned_df = checkpointed(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    local_window = Window.partitionBy("_slice", *keys).orderBy(*order_by)
    local_df = partitioned_df.repartitionById(
        partitioned_df.rdd.getNumPartitions(), "_slice"
    ).withColumns(
        {name: measure.inside(local_window) for name, measure in measures.items()}
    )
    carryover_df = F.broadcast(
        _compute_partition_carryover(partitioned_df, keys, order_by, measures)
    )
    merged_cols = [
        measure.merge(F.col(name), F.col(f"_carried_{name}")).alias(name)
        for name, measure in measures.items()
    ]
    return lookup_join(local_df, carryover_df, ["_slice", *keys], "left").select(
        *df.columns, *merged_cols
    )


def _compute_partition_carryover(
    partitioned_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    measures: Mapping[str, WindowMeasure],
) -> DataFrame:
    """Compute carryover values for groups that span multiple partitions.

    Only a partition's first and last groups can cross a boundary, which bounds the size of the result.
    """
    summaries_df = (
        partitioned_df.withColumn("_place", F.struct(*order_by))
        .groupBy("_slice", *keys)
        .agg(*[measure.summary.alias(name) for name, measure in measures.items()])
    )
    group_window = Window.partitionBy(*keys).orderBy("_slice")
    carryover_cols = [
        measure.across(name, group_window).alias(f"_carried_{name}")
        for name, measure in measures.items()
    ]
    partition_count = (
        F.count("*").over(group_window.rowsBetween(*UNBOUNDED_FRAME)).alias("_span")
    )
    return (
        summaries_df.select("_slice", *keys, *carryover_cols, partition_count)
        .filter("_span > 1")
        .drop("_span")
    )


def _build_aggregate_measure(
    agg_fn: Callable,
    value: Column | str,
    local_frame: tuple[int, int],
    carryover_frame: tuple[int, int],
    merge_fn: Callable,
) -> WindowMeasure:
    return WindowMeasure(
        inside=lambda window: agg_fn(value).over(window.rowsBetween(*local_frame)),
        summary=agg_fn(value),
        across=lambda summary_col, window: agg_fn(summary_col).over(
            window.rowsBetween(*carryover_frame)
        ),
        merge=merge_fn,
    )


def _build_offset_measure(
    offset_fn: Callable, boundary_fn: Callable, value: Column | str
) -> WindowMeasure:
    return WindowMeasure(
        inside=offset_fn(value).over,
        summary=boundary_fn(value, "_place"),
        across=lambda summary_col, window: offset_fn(summary_col).over(window),
        merge=F.coalesce,
    )
