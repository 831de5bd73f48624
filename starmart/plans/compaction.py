"""Compact the small files that repeated loads leave in the fact table."""

import posixpath
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import month_label
from starmart.functions.numbers import revenue_sum
from starmart.plans.restatements import partition_by_month
from starmart.reports.revenue import aggregate_by_month, with_month_labels
from starmart.schemas import FACT_TIME_COLUMN, FACTS
from starmart.storage import files
from starmart.storage.warehouse import Draft, Snapshot, Warehouse

TARGET_FILE_BYTES = 128 * 2**20
# A month is compacted only if its file count exceeds 1 + this factor * (total bytes / target file size).
MAX_FRAGMENTATION_FACTOR = 4


def compact(
    warehouse: Warehouse,
    target_file_bytes: int = TARGET_FILE_BYTES,
    versions_to_keep: int = 1,
) -> DataFrame:
    """Compact the fact table's fragmented partitions, expire old versions and return statistics for every month.

    Readers see the previous snapshot until the new one is published. Nothing is written if no month needs compaction.
    """
    draft = warehouse.draft()
    partition_by_month(draft)
    initial_sizes = sizes_by_month = _get_file_sizes_by_month(draft)
    # Compacted files can be much smaller than their combined inputs, so a month may need another pass.
    while target_counts := _compute_target_file_counts(
        sizes_by_month, target_file_bytes
    ):
        _compact_partitions(draft, target_counts)
        sizes_by_month = _get_file_sizes_by_month(draft)
    snapshot = draft.publish() if draft.tables != draft.base.tables else draft.base
    warehouse.expire(versions_to_keep)

    file_metrics = {
        "files_before": (initial_sizes, len),
        "files_after": (sizes_by_month, len),
        "bytes_after": (sizes_by_month, sum),
    }
    agg_exprs = [
        F.count("*").alias("row_count"),
        revenue_sum("total_amount").alias("revenue"),
    ]
    return with_month_labels(
        aggregate_by_month(snapshot.read(FACTS), [], *agg_exprs)
    ).withColumns(
        {
            name: _build_month_map(
                {
                    month: agg_fn(file_sizes)
                    for month, file_sizes in monthly_sizes.items()
                }
            )[F.col("month")]
            for name, (monthly_sizes, agg_fn) in file_metrics.items()
        }
    )


def _get_file_sizes_by_month(snapshot: Snapshot) -> dict[str, list[int]]:
    sizes_by_month = defaultdict(list)
    for path, month in snapshot.table(FACTS).folders.items():
        pattern = (
            path if path.endswith(".parquet") else posixpath.join(path, "*.parquet")
        )
        sizes_by_month[month] += files.sizes(snapshot.spark, snapshot.locate(pattern))
    return sizes_by_month


def _compute_target_file_counts(
    sizes_by_month: dict[str, list[int]], target_file_bytes: int
) -> dict[str, int]:
    return {
        month: 1 + sum(file_sizes) // target_file_bytes
        for month, file_sizes in sizes_by_month.items()
        if len(file_sizes)
        > 1 + MAX_FRAGMENTATION_FACTOR * sum(file_sizes) // target_file_bytes
    }


def _compact_partitions(draft: Draft, target_counts: dict[str, int]) -> None:
    month = month_label(FACT_TIME_COLUMN)
    bucket = F.pmod(
        F.xxhash64("transaction_id"), _build_month_map(target_counts)[month]
    )
    draft.rewrite_months(
        FACTS,
        target_counts,
        lambda df: df.repartition(sum(target_counts.values()), month, bucket),
        FACT_TIME_COLUMN,
    )


def _build_month_map(values_by_month: dict[str, int]) -> Column:
    months = F.lit(list(values_by_month))
    values = F.lit(list(values_by_month.values()))
    return F.map_from_arrays(months.cast("array<string>"), values.cast("array<long>"))
