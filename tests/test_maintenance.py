"""Tests that compaction, expiry and erasure preserve unrelated rows and files written by other runs."""

import json
from pathlib import Path

import pyarrow.parquet as pq
from starmart.plans.compaction import compact
from starmart.schemas import FACT_TIME_COLUMN, FACTS
from tests.support import fact, create_df, collect_sorted_tuples


def write_fragmented_partitions(spark, warehouse):
    """Append three batches to the March partition; the first batch also contains April's only row."""
    for rows in (
        [fact(1), fact(4, time="2023-04-01")],
        [fact(2)],
        [fact(3, customer_id=None)],
    ):
        with warehouse.change() as txn:
            txn.append(FACTS, create_df(spark, FACTS, rows), by_month=FACT_TIME_COLUMN)


def list_partition_files(warehouse, month="*"):
    return set(Path(warehouse.root).glob(f"{FACTS}/*/month={month}/part-*"))


def test_compaction_rewrites_only_fragmented_partitions_and_is_idempotent(
    spark, warehouse
):
    write_fragmented_partitions(spark, warehouse)
    rows_before = collect_sorted_tuples(warehouse.read(FACTS))
    april_files = list_partition_files(warehouse, "2023-04")
    report = collect_sorted_tuples(compact(warehouse))
    (march_file,) = list_partition_files(warehouse, "2023-03")
    assert report[0] == ("2023-03", 3, 9, 3, 1, march_file.stat().st_size) and report[
        1
    ][:5] == ("2023-04", 1, 3, 1, 1)
    assert collect_sorted_tuples(
        warehouse.read(FACTS)
    ) == rows_before and warehouse.versions() == [4]
    compact(warehouse)
    assert list_partition_files(warehouse) == {
        march_file,
        *april_files,
    } and warehouse.versions() == [4]
