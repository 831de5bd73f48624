"""Tests for physical plan properties that only affect performance at scale."""

import re

import pytest
from pyspark.sql import functions as F

from starmart.operators.itemsets import find_top_partners
from starmart.operators.joins import lookup_join
from starmart.quality import jobs as quality
from starmart.reports import jobs as reports
from starmart.schemas import FACTS
from starmart.sources.tables import read_table
from tests.support import physical_plan


def test_validation_parses_each_field_once_without_python_udfs_or_shuffle(
    spark, small_dir
):
    plan = physical_plan(quality.gate_accepted_lines(spark, small_dir))
    assert not re.search("Python|Exchange", plan)
    assert plan.count("as timestamp_ntz") == 1


def test_monthly_revenue_prunes_unused_columns(spark, small_dir):
    scan = re.search(
        r"FileScan parquet \[(.*?)\]",
        physical_plan(reports.monthly_revenue(spark, small_dir)),
    )
    assert re.findall("[a-z_]+", scan[1]) == ["total_amount", "transaction_date"]


def test_warehouse_metrics_scan_each_table_once_without_joins(spark, small_dir):
    plan = physical_plan(reports.warehouse_metrics(spark, small_dir))
    assert plan.count("FileScan") == 4 and "Join" not in plan


@pytest.mark.parametrize("job", [reports.top_customers, reports.top_products])
def test_top_n_reports_aggregate_before_join_and_avoid_global_sort(
    spark, small_dir, job
):
    plan = physical_plan(job(spark, small_dir))
    assert (
        plan.index("TakeOrderedAndProject")
        < plan.index("Join")
        < plan.rindex("partial_sum")
    )


def product_partners(spark, data_dir):
    items_df = (
        read_table(spark, data_dir, FACTS)
        .selectExpr("invoice_no AS basket", "stock_code AS item")
        .distinct()
    )
    return find_top_partners(items_df, min_together=3, k=5)


@pytest.mark.parametrize(
    "job",
    [
        reports.top_products_per_country,
        product_partners,
        quality.sample_rejects_for_audit,
    ],
)
def test_partial_window_group_limit_is_applied_before_ranking(spark, small_dir, job):
    plan = physical_plan(job(spark, small_dir))
    assert re.search("WindowGroupLimit .* Partial", plan)
    assert not re.search("Cartesian|NestedLoop", plan)


def test_lookup_join_splits_skewed_partitions_between_aggregations_on_join_key(
    spark, as_if_large
):
    config_keys = [
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ]
    skewed_df = spark.range(100_000, numPartitions=8).selectExpr(
        "IF(id % 10 > 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    joined_df = (
        lookup_join(skewed_df, skewed_df.groupBy("key").count(), "key")
        .groupBy("key")
        .agg(F.max_by("count", "value"))
    )
    for name in config_keys:
        spark.conf.set(f"spark.sql.adaptive.{name}", "10k")
    try:
        assert "skew=true" in physical_plan(joined_df)
    finally:
        for name in config_keys:
            spark.conf.unset(f"spark.sql.adaptive.{name}")


def test_lookup_join_never_broadcasts_left_side(spark):
    underestimated_df = spark.range(1).selectExpr("explode(sequence(1L, 1000)) AS id")
    assert "BuildLeft" not in physical_plan(
        lookup_join(underestimated_df, spark.range(100), "id")
    )
