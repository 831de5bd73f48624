"""Single-pass approximate aggregates using mergeable sketches. Shuffle size does not grow with row count."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.text import normalize_key, null_if_missing
from starmart.operators.rows import filter_no_pushdown
from starmart.reports.customers import is_registered
from starmart.reports.revenue import aggregate_by_month, with_country, with_month_labels

# 2^14 HyperLogLog (HLL) registers give a standard error of 0.8%.
REGISTER_BITS = 14
# The rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY of the group size.
QUANTILE_ACCURACY = 1000
# Stock codes are hash-partitioned across this many sketches so that no single task has to merge all counters.
NUM_SKETCHES = 64


def estimate_active_customers(facts: DataFrame) -> DataFrame:
    """Estimate monthly active customers and products, plus active customers over the trailing 12 months.

    The trailing count merges the monthly sketches instead of reading each row 12 times.
    """
    monthly_sketches = aggregate_by_month(
        facts,
        [],
        F.count("*").alias("lines"),
        _distinct_sketch("customer_id", is_registered()).alias("customers"),
        _distinct_sketch("stock_code", F.col("stock_code").isNotNull()).alias(
            "products"
        ),
    )
    exploded = monthly_sketches.withColumn("age", F.expr("explode(sequence(0, 11))"))
    estimates = exploded.groupBy(F.add_months("month", "age").alias("month")).agg(
        F.expr("max(lines) FILTER (WHERE age = 0) AS lines"),
        F.expr(
            "max(hll_sketch_estimate(customers)) FILTER (WHERE age = 0) AS customers"
        ),
        F.expr("max(hll_sketch_estimate(products)) FILTER (WHERE age = 0) AS products"),
        F.expr("hll_sketch_estimate(hll_union_agg(customers)) AS customers_12m"),
    )
    return with_month_labels(estimates.filter("lines IS NOT NULL"))


def estimate_amount_quantiles(
    facts: DataFrame, customers: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate transaction amount percentiles for each customer country."""
    quantiles = [percentile / 100 for percentile in percentiles]
    estimates = F.percentile_approx(
        F.col("total_amount").cast("double"), quantiles, QUANTILE_ACCURACY
    )
    by_country = with_country(facts, customers).groupBy("country")
    summaries = by_country.agg(F.count("*").alias("lines"), estimates.alias("amount"))
    percentile_amounts = F.arrays_zip(
        F.lit(list(percentiles)).alias("percentile"), "amount"
    )
    return summaries.select("country", "lines", F.inline(percentile_amounts)).select(
        "country", "percentile", "lines", "amount"
    )


def estimate_frequent_products(
    export: DataFrame, min_support: float = 0.005
) -> DataFrame:
    """Find stock codes that appear in at least a `min_support` fraction of a text export's rows.

    Count error is at most a few percent of that threshold, so the cutoff is lowered to 90% of it. The
    result may therefore include codes just below `min_support`.
    """
    num_counters = math.ceil(2 / min_support)
    codes = export.select(
        normalize_key(null_if_missing(F.col("stock_code"))).alias("code")
    )
    shards = filter_no_pushdown(codes, F.col("code") != "").groupBy(
        F.pmod(F.xxhash64("code"), NUM_SKETCHES)
    )
    sketches = shards.agg(
        F.expr(f"approx_top_k(code, {num_counters}, {num_counters}) AS top"),
        F.count("*").alias("size"),
    )
    sketches_with_total = sketches.withColumn(
        "total_lines", F.sum("size").over(Window.partitionBy())
    )
    counts = sketches_with_total.select(
        F.inline_outer("top").alias("stock_code", "lines"), "total_lines"
    )
    return counts.filter(F.col("lines") >= F.col("total_lines") * min_support * 0.9)


def _distinct_sketch(key: str, condition: Column) -> Column:
    """Build an HLL sketch of `key` over the rows matching `condition`.

    The key is hashed first because the sketch would otherwise ignore empty strings.
    """
    return F.hll_sketch_agg(F.when(condition, F.xxhash64(key)), REGISTER_BITS)
