"""Pre-load export profiling: column statistics, validation errors, duplicates and dimension conflicts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import to_calendar_date, month_label, month_start
from starmart.functions.numbers import percent, revenue_sum
from starmart.functions.text import trim_whitespace, null_if_missing
from starmart.operators.joins import lookup_join
from starmart.operators.numbering import with_row_index
from starmart.operators.rows import union_by_name
from starmart.operators.running import row_number, running_min, with_window_measures
from starmart.quality.gate import (
    validate_lines,
    count_validation_results,
    get_validation_errors,
)
from starmart.schemas import DIMENSIONS, LINE_COLUMNS
from starmart.storage.scratch import checkpointed, scratch_table


def profile_columns(lines: DataFrame) -> DataFrame:
    """Profile each text export column: missing, blank, padded and distinct value counts, and maximum length.

    Values are pre-aggregated, so each distinct value is trimmed and measured only once.
    """
    value_counts = (
        lines.unpivot([], list(LINE_COLUMNS), "column_name", "cell")
        .groupBy("column_name", "cell")
        .count()
    )
    zero_counts = lines.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(LINE_COLUMNS))).alias("column_name"),
        F.lit(0).alias("count"),
    )
    normalized_df = union_by_name([value_counts, zero_counts]).withColumn(
        "value", trim_whitespace(null_if_missing(F.col("cell")))
    )
    return normalized_df.groupBy("column_name").agg(
        F.expr("sum(count) AS total_rows"),
        F.expr("sum(IF(value IS NULL, count, 0)) AS missing"),
        F.expr("sum(IF(value = '', count, 0)) AS blank"),
        F.expr("sum(IF(value != cell, count, 0)) AS padded"),
        F.expr("count(DISTINCT value) AS distinct_values"),
        F.expr("max(length(value)) AS max_length"),
    )


def count_validation_errors(lines: DataFrame) -> DataFrame:
    """Count validation errors by field and code, with the first affected row. Excludes capacity errors."""
    errors = get_validation_errors(lines).filter("code != 'capacity'")
    return errors.groupBy("field", "code").agg(
        F.count("*").alias("faults"), F.min("row_idx").alias("first_row_idx")
    )


def compute_monthly_quality(lines: DataFrame) -> DataFrame:
    """Compute the validation pass rate by month and country, including groups where either is null."""
    counts = count_validation_results(
        validate_lines(lines), month_start("invoice_date").alias("month"), "country"
    )
    quality_pct = percent(F.col("accepted"), F.col("lines")).alias("quality_pct")
    return counts.select(
        month_label("month").alias("month"), "country", "lines", "rejected", quality_pct
    )


def find_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Find duplicates across all eight columns, each with the original's row index and its occurrence number.

    A row hash narrows the input to a few candidate duplicates; only these are compared column by column.
    """
    hashed_df = lines.withColumn("hash", F.xxhash64(*LINE_COLUMNS))
    with scratch_table(
        hashed_df.groupBy("hash").count().filter("count > 1")
    ) as duplicate_hashes:
        candidates = checkpointed(
            lookup_join(hashed_df, duplicate_hashes, "hash", "left_semi")
        )
    measures = {"first_row_idx": running_min("row_idx"), "copy_no": row_number()}
    ranked_df = with_window_measures(
        candidates, ["hash", *LINE_COLUMNS], ["row_idx"], measures
    )
    return ranked_df.filter("copy_no > 1").select("row_idx", *measures)


def profile_late_arrivals(accepted_df: DataFrame, block_size: int = 100) -> DataFrame:
    """Aggregate line counts and revenue by the number of days each line lags its reference date.

    The reference date (`clock`) is the median date of the preceding block of lines, which makes it robust to
    outliers. `settled_pct` is the cumulative percentage of lines that are at most `days_late` days late.
    """
    dated_df = checkpointed(
        accepted_df.select(
            "row_idx", to_calendar_date("transaction_date").alias("day"), "total_amount"
        )
    )
    blocks = with_row_index(dated_df, ["row_idx"], "number").withColumn(
        "block", F.expr(f"number DIV {block_size}")
    )
    median_date = F.expr(
        "get(sort_array(collect_list(day)), int((count(*) - 1) DIV 2)) AS clock"
    )
    with_reference_df = blocks.join(
        blocks.groupBy(F.expr("block + 1 AS block")).agg(median_date), "block", "left"
    )
    delays = with_reference_df.groupBy(
        F.expr("greatest(datediff(clock, day), 0) AS days_late")
    ).agg(F.count("*").alias("lines"), revenue_sum("total_amount").alias("revenue"))
    cumulative_lines, total_lines = (
        F.sum("lines").over(window)
        for window in (Window.orderBy("days_late"), Window.partitionBy())
    )
    return delays.withColumn("settled_pct", percent(cumulative_lines, total_lines))


def find_dimension_conflicts(accepted_df: DataFrame) -> DataFrame:
    """Find customers with multiple countries and products with multiple descriptions, and the value a load keeps."""
    struct_exprs = [
        f"struct('{dim.table}' AS table_name, {dim.key} AS key_value, {dim.attribute} AS value)"
        for dim in DIMENSIONS
    ]
    variants = (
        accepted_df.selectExpr("row_idx", f"inline(array({', '.join(struct_exprs)}))")
        .groupBy("table_name", "key_value", "value")
        .agg(F.min("row_idx").alias("first_row"), F.count("*").alias("lines"))
    )
    key_stats = variants.groupBy("table_name", "key_value").agg(
        F.expr("min_by(value, first_row) AS kept_value"),
        F.expr("count(*) AS variants"),
        F.expr("sum(lines) - min_by(lines, first_row) AS differing_lines"),
    )
    return key_stats.filter("variants > 1")
