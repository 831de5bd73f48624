"""Union, filter, deduplication and top-k helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def row_count_subquery(df: DataFrame) -> Column:
    """Return the row count as a scalar subquery for use in another DataFrame."""
    return df.agg(F.count("*")).scalar()


def with_column_no_pushdown(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that blocks predicate pushdown, so that downstream filters do not re-evaluate `expr`.

    Spark pushes a filter below a projection by inlining the projected expressions everywhere the filter
    references them. It does not push down a filter on the output of a generator.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def filter_no_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter without predicate pushdown, for conditions on columns that are expensive to compute."""
    return with_column_no_pushdown(df, "_kept", condition).filter("_kept").drop("_kept")


def first_per_key(df: DataFrame, key: str, order_by: str) -> DataFrame:
    """Return each key's full row with the lowest `order_by`, nulls included, using map-side aggregation."""
    return _deduplicate_by_key(df, key, F.min_by(_non_key_struct(df, key), order_by))


def get_latest_per_key(df: DataFrame, key: str, order_by: str) -> DataFrame:
    """Return each key's full row with the highest `order_by`, nulls included, using map-side aggregation."""
    return _deduplicate_by_key(df, key, F.max_by(_non_key_struct(df, key), order_by))


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top `k` rows of each group with their one-based `rank`.

    For `k` below `spark.sql.optimizer.windowGroupLimitThreshold`, each task keeps only its local top
    `k` per group before the shuffle, so no task receives a large group in full.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def _non_key_struct(df: DataFrame, key: str) -> Column:
    return F.struct(*[name for name in df.columns if name != key])


def _deduplicate_by_key(df: DataFrame, key: str, agg_expr: Column) -> DataFrame:
    return df.groupBy(key).agg(agg_expr.alias("_row")).select(key, "_row.*")
