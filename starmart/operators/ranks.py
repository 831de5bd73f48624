"""Exact ranks and quantiles from cumulative counts over distinct values."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import lookup_join
from starmart.operators.running import group_sum, running_sum, with_window_measures
from starmart.storage.scratch import checkpointed


def with_counts_below(df: DataFrame, value_exprs: Mapping[str, Column]) -> DataFrame:
    """For each named numeric expression, add the count of rows with a strictly lower value. Reads `df` twice."""
    source_cols = {name: f"_{name}_value" for name in value_exprs}
    ranked_df = df.withColumns(
        {source_cols[name]: expr for name, expr in value_exprs.items()}
    )
    counts_df = (
        ranked_df.unpivot([], list(source_cols.values()), "source", "value")
        .groupBy("source", "value")
        .count()
    )
    cumulative_df = with_window_measures(
        counts_df, ["source"], ["value"], {"through": running_sum("count")}
    )
    distribution_df = (
        checkpointed(cumulative_df) if len(value_exprs) > 1 else cumulative_df
    )
    for name, source_col in source_cols.items():
        lookup_df = distribution_df.filter(F.col("source") == source_col).selectExpr(
            f"value AS {source_col}", f"through - count AS {name}"
        )
        ranked_df = lookup_join(ranked_df, lookup_df, source_col)
    return ranked_df.drop(*source_cols.values())


def cumulative_counts(
    counts_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add the columns that `quantile` needs to a DataFrame with one `count` per group and value.

    Adds `group_size` and `through`, the number of rows up to and including the value.
    """
    return with_window_measures(
        counts_df,
        keys,
        [value_col],
        {"through": running_sum("count"), "group_size": group_sum("count")},
    )


def quantile(value_col: str, probability: Fraction) -> Column:
    """Aggregate `cumulative_counts` output to the value at position ceil(probability * n) in ascending order."""
    reaches_quantile = (
        F.col("through") * probability.denominator
        >= F.col("group_size") * probability.numerator
    )
    return F.min(F.when(reaches_quantile, F.col(value_col)))
