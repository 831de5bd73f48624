"""Warehouse constraint checks: primary keys, required columns, length and range limits, and foreign keys.

File storage enforces none of these, so staged rows are validated before they are merged. A batch maps
each target table name to its staged rows.
"""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from starmart.functions.numbers import INT_MAX, INT_MIN, fits_amount, null_if_nan
from starmart.operators.joins import lookup_join
from starmart.operators.rows import union_by_name
from starmart.schemas import (
    DIMENSIONS,
    FACTS,
    PRIMARY_KEYS,
    REQUIRED_COLUMNS,
    STAGED,
    MAX_TEXT_LENGTHS,
)

AMOUNT_COLUMNS = ("unit_price", "total_amount")


def row_violation(df: DataFrame, table: str) -> Column:
    """Return an expression for the row-level constraint violation: `null_value`, `capacity`, or null if valid."""
    has_required_null = _any_of(
        _is_null_or_nan(df, name) for name in REQUIRED_COLUMNS[table]
    )
    return F.when(has_required_null, "null_value").when(
        _any_of(_overflow_conditions(df).values()), "capacity"
    )


def find_duplicate_keys(batch: Mapping[str, DataFrame]) -> DataFrame:
    """Return the duplicate primary keys in each staged table, with their first and last row numbers."""
    keys_df = union_by_name(
        df.select(
            _staged_table_name(table),
            F.col(PRIMARY_KEYS[table]).alias("key_value"),
            "staged_row",
        )
        for table, df in batch.items()
    )
    grouped = keys_df.filter("key_value IS NOT NULL").groupBy("table_name", "key_value")
    counts_df = grouped.agg(
        F.count("*").alias("copies"),
        F.min("staged_row").alias("first_row"),
        F.max("staged_row").alias("last_row"),
    )
    return counts_df.filter("copies > 1")


def count_required_nulls(batch: Mapping[str, DataFrame]) -> DataFrame:
    """Count the staged rows with a null or NaN in each required column."""
    return union_by_name(
        _count_nulls_in_table(df, table).select(
            _staged_table_name(table), "*", F.expr("null_rows = 0 AS passed")
        )
        for table, df in batch.items()
    )


def find_oversized_values(batch: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per staged value that exceeds its target column's length or range limit."""
    oversized_df = union_by_name(
        _find_oversized_in_table(df).select(
            _staged_table_name(table), "staged_row", "column_name"
        )
        for table, df in batch.items()
    )
    is_text = F.col("column_name").isin(*MAX_TEXT_LENGTHS)
    return oversized_df.withColumn(
        "reason", F.when(is_text, "too_long").otherwise("out_of_range")
    )


def find_orphan_keys(
    batch: Mapping[str, DataFrame], existing_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the foreign keys of staged transactions that match neither an existing nor a staged dimension row."""

    def find_orphans_for_dimension(table: str, key: str) -> DataFrame:
        dimension_keys_df = (
            existing_tables[table]
            .select(key)
            .union(batch[table].select(key))
            .distinct()
        )
        orphans_df = lookup_join(
            batch[FACTS].filter(F.col(key).isNotNull()),
            dimension_keys_df,
            key,
            "left_anti",
        )
        return orphans_df.select(
            "staged_row", F.lit(key).alias("column_name"), F.col(key).alias("key_value")
        )

    return union_by_name(
        find_orphans_for_dimension(dimension.table, dimension.key)
        for dimension in DIMENSIONS
    )


def build_integrity_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the `violations` count for each primary key, required column and foreign key in the star schema."""

    def build_check_result(
        counts_df: DataFrame,
        table: str,
        rule: str,
        column: Column,
        violations_expr: str,
    ) -> DataFrame:
        labels = [
            F.lit(table).alias("table_name"),
            F.lit(rule).alias("rule"),
            column.alias("column_name"),
        ]
        return counts_df.select(
            *labels, F.expr(f"coalesce({violations_expr}, 0) AS violations")
        )

    checks = []
    for table, key in PRIMARY_KEYS.items():
        checks.append(
            build_check_result(
                _count_rows_per_key(tables[table], key),
                table,
                "unique",
                F.lit(key),
                "sum(count - 1)",
            )
        )
        checks.append(
            build_check_result(
                _count_nulls_in_table(tables[table], table),
                table,
                "not_null",
                F.col("column_name"),
                "null_rows",
            )
        )
    for dimension in DIMENSIONS:
        orphans_df = _count_rows_per_key(tables[FACTS], dimension.key).join(
            tables[dimension.table], dimension.key, "left_anti"
        )
        checks.append(
            build_check_result(
                orphans_df, FACTS, "foreign_key", F.lit(dimension.key), "sum(count)"
            )
        )
    return union_by_name(checks)


def _any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)


def _staged_table_name(table: str) -> Column:
    return F.lit(STAGED[table]).alias("table_name")


def _is_null_or_nan(df: DataFrame, name: str) -> Column:
    value = F.col(name)
    return (
        null_if_nan(value)
        if isinstance(df.schema[name].dataType, DoubleType)
        else value
    ).isNull()


def _overflow_conditions(df: DataFrame) -> dict[str, Column]:
    """Map each column with a length or range limit to its overflow condition, which is null for null and NaN."""
    conditions = {
        name: F.length(name) > limit for name, limit in MAX_TEXT_LENGTHS.items()
    }
    conditions["quantity"] = ~F.col("quantity").between(INT_MIN, INT_MAX)
    conditions |= {
        name: ~fits_amount(null_if_nan(F.col(name))) for name in AMOUNT_COLUMNS
    }
    return {
        name: condition for name, condition in conditions.items() if name in df.columns
    }


def _find_oversized_in_table(df: DataFrame) -> DataFrame:
    conditions = _overflow_conditions(df)
    oversized_columns = F.array_compact(
        F.array(*[F.when(condition, name) for name, condition in conditions.items()])
    )
    return df.filter(_any_of(conditions.values())).withColumn(
        "column_name", F.explode(oversized_columns)
    )


def _count_nulls_in_table(df: DataFrame, table: str) -> DataFrame:
    null_count_exprs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count_if(_is_null_or_nan(df, name)).alias("null_rows"),
        )
        for name in REQUIRED_COLUMNS[table]
    ]
    counts_df = df.agg(
        F.array(*null_count_exprs).alias("columns"), F.count("*").alias("total_rows")
    )
    return counts_df.select(F.inline_outer("columns"), "total_rows")


def _count_rows_per_key(df: DataFrame, key: str) -> DataFrame:
    return df.filter(F.col(key).isNotNull()).groupBy(key).count()
