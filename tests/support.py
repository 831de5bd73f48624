"""Helpers for building small test tables and comparing results."""

import math
import random
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from starmart.schemas import SCHEMAS

HEADER = (
    "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
)


def text_line(row_idx, **cells):
    """Build a text export row with valid defaults, overridden by `cells`."""
    return {
        "row_idx": row_idx,
        "invoice_no": "1",
        "stock_code": "P1",
        "description": "Mug",
        "quantity": "2",
        "invoice_date": "3/4/2024 5:06",
        "unit_price": "1.50",
        "customer_id": "C1",
        "country": "Norland",
    } | cells


def sheet_line(row_idx, **cells):
    """Build the typed workbook equivalent of a `text_line` row."""
    return (
        text_line(
            row_idx,
            quantity=2.0,
            invoice_date=datetime(2024, 3, 4, 5, 6),
            unit_price=1.5,
        )
        | cells
    )


def fact(number, amount="3.00", time="2023-03-04", **values):
    """Build a loaded transaction row with a default quantity of one."""
    return {
        "transaction_id": f"TXN_{number}",
        "invoice_no": "1",
        "customer_id": "C1",
        "stock_code": "P1",
        "quantity": 1,
        "unit_price": Decimal(amount),
        "total_amount": Decimal(amount),
        "transaction_date": datetime.fromisoformat(time),
    } | values


def staged_fact(staged_row, number, amount=3.0, time="2023-03-04", **values):
    """Build the staging batch equivalent of a `fact` row."""
    return (
        fact(
            number,
            time=time,
            staged_row=staged_row,
            unit_price=amount,
            total_amount=amount,
        )
        | values
    )


def create_arrow_table(table_name, rows):
    return pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table_name]))


def create_df(spark, table_name, rows):
    """Create a DataFrame from dictionaries using the table's declared schema."""
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def create_df_from_tuples(spark, rows, columns):
    """Create a DataFrame from tuples via Arrow, avoiding the Python tasks `createDataFrame` starts for a list."""
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(columns, row, strict=True)) for row in rows])
    )


def write_tables(data_dir, tables, on_top_of=None):
    """Write tables to `data_dir` as Parquet and return its path, mixing in rows from the `on_top_of` directory if given."""
    Path(data_dir).mkdir(exist_ok=True)
    for name, rows in tables.items():
        base_rows = (
            pq.read_table(Path(on_top_of, f"{name}.parquet")).to_pylist()
            if on_top_of
            else []
        )
        shuffled_rows = random.Random(0).sample(base_rows + rows, len(base_rows + rows))
        pq.write_table(
            create_arrow_table(name, shuffled_rows), Path(data_dir, f"{name}.parquet")
        )
    return str(data_dir)


def collect_sorted_tuples(df, *columns):
    """Collect a DataFrame's rows as tuples, sorted with nulls first."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()), key=nulls_first
    )


def nulls_first(row):
    return [(value is not None, value) for value in row]


def run_sql(data_dir, query):
    """Run a DuckDB query against the Parquet tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(query).to_arrow_table()


def assert_tables_equal(actual, expected):
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    for actual_row, expected_row in zip(
        actual.sort_by(sort_keys).to_pylist(),
        expected.sort_by(sort_keys).to_pylist(),
        strict=True,
    ):
        within_tolerance = {
            name: actual_row[name]
            for name in float_columns
            if _is_close(actual_row[name], expected_row[name])
        }
        assert actual_row == expected_row | within_tolerance


def physical_plan(df):
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan ==")[0]
    )


def _is_close(left, right):
    return None not in (left, right) and math.isclose(
        left, right, rel_tol=1e-8, abs_tol=1e-9
    )
