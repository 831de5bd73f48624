"""Helpers for running vectorized Python functions over DataFrame partitions in blocks of bounded size."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager
from functools import reduce
from itertools import pairwise
from operator import iadd

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmart.llm.arrays import block_bounds
from starmart.session import setting_held, expose_package_to_workers

BLOCK_SIZE = 1 << 20
SUM_FAN_IN = 16


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def row_key() -> Column:
    """Return a non-null 64-bit hash of `doc_id` and `text`, which distinguishes rows that share an id."""
    return F.xxhash64(F.col("doc_id").cast("long"), text_or_empty())


def select_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select only `doc_id`, a non-null `text` and `extra_cols`, to avoid name collisions with intermediate columns."""
    return ensure_min_partitions(
        docs.select(
            F.col("doc_id").cast("long"), text_or_empty().alias("text"), *extra_cols
        )
    )


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if `df` has fewer partitions; otherwise return it unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` with an explicit count, so AQE does not coalesce small but compute-heavy partitions."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap Arrow batches at a few blocks, since both the executor and Python worker retain batch memory."""
    return setting_held(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(4 * BLOCK_SIZE)
    )


def map_blocks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    sized_by: str | None = "text",
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Apply `func` to each block of rows. It must return columns matching `schema`.

    A block holds about `block_size` bytes or elements of the `sized_by` column, or a single oversized value. If
    `sized_by` is None, Spark's Arrow batches are used as is.
    """
    build_batch = _make_batch_builder(df, schema)
    return df.mapInArrow(
        lambda batches: map(
            build_batch, map(func, _iter_blocks(batches, sized_by, block_size))
        ),
        schema,
    )


def make_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], np.ndarray]
) -> Callable[[Column], Column]:
    """Create an Arrow UDF from a function that maps a block of non-null texts to one double per text."""

    def apply(texts: pa.Array) -> pa.Array:
        blocks = _iter_blocks([pa.record_batch({"text": texts})], "text")
        return pa.array(
            np.concatenate([np.zeros(0), *(func(block["text"]) for block in blocks)])
        )

    expose_package_to_workers(spark)
    return F.arrow_udf(apply, "double")


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], Sequence],
    schema: str,
) -> DataFrame:
    """Apply `func` to each group. Groups are loaded fully into memory, so the caller must bound their size."""
    build_batch = _make_batch_builder(df, schema)

    def apply(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches([build_batch(func(group))])

    return repartition_by_keys(df, *keys).groupBy(*keys).applyInArrow(apply, schema)


def tree_sum(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[np.ndarray]],
    vector_size: int,
    n_partitions: int,
    sized_by: str | None = "text",
) -> np.ndarray:
    """Sum the integer vectors that `func` produces from the blocks of each of the `n_partitions` partitions.

    Uses tree aggregation, so only one vector is collected to the driver. The order of addition has no effect.
    """

    def sum_vectors(vectors: Iterable[np.ndarray]) -> np.ndarray:
        return reduce(iadd, vectors, np.zeros(vector_size, np.int64))

    def sum_to_batch(vectors: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"vector": [sum_vectors(vectors).tobytes()]})

    def merge_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return sum_to_batch(
            np.frombuffer(value.as_buffer(), np.int64)
            for batch in batches
            for value in batch["vector"]
        )

    expose_package_to_workers(df.sparkSession)
    partial_sums = df.mapInArrow(
        lambda batches: sum_to_batch(func(_iter_blocks(batches, sized_by))),
        "vector binary",
    )
    while n_partitions > 1:
        n_partitions = math.ceil(n_partitions / SUM_FAN_IN)
        partial_sums = partial_sums.repartition(n_partitions).mapInArrow(
            merge_partial_sums, "vector binary"
        )
    return sum_vectors(
        np.frombuffer(row.vector, np.int64) for row in partial_sums.collect()
    )


def _iter_blocks(
    batches: Iterable[pa.RecordBatch],
    sized_by: str | None,
    block_size: int = BLOCK_SIZE,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = np.zeros(batch.num_rows, np.int64)
        if sized_by:
            length_func = (
                pc.list_value_length
                if pa.types.is_list(batch[sized_by].type)
                else pc.binary_length
            )
            sizes = length_func(batch[sized_by]).fill_null(0).to_numpy()
        for start, stop in pairwise(block_bounds(sizes, block_size)):
            yield batch.slice(start, stop - start)


def _make_batch_builder(
    df: DataFrame, schema: str
) -> Callable[[Sequence], pa.RecordBatch]:
    expose_package_to_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def to_arrow_array(values: Sequence, data_type: pa.DataType) -> pa.Array:
        if isinstance(values, pa.ChunkedArray):
            values = values.combine_chunks()
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    return lambda columns: pa.record_batch(
        list(map(to_arrow_array, columns, arrow_schema.types)), schema=arrow_schema
    )
