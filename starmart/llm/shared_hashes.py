"""Find the hashes that each row shares with another owner, without exploding to one row per hash.

Rows are split into partitions of bounded size. Each partition shuffles its distinct hashes, packed as binary,
into buckets (as many as there are partitions) and receives the shared ones back. This limits skew: even a hash
that occurs in every row has only one entry per partition.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import (
    as_binaries,
    unpack_binary_array,
    sizes_to_row_indices,
    find_run_starts,
)
from starmart.llm.tasks import map_groups
from starmart.llm.words import GOLDEN
from starmart.operators.rows import union_by_name
from starmart.storage.scratch import CheckpointFn

PART_BYTES = 4 << 20
HASH_COUNTS_SCHEMA = (
    "part long, bucket long, tallied binary, first_owners binary, n_holders binary"
)


@dataclass(frozen=True)
class SharedHashes:
    """A partition's shared `hashes`, with their row indices (`rows`) and positions (`places`).

    `places` holds ascending indices into the partition's flattened hashes. `first_owners` is each hash's minimum
    owner id. `n_holders` is its number of owners, provided that no owner has the hash more than once.
    """

    places: np.ndarray
    rows: np.ndarray
    hashes: np.ndarray
    first_owners: np.ndarray
    n_holders: np.ndarray


def map_with_shared_hashes(
    df: DataFrame,
    id_col: str,
    owner_col: str,
    func: Callable[[pa.Table, SharedHashes], Sequence],
    schema: str,
    checkpoint: CheckpointFn,
) -> DataFrame:
    """Call `func` with each bounded partition of a materialized table and its hashes that have multiple owners.

    `hashes` is a binary column of packed 64-bit hashes; rows without any are dropped. `id_col` must uniquely
    identify rows, and `owner_col` must be a non-null long column.
    """
    n_partitions = (
        df.agg(F.sum(F.octet_length("hashes"))).first()[0] or 0
    ) // PART_BYTES + 1
    partitioned = df.where("octet_length(hashes) > 0").withColumn(
        "part", F.pmod(F.xxhash64(id_col), F.lit(n_partitions))
    )
    hash_counts = checkpoint(
        _aggregate_shared_globally(
            _aggregate_per_partition(
                partitioned.select("part", owner_col, "hashes"), owner_col, n_partitions
            )
        )
    )

    def process_partition(partition: pa.Table) -> Sequence:
        data_rows = partition.filter(partition["hashes"].is_valid())
        count_rows = partition.filter(partition["bucket"].is_valid())
        (hashes, offsets), (shared_hashes, *aggregates) = unpack_binary_array(
            data_rows["hashes"], np.int64
        ), _unpack_counts(count_rows)
        lookup_idx = pd.Index(shared_hashes).get_indexer(hashes)
        positions = np.flatnonzero(lookup_idx >= 0)
        row_idx = sizes_to_row_indices(np.diff(offsets))[positions]
        return func(
            data_rows,
            SharedHashes(
                positions,
                row_idx,
                hashes[positions],
                *(agg[lookup_idx[positions]] for agg in aggregates)
            ),
        )

    return map_groups(
        union_by_name([partitioned, hash_counts]), ["part"], process_partition, schema
    )


def _aggregate_per_partition(
    partitioned: DataFrame, owner_col: str, n_buckets: int
) -> DataFrame:
    """Compute each distinct hash's minimum owner and count per partition, packed into one row per hash `bucket`."""

    def aggregate_partition(partition: pa.Table) -> list:
        hashes, offsets = unpack_binary_array(partition["hashes"], np.int64)
        order = np.argsort(hashes)
        hashes, owners = (
            hashes[order],
            np.repeat(partition[owner_col].to_numpy(), np.diff(offsets))[order],
        )
        run_starts = find_run_starts(hashes)
        aggregates = _aggregate_runs(owners, np.ones_like(owners), run_starts)
        # MinHash and sketch values are skewed toward one end of the range, so rehash them to balance the buckets.
        rehashed = hashes[run_starts].view(np.uint64) * GOLDEN
        buckets = ((rehashed >> 32) * n_buckets >> 32).astype(
            np.min_scalar_type(n_buckets)
        )
        order = np.argsort(buckets, kind="stable")
        bucket_starts = find_run_starts(buckets[order])
        packed = [
            as_binaries(column[order], np.append(bucket_starts, len(order)))
            for column in (hashes[run_starts], *aggregates)
        ]
        return [
            np.full(len(bucket_starts), partition["part"][0].as_py()),
            buckets[order[bucket_starts]],
            *packed,
        ]

    return map_groups(partitioned, ["part"], aggregate_partition, HASH_COUNTS_SCHEMA)


def _aggregate_shared_globally(partial_counts: DataFrame) -> DataFrame:
    """Filter each row to its shared hashes and replace the per-partition aggregates with global ones."""

    def aggregate_bucket(bucket: pa.Table) -> list:
        (hashes, owners, counts), (_, offsets) = _unpack_counts(
            bucket
        ), unpack_binary_array(bucket["tallied"], np.int64)
        order = np.argsort(hashes)
        run_starts = find_run_starts(hashes[order])
        run_ids = np.empty_like(order)
        run_ids[order] = sizes_to_row_indices(np.diff(run_starts, append=len(order)))
        owners, counts = _aggregate_runs(owners[order], counts[order], run_starts)
        shared_idx = np.flatnonzero((counts > 1)[run_ids])
        columns = (
            hashes[shared_idx],
            owners[run_ids[shared_idx]],
            counts[run_ids[shared_idx]],
        )
        offsets = np.searchsorted(shared_idx, offsets)
        return [
            bucket["part"],
            bucket["bucket"],
            *(as_binaries(column, offsets) for column in columns),
        ]

    return map_groups(partial_counts, ["bucket"], aggregate_bucket, HASH_COUNTS_SCHEMA)


def _aggregate_runs(
    owners: np.ndarray, counts: np.ndarray, run_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum owner and total count of each run. The count is 1 if the hash has only one owner."""
    min_owners = owners[run_starts]
    sums = counts[run_starts]
    is_shared = sums > 1
    is_duplicate = np.ones(len(owners), bool)
    is_duplicate[run_starts] = False
    duplicate_idx = np.flatnonzero(is_duplicate)
    run_ids = duplicate_idx - np.arange(1, len(duplicate_idx) + 1)
    is_shared[
        run_ids[
            (owners[duplicate_idx] != min_owners[run_ids]) | (counts[duplicate_idx] > 1)
        ]
    ] = True
    np.minimum.at(min_owners, run_ids, owners[duplicate_idx])
    np.add.at(sums, run_ids, counts[duplicate_idx])
    return min_owners, np.where(is_shared, sums, 1)


def _unpack_counts(hash_counts: pa.Table) -> list[np.ndarray]:
    return [
        unpack_binary_array(hash_counts[name], np.int64)[0]
        for name in ("tallied", "first_owners", "n_holders")
    ]
