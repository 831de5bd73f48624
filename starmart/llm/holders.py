"""Find which excerpts contain each shingle of an excerpt, without exploding to one row per shingle.

The set of excerpts containing a shingle (`holders`) is identified by the sum of their 64-bit ids. Adjacent shingles
usually have the same set, so an excerpt is run-length encoded in a few runs. Excerpts are pre-aggregated in
partitions of bounded size, and the partial sums are merged in the same number of hash-range buckets. Even a shingle
that occurs in every excerpt therefore has only one entry per partition.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import (
    as_binaries,
    as_lists,
    unpack_binary_array,
    sizes_to_row_indices,
    split_rows,
    find_run_starts,
)
from starmart.llm.compact_windows import find_previous_occurrences
from starmart.llm.probes import (
    compute_family_hash,
    max_shared_shingles,
    compute_pattern_hash,
)
from starmart.llm.tasks import map_groups
from starmart.llm.words import Words, shingles
from starmart.operators.rows import union_by_name
from starmart.storage.scratch import CheckpointFn, scratch_table

PART_BYTES = 2 << 20
# Aggregates over the excerpts containing a shingle, each with the function that merges its partial values.
AGGREGATORS = {"holders": np.add, "first_id": np.minimum, "n_holders": np.add}
PACKED_TOTALS_SCHEMA = "holders binary, first_id binary, n_holders binary"
SHARED_RUNS_TYPE = "array<struct<place: int, size: int, n_offered: int, holders: long, first_id: long, n_holders: long>>"


def with_shared_shingle_runs(
    excerpts: DataFrame,
    shingle_width: int,
    threshold: float,
    checkpoint: CheckpointFn,
    partition_bytes: int = PART_BYTES,
) -> DataFrame:
    """Return each `excerpt` that shares shingles, with its `source_id`, `text`, `pattern`, `family` and `held` runs.

    The input has one row per distinct text, with the first (`source_id`) and `last` document containing it.
    A run covers `size` shingles starting at `place` that occur in the same `n_holders` excerpts, whose earliest
    document is `first_id`. A near-duplicate sharing one of them shares at most `n_offered` shingles with this excerpt.
    """
    n_partitions = (
        excerpts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // partition_bytes + 1
    partitioned = excerpts.withColumn("part", F.pmod("excerpt", F.lit(n_partitions)))
    with scratch_table(
        _aggregate_globally(
            _aggregate_per_partition(partitioned, shingle_width, n_partitions)
        )
    ) as totals:
        return checkpoint(
            _build_shared_runs(partitioned, totals, shingle_width, threshold).filter(
                "size(held) > 0"
            )
        )


def _aggregate_per_partition(
    partitioned: DataFrame, shingle_width: int, n_buckets: int
) -> DataFrame:
    """Return each partition's sorted distinct `shingles` and their partial aggregates, one row per hash `bucket`."""

    def aggregate_partition(partition: pa.Table) -> list:
        hashes, offsets = _hash_shingles(partition, shingle_width)
        order = np.argsort(hashes, kind="stable")
        hashes, row_indices = (
            hashes[order],
            sizes_to_row_indices(np.diff(offsets))[order],
        )
        distinct_indices = find_run_starts(hashes, row_indices)
        run_starts = find_run_starts(hashes[distinct_indices])
        columns = (
            partition["excerpt"].to_numpy(),
            partition["source_id"].to_numpy(),
            np.ones(len(partition), np.int64),
        )
        totals = [
            agg.reduceat(column[row_indices[distinct_indices]], run_starts)
            for agg, column in zip(AGGREGATORS.values(), columns, strict=True)
        ]
        hashes = hashes[distinct_indices[run_starts]]
        buckets = ((hashes >> 32) * n_buckets >> 32).view(np.int64)
        bucket_starts = find_run_starts(buckets)
        packed = [
            as_binaries(column, np.append(bucket_starts, len(hashes)))
            for column in (hashes, *totals)
        ]
        return [
            np.full(len(bucket_starts), partition["part"][0].as_py()),
            buckets[bucket_starts],
            *packed,
        ]

    return map_groups(
        partitioned,
        ["part"],
        aggregate_partition,
        f"part long, bucket long, shingles binary, {PACKED_TOTALS_SCHEMA}",
    )


def _aggregate_globally(partial_totals: DataFrame) -> DataFrame:
    """Replace each row's partial aggregates with the totals across all partitions."""

    def aggregate_bucket(bucket: pa.Table) -> list:
        hashes, offsets = unpack_binary_array(bucket["shingles"], np.int64)
        order = np.argsort(hashes)
        run_starts = find_run_starts(hashes[order])
        shingle_ids = np.empty_like(order)
        shingle_ids[order] = sizes_to_row_indices(
            np.diff(run_starts, append=len(order))
        )
        totals = [
            agg.reduceat(
                unpack_binary_array(bucket[name], np.int64)[0][order], run_starts
            )
            for name, agg in AGGREGATORS.items()
        ]
        return [
            bucket["part"],
            bucket["bucket"],
            *(as_binaries(total[shingle_ids], offsets) for total in totals),
        ]

    return map_groups(
        partial_totals,
        ["bucket"],
        aggregate_bucket,
        f"part long, bucket long, {PACKED_TOTALS_SCHEMA}",
    )


def _build_shared_runs(
    partitioned: DataFrame, totals: DataFrame, shingle_width: int, threshold: float
) -> DataFrame:
    def build_partition_runs(partition: pa.Table) -> list:
        texts = partition.filter(partition["excerpt"].is_valid())
        packed_totals = partition.filter(partition["bucket"].is_valid())
        hashes, offsets = _hash_shingles(texts, shingle_width)
        shingle_ids = np.unique(hashes, return_inverse=True)[1]
        row_indices = sizes_to_row_indices(np.diff(offsets))
        columns = [
            unpack_binary_array(column, np.int64)[0]
            for column in packed_totals.sort_by("bucket").select([*AGGREGATORS]).columns
        ]
        excerpt_id_sums = columns[0][shingle_ids]
        has_duplicates = texts["last"].to_numpy() > texts["source_id"].to_numpy()
        is_shared = (
            excerpt_id_sums != texts["excerpt"].to_numpy()[row_indices]
        ) | has_duplicates[row_indices]

        (patterns, families), max_overlaps = np.zeros(
            (2, len(texts)), np.int64
        ), np.zeros(len(hashes), np.int64)
        per_text = [
            split_rows(values, offsets)
            for values in (hashes, columns[2][shingle_ids], is_shared, max_overlaps)
        ]
        for i, (text_hashes, counts, shared_mask, text_max_overlaps) in enumerate(
            zip(*per_text, strict=True)
        ):
            if shared_mask.any():
                previous = find_previous_occurrences(text_hashes)
                patterns[i], families[i] = compute_pattern_hash(
                    text_hashes, shared_mask, previous
                ), compute_family_hash(text_hashes[shared_mask], counts[shared_mask])
                text_max_overlaps[:] = max_shared_shingles(
                    shared_mask, previous, threshold
                )

        run_starts = find_run_starts(excerpt_id_sums, row_indices)
        run_fields = [
            run_starts - offsets[row_indices[run_starts]],
            np.diff(run_starts, append=len(hashes)),
            np.maximum.reduceat(max_overlaps, run_starts),
            *(column[shingle_ids[run_starts]] for column in columns),
        ]
        is_shared_run = is_shared[run_starts]
        shared_runs = pa.StructArray.from_arrays(
            [field[is_shared_run] for field in run_fields],
            ["place", "size", "n_offered", *AGGREGATORS],
        )
        shared_runs = as_lists(
            shared_runs, np.searchsorted(run_starts[is_shared_run], offsets)
        )
        return [
            texts["excerpt"],
            texts["source_id"],
            texts["text"],
            patterns,
            families,
            shared_runs,
        ]

    schema = f"excerpt long, source_id long, text string, pattern long, family long, held {SHARED_RUNS_TYPE}"
    return map_groups(
        union_by_name([partitioned, totals]), ["part"], build_partition_runs, schema
    )


def _hash_shingles(
    texts: pa.Table, shingle_width: int
) -> tuple[np.ndarray, np.ndarray]:
    words = Words.of(pc.ascii_lower(texts["text"]))
    return shingles(words.hashes(), words.offsets, shingle_width)
