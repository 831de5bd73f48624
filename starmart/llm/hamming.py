"""Exact nearest neighbours of binary codes by multi-index hashing (Norouzi, Punjani and Fleet, CVPR 2012).

Codes are hash-partitioned into shards and queries into blocks, both of bounded size. Each block is searched
against every shard's index, and the per-shard top `k` results are merged for each query.
"""

import math
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import (
    as_binaries,
    unpack_binary_array,
    sizes_to_offsets,
    sizes_to_row_indices,
    concat_ranges,
)
from starmart.llm.tasks import map_blocks, map_groups
from starmart.operators.joins import lookup_join
from starmart.operators.rows import top_per_group
from starmart.storage.scratch import checkpointed

CODES_PER_SHARD = 1 << 18
QUERIES_PER_BLOCK = 1 << 14


def binarize_vectors(
    vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """Return each row's `id` and binary `code`: one bit per element, set if positive, zero-padded to whole bytes.

    Null and NaN elements produce a zero bit, and a null vector produces an empty code.
    """

    def binarize_batch(batch: pa.RecordBatch) -> list:
        sizes = pc.list_value_length(batch["vector"]).fill_null(0).to_numpy()
        offsets = sizes_to_offsets(-(-sizes // 8))
        bits = np.zeros(8 * offsets[-1], bool)
        bits[concat_ranges(8 * offsets[:-1], sizes)] = (
            pc.list_flatten(batch["vector"]).fill_null(0).to_numpy() > 0
        )
        return [batch["id"], as_binaries(np.packbits(bits), offsets)]

    df = vectors.select(id_column, vector_column).toDF("id", "vector")
    return map_blocks(df, binarize_batch, "id long, code binary", sized_by="vector")


def find_nearest_neighbors(
    codes: DataFrame,
    queries: DataFrame,
    k: int = 10,
    shard_codes: int = CODES_PER_SHARD,
    block_queries: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return each query's `k` nearest neighbours as `query_id`, `rank`, `neighbor_id` and Hamming `distance`.

    Both inputs need `id` and `code` columns; other columns are dropped. Ties are broken by lowest id, and a query
    present in `codes` matches itself. Only codes of equal length are compared. Rows with a null id or a null or
    empty code are ignored and duplicate rows are removed, so a query may have fewer than `k` neighbours, or none.
    """
    codes, queries = (
        df.select("id", "code").filter("id IS NOT NULL AND length(code) > 0").distinct()
        for df in (codes, queries)
    )
    # Only the k lowest ids per code can be neighbours, and identical queries have identical results.
    indexed_codes, queries = checkpointed(
        top_per_group(codes, ["code"], ["id"], k).drop("rank")
    ), checkpointed(queries)
    distinct_queries = queries.select("code").distinct()
    parallelism = codes.sparkSession.sparkContext.defaultParallelism
    n_shards = math.ceil(max(indexed_codes.count(), 1) / shard_codes)
    n_blocks = max(
        math.ceil(distinct_queries.count() / block_queries), parallelism // n_shards, 1
    )

    def partition_and_replicate(
        df: DataFrame,
        partition_column: str,
        n_partitions: int,
        replica_column: str,
        n_replicas: int,
    ) -> DataFrame:
        replica_id = F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
        return df.select(
            "*",
            F.pmod(F.hash("code"), n_partitions).alias(partition_column),
            replica_id.alias(replica_column),
        )

    def search_tile(tile: pa.Table) -> list:
        rows = tile.drop_null().sort_by("id")
        query_codes = tile.filter(pc.is_null(tile["id"]))["code"]
        if not rows.num_rows or not len(query_codes):
            return [[], [], []]
        index = MultiIndex(
            unpack_binary_array(rows["code"])[0].reshape(rows.num_rows, -1)
        )
        results = [
            index.nearest(query, k)
            for query in unpack_binary_array(query_codes)[0].reshape(
                len(query_codes), -1
            )
        ]
        distances, row_indices = np.concatenate(results, axis=1)
        return [
            query_codes.take(
                sizes_to_row_indices([len(result[0]) for result in results])
            ),
            rows["id"].take(row_indices),
            distances,
        ]

    tiles = partition_and_replicate(
        indexed_codes, "shard", n_shards, "block", n_blocks
    ).unionByName(
        partition_and_replicate(distinct_queries, "block", n_blocks, "shard", n_shards),
        allowMissingColumns=True,
    )
    group_keys = ["shard", "block", "bytes"]
    schema = "code binary, neighbor_id long, distance int"
    candidates = map_groups(
        tiles.withColumn("bytes", F.length("code")), group_keys, search_tile, schema
    )
    neighbors = lookup_join(
        queries,
        top_per_group(candidates, ["code"], ["distance", "neighbor_id"], k),
        "code",
    )
    return neighbors.selectExpr("id AS query_id", "rank", "neighbor_id", "distance")


class MultiIndex:
    """One lookup table per code segment, mapping each segment value to the rows that have it."""

    def __init__(self, codes: np.ndarray):
        # The optimal segment width is about log2(number of rows) bits.
        self.bits = 16 if len(codes) > 1 << 12 else 8
        self.segments = self._cut(codes).T.copy()
        self.rows = np.argsort(self.segments, axis=1, kind="stable")
        self.offsets = [
            sizes_to_offsets(np.bincount(values, minlength=1 << self.bits))
            for values in self.segments
        ]

    def nearest(self, code: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the distances and indices of the `k` nearest rows, breaking ties by lowest index.

        Each step increases the search radius of one segment by one bit. A row still unseen after step `s` exceeds
        the radius in every segment, so its Hamming distance is greater than `s`.
        """
        query, (n_segments, n_rows) = self._cut(code[None]).T, self.segments.shape
        segment_ids = np.arange(n_segments)[:, None]
        top_k = np.zeros(0, np.int64)
        for step in range(n_segments * self.bits + 1):
            radius, segment = divmod(step, n_segments)
            probes = _bit_flip_masks(self.bits, radius) ^ query[segment]
            offsets = self.offsets[segment]
            rows = self.rows[
                segment,
                concat_ranges(offsets[probes], offsets[probes + 1] - offsets[probes]),
            ]
            segment_distances = np.bitwise_count(self.segments[:, rows] ^ query).astype(
                np.int64
            )
            is_new = (segment_distances * n_segments + segment_ids).min(axis=0) == step
            top_k = np.sort(
                np.append(
                    top_k, (segment_distances.sum(axis=0) * n_rows + rows)[is_new]
                )
            )[:k]
            if len(top_k) == n_rows or (
                len(top_k) == k and top_k[-1] // n_rows <= step
            ):
                break
        return np.divmod(top_k, n_rows)

    def _cut(self, codes: np.ndarray) -> np.ndarray:
        return (
            codes
            if self.bits == 8
            else np.pad(codes, [(0, 0), (0, codes.shape[1] % 2)]).view(np.uint16)
        )


@cache
def _bit_flip_masks(bits: int, radius: int) -> np.ndarray:
    """Return all masks of width `bits` with exactly `radius` bits set."""
    return np.flatnonzero(np.bitwise_count(np.arange(1 << bits)) == radius)
