import numpy as np
import pyarrow as pa
import pytest

from starmart.llm.hamming import MultiIndex, find_nearest_neighbors, binarize_vectors
from tests.support import collect_sorted_tuples


def vectors(spark, rows):
    schema = pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "code": pa.string()}
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


@pytest.mark.parametrize(
    ("n_codes", "n_bytes"), [(3, 8), (300, 1), (300, 8), (5000, 3), (5000, 8)]
)
def test_multi_index_matches_brute_force_search(n_codes, n_bytes):
    codes = np.random.default_rng(0).integers(
        256, size=(n_codes + 10, n_bytes), dtype=np.uint8
    )
    index = MultiIndex(codes[10:])
    for query in codes[:13]:
        distances = np.bitwise_count(codes[10:] ^ query).sum(axis=1)
        nearest_indices = np.argsort(distances, kind="stable")[:7]
        assert np.array_equal(
            index.nearest(query, 7), [distances[nearest_indices], nearest_indices]
        )


def test_sharded_search_returns_exact_neighbors_with_skewed_codes(spark, as_if_large):
    embeddings = np.random.default_rng(0).normal(size=(200, 20)).tolist()
    valid_rows = list(
        enumerate(
            [
                embeddings[0] if i % 3 == 0 else vector
                for i, vector in enumerate(embeddings)
            ]
        )
    )
    valid_rows += [
        (200, [1.0, None, float("nan")]),
        (201, [-1.0, 1.0]),
        (1, embeddings[20]),
    ]
    codes_df = binarize_vectors(
        vectors(
            spark,
            [
                *valid_rows,
                valid_rows[40],
                (None, embeddings[0]),
                (220, None),
                (240, []),
            ],
        )
    )
    neighbors_df = find_nearest_neighbors(
        codes_df, codes_df.filter("id % 20 = 0"), k=4, shard_codes=40, block_queries=3
    )

    reference_codes = [
        (
            vec_id,
            -(-len(vector) // 8),
            {bit for bit, value in enumerate(vector) if (value or 0) > 0},
        )
        for vec_id, vector in valid_rows
    ]
    expected = []
    for query_id, query_size, query_bits in (
        row for row in reference_codes if row[0] % 20 == 0
    ):
        nearest = sorted(
            (len(query_bits ^ bits), vec_id)
            for vec_id, size, bits in reference_codes
            if size == query_size
        )[:4]
        expected += [
            (query_id, rank, vec_id, distance)
            for rank, (distance, vec_id) in enumerate(nearest, start=1)
        ]
    assert collect_sorted_tuples(neighbors_df) == expected


def test_empty_input_returns_no_rows(spark):
    codes_df = binarize_vectors(vectors(spark, []))
    assert find_nearest_neighbors(codes_df, codes_df).collect() == []
