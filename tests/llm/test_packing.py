from itertools import combinations_with_replacement, groupby

import numpy as np
import pytest

from starmart.llm.nnls import nonnegative_least_squares
from starmart.llm.packing import (
    Plan,
    enumerate_packing_patterns,
    pack_documents,
    build_sequences,
)
from tests.support import create_df_from_tuples


@pytest.mark.parametrize("depth", [1, 2, 3, 4])
def test_enumerates_all_packing_patterns(depth):
    expected = [
        list(lengths)
        for lengths in combinations_with_replacement(range(13), depth)
        if sum(lengths) == 12
    ]
    assert enumerate_packing_patterns(12, depth).tolist() == expected


@pytest.mark.parametrize("seed", range(5))
def test_nnls_solution_satisfies_kkt_conditions(seed):
    rng = np.random.default_rng(seed)
    patterns = enumerate_packing_patterns(48, 3)
    target = rng.integers(100, size=49) * (rng.random(49) < 0.7)
    solution = nonnegative_least_squares(patterns, target)
    matrix = np.array(
        [np.bincount(pattern, minlength=49)[1:] for pattern in patterns]
    ).T
    gradient = matrix.T @ (target[1:] - matrix @ solution)
    assert (
        solution.min() >= 0
        and gradient.max() < 1e-4
        and abs(gradient[solution > 0]).max() < 1e-4
    )


@pytest.mark.parametrize(
    "counts", [{6: 1000, 5: 2000, 9: 500, 7: 500, 16: 3}, {10: 333}, {1: 50, 15: 2}, {}]
)
def test_plan_has_no_overlaps_or_gaps(counts):
    histogram = np.array([counts.get(length, 0) for length in range(17)])
    lengths = np.arange(17).repeat(histogram)
    positions = Plan.of(histogram, 3, max_padding=0).positions(np.arange(len(lengths)))
    occupied = sorted(
        position + offset
        for position, length in zip(positions, lengths, strict=True)
        for offset in range(length)
    )
    assert occupied == list(range(lengths.sum()))


def test_nnls_packing_avoids_splits_that_greedy_packing_requires():
    histogram = np.bincount([7, 5, 4] * 100, minlength=17)
    lengths = np.arange(17).repeat(histogram)
    assert (
        Plan.of(histogram, 3, max_padding=0).positions(np.arange(300)) % 16 + lengths
    ).max() == 16


def test_packs_each_token_exactly_once_into_contiguous_sequences(spark, as_if_large):
    sizes = [0, 31, 32, 63, 5000, *[19] * 60, *range(40)]
    ids_by_doc = {
        doc_id: np.arange(size, dtype="<u4") + doc_id + 1
        for doc_id, size in enumerate(sizes)
    }
    edge_cases = [(None, None), (-1, b"\7\0\0\0"), (-1, b"\7\0\0\0")]
    rows = [
        (*row, "extra")
        for row in [
            *(
                (doc_id, token_ids.tobytes())
                for doc_id, token_ids in ids_by_doc.items()
            ),
            *edge_cases,
        ]
    ]
    packed_df = pack_documents(
        create_df_from_tuples(spark, rows, ["doc_id", "ids", "length"]),
        window=32,
        max_padding=2,
    )
    chunks = packed_df.orderBy("sequence_id", "offset").collect()

    for doc_id, token_ids in ids_by_doc.items():
        doc_chunks = sorted(
            (chunk for chunk in chunks if chunk.doc_id == doc_id),
            key=lambda chunk: chunk.start,
        )
        assert b"".join(
            chunk.ids for chunk in doc_chunks
        ) == token_ids.tobytes() + bytes(4)
        assert [chunk.start for chunk in doc_chunks] == np.cumsum(
            [0, *(chunk.length for chunk in doc_chunks)]
        )[:-1].tolist()
        assert {chunk.doc_tokens for chunk in doc_chunks} == {len(token_ids) + 1}
    assert sum(chunk.length for chunk in chunks if chunk.doc_id in (None, -1)) == 5

    sequences = (
        build_sequences(packed_df, window=32, pad_id=9).orderBy("sequence_id").collect()
    )
    assert [row.sequence_id for row in sequences] == list(range(len(sequences)))
    assert all(30 <= row.n_tokens <= 32 for row in sequences[:-1])
    for row, (_, doc_chunks) in zip(
        sequences, groupby(chunks, lambda chunk: chunk.sequence_id), strict=True
    ):
        content = b""
        for chunk in doc_chunks:
            assert chunk.offset * 4 == len(content)
            content += chunk.ids
        assert row.ids == content + b"\x09\0\0\0" * (32 - row.n_tokens) * (
            row.n_tokens.bit_count() > 1
        )
