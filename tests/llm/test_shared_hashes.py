import re
from collections import defaultdict

import numpy as np
import pytest

from starmart.llm.arrays import unpack_binary_array
from starmart.llm.jaccard import similar_groups
from starmart.llm.passages import repeated_passages
from starmart.llm.shared_hashes import map_with_shared_hashes
from starmart.storage.scratch import scratch_space, written
from tests.llm.corpora import create_documents_df, replace_words, generate_words
from tests.support import create_df_from_tuples, physical_plan, collect_sorted_tuples


def test_shared_hashes_match_reference_counts_across_partitions(spark, monkeypatch):
    monkeypatch.setattr("starmart.llm.shared_hashes.PART_BYTES", 1000)
    rng = np.random.default_rng(0)
    rows = [
        (owner, [0, *rng.choice(np.arange(-601, 601, 2), 20, replace=False).tolist()])
        for owner in range(-5, 35)
    ]
    rows += [(50, [2, 2, 4])] * 9 + [(51, [])]
    owners_by_hash = defaultdict(set)
    for owner, hashes in rows:
        for hash_value in hashes:
            owners_by_hash[hash_value].add(owner)

    def map_partition(partition, shared):
        positions = (
            shared.places
            - unpack_binary_array(partition["hashes"], np.int64)[1][shared.rows]
        )
        return [
            partition["row"].take(shared.rows),
            positions,
            shared.hashes,
            shared.first_owners,
            shared.n_holders,
        ]

    packed_rows = [
        (row_id, owner, np.array(hashes, np.int64).tobytes())
        for row_id, (owner, hashes) in enumerate(rows)
    ]
    schema = "row long, place long, hash long, first_owner long, n_holders long"
    with scratch_space(spark) as materialize:
        hashes_df = materialize(
            create_df_from_tuples(spark, packed_rows, ["row", "owner", "hashes"])
        )
        assert collect_sorted_tuples(
            map_with_shared_hashes(
                hashes_df, "row", "owner", map_partition, schema, materialize
            )
        ) == [
            (
                row_id,
                position,
                hash_value,
                min(owners_by_hash[hash_value]),
                len(owners_by_hash[hash_value]),
            )
            for row_id, (_, hashes) in enumerate(rows)
            for position, hash_value in enumerate(hashes)
            if len(owners_by_hash[hash_value]) > 1
        ]


@pytest.mark.parametrize("operator", [similar_groups, repeated_passages])
def test_deduplication_does_not_explode_hashes_into_rows(spark, monkeypatch, operator):
    def write_and_check(df, path):
        materialized_df = written(df, path)
        assert materialized_df.count() < 1000 and not re.search(
            r"explode\(\w+#", physical_plan(df)
        )
        return materialized_df

    monkeypatch.setattr("starmart.storage.scratch.written", write_and_check)
    texts = [
        generate_words(0, 20_000),
        generate_words(1, 100),
        replace_words(generate_words(1, 100), 50),
    ]
    assert operator(
        create_documents_df(spark, list(enumerate(map(" ".join, texts))))
    ).count() == len(texts)
