import random
from fractions import Fraction
from heapq import heappop
from itertools import combinations
from unittest.mock import Mock

import numpy as np
import pytest

from starmart.llm.divide_skip import InvertedIndex, cluster_similar_sets
from starmart.llm.jaccard import drop_near_duplicates, similar_groups
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    SCHEMA,
    create_documents_df,
    replace_words,
    generate_words,
    word_ngrams,
    tokenize,
)
from tests.support import nulls_first, collect_sorted_tuples

THRESHOLD = Fraction(4, 5)


def is_similar(left, right):
    return bool(left) and len(left & right) >= THRESHOLD * len(left | right)


def brute_force_clusters(sets):
    labels = list(range(len(sets)))
    for i, j in combinations(range(len(sets)), 2):
        if labels[i] != labels[j] and is_similar(sets[i], sets[j]):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    return labels


def generate_near_duplicates():
    """Generate variants above and below the threshold, a long chain of overlapping texts, and boilerplate-heavy texts."""
    rng, texts = random.Random(0), []
    for seed, n_words, n_variants in [
        (1, 120, 90),
        (2, 60, 30),
        (3, 13, 10),
        (4, 300, 20),
    ]:
        original = generate_words(seed, n_words)
        for _ in range(n_variants):
            variant = replace_words(
                original, *rng.sample(range(0, n_words, 3), rng.randint(0, 4))
            )
            texts.append(variant[: n_words - rng.randint(0, n_words // 5)])
    chain_words = generate_words(5, 400)
    texts += [chain_words[start : start + 100] for start in range(0, 300, 10)]
    texts += [
        generate_words(6, 60) + generate_words(100 + seed, seed) for seed in range(30)
    ]
    texts += [
        generate_words(7, 9),
        generate_words(7, 8),
        generate_words(7, 7),
        ["Few", "words"],
        ["few", "WORDS"],
        ["few"],
        ["É"],
        ["é"],
    ]
    rng.shuffle(texts)
    return list(enumerate(map(" ".join, texts)))


@pytest.mark.parametrize("seed", range(5))
def test_divide_skip_matches_brute_force_search(seed):
    rng = random.Random(seed)
    sets = sorted(
        (set(rng.sample(range(24), rng.randint(12, 22))) for _ in range(60)), key=len
    )
    arrays = [np.array(sorted(elements)) for elements in sets]
    index = InvertedIndex(arrays)
    for query, array in zip(sets, arrays, strict=True):
        actual = index.similar(
            array, THRESHOLD, lambda start, stop: start if start < stop else None
        )
        assert list(actual) == [
            i for i, candidate in enumerate(sets) if is_similar(query, candidate)
        ]
    actual = cluster_similar_sets(arrays, [], THRESHOLD).tolist()
    expected = brute_force_clusters(sets)
    assert list(map(actual.index, actual)) == list(map(expected.index, expected))


def test_avoids_pairwise_merging_for_variants_just_below_threshold(monkeypatch):
    rng = np.random.default_rng(0)
    heappop_spy = Mock(wraps=heappop)
    monkeypatch.setattr("starmart.llm.divide_skip.heappop", heappop_spy)
    common, rare = np.split(rng.integers(-(1 << 62), 1 << 62, 1400), [400])
    variants = [
        np.union1d(rng.permutation(common)[:370], rng.permutation(rare)[:30])
        for _ in range(150)
    ]
    labels = cluster_similar_sets(variants, [variants[70][20:]], THRESHOLD)
    assert labels.tolist() == [*range(150), 70]
    assert heappop_spy.call_count < len(variants)


def test_connected_components_match_brute_force_with_small_shards(spark, as_if_large):
    long_doc = generate_words(8, 20_000)
    rows = [
        *generate_near_duplicates(),
        *EDGE_CASE_ROWS,
        (800, " ".join(long_doc)),
        (801, " ".join(long_doc[1500:])),
        (None, "few words"),
    ]
    tokenized_docs = [tokenize(text) for _, text in rows]
    shingle_sets = [
        set(word_ngrams(tokens, min(len(tokens), 5))) if tokens else set()
        for tokens in tokenized_docs
    ]
    labels = brute_force_clusters(shingle_sets)
    expected = []
    for (doc_id, _), shingles, label in zip(rows, shingle_sets, labels, strict=True):
        member_ids = [
            row[0]
            for row, row_label in zip(rows, labels, strict=True)
            if row_label == label
        ]
        expected.append(
            (
                doc_id,
                len(shingles),
                min(set(member_ids) - {None}, default=None),
                len(member_ids),
            )
        )
    assert collect_sorted_tuples(
        similar_groups(create_documents_df(spark, rows), shard_shingles=400)
    ) == sorted(expected, key=nulls_first)


def test_drop_near_duplicates_keeps_one_row_per_cluster_and_preserves_columns(spark):
    original = generate_words(1, 200)
    rows = [
        *EDGE_CASE_ROWS,
        (3, " ".join(original)),
        (2, " ".join(replace_words(original, 50))),
        (None, " ".join(original)),
    ]
    deduplicated_df = drop_near_duplicates(create_documents_df(spark, rows))
    assert deduplicated_df.columns == SCHEMA.names
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == sorted(
        {*EDGE_CASE_ROWS, rows[-2]}, key=nulls_first
    )
