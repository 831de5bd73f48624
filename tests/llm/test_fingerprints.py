import math

import pytest

from starmart.llm import fingerprints as imatch
from starmart.llm.fingerprints import (
    compute_fingerprints,
    build_idf_lexicon,
    fingerprint_similarity,
)
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df, generate_words
from tests.support import create_df_from_tuples, collect_sorted_tuples

ORIGINAL = generate_words(0, 600)
VARIANTS = {
    100: [word.upper() for word in reversed(ORIGINAL)] + ["everywhere,", "typoxq"],
    101: ORIGINAL[:540] + generate_words(1, 60),
    102: ORIGINAL[:300] + generate_words(1, 300),
    103: [f"rare{i}" for i in range(40)],
    104: [f"rare{i}" for i in range(40, 80)],
}
ROWS = [
    *(
        (seed, " ".join(["everywhere", *generate_words(seed, 600)]))
        for seed in range(60)
    ),
    *((doc_id, " ".join(words)) for doc_id, words in VARIANTS.items()),
    (105, " ".join(generate_words(105, 30_000))),
    *EDGE_CASE_ROWS,
]


@pytest.fixture(scope="module")
def lexicon(spark):
    return build_idf_lexicon(
        create_documents_df(spark, ROWS), (math.log(2), math.log(len(ROWS) / 1.5))
    )


@pytest.fixture(scope="module")
def found(spark, lexicon):
    return collect_sorted_tuples(
        compute_fingerprints(create_documents_df(spark, ROWS), lexicon)
    )


def test_lexicon_contains_only_terms_within_idf_range(spark):
    docs_df = create_documents_df(
        spark, [(1, "all two two one"), (2, "ALL, Two"), (3, "all"), (4, None)]
    )
    expected = collect_sorted_tuples(spark.sql("SELECT xxhash64('two')"))
    assert (
        collect_sorted_tuples(build_idf_lexicon(docs_df, (math.log(1.5), math.log(3))))
        == expected
    )


def test_fingerprint_ignores_word_order_common_words_and_typos(found):
    by_id = dict(found)
    assert len(found) == len(ROWS)
    assert by_id[100] == by_id[0] != by_id[101]
    assert by_id[103] != by_id[104] and by_id[9001] == by_id[9002]


def test_similarity_decreases_with_more_edits(spark, found):
    by_id = dict(found)
    id_pairs = [(0, 100), (0, 101), (0, 102), (0, 7), (103, 104), (9001, 9002)]
    fingerprint_pairs = [
        (by_id[left_id], by_id[right_id]) for left_id, right_id in id_pairs
    ]
    scores = (
        create_df_from_tuples(spark, fingerprint_pairs, ["one", "other"])
        .select(fingerprint_similarity("one", "other"))
        .collect()
    )
    identical, near_duplicate, half_overlap, unrelated, no_lexicon_terms, empty = (
        row[0] for row in scores
    )
    assert (
        identical
        == empty
        == 1
        > near_duplicate
        > half_overlap
        > 0.15
        > unrelated
        >= no_lexicon_terms
        == 0
    )


def test_fingerprints_unchanged_when_lexicon_exceeds_broadcast_limit(
    spark, as_if_large, monkeypatch, lexicon, found
):
    monkeypatch.setattr(imatch, "MAX_BROADCAST_TERMS", 0)
    assert (
        collect_sorted_tuples(
            compute_fingerprints(create_documents_df(spark, ROWS), lexicon)
        )
        == found
    )


def test_empty_input_returns_no_rows(spark):
    docs_df = create_documents_df(spark, [])
    assert compute_fingerprints(docs_df, build_idf_lexicon(docs_df)).collect() == []
