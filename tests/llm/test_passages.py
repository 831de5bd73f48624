from collections import defaultdict

import numpy as np
import pytest

from starmart.llm.arrays import sizes_to_offsets, concat_ranges
from starmart.llm.bundles import SourceBundle
from starmart.llm.compact_windows import (
    build_compact_windows,
    find_verified_passages,
    has_min_overlap,
    find_previous_occurrences,
)
from starmart.llm.holders import with_shared_shingle_runs
from starmart.llm.passages import repeated_passages
from starmart.llm.probes import max_shared_shingles, select_probes
from starmart.llm.words import mix64, rolling_hashes
from starmart.storage.scratch import scratch_space
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    replace_words,
    generate_words,
    word_ngrams,
    tokenize,
)
from tests.support import nulls_first

PASSAGE = generate_words(1, 120)
FRAGMENTED = generate_words(2, 50)
HIDDEN = generate_words(4, 50)
LONG = generate_words(3, 30_000)
TEXTS = {
    10: generate_words(10, 40) + PASSAGE + generate_words(11, 40),
    11: generate_words(12, 30)
    + [word.replace("k", "K") for word in PASSAGE]
    + generate_words(13, 30),
    12: generate_words(14, 30)
    + replace_words(PASSAGE, 25, 72)
    + generate_words(15, 30),
    13: generate_words(16, 30) + PASSAGE[:49] + generate_words(17, 30),
    14: generate_words(18, 30) + PASSAGE[20:70] + generate_words(29, 30),
    15: generate_words(20, 60) * 3,
    # Earlier documents contain every shingle of a passage, but none contains the full passage.
    20: FRAGMENTED[:30] + generate_words(21, 80) + FRAGMENTED[20:],
    21: generate_words(22, 80) + FRAGMENTED[:30] + generate_words(23, 80),
    22: generate_words(24, 80) + FRAGMENTED[20:] + generate_words(25, 80),
    23: FRAGMENTED,
    24: generate_words(26, 10) + FRAGMENTED,
    # The first document to contain a passage starts with fragments of that passage.
    25: HIDDEN[:30]
    + generate_words(30, 80)
    + HIDDEN[20:]
    + generate_words(31, 80)
    + HIDDEN,
    26: HIDDEN + generate_words(32, 10),
    30: ["echo"] * 3000,
    31: ["echo"] * 70 + generate_words(27, 5),
    40: LONG,
    41: LONG[10_000:] + generate_words(28, 5),
} | {doc_id: generate_words(doc_id, 20) + PASSAGE[30:100] for doc_id in range(100, 160)}


@pytest.fixture(scope="module")
def results(spark):
    rows = [
        *((doc_id, " ".join(words)) for doc_id, words in TEXTS.items()),
        *EDGE_CASE_ROWS,
        (None, " ".join(PASSAGE)),
    ]
    return repeated_passages(
        create_documents_df(spark, [*rows, rows[0], rows[1]])
    ).collect()


@pytest.fixture(scope="module")
def kept(results):
    return {row.doc_id: row.text.split() for row in results if row.doc_id in TEXTS}


@pytest.mark.parametrize("n_values", [1, 3, 1000])
def test_compact_windows_assign_each_passage_its_minhash_once(n_values):
    offsets = sizes_to_offsets([0, 6, 7, 90, 8, 0, 200])
    hashes = mix64(
        np.random.default_rng(0).integers(n_values, size=offsets[-1], dtype=np.uint64)
        + 1
    )
    windows = zip(*build_compact_windows(hashes, offsets, 7), strict=True)
    starts = [
        start
        for first, stop in zip(offsets, offsets[1:])
        for start in range(first, stop - 6)
    ]
    actual = [
        (start, minhash)
        for minhash, first, last in windows
        for start in range(first, last + 1)
    ]
    assert actual == [(start, hashes[start : start + 7].min()) for start in starts]


def test_flags_intervals_that_meet_min_overlap_count():
    starts, ends = np.array([[0, 4], [4, 9], [8, 9], [9, 12], [20, 30]]).T
    assert has_min_overlap(2, starts, ends).tolist() == [True, True, True, True, False]
    assert has_min_overlap(3, starts, ends).tolist() == [False, True, True, True, False]


def test_removes_exact_and_near_duplicates_and_preserves_surrounding_words(kept):
    assert kept[11] == generate_words(12, 30) + generate_words(13, 30)
    assert kept[12] == generate_words(14, 30) + generate_words(15, 30)
    assert kept[14] == generate_words(18, 30) + generate_words(29, 30)
    assert (kept[24], kept[31], kept[41]) == (
        generate_words(26, 10),
        generate_words(27, 5),
        generate_words(28, 5),
    )
    assert kept[26] == generate_words(32, 10)
    for doc_id in range(100, 160):
        # If an earlier document happens to have the same word before the passage, the exact match includes it.
        has_longer_match = any(
            TEXTS[earlier_id][19:] == TEXTS[doc_id][19:]
            for earlier_id in range(100, doc_id)
        )
        assert kept[doc_id] == generate_words(doc_id, 19 if has_longer_match else 20)


def test_preserves_first_occurrences_short_overlaps_and_intra_document_duplicates(kept):
    assert all(
        kept[doc_id] == TEXTS[doc_id]
        for doc_id in (10, 13, 15, 20, 21, 22, 23, 25, 30, 40)
    )


def test_no_fifty_word_passage_remains_in_multiple_documents(kept):
    passage_hashes = [
        passage_hash
        for words in kept.values()
        for passage_hash in set(map(hash, word_ngrams(tokenize(" ".join(words)), 50)))
    ]
    assert len(passage_hashes) == len(set(passage_hashes))


@pytest.mark.parametrize(
    ("n_words", "changed", "least_recall"), [(50, [25], 0.93), (100, [25, 75], 0.98)]
)
def test_recall_of_near_duplicates_just_above_threshold(
    spark, n_words, changed, least_recall
):
    passages = {i: generate_words(1000 + i, n_words) for i in range(400)}
    duplicates = {
        1000 + i: replace_words(words, *changed) for i, words in passages.items()
    }
    source_shingles = set(word_ngrams(passages[0], 5))
    duplicate_shingles = set(word_ngrams(duplicates[1000], 5))
    assert (
        0.8
        <= len(source_shingles & duplicate_shingles)
        / len(source_shingles | duplicate_shingles)
        < 0.82
    )

    rows = [
        (
            doc_id,
            " ".join(
                generate_words(10_000 + doc_id, 30)
                + words
                + generate_words(20_000 + doc_id, 30)
            ),
        )
        for doc_id, words in (passages | duplicates).items()
    ]
    modified_rows = (
        repeated_passages(create_documents_df(spark, rows))
        .filter("n_removed_chars > 0")
        .collect()
    )
    assert all(
        span.source_id == row.doc_id - 1000
        for row in modified_rows
        for span in row.spans
    )
    assert len(modified_rows) / len(duplicates) >= least_recall


def jaccard_similarity(left, right):
    return len(set(left) & set(right)) / len(set(left) | set(right))


def measure_exact_removal_rate(spark, passages, duplicates):
    """Embed each passage and duplicate in unique context and return the fraction of duplicates reduced to exactly that context."""
    context = {
        doc_id: [f"{word}{doc_id}" for word in generate_words(10_000 + doc_id, 60)]
        for doc_id in passages | duplicates
    }
    rows = [
        (doc_id, " ".join(context[doc_id][:30] + words + context[doc_id][30:]))
        for doc_id, words in (passages | duplicates).items()
    ]
    remaining_words = {
        row.doc_id: row.text.split()
        for row in repeated_passages(create_documents_df(spark, rows)).collect()
    }
    return sum(
        remaining_words[doc_id] == context[doc_id] for doc_id in duplicates
    ) / len(duplicates)


@pytest.mark.parametrize("are_adjacent", [True, False])
def test_recall_of_long_near_duplicates_with_adjacent_or_random_edits(
    spark, are_adjacent
):
    rng = np.random.default_rng(0)
    passages = {i: generate_words(1000 + i, 100) for i in range(200)}
    # The edits are synthetic test data.
    duplicates = {
        1000
        + i: replace_words(
            words,
            *([49, 50] if are_adjacent else rng.choice(range(5, 95), 2, replace=False)),
        )
        for i, words in passages.items()
    }
    assert all(
        jaccard_similarity(word_ngrams(words, 5), word_ngrams(duplicates[1000 + i], 5))
        >= 0.8
        for i, words in passages.items()
    )
    assert measure_exact_removal_rate(spark, passages, duplicates) >= 0.98


@pytest.mark.parametrize("earlier", ["variant", "fragments", "many variants"])
def test_recall_when_earliest_candidates_fail_verification(spark, earlier):
    passages, duplicates = {}, {}
    # The templates and their edits are synthetic test data.
    for group_idx in range(200):
        source = generate_words(1000 + group_idx, 50)
        hard_negatives = {
            "variant": [replace_words(source, 10, 40)],
            "fragments": [source[:30], source[20:]],
            "many variants": [
                replace_words(source, 5 + i // 5, 35 + i % 5) for i in range(40)
            ],
        }[earlier]
        passages |= dict(enumerate([*hard_negatives, source], 100 * group_idx))
        duplicates[100 * group_idx + 99] = duplicate = replace_words(source, 25)
        assert all(
            jaccard_similarity(word_ngrams(duplicate, 5), word_ngrams(negative, 5))
            < 0.8
            for negative in hard_negatives
        )
    assert measure_exact_removal_rate(spark, passages, duplicates) >= 0.93


@pytest.mark.parametrize("n_values", [4, 12, 1000])
def test_passage_verification_matches_brute_force(n_values):
    rng = np.random.default_rng(0)
    for _ in range(60):
        source = rng.integers(n_values, size=24, dtype=np.uint64)
        query = np.delete(np.roll(source, rng.choice([0, 7])), rng.integers(24, size=2))
        query = np.insert(
            query, rng.integers(22, size=3), rng.integers(1000, 1003, size=3)
        )
        shared_positions = np.argwhere(query[:, None] == source).tolist()
        expected = {
            position
            for first, source_first in shared_positions
            for last, source_last in shared_positions
            if last - first >= 7 and source_last > source_first
            if jaccard_similarity(
                query[first : last + 1].tolist(),
                source[source_first : source_last + 1].tolist(),
            )
            >= 0.8
            for position in range(first, last + 1)
        }
        spans = zip(*find_verified_passages(query, source, 8, 0.8), strict=True)
        assert {
            position for start, stop in spans for position in range(start, stop)
        } == expected


@pytest.mark.parametrize("n_values", [3, 12, 1000])
def test_probes_and_bundles_never_prune_sources_that_add_coverage(n_values):
    rng = np.random.default_rng(0)
    n_relevant_sources = 0

    def make_variant(hashes):
        hashes = np.delete(
            np.roll(hashes, rng.choice([0, 0, 7])), rng.integers(30, size=2)
        )
        return np.insert(
            hashes, rng.integers(28, size=3), rng.integers(1000, 1006, size=3)
        )

    for _ in range(100):
        hashes = np.repeat(
            rng.integers(n_values, size=30, dtype=np.uint64),
            rng.choice([1, 1, 1, 1, 5], 30),
        )
        query, *sources = (make_variant(hashes) for _ in range(6))
        is_uncovered = rng.random(len(query)) < 0.1
        counts = rng.integers(1, 40, size=1006)
        candidates = set(
            SourceBundle(sources).candidates(query, is_uncovered, range(5), 8, 0.8)
        )
        doc_frequencies = counts[query] * np.isin(query, np.concatenate(sources))
        min_shared_by_probe = dict(
            zip(
                *select_probes(query, query, doc_frequencies, is_uncovered, 8, 0.8),
                strict=True,
            )
        )
        for source_idx, source in enumerate(sources):
            starts, stops = find_verified_passages(query, source, 8, 0.8)
            if is_uncovered[concat_ranges(starts, stops - starts)].any():
                upper_bounds = zip(
                    source,
                    max_shared_shingles(
                        np.isin(source, query), find_previous_occurrences(source), 0.8
                    ),
                    strict=True,
                )
                assert source_idx in candidates and any(
                    max_shared >= min_shared_by_probe.get(shingle, 1000)
                    for shingle, max_shared in upper_bounds
                )
                n_relevant_sources += 1
    assert n_relevant_sources > 100


def test_runs_of_frequent_words_are_probed_only_at_boundaries():
    hashes = rolling_hashes(mix64(np.repeat(np.arange(1, 7, dtype=np.uint64), 30)), 5)
    doc_frequencies = np.where(np.arange(len(hashes)) % 30 < 26, 100_000, 3)
    probes, _ = select_probes(
        hashes, doc_frequencies, doc_frequencies, np.ones(len(hashes), bool), 46, 0.8
    )
    assert probes.tolist() == [3]


def test_bundle_of_near_duplicates_yields_only_the_matching_source():
    hashes = np.arange(60, dtype=np.uint64)
    query = np.where((hashes >= 25) & (hashes < 35), hashes + 100, hashes)
    sources = [
        *(np.where(hashes == i % 60, 1000 + i, hashes) for i in range(3000)),
        np.delete(hashes, range(25, 35)),
    ]
    assert list(
        SourceBundle(sources).candidates(query, np.ones(60, bool), range(3001), 46, 0.8)
    ) == [3000]


def test_bundle_skips_redundant_sources_without_losing_coverage():
    query = np.arange(200, dtype=np.uint64)
    sources = [
        *(np.where(query == 1 + i % 90, 1000 + i, query)[:100] for i in range(3000)),
        query[120:],
    ]
    matches = list(
        SourceBundle(sources).repeats(query, np.ones(200, bool), len(sources), 46, 0.8)
    )
    covered = {
        position
        for _, starts, stops in matches
        for position in concat_ranges(starts, stops - starts)
    }
    assert covered == {*range(100), *range(120, 200)} and len(matches) < 20


def test_shingle_runs_report_first_document_and_frequency_across_partitions(spark):
    texts = [
        PASSAGE,
        replace_words(PASSAGE, 30),
        PASSAGE[50:] + HIDDEN,
        ["echo"] * 60,
        ["echo"] * 9,
        FRAGMENTED,
        LONG[:50],
    ]
    excerpt_ids = mix64(np.arange(1, 8, dtype=np.uint64)).view(np.int64).tolist()
    rows = [
        (
            excerpt_ids[doc_id],
            doc_id,
            99 if words == FRAGMENTED else doc_id,
            " ".join(words),
        )
        for doc_id, words in enumerate(texts)
    ]
    with scratch_space(spark) as materialize:
        excerpts_df = spark.createDataFrame(
            rows, "excerpt long, source_id long, last long, text string"
        )
        runs = [
            (row.source_id, run)
            for row in with_shared_shingle_runs(
                excerpts_df, 5, 0.8, materialize, 600
            ).collect()
            for run in row.held
        ]
    docs_by_shingle = defaultdict(set)
    for doc_id, words in enumerate(texts):
        for shingle in word_ngrams(words, 5):
            docs_by_shingle[shingle].add(doc_id)
    assert {
        (doc_id, run.place + n): (run.first_id, run.n_holders)
        for doc_id, run in runs
        for n in range(run.size)
    } == {
        (doc_id, position): (
            min(docs_by_shingle[shingle]),
            len(docs_by_shingle[shingle]),
        )
        for doc_id, words in enumerate(texts)
        for position, shingle in enumerate(word_ngrams(words, 5))
        if len(docs_by_shingle[shingle]) > 1 or words == FRAGMENTED
    }
    assert len(runs) == 10


def test_near_duplicate_removal_is_independent_of_bundle_size(
    spark, as_if_large, monkeypatch
):
    rng = np.random.default_rng(0)
    # The edits are synthetic test data.
    docs_df = create_documents_df(
        spark,
        [
            (doc_id, " ".join(replace_words(PASSAGE, *rng.integers(120, size=3))))
            for doc_id in range(80)
        ],
    )

    def collect_remaining_words():
        return {
            row.doc_id: row.text.split() for row in repeated_passages(docs_df).collect()
        }

    single_bundle_result = collect_remaining_words()
    monkeypatch.setattr("starmart.llm.passages.BUNDLE_BYTES", 4000)
    monkeypatch.setattr("starmart.llm.passages.VISITOR_BYTES", 4000)
    assert (
        collect_remaining_words() == single_bundle_result
        and sum(len(words) < 120 for words in single_bundle_result.values()) > 60
    )


def test_spans_report_byte_offsets_and_source_id(results):
    first_row, duplicate_row = (row for row in results if row.doc_id == 11)
    (span,) = first_row.spans
    assert " ".join(TEXTS[11]).encode()[
        span.first_byte : span.end_byte
    ].decode().lower() == " ".join(PASSAGE)
    assert (span.source_id, first_row.n_removed_chars, first_row) == (
        10,
        len(" ".join(PASSAGE)),
        duplicate_row,
    )


def test_preserves_edge_case_rows_and_ranks_null_ids_last(results):
    other_rows = [(row.doc_id, row.text) for row in results if row.doc_id not in TEXTS]
    assert sorted(other_rows, key=nulls_first) == sorted(
        [*EDGE_CASE_ROWS, (None, "")], key=nulls_first
    )
