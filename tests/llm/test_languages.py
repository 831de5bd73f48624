import math
from collections import Counter

import pytest
import regex

from starmart.llm.languages import SMOOTHING_COUNT, identify_languages
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df, generate_words
from tests.support import nulls_first, collect_sorted_tuples

LANGUAGES = {
    "aa": ("ka", "lo", "mi", "é"),
    "bb": ("ka", "sch", "ün", "mo"),
    "cc": ("да", "ны", "ко", "lo"),
}


def tokenize_letters(text):
    return regex.findall(
        r"[\p{L}\p{M}]+", "".join(char.lower()[0] for char in text or "")
    )


def extract_features(word, ngram_size):
    return (
        [f" {word} "[i : i + ngram_size] for i in range(len(word) + 3 - ngram_size)]
        if ngram_size
        else [word]
    )


def reference_identify_language(text, models):
    scores = dict.fromkeys(LANGUAGES, 0.0)
    for word in tokenize_letters(text):
        for ngram_size, model in models.items():
            if known_features := [
                feature
                for feature in extract_features(word, ngram_size)
                if any(feature in counts for counts in model.values())
            ]:
                floor = SMOOTHING_COUNT / max(
                    counts.total() for counts in model.values()
                )
                for language, counts in model.items():
                    log_ratios = [
                        math.log(counts[feature] / counts.total() / floor)
                        for feature in known_features
                        if feature in counts
                    ]
                    scores[language] += sum(log_ratios) / len(known_features)
                break
    best_language = max(scores, key=scores.get)
    normalizer = sum(
        math.exp(score - scores[best_language]) for score in scores.values()
    )
    return (best_language, 1 / normalizer) if tokenize_letters(text) else ("und", 0)


def test_prefers_known_words_and_backs_off_to_character_ngrams(spark, as_if_large):
    train_rows = [
        (seed, " ".join(generate_words(seed, 30, syllables)), language)
        for language, syllables in LANGUAGES.items()
        for seed in range(5)
    ]
    held_out = [
        (i, " ".join(generate_words(99, 40, syllables)).upper())
        for i, syllables in enumerate(LANGUAGES.values())
    ]
    unseen = [
        "ka",
        "kaka 7 lo",
        "schschschschschsch",
        "xschx xschx",
        "xscx",
        "xüx",
        "中文",
        "12 ?",
        "kalo" * 5000,
    ]
    rows = [*held_out, *enumerate(unseen, start=10), *EDGE_CASE_ROWS]
    train_df = create_documents_df(
        spark, [*train_rows, (7, "without a language", None), (8, None, "aa")]
    )
    actual = collect_sorted_tuples(
        identify_languages(create_documents_df(spark, rows), train_df, head_cells=30)
    )

    models = {
        ngram_size: {language: Counter() for language in LANGUAGES}
        for ngram_size in (0, 4, 3, 2, 1)
    }
    for ngram_size, model in models.items():
        for _, text, language in train_rows:
            model[language].update(
                feature
                for word in tokenize_letters(text)
                for feature in extract_features(word, ngram_size)
            )
    expected = sorted(
        [(doc_id, *reference_identify_language(text, models)) for doc_id, text in rows],
        key=nulls_first,
    )
    assert actual == [pytest.approx(row, abs=1e-4) for row in expected]
    assert [language for doc_id, language, _ in actual if doc_id in (0, 1, 2)] == list(
        LANGUAGES
    )


def test_language_is_undetermined_without_training_labels(spark):
    docs_df = create_documents_df(spark, [(1, "some words")])
    assert collect_sorted_tuples(identify_languages(docs_df, docs_df)) == [
        (1, "und", 0.0)
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        identify_languages(
            create_documents_df(spark, []), create_documents_df(spark, [(1, "", "aa")])
        ).collect()
        == []
    )
