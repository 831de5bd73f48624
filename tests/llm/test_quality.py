import numpy as np
import pyarrow as pa
import pytest

from starmart.llm.optimizer import sigmoid
from starmart.llm.quality import QualityModel, calibrate_temperature
from starmart.llm.random_indexing import DIMENSIONS, word_slots, build_word_vectors
from starmart.llm.words import Words
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    SCHEMA,
    create_documents_df,
    generate_words,
)
from tests.support import create_df_from_tuples, collect_sorted_tuples

# Synthetic low-quality text: all caps, symbols after every word, and heavy repetition.
CORRUPTIONS = [
    lambda words: [word.upper() + "!!" for word in words],
    lambda words: [word + "###" for word in words],
    lambda words: [word for word in words[:3] for _ in range(30)],
]


def generate_text(doc_id):
    words = generate_words(doc_id, 60 + doc_id % 50)
    return " ".join(words if doc_id % 2 else CORRUPTIONS[doc_id % 3](words))


def test_words_with_same_neighbours_have_equal_context_vectors(spark):
    vectors = build_word_vectors(
        create_documents_df(
            spark,
            [(1, "the cat sleeps"), (2, "the dog sleeps"), (3, "red apples fall")],
        )
    )
    cat, dog, apples = vectors[
        word_slots(Words.of(pa.array(["cat dog apples"])))[0], DIMENSIONS:
    ]
    assert np.array_equal(cat, dog) and np.linalg.norm(cat - apples) > 0.5


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    assert calibrate_temperature(
        3 * logits, rng.random(len(logits)) < sigmoid(logits)
    ) == pytest.approx(3, rel=0.1)


def test_rejects_held_out_low_quality_documents_and_scores_edge_cases(spark):
    rows = [
        *((doc_id, generate_text(doc_id)) for doc_id in range(300)),
        (301, " ".join(generate_words(0, 20_000))),
        *EDGE_CASE_ROWS,
    ]
    docs_df = create_documents_df(spark, rows)
    labels = [(doc_id, doc_id % 2) for doc_id in range(200)]
    labels += [(0, 1), (1, 1), (None, 1), (250, None), (9004, 1), (777, 0)]
    model = QualityModel.fit(
        docs_df,
        create_df_from_tuples(spark, labels, ["doc_id", "quality"]),
        max_examples=150,
    )
    scores = model.score(docs_df).collect()

    assert len(scores) == len(rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scores
    )
    by_id = {row.doc_id: row for row in scores}
    assert [by_id[doc_id].predicted for doc_id in range(200, 300)] == [0, 1] * 50
    assert by_id[301].predicted == 1 and by_id[9001].score == by_id[9002].score
    accepted_df = model.accepted(docs_df)
    assert accepted_df.columns == SCHEMA.names and accepted_df.count() == sum(
        row.predicted for row in scores
    )


def test_accepts_all_documents_when_no_labels_match(spark):
    docs_df = create_documents_df(spark, [(1, "some words")])
    model = QualityModel.fit(
        docs_df, create_df_from_tuples(spark, [(2, 0)], ["doc_id", "quality"])
    )
    assert collect_sorted_tuples(model.score(docs_df)) == [(1, 0.5, 1)]
