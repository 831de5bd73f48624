import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import recurrent
from starmart.llm.arrays import sizes_to_offsets
from starmart.llm.likelihood import score_documents
from starmart.llm.optimizer import allocate_flat_vector
from starmart.llm.recurrent import END, NetworkLayout, Network
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_words,
    tokenize,
)
from tests.support import nulls_first, collect_sorted_tuples

TINY_LAYOUT = NetworkLayout(hidden=3, classes=3, class_size=2)


@pytest.fixture
def network():
    return Network(
        TINY_LAYOUT,
        np.random.default_rng(0).normal(
            size=len(allocate_flat_vector(TINY_LAYOUT.shapes))
        ),
    )


def reference_log_likelihood(network, symbols):
    weights = network.weights
    state = np.zeros(TINY_LAYOUT.hidden)
    previous = END
    total = 0
    for symbol in symbols:
        state = state * (previous != END)
        input_proj = (
            weights.embedding[previous] @ weights.from_input + weights.gate_bias[:, 0]
        )
        hidden_proj = state @ weights.from_state
        update, reset = 1 / (1 + np.exp(-input_proj[:2] - hidden_proj[:2]))
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        class_idx, member_idx = divmod(symbol, TINY_LAYOUT.class_size)
        class_scores = np.exp(weights.to_class @ state + weights.class_bias[:, 0])
        member_scores = np.exp(
            weights.to_member[class_idx] @ state + weights.member_bias[class_idx, :, 0]
        )
        total = total + math.log(
            class_scores[class_idx]
            / class_scores.sum()
            * member_scores[member_idx]
            / member_scores.sum()
        )
        previous = symbol
    return total


def test_backpropagation_matches_finite_differences(network):
    targets = np.array([[3, 1, END, 5, 2, 2], [4, 4, 1, 3, END, 1]])
    inputs = np.pad(targets[:, :-1], [(0, 0), (1, 0)], constant_values=END)
    gradient, _ = network.gradient(
        inputs.T, targets.T, np.zeros((2, TINY_LAYOUT.hidden))
    )

    def compute_loss(delta):
        perturbed = Network(TINY_LAYOUT, network.parameters + delta)
        return (
            -sum(reference_log_likelihood(perturbed, sequence) for sequence in targets)
            / targets.size
        )

    numerical_gradient = [
        (compute_loss(step) - compute_loss(-step)) / 2e-6
        for step in np.eye(len(gradient)) * 1e-6
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-6)


def test_state_is_carried_across_windows_but_not_across_documents(network, monkeypatch):
    monkeypatch.setattr(recurrent, "SYMBOLS_PER_SCORING_WINDOW", 12)
    sequences = [
        np.append(np.random.default_rng(size).integers(1, 6, size), END)
        for size in (40, 0, 7, 33, 21, 5, 30)
    ]
    actual = network.log_likelihoods(
        np.concatenate(sequences), sizes_to_offsets(list(map(len, sequences)))
    )
    assert actual == pytest.approx(
        [reference_log_likelihood(network, sequence) for sequence in sequences],
        rel=1e-5,
    )


def test_counts_are_exact_and_word_order_is_learned(spark, as_if_large):
    cycle = [f"w{i}" for i in range(12)]
    rows = [
        (doc_id, " ".join(cycle * 8 + generate_words(doc_id, 12)))
        for doc_id in range(200)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        (300, " ".join(cycle * 2000)),
        (-1, " ".join(cycle * 5)),
        (-2, " ".join(cycle[::-1] * 5)),
    ]
    rows += [(-3, "unseen W1 Words")]
    scores_df = score_documents(
        create_documents_df(spark, rows), F.col("doc_id") >= 0, head_words=900
    )

    tokenized_docs = [[*tokenize(text), "end"] for _, text in rows]
    train_docs = [
        tokens
        for (doc_id, _), tokens in zip(rows, tokenized_docs)
        if doc_id is not None and doc_id >= 0
    ]
    counts = Counter(token for tokens in train_docs for token in tokens)
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    expected = [
        (doc_id, len(tokens), sum(map(counts.__contains__, tokens)), counts.total())
        + (sum(math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens),)
        for (doc_id, _), tokens in zip(rows, tokenized_docs)
    ]
    assert collect_sorted_tuples(scores_df.drop("score")) == [
        pytest.approx(row) for row in sorted(expected, key=nulls_first)
    ]
    by_id = {row.doc_id: row for row in scores_df.collect()}
    assert by_id[-2].score < by_id[-1].base_score < 2 * by_id[-1].score < 0
    assert by_id[9001].score == pytest.approx(by_id[9002].score)


def test_scoring_handles_empty_training_set_and_empty_input(spark):
    (row,) = score_documents(
        create_documents_df(spark, [(1, "two words")]), F.lit(False)
    ).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (
        3,
        0,
        0,
        pytest.approx(0, abs=1e-9),
    )
    assert -10 < row.score < 0
    assert score_documents(create_documents_df(spark, []), F.lit(True)).collect() == []
