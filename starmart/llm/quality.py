"""A text quality classifier: a two-layer network over pooled random-indexing vectors, with temperature scaling."""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import as_lists, unpack_list_array
from starmart.llm.optimizer import Adam, unflatten_vector, sigmoid, allocate_flat_vector
from starmart.llm.random_indexing import (
    N_FEATURES,
    pool_word_vectors,
    build_word_vectors,
)
from starmart.llm.tasks import (
    map_blocks,
    row_key,
    make_text_udf,
    text_or_empty,
    select_texts,
)

MAX_EXAMPLES = 30_000
HIDDEN_SIZE = 32
PARAMETER_SHAPES = {
    "first": (N_FEATURES, HIDDEN_SIZE),
    "first_bias": (HIDDEN_SIZE,),
    "second": (HIDDEN_SIZE,),
    "second_bias": (1,),
}
UPDATES = 2000
BATCH_SIZE = 128
LEARNING_RATE = 0.005
# Weight decay is this value divided by the number of examples, so small training sets get stronger regularization.
PRIOR_PRECISION = 3.0
CALIBRATION_STRIDE = 5
TEMPERATURES = np.geomspace(0.25, 8, 101)


@dataclass(frozen=True)
class TwoLayerNetwork:
    """A binary classifier with standardized inputs, one hidden ReLU layer and a temperature-scaled logit."""

    centre: np.ndarray
    scale: np.ndarray
    parameters: np.ndarray
    temperature: float = 1.0

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, seed: int = 0
    ) -> "TwoLayerNetwork":
        """Train, then calibrate on a holdout set. Fall back to the smoothed class prior if either class is missing."""
        parameters = allocate_flat_vector(PARAMETER_SHAPES)
        rng = np.random.default_rng(seed)
        weights = unflatten_vector(parameters, PARAMETER_SHAPES)
        n_positive = labels.sum()
        weights.second_bias[:] = math.log(
            (n_positive + 1) / (len(labels) - n_positive + 1)
        )
        if n_positive in (0, len(labels)):
            return cls(
                np.zeros(N_FEATURES, np.float32),
                np.ones(N_FEATURES, np.float32),
                parameters,
            )

        weights.first[:] = rng.normal(0, 1 / math.sqrt(N_FEATURES), weights.first.shape)
        network = cls(features.mean(axis=0), features.std(axis=0) + 1e-3, parameters)
        holdout_idx = np.argsort(labels, kind="stable")[
            CALIBRATION_STRIDE - 1 : -1 : CALIBRATION_STRIDE
        ]
        train_idx = np.delete(np.arange(len(labels)), holdout_idx)
        optimizer = Adam(parameters)
        for step in range(UPDATES):
            batch = rng.choice(train_idx, BATCH_SIZE)
            gradient = network._gradient(
                features[batch], labels[batch]
            ) + parameters * (PRIOR_PRECISION / len(train_idx))
            optimizer.step(gradient, LEARNING_RATE * (1 - step / UPDATES))
        return replace(
            network,
            temperature=calibrate_temperature(
                network.logits(features[holdout_idx]), labels[holdout_idx]
            ),
        )

    def logits(self, features: np.ndarray) -> np.ndarray:
        weights = unflatten_vector(self.parameters, PARAMETER_SHAPES)
        return (
            self._layers(features.astype(np.float64))[1] @ weights.second
            + weights.second_bias
        )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.logits(features) / self.temperature)

    def _layers(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weights = unflatten_vector(self.parameters, PARAMETER_SHAPES)
        inputs = (features - self.centre) / self.scale
        return inputs, np.maximum(inputs @ weights.first + weights.first_bias, 0)

    def _gradient(self, features: np.ndarray, labels: np.ndarray) -> np.ndarray:
        flat_gradient, (inputs, hidden) = allocate_flat_vector(
            PARAMETER_SHAPES
        ), self._layers(features)
        weights = unflatten_vector(self.parameters, PARAMETER_SHAPES)
        gradient = unflatten_vector(flat_gradient, PARAMETER_SHAPES)
        d_logits = (
            sigmoid(hidden @ weights.second + weights.second_bias) - labels
        ) / len(labels)
        d_hidden = np.outer(d_logits, weights.second) * (hidden > 0)
        gradient.second[:], gradient.second_bias[:] = d_logits @ hidden, d_logits.sum()
        gradient.first[:], gradient.first_bias[:] = inputs.T @ d_hidden, d_hidden.sum(
            axis=0
        )
        return flat_gradient


def calibrate_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimizes log loss. Platt's smoothed targets keep it finite on separable data."""
    if not len(labels):
        return 1.0
    n_positive = labels.sum()
    targets = np.where(
        labels > 0,
        (n_positive + 1) / (n_positive + 2),
        1 / (len(labels) - n_positive + 2),
    )
    scaled = logits / TEMPERATURES[:, None]
    return float(
        TEMPERATURES[(np.logaddexp(0, scaled) - targets * scaled).sum(axis=1).argmin()]
    )


@dataclass(frozen=True)
class QualityModel:
    """Scores each text with its probability of having label 1. Scoring requires no shuffle."""

    vectors: Broadcast[np.ndarray]
    network: TwoLayerNetwork

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
    ) -> "QualityModel":
        """Build word vectors from all texts and train the network on at most `max_examples` `quality` labels.

        Labeled documents are sampled by a hash of their id. Null labels, null ids and ids with conflicting
        labels are ignored, and duplicate rows count once. With no training examples, every score is 0.5.
        """
        texts = select_texts(docs)
        broadcast_vectors = docs.sparkSession.sparkContext.broadcast(
            build_word_vectors(texts)
        )

        def extract_features(block: pa.RecordBatch) -> list:
            features = pool_word_vectors(block["text"], broadcast_vectors.value)
            return [
                block["key"],
                block["label"],
                as_lists(features.ravel(), N_FEATURES * np.arange(len(features) + 1)),
            ]

        mean_labels = (
            labels.filter("quality IN (0, 1)")
            .groupBy("doc_id")
            .agg(F.avg("quality").alias("label"))
        )
        valid_labels = mean_labels.filter("label IN (0, 1)").join(
            docs.select("doc_id").distinct(), "doc_id", "left_semi"
        )
        bucket = F.pmod(F.xxhash64("doc_id"), max(valid_labels.count(), 1))
        sample = F.broadcast(
            valid_labels.filter(bucket < max_examples)
            .orderBy(bucket, "doc_id")
            .limit(max_examples)
        )
        labeled_texts = texts.join(sample, "doc_id").select(
            row_key().alias("key"), "label", "text"
        )
        examples = map_blocks(
            labeled_texts,
            extract_features,
            "key long, label float, features array<float>",
        ).dropDuplicates(["key"])
        return cls(
            broadcast_vectors,
            _fit_on_executor(examples.orderBy("key").limit(max_examples)),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `score` and `predicted` (1 if the score is at least 0.5, else 0) for each row.

        Null text is scored as an empty string. Null and duplicate ids are preserved, empty input gives empty
        output, and all other columns are dropped.
        """
        scored = select_texts(docs).select(
            "doc_id", self._score_column(docs).alias("score")
        )
        return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

    def accepted(self, docs: DataFrame) -> DataFrame:
        """Return the rows that score at least 0.5, preserving all columns regardless of their names."""
        return docs.filter(self._score_column(docs) >= 0.5)

    def _score_column(self, docs: DataFrame) -> Column:
        def score_texts(texts: pa.Array) -> np.ndarray:
            return self.network.probabilities(
                pool_word_vectors(texts, self.vectors.value)
            ).round(9)

        return make_text_udf(docs.sparkSession, score_texts)(text_or_empty())


def _fit_on_executor(examples: DataFrame) -> TwoLayerNetwork:
    """Fit the network to the bounded sample on an executor, and collect only its parameters to the driver."""

    def fit(sample: pa.Table) -> pa.Table:
        sample = sample.sort_by("key")
        features = unpack_list_array(sample["features"])[0].reshape(-1, N_FEATURES)
        return pa.Table.from_pylist(
            [vars(TwoLayerNetwork.fit(features, sample["label"].to_numpy()))]
        )

    schema = "centre array<float>, scale array<float>, parameters array<float>, temperature double"
    for *arrays, temperature in examples.groupBy().applyInArrow(fit, schema).collect():
        return TwoLayerNetwork(
            *(np.array(values, np.float32) for values in arrays), temperature
        )
    return TwoLayerNetwork.fit(np.zeros((0, N_FEATURES)), np.zeros(0))
