"""Document scoring with a gated recurrent language model trained on the corpus itself.

The most frequent words each have their own network symbol. Other words are bucketed into a few spelling classes
and share their class's probability in proportion to their counts, so the model supports any vocabulary size.
Counts are exact: a bounded head of the vocabulary is broadcast and the tail is joined. Words are identified by
64-bit keys.

Training runs for one epoch, split into a few phases. Each phase trains one model replica per shard and then
averages the replicas' parameters.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import (
    as_binaries,
    as_lists,
    unpack_binary_array,
    sizes_to_offsets,
    row_sums,
    find_run_starts,
)
from starmart.llm.frequent import is_most_frequent
from starmart.llm.recurrent import END, NetworkLayout, Network
from starmart.llm.tasks import map_blocks, tree_sum, select_texts
from starmart.llm.words import Words, mix64
from starmart.operators.joins import lookup_join
from starmart.storage.scratch import checkpointed, scratch_space

SMOOTHING = 0.5
END_KEY = 0
N_SPELLING_CLASSES = 256
HEAD_VOCAB_SIZE = 1 << 19
TOKENS_PER_SHARD = 1 << 20
# Beyond this limit, shards grow in size rather than number. Each task streams its shard in batches.
MAX_SHARDS = 10_000
LEARNING_RATES = (0.03, 0.015, 0.008)
FIXED_POINT_SCALE = 1 << 24
# Use large blocks: the number of parallel sequences is the block size divided by the size of its longest document.
SCORING_BLOCK_BYTES = 12 << 20


def score_documents(
    docs: DataFrame,
    is_training: Column,
    layout: NetworkLayout = NetworkLayout(),
    head_words: int = HEAD_VOCAB_SIZE,
) -> DataFrame:
    """Train on the rows where `is_training` is true, then score all rows.

    Tokenization splits on ASCII whitespace, lowercases ASCII letters and appends an end token. The output has
    `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`, `score` (the text's log10
    probability under the model) and `base_score` (the same under a unigram baseline with add-0.5 smoothing).

    Null or empty texts contain only the end token. Null and duplicate IDs are preserved. Duplicate rows each
    contribute to the counts but are deduplicated for network training. Without training rows, the network stays
    untrained. Empty input yields empty output, and other columns are dropped.
    """
    texts = select_texts(
        docs, F.coalesce(is_training, F.lit(False)).alias("is_training")
    )
    with scratch_space(docs.sparkSession) as checkpoint:
        token_counts = checkpoint(
            _count_tokens(texts.where("is_training").select("text"))
        )
        vocabulary = Vocabulary.of(token_counts, layout, head_words)
        encoded = checkpoint(
            _encode_texts(texts, vocabulary).withColumn(
                "row", F.monotonically_increasing_id()
            )
        )
        parameters = _train_model(encoded.where("is_training"), vocabulary, layout)
        return checkpointed(
            _score_encoded_texts(encoded, token_counts, vocabulary, layout, parameters)
        )


def compute_token_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the token keys and per-text offsets. The low byte of each key holds the word's spelling class.

    The class is derived from the word's first two bytes and whether it ends in a non-letter ASCII character.
    """
    words = Words.of(pc.ascii_lower(texts))
    prefix_hashes = mix64(
        words.bytes_at(words.starts, np.minimum(words.ends - words.starts, 2))
    ).astype(np.uint8)
    last_bytes = words.data[words.ends - 1]
    keys = words.hashes().astype("<i8")
    keys.view(np.uint8)[::8] = prefix_hashes << 1 | (
        (last_bytes < ord("a")) | ((last_bytes > ord("z")) & (last_bytes < 0x80))
    )
    return np.insert(keys, words.offsets[1:], END_KEY), sizes_to_offsets(
        words.counts + 1
    )


@dataclass(frozen=True)
class Vocabulary:
    """The head vocabulary: the end token, then words by descending count. `masses` holds smoothed symbol counts."""

    keys: pd.Index
    log_counts: np.ndarray
    masses: np.ndarray
    n_tokens: int
    n_distinct: int

    @classmethod
    def of(
        cls, token_counts: DataFrame, layout: NetworkLayout, head_words: int
    ) -> "Vocabulary":
        flagged_counts = token_counts.withColumn("is_end", F.col("token") == END_KEY)
        head = flagged_counts.where(
            F.col("is_end") | is_most_frequent(token_counts, head_words)
        ).toArrow()
        head = head.sort_by(
            [("is_end", "descending"), ("count", "descending"), ("token", "ascending")]
        )
        keys = head["token"].to_numpy()
        head_counts = head["count"].to_numpy()
        class_stats = (
            token_counts.groupBy(F.pmod("token", N_SPELLING_CLASSES))
            .agg(F.sum("count"), F.count("*"))
            .collect()
        )
        class_ids, total_counts, distinct_counts = (
            np.array(class_stats, np.int64).reshape(-1, 3).T
        )

        # Each spelling class covers its words without a dedicated symbol, plus one entry for all its unknown words.
        n_words = layout.symbols - N_SPELLING_CLASSES
        symbol_counts = np.zeros(layout.symbols)
        word_symbol_counts = head_counts[:n_words] + SMOOTHING
        symbol_counts[END] = symbol_counts[n_words:] = SMOOTHING
        symbol_counts[: len(word_symbol_counts)] = word_symbol_counts
        symbol_counts[n_words + class_ids] += total_counts + SMOOTHING * distinct_counts
        np.subtract.at(
            symbol_counts,
            n_words + keys[:n_words] % N_SPELLING_CLASSES,
            word_symbol_counts,
        )
        return cls(
            pd.Index(keys),
            np.log10(head_counts + SMOOTHING),
            symbol_counts,
            int(total_counts.sum()),
            int(distinct_counts.sum()),
        )

    def symbols(self, keys: np.ndarray, head_indices: np.ndarray) -> np.ndarray:
        """Map token keys to symbols, given their indices in the head vocabulary (-1 if absent)."""
        n_words = len(self.masses) - N_SPELLING_CLASSES
        symbols = np.where(
            (head_indices >= 0) & (head_indices < n_words),
            head_indices,
            n_words + (keys & (N_SPELLING_CLASSES - 1)),
        )
        symbols[keys == END_KEY] = END
        return symbols


def _count_tokens(texts: DataFrame) -> DataFrame:
    def count_batch(batch: pa.RecordBatch) -> list:
        keys = np.sort(compute_token_keys(batch["text"])[0])
        run_starts = find_run_starts(keys)
        return [keys[run_starts], np.diff(run_starts, append=len(keys))]

    partial_counts = map_blocks(
        texts, count_batch, "token long, count long", block_size=4 << 20
    )
    return partial_counts.groupBy("token").agg(F.sum("count").alias("count"))


def _encode_texts(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode texts as `symbols`, sum the log counts from the head vocabulary, and collect other tokens in `rare`."""
    vocabulary_broadcast = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_batch(batch: pa.RecordBatch) -> list:
        head = vocabulary_broadcast.value
        keys, offsets = compute_token_keys(batch["text"])
        head_indices = head.keys.get_indexer(keys)
        symbols = head.symbols(keys, head_indices)
        rare_indices = np.flatnonzero(head_indices < 0)
        return [
            batch["doc_id"],
            batch["is_training"],
            np.diff(offsets),
            row_sums(np.append(head.log_counts, 0)[head_indices], offsets),
            row_sums(np.log10(np.maximum(head.masses, SMOOTHING))[symbols], offsets),
            as_binaries(symbols.astype(np.uint16), offsets),
            as_lists(keys[rare_indices], np.searchsorted(rare_indices, offsets)),
        ]

    schema = """doc_id long, is_training boolean, n_tokens long, head_log_counts double, log_masses double,
        symbols binary, rare array<long>"""
    return map_blocks(texts, encode_batch, schema)


def _train_model(
    training_docs: DataFrame, vocabulary: Vocabulary, layout: NetworkLayout
) -> np.ndarray:
    """Train the model, assigning phases and shards by content hash so input partitioning cannot affect the result."""
    parameters = Network.of_frequencies(layout, vocabulary.masses).parameters
    n_shards = min(
        math.ceil(max(vocabulary.n_tokens, 1) / len(LEARNING_RATES) / TOKENS_PER_SHARD),
        MAX_SHARDS,
    )
    keyed_docs = training_docs.select(
        F.xxhash64("doc_id", "symbols").alias("key"), "symbols"
    )
    for phase, learning_rate in enumerate(LEARNING_RATES):
        phase_docs = keyed_docs.where(
            F.pmod("key", len(LEARNING_RATES)) == phase
        ).dropDuplicates(["key"])
        shards = phase_docs.repartitionById(
            n_shards, F.pmod(F.hash("key"), n_shards)
        ).sortWithinPartitions("key")
        parameters = _train_and_average_shards(
            shards, n_shards, layout, parameters, learning_rate
        )
    return parameters


def _train_and_average_shards(
    shards: DataFrame,
    n_shards: int,
    layout: NetworkLayout,
    parameters: np.ndarray,
    learning_rate: float,
) -> np.ndarray:
    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        network = Network(layout, parameters.copy())
        is_trained = False
        for batch in batches:
            network.train(
                unpack_binary_array(batch["symbols"], np.uint16)[0], learning_rate
            )
            is_trained = True
        if is_trained:
            yield np.rint(np.append(network.parameters, 1) * FIXED_POINT_SCALE).astype(
                np.int64
            )

    sums = tree_sum(shards, train_shard, len(parameters) + 1, n_shards, sized_by=None)
    return (sums[:-1] / sums[-1]).astype(np.float32) if sums[-1] else parameters


def _score_encoded_texts(
    encoded: DataFrame,
    token_counts: DataFrame,
    vocabulary: Vocabulary,
    layout: NetworkLayout,
    parameters: np.ndarray,
) -> DataFrame:
    def score_batch(batch: pa.RecordBatch) -> list:
        log_likelihoods = Network(layout, parameters).log_likelihoods(
            *unpack_binary_array(batch["symbols"], np.uint16)
        )
        return [*batch.drop_columns("symbols").columns, log_likelihoods / math.log(10)]

    inputs = encoded.select(
        "row", "doc_id", "n_tokens", "head_log_counts", "log_masses", "symbols"
    )
    schema = f"{inputs.drop('symbols').schema.toDDL()}, symbol_score double"
    scored = map_blocks(
        inputs, score_batch, schema, sized_by="symbols", block_size=SCORING_BLOCK_BYTES
    )

    # Sum as decimals so the result does not depend on row order.
    log_count = F.log10(F.coalesce("count", F.lit(0)) + SMOOTHING).cast(
        "decimal(14, 12)"
    )
    rare_tokens_by_row = lookup_join(
        encoded.select("row", F.explode("rare").alias("token")),
        token_counts,
        "token",
        "left",
    ).groupBy("row")
    rare_token_stats = rare_tokens_by_row.agg(
        F.sum(log_count).alias("rare_log_counts"),
        F.count_if(F.isnull("count")).alias("n_unknown"),
    )

    log_counts = F.col("head_log_counts") + F.coalesce(
        "rare_log_counts", F.lit(0)
    ).cast("double")
    log_total = math.log10(
        vocabulary.n_tokens + SMOOTHING * (vocabulary.n_distinct + 1)
    )
    return scored.join(rare_token_stats, "row", "left").select(
        "doc_id",
        "n_tokens",
        F.expr("n_tokens - coalesce(n_unknown, 0) AS n_known"),
        F.lit(vocabulary.n_tokens).cast("long").alias("train_tokens"),
        (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
        (log_counts - F.col("log_masses") + F.col("symbol_score")).alias("score"),
    )
