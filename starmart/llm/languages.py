"""Word-based language identification with character n-gram backoff for out-of-vocabulary (OOV) words.

Each word or n-gram contributes a gain per language: its log relative frequency above a smoothing floor for
unseen features (Jauhiainen, Lindén and Jauhiainen, "HeLI", VarDial 2016). The model retains every training word.
The most frequent words (the head) are broadcast, up to `head_cells` gain values in total; the rest are joined.
"""

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.arrays import (
    as_lists,
    unpack_binary_array,
    unpack_list_array,
    sizes_to_offsets,
    sizes_to_row_indices,
    row_sums,
)
from starmart.llm.frequent import is_most_frequent
from starmart.llm.tasks import map_blocks, select_texts
from starmart.llm.words import Words
from starmart.operators.joins import lookup_join
from starmart.operators.rows import union_by_name
from starmart.storage.scratch import CheckpointFn, checkpointed, scratch_space

UNDETERMINED = "und"
MAX_LANGUAGES = 10_000
MAX_HEAD_CELLS = 1 << 21
# Unseen features get one tenth of the relative frequency of a single occurrence in the largest language.
SMOOTHING_COUNT = 0.1


def identify_languages(
    docs: DataFrame,
    training_docs: DataFrame,
    max_ngram_length: int = 4,
    head_cells: int = MAX_HEAD_CELLS,
) -> DataFrame:
    """Predict each row's language from `text` alone, returning `doc_id`, `lang_pred` and its probability `score`.

    The model is trained on `text` and `lang` from `training_docs`, ignoring rows with a null `lang`.
    Words are lowercased runs of Unicode letters and marks. Ties are broken in favor of the language with more
    training rows, then alphabetically.

    Null texts and texts without letters get `und` with score 0, as do all texts if there are no labeled training
    rows. Null and duplicate IDs are preserved, and duplicate training rows are each counted. Empty input yields
    empty output, and other columns are dropped.
    """
    labeled_docs = training_docs.where("lang IS NOT NULL")
    language_counts = (
        labeled_docs.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(language_counts) > MAX_LANGUAGES:
        raise ValueError(f"The training rows name more than {MAX_LANGUAGES} languages.")
    if not language_counts:
        return select_texts(docs).select(
            "doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )

    language_names = F.lit([row.lang for row in language_counts])
    language_index = (F.array_position(language_names, F.col("lang")) - 1).alias(
        "language"
    )
    with scratch_space(docs.sparkSession) as checkpoint:
        word_counts = checkpoint(
            _count_words(select_texts(labeled_docs, language_index))
        )
        word_gains = checkpoint(
            _compute_feature_gains(word_counts, F.lit(0), len(language_counts))
        )
        head = _Head.of(word_gains, len(language_counts), head_cells)
        head_scores = checkpoint(
            _read(select_texts(docs), head).withColumn(
                "row", F.monotonically_increasing_id()
            )
        )

        rare_words = lookup_join(
            head_scores.select("row", F.explode("rare").alias("feature")),
            word_gains.drop("count"),
            "feature",
            "left",
        )
        oov_word = F.when(F.isnull("gains"), F.col("feature")).alias("word")
        rare_words = rare_words.select(
            "row", oov_word, F.inline_outer("gains")
        ).groupBy("row", "word", "language")
        rare_words = checkpoint(
            rare_words.agg(F.sum("gain").alias("gain"), F.count("*").alias("uses"))
        )
        oov_counts = rare_words.where("word IS NOT NULL").select("row", "word", "uses")
        backoff_gains = lookup_join(
            oov_counts,
            _compute_backoff_gains(
                oov_counts,
                word_counts,
                len(language_counts),
                max_ngram_length,
                checkpoint,
            ),
            "word",
        )

        partial_scores = [
            head_scores.select("row", F.posexplode("gains").alias("language", "gain")),
            rare_words.where("word IS NULL").select("row", "language", "gain"),
            backoff_gains.selectExpr("row", "language", "gain * uses AS gain"),
        ]
        return checkpointed(
            _select_best_language(
                head_scores, union_by_name(partial_scores), language_names
            )
        )


def tokenize_letter_runs(texts: pa.Array) -> Words:
    """Tokenize texts into lowercased runs of Unicode letters and marks."""
    code_points = np.frombuffer(
        str(unpack_binary_array(texts)[0].data, "utf-8").encode("utf-32-le"), "<u4"
    )
    normalized = str(_build_lowercase_table().take(code_points).data, "utf-32-le")
    offsets = sizes_to_offsets(pc.utf8_length(texts).to_numpy()).tolist()
    return Words.of(
        pa.array(
            [normalized[start:stop] for start, stop in pairwise(offsets)],
            pa.large_string(),
        )
    )


@cache
def _build_lowercase_table() -> np.ndarray:
    """Build a lookup table that maps letters and marks to lowercase and all other code points to a space."""
    table = np.full(sys.maxunicode + 1, ord(" "), "<u4")
    for character in filter(str.isprintable, map(chr, range(len(table)))):
        if unicodedata.category(character)[0] in "LM":
            table[ord(character)] = ord(character.lower()[0])
    return table


@dataclass(frozen=True)
class _Head:
    """Hashes and per-language gains of the most frequent words, with a trailing zero column for lookup misses."""

    hashes: pd.Index
    gains: np.ndarray

    @classmethod
    def of(cls, word_gains: DataFrame, n_languages: int, max_cells: int) -> "_Head":
        frequent_words = word_gains.where(
            is_most_frequent(word_gains, max_cells // n_languages)
        )
        head = frequent_words.select(
            "feature", "gains.language", "gains.gain"
        ).toArrow()
        languages, offsets = unpack_list_array(head["language"])
        gains = np.zeros((n_languages, head.num_rows + 1), np.float32)
        gains[languages, sizes_to_row_indices(np.diff(offsets))] = unpack_list_array(
            head["gain"]
        )[0]
        return cls(pd.Index(Words.of(head["feature"]).hashes()), gains)


def _count_words(texts: DataFrame) -> DataFrame:
    def count_batch(batch: pa.RecordBatch) -> list:
        words = tokenize_letter_runs(batch["text"])
        encoded = words.strings().dictionary_encode()
        packed_keys = (
            batch["language"].to_numpy().repeat(words.counts) << 32
            | encoded.indices.to_numpy()
        )
        packed_keys, counts = np.unique(packed_keys, return_counts=True)
        return [
            encoded.dictionary.take(packed_keys & 0xFFFFFFFF),
            packed_keys >> 32,
            counts,
        ]

    partial_counts = map_blocks(
        texts,
        count_batch,
        "feature string, language int, count long",
        block_size=4 << 20,
    )
    return partial_counts.groupBy("feature", "language").agg(
        F.sum("count").alias("count")
    )


def _compute_feature_gains(
    counts: DataFrame, level: Column, n_languages: int
) -> DataFrame:
    """Compute each feature's total `count` and its `gains` for the languages it occurs in, normalized per level."""
    counts_with_level = counts.withColumn("level", level)
    level_totals = counts_with_level.groupBy("level", "language").sum("count").collect()
    levels, languages, values = np.array(level_totals, np.int64).reshape(-1, 3).T
    totals = np.ones((levels.max(initial=0) + 1, n_languages))
    totals[levels, languages] = values
    weights = F.lit(
        (totals.max(axis=1, keepdims=True) / totals / SMOOTHING_COUNT).ravel()
    )
    gain = F.log(
        F.col("count") * weights[F.col("level") * n_languages + F.col("language")]
    ).cast("float")
    gains = F.collect_list(F.struct("language", gain.alias("gain"))).alias("gains")
    return counts_with_level.groupBy("feature").agg(
        F.sum("count").alias("count"), gains
    )


def _read(texts: DataFrame, head: _Head) -> DataFrame:
    """Sum each text's `gains` over the head vocabulary and collect the remaining words in `rare`."""
    head_broadcast = texts.sparkSession.sparkContext.broadcast(head)

    def score_batch(batch: pa.RecordBatch) -> list:
        words = tokenize_letter_runs(batch["text"])
        head_indices = head_broadcast.value.hashes.get_indexer(words.hashes())
        gain_sums = [
            row_sums(gains[head_indices].astype(np.float64), words.offsets)
            for gains in head_broadcast.value.gains
        ]
        rare_indices = np.flatnonzero(head_indices < 0)
        return [
            batch["doc_id"],
            pc.match_substring_regex(batch["text"], r"\pL"),
            as_lists(
                np.column_stack(gain_sums).ravel(),
                len(gain_sums) * np.arange(batch.num_rows + 1),
            ),
            as_lists(
                words.strings().take(rare_indices),
                np.searchsorted(rare_indices, words.offsets),
            ),
        ]

    return map_blocks(
        texts,
        score_batch,
        "doc_id long, has_letter boolean, gains array<double>, rare array<string>",
    )


def _extract_ngrams(word_col: str, min_length: int, max_length: int) -> Column:
    """Extract the longest n-gram within the length bounds at each position of the space-padded word."""
    padded = F.concat(F.lit(" "), word_col, F.lit(" "))
    return F.regexp_extract_all(padded, F.lit(f"(?=(.{{{min_length},{max_length}}}))."))


def _compute_backoff_gains(
    oov_counts: DataFrame,
    word_counts: DataFrame,
    n_languages: int,
    max_length: int,
    checkpoint: CheckpointFn,
) -> DataFrame:
    """Compute each OOV word's per-language `gain` as the mean over its longest n-grams seen in any language."""
    # Shorter n-grams are prefixes of the longest one at each position, so the vocabulary is exploded only once.
    longest_ngrams = word_counts.select(
        F.explode(_extract_ngrams("feature", 1, max_length)).alias("start"),
        "language",
        "count",
    )
    longest_ngram_counts = longest_ngrams.groupBy("start", "language").agg(
        F.sum("count").alias("count")
    )
    ngrams = longest_ngram_counts.withColumn(
        "feature",
        F.expr("explode(transform(sequence(1, length(start)), n -> left(start, n)))"),
    )
    ngram_counts = checkpoint(
        ngrams.groupBy("feature", "language").agg(F.sum("count").alias("count"))
    )
    ngram_gains = checkpoint(
        _compute_feature_gains(ngram_counts, F.length("feature"), n_languages).drop(
            "count"
        )
    )

    def score_by_ngrams(words: DataFrame, lengths: range) -> DataFrame:
        features = F.explode(
            F.concat(*[_extract_ngrams("word", length, length) for length in lengths])
        )
        joined = lookup_join(
            words.withColumn("feature", features), ngram_gains, "feature", "left"
        )
        gains = joined.select(
            "word", F.length("feature").alias("length"), F.posexplode("gains")
        )
        # Count each n-gram only on its first language row to avoid double counting.
        gain_sums = gains.groupBy("word", "length", "col.language").agg(
            F.sum("col.gain").alias("total"),
            F.count_if(F.col("pos") == 0).alias("known"),
        )
        length_window = Window.partitionBy("word").orderBy(F.desc("length"))
        window_columns = {
            "gain": F.col("total") / F.sum("known").over(length_window),
            "rank": F.rank().over(length_window),
        }
        return (
            gain_sums.withColumns(window_columns)
            .where("rank = 1")
            .select("word", "language", "gain")
        )

    oov_words = oov_counts.select("word").distinct()
    max_length_gains = checkpoint(
        score_by_ngrams(oov_words, range(max_length, max_length + 1))
    )
    return max_length_gains.union(
        score_by_ngrams(
            oov_words.join(max_length_gains, "word", "left_anti"),
            range(1, max(max_length, 2)),
        )
    )


def _select_best_language(
    head_scores: DataFrame, partial_scores: DataFrame, language_names: Column
) -> DataFrame:
    losses = partial_scores.groupBy("row", "language").agg(
        F.round(-F.sum("gain"), 6).alias("loss")
    )
    ranked = losses.groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("loss", "language"))).alias("ranking")
    )
    best = F.col("ranking")[0]
    softmax_denominator = F.aggregate(
        "ranking.loss", F.lit(0.0), lambda acc, loss: acc + F.exp(best["loss"] - loss)
    )
    return (
        head_scores.select("row", "doc_id", "has_letter")
        .join(ranked, "row")
        .select(
            "doc_id",
            F.when(F.col("has_letter"), language_names[best["language"]])
            .otherwise(UNDETERMINED)
            .alias("lang_pred"),
            F.when(F.col("has_letter"), 1 / softmax_denominator)
            .otherwise(0.0)
            .alias("score"),
        )
    )
