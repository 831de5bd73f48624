"""Pack token ids into training sequences using non-negative least squares (NNLS) on a length histogram.

Documents are split into chunks: full windows plus a remainder. The packing plan needs only the chunk count per length
(Krell et al., "Efficient Sequence Packing without Cross-contamination", 2021), so it does not grow with the corpus.
Each chunk's position is then derived from its global rank, which is computed over range partitions.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import sizes_to_offsets, concat_ranges
from starmart.llm.bpe import TOKEN_ID_DTYPE
from starmart.llm.nnls import nonnegative_least_squares
from starmart.llm.tasks import map_blocks
from starmart.operators.numbering import with_row_index
from starmart.storage.scratch import materialize_to_parquet

ID_BYTES = TOKEN_ID_DTYPE.itemsize


def pack_documents(
    encoded_df: DataFrame,
    window: int = 1024,
    eos_id: int = 0,
    max_depth: int = 3,
    max_padding: int = 16,
) -> DataFrame:
    """Append `eos_id` to each document's binary `ids` and pack them into sequences of at most `window` tokens.

    Returns one row per chunk: `doc_id`, `start` within the document, `length`, `doc_tokens`, a zero-based
    `sequence_id`, `offset` within the sequence, and the chunk's `ids`. Chunks in a sequence are contiguous.
    NNLS combines up to `max_depth` chunks per sequence. Only the last sequence can need more than `max_padding`
    padding tokens, because chunks that fit no packing pattern are split again instead.

    Null or empty ids produce a chunk containing only `eos_id`. Rows with a null or duplicate `doc_id` are packed
    normally, empty input gives empty output, and other columns are dropped. The materialized chunks remain in
    the shared directory.
    """
    chunks_df = materialize_to_parquet(
        _cut(encoded_df, window, eos_id).withColumn(
            "piece", F.monotonically_increasing_id()
        ),
        "pieces",
    )
    histogram = np.zeros(window + 1, np.int64)
    for length, count in chunks_df.groupBy("length").count().collect():
        histogram[length] = count
    plan = Plan.of(histogram, max_depth, max_padding)

    def assign_positions(batch: pa.RecordBatch) -> list:
        return [batch["piece"], plan.positions(batch["rank"].to_numpy())]

    sort_cols = ["length", "doc_id", "start", "piece"]
    ranked_df = with_row_index(chunks_df.select(*sort_cols), sort_cols, "rank").select(
        "piece", "rank"
    )
    positions_df = map_blocks(
        ranked_df, assign_positions, "piece long, position long", sized_by=None
    )
    return _split_at_window_boundaries(chunks_df.join(positions_df, "piece"), window)


def build_sequences(
    chunks_df: DataFrame, window: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Aggregate the output of `pack_documents` into one row per sequence.

    Returns `sequence_id`, `doc_ids`, chunk `lengths`, `n_tokens` and binary `ids`. The ids are padded to
    `window` unless the token count is a power of two.
    """
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    sequences_df = chunks_df.groupBy("sequence_id").agg(
        sorted_chunks.alias("parts"), F.sum("length").alias("n_tokens")
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    padded_size = (
        F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(window)
        * ID_BYTES
    )
    padded_ids = F.rpad(
        ids, padded_size.cast("int"), F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes())
    )
    chunk_cols = [
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.length").alias("lengths"),
    ]
    return sequences_df.select(
        "sequence_id", *chunk_cols, "n_tokens", padded_ids.alias("ids")
    )


@dataclass(frozen=True)
class Plan:
    """Packing plan that maps runs of equal-length chunks to positions in the concatenated padded sequences.

    Each run starts at `base` and places groups of `abreast` adjacent chunks, one group every `stride` tokens.
    """

    first_rank: np.ndarray
    length: np.ndarray
    base: np.ndarray
    abreast: np.ndarray
    stride: np.ndarray

    @classmethod
    def of(cls, histogram: np.ndarray, max_depth: int, max_padding: int) -> "Plan":
        """Build a plan for `histogram[n]` chunks of each length `n`. The last index is the window size."""
        window = len(histogram) - 1
        remaining = histogram.copy()
        runs, position = [], 0
        for pattern, n_repeats in [
            *_least_squares_patterns(remaining, max_depth),
            *_greedy_patterns(remaining, max_padding),
        ]:
            base = position
            for length, n_per_sequence in pattern.items():
                runs.append(
                    (length, base, n_per_sequence, window, n_per_sequence * n_repeats)
                )
                base += n_per_sequence * length
            position += n_repeats * window
        for length in np.flatnonzero(remaining)[::-1]:
            runs.append((length, position, 1, length, remaining[length]))
            position += remaining[length] * length
        *columns, counts = np.array(sorted(runs), np.int64).reshape(-1, 5).T
        return cls(sizes_to_offsets(counts)[:-1], *columns)

    def positions(self, ranks: np.ndarray) -> np.ndarray:
        """Return the position of each chunk, given its rank by ascending length."""
        run_idx = np.searchsorted(self.first_rank, ranks, "right") - 1
        repeat_idx, slot = np.divmod(
            ranks - self.first_rank[run_idx], self.abreast[run_idx]
        )
        return (
            self.base[run_idx]
            + repeat_idx * self.stride[run_idx]
            + slot * self.length[run_idx]
        )


def enumerate_packing_patterns(window: int, max_depth: int) -> np.ndarray:
    """Return all non-decreasing rows of `max_depth` lengths that sum to `window`. Zero marks an unused slot."""
    patterns = np.zeros((1, 1), np.int64)
    for remaining_slots in range(max_depth, 1, -1):
        n_choices = (
            (window - patterns.sum(axis=1)) // remaining_slots - patterns[:, -1] + 1
        )
        patterns = np.column_stack(
            [
                patterns.repeat(n_choices, axis=0),
                concat_ranges(patterns[:, -1], n_choices),
            ]
        )
    return np.column_stack([patterns[:, 1:], window - patterns.sum(axis=1)])


def _least_squares_patterns(
    remaining: np.ndarray, max_depth: int
) -> Iterator[tuple[Counter, int]]:
    """Yield exact-fit patterns with their rounded NNLS repeat counts, capped by and subtracted from `remaining`."""
    patterns = enumerate_packing_patterns(len(remaining) - 1, max_depth)
    # Exclude full windows: they cannot be combined, and their count would dominate the solver's tolerance.
    solution = nonnegative_least_squares(patterns, np.append(remaining[:-1], 0))
    for pattern_idx in np.argsort(-solution, kind="stable")[
        : np.count_nonzero(solution)
    ]:
        pattern = Counter(
            length for length in patterns[pattern_idx, ::-1].tolist() if length
        )
        if n_repeats := _consume_pattern(
            remaining, pattern, round(solution[pattern_idx])
        ):
            yield pattern, n_repeats


def _greedy_patterns(
    remaining: np.ndarray, max_padding: int
) -> Iterator[tuple[Counter, int]]:
    """Fill windows greedily, longest chunk first. Lengths that need too much padding stay in `remaining`."""
    skipped = np.zeros_like(remaining)
    while remaining.any():
        pattern = Counter()
        capacity = len(remaining) - 1
        limit = len(remaining)
        while len(
            candidate_lengths := np.flatnonzero(remaining[: min(capacity + 1, limit)])
        ):
            limit = int(candidate_lengths[-1])
            pattern[limit] = min(int(remaining[limit]), capacity // limit)
            capacity -= pattern[limit] * limit
        longest = max(pattern)
        if capacity <= max_padding:
            yield pattern, _consume_pattern(remaining, pattern, int(remaining[longest]))
        else:
            skipped[longest], remaining[longest] = remaining[longest], 0
    remaining += skipped


def _consume_pattern(remaining: np.ndarray, pattern: Counter, max_repeats: int) -> int:
    n_repeats = min(
        max_repeats,
        *(int(remaining[length]) // count for length, count in pattern.items()),
    )
    for length, count in pattern.items():
        remaining[length] -= n_repeats * count
    return n_repeats


def _cut(encoded_df: DataFrame, window: int, eos_id: int) -> DataFrame:
    ids_with_eos = F.concat(
        F.coalesce("ids", F.lit(b"")), F.lit(np.array(eos_id, TOKEN_ID_DTYPE).tobytes())
    )
    n_tokens = f"(length(ids) DIV {ID_BYTES})"
    starts = F.expr(f"explode(sequence(0L, {n_tokens} - 1, {window}))")
    return (
        encoded_df.select("doc_id", ids_with_eos.alias("ids"))
        .withColumn("start", starts)
        .selectExpr(
            "doc_id",
            "start",
            f"least({n_tokens} - start, {window}) AS length",
            f"{n_tokens} AS doc_tokens",
            f"substring(ids, int(start * {ID_BYTES} + 1), {window * ID_BYTES}) AS ids",
        )
    )


def _split_at_window_boundaries(positioned_df: DataFrame, window: int) -> DataFrame:
    head_length = F.least("length", window - F.col("position") % window)
    splits = F.array(
        F.struct(F.lit(0).cast("long").alias("skipped"), head_length.alias("taken")),
        F.struct(
            head_length.alias("skipped"), (F.col("length") - head_length).alias("taken")
        ),
    )
    return (
        positioned_df.select("*", F.inline(splits))
        .filter("taken > 0")
        .selectExpr(
            "doc_id",
            "start + skipped AS start",
            "taken AS length",
            "doc_tokens",
            f"(position + skipped) DIV {window} AS sequence_id",
            f"(position + skipped) % {window} AS offset",
            f"substring(ids, int(skipped * {ID_BYTES} + 1), int(taken * {ID_BYTES})) AS ids",
        )
    )
