"""Find and remove passages that are exact or near duplicates of text in an earlier document.

1. For each of a few hash functions, reduce every text to compact windows over its word shingles.
2. Match each window to the earliest document with the same min-hash first, so a passage shared by many
   documents produces one match per document rather than one per pair.
3. Where matched windows from enough hash functions overlap, fetch and verify both excerpts.
4. The earliest document may contain only a fragment or a less similar variant of a passage. So also search the
   segments where enough hash functions collide with any document, deduplicated by text. Segments with uncovered
   words that may still be duplicates are checked, in rounds, against all earlier segments that could match.
   Variants of one text are bundled to avoid pairwise joins and shuffles on large near-duplicate clusters.

Every exact duplicate is found. With the defaults, a near duplicate at the minimum length and similarity has a 97%
chance of enough collisions, and the chance is higher for longer or more similar passages.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import (
    as_binaries,
    as_lists,
    block_bounds,
    unpack_binary_array,
    sizes_to_offsets,
    sizes_to_row_indices,
    concat_ranges,
    split_rows,
    find_run_starts,
)
from starmart.llm.bundles import SourceBundle
from starmart.llm.compact_windows import (
    build_compact_windows,
    find_verified_passages,
    has_min_overlap,
)
from starmart.llm.holders import SHARED_RUNS_TYPE, with_shared_shingle_runs
from starmart.llm.probes import select_probes
from starmart.llm.shared_hashes import SharedHashes, map_with_shared_hashes
from starmart.llm.spans import replace_spans, replace_document_spans
from starmart.llm.tasks import (
    BLOCK_SIZE,
    repartition_by_keys,
    map_blocks,
    row_key,
    small_arrow_batches,
    select_texts,
)
from starmart.llm.words import Words, mix64, shingles
from starmart.operators.joins import lookup_join
from starmart.operators.rows import (
    first_per_key,
    union_by_name,
    with_column_no_pushdown,
)
from starmart.storage.scratch import (
    CheckpointFn,
    checkpointed,
    scratch_space,
    scratch_table,
)

MAX_ID = np.iinfo(np.int64).max
# Stride between texts when their byte offsets are mapped into a single global offset space.
TEXT_STRIDE = 1 << 32
# Growth in candidate sources per search round, so large duplicate clusters resolve without pairwise comparison.
ROUND_GROWTH_FACTOR = 16
# Maps an excerpt's hash to [0, 1), giving its relative rank in a shingle's posting list.
UNIFORM_HASH_EXPR = f"(pmod(excerpt, {1 << 32}) / {1 << 32})"
# Target bytes of source text per bundle, and of query segment text per bundle replica.
BUNDLE_BYTES, VISITOR_BYTES = 1 << 20, 1 << 18
SPANS_TYPE = "array<struct<first_byte: long, end_byte: long, source_id: long>>"


@dataclass(frozen=True)
class RepeatConfig:
    """Settings for duplicate passage detection.

    A duplicate has at least `min_words` words and a Jaccard similarity of at least `threshold` over shingles of
    `width` words. A passage is a candidate if `min_collisions` of its `n_hashes` min-hashes occur in earlier documents.
    """

    min_words: int = 50
    width: int = 5
    threshold: float = 0.8
    n_hashes: int = 4
    min_collisions: int = 2

    @property
    def min_shingles(self) -> int:
        return self.min_words - self.width + 1


def repeated_passages(
    docs: DataFrame, repeat: RepeatConfig = RepeatConfig()
) -> DataFrame:
    """Return `doc_id`, the deduplicated `text`, `n_removed_chars` and the removed `spans` for each row.

    Each span has the `first_byte` and exclusive `end_byte` of a passage in the original UTF-8 text, and the
    `source_id` of a document with a lower id that also contains it. Words are split on ASCII whitespace and
    compared after ASCII lowercasing.

    Null, empty and short texts are unchanged, and duplicates within a single document are kept. Null ids sort
    last, and rows with the same id are not compared with each other. Empty input gives empty output, and other
    columns are dropped.
    """
    keyed_df = docs.select(
        "doc_id", F.col("text").cast("string"), row_key().alias("key")
    )
    joined_df = with_column_no_pushdown(
        lookup_join(keyed_df, _find_repeated_spans(docs, repeat), "key", "left"),
        "bytes",
        F.col("text").cast("binary"),
    )
    return joined_df.withColumn("kept", replace_spans("bytes", "spans", "")).select(
        "doc_id",
        F.col("kept").alias("text"),
        F.coalesce(F.length("text") - F.length("kept"), F.lit(0))
        .cast("long")
        .alias("n_removed_chars"),
        F.coalesce("spans", F.array()).alias("spans"),
    )


def remove_repeated_passages(
    docs: DataFrame, repeat: RepeatConfig = RepeatConfig()
) -> DataFrame:
    """Remove the `repeated_passages` from `text`, preserving all rows and all columns regardless of name."""
    return replace_document_spans(
        docs, row_key(), _find_repeated_spans(docs, repeat), ""
    )


def _find_repeated_spans(docs: DataFrame, repeat: RepeatConfig) -> DataFrame:
    texts_df = select_texts(docs, row_key().alias("key")).fillna({"doc_id": MAX_ID})
    with small_arrow_batches(docs.sparkSession), scratch_space(
        docs.sparkSession
    ) as checkpoint:
        with scratch_space(docs.sparkSession) as temp_checkpoint:
            shared_windows_df = _find_shared_windows(texts_df, repeat, temp_checkpoint)
            regions_df = temp_checkpoint(
                _build_candidate_regions(
                    _match_to_earliest_source(shared_windows_df), repeat
                )
            )
            verified_df = checkpoint(
                _verify_regions(_with_excerpts(regions_df, texts_df), repeat)
            )
            segments_df = _build_candidate_segments(
                shared_windows_df, texts_df, repeat, temp_checkpoint
            )
            uncovered_df = checkpoint(
                _filter_uncovered_segments(segments_df, verified_df)
            )
            excerpts_df = checkpoint(_deduplicate_excerpts(segments_df))
        extra_span_dfs = _search_remaining_sources(
            uncovered_df,
            with_shared_shingle_runs(
                excerpts_df, repeat.width, repeat.threshold, checkpoint
            ),
            repeat,
            checkpoint,
        )
        return checkpointed(
            _collect_spans_per_text(union_by_name([verified_df, *extra_span_dfs]))
        )


def _collect_spans_per_text(spans_df: DataFrame) -> DataFrame:
    span = F.struct("first_byte", "end_byte", "source_id")
    return spans_df.groupBy("key").agg(F.sort_array(F.collect_set(span)).alias("spans"))


def _build_minhash_windows(texts_df: DataFrame, repeat: RepeatConfig) -> DataFrame:
    """Return one row per text with a `row` id, its window min-hashes in `hashes` and three `bounds` per window."""
    multipliers = mix64(np.arange(1, repeat.n_hashes + 1, dtype=np.uint64)) | 1

    def compute_windows(batch: pa.RecordBatch) -> list:
        words = Words.of(pc.ascii_lower(batch["text"]))
        hashes, offsets = shingles(words.hashes(), words.offsets, repeat.width)
        windows = [
            build_compact_windows(hashes * multiplier, offsets, repeat.min_shingles)
            for multiplier in multipliers
        ]
        minhashes, first_starts, last_starts = map(
            np.concatenate, zip(*windows, strict=True)
        )
        order = np.argsort(first_starts, kind="stable")
        minhashes = minhashes[order]
        first_starts = first_starts[order]
        last_starts = last_starts[order]
        window_offsets = np.searchsorted(first_starts, offsets)
        text_idx = sizes_to_row_indices(np.diff(window_offsets))
        word_shift = (words.offsets - offsets)[text_idx]
        text_starts = words.text_starts[text_idx]
        bounds = [
            words.starts[first_starts + word_shift] - text_starts,
            words.starts[last_starts + word_shift] - text_starts,
            words.ends[last_starts + word_shift + repeat.min_words - 1] - text_starts,
        ]
        packed_bounds = as_binaries(
            np.stack(bounds, axis=1, dtype=np.int32).ravel(),
            len(bounds) * window_offsets,
        )
        return [
            batch["key"],
            batch["doc_id"],
            as_binaries(minhashes, window_offsets),
            packed_bounds,
        ]

    windows_df = map_blocks(
        texts_df, compute_windows, "key long, doc_id long, hashes binary, bounds binary"
    )
    return windows_df.withColumn("row", F.monotonically_increasing_id())


def _find_shared_windows(
    texts_df: DataFrame, repeat: RepeatConfig, checkpoint: CheckpointFn
) -> DataFrame:
    """Return windows whose min-hash occurs in multiple documents, with the earliest document as `source_id`.

    Passages starting between `first_byte` and `last_byte` share a `minhash`; the last one ends at `end_byte`.
    """

    def extract_windows(table: pa.Table, shared: SharedHashes) -> list:
        bounds = unpack_binary_array(table["bounds"], np.int32)[0].reshape(-1, 3)[
            shared.places
        ]
        doc_keys = table.select(["key", "doc_id"]).take(shared.rows)
        return [*doc_keys.columns, shared.hashes, *bounds.T, shared.first_owners]

    schema = "key long, doc_id long, minhash long, first_byte int, last_byte int, end_byte int, source_id long"
    with scratch_table(_build_minhash_windows(texts_df, repeat)) as windows:
        return checkpoint(
            map_with_shared_hashes(
                windows, "row", "doc_id", extract_windows, schema, checkpoint
            )
        )


def _match_to_earliest_source(shared_windows_df: DataFrame) -> DataFrame:
    """Join windows from later documents to the earliest document's first window with the same min-hash."""
    first_window = F.min(F.struct("key", "first_byte", "end_byte")).alias("source")
    sources_df = (
        shared_windows_df.filter("doc_id = source_id")
        .groupBy("minhash")
        .agg(first_window)
    )
    return lookup_join(
        shared_windows_df.filter("doc_id > source_id"), sources_df, "minhash", "left"
    ).selectExpr(
        "*",
        "source.key AS source_key",
        "source.first_byte AS source_first",
        "source.end_byte AS source_end",
    )


def _build_candidate_regions(matches_df: DataFrame, repeat: RepeatConfig) -> DataFrame:
    """Merge windows that are contiguous in both text and source, keeping regions with enough min-hash collisions."""
    fields = [
        "source_key",
        "first_byte",
        "last_byte",
        "end_byte",
        "source_id",
        "source_first",
        "source_end",
    ]

    def merge_matches(batch: pa.RecordBatch) -> list:
        text_idx = pc.list_parent_indices(batch["matches"]).to_numpy()
        columns = np.array(
            [
                column.to_numpy()
                for column in pc.list_flatten(batch["matches"]).flatten()
            ],
            np.int64,
        )
        columns[1:4] += text_idx * TEXT_STRIDE
        source_key, first, last, end, source_id, source_first, source_end = columns
        has_gap = (
            (first[1:] > end[:-1])
            | (source_first[1:] > source_end[:-1])
            | (source_end[1:] < source_first[:-1])
        )
        run_starts = find_run_starts(source_key, sizes_to_offsets(has_gap))
        is_candidate = np.logical_or.reduceat(
            has_min_overlap(repeat.min_collisions, first, last), run_starts
        )
        regions = [
            batch["key"].to_numpy()[text_idx[run_starts]],
            batch["doc_id"].to_numpy()[text_idx[run_starts]],
            first[run_starts] % TEXT_STRIDE,
            np.maximum.reduceat(end, run_starts) % TEXT_STRIDE,
            source_key[run_starts],
            source_id[run_starts],
            np.minimum.reduceat(source_first, run_starts),
            np.maximum.reduceat(source_end, run_starts),
        ]
        return [column[is_candidate] for column in regions]

    doc_matches_df = matches_df.groupBy("key", "doc_id").agg(
        F.sort_array(F.collect_set(F.struct(*fields))).alias("matches")
    )
    schema = """key long, doc_id long, first_byte int, end_byte int,
        source_key long, source_id long, source_first int, source_end int"""
    return map_blocks(doc_matches_df, merge_matches, schema, sized_by="matches")


def _with_excerpts(regions_df: DataFrame, texts_df: DataFrame) -> DataFrame:
    """Add each region's `text` and `source` excerpts, using a single join with the corpus."""
    stack_expr = "stack(2, false, key, first_byte, end_byte, true, source_key, source_first, source_end)"
    ranges_df = regions_df.selectExpr(
        "struct(*) AS region", f"{stack_expr} AS (is_source, holder, start, stop)"
    )
    corpus_df = texts_df.select(
        F.col("key").alias("holder"), F.col("text").cast("binary").alias("bytes")
    )
    excerpt = F.expr("string(substring(bytes, start + 1, stop - start))")
    excerpts_df = ranges_df.join(corpus_df, "holder").select(
        "region.*", "is_source", excerpt.alias("excerpt")
    )
    region_text, source_text = (
        F.max(F.when(condition, F.col("excerpt")))
        for condition in (~F.col("is_source"), F.col("is_source"))
    )
    return excerpts_df.groupBy(regions_df.columns).agg(
        region_text.alias("text"), source_text.alias("source")
    )


def _verify_regions(regions_df: DataFrame, repeat: RepeatConfig) -> DataFrame:
    """Verify each region's `text` against its `source` and return one row per duplicate span."""

    def verify_batch(batch: pa.RecordBatch) -> list:
        words, source_words = (
            Words.of(pc.ascii_lower(batch[name])) for name in ("text", "source")
        )
        region_idx = sizes_to_row_indices(words.counts)
        is_repeated = _repeated_word_mask(
            words.hashes(), words.offsets, source_words, repeat
        )
        run_starts = find_run_starts(is_repeated, region_idx)
        starts = run_starts[is_repeated[run_starts]]
        stops = np.append(run_starts, len(region_idx))[1:][is_repeated[run_starts]]
        rows = region_idx[starts]
        shift = (batch["first_byte"].to_numpy() - words.text_starts[:-1])[rows]
        bounds = [words.starts[starts] + shift, words.ends[stops - 1] + shift]
        return [batch["key"].take(rows), *bounds, batch["source_id"].take(rows)]

    def verify_in_sub_batches(batch: pa.RecordBatch) -> list:
        bounds = block_bounds(pc.binary_length(batch["source"]).to_numpy(), BLOCK_SIZE)
        results = [
            verify_batch(batch.slice(start, stop - start))
            for start, stop in pairwise(bounds)
        ]
        return [np.concatenate(column) for column in zip(*results, strict=True)]

    pairs_df = regions_df.select("key", "first_byte", "text", "source_id", "source")
    return map_blocks(
        pairs_df,
        verify_in_sub_batches,
        "key long, first_byte long, end_byte long, source_id long",
    )


def _repeated_word_mask(
    hashes: np.ndarray, offsets: np.ndarray, source_words: Words, repeat: RepeatConfig
) -> np.ndarray:
    """Return a mask of the words in each excerpt that belong to a passage verified against its source."""
    query_rows = split_rows(*shingles(hashes, offsets, repeat.width))
    source_rows = split_rows(
        *shingles(source_words.hashes(), source_words.offsets, repeat.width)
    )
    deltas = np.zeros(len(hashes) + 1, np.int64)
    for first_word, query, source in zip(
        offsets[:-1], query_rows, source_rows, strict=True
    ):
        starts, stops = find_verified_passages(
            query, source, repeat.min_shingles, repeat.threshold
        )
        np.add.at(deltas, first_word + starts, 1)
        np.add.at(deltas, first_word + stops + repeat.width - 1, -1)
    return np.cumsum(deltas[:-1]) > 0


def _uncovered_word_mask(batch: pa.RecordBatch, words: Words) -> np.ndarray:
    """Return a mask of the words not covered by their excerpt's `spans`. Each excerpt starts at its `first_byte`."""
    rows = pc.list_parent_indices(batch["spans"]).to_numpy()
    text_starts = words.text_starts[rows]
    text_ends = words.text_starts[rows + 1]
    shift = text_starts - batch["first_byte"].to_numpy()[rows]
    deltas = np.zeros(len(words.starts) + 1, np.int64)
    for bound, delta in zip(
        pc.list_flatten(batch["spans"]).flatten()[:2], (1, -1), strict=True
    ):
        np.add.at(
            deltas,
            np.searchsorted(
                words.starts, np.clip(bound.to_numpy() + shift, text_starts, text_ends)
            ),
            delta,
        )
    return np.cumsum(deltas[:-1]) == 0


def _uncovered_shingle_mask(is_word_uncovered: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of the shingles of `width` words that contain at least one uncovered word."""
    prefix_counts = sizes_to_offsets(is_word_uncovered)
    return prefix_counts[width:] > prefix_counts[:-width]


def _build_candidate_segments(
    shared_windows_df: DataFrame,
    texts_df: DataFrame,
    repeat: RepeatConfig,
    checkpoint: CheckpointFn,
) -> DataFrame:
    """Merge contiguous shared windows regardless of source, and fetch the segments with enough min-hash collisions."""

    def merge_windows(batch: pa.RecordBatch) -> list:
        text_idx = pc.list_parent_indices(batch["windows"]).to_numpy()
        windows = pc.list_flatten(batch["windows"])
        first, last, end = (
            column.to_numpy() + text_idx * TEXT_STRIDE
            for column in windows.flatten()[:3]
        )
        run_starts = find_run_starts(
            sizes_to_offsets(first[1:] > np.maximum.accumulate(end)[:-1])
        )
        is_candidate = np.logical_or.reduceat(
            has_min_overlap(repeat.min_collisions, first, last), run_starts
        )
        bounds = (
            first[run_starts] % TEXT_STRIDE,
            np.maximum.reduceat(end, run_starts) % TEXT_STRIDE,
        )
        return [
            column[is_candidate]
            for column in (batch["key"].to_numpy()[text_idx[run_starts]], *bounds)
        ]

    sorted_windows = F.sort_array(
        F.collect_set(F.struct("first_byte", "last_byte", "end_byte", "minhash"))
    ).alias("windows")
    schema = "key long, first_byte int, end_byte int"
    bounds_df = checkpoint(
        map_blocks(
            shared_windows_df.groupBy("key").agg(sorted_windows),
            merge_windows,
            schema,
            sized_by="windows",
        )
    )
    corpus_df = texts_df.select(
        "key", "doc_id", F.col("text").cast("binary").alias("bytes")
    )
    segment_text = F.expr(
        "string(substring(bytes, first_byte + 1, end_byte - first_byte))"
    )
    segments_df = (
        bounds_df.join(corpus_df, "key").withColumn("text", segment_text).drop("bytes")
    )
    return checkpoint(
        segments_df.withColumns(
            {"stretch": F.xxhash64("key", "first_byte"), "excerpt": F.xxhash64("text")}
        )
    )


def _filter_uncovered_segments(
    segments_df: DataFrame, verified_df: DataFrame
) -> DataFrame:
    """Return the segments that no single verified span fully covers, with their overlapping `spans`."""
    overlapping_expr = "filter(spans, span -> span.first_byte < end_byte AND span.end_byte > first_byte)"
    return (
        lookup_join(
            segments_df.drop("text").distinct(),
            _collect_spans_per_text(verified_df),
            "key",
            "left",
        )
        .withColumn("spans", F.coalesce(F.expr(overlapping_expr), F.array()))
        .filter(
            "NOT exists(spans, span -> span.first_byte <= first_byte AND span.end_byte >= end_byte)"
        )
    )


def _deduplicate_excerpts(segments_df: DataFrame) -> DataFrame:
    """Return one row per distinct text, with its lowest (`source_id`) and highest (`last`) document id."""
    id_aggs = F.min("doc_id").alias("source_id"), F.max("doc_id").alias("last")
    return segments_df.groupBy("excerpt").agg(*id_aggs, F.first("text").alias("text"))


def _search_remaining_sources(
    segments_df: DataFrame,
    excerpts_df: DataFrame,
    repeat: RepeatConfig,
    checkpoint: CheckpointFn,
) -> Iterator[DataFrame]:
    """Search earlier excerpts in rounds, yielding the spans that each round adds to the segments' `spans`.

    The search for a segment ends when no uncovered word could be part of a duplicate, or no candidate source remains.
    """
    earlier_runs_expr = "filter(held, run -> run.first_id < doc_id)"
    extent_expr = f"array_max(transform({earlier_runs_expr}, run -> run.place + run.size)) - array_min({earlier_runs_expr}.place)"
    pending_df = lookup_join(segments_df, excerpts_df, "excerpt").filter(
        F.expr(extent_expr) >= repeat.min_shingles
    )
    pending_df = checkpoint(
        _with_probes(
            pending_df.withColumn("found", F.array().cast(SPANS_TYPE)), 0, repeat
        )
    )
    if pending_df.isEmpty():
        return

    index_df = checkpoint(
        _build_inverted_index(excerpts_df, pending_df.select(F.inline("probes")))
    )
    for (round_idx,) in sorted(index_df.select("turn").distinct().collect()):
        matches_df = _search_bundles(
            _plan_bundle_searches(
                pending_df,
                index_df.filter(F.col("turn") == round_idx),
                excerpts_df,
                checkpoint,
            ),
            repeat,
        )
        earliest_df = matches_df.groupBy("key", "first_byte", "end_byte").agg(
            F.min("source_id").alias("source_id")
        )
        found_spans_df = _collect_spans_per_text(earliest_df).toDF("stretch", "found")
        updated_df = checkpoint(
            _with_probes(
                lookup_join(pending_df, found_spans_df, "stretch", "left"),
                round_idx + 1,
                repeat,
            )
        )
        yield updated_df.select("key", F.inline("added"))
        pending_df = updated_df.filter("size(probes) > 0").withColumn(
            "spans", F.concat("spans", "added")
        )
        if pending_df.isEmpty():
            return


def _with_probes(
    segments_df: DataFrame, round_idx: int, repeat: RepeatConfig
) -> DataFrame:
    """Add the `found` spans that cover new words as `added`, and `probes` for the words still uncovered.

    Rows with neither are dropped. Shingles rare enough that all their sources were tried before `round_idx`
    are not probed, since they cannot lead to a new source.
    """
    passthrough_cols = [
        "stretch",
        "key",
        "doc_id",
        "first_byte",
        "text",
        "held",
        "spans",
    ]

    def compute_spans_and_probes(batch: pa.RecordBatch) -> list:
        words = Words.of(pc.ascii_lower(batch["text"]))
        shift = np.repeat(
            batch["first_byte"].to_numpy() - words.text_starts[:-1], words.counts
        )
        added_spans, probes = [], []
        for (
            doc_id,
            starts,
            is_word_uncovered,
            hashes,
            (positions, sizes, _, posting_list_ids, first_ids, counts),
            found_spans,
        ) in zip(
            batch["doc_id"].to_numpy(),
            *(
                split_rows(values, words.offsets)
                for values in (words.starts + shift, _uncovered_word_mask(batch, words))
            ),
            split_rows(*shingles(words.hashes(), words.offsets, repeat.width)),
            *(_structs_to_matrices(batch[name]) for name in ("held", "found")),
            strict=True,
        ):
            found_spans, is_new = found_spans[
                :, np.lexsort([found_spans[2], found_spans[0] - found_spans[1]])
            ], np.zeros(found_spans.shape[1], bool)
            for span_idx, (start, stop) in enumerate(
                np.searchsorted(starts, found_spans[:2]).T
            ):
                is_new[span_idx], is_word_uncovered[start:stop] = (
                    is_word_uncovered[start:stop].any(),
                    False,
                )
            added_spans.append(found_spans[:, is_new])

            is_untried = (first_ids < doc_id) & (
                counts >= ROUND_GROWTH_FACTOR**round_idx
            )
            posting_info = np.zeros((2, len(hashes)), np.int64)
            is_shingle_uncovered = _uncovered_shingle_mask(
                is_word_uncovered, repeat.width
            )
            posting_info[:, concat_ranges(positions, sizes)] = np.repeat(
                [posting_list_ids, counts * is_untried], sizes, axis=1
            )
            probes.append(
                select_probes(
                    hashes,
                    *posting_info,
                    is_shingle_uncovered,
                    repeat.min_shingles,
                    repeat.threshold,
                )
            )
        list_columns = _matrices_to_structs(
            added_spans, "first_byte", "end_byte", "source_id"
        ), _matrices_to_structs(probes, "holders", "n_needed")
        has_spans_or_probes = pc.greater(
            pc.add(*map(pc.list_value_length, list_columns)), 0
        )
        return [
            column.filter(has_spans_or_probes)
            for column in (*batch.select(passthrough_cols).columns, *list_columns)
        ]

    schema = f"""stretch long, key long, doc_id long, first_byte int, text string, held {SHARED_RUNS_TYPE}, spans {SPANS_TYPE},
        added {SPANS_TYPE}, probes array<struct<holders: long, n_needed: long>>"""
    return map_blocks(
        segments_df.select(*passthrough_cols, "found"), compute_spans_and_probes, schema
    )


def _build_inverted_index(excerpts_df: DataFrame, probes_df: DataFrame) -> DataFrame:
    """Return the excerpts in each probed posting list (`holders`), deduplicated by pattern.

    The earliest excerpt is assigned to the first search round (`turn`), and the rest are assigned by hash.
    """
    min_overlap_df = probes_df.groupBy("holders").agg(F.min("n_needed").alias("least"))
    postings_df = lookup_join(
        excerpts_df.select("excerpt", "source_id", F.inline("held")),
        min_overlap_df,
        "holders",
    )
    rank_expr = f"IF(source_id = first_id, 0, n_holders * {UNIFORM_HASH_EXPR})"
    round_col = F.expr(f"int(log({ROUND_GROWTH_FACTOR}, 1 + {rank_expr})) AS turn")
    candidates_df = lookup_join(
        postings_df.filter("n_offered >= least"),
        _assign_bundles(excerpts_df),
        "excerpt",
    )
    return candidates_df.select(
        "holders", "bundle", "excerpt", "source_id", "n_offered", round_col
    )


def _assign_bundles(excerpts_df: DataFrame) -> DataFrame:
    """Assign the earliest `excerpt` of each pattern to a `bundle`, splitting large families in search round order."""
    sizes_df = excerpts_df.select(
        "excerpt",
        "source_id",
        "pattern",
        "family",
        F.octet_length("text").alias("size"),
    )
    earliest_df = first_per_key(sizes_df, "pattern", "source_id")
    bundle_counts_df = earliest_df.groupBy("family").agg(
        F.ceil(F.sum("size") / BUNDLE_BYTES).alias("parts")
    )
    bundle_expr = f"xxhash64(family, floor(parts * {UNIFORM_HASH_EXPR})) AS bundle"
    return lookup_join(earliest_df, bundle_counts_df, "family", "left").selectExpr(
        "excerpt", bundle_expr
    )


def _plan_bundle_searches(
    segments_df: DataFrame,
    index_df: DataFrame,
    excerpts_df: DataFrame,
    checkpoint: CheckpointFn,
) -> DataFrame:
    """Pair each bundle's `sources` with the query segments (`stretches`) whose probes match it.

    Bundles with many queries are replicated to limit skew.
    """
    bundle_aggs = F.min("source_id").alias("source_id"), F.max("n_offered").alias(
        "n_offered"
    )
    probes_df = segments_df.select(
        "stretch", "doc_id", F.octet_length("text").alias("size"), F.inline("probes")
    )
    hits_df = lookup_join(
        probes_df, index_df.groupBy("holders", "bundle").agg(*bundle_aggs), "holders"
    )
    hits_df = hits_df.filter("source_id < doc_id AND n_offered >= n_needed")
    pairs_df = checkpoint(hits_df.select("bundle", "stretch", "size").distinct())
    replica_counts_df = pairs_df.groupBy("bundle").agg(
        F.ceil(F.sum("size") / VISITOR_BYTES).alias("copies")
    )

    queries_df = segments_df.select(
        "stretch",
        F.struct("stretch", "doc_id", "first_byte", "text", "spans").alias("own"),
    )
    bundle_queries_df = lookup_join(
        lookup_join(pairs_df, replica_counts_df, "bundle", "left"),
        queries_df,
        "stretch",
        "left",
    )
    salted_queries_df = bundle_queries_df.groupBy(
        "bundle", F.pmod("stretch", "copies").alias("copy")
    ).agg(F.collect_list("own"))
    members_df = lookup_join(
        index_df.select("bundle", "excerpt").distinct(),
        replica_counts_df,
        "bundle",
        "left_semi",
    )
    sources_df = (
        members_df.join(excerpts_df, "excerpt")
        .groupBy("bundle")
        .agg(F.collect_list(F.struct("source_id", "text")))
    )
    searches_df = lookup_join(
        salted_queries_df.toDF("bundle", "copy", "stretches"),
        sources_df.toDF("bundle", "sources"),
        "bundle",
        "left",
    )
    return repartition_by_keys(searches_df, "bundle", "copy").select(
        "stretches", F.sort_array("sources").alias("sources")
    )


def _search_bundles(searches_df: DataFrame, repeat: RepeatConfig) -> DataFrame:
    """Return each segment's duplicate spans, verified against the earlier `sources` that could cover a new word."""

    def search_batch(batch: pa.RecordBatch) -> list:
        queries, sources = (
            pa.RecordBatch.from_struct_array(pc.list_flatten(column))
            for column in batch.columns
        )
        query_words, source_words = (
            Words.of(pc.ascii_lower(side["text"])) for side in (queries, sources)
        )
        query_shingles, source_shingles = (
            split_rows(*shingles(side.hashes(), side.offsets, repeat.width))
            for side in (query_words, source_words)
        )
        segment_ids = queries["stretch"].to_numpy()
        doc_ids = queries["doc_id"].to_numpy()
        source_ids = sources["source_id"].to_numpy()
        is_shingle_uncovered = _uncovered_shingle_mask(
            _uncovered_word_mask(queries, query_words), repeat.width
        )
        shifts = queries["first_byte"].to_numpy() - query_words.text_starts[:-1]
        matches = []
        bounds = [
            pairwise(sizes_to_offsets(pc.list_value_length(column).to_numpy()))
            for column in batch.columns
        ]
        for query_range, (source_start, source_stop) in zip(*bounds, strict=True):
            bundle = SourceBundle(source_shingles[source_start:source_stop])
            for row in range(*query_range):
                first_word = query_words.offsets[row]
                n_earlier = np.searchsorted(
                    source_ids[source_start:source_stop], doc_ids[row]
                )
                query_args = (
                    query_shingles[row],
                    is_shingle_uncovered[
                        first_word : first_word + len(query_shingles[row])
                    ],
                    n_earlier,
                )
                for source_idx, starts, stops in bundle.repeats(
                    *query_args, repeat.min_shingles, repeat.threshold
                ):
                    for start, stop in _merge_intervals(
                        first_word + starts, first_word + stops + repeat.width - 1
                    ):
                        span = (
                            query_words.starts[start] + shifts[row],
                            query_words.ends[stop - 1] + shifts[row],
                        )
                        matches.append(
                            (
                                segment_ids[row],
                                *span,
                                source_ids[source_start + source_idx],
                            )
                        )
        return list(np.array(matches, np.int64).reshape(-1, 4).T)

    return map_blocks(
        searches_df,
        search_batch,
        "key long, first_byte long, end_byte long, source_id long",
        sized_by=None,
    )


def _merge_intervals(
    starts: np.ndarray, stops: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Merge adjacent or overlapping intervals."""
    starts, stops = np.sort(starts), np.sort(stops)
    has_gap = starts > np.append(-1, stops)[:-1]
    return zip(starts[has_gap], stops[np.roll(has_gap, -1)], strict=True)


def _structs_to_matrices(lists: pa.Array) -> list[np.ndarray]:
    """Convert each list of integer structs to a matrix with one row per field. Null lists are treated as empty."""
    fields = np.array(
        [field.to_numpy() for field in pc.list_flatten(lists).flatten()], np.int64
    )
    return [
        rows.T
        for rows in split_rows(
            fields.T,
            sizes_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy()),
        )
    ]


def _matrices_to_structs(matrices: list, *field_names: str) -> pa.Array:
    """Convert each matrix to a list of structs. Inverse of `_structs_to_matrices`."""
    structs = pa.StructArray.from_arrays(
        list(np.concatenate(matrices, axis=1)), field_names
    )
    return as_lists(structs, sizes_to_offsets([len(matrix[0]) for matrix in matrices]))
