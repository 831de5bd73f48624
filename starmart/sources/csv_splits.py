"""Parse CSV files of any size into records, using multiple tasks per file and avoiding a full shuffle.

A task cannot know whether its input split starts inside a quoted cell, so the first pass parses every split
from both possible quote states. Chaining those results in order gives each split its actual start state and
record offset, which the second pass uses to assign a record position to each line.
"""

from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.csv_text import has_unclosed_quote
from starmart.operators.rows import union_by_name
from starmart.session import expose_package_to_workers
from starmart.storage.scratch import checkpointed

Split = tuple[str, int]
# Whether the parser is inside a quoted cell, and the number of records started so far.
ParseState = tuple[bool, int]


class UnclosedQuoteError(ValueError):
    """Raised when a file has an unclosed quoted cell, so its record boundaries cannot be determined."""


def assemble_records(lines_df: DataFrame) -> DataFrame:
    """Assemble lines into one row per `record`, with its `file_name` and `position` (0 is the header).

    The input must come directly from a scan, with columns `file_name`, `split` (start byte offset) and `line`.
    """
    expose_package_to_workers(lines_df.sparkSession)
    line = F.col("line")
    flagged_df = lines_df.withColumns(
        {
            "opens": has_unclosed_quote(line),
            "stays_open": ~line.contains('"')
            | has_unclosed_quote(F.concat(F.lit('"'), line)),
            "is_filled": ~line.isin("", "\r"),
        }
    )
    start_states = lines_df.sparkSession.sparkContext.broadcast(
        _compute_split_start_states(flagged_df.drop("line"))
    )

    def index_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        states = {}
        for split, batch in _group_batches_by_split(batches):
            was_open, is_open, record_counts = _track_quote_state(
                batch, states.get(split, start_states.value[split])
            )
            states[split] = is_open[-1], record_counts[-1]
            columns = {
                "file_name": batch["file_name"],
                "position": record_counts - 1,
                "line": batch["line"],
            }
            indexed_batch = pa.record_batch(
                columns | {"split": batch["split"], "is_whole": ~(was_open | is_open)}
            )
            yield indexed_batch.filter(pc.or_(batch["is_filled"], was_open))

    indexed_df = flagged_df.mapInArrow(
        index_lines,
        "file_name string, position long, line string, split long, is_whole boolean",
    )
    sequenced_df = checkpointed(
        indexed_df.withColumn("place", F.monotonically_increasing_id())
    )
    concat_lines = F.expr(
        r"array_join(sort_array(collect_list(struct(split, place, line))).line, '\n') AS line"
    )
    multiline_df = (
        sequenced_df.filter("NOT is_whole")
        .groupBy("file_name", "position")
        .agg(concat_lines)
    )
    return union_by_name([sequenced_df.filter("is_whole"), multiline_df]).selectExpr(
        "file_name", "position", "line AS record"
    )


def _compute_split_start_states(flags_df: DataFrame) -> dict[Split, ParseState]:
    """Compute the parse state at the start of each split. The result is only as large as Spark's own split list."""

    def parse_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        states = {}
        for split, batch in _group_batches_by_split(batches):
            for starts_open in (False, True):
                _, is_open, counts = _track_quote_state(
                    batch, states.get((*split, starts_open), (starts_open, 0))
                )
                states[*split, starts_open] = bool(is_open[-1]), int(counts[-1])
        if states:
            columns = zip(
                *[(*key, *state) for key, state in states.items()], strict=True
            )
            yield pa.record_batch(
                list(map(list, columns)),
                ["file_name", "split", "assumed", "is_open", "begun"],
            )

    end_states_df = flags_df.mapInArrow(
        parse_splits,
        "file_name string, split long, assumed boolean, is_open boolean, begun long",
    )
    start_states = {}
    for file_name, file_rows in groupby(
        sorted(end_states_df.collect()), lambda row: row.file_name
    ):
        is_open, record_count = False, 0
        for split, candidates in groupby(file_rows, lambda row: row["split"]):
            start_states[file_name, split] = is_open, record_count
            end_state = list(candidates)[is_open]
            is_open, record_count = end_state.is_open, record_count + end_state.begun
        if is_open:
            raise UnclosedQuoteError(
                f"Record {record_count - 1} of {file_name} opens a quote that is never closed."
            )
    return start_states


def _group_batches_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[Split, pa.RecordBatch]]:
    for batch in batches:
        run_ends = [
            pc.run_end_encode(batch[name]).run_ends.to_pylist()
            for name in ("file_name", "split")
        ]
        for start, stop in pairwise(sorted({0}.union(*run_ends))):
            yield (
                batch["file_name"][start].as_py(),
                batch["split"][start].as_py(),
            ), batch[start:stop]


def _track_quote_state(
    batch: pa.RecordBatch, start_state: ParseState
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the quote state before and after each line, and the running count of records started.

    Each line either resets the state to a fixed value, toggles it, or leaves it unchanged. The state is
    therefore the value at the last reset, XORed with every toggle since.
    """
    opens, stays_open, is_nonempty = (
        batch[name].to_numpy(zero_copy_only=False)
        for name in ("opens", "stays_open", "is_filled")
    )
    last_reset_idx = np.maximum.accumulate(
        np.arange(len(opens) + 1) * np.append(True, opens == stays_open)
    )
    toggle_parity = np.logical_xor.accumulate(np.append(False, opens & ~stays_open))
    states = (
        np.append(start_state[0], opens)[last_reset_idx]
        ^ toggle_parity
        ^ toggle_parity[last_reset_idx]
    )
    return (
        states[:-1],
        states[1:],
        start_state[1] + np.cumsum(is_nonempty & ~states[:-1]),
    )
