"""Per-key time series operators: as-of joins and collapsing runs of equal values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import lookup_join
from starmart.operators.rows import union_by_name
from starmart.operators.running import (
    lead,
    group_sum,
    lag,
    row_number,
    running_max,
    with_window_measures,
)


def as_of_join(
    left_df: DataFrame,
    history_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    id_col: str,
) -> DataFrame:
    """Add a `match` struct to each left row: the latest history row with the same keys at or before its time.

    Ties go to the highest `id_col`, which must be unique on each side. Both sides are unioned into one
    timeline per key, so the cost is linear in the number of rows per key.
    """
    payload_cols = [
        name for name in history_df.columns if name not in (*keys, time_col, id_col)
    ]
    filtered_history_df = lookup_join(
        history_df, left_df.select(*keys).distinct(), keys, "left_semi"
    )
    events_df = filtered_history_df.select(
        *keys,
        time_col,
        id_col,
        F.struct(time_col, id_col, *payload_cols).alias("_event"),
    )
    is_left_row = F.col("_event").isNull()
    matched_df = with_window_measures(
        union_by_name([left_df, events_df]),
        keys,
        [time_col, is_left_row, id_col],
        {"match": running_max("_event")},
    )
    return matched_df.filter(is_left_row).drop("_event")


def collapse_consecutive_values(
    df: DataFrame, key: str, value_col: str, time_col: str, id_col: str
) -> DataFrame:
    """Collapse each key's consecutive rows with the same non-null `value_col` into one, ordered by time and id.

    Each run has a one-based `version`, `valid_from`, `valid_to` (the next run's start) and a `lines` count.
    """
    measures = {
        "_before": lag(value_col),
        "_position": row_number(),
        "_total": group_sum(F.lit(1)),
    }
    ordered_df = with_window_measures(
        df.select(key, value_col, time_col, id_col), [key], [time_col, id_col], measures
    )
    run_starts_df = ordered_df.filter(~F.col(value_col).eqNullSafe(F.col("_before")))
    runs_df = with_window_measures(
        run_starts_df,
        [key],
        ["_position"],
        {"version": row_number(), "_next": lead(F.struct(time_col, "_position"))},
    )
    return runs_df.selectExpr(
        key,
        "int(version) AS version",
        value_col,
        f"{time_col} AS valid_from",
        f"_next.{time_col} AS valid_to",
        "coalesce(_next._position, _total + 1) - _position AS lines",
    )
