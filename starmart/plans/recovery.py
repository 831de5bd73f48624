"""Recover rejected lines by backfilling missing values from the warehouse."""

from functools import partial

from pyspark.sql import DataFrame

from starmart.quality.rejects import with_recovery_status
from starmart.schemas import LINE_COLUMNS, REJECTS
from starmart.session import run_concurrently
from starmart.storage.scratch import scratch_table
from starmart.storage.warehouse import Draft

RECOVERED_TABLE = "recovered_lines"


def recover_missing_countries(draft: Draft, customers_df: DataFrame) -> DataFrame:
    """Move lines missing only a known customer's country from the reject report to `recovered_lines`.

    The remaining rejects are written back unchanged. Returns the lines recovered by this run, with the same
    column types as a workbook export, so they can be passed to an incremental load.
    """
    rejects_df = draft.read(REJECTS)
    with scratch_table(with_recovery_status(rejects_df, customers_df)) as flagged_df:
        remaining_df = flagged_df.filter("NOT recovered").select(*rejects_df.columns)
        recovered_df, _ = run_concurrently(
            draft.spark,
            partial(
                draft.append,
                RECOVERED_TABLE,
                flagged_df.filter("recovered").select("row_idx", *LINE_COLUMNS),
            ),
            partial(
                draft.replace, REJECTS, remaining_df, draft.table(REJECTS).file_format
            ),
        )
    return recovered_df
