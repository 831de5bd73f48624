"""Load CSV files with strict date validation: one unparseable date rejects the entire file."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import parse_export_timestamp
from starmart.functions.text import trim_whitespace
from starmart.operators.joins import lookup_join
from starmart.plans.intake import RefusedExportError
from starmart.plans.refresh import full_refresh
from starmart.quality.cleaning import with_iso_dates
from starmart.schemas import FACT_TIME_COLUMN
from starmart.sources.csv_files import CsvFiles, parse_invoice_lines
from starmart.storage.scratch import checkpointed, scratch_space
from starmart.storage.warehouse import Warehouse

STOPPED_FILES_TABLE = "stopped_files"


def load_with_strict_dates(
    files: CsvFiles,
    warehouse: Warehouse,
    date_formats: Sequence[str],
    fail_on_bad_date: bool = False,
) -> DataFrame:
    """Rebuild the warehouse from the files whose non-null dates all parse, and return a per-file summary.

    `stopped_files`, published with the star schema, holds the position and text of each rejected file's first
    unparseable date. With `fail_on_bad_date`, any such date raises `RefusedExportError` before a table is written.
    """
    is_bad_date = F.isnotnull("invoice_date") & F.isnull(
        parse_export_timestamp(trim_whitespace(F.col("invoice_date")))
    )
    first_bad_date = F.min(
        F.when(is_bad_date, F.struct("position", "invoice_date"))
    ).alias("first_bad")
    with scratch_space(warehouse.spark) as materialize:
        lines_df = materialize(with_iso_dates(parse_invoice_lines(files), date_formats))
        count_exprs = [
            F.count("*").alias("records"),
            F.count_if(is_bad_date).alias("bad_dates"),
        ]
        file_stats_df = checkpointed(
            lines_df.groupBy("file_name").agg(*count_exprs, first_bad_date)
        )
        rejected_files_df = materialize(
            file_stats_df.filter("bad_dates > 0").select(
                "file_name", "bad_dates", "first_bad.*"
            )
        )
        if fail_on_bad_date and (
            bad_record := rejected_files_df.orderBy("file_name").first()
        ):
            raise RefusedExportError(
                f"Record {bad_record.position} of {bad_record.file_name} has the date {bad_record.invoice_date!r}."
            )
        export_df = lookup_join(
            lines_df, rejected_files_df.select("file_name"), "file_name", "left_anti"
        )
        facts = full_refresh(
            export_df,
            warehouse,
            further_tables={STOPPED_FILES_TABLE: rejected_files_df},
        ).loaded

    load_stats_df = facts.groupBy("file_name").agg(
        F.count("*").alias("loaded"), F.max(FACT_TIME_COLUMN).alias("last_date")
    )
    joined_df = (
        files.headers.select("file_name")
        .join(file_stats_df, "file_name", "left")
        .join(load_stats_df, "file_name", "left")
    )
    summary_df = joined_df.fillna(0, ["records", "bad_dates", "loaded"])
    return summary_df.selectExpr(
        "file_name",
        "records",
        "bad_dates",
        "bad_dates > 0 AS stopped",
        "loaded",
        "last_date",
    )
