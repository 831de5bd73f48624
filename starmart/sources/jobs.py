"""Jobs that read and write files for exchange with other systems."""

from pyspark.sql import DataFrame, SparkSession

from starmart.functions.records import to_json_compatible
from starmart.schemas import FACTS, STAGED
from starmart.sources import csv_files
from starmart.sources.exports import csv_exports
from starmart.sources.tables import read_table, open_target_warehouse


def scan_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read CSV exports into the eight declared string columns, indexed in source order."""
    return csv_files.parse_invoice_lines(csv_exports(spark, data_dir)).drop("position")


def check_export_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate CSV headers before a load, reporting missing and unknown columns for each file."""
    return csv_files.build_header_report(csv_exports(spark, data_dir))


def export_json_records(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write the staged transactions as strict JSON Lines and read them back."""
    records_df = to_json_compatible(read_table(spark, data_dir, STAGED[FACTS]))
    return open_target_warehouse(spark, target_dir).publish(
        "transaction_records", records_df, "json"
    )
