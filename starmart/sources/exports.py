"""Locate and read the source export in a data folder."""

import posixpath

from pyspark.sql import DataFrame, SparkSession

from starmart.schemas import CSV_ARCHIVE, HEADERS, TEXT_EXPORT, WORKBOOK_EXPORT
from starmart.sources import csv_files
from starmart.sources.csv_files import CsvFiles
from starmart.sources.tables import SUFFIX, open_tables
from starmart.storage import files
from starmart.storage.warehouse import Snapshot


def read_preferred_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed workbook export, falling back to the text export."""
    return _read_first_available_export(
        open_tables(spark, data_dir), WORKBOOK_EXPORT, TEXT_EXPORT
    )


def read_text_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the text export table, falling back to parsing the folder's CSV files."""
    return _read_first_available_export(open_tables(spark, data_dir), TEXT_EXPORT)


def csv_exports(spark: SparkSession, data_dir: str) -> CsvFiles:
    """Read CSV exports from the archive table, falling back to the CSV files in the folder."""
    return _read_csv_files(open_tables(spark, data_dir))


def read_export_file(spark: SparkSession, path: str) -> DataFrame:
    """Read one CSV file, or one `.parquet` file with the same headers, adding a 0-based `row_idx` in file order."""
    if not files.is_file(spark, path):
        raise FileNotFoundError(f"There is no file {path}.")
    if not path.lower().endswith(SUFFIX):
        return csv_files.parse_invoice_lines(csv_files.from_file(spark, path)).drop(
            "file_name", "position"
        )
    df = spark.read.parquet(files.escape_glob(path))
    columns = [
        df[header].alias(name)
        for name, header in HEADERS.items()
        if header in df.columns
    ]
    return df.select(
        df.metadataColumn("_metadata")["row_index"].alias("row_idx"), *columns
    )


def _read_first_available_export(snapshot: Snapshot, *names: str) -> DataFrame:
    for name in names:
        if name in snapshot:
            return snapshot.read(name)
    return csv_files.parse_invoice_lines(_read_csv_files(snapshot, *names))


def _read_csv_files(snapshot: Snapshot, *checked_tables: str) -> CsvFiles:
    if CSV_ARCHIVE in snapshot:
        return csv_files.from_texts(snapshot.read(CSV_ARCHIVE))
    if files.glob_last_name(
        snapshot.spark, posixpath.join(snapshot.root, csv_files.FILE_PATTERN)
    ):
        return csv_files.from_folder(snapshot.spark, snapshot.root)
    expected = ", ".join(name + SUFFIX for name in (*checked_tables, CSV_ARCHIVE))
    raise FileNotFoundError(
        f"{snapshot.root} holds no export: neither {expected} nor any CSV file."
    )
