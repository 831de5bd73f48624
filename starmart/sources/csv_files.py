"""Read CSV exports whose columns vary by file. Each file is parsed as strings using its own header."""

from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.csv_text import (
    split_cells,
    extract_header,
    split_records,
    unquoted,
)
from starmart.functions.text import null_if_missing
from starmart.operators.joins import lookup_join
from starmart.operators.numbering import with_row_index
from starmart.schemas import HEADERS, OPTIONAL_COLUMNS
from starmart.sources.csv_splits import assemble_records
from starmart.storage.files import escape_glob
from starmart.storage.scratch import checkpointed

FILE_PATTERN = "*.[cC][sS][vV]"
MAX_BROADCAST_FILES = 500_000
OFFSETS = pa.schema({"file_name": pa.string(), "earlier": pa.int64()})


@dataclass(frozen=True)
class CsvFiles:
    """A set of CSV files, split into headers and records.

    `headers` has one row per file: `file_name` and its column `names`. `records` has one row per data
    record: `file_name`, a 1-based `position`, the raw `record` text, and the file's column `layout`.
    """

    headers: DataFrame
    records: DataFrame


def from_texts(texts: DataFrame) -> CsvFiles:
    """Parse CSV files from a DataFrame with `file_name` and `content` columns."""
    content = F.col("content")
    files_df = _with_header_names(texts.withColumn("header", extract_header(content)))
    records_df = files_df.select("file_name", "content", _header_layout()).select(
        "file_name",
        "layout",
        F.posexplode(split_records(content)).alias("position", "record"),
    )
    return CsvFiles(
        files_df.select("file_name", "names"), records_df.filter("position > 0")
    )


def from_folder(spark: SparkSession, folder: str) -> CsvFiles:
    """Read the UTF-8 `.csv` files in a folder, skipping hidden files (names starting with `.` or `_`)."""
    return _from_scan(
        spark.read.text(folder, lineSep="\n", pathGlobFilter=FILE_PATTERN)
    )


def from_file(spark: SparkSession, path: str) -> CsvFiles:
    """Read a single UTF-8 CSV file, regardless of its extension."""
    return _from_scan(spark.read.text(escape_glob(path), lineSep="\n"))


def parse_invoice_lines(files: CsvFiles) -> DataFrame:
    """Parse records into the eight declared string columns, with a 0-based `row_idx` by file name and position.

    Absent cells and missing-value markers become null. A record with more cells than its header is flagged
    `malformed`, and all its cells are set to null because they cannot be reliably mapped to columns.
    """
    cells_df = _with_row_idx(files.records).withColumn(
        "cells", split_cells(F.col("record"))
    )
    malformed = F.expr("size(cells) > layout.width")
    raw_df = cells_df.withColumns(
        {
            name: F.when(~malformed, F.expr(f"get(cells, layout.{name})"))
            for name in HEADERS
        }
    )
    unquoted_df = raw_df.withColumns({name: unquoted(F.col(name)) for name in HEADERS})
    columns = [null_if_missing(F.col(name)).alias(name) for name in HEADERS]
    return unquoted_df.select(
        "row_idx", "file_name", "position", *columns, malformed.alias("malformed")
    )


def build_header_report(files: CsvFiles) -> DataFrame:
    """Report each file's missing and unknown columns, and whether it has all the columns required to load."""
    declared = F.lit(list(HEADERS.values()))
    required = F.lit(
        [header for name, header in HEADERS.items() if name not in OPTIONAL_COLUMNS]
    )
    return files.headers.select(
        "file_name",
        F.array_join(F.array_except(declared, "names"), ",").alias("absent_columns"),
        F.array_join(
            F.filter("names", lambda name: ~F.array_contains(declared, name)), ","
        ).alias("unknown_columns"),
        (F.size(F.array_except(required, "names")) == 0).alias("loadable"),
    )


def _from_scan(scan_df: DataFrame) -> CsvFiles:
    """Build `CsvFiles` from a text scan. Files of any size are read the same way, in parallel by input split."""
    file_name = _extract_file_name(F.col("_metadata.file_path"))
    split = F.col("_metadata.file_block_start").alias("split")
    records_df = assemble_records(
        scan_df.select(file_name, split, F.col("value").alias("line"))
    )
    # Empty files produce no rows, so they only appear in Spark's file listing.
    paths = scan_df.inputFiles()
    paths_df = scan_df.sparkSession.createDataFrame(
        pa.table({"path": pa.array(paths, pa.string())})
    )
    raw_headers_df = records_df.filter("position = 0").selectExpr(
        "file_name", "record AS header"
    )
    files_df = paths_df.select(_extract_file_name(F.col("path"))).join(
        raw_headers_df, "file_name", "left"
    )
    headers_df = checkpointed(_with_header_names(files_df).drop("header"))
    layouts_df = headers_df.select("file_name", _header_layout())
    layouts_df = (
        F.broadcast(layouts_df) if len(paths) <= MAX_BROADCAST_FILES else layouts_df
    )
    return CsvFiles(
        headers_df,
        lookup_join(records_df.filter("position > 0"), layouts_df, "file_name", "left"),
    )


def _with_row_idx(records_df: DataFrame) -> DataFrame:
    """Add `row_idx` from per-file offsets, falling back to a global sort above `MAX_BROADCAST_FILES` files."""
    counts = sorted(
        records_df.groupBy("file_name")
        .agg(F.max("position"))
        .take(MAX_BROADCAST_FILES + 1)
    )
    if len(counts) > MAX_BROADCAST_FILES:
        return with_row_index(records_df, ["file_name", "position"], "row_idx")
    offsets = accumulate((count for _, count in counts), initial=0)
    rows = [
        {"file_name": name, "earlier": offset}
        for (name, _), offset in zip(counts, offsets, strict=False)
    ]
    offsets_df = F.broadcast(
        records_df.sparkSession.createDataFrame(pa.Table.from_pylist(rows, OFFSETS))
    )
    return lookup_join(records_df, offsets_df, "file_name", "left").withColumn(
        "row_idx", F.expr("earlier + position - 1")
    )


def _extract_file_name(uri: Column) -> Column:
    escaped = F.replace(F.substring_index(uri, "/", -1), F.lit("+"), F.lit("%2B"))
    return F.url_decode(escaped).alias("file_name")


def _with_header_names(files_df: DataFrame) -> DataFrame:
    return files_df.withColumn(
        "names",
        F.coalesce(F.transform(split_cells(F.col("header")), unquoted), F.array()),
    )


def _header_layout() -> Column:
    """Build a struct of the header's cell count and the index of each declared column (-1 if missing)."""
    indexes = [
        F.expr(f"int(array_position(names, '{header}')) - 1 AS {name}")
        for name, header in HEADERS.items()
    ]
    return F.struct(F.size("names").alias("width"), *indexes).alias("layout")
