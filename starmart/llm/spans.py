"""Text span replacement in Spark SQL. Byte offsets keep the cost linear in the text length."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import lookup_join
from starmart.operators.rows import with_column_no_pushdown


def replace_document_spans(
    docs: DataFrame, join_key: Column, edits: DataFrame, replacement: str
) -> DataFrame:
    """Look up each document's `spans` in `edits` by `join_key` and replace them in `text`, preserving all columns."""
    joined = lookup_join(
        docs.select(F.struct("*").alias("doc"), join_key.alias("key")),
        edits,
        "key",
        "left",
    )
    with_bytes = with_column_no_pushdown(
        joined, "bytes", F.col("doc.text").cast("string").cast("binary")
    )
    return with_bytes.select(
        F.col("doc")
        .withField("text", replace_spans("bytes", "spans", replacement))
        .alias("doc")
    ).select("doc.*")


def replace_spans(bytes_col: str, spans_col: str, replacement: str) -> Column:
    """Replace each run of overlapping [`first_byte`, `end_byte`) spans with a single `replacement`.

    A null span array leaves the text unchanged. With starts and ends sorted independently, a byte is outside
    all spans if it lies between the n-th end and the (n+1)-th start.
    """
    gap_starts = F.array_prepend(
        F.sort_array(F.col(spans_col)["end_byte"]).cast("array<int>"), 0
    )
    gap_ends = F.array_append(
        F.sort_array(F.col(spans_col)["first_byte"]).cast("array<int>"),
        F.length(bytes_col),
    )
    gaps = F.zip_with(
        gap_starts,
        gap_ends,
        lambda start, end: F.struct(start.alias("start"), (end - start).alias("size")),
    )
    segments = F.transform(
        F.filter(gaps, lambda gap: gap["size"] >= 0),
        lambda gap: F.substring(bytes_col, gap["start"] + 1, gap["size"]).cast(
            "string"
        ),
    )
    return F.coalesce(
        F.array_join(segments, replacement), F.col(bytes_col).cast("string")
    )
