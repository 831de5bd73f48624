"""Build, parse and analyze the reject report used to audit invalid invoice lines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import parse_iso_timestamp
from starmart.functions.numbers import is_finite, percent, to_number
from starmart.operators.joins import lookup_join
from starmart.operators.rows import (
    row_count_subquery,
    top_per_group,
    with_column_no_pushdown,
)
from starmart.quality.gate import (
    is_loadable,
    line_total,
    get_lineage_columns,
    get_rejected_lines,
)
from starmart.quality.rules import Rule
from starmart.schemas import GUEST_CUSTOMER_ID, HEADERS

REPORT_FORMAT = "csv"
REPORT_COLUMNS = ("error_text", "row_data")
DATA_COLUMNS = ("row_data", "raw_data")

# Label used in error messages for each field that can fail validation.
FIELD_LABELS = HEADERS | {"total_amount": "TotalAmount", "record": "Record"}

# Matches a letters-only line (the field), then an indented line with the code between its first "[type="
# and the next comma.
ERROR_PATTERN = r"(?<![^\n])([A-Za-z]++)\n  (?>[^\n]*?\[type=)([^,\n]*+),"
LINE_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def build_reject_report(
    lines: DataFrame, extra_rules: Sequence[Rule] = ()
) -> DataFrame:
    """Build one row per rejected line with its lineage, validation errors and data.

    `error_text` has a heading followed by two lines per error. `row_data` is a JSON object of the cleaned,
    typed values keyed by source header name, with null for unparseable values. `raw_data` holds the raw
    exported values in the same format.
    """
    heading = F.expr("concat(size(faults), ' fault(s) in invoice line')")
    rejected_df = get_rejected_lines(lines, extra_rules)
    source_columns = rejected_df.schema["exported"].dataType.names
    raw_values = F.struct(
        *[
            F.expr(f"exported.{name} AS {header}")
            for name, header in HEADERS.items()
            if name in source_columns
        ]
    )
    values = {name: F.col(name) for name in HEADERS}
    values |= {
        name: F.when(is_finite(values[name]), values[name])
        for name in ("quantity", "unit_price")
    }
    return rejected_df.select(
        *get_lineage_columns(lines),
        F.concat_ws("\n", heading, F.transform("faults", _format_error)).alias(
            "error_text"
        ),
        F.to_json(
            F.struct(*[values[name].alias(HEADERS[name]) for name in HEADERS]),
            LINE_JSON_OPTIONS,
        ).alias("row_data"),
        F.to_json(raw_values, LINE_JSON_OPTIONS).alias("raw_data"),
    )


def with_failed_fields(report: DataFrame) -> DataFrame:
    """Add `failed_fields`, a comma-separated list of the columns named in each error text."""
    label_to_column = {label: name for name, label in FIELD_LABELS.items()}
    fields = F.transform(
        _parse_error_text()["field"], lambda label: _map_name(label, label_to_column)
    )
    return report.withColumn("failed_fields", F.array_join(fields, ","))


def count_error_texts(report: DataFrame) -> DataFrame:
    """Count the occurrences of each non-null error text."""
    return (
        report.filter("error_text IS NOT NULL")
        .groupBy(F.col("error_text").alias("error"))
        .count()
    )


def error_distribution(report: DataFrame) -> DataFrame:
    """Return error text counts in descending order, each with the total number of rejected lines."""
    return (
        count_error_texts(report)
        .withColumn("total_bad_records", row_count_subquery(report))
        .orderBy(F.desc("count"), "error")
    )


def count_errors_by_field(report: DataFrame) -> DataFrame:
    """Count errors by field and code, ignoring input values. Texts with no parseable error count as `unknown`."""
    text_counts = (
        report.groupBy("error_text").count().withColumn("found", _parse_error_text())
    )
    unknown_error = F.expr("array(struct('unknown' AS field, 'unknown' AS code))")
    errors = text_counts.select(
        "count",
        F.inline(F.when(F.size("found") > 0, F.col("found")).otherwise(unknown_error)),
    )
    error_counts = errors.groupBy("field", "code").agg(F.sum("count").alias("faults"))
    return error_counts.withColumn(
        "share_pct", percent(F.col("faults"), row_count_subquery(report))
    )


def parse_row_data(report: DataFrame) -> DataFrame:
    """Parse `row_data` into eight typed columns and a `readable` flag. The columns are null if parsing fails."""
    # `from_json` ignores trailing content after the first value. Wrap the payload in an array with a sentinel
    # and require exactly two elements to verify that it is a single complete object.
    fields_ddl = ", ".join(f"{header}: string" for header in HEADERS.values())
    wrapped_json = F.concat(F.lit("["), "row_data", F.lit(',{"_end":""}]'))
    parsed_df = with_column_no_pushdown(
        report,
        "_pair",
        F.from_json(
            wrapped_json,
            f"array<struct<{fields_ddl}, _end: string>>",
            STRICT_JSON_OPTIONS,
        ),
    )
    unwrapped_df = parsed_df.withColumn(
        "_line",
        F.expr("IF(size(_pair) = 2 AND _pair[1]._end IS NOT NULL, _pair[0], NULL)"),
    )

    values = {name: F.col(f"_line.{header}") for name, header in HEADERS.items()}
    values |= {name: to_number(values[name]) for name in ("quantity", "unit_price")}
    values["invoice_date"] = parse_iso_timestamp(values["invoice_date"])
    return unwrapped_df.withColumns(
        {"readable": F.col("_line").isNotNull()} | values
    ).drop("_pair", "_line")


def with_customer_id(report: DataFrame) -> DataFrame:
    """Add `customer_id`, which is null unless the line is `readable` and the ID is a JSON string (not a number)."""
    id_variant = F.try_variant_get(
        F.try_parse_json("row_data"), f"$.{HEADERS['customer_id']}", "variant"
    )
    is_string = F.coalesce(F.schema_of_variant(id_variant) == "STRING", F.lit(True))
    return parse_row_data(report).select(
        *report.columns, F.when(is_string, F.col("customer_id")).alias("customer_id")
    )


def with_recovery_status(report: DataFrame, customers: DataFrame) -> DataFrame:
    """Apply `parse_row_data` and look up each customer's country.

    `recovered` is true if the line had no country and passes validation with the customer's.
    """
    lines = parse_row_data(report).withColumnRenamed("country", "stated_country")
    customer_countries = customers.filter(
        F.col("customer_id") != GUEST_CUSTOMER_ID
    ).select("customer_id", "country")
    enriched_df = lookup_join(
        lines, customer_countries, "customer_id", "left"
    ).withColumn("total_amount", line_total())
    return enriched_df.withColumn(
        "recovered", F.col("stated_country").isNull() & is_loadable()
    )


def sample_rejects(report: DataFrame, per_error: int = 20, seed: int = 0) -> DataFrame:
    """Sample up to `per_error` lines per error text, with each group's total line count as `group_size`.

    Rows are ranked by a seeded hash of the row index, so the sample depends on the seed but not on row order.
    """
    sampling_key = F.xxhash64(F.lit(seed), "row_idx")
    sampled_df = top_per_group(
        report, ["error_text"], [sampling_key, "row_idx"], per_error
    )
    group_sizes = report.groupBy("error_text").agg(F.count("*").alias("group_size"))
    return lookup_join(sampled_df, group_sizes, "error_text").select(
        "row_idx", *REPORT_COLUMNS, "group_size"
    )


def _format_error(fault: Column) -> Column:
    value = F.coalesce(
        F.regexp_replace(fault["value"], r"\p{Cntrl}", " "), F.lit("None")
    )
    field = _map_name(fault["field"], FIELD_LABELS)
    return F.format_string(
        "%s\n  %s [type=%s, input_value=%s]",
        field,
        fault["message"],
        fault["code"],
        value,
    )


def _map_name(name: Column, mapping: dict[str, str]) -> Column:
    return F.coalesce(
        F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))[name],
        name,
    )


def _parse_error_text() -> Column:
    """Parse `error_text` into an array of (field, code) structs."""
    fields, codes = (
        F.regexp_extract_all("error_text", F.lit(ERROR_PATTERN), group)
        for group in (1, 2)
    )
    return F.arrays_zip(fields.alias("field"), codes.alias("code"))
