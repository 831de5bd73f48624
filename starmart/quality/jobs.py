"""Data quality jobs for exports, staged batches, warehouse tables and the reject report."""

from pyspark.sql import DataFrame, SparkSession

from starmart.quality import audits, cleaning, constraints, profiles, rejects
from starmart.quality.gate import (
    get_accepted_lines,
    validate_lines,
    count_validation_results,
    get_validation_errors,
)
from starmart.schemas import CUSTOMERS, FACTS, PRODUCTS, REJECTS, STAR_TABLES
from starmart.sources.exports import read_preferred_export, read_text_export
from starmart.sources.tables import (
    open_tables,
    read_staged_batch,
    read_table,
    open_target_warehouse,
)


def normalize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize null markers, whitespace, key casing and guest customer IDs in the export's string columns."""
    return cleaning.normalize_lines(read_text_export(spark, data_dir))


def coerce_line_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the quantity, price and date of every exported line. Unparseable values become null."""
    return cleaning.coerce_line_types(read_text_export(spark, data_dir))


def gate_line_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the validation errors of every exported line with their field, code and raw value."""
    return get_validation_errors(read_text_export(spark, data_dir))


def gate_accepted_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the valid exported lines with warehouse column names and types, without writing anything."""
    return get_accepted_lines(read_text_export(spark, data_dir))


def gate_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the exported lines that a load would accept and reject, without writing anything."""
    return count_validation_results(validate_lines(read_text_export(spark, data_dir)))


def workbook_fault_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the workbook's validation errors by field and code."""
    return profiles.count_validation_errors(read_preferred_export(spark, data_dir))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each text export column: missing, blank, padded and distinct value counts, and maximum length."""
    return profiles.profile_columns(read_text_export(spark, data_dir))


def monthly_gate_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the text export's validation pass rate by month and country to help locate bad data."""
    return profiles.compute_monthly_quality(read_text_export(spark, data_dir))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate lines in the export that would double-count revenue."""
    return profiles.find_duplicate_lines(read_text_export(spark, data_dir))


def late_line_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile late-arriving lines by days of delay to estimate when a period's revenue is final."""
    return profiles.profile_late_arrivals(
        get_accepted_lines(read_preferred_export(spark, data_dir))
    )


def dimension_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers and products whose lines have conflicting dimension attribute values."""
    return profiles.find_dimension_conflicts(
        get_accepted_lines(read_preferred_export(spark, data_dir))
    )


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate primary keys within the staged batch."""
    return constraints.find_duplicate_keys(
        read_staged_batch(open_tables(spark, data_dir))
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in every required column of the staged batch."""
    return constraints.count_required_nulls(
        read_staged_batch(open_tables(spark, data_dir))
    )


def check_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged values that exceed the length or numeric range of their warehouse columns."""
    return constraints.find_oversized_values(
        read_staged_batch(open_tables(spark, data_dir))
    )


def check_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged transactions whose customer or product is neither stored nor staged."""
    tables = open_tables(spark, data_dir)
    return constraints.find_orphan_keys(
        read_staged_batch(tables),
        {name: tables.read(name) for name in (CUSTOMERS, PRODUCTS)},
    )


def check_warehouse_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each primary key, not-null and foreign key constraint in the warehouse tables."""
    tables = open_tables(spark, data_dir)
    return constraints.build_integrity_report(
        {name: tables.read(name) for name in STAR_TABLES}
    )


def double_booked_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each month's loaded revenue comes from duplicate transactions."""
    return audits.summarize_duplicate_transactions(read_table(spark, data_dir, FACTS))


def invoice_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the gaps in the loaded invoice number sequences."""
    return audits.find_invoice_number_gaps(read_table(spark, data_dir, FACTS))


def write_reject_report(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Overwrite the CSV reject report with the lines that fail validation, then read it back and return it."""
    report = rejects.build_reject_report(read_text_export(spark, data_dir))
    published_report = open_target_warehouse(spark, target_dir).publish(
        REJECTS, report, rejects.REPORT_FORMAT
    )
    enriched_report = rejects.with_failed_fields(published_report)
    return enriched_report.selectExpr(
        "row_idx", "failed_fields", "error_text", "raw_data AS row_data"
    )


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected lines per error text. If no report exists, raise an error saying a load must run first."""
    return rejects.error_distribution(read_table(spark, data_dir, REJECTS))


def reject_faults_by_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the validation errors in the reject report by field and code."""
    return rejects.count_errors_by_field(read_table(spark, data_dir, REJECTS))


def unpack_reject_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the JSON payload of each rejected line into typed columns."""
    report = read_table(spark, data_dir, REJECTS).select("row_idx", "row_data")
    return rejects.parse_row_data(report).drop("row_data")


def sample_rejects_for_audit(
    spark: SparkSession, data_dir: str, per_error: int = 20, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of rejected lines, stratified by error text."""
    return rejects.sample_rejects(read_table(spark, data_dir, REJECTS), per_error, seed)
