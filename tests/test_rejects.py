"""Tests for writing and auditing the reject report."""

import json
from collections import Counter, defaultdict
from math import sqrt
from statistics import mean

import pytest

from starmart.quality import equivalent_sql, jobs, rejects
from starmart.schemas import HEADERS, REJECTS
from starmart.storage.warehouse import MissingTableError
from tests.support import create_df, run_sql, collect_sorted_tuples


def test_reject_report_includes_all_validation_errors_and_raw_values(
    spark, awkward_dir, warehouse
):
    errors = run_sql(awkward_dir, equivalent_sql.GATE_LINE_FAULTS).to_pylist()
    raw_lines = {
        line["row_idx"]: line
        for line in run_sql(awkward_dir, "FROM raw_lines").to_pylist()
    }
    failed_fields = defaultdict(list)
    for error in sorted(
        errors, key=lambda error: [*HEADERS, "total_amount"].index(error["field"])
    ):
        failed_fields[error["row_idx"]].append(error["field"])

    report_df = jobs.write_reject_report(spark, awkward_dir, warehouse.root)
    assert collect_sorted_tuples(report_df, "row_idx", "failed_fields") == sorted(
        (n, ",".join(names)) for n, names in failed_fields.items()
    )
    for row in report_df.collect():
        assert json.loads(row.row_data) == {
            header: raw_lines[row.row_idx][name] for name, header in HEADERS.items()
        }

    error_counts = Counter(
        (rejects.FIELD_LABELS[error["field"]], error["code"]) for error in errors
    )
    actual = collect_sorted_tuples(
        jobs.reject_faults_by_field(spark, warehouse.root), "field", "code", "faults"
    )
    assert actual == sorted((*error, count) for error, count in error_counts.items())


def test_data_quality_report_raises_before_first_load(spark, tmp_path):
    with pytest.raises(MissingTableError, match="run the load first"):
        jobs.data_quality_report(spark, str(tmp_path))


def test_audit_sample_is_stratified_deterministic_and_unbiased(spark):
    group_sizes = {None: 300, "": 20, "rare": 1} | {
        f"error {n}": 100 for n in range(20)
    }
    error_texts = [text for text, size in group_sizes.items() for _ in range(size)]
    rows = [
        {"row_idx": n, "error_text": text, "row_data": f"data {n}"}
        for n, text in enumerate(error_texts)
    ]
    sample = collect_sorted_tuples(
        rejects.sample_rejects(create_df(spark, REJECTS, rows))
    )

    assert Counter(text for _, text, _, _ in set(sample)) == {
        text: min(size, 20) for text, size in group_sizes.items()
    }
    assert all(
        (text, data, size) == (error_texts[n], f"data {n}", group_sizes[text])
        for n, text, data, size in sample
    )
    assert sample == collect_sorted_tuples(
        rejects.sample_rejects(create_df(spark, REJECTS, rows[::-1]).repartition(3))
    )
    assert sample != collect_sorted_tuples(
        rejects.sample_rejects(create_df(spark, REJECTS, rows), seed=1)
    )
    relative_positions = [
        (n - error_texts.index(text) + 0.5) / size
        for n, text, _, size in sample
        if size > 20
    ]
    assert abs(mean(relative_positions) - 0.5) < 1.2 / sqrt(len(relative_positions))
