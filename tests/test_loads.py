"""Tests for the warehouse state after loads, including interrupted and repeated runs."""

import csv
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starmart.plans import jobs
from starmart.plans.appends import validate_and_append
from starmart.plans.increments import load_increment, next_transaction_number
from starmart.plans.restatements import merge_changed_values, build_restatement_report
from starmart.plans.staging import get_quarantine_table_name
from starmart.plans.upserts import upsert
from starmart.quality.jobs import unpack_reject_records, write_reject_report
from starmart.schemas import (
    CUSTOMERS,
    FACT_COLUMNS,
    FACTS,
    PRODUCTS,
    REJECTS,
    STAGED,
    TEXT_EXPORT,
)
from starmart.storage.warehouse import Warehouse
from tests.awkward_rows import CSV_RECORD
from tests.support import (
    HEADER,
    fact,
    create_df,
    staged_fact,
    text_line,
    collect_sorted_tuples,
)

LOADED_AT = datetime(2020, 1, 1)
QUARANTINE = get_quarantine_table_name(FACTS)
LINES = [
    text_line(9, country="Suden", description="Cup"),
    text_line(1, country="Osten", quantity="-1"),
    text_line(2, description=None),
    text_line(5, customer_id=None, stock_code="p2", invoice_date="1/1/2024 0:00"),
]


@pytest.fixture
def export(spark):
    return create_df(spark, TEXT_EXPORT, LINES)


@pytest.fixture
def live(spark, warehouse):
    """A warehouse with one customer, one product and a transaction in each of three months."""
    facts = [fact(month, time=f"2023-0{month}-04") for month in (1, 2, 3)]
    customer = {"customer_id": "C1", "country": "Westen", "created_at": LOADED_AT}
    with warehouse.change() as txn:
        txn.replace(FACTS, create_df(spark, FACTS, facts), by_month="transaction_date")
        txn.replace(CUSTOMERS, create_df(spark, CUSTOMERS, [customer]))
        txn.replace(
            PRODUCTS,
            create_df(spark, PRODUCTS, [{"stock_code": "P1", "created_at": LOADED_AT}]),
        )
    return warehouse


def test_csv_folder_load_preserves_file_order_and_records_reject_location(
    spark, tmp_path, warehouse
):
    (tmp_path / "b.csv").write_text(f"{HEADER}\n2{CSV_RECORD}\n{CSV_RECORD},surplus\n")
    (tmp_path / "a.csv").write_text(f"{HEADER}\n{CSV_RECORD}\n")
    (tmp_path / "c.csv").write_text("")
    summary_df = jobs.csv_folder_load(spark, str(tmp_path), warehouse.root)
    assert collect_sorted_tuples(summary_df) == [
        ("a.csv", 1, 1, 0, 3),
        ("b.csv", 2, 1, 1, 3),
        ("c.csv", 0, 0, 0, 0),
    ]
    assert collect_sorted_tuples(
        warehouse.read(FACTS), "transaction_id", "invoice_no"
    ) == [("TXN_0", "1"), ("TXN_1", "21")]
    (reject,) = warehouse.read(REJECTS).collect()
    assert (reject.file_name, reject.position) == (
        "b.csv",
        2,
    ) and "surplus_cells" in reject.error_text


def test_next_transaction_number_does_not_scan_earlier_increments(export, live):
    load_increment(export, live)
    existing_df = live.read(FACTS)
    with live.change() as txn:
        txn.append(
            FACTS, existing_df.limit(1).withColumn("transaction_id", F.lit("TXN_40"))
        )
    # The older files are corrupted on purpose, so that reading any of them fails.
    for uri in existing_df.inputFiles():
        Path.from_uri(uri).write_bytes(b"no longer Parquet")
    after_increment, after_append = map(live.snapshot, live.versions()[-2:])
    assert (
        next_transaction_number(live, after_increment),
        next_transaction_number(live, after_append),
    ) == (7, 41)


def test_repeated_append_does_not_duplicate_facts(spark, live, as_if_large):
    rows = [
        staged_fact(1, 1, 9.0),
        staged_fact(2, 4, stock_code="P9"),
        staged_fact(3, 4, 1.005),
        staged_fact(4, 4),
    ]
    for third_row_outcome in ("loaded", "duplicate_key"):
        with live.change() as txn:
            outcomes = collect_sorted_tuples(
                validate_and_append(txn, create_df(spark, STAGED[FACTS], rows)),
                "staged_row",
                "outcome",
            )
        assert outcomes == [
            (1, "duplicate_key"),
            (2, "unknown_key"),
            (3, third_row_outcome),
            (4, "duplicate_key"),
        ]
        assert collect_sorted_tuples(live.read(FACTS), "total_amount") == [
            (Decimal("1.01"),),
            (3,),
            (3,),
            (3,),
        ]
    assert live.read(QUARANTINE).count() == 7
    assert live.read(FACTS).columns == list(FACT_COLUMNS)


def test_upsert_is_idempotent(spark, live, as_if_large):
    rows = [
        staged_fact(1, 3, 7.0),
        staged_fact(2, 3, customer_id=None),
        staged_fact(3, 3, 1e9),
        staged_fact(4, 4),
    ]
    for expected in (["kept", "kept", "updated", "inserted"], ["kept"] * 4):
        with live.change() as txn:
            merged_df = upsert(txn, FACTS, create_df(spark, STAGED[FACTS], rows))
        assert [
            action
            for _, action in collect_sorted_tuples(
                merged_df, "transaction_id", "action"
            )
        ] == expected
        assert collect_sorted_tuples(live.read(FACTS))[2] == tuple(
            fact(3, customer_id=None).values()
        )
    assert collect_sorted_tuples(live.read(QUARANTINE), "staged_row", "outcome") == [
        (3, "capacity")
    ]
    assert all(live.snapshot().table(FACTS).folders.values())


def test_dimension_upsert_preserves_created_at_for_existing_keys(spark, live):
    rows = [
        {"staged_row": n, "customer_id": f"C{n}", "country": "Suden"} for n in (1, 2)
    ]
    with live.change() as txn:
        upsert(txn, CUSTOMERS, create_df(spark, STAGED[CUSTOMERS], rows))
    updated_row, inserted_row = collect_sorted_tuples(live.read(CUSTOMERS))
    assert updated_row == ("C1", "Suden", LOADED_AT) and inserted_row[2] > LOADED_AT


def test_restatement_skips_unchanged_partitions_and_can_empty_a_partition(
    spark, live, as_if_large
):
    before = live.snapshot()
    rows = [staged_fact(1, 1, 5.0, "2023-02-10"), staged_fact(2, 3)]
    with live.change() as txn:
        months = merge_changed_values(txn, create_df(spark, STAGED[FACTS], rows))
    after = live.snapshot()
    assert collect_sorted_tuples(build_restatement_report(before, after, months)) == [
        ("2023-01", 1, 3, 0, 0),
        ("2023-02", 1, 3, 2, 8),
    ]
    assert (
        after.read(FACTS, ["2023-03"]).inputFiles()
        == before.read(FACTS, ["2023-03"]).inputFiles()
    )
    assert after.read(FACTS, ["2023-01"]).count() == 0


def test_single_row_upsert_rewrites_one_file_without_report_columns(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "a 100% odd name"))
    files_before = set(
        warehouse.publish(
            FACTS, create_df(spark, FACTS, list(map(fact, range(40)))).repartition(4)
        ).inputFiles()
    )
    with warehouse.change() as txn:
        upsert(txn, FACTS, create_df(spark, STAGED[FACTS], [staged_fact(1, 7, 5.0)]))
    files_after = set(warehouse.read(FACTS).inputFiles())
    assert len(files_before - files_after) == 1 and len(files_before & files_after) == 3
    assert {
        tuple(pq.read_schema(path).names)
        for path in tmp_path.rglob(f"{FACTS}/*/part-*")
    } == {FACT_COLUMNS}
    assert collect_sorted_tuples(warehouse.read(FACTS), "total_amount") == [
        (3,)
    ] * 39 + [(5,)]
