"""Tests that streaming feeds reach the same final state regardless of batching, row order and failures."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from starmart.plans.equivalent_sql import WITH_MERGED_TRANSACTIONS
from starmart.plans.staging import get_quarantine_table_name
from starmart.schemas import (
    CUSTOMERS,
    FACTS,
    LINE_COLUMNS,
    PRODUCTS,
    REJECTS,
    STAGED,
    TEXT_EXPORT,
    WORKBOOK_EXPORT,
)
from starmart.sources.tables import stream_table
from starmart.storage.warehouse import Draft
from starmart.streaming import equivalent_sql, feeds, jobs
from starmart.streaming.sink import LARGE_STATE_SETTINGS, Feed
from tests.support import (
    create_arrow_table,
    assert_tables_equal,
    fact,
    create_df,
    run_sql,
    sheet_line,
    text_line,
    collect_sorted_tuples,
)


@pytest.fixture
def run_with_outages(spark, awkward_dir, tmp_path, warehouse, monkeypatch):
    """Run a job on two input batches, failing the first batch once before publishing and once right after."""
    original_publish = Draft.publish

    def run(job, streaming_tables, static_tables=()):
        tables = {
            name: pq.read_table(Path(awkward_dir, f"{name}.parquet"))
            for name in (*streaming_tables, *static_tables)
        }
        pending_outages = ["before", "after"]

        def failing_publish(draft):
            outage = pending_outages.pop(0) if pending_outages and draft.marks else None
            if outage != "before":
                original_publish(draft)
            if outage:
                raise OSError("outage")

        monkeypatch.setattr(Draft, "publish", failing_publish)
        for name, table in tables.items():
            write_stream_batch(
                tmp_path,
                name,
                0,
                table[: len(table) // 2] if name in streaming_tables else table,
            )
        while pending_outages:
            with pytest.raises(StreamingQueryException, match="outage"):
                job(spark, str(tmp_path), warehouse.root)
        for name in streaming_tables:
            write_stream_batch(
                tmp_path, name, 1, tables[name][len(tables[name]) // 2 :]
            )
        return job(spark, str(tmp_path), warehouse.root)

    return run


def write_stream_batch(input_dir, table_name, batch_id, table):
    Path(input_dir, f"{table_name}.parquet").mkdir(exist_ok=True)
    pq.write_table(
        table, Path(input_dir, f"{table_name}.parquet", f"{batch_id}.parquet")
    )


@pytest.mark.parametrize(
    ("job", "streamed", "fixed"),
    [
        (jobs.stream_gate_load, [TEXT_EXPORT], []),
        (jobs.stream_daily_quality_alerts, [TEXT_EXPORT], []),
        (jobs.stream_monthly_revenue, [WORKBOOK_EXPORT], []),
        (jobs.stream_dim_products, [WORKBOOK_EXPORT], []),
        (jobs.stream_top_customers, [FACTS], [CUSTOMERS]),
        (jobs.stream_load_metrics, [FACTS, REJECTS], []),
    ],
)
def test_feed_recovers_from_outages(
    run_with_outages, awkward_dir, job, streamed, fixed
):
    expected = run_sql(awkward_dir, getattr(equivalent_sql, job.__name__.upper()))
    assert_tables_equal(run_with_outages(job, streamed, fixed).toArrow(), expected)


def test_upserts_recover_from_outages_and_quarantine_each_invalid_row_once(
    run_with_outages, awkward_dir, warehouse
):
    facts_df = run_with_outages(
        jobs.stream_upsert_transactions, [STAGED[FACTS]], [FACTS]
    )
    assert_tables_equal(
        facts_df.toArrow(),
        run_sql(awkward_dir, equivalent_sql.STREAM_UPSERT_TRANSACTIONS),
    )
    invalid_rows_sql = f"{WITH_MERGED_TRANSACTIONS} SELECT staged_row, fault AS outcome FROM checked WHERE fault IS NOT NULL"
    quarantined_df = warehouse.read(get_quarantine_table_name(FACTS)).select(
        "staged_row", "outcome"
    )
    assert_tables_equal(
        quarantined_df.toArrow(), run_sql(awkward_dir, invalid_rows_sql)
    )


def test_deduplicates_lines_across_restarts(spark, run_with_outages, awkward_dir):
    deduplicated = run_with_outages(
        jobs.stream_drop_repeated_lines, [TEXT_EXPORT]
    ).toArrow()
    expected = run_sql(
        awkward_dir, "SELECT DISTINCT * EXCLUDE (row_idx) FROM raw_lines"
    )
    assert_tables_equal(deduplicated.select(LINE_COLUMNS), expected)
    lines_by_idx = {
        line["row_idx"]: line
        for line in run_sql(awkward_dir, "FROM raw_lines").to_pylist()
    }
    assert all(
        line == lines_by_idx[line["row_idx"]] for line in deduplicated.to_pylist()
    )
    assert all(
        spark.conf.get(setting, None) is None for setting in LARGE_STATE_SETTINGS
    )


def test_feed_with_lost_checkpoint_fails_instead_of_reprocessing(
    spark, small_dir, tmp_path, warehouse
):
    jobs.stream_gate_load(spark, small_dir, warehouse.root)
    restored_dir = shutil.copytree(
        warehouse.root,
        tmp_path / "restored",
        ignore=shutil.ignore_patterns("_progress"),
    )
    with pytest.raises(
        StreamingQueryException, match="progress of feed gated_lines is lost"
    ):
        jobs.stream_gate_load(spark, small_dir, str(restored_dir))


def test_running_feed_raises_alert_and_later_batches_clear_it(
    spark, tmp_path, warehouse
):
    def make_lines(start, count):
        return create_arrow_table(
            TEXT_EXPORT,
            [text_line(n, quantity=str(n - 1)) for n in range(start, start + count)],
        )

    write_stream_batch(tmp_path, TEXT_EXPORT, 0, make_lines(0, 20))
    query = feeds.build_daily_quality_feed(
        stream_table(spark, str(tmp_path), TEXT_EXPORT)
    ).start(warehouse)
    try:
        query.processAllAvailable()
        assert collect_sorted_tuples(
            warehouse.read(feeds.DAILY_QUALITY), "lines", "rejected", "alert"
        ) == [(20, 2, True)]
    finally:
        query.stop()
    write_stream_batch(tmp_path, TEXT_EXPORT, 1, make_lines(20, 10))
    write_stream_batch(tmp_path, TEXT_EXPORT, 2, make_lines(30, 10))
    snapshot = feeds.build_daily_quality_feed(
        stream_table(spark, str(tmp_path), TEXT_EXPORT, files_per_batch=1)
    ).catch_up(warehouse)
    assert snapshot.version == 3
    assert collect_sorted_tuples(
        snapshot.read(feeds.DAILY_QUALITY), "lines", "rejected", "alert"
    ) == [(40, 2, False)]


def test_top_customers_writes_only_changed_customers_and_reranks_after_refund(
    spark, tmp_path, warehouse
):
    customers_df = create_df(
        spark, CUSTOMERS, [{"customer_id": f"C{n}"} for n in range(5)]
    )
    batches = [
        [fact(n, f"{n}.00", customer_id=f"C{n}") for n in range(5)],
        [fact(5, "9.00")],
        [fact(6, "-9.00")],
    ]
    for batch_id, (rows, expected) in enumerate(
        zip(batches, [["C4", "C3"], ["C1", "C4"], ["C4", "C3"]], strict=True)
    ):
        write_stream_batch(tmp_path, FACTS, batch_id, create_arrow_table(FACTS, rows))
        snapshot = (
            feeds.top_customers(customers_df, k=2)
            .feed(spark, str(tmp_path))
            .catch_up(warehouse)
        )
        assert [
            key
            for _, key in collect_sorted_tuples(
                snapshot.read(feeds.TOP_CUSTOMERS), "rank", "customer_id"
            )
        ] == expected
        assert snapshot.read(feeds.CUSTOMER_SPEND).count() == 5 + batch_id


def test_new_product_does_not_rewrite_dimension(spark, tmp_path, warehouse):
    batches = [
        [sheet_line(0)],
        [sheet_line(1, description="later"), sheet_line(2, stock_code="P2")],
    ]
    for batch_id, lines in enumerate(batches):
        write_stream_batch(
            tmp_path,
            WORKBOOK_EXPORT,
            batch_id,
            create_arrow_table(WORKBOOK_EXPORT, lines),
        )
        products_df = jobs.stream_dim_products(spark, str(tmp_path), warehouse.root)
    assert collect_sorted_tuples(products_df) == [("P1", "Mug", 0), ("P2", "Mug", 2)]
    assert set(warehouse.snapshot(1).read(PRODUCTS).inputFiles()) < set(
        products_df.inputFiles()
    )


def test_feed_rebases_over_concurrent_change_to_another_table(
    spark, small_dir, warehouse
):
    def process_batch(draft, batch_df):
        warehouse.publish("theirs", spark.range(1))
        draft.replace("ours", batch_df)

    snapshot = Feed(
        "ours", stream_table(spark, small_dir, FACTS), process_batch
    ).catch_up(warehouse)
    assert snapshot.tables.keys() == {"ours", "theirs"}
