"""Tests for the file warehouse, scratch tables and native heap trimming."""

import sys
from pathlib import Path

import pytest
from starmart.schemas import FACTS
from starmart.session import trim_native_heap
from starmart.storage.scratch import scratch_table
from starmart.storage.warehouse import (
    FORMAT_OPTIONS,
    ConcurrentChangeError,
    MissingTableError,
)
from tests.awkward_rows import EMOJI
from tests.support import fact, create_df, create_df_from_tuples, collect_sorted_tuples


@pytest.mark.parametrize("file_format", FORMAT_OPTIONS)
def test_every_format_round_trips(spark, warehouse, file_format):
    rows = list(enumerate([None, "", " a ", 'b,"c"\nd\\', EMOJI]))
    assert (
        collect_sorted_tuples(
            warehouse.publish(
                "notes", create_df_from_tuples(spark, rows, ["id", "text"]), file_format
            )
        )
        == rows
    )


def test_changes_are_isolated_until_published_and_old_snapshots_stay_readable(
    spark, warehouse
):
    warehouse.publish("numbers", spark.range(1))
    old_snapshot = warehouse.snapshot()
    with warehouse.change() as draft:
        draft.replace("numbers", spark.range(2))
        draft.append("numbers", spark.range(3))
        assert (warehouse.read("numbers").count(), draft.read("numbers").count()) == (
            1,
            5,
        )
    assert (
        old_snapshot.read("numbers").count(),
        warehouse.read("numbers").count(),
    ) == (1, 5)


def test_failed_change_publishes_nothing(spark, warehouse):
    with pytest.raises(KeyError), warehouse.change() as draft:
        draft.replace("numbers", spark.range(1))
        raise KeyError
    with pytest.raises(MissingTableError, match="run the load first"):
        warehouse.read("numbers")


def test_second_concurrent_publish_is_rejected(warehouse):
    first = warehouse.draft()
    second = warehouse.draft()
    first.publish()
    with pytest.raises(ConcurrentChangeError):
        second.publish()


def test_rebase_raises_on_read_write_conflict(spark, warehouse):
    warehouse.publish("numbers", spark.range(1))
    draft = warehouse.draft()
    draft.replace("copy", draft.read("numbers"))
    warehouse.publish("numbers", spark.range(2))
    with pytest.raises(ConcurrentChangeError, match="numbers"):
        draft.rebased(warehouse.snapshot())


def test_month_filter_prunes_partitions(spark, warehouse):
    facts_df = create_df(
        spark, FACTS, [fact(1, time="2023-01-31"), fact(2, time="2023-02-01")]
    )
    with warehouse.change() as draft:
        draft.replace(FACTS, facts_df, by_month="transaction_date")
    (path,) = warehouse.snapshot().read(FACTS, ["2023-02"]).inputFiles()
    assert "month=2023-02" in path


def test_scratch_table_uses_checkpoint_dir_and_is_deleted_on_exit(spark):
    with scratch_table(spark.range(1)) as scratch_df:
        path = Path(scratch_df.inputFiles()[0].removeprefix("file://"))
        assert path.exists() and path.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not path.exists()


@pytest.mark.skipif(
    sys.platform != "linux", reason="Only the JVMs of Linux can trim their native heap."
)
def test_trim_native_heap_succeeds(spark):
    assert trim_native_heap(spark)
