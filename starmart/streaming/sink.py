"""Streaming sink that applies micro-batches to a warehouse with exactly-once semantics."""

import posixpath
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starmart.storage.warehouse import ConcurrentChangeError, Draft, Snapshot, Warehouse

# For state keyed by day or month. Use few partitions, as each writes files in every batch, even when empty.
SMALL_STATE_SETTINGS = {"spark.sql.shuffle.partitions": "4"}

# For state that grows with the data: store it on executor disks in RocksDB and checkpoint only the changelog.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Feed:
    """A streaming DataFrame (`rows`) and a callback (`apply`) that writes each micro-batch to the warehouse.

    Offsets and state are checkpointed under the warehouse root, keyed by the feed's `name`. After a restart,
    Spark may replay the last batch. The batch ID is committed atomically with the batch's changes, so an
    already committed batch is detected and not applied twice.
    """

    name: str
    rows: DataFrame
    apply: Callable[[Draft, DataFrame], object]
    output_mode: str = "append"
    settings: Mapping[str, str] = field(default_factory=dict)

    def start(self, warehouse: Warehouse, **trigger: object) -> StreamingQuery:
        """Start or resume the streaming query with the given trigger, e.g. `processingTime="1 minute"`."""
        writer = (
            self.rows.writeStream.outputMode(self.output_mode)
            .option(
                "checkpointLocation",
                posixpath.join(warehouse.root, "_progress", self.name),
            )
            .foreachBatch(partial(self._apply_once, warehouse))
        )
        with _override_session_settings(self.rows.sparkSession, self.settings):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, warehouse: Warehouse) -> Snapshot:
        """Process all new data since the last run, then stop and return the warehouse snapshot."""
        self.start(warehouse, availableNow=True).awaitTermination()
        return warehouse.snapshot()

    def _apply_once(
        self, warehouse: Warehouse, batch_df: DataFrame, batch_id: int
    ) -> None:
        draft = warehouse.draft()
        query_id_key = f"feed:{self.name}:query"
        batch_id_key = f"feed:{self.name}:batch"
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if draft.marks.setdefault(query_id_key, query_id) != query_id:
            raise RuntimeError(
                f"The progress of feed {self.name} is lost; it would apply its old rows again."
            )
        if batch_id == draft.marks.get(batch_id_key):
            # Already committed, but Spark only saves a batch's state once the batch is fully consumed.
            batch_df.write.format("noop").mode("overwrite").save()
            return
        self.apply(draft, batch_df)
        draft.marks[batch_id_key] = batch_id
        _publish_with_rebase(draft, warehouse)


def _publish_with_rebase(draft: Draft, warehouse: Warehouse) -> None:
    """Publish the draft, rebasing and retrying on conflict so feeds writing different tables can share a warehouse."""
    while True:
        try:
            draft.publish()
            return
        except ConcurrentChangeError:
            draft = draft.rebased(warehouse.snapshot())


@contextmanager
def _override_session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. A stream copies them on start, so they can be restored afterwards."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
