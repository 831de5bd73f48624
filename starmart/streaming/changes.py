"""Incrementally update summaries from rows appended to plain Parquet or published warehouse tables."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.rows import union_by_name
from starmart.sources.tables import open_tables, stream_table
from starmart.storage.warehouse import Draft, Snapshot, Warehouse
from starmart.streaming.sink import Feed


@dataclass(frozen=True)
class IncrementalSummary:
    """A summary maintained by `add`, which merges new rows from each of the `sources` into the `state` tables."""

    name: str
    sources: tuple[str, ...]
    state: tuple[str, ...]
    add: Callable[[Draft, Mapping[str, DataFrame]], None]

    def feed(
        self, spark: SparkSession, data_dir: str, files_per_batch: int | None = None
    ) -> Feed:
        """Build a feed from warehouse versions if any source is published, otherwise from plain Parquet files."""
        snapshot = Warehouse(spark, data_dir).snapshot()
        if any(source in snapshot for source in self.sources):
            return self._feed_of_versions(Warehouse(spark, data_dir))

        def apply_batch(draft: Draft, batch_df: DataFrame) -> None:
            self.add(
                draft,
                {
                    source: batch_df.filter(F.col("source") == source)
                    for source in self.sources
                },
            )

        streams = [
            stream_table(spark, data_dir, source, files_per_batch).withColumn(
                "source", F.lit(source)
            )
            for source in self.sources
        ]
        return Feed(self.name, union_by_name(streams), apply_batch)

    def _feed_of_versions(self, warehouse: Warehouse) -> Feed:
        """Build a feed of the folders appended since the last batch. Rewritten source rows trigger a full refresh."""
        version_key = f"feed:{self.name}:source_version"

        def apply_batch(draft: Draft, versions_df: DataFrame) -> None:
            current = open_tables(
                warehouse.spark,
                warehouse.root,
                versions_df.agg(F.max("version")).first()[0],
            )
            previous = Snapshot(warehouse.spark, warehouse.root)
            if draft.marks.get(version_key) in warehouse.versions():
                previous = open_tables(
                    warehouse.spark, warehouse.root, draft.marks[version_key]
                )
            if not (
                previous.tables
                and all(current.extends(previous, source) for source in self.sources)
            ):
                previous = Snapshot(warehouse.spark, warehouse.root)
                draft.drop(*self.state)
            self.add(
                draft,
                {
                    source: current.added_since(previous, source)
                    for source in self.sources
                },
            )
            draft.marks[version_key] = current.version

        return Feed(f"{self.name}_of_versions", warehouse.version_stream(), apply_batch)
