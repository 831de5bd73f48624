"""Read the tables in a data folder using their declared schemas.

A table is either plain Parquet (a file or folder named `NAME.parquet`) or a warehouse table published
by a load. If both exist, the published table takes precedence.
"""

import posixpath
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from starmart.schemas import REJECTS, SCHEMAS, STAGED
from starmart.storage import files
from starmart.storage.scratch import new_scratch_path
from starmart.storage.warehouse import Snapshot, Table, Warehouse

SUFFIX = ".parquet"


def open_tables(
    spark: SparkSession, data_dir: str, version: int | None = None
) -> Snapshot:
    """Return a snapshot of all tables in the folder (latest version by default), isolated from later loads."""
    published = Warehouse(spark, data_dir).snapshot(version)
    paths = {
        path.removesuffix(SUFFIX): path
        for path in files.glob_names(spark, _build_table_glob(data_dir, *SCHEMAS))
    }
    plain_tables = {
        name: Table(SCHEMAS[name], folders={path: None}) for name, path in paths.items()
    }
    return replace(published, tables=plain_tables | published.tables)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table from the data folder."""
    return open_tables(spark, data_dir).read(name)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables from the same snapshot of the data folder."""
    snapshot = open_tables(spark, data_dir)
    return [snapshot.read(name) for name in names]


def read_staged_batch(snapshot: Snapshot) -> dict[str, DataFrame]:
    """Read the staging tables, keyed by the name of their target table in the star schema."""
    return {
        target_table: snapshot.read(staging_table)
        for target_table, staging_table in STAGED.items()
    }


def read_rejects_or_empty(snapshot: Snapshot) -> DataFrame:
    """Read the reject report, or return an empty DataFrame if none was written."""
    return (
        snapshot.read(REJECTS)
        if REJECTS in snapshot
        else snapshot.spark.read.schema(SCHEMAS[REJECTS]).parquet()
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a plain Parquet table as a stream, including files added later."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return (
        spark.readStream.schema(SCHEMAS[name])
        .options(**options)
        .parquet(_build_table_glob(data_dir, name))
    )


def open_target_warehouse(spark: SparkSession, target_dir: str | None) -> Warehouse:
    """Open a job's target warehouse, defaulting to a new one in the cluster's shared folder."""
    return Warehouse(spark, target_dir or new_scratch_path(spark, "warehouse"))


def open_seeded_warehouse(
    source: Snapshot, target_dir: str | None, *names: str
) -> Warehouse:
    """Open the target warehouse for a job that updates existing tables, seeding missing ones from `source`."""
    warehouse = open_target_warehouse(source.spark, target_dir)
    draft = warehouse.draft()
    missing_tables = [name for name in names if name not in draft]
    for name in missing_tables:
        draft.adopt(name, source)
    if missing_tables:
        draft.publish()
    return warehouse


def _build_table_glob(data_dir: str, *names: str) -> str:
    return posixpath.join(data_dir, "{" + ",".join(names) + "}" + SUFFIX)
