"""Store intermediate results in the cluster's shared folder so they survive executor loss."""

import posixpath
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from starmart.session import is_local, trim_native_heap, setting_held
from starmart.storage import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

CheckpointFn = Callable[[DataFrame], DataFrame]


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without the setting."""
    sc = spark.sparkContext
    current_checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or current_checkpoint_dir
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
            )
        folder = tempfile.mkdtemp(prefix="starmart-")
    if not current_checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder for output with no explicit destination."""
    return posixpath.join(get_shared_folder(spark), f"{prefix}-{uuid.uuid4().hex}")


def checkpointed(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame and truncate its lineage with a reliable checkpoint."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_to_parquet(rows: DataFrame, prefix: str) -> DataFrame:
    """Write the DataFrame to Parquet in the shared folder and read it back.

    Intended for results too large to checkpoint. The files are not deleted automatically.
    """
    return written(rows, new_scratch_path(rows.sparkSession, prefix))


def written(rows: DataFrame, path: str) -> DataFrame:
    """Write the DataFrame to a new Parquet table with shuffle file cleanup enabled, then read it back."""
    spark = rows.sparkSession
    with setting_held(spark, SHUFFLE_CLEANUP_SETTING, "true"):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[CheckpointFn]:
    """Yield a function that materializes DataFrames as temporary Parquet tables, deleted on exit.

    Unlike checkpoints, these tables support column pruning and give the optimizer accurate size statistics.
    Iterative algorithms need this because every self-join squares a checkpoint's size estimate.
    """
    with files.temporary_folder(spark, get_shared_folder(spark)) as folder:
        yield lambda rows: written(rows, posixpath.join(folder, uuid.uuid4().hex))
    trim_native_heap(spark)


@contextmanager
def scratch_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield the DataFrame materialized as a temporary Parquet table in its own `scratch_space`."""
    with scratch_space(rows.sparkSession) as materialize:
        yield materialize(rows)
