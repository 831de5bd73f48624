"""Pipeline stages that turn raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. All but the last preserve
the input columns and keep `n_chars`, if present, in sync with the text. See the underlying operators for how
nulls, duplicate rows and empty inputs are handled.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import bpe, jaccard, packing, passages, secrets
from starmart.llm.folders import BYTE_TOKENIZER, fit_quality_model
from starmart.storage.scratch import scratch_space

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labels in `data_dir`."""
    return fit_quality_model(spark, docs, data_dir).accepted(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the lowest id in each group."""
    return jaccard.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate passages across documents, keeping each only in the document with the lowest id."""
    return _recompute_n_chars(passages.remove_repeated_passages(docs))


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace passwords, keys and tokens with a redaction marker."""
    return _recompute_n_chars(secrets.redact(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks, with their ids, into 1024-token sequences."""
    return packing.pack_documents(
        bpe.encode(docs, bpe.resolve_tokenizer_path(BYTE_TOKENIZER), packed=True)
    )


def run_stages(
    spark: SparkSession, docs: DataFrame, data_dir: str, stages: Sequence[Stage]
) -> DataFrame:
    """Run the stages in order, checkpointing intermediate results as Parquet in the shared scratch directory.

    Checkpoints are deleted on exit, so the last stage must persist any data its result needs, as `pack_sequences` does.
    """
    with scratch_space(spark) as checkpoint:
        for stage in stages[:-1]:
            docs = checkpoint(stage(spark, docs, data_dir))
        return stages[-1](spark, docs, data_dir)


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars",
        F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )
