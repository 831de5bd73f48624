"""Data directory helpers shared by the jobs and the pipeline: tables, held-out folds and tokenizer files."""

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.quality import QualityModel

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
# The (fold, n_folds) held out from each model's training data for evaluation.
LIKELIHOOD_FOLD = (1, 5)
LANGUAGE_FOLD = (2, 4)
QUALITY_FOLD = (1, 3)


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read the `documents`, `labels` or `embeddings` Parquet table from a data directory."""
    return spark.read.parquet(posixpath.join(data_dir, f"{table_name}.parquet"))


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC32 of `doc_id` maps to the given fold. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def fit_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> QualityModel:
    """Fit a quality model on the documents using the labels in `data_dir`, excluding the held-out fold."""
    return QualityModel.fit(
        docs,
        read_corpus_table(spark, data_dir, "labels").filter(~in_fold(*QUALITY_FOLD)),
    )
