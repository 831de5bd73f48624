"""Pipeline from raw documents to packed training sequences: filter, deduplicate, redact and pack."""

from pyspark.sql import DataFrame, SparkSession

from starmart.llm import stages
from starmart.llm.folders import read_corpus_table

STAGES = [
    ("quality_classifier", stages.keep_good_documents),
    ("ngram_jaccard_join", stages.keep_one_of_each_group),
    ("substring_dedup", stages.cut_repeated_passages),
    ("secret_scan", stages.redact_secrets),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the segments of the packed sequences."""
    return stages.run_stages(
        spark, read_corpus_table(spark, sf_dir), sf_dir, [stage for _, stage in STAGES]
    )
