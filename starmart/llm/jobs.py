"""Jobs that run each corpus operator on the tables in a data directory using production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import (
    bpe,
    fingerprints,
    hamming,
    jaccard,
    languages,
    likelihood,
    packing,
    passages,
    secrets,
)
from starmart.llm.folders import (
    BYTE_TOKENIZER,
    LANGUAGE_FOLD,
    LIKELIHOOD_FOLD,
    QUALITY_FOLD,
    WORD_TOKENIZER,
    fit_quality_model,
    in_fold,
    read_corpus_table,
)


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests for comparing runs or tokenizers."""
    tokenizer_path = bpe.resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    return bpe.round_trip(
        read_corpus_table(spark, data_dir), tokenizer_path
    ).selectExpr(
        "doc_id",
        f"length(ids) DIV {packing.ID_BYTES} AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
    )


def deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that also appear in an earlier document."""
    return passages.repeated_passages(read_corpus_table(spark, data_dir))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log-likelihood under a recurrent language model trained on the corpus."""
    is_held_out = in_fold(*LIKELIHOOD_FOLD)
    return _with_held_out_flag(
        likelihood.score_documents(read_corpus_table(spark, data_dir), ~is_held_out),
        is_held_out,
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on labeled documents."""
    docs = read_corpus_table(spark, data_dir)
    is_held_out = in_fold(*LANGUAGE_FOLD)
    return _with_held_out_flag(
        languages.identify_languages(docs, docs.filter(~is_held_out)), is_held_out
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 10, query_stride: int = 20
) -> DataFrame:
    """Find the `k` nearest embeddings by sign-bit Hamming distance for each ID divisible by `query_stride`."""
    codes = hamming.binarize_vectors(read_corpus_table(spark, data_dir, "embeddings"))
    return hamming.find_nearest_neighbors(
        codes, codes.filter(F.col("id") % query_stride == 0), k
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality."""
    docs = read_corpus_table(spark, data_dir)
    return _with_held_out_flag(
        fit_quality_model(spark, docs, data_dir).score(docs), in_fold(*QUALITY_FOLD)
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near-duplicates."""
    return jaccard.similar_groups(read_corpus_table(spark, data_dir))


def secret_findings(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Scan each document for secrets, returning counts and a digest for base rules and spans for all rules.

    Base rule spans cover the full match, so the span of an assignment starts at the variable name.
    """
    scan_results = secrets.scan_versions(
        read_corpus_table(spark, data_dir), ledger_dir=ledger_dir
    )
    base_kinds = [rule.kind for rule in secrets.BASE_RULES]
    rule_order = F.lit([rule.kind for rule in secrets.RULES])

    def build_span(finding: Column) -> Column:
        start = F.when(
            finding["kind"].isin(*base_kinds), finding["match_start"]
        ).otherwise(finding["start"])
        label = F.concat_ws(":", finding["kind"], start, finding["end"])
        return F.struct(
            start,
            F.array_position(rule_order, finding["kind"]),
            finding["kind"].alias("kind"),
            label.alias("label"),
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return scan_results.withColumn(
        "spans", F.sort_array(F.transform("findings", build_span))
    ).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(F.array_join(filter_spans(*base_kinds)["label"], ","), 256).alias(
            "base_sha256"
        ),
        F.array_join("spans.label", ",").alias("spans"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the I-Match fingerprint of each document."""
    docs = read_corpus_table(spark, data_dir)
    return fingerprints.compute_fingerprints(docs, fingerprints.build_idf_lexicon(docs))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into training sequences, returning each chunk's position and a checksum of its token IDs."""
    tokenizer_path = bpe.resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    chunks = packing.pack_documents(
        bpe.encode(read_corpus_table(spark, data_dir), tokenizer_path, packed=True)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def _with_held_out_flag(scores: DataFrame, is_held_out: Column) -> DataFrame:
    return scores.select(
        "doc_id", is_held_out.alias("held_out"), *scores.drop("doc_id").columns
    )
