"""I-Match fingerprints with a randomised lexicon (Kołcz, Chowdhury and Alspector, KDD 2004), in Spark SQL.

The lexicon contains the terms within an inverse document frequency (IDF) band. A fingerprint begins with the hash
of a text's sorted distinct lexicon terms, which duplicates share even if they differ in word order, very common
words or typos. Any other edit changes that hash, so the lexicon is also randomly split into subsets of decreasing
size, each hashed separately. A fingerprint includes the hashes of the `N_SUBSETS` smallest subsets in which the
text has a term. Each contains one or two of the text's terms regardless of text length, so the fraction of
matching subset hashes between two texts decreases gradually with the amount of editing.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.tasks import ensure_min_partitions, text_or_empty
from starmart.operators.joins import lookup_join
from starmart.operators.rows import with_column_no_pushdown
from starmart.storage.scratch import checkpointed, scratch_table

# Keep terms with a document frequency between 1/2000 and 1/5.
IDF_BAND = (math.log(5), math.log(2000))
FEWEST_TERMS = 4
SHORT_TEXT_TERMS = 24
N_SUBSETS = 24
SUBSET_SHRINKAGE = 31 / 32
CODE_BITS = 31
MAX_BROADCAST_TERMS = 2_000_000


def build_idf_lexicon(
    docs: DataFrame, idf_band: tuple[float, float] = IDF_BAND
) -> DataFrame:
    """Return the hash of every `term` whose IDF, `ln(total rows / rows with the term)`, is within `idf_band`.

    Terms are lowercased runs of letters and digits.
    """
    terms = (
        ensure_min_partitions(docs.select("text"))
        .select(F.explode_outer(_extract_terms()).alias("word"))
        .filter("word IS NOT NULL")
    )
    doc_frequencies = terms.groupBy(F.xxhash64("word").alias("term")).count()
    return checkpointed(
        doc_frequencies.filter(
            F.log(docs.count() / F.col("count")).between(*idf_band)
        ).select("term")
    )


def compute_fingerprints(
    docs: DataFrame, lexicon: DataFrame, *columns: Column | str
) -> DataFrame:
    """Return the given columns (default `doc_id`) and the `fingerprint` of `text` for every row.

    Identical texts have identical fingerprints. Short texts are fingerprinted using all their terms. If a text
    has fewer than `FEWEST_TERMS` usable terms, its fingerprint begins with a hash of the text itself so that
    unrelated texts do not collide. Null text is treated as empty. Null and duplicate ids are preserved, empty
    input gives empty output, and other columns are dropped.
    """
    keyed_docs = docs.select(
        F.struct(*(columns or ["doc_id"])).alias("row"), _text_hash().alias("text_key")
    )
    joined = lookup_join(
        keyed_docs,
        _compute_signatures(_encode_terms(docs, lexicon)),
        "text_key",
        "left",
    )
    # Materialise to a scratch table so that the large term shuffle is released immediately.
    with scratch_table(
        joined.selectExpr(
            "row.*", "coalesce(fingerprint, hex(text_key)) AS fingerprint"
        )
    ) as table:
        return checkpointed(table)


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction (0 to 1) of matching hashes among the smallest subsets in which either text has a term."""
    left_parts, right_parts = (
        F.split(fingerprint, " ") for fingerprint in (left, right)
    )

    def parse_subset_ids(parts: Column) -> Column:
        return F.transform(
            parts, lambda part: F.substring_index(part, ":", 1).cast("int")
        )

    left_hashes, right_hashes = (
        F.slice(parts, 2, N_SUBSETS) for parts in (left_parts, right_parts)
    )
    all_ids = F.array_union(
        parse_subset_ids(left_hashes), parse_subset_ids(right_hashes)
    )
    compared_ids = F.slice(F.sort_array(all_ids, asc=False), 1, N_SUBSETS)
    matching_ids = F.array_intersect(
        compared_ids, parse_subset_ids(F.array_intersect(left_hashes, right_hashes))
    )
    return F.when(left_parts[0] == right_parts[0], 1.0).otherwise(
        F.size(matching_ids) / F.greatest(F.size(compared_ids), F.lit(1))
    )


def _text_hash() -> Column:
    return F.xxhash64(text_or_empty())


def _extract_terms() -> Column:
    return F.array_distinct(
        F.regexp_extract_all(F.lower(text_or_empty()), F.lit(r"[\p{L}\p{N}]++"), 0)
    )


def _encode_terms(docs: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return the sorted hash `codes` of each distinct text's usable terms, omitting texts that have none."""
    texts = with_column_no_pushdown(
        ensure_min_partitions(docs.select("text")), "text_key", _text_hash()
    ).withColumn("words", _extract_terms())
    is_short = (F.size("words") <= SHORT_TEXT_TERMS).alias("is_short")
    words = texts.select("text_key", "words", is_short).select(
        "text_key", "is_short", F.explode_outer("words")
    )
    terms = words.filter("col IS NOT NULL").select(
        "text_key", "is_short", F.xxhash64("col").alias("term")
    )
    flagged_lexicon = lexicon.withColumn("is_listed", F.lit(True))
    if lexicon.count() <= MAX_BROADCAST_TERMS:
        joined = terms.join(F.broadcast(flagged_lexicon), "term", "left")
    else:
        joined = lookup_join(terms, flagged_lexicon, "term", "left")
    codes = F.sort_array(
        F.collect_set(F.shiftrightunsigned("term", 64 - CODE_BITS).cast("int"))
    )
    return (
        joined.filter("is_listed OR is_short")
        .groupBy("text_key")
        .agg(codes.alias("codes"))
    )


def _compute_signatures(texts: DataFrame) -> DataFrame:
    """Hash each text's sorted `codes` into a fingerprint. Subsets are ranges of codes; lower ranges are smaller."""

    def get_subset_id(code: Column) -> Column:
        return F.floor(F.log((code + 1.0) / 2**CODE_BITS) / math.log(SUBSET_SHRINKAGE))

    def hash_subset(subset_id: Column, next_subset_id: Column) -> Column:
        start = F.array_position("subsets", subset_id)
        stop = F.coalesce(
            F.array_position("subsets", next_subset_id), F.size("codes") + 1
        )
        digest = F.shiftrightunsigned(
            F.xxhash64(F.slice("codes", start.cast("int"), (stop - start).cast("int"))),
            32,
        )
        return F.concat_ws(":", subset_id, F.hex(digest))

    df = with_column_no_pushdown(texts, "subsets", F.transform("codes", get_subset_id))
    df = with_column_no_pushdown(
        df, "smallest", F.slice(F.array_distinct("subsets"), 1, N_SUBSETS + 1)
    )
    subset_hashes = F.zip_with(
        F.slice("smallest", 1, N_SUBSETS),
        F.slice("smallest", 2, N_SUBSETS),
        hash_subset,
    )
    full_hash = F.when(F.size("codes") >= FEWEST_TERMS, F.xxhash64("codes")).otherwise(
        F.col("text_key")
    )
    return df.select(
        "text_key",
        F.concat_ws(" ", F.hex(full_hash), subset_hashes).alias("fingerprint"),
    )
