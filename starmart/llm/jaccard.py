"""Near-duplicate document clustering using an exact Jaccard similarity join on word shingles.

1. Deduplicate identical shingle sets. A sketch of each set's smallest hashes prunes most sets by proving that
   they overlap too little with the rest of the corpus to have a match.
2. Build a prefix of the rarest shingles for each remaining set. Similar sets always share a prefix shingle.
3. Partition sets that share prefix shingles into bounded-size shards, and cluster each shard with DivideSkip.
4. If a prefix shingle still spans several clusters, the sets outside its largest cluster probe the other shards
   that contain it. This preserves connectivity without expanding a large cluster of near-duplicates into pairs.

Shingles and sets are identified by 64-bit hashes.
"""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import (
    as_binaries,
    distinct,
    unpack_binary_array,
    sizes_to_offsets,
    concat_ranges,
    row_sums,
    split_rows,
)
from starmart.llm.divide_skip import cluster_similar_sets
from starmart.llm.shared_hashes import SharedHashes, map_with_shared_hashes
from starmart.llm.tasks import (
    map_blocks,
    map_groups,
    row_key,
    small_arrow_batches,
    select_texts,
)
from starmart.llm.words import Words, mix64, shingles
from starmart.operators.components import connected_components
from starmart.operators.joins import lookup_join, prefilter_by_bitmap
from starmart.storage.scratch import (
    CheckpointFn,
    checkpointed,
    scratch_space,
    scratch_table,
)

SHINGLES_PER_SHARD = 250_000
# A sketch extends the standard prefix by one hash per this many shingles; the required overlap grows accordingly.
SKETCH_MARGIN = 16


def similar_groups(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    shard_shingles: int = SHINGLES_PER_SHARD,
) -> DataFrame:
    """Cluster near-duplicates and return `doc_id`, `n_shingles`, `component_id` and `component_size` per row.

    Text is split on ASCII whitespace, and ASCII letters are lowercased. A document's shingles are its distinct
    n-grams of `width` words; a shorter document forms a single shingle. Two documents match if their Jaccard
    similarity is at least `threshold`. `component_id` is the smallest `doc_id` in the connected component.

    Null texts and texts without words have no shingles and never match. Rows with duplicate `doc_id` values are
    treated as separate documents. Rows with null IDs match normally, but `component_id` is null only if every ID
    in the component is null. Empty input yields empty output, and other columns are dropped.
    """
    clusters = _cluster_documents(docs, width, Fraction(str(threshold)), shard_shingles)
    return clusters.select("doc_id", "n_shingles", "component_id", "component_size")


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each `similar_groups` cluster, preserving all columns.

    Null IDs sort last, and ties are broken by a hash of the text. Rows with the same ID and text are
    deduplicated. Texts without words are not considered near-duplicates of each other.
    """
    representative_keys = (
        _cluster_documents(docs, width, Fraction(str(threshold)), SHINGLES_PER_SHARD)
        .filter("is_first")
        .select("key")
    )
    keyed_docs = docs.select(
        F.struct("*").alias("doc"), row_key().alias("key")
    ).dropDuplicates(["key"])
    return keyed_docs.join(representative_keys.distinct(), "key", "left_semi").select(
        "doc.*"
    )


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with per-text offsets."""
    words = Words.of(pc.ascii_lower(texts))
    pad_lengths = np.where(words.counts > 0, np.maximum(width - words.counts, 0), 0)
    padded = np.insert(words.hashes(), words.offsets[1:].repeat(pad_lengths), 0)
    hashes, offsets = shingles(
        padded, sizes_to_offsets(words.counts + pad_lengths), width
    )
    sets = [distinct(row) for row in split_rows(hashes.view(np.int64), offsets)]
    return np.concatenate(sets), sizes_to_offsets([len(row) for row in sets])


def _cluster_documents(
    docs: DataFrame, width: int, threshold: Fraction, shard_shingles: int
) -> DataFrame:
    texts = select_texts(docs, row_key().alias("key"))
    with small_arrow_batches(docs.sparkSession), scratch_space(
        docs.sparkSession
    ) as checkpoint:
        with scratch_table(_build_sketches(texts, width, threshold)) as sketches:
            doc_metadata = checkpoint(sketches.drop("hashes", "row"))
            candidates = checkpoint(_find_candidates(sketches, checkpoint))
        sets = checkpoint(_build_candidate_sets(texts, candidates, width))
        prefixes = checkpoint(_extract_prefixes(sets, threshold, checkpoint))

        assignments = checkpoint(_assign_shards(prefixes, shard_shingles))
        leaders = assignments.selectExpr("shard", "leader AS set_id").distinct()
        local_clusters = checkpoint(
            _cluster_shards(
                sets, assignments.select("shard", "set_id"), leaders, threshold
            )
        )
        cross_shard_clusters = _cluster_shards(
            sets,
            *_plan_cross_shard_searches(
                prefixes, local_clusters.filter("is_member"), shard_shingles, checkpoint
            ),
            threshold,
        )
        roots = connected_components(
            local_clusters.union(cross_shard_clusters).select("set_id", "root")
        ).toDF("set_id", "root")
        return checkpointed(_label_groups_by_first_document(doc_metadata, roots))


def _build_sketches(texts: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Compute each text's `set_id`, `size`, sketch `hashes` and maximum allowed number of unshared sketch hashes.

    If two sets have overlap `o`, their first `k` common shingles lie within the first `size - o + k` of each set.
    """

    def sketch_batch(batch: pa.RecordBatch) -> list:
        hashes, offsets = build_shingle_sets(batch["text"], width)
        sizes = np.diff(offsets)
        min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
        lengths = np.minimum(sizes - min_overlap + 1 + sizes // SKETCH_MARGIN, sizes)
        max_unshared = lengths - 1 - min_overlap // SKETCH_MARGIN
        set_ids = row_sums(mix64(hashes.view(np.uint64)), offsets).view(np.int64)
        sketches = as_binaries(
            hashes[concat_ranges(offsets[:-1], lengths)], sizes_to_offsets(lengths)
        )
        return [batch["doc_id"], batch["key"], set_ids, sizes, max_unshared, sketches]

    schema = "doc_id long, key long, set_id long, size long, most_private long, hashes binary"
    return map_blocks(texts, sketch_batch, schema).withColumn(
        "row", F.monotonically_increasing_id()
    )


def _find_candidates(sketches: DataFrame, checkpoint: CheckpointFn) -> DataFrame:
    """Return sets that may have a match, with one text's `key` and the unshared shingle ratio (`oddness`)."""

    def filter_partition(partition: pa.Table, shared: SharedHashes) -> list:
        lengths = (
            pc.binary_length(partition["hashes"]).to_numpy() // shared.hashes.itemsize
        )
        n_unshared = lengths - np.bincount(shared.rows, minlength=len(partition))
        rows = np.flatnonzero(n_unshared <= partition["most_private"].to_numpy())
        return [
            partition["key"].take(rows),
            partition["set_id"].take(rows),
            (n_unshared / partition["size"].to_numpy())[rows],
        ]

    candidates = map_with_shared_hashes(
        sketches,
        "row",
        "set_id",
        filter_partition,
        "key long, set_id long, oddness double",
        checkpoint,
    )
    return candidates.groupBy("set_id", "oddness").agg(F.min("key").alias("key"))


def _build_candidate_sets(
    texts: DataFrame, candidates: DataFrame, width: int
) -> DataFrame:
    def shingle_batch(batch: pa.RecordBatch) -> list:
        hashes, offsets = build_shingle_sets(batch["text"], width)
        return [
            batch["set_id"],
            batch["oddness"],
            np.diff(offsets),
            as_binaries(hashes, offsets),
        ]

    prefiltered = prefilter_by_bitmap(
        texts.select("key", "text"), candidates, "key"
    ).dropDuplicates(["key"])
    candidate_texts = prefiltered.join(candidates, "key").select(
        "set_id", "oddness", "text"
    )
    return map_blocks(
        candidate_texts,
        shingle_batch,
        "set_id long, oddness double, size long, hashes binary",
    )


def _extract_prefixes(
    sets: DataFrame, threshold: Fraction, checkpoint: CheckpointFn
) -> DataFrame:
    """Return the shared shingles in each set's prefix, which omits the `min_overlap - 1` most frequent shingles.

    A shorter prefix suffices when matching against sets of equal or greater size; `is_inner` flags its shingles.
    """

    def extract_partition_prefixes(partition: pa.Table, shared: SharedHashes) -> list:
        sizes = partition["size"].to_pylist()
        overlap_ratios = (threshold, 2 * threshold / (1 + threshold))
        min_overlap, inner_min_overlap = (
            np.array([math.ceil(size * ratio) for size in sizes])[shared.rows]
            for ratio in overlap_ratios
        )
        frequency_order = np.lexsort([-shared.n_holders, shared.rows])
        ranks = concat_ranges(1, np.bincount(shared.rows))
        prefix_indices = np.flatnonzero(ranks >= min_overlap)
        set_metadata = partition.select(["set_id", "size", "oddness"]).take(
            shared.rows[prefix_indices]
        )
        return [
            shared.hashes[frequency_order[prefix_indices]],
            *set_metadata.columns,
            (ranks >= inner_min_overlap)[prefix_indices],
        ]

    schema = "shingle long, set_id long, size long, oddness double, is_inner boolean"
    return map_with_shared_hashes(
        sets, "set_id", "set_id", extract_partition_prefixes, schema, checkpoint
    )


def _assign_shards(prefixes: DataFrame, shard_shingles: int) -> DataFrame:
    """Shard sets by leader (the lowest-`oddness` set sharing a prefix shingle), splitting oversized groups."""
    leader = F.min(F.struct("oddness", "set_id")).alias("leader")
    can_match = ((F.count("*") > 1) & F.bool_or("is_inner")).alias("is_useful")
    shingle_leaders = (
        prefixes.groupBy("shingle").agg(leader, can_match).filter("is_useful")
    )
    leaders_by_set = lookup_join(prefixes, shingle_leaders, "shingle").groupBy(
        "set_id", "size"
    )
    partitioned = _split_into_partitions(
        leaders_by_set.agg(F.min("leader")["set_id"].alias("leader")),
        "leader",
        shard_shingles,
    )
    return partitioned.select(
        "set_id", "leader", F.xxhash64("leader", "part").alias("shard")
    )


def _split_into_partitions(sets: DataFrame, key: str, shard_shingles: int) -> DataFrame:
    """Hash-partition each key's sets into a `part` column, targeting at most `shard_shingles` shingles per partition."""
    partition_counts = sets.groupBy(key).agg(
        F.ceil(F.sum("size") / shard_shingles).alias("parts")
    )
    return lookup_join(sets, partition_counts, key, "left").withColumn(
        "part", F.pmod(F.xxhash64("set_id", key), "parts")
    )


def _plan_cross_shard_searches(
    prefixes: DataFrame,
    shard_members: DataFrame,
    shard_shingles: int,
    checkpoint: CheckpointFn,
) -> tuple[DataFrame, DataFrame]:
    """Return the member and probe assignments for cross-shard searches, replicating shards with many probes."""
    sharded_prefixes = prefixes.join(
        shard_members.select("set_id", "shard", "root"), "set_id"
    )
    counts_by_shingle = (
        sharded_prefixes.groupBy("shingle", "root").count().groupBy("shingle")
    )
    shingle_stats = counts_by_shingle.agg(
        F.max(F.struct("count", "root"))["root"].alias("largest"),
        F.count("*").alias("groups"),
    )
    cross_cluster_prefixes = checkpoint(
        lookup_join(sharded_prefixes, shingle_stats.filter("groups > 1"), "shingle")
    )

    target_shards = cross_cluster_prefixes.groupBy(
        "shingle", F.col("shard").alias("host")
    ).agg(
        F.bool_or("is_inner").alias("has_inner"),
        F.min("root").alias("lowest"),
        F.max("root").alias("highest"),
    )
    should_probe = "host != shard AND (is_inner OR has_inner) AND (lowest != root OR highest != root)"
    routes = lookup_join(
        cross_cluster_prefixes.filter("root != largest"),
        target_shards,
        "shingle",
        "left",
    ).filter(should_probe)
    probes = checkpoint(
        _split_into_partitions(
            routes.select("host", "set_id", "size").distinct(), "host", shard_shingles
        )
    )

    replicas = probes.select("host", "part").distinct()
    members = shard_members.selectExpr("shard AS host", "set_id").join(replicas, "host")
    replica_id = F.xxhash64("host", "part").alias("shard")
    return members.select(replica_id, "set_id"), probes.select(replica_id, "set_id")


def _cluster_shards(
    sets: DataFrame, members: DataFrame, probes: DataFrame, threshold: Fraction
) -> DataFrame:
    """Cluster the sets in each shard and label them with a cluster `root`, preferring a probe set as the root."""

    def cluster_shard(shard: pa.Table) -> list:
        shard = shard.sort_by(
            [
                ("is_member", "descending"),
                ("size", "ascending"),
                ("set_id", "ascending"),
            ]
        )
        shingle_sets = split_rows(*unpack_binary_array(shard["hashes"], np.int64))
        n_members = pc.sum(shard["is_member"]).as_py()
        labels = cluster_similar_sets(
            shingle_sets[:n_members], shingle_sets[n_members:], threshold
        )
        root_indices = np.zeros_like(labels)
        np.maximum.at(root_indices, labels, np.arange(len(labels)))
        return [
            shard["shard"],
            shard["set_id"],
            shard["is_member"],
            shard["set_id"].take(root_indices[labels]),
        ]

    assignments = members.withColumn("is_member", F.lit(True)).unionByName(
        probes.withColumn("is_member", F.lit(False))
    )
    shards = lookup_join(assignments, sets.drop("oddness"), "set_id", "left")
    return map_groups(
        shards,
        ["shard"],
        cluster_shard,
        "shard long, set_id long, is_member boolean, root long",
    )


def _label_groups_by_first_document(
    doc_metadata: DataFrame, roots: DataFrame
) -> DataFrame:
    root = F.when(F.col("size") > 0, F.coalesce("root", "set_id")).otherwise(
        F.col("key")
    )
    clustered_docs = lookup_join(doc_metadata, roots, "set_id", "left").select(
        "doc_id", "key", "size", root.alias("root")
    )
    first_doc = F.min(F.struct(F.isnull("doc_id"), "doc_id", "key")).alias("first")
    return lookup_join(
        clustered_docs,
        clustered_docs.groupBy("root").agg(first_doc, F.count("*").alias("rows")),
        "root",
        "left",
    ).selectExpr(
        "doc_id",
        "key",
        "size AS n_shingles",
        "first.doc_id AS component_id",
        "IF(size > 0, rows, 1) AS component_size",
        "key = first.key AS is_first",
    )
