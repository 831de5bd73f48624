"""Exact item co-occurrence counts, without expanding the largest baskets into pairs.

The input is a materialized table of distinct (`basket`, `item`) rows. A partner that shares `n` baskets with
an item is still found if `n - 1` of the item's baskets are skipped (prefix filtering). Each item skips its
largest baskets and only probes them for candidate partners found elsewhere. A large basket that must be
expanded is salted to distribute it across tasks. Where the result allows, items in the same large baskets
are first grouped into an equivalence class, so that identical large baskets collapse to a single item.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import lookup_join, with_exists_flag
from starmart.operators.rows import union_by_name, top_per_group
from starmart.storage.scratch import checkpointed

LARGE_BASKET = 512
# Each skipped basket costs one extra lookup. The counts are exact for any value.
MAX_SKIPPED_BASKETS = 3


def count_pairs(
    items: DataFrame, min_together: int, size_threshold: int = LARGE_BASKET
) -> DataFrame:
    """Count the shared baskets (`together`) of each `item` < `partner` pair that has at least `min_together`."""
    large_baskets, large_count = _find_large_baskets(items, size_threshold)
    num_skipped = min(min_together - 1, MAX_SKIPPED_BASKETS, large_count)
    large_basket_items = lookup_join(items, large_baskets, "basket")
    skipped_baskets = _largest_baskets_per_item(large_basket_items, num_skipped)
    pairs = _generate_pairs(
        items, skipped_baskets, large_baskets, size_threshold
    ).filter("item < partner")
    pair_counts = pairs.groupBy("item", "partner").agg(F.count("*").alias("together"))

    candidates = pair_counts.filter(F.col("together") + num_skipped >= min_together)
    for rank in range(1, num_skipped + 1):
        flagged = _with_shared_basket_flag(
            candidates,
            skipped_baskets.filter(F.col("rank") == rank),
            large_basket_items,
        )
        candidates = flagged.selectExpr(
            "item", "partner", "together + int(shared) AS together"
        )
    return candidates.filter(F.col("together") >= min_together)


def find_top_k_candidates(
    items: DataFrame, min_together: int, k: int, size_threshold: int = LARGE_BASKET
) -> DataFrame:
    """Return candidate pairs whose top `k` per `item`, ordered by `together` descending then `partner`, are exact.

    A partner that shares no small basket with an item can only qualify if it is in the top `k + 1` for its class.
    """
    large_baskets, large_count = _find_large_baskets(items, size_threshold)
    pair_counts = (
        _generate_small_basket_pairs(items, large_baskets)
        .groupBy("item", "partner")
        .agg(F.count("*").alias("together"))
    )
    if not large_count:
        return symmetrize_pairs(pair_counts.filter(F.col("together") >= min_together))

    classes, class_items = _build_equivalence_classes(items, large_baskets)
    viable_pairs = pair_counts.filter(F.col("together") + large_count >= min_together)
    exact_counts = _add_large_basket_counts(viable_pairs, classes, class_items)

    frequent_classes = classes.filter("item = class").filter(
        F.col("n_baskets") >= min_together
    )
    cross_class_pairs = count_pairs(
        checkpointed(lookup_join(class_items, frequent_classes, "item", "left_semi")),
        min_together,
        size_threshold,
    )
    class_pairs = (
        symmetrize_pairs(cross_class_pairs)
        .union(frequent_classes.select("item", "class", "n_baskets"))
        .toDF("class", "other", "together")
    )
    lowest_members = top_per_group(classes, ["class"], ["item"], k + 1).selectExpr(
        "class AS other", "item AS partner"
    )
    top_partners = top_per_group(
        lookup_join(class_pairs, lowest_members, "other"),
        ["class"],
        [F.desc("together"), "partner"],
        k + 1,
    )
    class_candidates = (
        lookup_join(classes, top_partners, "class")
        .filter("item != partner")
        .select(*exact_counts.columns)
    )

    candidates = (
        symmetrize_pairs(exact_counts)
        .union(class_candidates)
        .filter(F.col("together") >= min_together)
    )
    return candidates.groupBy("item", "partner").agg(
        F.max("together").alias("together")
    )


def count_partners(items: DataFrame, size_threshold: int = LARGE_BASKET) -> DataFrame:
    """Count the distinct `partners` of each `item` that shares a basket with another item."""
    large_baskets, large_count = _find_large_baskets(items, size_threshold)
    pairs = _generate_small_basket_pairs(items, large_baskets).distinct()
    large_basket_degrees = []
    if large_count:
        classes, class_items = _build_equivalence_classes(items, large_baskets)
        pairs = _add_large_basket_counts(
            pairs.withColumn("together", F.lit(0)), classes, class_items
        )
        pairs = pairs.filter("together = 0")
        weights = classes.groupBy("class").count().toDF("item", "weight")
        neighbourhood_sizes = _sum_neighbourhood_weights(
            class_items, weights, size_threshold
        ).toDF("class", "reached")
        large_basket_degrees = [
            lookup_join(classes, neighbourhood_sizes, "class", "left").selectExpr(
                "item", "reached - 1 AS partners"
            )
        ]
    partial_counts = union_by_name(
        [
            symmetrize_pairs(pairs).selectExpr("item", "1L AS partners"),
            *large_basket_degrees,
        ]
    )
    return partial_counts.groupBy("item").agg(F.sum("partners").alias("partners"))


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Emit each row twice: unchanged, and with `item` and `partner` swapped."""
    both_directions = (
        "inline(array(struct(item, partner), struct(partner AS item, item AS partner)))"
    )
    return pairs.selectExpr(
        both_directions,
        *[name for name in pairs.columns if name not in ("item", "partner")],
    )


def _find_large_baskets(items: DataFrame, size_threshold: int) -> tuple[DataFrame, int]:
    """Return the large baskets with their `size`, and their count. If there are none, Spark prunes joins to them."""
    large_baskets = checkpointed(
        items.groupBy("basket")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > size_threshold)
    )
    count = large_baskets.count()
    return large_baskets if count else large_baskets.limit(0), count


def _largest_baskets_per_item(basket_items: DataFrame, k: int) -> DataFrame:
    return top_per_group(basket_items, ["item"], [F.desc("size"), "basket"], k)


def _generate_pairs(
    items: DataFrame,
    skipped_baskets: DataFrame,
    large_baskets: DataFrame,
    bucket_size: int,
) -> DataFrame:
    """Return the small-basket pairs, plus each `item` paired with every `partner` in its unskipped large baskets."""
    large_basket_items = lookup_join(items, large_baskets, "basket").withColumn(
        "pieces", F.expr(f"size div {bucket_size} + 1")
    )
    salted_partners = large_basket_items.selectExpr(
        "basket", "pmod(xxhash64(item), pieces) AS piece", "item AS partner"
    )
    probe_items = large_basket_items.join(
        skipped_baskets.select("basket", "item"), ["basket", "item"], "left_anti"
    )
    replicated = probe_items.selectExpr(
        "basket", "explode(sequence(0, pieces - 1)) AS piece", "item"
    )
    large_pairs = replicated.join(salted_partners.hint("merge"), ["basket", "piece"])
    large_pairs = large_pairs.selectExpr("item", "partner", "true AS is_large")
    return union_by_name(
        [
            _generate_small_basket_pairs(items, large_baskets),
            large_pairs.limit(0) if large_baskets.isEmpty() else large_pairs,
        ]
    )


def _generate_small_basket_pairs(
    items: DataFrame, large_baskets: DataFrame
) -> DataFrame:
    """Generate the `item` < `partner` pairs of each basket that is small enough to collect into one row."""
    baskets = lookup_join(items, large_baskets, "basket", "left_anti").groupBy("basket")
    exploded = baskets.agg(F.sort_array(F.collect_list("item")).alias("items")).select(
        "items", F.posexplode("items")
    )
    return exploded.selectExpr(
        "col AS item", "explode(slice(items, pos + 2, size(items))) AS partner"
    )


def _sum_neighbourhood_weights(
    items: DataFrame, weights: DataFrame, size_threshold: int
) -> DataFrame:
    """Sum the `weight` of each `item` and of all items that share a basket with it."""
    large_baskets, _ = _find_large_baskets(items, size_threshold)
    large_basket_items = lookup_join(items, large_baskets, "basket")
    skipped_baskets = _largest_baskets_per_item(large_basket_items, 1)
    # Take each pair from its lower item, but keep both directions in large baskets, which that item may have skipped.
    raw_pairs = _generate_pairs(
        items, skipped_baskets, large_baskets, size_threshold
    ).filter("item < partner OR (item > partner AND is_large)")
    pairs = symmetrize_pairs(
        raw_pairs.selectExpr(
            "least(item, partner) AS item", "greatest(item, partner) AS partner"
        ).distinct()
    )
    remaining_pairs = _with_shared_basket_flag(
        pairs.union(weights.select("item", "item")), skipped_baskets, large_basket_items
    ).filter("NOT shared")
    basket_weights = (
        lookup_join(large_basket_items, weights, "item", "left")
        .groupBy("basket")
        .agg(F.sum("weight").alias("weight"))
    )
    contributions = [
        lookup_join(
            remaining_pairs, weights.toDF("partner", "weight"), "partner", "left"
        ),
        lookup_join(skipped_baskets, basket_weights, "basket", "left"),
    ]
    return (
        union_by_name(contributions)
        .groupBy("item")
        .agg(F.sum("weight").alias("weight"))
    )


def _build_equivalence_classes(
    items: DataFrame, large_baskets: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Map each large-basket `item` to its `class`, the lowest item in exactly the same `n_baskets` large baskets.

    The second DataFrame holds the large-basket rows of those class representatives only.
    """
    large_basket_items = lookup_join(items, large_baskets, "basket", "left_semi")
    digests = [F.bit_xor(F.xxhash64(F.lit(seed), "basket")) for seed in (1, 2)]
    signatures = large_basket_items.groupBy("item").agg(
        F.count("*").alias("n_baskets"), F.struct(*digests).alias("digest")
    )
    with_class = lookup_join(
        signatures,
        signatures.groupBy("digest").agg(F.min("item").alias("class")),
        "digest",
        "left",
    )
    classes = checkpointed(with_class.drop("digest"))
    return classes, checkpointed(
        lookup_join(
            large_basket_items, classes.filter("item = class"), "item", "left_semi"
        )
    )


def _add_large_basket_counts(
    pairs: DataFrame, classes: DataFrame, class_items: DataFrame
) -> DataFrame:
    """Add each pair's number of shared large baskets to `together`, probing from the class with fewer baskets."""
    class_keys = classes.select("item", F.struct("n_baskets", "class").alias("own"))
    with_classes = lookup_join(
        lookup_join(pairs, class_keys, "item", "left"),
        class_keys.toDF("partner", "other"),
        "partner",
        "left",
    )
    class_pair_expr = "IF(own IS NULL OR other IS NULL, NULL, array(least(own, other).class, greatest(own, other).class))"
    keyed_pairs = checkpointed(
        with_classes.selectExpr(
            "item", "partner", "together", f"{class_pair_expr} AS ends"
        )
    )
    probes = lookup_join(
        keyed_pairs.selectExpr("ends", "ends[0] AS item").dropna().distinct(),
        class_items,
        "item",
        "left",
    )
    shared_baskets = lookup_join(
        probes.withColumn("item", F.expr("ends[1]")),
        class_items,
        ["basket", "item"],
        "left_semi",
    )
    with_counts = lookup_join(
        keyed_pairs, shared_baskets.groupBy("ends").count(), "ends", "left"
    )
    return with_counts.selectExpr(
        "item", "partner", "together + coalesce(count, 0) AS together"
    )


def _with_shared_basket_flag(
    pairs: DataFrame, baskets: DataFrame, basket_items: DataFrame
) -> DataFrame:
    """Flag the pairs whose partner is in the single basket that `baskets` maps their item to."""
    probes = lookup_join(pairs, baskets.select("item", "basket"), "item", "left")
    return with_exists_flag(
        probes,
        basket_items.withColumnRenamed("item", "partner"),
        ["basket", "partner"],
        "shared",
    )
