"""Association rules and frequent itemsets over a materialized table of distinct (`basket`, `item`) rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.cooccurrence import (
    LARGE_BASKET,
    find_top_k_candidates,
    count_pairs,
)
from starmart.operators.joins import lookup_join
from starmart.operators.rows import union_by_name, top_per_group
from starmart.storage.scratch import checkpointed, scratch_space


def find_top_partners(
    items_df: DataFrame,
    min_together: int,
    k: int,
    large_basket_size: int = LARGE_BASKET,
) -> DataFrame:
    """Return the top `k` co-occurring items for each `item`, with their `rank`, `together` count and `confidence`."""
    candidates_df = find_top_k_candidates(items_df, min_together, k, large_basket_size)
    top_k_df = top_per_group(
        candidates_df, ["item"], [F.desc("together"), "partner"], k
    )
    with_support_df = lookup_join(top_k_df, count_baskets(items_df), "item")
    return with_support_df.withColumn("confidence", F.expr("together / baskets")).drop(
        "baskets"
    )


def count_baskets(items_df: DataFrame) -> DataFrame:
    """Count the `baskets` that contain each `item`."""
    return items_df.groupBy("item").agg(F.count("*").alias("baskets"))


def mine_frequent_itemsets(items_df: DataFrame, min_support: int) -> DataFrame:
    """Return itemsets of two or more items in at least `min_support` baskets, as sorted `members` and `baskets`.

    Itemsets grow by one item per iteration, in ascending order of item frequency. Baskets with the same
    itemset and candidate extensions collapse into one weighted row, so the row count drops quickly. Unlike
    Spark's FP-growth, no task has to hold all baskets of an item.
    """
    with scratch_space(items_df.sparkSession) as materialize:
        support_df = materialize(
            count_baskets(items_df).filter(F.col("baskets") >= min_support)
        )
        seeds_df = materialize(
            _seed_itemsets(
                materialize(lookup_join(items_df, support_df, "item", "left_semi")),
                support_df,
                min_support,
            )
        )
        levels = [materialize(_extend_itemsets(seeds_df, min_support))]
        while not levels[-1].filter("size(extensions) > 0").isEmpty():
            levels.append(materialize(_extend_itemsets(levels[-1], min_support)))
        return checkpointed(
            union_by_name(levels)
            .select(F.sort_array("members").alias("members"), "baskets")
            .distinct()
        )


def _seed_itemsets(
    frequent_df: DataFrame, support_df: DataFrame, min_support: int
) -> DataFrame:
    """Build a single-item itemset for each item in each basket.

    Its candidate extensions are the basket's more frequent items that form a frequent pair with it.
    """
    sort_keys_df = support_df.select("item", F.struct("baskets", "item").alias("place"))
    pairs_df = lookup_join(count_pairs(frequent_df, min_support), sort_keys_df, "item")
    pairs_df = lookup_join(pairs_df, sort_keys_df.toDF("partner", "other"), "partner")
    ordered_pairs_df = pairs_df.selectExpr(
        "least(place, other).item AS item", "greatest(place, other) AS next"
    )

    candidates_df = lookup_join(frequent_df, ordered_pairs_df, "item").selectExpr(
        "basket", "item AS first", "next", "next.item AS item"
    )
    matched_df = candidates_df.join(
        frequent_df.hint("merge"), ["basket", "item"], "left_semi"
    )
    seeds_df = matched_df.groupBy("basket", "first").agg(
        F.expr("sort_array(collect_list(next)).item AS extensions")
    )
    return seeds_df.selectExpr("array(first) AS members", "extensions", "1L AS weight")


def _extend_itemsets(itemsets_df: DataFrame, min_support: int) -> DataFrame:
    """Extend each itemset by one item and keep the results that meet `min_support`."""
    extended_df = itemsets_df.selectExpr(
        "*", "posexplode(extensions) AS (at, item)"
    ).selectExpr(
        "array_append(members, item) AS members",
        "slice(extensions, at + 2, size(extensions)) AS extensions",
        "weight",
    )
    weighted_df = extended_df.groupBy("members", "extensions").agg(
        F.sum("weight").alias("weight")
    )
    support_df = (
        weighted_df.groupBy("members")
        .agg(F.sum("weight").alias("baskets"))
        .filter(F.col("baskets") >= min_support)
    )
    return lookup_join(weighted_df, support_df, "members")
