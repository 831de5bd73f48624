"""Market basket analysis. A basket is the set of stock codes on one invoice."""

import math
from contextlib import AbstractContextManager
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.centrality import basket_pagerank
from starmart.operators.cooccurrence import count_partners
from starmart.operators.itemsets import (
    count_baskets,
    mine_frequent_itemsets,
    find_top_partners,
)
from starmart.operators.joins import lookup_join
from starmart.operators.rows import row_count_subquery
from starmart.session import run_concurrently
from starmart.storage.scratch import checkpointed, scratch_table


def materialize_basket_items(facts: DataFrame) -> AbstractContextManager[DataFrame]:
    """Materialize the distinct (`basket`, `item`) pairs of the transactions as a scratch table.

    Each analysis scans the table repeatedly. Rows are sorted by basket so that per-basket sums are computed
    map-side before the shuffle, while a very large basket can still span many files.
    """
    items = facts.filter("stock_code IS NOT NULL").selectExpr(
        "invoice_no AS basket", "stock_code AS item"
    )
    return scratch_table(items.distinct().orderBy("basket", "item"))


def find_copurchased_products(
    facts: DataFrame, k: int = 5, min_cooccurrences: int = 3
) -> DataFrame:
    """Return each product's top `k` co-purchased products by shared invoice count, with confidence and lift."""
    with materialize_basket_items(facts) as items:
        partner_basket_counts = count_baskets(items).withColumnRenamed(
            "item", "partner"
        )
        top_partners = lookup_join(
            find_top_partners(items, min_cooccurrences, k),
            partner_basket_counts,
            "partner",
        )
        lift = (
            F.col("confidence")
            * row_count_subquery(items.select("basket").distinct())
            / F.col("baskets")
        )
        scored_pairs = checkpointed(top_partners.withColumn("lift", lift))
    return scored_pairs.selectExpr(
        "item AS stock_code",
        "rank",
        "partner AS partner_code",
        "together",
        "confidence",
        "lift",
    )


def find_frequent_itemsets(
    facts: DataFrame, min_baskets: int = 20, min_support: Fraction = Fraction(1, 1000)
) -> DataFrame:
    """Find itemsets of two or more products that meet both `min_baskets` (count) and `min_support` (fraction)."""
    with materialize_basket_items(facts) as items:
        basket_count = items.select("basket").distinct().count()
        itemsets = mine_frequent_itemsets(
            items, max(min_baskets, math.ceil(basket_count * min_support))
        )
    return itemsets.select(
        F.array_join("members", "|").alias("stock_codes"),
        F.size("members").alias("set_size"),
        "baskets",
        (F.col("baskets") / basket_count).alias("support"),
    )


def compute_copurchase_pagerank(facts: DataFrame) -> DataFrame:
    """Compute each product's degree (partner count) and PageRank in the co-purchase graph."""
    with materialize_basket_items(facts) as items:
        partner_counts, scores = run_concurrently(
            facts.sparkSession,
            lambda: checkpointed(count_partners(items)),
            lambda: basket_pagerank(items),
        )
    return partner_counts.join(scores, "item").withColumnRenamed("item", "stock_code")
