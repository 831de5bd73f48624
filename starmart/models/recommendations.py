"""Item-to-item collaborative filtering (Linden et al., 2003), based on product co-occurrence in invoices."""

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import timestamp_literal
from starmart.operators.itemsets import find_top_partners
from starmart.operators.joins import lookup_join, with_exists_flag
from starmart.operators.numbering import with_row_index
from starmart.operators.rows import union_by_name, top_per_group
from starmart.reports.baskets import materialize_basket_items
from starmart.reports.customers import is_registered
from starmart.storage.scratch import checkpointed

PAIR = ["customer_id", "stock_code"]
PLACES_PER_ROW = 1024
# Spark sizes tasks by input bytes, but each purchase fans out into many vote rows.
VOTES_PER_TASK = 2_000_000


def recommend(
    facts: DataFrame,
    cutoff: date,
    k: int = 10,
    neighbours: int = 20,
    min_together: int = 3,
) -> DataFrame:
    """Recommend the top `k` products that each customer has not bought, using transactions before the cutoff.

    The model holds each product's nearest `neighbours`. Each of a customer's invoice lines adds a
    confidence-weighted vote for its product's neighbours. Short lists are backfilled with the most popular products.
    """
    history = facts.filter(
        is_registered() & (F.col("transaction_date") < timestamp_literal(cutoff))
    )
    purchases = checkpointed(history.groupBy(*PAIR).agg(F.count("*").alias("lines")))
    purchased_items = purchases.filter("stock_code IS NOT NULL")

    with materialize_basket_items(history) as items:
        top_neighbours = find_top_partners(items, min_together, neighbours)
        # Integer votes make the score independent of summation order.
        model = checkpointed(
            top_neighbours.selectExpr(
                "item AS stock_code", "partner", "bigint(confidence * 1e6) AS vote"
            )
        )
    # Besides its votes, each purchase adds two candidate rows: itself and one popular product.
    purchases_per_task = math.ceil(VOTES_PER_TASK / (neighbours + 2))
    num_partitions = max(
        math.ceil(purchases.count() / purchases_per_task),
        facts.sparkSession.sparkContext.defaultParallelism,
    )
    # Range partitioning splits very large customers and colocates the rest, so top-k shuffles only about `k` rows each.
    candidates = (
        union_by_name(
            [
                _score_neighbours(
                    purchased_items, model, purchases_per_task, num_partitions
                ),
                _get_popular_candidates(purchases, k),
                purchased_items,
            ]
        )
        .repartitionByRange(num_partitions, *PAIR)
        .groupBy(*PAIR)
        .agg(
            F.sum("score").alias("score"),
            F.min("place").alias("place"),
            F.count("lines").alias("owned"),
        )
    )
    order = [F.desc_nulls_last("score"), F.asc_nulls_last("place"), "stock_code"]
    top_k = top_per_group(candidates.filter("owned = 0"), ["customer_id"], order, k)
    return top_k.select("customer_id", "rank", "stock_code")


def with_later_purchases(
    recommendations: DataFrame, facts: DataFrame, cutoff: date
) -> DataFrame:
    """Flag whether the customer bought the recommended product at or after the cutoff."""
    later_purchases = (
        facts.filter(F.col("transaction_date") >= timestamp_literal(cutoff))
        .select(*PAIR)
        .distinct()
    )
    return with_exists_flag(recommendations, later_purchases, PAIR, "bought_later")


def _score_neighbours(
    purchases: DataFrame, model: DataFrame, purchases_per_task: int, num_partitions: int
) -> DataFrame:
    """Compute each purchase's `score` for every neighbour of its product, salting best sellers to avoid join skew."""
    salt_counts = purchases.groupBy("stock_code").agg(
        F.ceil(F.count("*") / purchases_per_task).alias("pieces")
    )
    hot_keys = checkpointed(salt_counts.filter("pieces > 1"))

    def salt_and_repartition(df: DataFrame, salt_expr: str) -> DataFrame:
        salted = (
            lookup_join(df, hot_keys, "stock_code", "left")
            .fillna({"pieces": 1})
            .withColumn("piece", F.expr(salt_expr))
        )
        return salted.drop("pieces").repartition(num_partitions, "stock_code", "piece")

    salted_purchases = salt_and_repartition(
        purchases, "pmod(xxhash64(customer_id), pieces)"
    )
    votes = salted_purchases.join(
        salt_and_repartition(model, "explode(sequence(0, pieces - 1))").hint("merge"),
        ["stock_code", "piece"],
    )
    return votes.selectExpr(
        "customer_id", "partner AS stock_code", "lines * vote AS score"
    )


def _get_popular_candidates(purchases: DataFrame, k: int) -> DataFrame:
    """Return the top products by buyer count, `k` more than each customer has bought, so that `k` are new to them."""
    buyer_counts = (
        purchases.filter("stock_code IS NOT NULL").groupBy("stock_code").count()
    )
    popularity_ranking = with_row_index(
        buyer_counts, [F.desc("count"), "stock_code"], "place"
    ).drop("count")
    max_ranks = purchases.groupBy("customer_id").agg(
        (F.count("stock_code") + (k - 1)).alias("last")
    )
    candidate_ranks = max_ranks.selectExpr(
        "*", f"explode(sequence(0, last, {PLACES_PER_ROW})) AS first"
    ).selectExpr(
        "customer_id",
        f"explode(sequence(first, least(first + {PLACES_PER_ROW - 1}, last))) AS place",
    )
    return lookup_join(candidate_ranks, popularity_ranking, "place")
