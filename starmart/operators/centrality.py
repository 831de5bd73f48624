"""Weighted PageRank over items, where an edge's weight is the number of baskets that its two items share.

The edges are never materialized. An item's inflow from a basket is the sum over the basket's items minus
its own contribution, so an iteration is linear in the (`basket`, `item`) rows, regardless of basket size.

In terms of each item's `share`, its score per unit of weight, the linear system is symmetric:

    share - damping * (weighted mean of the neighbours' shares) = (1 - damping) / items / weight

It is therefore solved with the conjugate gradient method, in a few iterations. Power iteration would need
about fifty whenever two items are only ever bought with each other.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import lookup_join
from starmart.storage.scratch import checkpointed, scratch_space


def basket_pagerank(
    items: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute the PageRank `score` of each `item` that shares a basket, with relative error at most `tolerance`."""
    weight, share, residual, direction, matvec = map(
        F.col, ("weight", "share", "residual", "direction", "image")
    )
    basket_sizes = items.groupBy("basket").count().filter("count > 1")
    with scratch_space(items.sparkSession) as materialize:
        nodes = materialize(
            lookup_join(items, basket_sizes, "basket")
            .groupBy("item")
            .agg(F.expr("sum(count - 1) AS weight"))
        )
        node_count, total_weight = nodes.agg(F.count("*"), F.sum(weight)).first()
        if not node_count:
            return items.limit(0).select("item", F.lit(0.0).alias("score"))

        # Without random restarts all shares would be equal, which gives a good initial guess whose scores sum to 1.
        restart = (1 - damping) / node_count / weight
        initial_state = materialize(
            _apply_linear_operator(
                nodes.withColumn("direction", restart + damping / total_weight),
                items,
                damping,
            )
        )
        state = initial_state.withColumns(
            {"share": direction, "residual": restart - matvec}
        )
        prev_norm = None
        while True:
            norm, error = _progress(state, restart, damping, 1 / total_weight)
            if error <= tolerance:
                return checkpointed(
                    state.select("item", ((share + residual) * weight).alias("score"))
                )
            momentum = norm / prev_norm if prev_norm else 0.0
            state = materialize(
                _apply_linear_operator(
                    state.withColumn("direction", residual + momentum * direction),
                    items,
                    damping,
                )
            )
            step = norm / state.agg(F.sum(weight * direction * matvec)).first()[0]
            state = state.withColumns(
                {
                    "share": share + step * direction,
                    "residual": residual - step * matvec,
                }
            )
            prev_norm = norm


def _apply_linear_operator(
    state: DataFrame, items: DataFrame, damping: float
) -> DataFrame:
    """Set `image` to the matrix-vector product of the system matrix and `direction`."""
    basket_sums = (
        lookup_join(items, state, "item", "left")
        .groupBy("basket")
        .agg(F.sum("direction").alias("pool"))
    )
    item_sums = (
        lookup_join(items, basket_sums, "basket", "left")
        .groupBy("item")
        .agg(F.sum("pool"), F.count("*"))
    )
    neighbour_mean = F.expr("(pools - baskets * direction) / weight")
    joined = state.join(item_sums.toDF("item", "pools", "baskets"), "item")
    return joined.withColumn(
        "image", F.col("direction") - damping * neighbour_mean
    ).drop("pools", "baskets")


def _progress(
    state: DataFrame, restart: Column, damping: float, uniform_share: float
) -> tuple[float, float]:
    """Return the squared residual norm and a relative error bound for each share, with or without the residual added.

    A right-hand side of `restart` yields the true shares, and `(1 - damping) * uniform_share` yields uniform
    ones. The solution is monotonic in the right-hand side, so a residual within some fraction of the sum of
    these two implies an error within the same fraction of the true share plus the uniform share.
    """
    norm, residual_ratio, min_share = state.agg(
        F.expr("sum(weight * residual * residual)"),
        F.max(F.abs("residual") / (restart + (1 - damping) * uniform_share)),
        F.min("share"),
    ).first()
    min_true_share = (min_share - residual_ratio * uniform_share) / (1 + residual_ratio)
    return norm, (
        residual_ratio * (1 + uniform_share / min_true_share)
        if min_true_share > 0
        else math.inf
    )
