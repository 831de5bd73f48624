"""Compare the generic operators with brute-force implementations on skewed inputs."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, groupby, permutations, product
from math import ceil

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starmart.operators import running
from starmart.operators.centrality import basket_pagerank
from starmart.operators.components import connected_components
from starmart.operators.cooccurrence import count_pairs, count_partners
from starmart.operators.edits import BLOCK_SIZE, find_one_edit_pairs
from starmart.operators.itemsets import mine_frequent_itemsets, find_top_partners
from starmart.operators.joins import lookup_join, prefilter_by_bitmap
from starmart.operators.numbering import (
    local_to_global_index,
    with_row_index,
    with_local_index,
)
from starmart.operators.ranks import cumulative_counts, quantile, with_counts_below
from starmart.operators.rows import first_per_key, get_latest_per_key
from starmart.operators.timelines import as_of_join, collapse_consecutive_values
from starmart.storage.scratch import scratch_table
from tests.support import create_df_from_tuples, nulls_first, collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("as_if_large")

EVENT_COLUMNS = ["key", "time", "id", "value"]


@pytest.fixture(scope="module")
def events():
    rng = random.Random(1)
    keys = ["hot"] * 6 + [None, "", "a", "z"]
    return [
        (rng.choice(keys), rng.randrange(12), n * 7 - 300, rng.randrange(-2, 3))
        for n in range(400)
    ]


@pytest.fixture(scope="module")
def baskets():
    rng = random.Random(2)
    sizes = [30, 28, 25, 25, 20, 12, 1, *[rng.randint(1, 6) for _ in range(80)]]
    return [
        sorted(rng.sample(range(32 if size > 6 else 14), size)) for size in sizes
    ] + [[40], [41, 42], [42, 43]]


def create_basket_items_df(spark, baskets):
    return create_df_from_tuples(
        spark,
        [(n, item) for n, basket in enumerate(baskets) for item in basket],
        ["basket", "item"],
    )


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_window_measures_match_native_window_functions(spark, events, keys):
    df = create_df_from_tuples(spark, events, EVENT_COLUMNS)
    window = Window.partitionBy(*keys).orderBy("time", "id")
    measure_pairs = {
        "number": (running.row_number(), F.row_number().over(window)),
        "sum": (running.running_sum("value"), F.sum("value").over(window)),
        "min": (running.running_min("id"), F.min("id").over(window)),
        "max": (running.running_max("id"), F.max("id").over(window)),
        "total": (
            running.group_sum("value"),
            F.sum("value").over(Window.partitionBy(*keys)),
        ),
        "previous": (running.lag("id"), F.lag("id").over(window)),
        "following": (running.lead("id"), F.lead("id").over(window)),
    }
    result_df = running.with_window_measures(
        df,
        keys,
        ["time", "id"],
        {name: pair[0] for name, pair in measure_pairs.items()},
    )
    assert collect_sorted_tuples(result_df) == collect_sorted_tuples(
        df.withColumns({name: pair[1] for name, pair in measure_pairs.items()})
    )


def test_window_measures_distribute_hot_key_across_partitions(spark):
    df = spark.range(4000).withColumn("key", F.lit("hot"))
    numbered_df = running.with_window_measures(
        df, ["key"], ["id"], {"number": running.row_number()}
    )
    partition_sizes = Counter(
        partition_id
        for partition_id, _ in collect_sorted_tuples(
            numbered_df, F.spark_partition_id(), "number"
        )
    )
    assert max(partition_sizes.values()) < 1000


def test_row_index_is_contiguous(spark, events):
    indexed_df = with_row_index(
        create_df_from_tuples(spark, events, EVENT_COLUMNS),
        [F.desc("time"), "id"],
        "number",
    )
    sorted_events = sorted(events, key=lambda event: (-event[1], event[2]))
    assert collect_sorted_tuples(indexed_df, "number", "id") == [
        (n, event[2]) for n, event in enumerate(sorted_events)
    ]


@pytest.mark.parametrize(
    ("file_of_row", "in_order"),
    [("id div 30", True), ("id % 20", False), ("id div 29", False)],
)
def test_global_index_shuffles_only_when_files_are_unordered_or_exceed_limit(
    spark, tmp_path, monkeypatch, file_of_row, in_order
):
    monkeypatch.setattr("starmart.operators.numbering.MAX_SLICES", 30)
    path = str(tmp_path / "rows")
    df = spark.range(0, 900, 3, numPartitions=1).withColumn("file", F.expr(file_of_row))
    df.write.parquet(path, partitionBy="file")
    with scratch_table(
        with_local_index(spark.read.parquet(path).select("id"), "id")
    ) as local_index_df:
        indexed_df = local_to_global_index(local_index_df, "id", "number")
        assert collect_sorted_tuples(indexed_df) == [(3 * n, n) for n in range(300)]
        assert bool(indexed_df.inputFiles()) == in_order


def test_counts_below_are_equal_for_ties(spark, events):
    df = create_df_from_tuples(spark, events, EVENT_COLUMNS)
    for row in with_counts_below(
        df, {"lower": F.col("value"), "later": -F.col("time")}
    ).collect():
        assert row.lower == sum(event[3] < row.value for event in events)
        assert row.later == sum(event[1] > row.time for event in events)


def test_quantiles_are_exact(spark, events):
    probabilities = [Fraction(1, 2), Fraction(9, 10), Fraction(1)]
    counts_df = (
        create_df_from_tuples(spark, events, EVENT_COLUMNS)
        .groupBy("key", "time")
        .count()
    )
    result_df = (
        cumulative_counts(counts_df, ["key"], "time")
        .groupBy("key")
        .agg(*[quantile("time", p) for p in probabilities])
    )
    for key, *quantiles in result_df.collect():
        times = sorted(event[1] for event in events if event[0] == key)
        assert quantiles == [times[ceil(p * len(times)) - 1] for p in probabilities]


def test_lookup_join_is_null_safe(spark):
    df = create_df_from_tuples(spark, [(None,), ("",), ("a",), ("a",), ("b",)], ["key"])
    lookup_df = create_df_from_tuples(spark, [(None, 1), ("a", None)], ["key", "value"])
    assert collect_sorted_tuples(lookup_join(df, lookup_df, "key")) == [
        (None, 1),
        ("a", None),
        ("a", None),
    ]
    assert collect_sorted_tuples(lookup_join(df, lookup_df, "key", "left_anti")) == [
        ("",),
        ("b",),
    ]


def test_first_and_latest_per_key_preserve_nulls(spark):
    df = create_df_from_tuples(
        spark,
        [("a", 2, "x"), ("a", 1, None), ("b", 1, "y"), ("b", 2, None)],
        ["key", "at", "value"],
    )
    assert collect_sorted_tuples(first_per_key(df, "key", "at")) == [
        ("a", 1, None),
        ("b", 1, "y"),
    ]
    assert collect_sorted_tuples(get_latest_per_key(df, "key", "at")) == [
        ("a", 2, "x"),
        ("b", 2, None),
    ]


def test_as_of_join_matches_latest_row_at_or_before_probe_time(spark, events):
    probes, history = events[:150], events[150:]
    input_dfs = [
        create_df_from_tuples(spark, rows, EVENT_COLUMNS) for rows in (probes, history)
    ]
    expected = [
        (
            probe_id,
            max(
                (row[1:] for row in history if row[0] == key and row[1] <= time),
                default=None,
            ),
        )
        for key, time, probe_id, _ in probes
    ]
    assert (
        collect_sorted_tuples(
            as_of_join(*input_dfs, ["key"], "time", "id"), "id", "match"
        )
        == expected
    )


def test_consecutive_values_collapse_into_contiguous_intervals(spark, events):
    expected = []
    for key, timeline in groupby(
        sorted(events, key=nulls_first), lambda event: event[0]
    ):
        runs = [list(run) for _, run in groupby(timeline, lambda event: event[3])]
        starts = [run[0][1] for run in runs] + [None]
        expected += [
            (key, n + 1, run[0][3], starts[n], starts[n + 1], len(run))
            for n, run in enumerate(runs)
        ]
    assert (
        collect_sorted_tuples(
            collapse_consecutive_values(
                create_df_from_tuples(spark, events, EVENT_COLUMNS),
                "key",
                "value",
                "time",
                "id",
            )
        )
        == expected
    )


def test_connected_components_on_chain_star_and_cycle_graphs(spark):
    chain = random.Random(3).sample(range(150), 150)
    edges = [*zip(chain, chain[1:], strict=False), *[(299, n) for n in range(200, 300)]]
    edges += [(301, 302), (302, 300), (300, 301), (301, 300), (400, 400)]
    expected = [
        (n, root)
        for root, end in [(0, 150), (200, 300), (300, 303)]
        for n in range(root + 1, end)
    ]
    assert (
        collect_sorted_tuples(
            connected_components(create_df_from_tuples(spark, edges, ["a", "b"]))
        )
        == expected
    )


def is_one_edit_apart(left, right):
    shorter, longer = sorted([left, right], key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(left, right, strict=True)) == 1
    return any(longer[:n] + longer[n + 1 :] == shorter for n in range(len(longer)))


def test_bitmap_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    candidate_ids = {
        row.id
        for row in prefilter_by_bitmap(
            spark.range(9000), spark.range(0, 9000, 9), "id"
        ).collect()
    }
    assert candidate_ids >= set(range(0, 9000, 9)) and len(candidate_ids) < 1010


def test_one_edit_pairs_are_found_at_every_position(spark):
    alphabet = "aé\N{TEACUP WITHOUT HANDLE}"
    texts = {
        "".join(letters)
        for length in (1, 2, 3)
        for letters in product(alphabet, repeat=length)
    }
    base = "".join(random.Random(4).choices(alphabet, k=2 * BLOCK_SIZE + 2))
    for n in range(len(base) + 1):
        texts |= {
            base[:n] + "x" + base[n:],
            base[:n] + "y" + base[n + 1 :],
            base[:n] + base[n + 1 :],
            base[: n + 1],
        }
    result_df = find_one_edit_pairs(
        create_df_from_tuples(spark, zip(texts), ["text"]), "text"
    )
    expected = [
        pair for pair in combinations(sorted(texts), 2) if is_one_edit_apart(*pair)
    ]
    assert collect_sorted_tuples(result_df, "lower.text", "upper.text") == expected


@pytest.mark.parametrize(
    ("min_together", "large_basket"), [(1, 4), (3, 4), (6, 10), (3, 100)]
)
def test_pair_counts_are_exact_with_large_basket_pruning(
    spark, baskets, min_together, large_basket
):
    counts = Counter(pair for basket in baskets for pair in combinations(basket, 2))
    expected = sorted(
        (*pair, count) for pair, count in counts.items() if count >= min_together
    )
    assert (
        collect_sorted_tuples(
            count_pairs(
                create_basket_items_df(spark, baskets), min_together, large_basket
            )
        )
        == expected
    )


@pytest.mark.parametrize("large_basket", [4, 100])
def test_partner_counts_are_exact_with_large_basket_pruning(
    spark, baskets, large_basket
):
    pairs = {pair for basket in baskets for pair in permutations(basket, 2)}
    expected = sorted(Counter(item for item, _ in pairs).items())
    assert (
        collect_sorted_tuples(
            count_partners(create_basket_items_df(spark, baskets), large_basket)
        )
        == expected
    )


def test_large_basket_is_not_exploded_into_pairs(spark):
    large_basket_df = spark.range(200_000).selectExpr("-1L AS basket", "id AS item")
    items_df = large_basket_df.union(
        create_basket_items_df(spark, [[1, 2], [1, 2], [2, 3]])
    )
    assert collect_sorted_tuples(count_pairs(items_df, 3)) == [(1, 2, 3)]
    assert collect_sorted_tuples(
        count_partners(items_df).groupBy("partners").count()
    ) == [(199_999, 200_000)]


@pytest.mark.parametrize(("min_together", "large_basket"), [(1, 10), (3, 4), (3, 100)])
def test_top_partners_are_exact_with_item_equivalence_classes(
    spark, baskets, min_together, large_basket
):
    counts = Counter(pair for basket in baskets for pair in permutations(basket, 2))
    ranked = sorted(
        (item, -count, partner)
        for (item, partner), count in counts.items()
        if count >= min_together
    )
    expected = [
        row for _, rows in groupby(ranked, lambda row: row[0]) for row in list(rows)[:2]
    ]
    result_df = find_top_partners(
        create_basket_items_df(spark, baskets), min_together, 2, large_basket
    )
    assert (
        collect_sorted_tuples(result_df.selectExpr("item", "-together", "partner"))
        == expected
    )


def test_identical_large_baskets_are_not_exploded_into_pairs(spark):
    items_df = spark.range(300_000).selectExpr("id % 3 AS basket", "id DIV 3 AS item")
    partners_df = (
        find_top_partners(items_df, min_together=3, k=2)
        .groupBy("partner", "together")
        .count()
    )
    assert collect_sorted_tuples(partners_df) == [
        (0, 3, 99_999),
        (1, 3, 99_999),
        (2, 3, 2),
    ]
    assert collect_sorted_tuples(
        count_partners(items_df).groupBy("partners").count()
    ) == [(99_999, 100_000)]


def test_mines_frequent_itemsets_of_every_size(spark, baskets):
    baskets_by_item = defaultdict(set)
    for basket_id, basket in enumerate(baskets):
        for item in basket:
            baskets_by_item[item].add(basket_id)
    level, expected = {
        (item,): basket_ids for item, basket_ids in baskets_by_item.items()
    }, []
    while level:
        candidates = {
            (*itemset, item): basket_ids & baskets_by_item[item]
            for itemset, basket_ids in level.items()
            for item in baskets_by_item
            if item > itemset[-1]
        }
        level = {
            itemset: basket_ids
            for itemset, basket_ids in candidates.items()
            if len(basket_ids) >= 7
        }
        expected += [
            (list(itemset), len(basket_ids)) for itemset, basket_ids in level.items()
        ]
    assert max(len(itemset) for itemset, _ in expected) >= 4
    assert collect_sorted_tuples(
        mine_frequent_itemsets(create_basket_items_df(spark, baskets), 7)
    ) == sorted(expected)


def test_pagerank_matches_closed_form_solution(spark, baskets):
    baskets = [*baskets, [50, 51]]
    nodes = sorted({item for basket in baskets if len(basket) > 1 for item in basket})
    weights = np.array(
        [
            [sum(p != q and p in b and q in b for b in baskets) for q in nodes]
            for p in nodes
        ]
    )
    coefficients = np.eye(len(nodes)) - 0.85 * weights / weights.sum(axis=0)
    expected = np.linalg.solve(coefficients, np.full(len(nodes), 0.15 / len(nodes)))
    scores = dict(
        collect_sorted_tuples(basket_pagerank(create_basket_items_df(spark, baskets)))
    )
    assert scores == pytest.approx(dict(zip(nodes, expected, strict=True)), rel=1e-3)
    assert sum(scores.values()) == pytest.approx(1)
