"""Detect duplicate catalogue entries that split a single product's revenue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.numbers import is_positive
from starmart.functions.text import normalize_key, to_upper_case
from starmart.operators.components import connected_components
from starmart.operators.edits import find_one_edit_pairs
from starmart.operators.joins import lookup_join
from starmart.operators.rows import filter_no_pushdown
from starmart.storage.scratch import checkpointed


def find_similar_descriptions(products: DataFrame) -> DataFrame:
    """Return all pairs of upper-cased descriptions at edit distance 1, with their product counts."""
    described_products = products.filter("description != ''")
    description_counts = described_products.groupBy(
        to_upper_case(F.col("description")).alias("description")
    ).count()
    return find_one_edit_pairs(description_counts, "description").selectExpr(
        "lower.description AS description_a",
        "upper.description AS description_b",
        "lower.count AS products_a",
        "upper.count AS products_b",
    )


def resolve_product_identities(workbook: DataFrame) -> DataFrame:
    """Map each sold stock code to its connected component, linking codes that share a description."""
    sales = workbook.filter(
        is_positive(F.col("quantity")) & is_positive(F.col("unit_price"))
    )
    raw_entries = sales.select("stock_code", "description").distinct()
    entries = raw_entries.withColumns(
        {name: normalize_key(F.col(name)) for name in raw_entries.columns}
    )
    entries = checkpointed(filter_no_pushdown(entries, F.col("stock_code") != ""))

    # Linking each code to the minimum code for its description connects them without generating all pairs.
    described_entries = entries.filter("description != ''")
    min_codes = described_entries.groupBy("description").agg(
        F.min("stock_code").alias("lowest_code")
    )
    edges = lookup_join(described_entries, min_codes, "description").select(
        "stock_code", "lowest_code"
    )

    components = connected_components(edges).toDF("stock_code", "group_code")
    group_sizes = components.groupBy("group_code").agg(
        (F.count("*") + 1).alias("group_size")
    )
    codes = (
        entries.select("stock_code").distinct().join(components, "stock_code", "left")
    )
    code_groups = codes.withColumn("group_code", F.coalesce("group_code", "stock_code"))
    return lookup_join(code_groups, group_sizes, "group_code", "left").fillna(
        1, ["group_size"]
    )
