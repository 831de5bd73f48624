"""Precomputed analytics API responses, published as JSON documents that a web server can serve directly."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.records import to_json_compatible
from starmart.operators.rows import union_by_name
from starmart.reports.customers import top_customers
from starmart.reports.metrics import (
    CARD_LABELS,
    compute_summary_metrics,
    build_metric_cards,
    compute_warehouse_totals,
)
from starmart.reports.revenue import monthly_revenue
from starmart.schemas import CUSTOMERS, FACTS
from starmart.session import run_concurrently
from starmart.sources.tables import read_rejects_or_empty
from starmart.storage.scratch import checkpointed
from starmart.storage.warehouse import Draft, Snapshot, Warehouse

# Each document is built as one value in a single task, so limit the error distribution, the only unbounded collection.
MAX_ERROR_TEXTS = 1_000_000


def publish_responses(snapshot: Snapshot, target: Warehouse) -> dict[str, DataFrame]:
    """Atomically replace all documents from one snapshot and read each back as a single row with a `content` column."""
    facts = snapshot.read(FACTS)
    error_counts = read_rejects_or_empty(snapshot).groupBy("error_text").count()
    totals_df = checkpointed(compute_warehouse_totals(snapshot))
    error_counts = checkpointed(error_counts)
    if error_counts.count() > MAX_ERROR_TEXTS:
        raise ValueError(
            f"Over {MAX_ERROR_TEXTS} error texts do not fit one document; use data_quality_report."
        )
    quality_df = error_counts.selectExpr(
        "coalesce(sum(count), 0) AS total_bad_records",
        """map_from_entries(transform(
            sort_array(collect_list(struct(count, error_text)) FILTER (WHERE error_text IS NOT NULL), false),
            entry -> struct(entry.error_text, entry.count)
        )) AS error_distribution""",
    )
    documents = {
        "metrics": compute_summary_metrics(totals_df).select(F.struct("*")),
        "monthly_revenue": _collect_sorted_list(monthly_revenue(facts), "month"),
        "top_customers": _collect_sorted_list(
            top_customers(facts, snapshot.read(CUSTOMERS)),
            -F.col("total_spent"),
            "customer_id",
        ),
        "data_quality": quality_df.select(F.struct("*")),
        "cards": _collect_sorted_list(build_metric_cards(totals_df), "position"),
    }
    with target.change() as draft:
        writes = [
            partial(_write, draft, name, content.toDF("content"))
            for name, content in documents.items()
        ]
        return dict(
            zip(documents, run_concurrently(snapshot.spark, *writes), strict=True)
        )


def extract_response_values(documents: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot the four numeric responses into `document`, `item`, `member` and `value`, plus customer `country`."""
    quality_df = documents["data_quality"]
    sections = [
        (
            "metrics",
            documents["metrics"].selectExpr(
                "'' AS item", *[f"content.{name}" for name in CARD_LABELS]
            ),
        ),
        ("monthly_revenue", _explode_records(documents["monthly_revenue"], "month")),
        ("top_customers", _explode_records(documents["top_customers"], "customer_id")),
        (
            "data_quality",
            quality_df.selectExpr("'' AS item", "content.total_bad_records"),
        ),
        (
            "data_quality",
            quality_df.selectExpr(
                "explode(content.error_distribution) AS (item, error_distribution)"
            ),
        ),
    ]

    def unpivot_section(name: str, df: DataFrame) -> DataFrame:
        id_columns = [column for column in df.columns if column in ("item", "country")]
        value_columns = [
            F.col(column).cast("double").alias(column)
            for column in df.columns
            if column not in id_columns
        ]
        return df.unpivot(id_columns, value_columns, "member", "value").withColumn(
            "document", F.lit(name)
        )

    return union_by_name(unpivot_section(*section) for section in sections).select(
        "document", "item", "member", "value", "country"
    )


def _collect_sorted_list(df: DataFrame, *sort_keys: Column | str) -> DataFrame:
    return to_json_compatible(df).select(
        F.sort_array(F.collect_list(F.struct(*sort_keys, F.struct("*").alias("row"))))[
            "row"
        ]
    )


def _explode_records(document: DataFrame, item_column: str) -> DataFrame:
    return document.select(F.inline("content")).withColumnRenamed(item_column, "item")


def _write(draft: Draft, name: str, document: DataFrame) -> DataFrame:
    json_df = document.select(
        F.to_json("content", {"ignoreNullFields": "false"}).alias("value")
    ).coalesce(1)
    written_df = draft.replace(f"response_{name}", json_df, "text")
    return written_df.select(
        F.from_json("value", document.schema["content"].dataType).alias("content")
    )
