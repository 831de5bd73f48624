"""Customer value and behaviour reports. Facts are aggregated per customer before any join."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import (
    to_calendar_date,
    month_label,
    month_index,
    timestamp_literal,
)
from starmart.functions.numbers import percent, revenue_sum
from starmart.operators.joins import lookup_join
from starmart.operators.ranks import with_counts_below
from starmart.operators.rows import row_count_subquery
from starmart.operators.running import row_number, running_sum, with_window_measures
from starmart.reports.revenue import aggregate_by_month
from starmart.schemas import GUEST_CUSTOMER_ID, REVENUE_TYPE
from starmart.storage.scratch import checkpointed

SCORE_LEVELS = 5


def is_registered() -> Column:
    """Return a predicate matching registered customers, excluding guest and null customer IDs."""
    return F.col("customer_id") != GUEST_CUSTOMER_ID


def aggregate_customer_spend(facts: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Compute `total_spent`, `total_orders` (invoice line count) and any extra aggregates per customer."""
    aggregates = [
        revenue_sum("total_amount").alias("total_spent"),
        F.count("*").alias("total_orders"),
    ]
    return facts.groupBy("customer_id").agg(*aggregates, *extra_aggregates)


def get_top_spenders(spend: DataFrame, customers: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` customers from the output of `aggregate_customer_spend`.

    Customers missing from the dimension are excluded. Ties are broken by ascending customer ID.
    """
    matched = spend.join(customers, "customer_id").select(
        "customer_id", "country", "total_spent", "total_orders"
    )
    return matched.orderBy(F.desc("total_spent"), "customer_id").limit(k)


def top_customers(facts: DataFrame, customers: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` customers by lifetime spend. All guests count as a single customer."""
    return get_top_spenders(aggregate_customer_spend(facts), customers, k)


def compute_lifetime_values(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute spend, activity and spend rank for every customer in the dimension. Ties share a rank."""
    activity = aggregate_customer_spend(
        facts,
        F.count_distinct("invoice_no").alias("invoices"),
        F.min("transaction_date").alias("first_purchase"),
        F.max("transaction_date").alias("last_purchase"),
    )
    all_customers = customers.select("customer_id", "country").join(
        activity, "customer_id", "left"
    )
    lifetime_values = checkpointed(
        all_customers.fillna(0, ["total_spent", "total_orders", "invoices"])
    )
    ranked = with_counts_below(lifetime_values, {"spend_rank": -F.col("total_spent")})
    return ranked.withColumn("spend_rank", F.col("spend_rank") + 1)


def build_statements(
    facts: DataFrame, customers: DataFrame, products: DataFrame, start: date, end: date
) -> DataFrame:
    """Build customer statements for [`start`, `end`), with line numbers and running lifetime spend.

    Covers registered customers in the dimension. Only transactions within the period are sorted; earlier
    ones are aggregated into one opening balance per customer.
    """
    transaction_date = F.col("transaction_date")
    transactions = facts.filter(
        is_registered() & (transaction_date < timestamp_literal(end))
    )
    opening_balances = aggregate_customer_spend(
        transactions.filter(transaction_date < timestamp_literal(start))
    )
    accounts = customers.select("customer_id").join(
        opening_balances, "customer_id", "left"
    )

    period_transactions = transactions.filter(
        transaction_date >= timestamp_literal(start)
    )
    lines = with_window_measures(
        period_transactions.select(
            "transaction_id",
            "customer_id",
            "stock_code",
            "transaction_date",
            "total_amount",
        ),
        ["customer_id"],
        ["transaction_date", "transaction_id"],
        {"line_no": row_number(), "period_spend": running_sum("total_amount")},
    )
    enriched_lines = lookup_join(
        lookup_join(lines, accounts, "customer_id"), products, "stock_code", "left"
    )
    return enriched_lines.select(
        *(
            "transaction_id",
            "customer_id",
            "line_no",
            "transaction_date",
            "description",
            "total_amount",
        ),
        F.expr("coalesce(total_spent, 0) + period_spend")
        .cast(REVENUE_TYPE)
        .alias("running_spend"),
    )


def compute_purchase_gaps(facts: DataFrame) -> DataFrame:
    """Compute days between purchases per customer, flagging those inactive for over twice their median gap.

    Purchase dates are deduplicated first, so each collected array is bounded by the number of calendar days.
    """
    purchase_dates = (
        facts.filter(is_registered())
        .select("customer_id", to_calendar_date("transaction_date").alias("day"))
        .distinct()
    )
    dates_by_customer = purchase_dates.groupBy("customer_id").agg(
        F.expr("sort_array(collect_list(day)) AS days")
    )
    gaps = F.expr(
        "sort_array(transform(slice(days, 2, size(days)), (day, i) -> datediff(day, days[i])))"
    )
    as_of_date = facts.agg(F.max(to_calendar_date("transaction_date"))).scalar()
    gap_stats = dates_by_customer.withColumn("gaps", gaps).select(
        "customer_id",
        F.expr("bigint(size(days)) AS purchase_days"),
        F.expr("get(gaps, int((size(gaps) - 1) div 2)) AS median_gap"),
        F.array_max("gaps").alias("longest_gap"),
        F.datediff(as_of_date, F.array_max("days")).alias("days_since_last"),
    )
    return gap_stats.withColumn("overdue", F.expr("days_since_last > 2 * median_gap"))


def compute_rfm_metrics(facts: DataFrame) -> DataFrame:
    """Compute `recency_days`, `invoices` and `total_spent` for each registered customer.

    Recency is relative to the latest sale overall. The aggregates are checkpointed, so the facts are
    scanned once and the result is cheap to reuse.
    """
    extra_aggregates = [
        F.count_distinct("invoice_no").alias("invoices"),
        F.max(to_calendar_date("transaction_date")).alias("last_day"),
    ]
    activity = checkpointed(aggregate_customer_spend(facts, *extra_aggregates))
    recency = F.datediff(activity.agg(F.max("last_day")).scalar(), "last_day").alias(
        "recency_days"
    )
    return activity.filter(is_registered()).select(
        "customer_id", recency, "invoices", "total_spent"
    )


def compute_rfm_scores(facts: DataFrame) -> DataFrame:
    """Score recency, frequency and monetary value from 1 to 5 by the exact fraction of customers ranked lower."""
    metrics = compute_rfm_metrics(facts)
    rank_keys = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("invoices"),
        "m_score": F.col("total_spent"),
    }
    ranked = with_counts_below(metrics, rank_keys).withColumn(
        "customers", row_count_subquery(metrics)
    )
    scores = {
        name: F.expr(f"int(1 + {SCORE_LEVELS} * {name} div customers)")
        for name in rank_keys
    }
    return ranked.withColumns(scores).drop("customers")


def compute_cohort_retention(facts: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for customer cohorts defined by first purchase month."""
    monthly_spend = aggregate_by_month(
        facts.filter(is_registered()),
        ["customer_id"],
        F.sum("total_amount").alias("spent"),
    )
    cohort_activity = (
        monthly_spend.withColumn(
            "cohort", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort", "month")
        .agg(
            F.count("*").alias("active_customers"),
            revenue_sum("spent").alias("revenue"),
        )
        .withColumn(
            "cohort_size", F.max("active_customers").over(Window.partitionBy("cohort"))
        )
    )
    return cohort_activity.select(
        month_label("cohort").alias("cohort"),
        (month_index("month") - month_index("cohort")).alias("months_since"),
        "active_customers",
        "cohort_size",
        percent(F.col("active_customers"), F.col("cohort_size")).alias("retention_pct"),
        "revenue",
    )
