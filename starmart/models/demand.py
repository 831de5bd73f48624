"""Per-product demand forecasting and price elasticity."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import month_offset_literal, timestamp_literal
from starmart.reports.revenue import aggregate_by_month, with_month_labels

# Exponential decay per month of age, used when computing a product's share of all lines.
MONTHLY_DECAY = 0.9
# Exponent that damps the seasonal factor; below 1 because a single prior year gives a noisy estimate.
SEASONALITY_WEIGHT = 0.75
EPSILON = 1e-9


def forecast_units(facts: DataFrame, cutoff: date, months: int = 3) -> DataFrame:
    """Forecast monthly units for every product sold before the cutoff, for up to twelve months from it.

    Most products sell too rarely to estimate their own seasonality, so the total line count is forecast
    first and allocated to products by their recent share. The forecast is the median units for that many
    lines, which is robust to a single bulk order. The medians sum to somewhat less than the expected total.
    """
    if cutoff.day != 1 or not 1 <= months <= 12:
        raise ValueError(
            "A forecast starts on the first day of a month and covers one to twelve months."
        )
    history = facts.filter(
        F.col("stock_code").isNotNull()
        & (F.col("transaction_date") < timestamp_literal(cutoff))
    )
    units = F.greatest("quantity", F.lit(1))
    sums = [
        F.count("*").alias("lines"),
        F.sum(units).alias("units"),
        F.sum(F.ln(units)).alias("log_units"),
    ]
    monthly = aggregate_by_month(history, ["stock_code"], *sums).withColumn(
        "age", F.months_between(F.lit(cutoff), "month")
    )
    recent_lines = F.sum(F.col("lines") * F.pow(MONTHLY_DECAY, "age"))

    scales = monthly.agg(
        F.array(
            *[
                F.try_divide(_forecast_total_lines(months_ahead), recent_lines)
                for months_ahead in range(months)
            ]
        )
    )
    products = monthly.groupBy("stock_code").agg(
        recent_lines.alias("recent_lines"),
        F.expr("sum(units) / sum(lines) AS mean"),
        F.expr("exp(sum(log_units) / sum(lines)) AS geometric_mean"),
    )
    exploded = products.withColumn("scales", scales.scalar()).selectExpr(
        "*", "posexplode(scales) AS (ahead, scale)"
    )
    product_months = exploded.withColumn("month", F.add_months(F.lit(cutoff), "ahead"))
    forecast = _median_units(
        F.expr("recent_lines * scale"), F.col("mean"), F.col("geometric_mean")
    )
    return with_month_labels(
        product_months.select("stock_code", "month", forecast.alias("forecast_units"))
    )


def with_actual_units(
    forecasts: DataFrame, facts: DataFrame, cutoff: date
) -> DataFrame:
    """Add the actual units sold in each forecast month."""
    transaction_date = F.col("transaction_date")
    holdout = facts.filter(
        (transaction_date >= timestamp_literal(cutoff))
        & (transaction_date < month_offset_literal(cutoff, 12))
    )
    actuals = with_month_labels(
        aggregate_by_month(
            holdout, ["stock_code"], F.sum("quantity").alias("actual_units")
        )
    )
    return forecasts.join(actuals, ["stock_code", "month"], "left").fillna(
        0, ["actual_units"]
    )


def fit_price_elasticities(
    facts: DataFrame, min_lines: int = 20, min_prices: int = 3
) -> DataFrame:
    """Fit a least-squares regression of log quantity on log price per product, using mergeable aggregates."""
    sales = facts.filter("stock_code IS NOT NULL AND quantity > 0 AND unit_price > 0")
    log_sales = sales.withColumns({"x": F.ln("unit_price"), "y": F.ln("quantity")})
    fits = log_sales.groupBy("stock_code").agg(
        F.count("*").alias("lines"),
        F.count_distinct("unit_price").alias("prices"),
        F.regr_slope("y", "x").alias("elasticity"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.when(F.min("quantity") < F.max("quantity"), F.regr_r2("y", "x")).alias(
            "r_squared"
        ),
    )
    denoised = {
        name: F.when(F.abs(name) < EPSILON, 0.0).otherwise(F.col(name))
        for name in ("elasticity", "intercept", "r_squared")
    }
    has_enough_data = (F.col("lines") >= min_lines) & (F.col("prices") >= min_prices)
    return fits.filter(has_enough_data).withColumns(denoised).drop("prices")


def _forecast_total_lines(months_ahead: int) -> Column:
    """Build an aggregate over monthly line counts that forecasts the total `months_ahead` months after the cutoff.

    The forecast is the mean of the last three months times a damped seasonal factor: the ratio of the target
    month to the mean of those three months, one year earlier.
    """

    def sum_lines(min_age: int, max_age: int) -> Column:
        return F.sum(F.when(F.col("age").between(min_age, max_age), F.col("lines")))

    level = sum_lines(1, 3) / F.least(F.max("age"), F.lit(3))
    has_full_year = sum_lines(15, 15).isNotNull()
    seasonal_factor = F.when(
        has_full_year,
        sum_lines(12 - months_ahead, 12 - months_ahead) / (sum_lines(13, 15) / 3),
    )
    return level * F.coalesce(seasonal_factor**SEASONALITY_WEIGHT, F.lit(1.0))


def _median_units(lines: Column, mean: Column, geometric_mean: Column) -> Column:
    """Approximate the median of a sum of log-normal quantities (Fenton-Wilkinson); 0 if there are no lines."""
    relative_variance = F.greatest((mean / geometric_mean) ** 2 - 1, F.lit(0.0))
    return F.coalesce(
        lines * mean * F.sqrt(F.try_divide(lines, lines + relative_variance)),
        F.lit(0.0),
    )
