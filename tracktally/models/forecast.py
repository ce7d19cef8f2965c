"""Twelve-month revenue forecasts per market, based on trend and seasonality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    lit,
    regr_intercept,
    regr_slope,
    struct,
    when,
)

from tracktally.functions.dates import calendar_months_between
from tracktally.models.history import HORIZON_MONTHS
from tracktally.plans.sales import market_months
from tracktally.sources.scratch import materialize
from tracktally.sources.store import Source, Store

# Invoice count at which a market's own growth and store-wide growth are weighted equally.
_CREDIBILITY_INVOICES = 1000


def country_revenue_forecast(spark: SparkSession, source: Source) -> DataFrame:
    """Forecast each market's last twelve months from earlier data, alongside actual revenue.

    The forecast is a linear trend times a seasonal factor. A single market is too noisy to estimate
    seasonality, so the factors are computed store-wide. A small market's slope is also shrunk
    towards the store-wide growth rate.
    """
    series = _monthly_series(Store.open(spark, source)["invoice"])
    month = col("month")
    is_history = col("month") < 0
    series = series.join(_seasonal_factors(series.where(is_history)), "season", "left")
    series = series.fillna({"factor": 1.0})

    deseasonalised = col("revenue") / col("factor")
    trends = materialize(
        series.where(is_history)
        .groupBy("billing_country")
        .agg(
            avg(month).alias("middle"),
            avg(deseasonalised).alias("level"),
            coalesce(regr_slope(deseasonalised, month), lit(0.0)).alias("slope"),
            F.sum("invoices").alias("evidence"),
        )
        .where(col("evidence") > 0)
    )
    store_growth = when(F.sum("level") > 0, F.sum("slope") / F.sum("level")).otherwise(
        0.0
    )
    credibility = col("evidence") / (col("evidence") + _CREDIBILITY_INVOICES)
    slope = (
        credibility * col("slope")
        + (1 - credibility) * col("level") * trends.agg(store_growth).scalar()
    )
    forecast = (col("level") + slope * (month - col("middle"))) * col("factor")
    return (
        series.where(~is_history)
        .join(trends, "billing_country")
        .select(
            "billing_country",
            "month_start",
            col("revenue").alias("actual_revenue"),
            greatest(forecast, lit(0.0)).alias("forecast_revenue"),
        )
    )


def _monthly_series(invoices: DataFrame) -> DataFrame:
    """Return each market's monthly series, with ``month`` set to 0 for the first forecast month."""
    series = materialize(market_months(invoices))
    last_month = series.agg(F.max("month_start")).scalar()
    return series.withColumn("last", last_month).select(
        "billing_country",
        "month_start",
        "revenue",
        "invoices",
        (calendar_months_between("last", "month_start") + HORIZON_MONTHS - 1).alias(
            "month"
        ),
        F.month("month_start").alias("season"),
    )


def _seasonal_factors(history: DataFrame) -> DataFrame:
    """Return the store-wide revenue-to-trend ratio for each calendar month seen at least twice."""
    monthly_totals = history.groupBy("month", "season").agg(
        F.sum("revenue").cast("double").alias("total")
    )
    trend_coefficients = struct(
        regr_intercept("total", "month").alias("start"),
        regr_slope("total", "month").alias("slope"),
    )
    trend = col("line.start") + col("line.slope") * col("month")
    return (
        monthly_totals.withColumn(
            "line", monthly_totals.agg(trend_coefficients).scalar()
        )
        .groupBy("season")
        .agg(F.sum("total"), F.sum(trend), count("*"))
        .toDF("season", "total", "trend", "years")
        .where((col("years") >= 2) & (col("total") > 0) & (col("trend") > 0))
        .select("season", (col("total") / col("trend")).alias("factor"))
    )
