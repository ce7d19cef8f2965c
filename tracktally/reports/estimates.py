"""Approximate reports using mergeable sketches to scan facts once and shuffle only summaries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    date_add,
    desc,
    explode,
    greatest,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    least,
    lit,
    percentile_approx,
    sequence,
    sort_array,
    to_date,
    year,
)

from tracktally.functions.dates import month_start, add_months
from tracktally.operators.frequent import frequent_ids
from tracktally.operators.pairs import array_pairs
from tracktally.plans.buyers import purchases
from tracktally.plans.sales import genre_lines
from tracktally.sources.scratch import materialize
from tracktally.sources.store import Source, Store

# HyperLogLog with 2^14 registers: 8 KB per sketch, and a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000

_TRACK_COUNTERS = 100_000


def approx_buyer_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count invoices and estimate distinct buyers over a cube of market and month.

    ``level`` distinguishes subtotal and grand total rows from rows whose market is null.
    """
    monthly_sketches = (
        purchases(Store.open(spark, source))
        .groupBy("billing_country", month_start("invoice_date").alias("month_start"))
        .agg(count("*").alias("invoices"), _buyer_sketch())
    )
    levels = array(*map(lit, ["country_month", "country", "month", "all"]))
    totals = monthly_sketches.cube("billing_country", "month_start").agg(
        levels[grouping_id()].alias("level"),
        F.sum("invoices").alias("invoices"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("buyers"),
    )
    return totals.select(
        "level", "billing_country", "month_start", "invoices", "buyers"
    )


def approx_rolling_active_buyers(
    spark: SparkSession, source: Source, months: int = 3
) -> DataFrame:
    """Count invoices and estimate buyers over the trailing ``months`` for each calendar day.

    Each daily sketch is built once and merged into every window that contains that day.
    """
    daily_sketches = materialize(
        purchases(Store.open(spark, source))
        .groupBy(to_date("invoice_date").alias("day"))
        .agg(count("*").alias("invoices"), _buyer_sketch())
    )
    candidate_window_ends = sequence("day", date_add("day", 31 * months))
    rolling_totals = (
        daily_sketches.withColumn("as_of_date", explode(candidate_window_ends))
        .where(col("day") > add_months("as_of_date", -months))
        .groupBy("as_of_date")
        .agg(
            F.sum("invoices").alias("invoices"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("active_buyers"),
        )
    )
    date_range = daily_sketches.agg(sequence(F.min("day"), F.max("day")).alias("days"))
    date_spine = date_range.select(explode("days").alias("as_of_date"))
    return date_spine.join(rolling_totals, "as_of_date", "left").fillna(0)


def approx_invoice_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of order value per market and year."""
    percentiles = percentile_approx("total", [0.5, 0.9, 0.99], _PERCENTILE_ACCURACY)
    return (
        Store.open(spark, source)["invoice"]
        .where(col("total").isNotNull() & col("invoice_date").isNotNull())
        .groupBy("billing_country", year("invoice_date").alias("purchase_year"))
        .agg(
            count("*").alias("invoices"),
            percentiles[0].alias("p50"),
            percentiles[1].alias("p90"),
            percentiles[2].alias("p99"),
        )
    )


def approx_best_sellers(spark: SparkSession, source: Source, k: int = 100) -> DataFrame:
    """Estimate the global top ``k`` tracks by line count, with error under 0.001% of all lines."""
    counts = frequent_ids(
        Store.open(spark, source)["invoice_line"], "track_id", _TRACK_COUNTERS
    )
    return (
        counts.toDF("track_id", "line_count")
        .orderBy(desc("line_count"), "track_id")
        .limit(k)
    )


def approx_genre_audience_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate how many customers bought either genre, and both genres, for each genre pair.

    Pairs are built from one sketch per genre, avoiding a self-join on purchases.
    """
    lines = genre_lines(Store.open(spark, source))
    genre_sketches = materialize(
        lines.where(col("customer_id").isNotNull())
        .groupBy("genre_id")
        .agg(_buyer_sketch())
    )
    genres = genre_sketches.agg(sort_array(collect_list("genre_id")).alias("genres"))
    pairs = (
        array_pairs(genres, "genres")
        .join(genre_sketches.toDF("item", "sketch"), "item")
        .join(genre_sketches.toDF("item2", "sketch2"), "item2")
    )
    union_size = hll_sketch_estimate(hll_union("sketch", "sketch2"))
    overlap_size = (
        hll_sketch_estimate("sketch") + hll_sketch_estimate("sketch2") - union_size
    )
    return pairs.select(
        col("item").alias("genre_id"),
        col("item2").alias("genre_id2"),
        union_size.alias("either_buyers"),
        least(greatest(overlap_size, lit(0)), union_size).alias("shared_buyers"),
    )


def _buyer_sketch() -> Column:
    return hll_sketch_agg("customer_id", _HLL_LG_CONFIG_K).alias("sketch")
