"""Denormalized data marts for analysts and dashboards. Each run overwrites its table."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lead,
    least,
    lit,
    make_date,
    sequence,
    when,
)

from tracktally.defaults import CHURN_MONTHS
from tracktally.functions.arithmetic import MONEY_TOTAL, money_sum
from tracktally.operators.churn import latest_date
from tracktally.operators.joins import lookup
from tracktally.plans.buyers import (
    baskets,
    buyer_segments,
    lifetimes,
    with_value_and_churn,
)
from tracktally.plans.sales import invoiced_lines, names
from tracktally.sources.scratch import output_folder
from tracktally.sources.store import Source, Store
from tracktally.sources.stored_table import StoredTable


def sales_fact_table(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write and return ``sales_fact``: invoice lines joined to their invoice and catalog data."""
    store = Store.open(spark, source)
    albums = lookup(store["album"], names(store, "artist"), "artist_id")
    tracks = store["track"].withColumnRenamed("name", "track_name")
    tracks = lookup(tracks, names(store, "genre"), "genre_id")
    tracks = lookup(tracks, albums, "album_id", keys_like=store["track"])
    invoice_columns = ["customer_id", "invoice_date", "billing_country"]
    # Join tracks last to avoid shuffling their name columns with every invoice line.
    lines = invoiced_lines(store, *invoice_columns)
    facts = lookup(lines, tracks, "track_id", keys_like=store["invoice_line"]).select(
        "invoice_line_id",
        "invoice_id",
        *invoice_columns,
        "track_id",
        "track_name",
        "album_id",
        "title",
        "artist_id",
        "artist_name",
        "genre_id",
        "genre_name",
        col("revenue").cast(MONEY_TOTAL),
    )
    return _write_and_read(facts, output_dir, "sales_fact")


def customer_value_table(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    gap_months: int = CHURN_MONTHS,
) -> DataFrame:
    """Write and return ``customer_value``: purchase metrics, segments, churn and CLV per buyer."""
    store = Store.open(spark, source)
    customers = buyer_segments(store).where(col("customer_id").isNotNull())
    customer_values = with_value_and_churn(customers, store, gap_months).select(
        "customer_id",
        "tenure",
        "frequency",
        "avg_basket_size",
        "avg_amount",
        "clv",
        "freq_segment",
        "value_segment",
        "churned",
    )
    return _write_and_read(customer_values, output_dir, "customer_value")


def customer_lifetime_snapshots(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    gap_months: int = CHURN_MONTHS,
) -> DataFrame:
    """Write and return ``customer_snapshots``: year-end and current snapshots of each buyer.

    Each snapshot holds the first and last purchase, invoice count, lifetime value and churn flag,
    using only invoices up to the snapshot date. The final snapshot uses the latest invoice date.
    """
    store = Store.open(spark, source)
    purchases = store.derive(baskets).dropna(subset=["customer_id", "invoice_date"])
    yearly_metrics = purchases.groupBy(
        "customer_id", F.year("invoice_date").alias("year")
    ).agg(
        F.min("invoice_date").alias("first_purchase"),
        F.max("invoice_date").alias("last_purchase"),
        count("*").alias("invoices"),
        money_sum("total").alias("spent"),
    )
    customer_window = Window.partitionBy("customer_id").orderBy("year")
    cumulative_metrics = yearly_metrics.withColumns(
        {
            "first_purchase": F.min("first_purchase").over(customer_window),
            "invoices": F.sum("invoices").over(customer_window),
            "clv": F.sum("spent").over(customer_window),
            "until": lead("year").over(customer_window) - 1,
            "today": latest_date(store["invoice"], "invoice_date"),
        }
    ).join(store.derive(lifetimes, gap_months), "customer_id")

    # Forward-fill the cumulative metrics until the customer's next year with a purchase.
    year = explode(sequence("year", coalesce("until", F.year("today"))))
    snapshot_date = least(make_date("year", lit(12), lit(31)), "today")
    churned = when(col("first_churn_date") < snapshot_date, 1).otherwise(0)
    snapshots = cumulative_metrics.withColumn("year", year).select(
        snapshot_date.alias("snapshot_date"),
        "customer_id",
        "first_purchase",
        "last_purchase",
        "invoices",
        "clv",
        churned.alias("churned"),
    )
    return _write_and_read(snapshots, output_dir, "customer_snapshots")


def _write_and_read(df: DataFrame, output_dir: str | None, name: str) -> DataFrame:
    table = StoredTable(
        df.sparkSession, output_folder(df.sparkSession, output_dir) / name
    )
    table.replace(df)
    return table.read()
