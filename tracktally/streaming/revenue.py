"""Streaming jobs that aggregate revenue by day, month and location."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    pmod,
    to_date,
    when,
    xxhash64,
    year,
)

from tracktally.functions.arithmetic import money_sum
from tracktally.plans import changes
from tracktally.plans.sales import LOCATION_COLUMNS, MONTH_COLUMNS, dated_invoice_sales
from tracktally.sources.id_ranges import id_range
from tracktally.sources.scratch import materialize, output_folder, materialize_for_reuse
from tracktally.sources.store import Source, Store
from tracktally.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    Pace,
    batch_store,
    consume,
    table_stream,
)
from tracktally.streaming.running_table import UpsertTable, RunningTotals

_LOCATION_COLUMNS = "billing_country string, billing_state string, billing_city string"
_LOCATION_PARTITIONS = 8


def stream_daily_revenue(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    pace: Pace = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Return the invoice count and billed revenue per day and market.

    A backdated invoice updates the totals for its invoice date. Spark's state store holds one row
    per day and market, so it stays small without a watermark.
    """
    output = output_folder(spark, output_dir) / "stream_daily_revenue"
    daily_table = UpsertTable(
        output / "daily_revenue",
        "sale_date date, billing_country string, number_of_invoices bigint,"
        " total_revenue decimal(38,2)",
        keys=["sale_date", "billing_country"],
        label=year("sale_date"),
    )
    totals = (
        table_stream(Store.open(spark, source), "invoice", output, pace)
        .where(col("invoice_date").isNotNull())
        .groupBy(to_date("invoice_date").alias("sale_date"), "billing_country")
        .agg(
            count("*").alias("number_of_invoices"),
            money_sum("total").alias("total_revenue"),
        )
    )
    # Materialize even an already applied batch: Spark commits state only if the batch is computed.
    consume(
        totals,
        lambda df, batch_id: daily_table.apply(batch_id, materialize(df)),
        output,
        pace,
    )
    return daily_table.read()


def stream_monthly_sales(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    pace: Pace = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Compute monthly sales by joining the invoice line stream to the static invoice table.

    Counted invoice ids are stored, so an invoice whose lines span batches is counted only once.
    """
    store = Store.open(spark, source)
    output = output_folder(spark, output_dir) / "stream_monthly_sales"
    counted_ids_table = UpsertTable(
        output / "counted_invoices",
        "invoice_id bigint",
        ["invoice_id"],
        id_range("invoice_id"),
    )
    monthly_table = RunningTotals(
        output / "monthly_sales",
        "purchase_year int, purchase_month int, sales_count bigint, revenue_gen decimal(38,2),"
        " tracks_bought bigint",
        keys=MONTH_COLUMNS,
        label=coalesce(col("purchase_year").cast("string"), lit("undated")),
    )

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        sales = materialize(dated_invoice_sales(batch_store(store, lines)))
        counted_ids = counted_ids_table.before(batch_id, near=sales).withColumn(
            "known", lit(True)
        )
        sales = sales.join(counted_ids, "invoice_id", "left")
        is_new = col("known").isNull()
        deltas = sales.groupBy(*MONTH_COLUMNS).agg(
            count_if(is_new).alias("sales_count"),
            F.sum("revenue").alias("revenue_gen"),
            F.sum("lines").alias("tracks_bought"),
        )
        monthly_table.apply(batch_id, deltas)
        counted_ids_table.apply(batch_id, sales.where(is_new))

    stream = table_stream(store, "invoice_line", output, pace).drop(
        "invoice_line_id", "track_id"
    )
    consume(stream, process_batch, output, pace)
    return monthly_table.read()


def stream_corrected_location_revenue(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    pace: Pace = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Update billed revenue per location from the invoice change data capture (CDC) stream.

    Totals are initialized from the static invoice table. A change that supersedes an invoice's
    previous change retracts the old row from the totals and adds the new one. Deletes are stored
    as tombstones, so an older change cannot restore a deleted invoice.
    """
    store = Store.open(spark, source)
    output = output_folder(spark, output_dir) / "stream_corrected_location_revenue"
    billing_columns = ["invoice_id", *LOCATION_COLUMNS, "total"]
    invoices = store["invoice"].select(*billing_columns)
    change_table = UpsertTable(
        output / "latest_change",
        "invoice_id bigint, changed_at timestamp_ntz, change_id bigint, op string,"
        f" {_LOCATION_COLUMNS}, total decimal(12,2)",
        keys=["invoice_id"],
        label=id_range("invoice_id"),
    )
    location_table = RunningTotals(
        output / "location_revenue",
        f"{_LOCATION_COLUMNS}, total_revenue decimal(38,2), number_of_invoices bigint,"
        " invoices_with_total bigint",
        keys=LOCATION_COLUMNS,
        label=pmod(xxhash64("billing_country"), lit(_LOCATION_PARTITIONS)),
        initial=_location_deltas(invoices.withColumn("sign", lit(1))),
        tidy=_drop_empty_locations,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming = materialize_for_reuse(changes.latest_changes(batch_df))
        existing = change_table.before(batch_id, near=incoming).join(
            incoming, "invoice_id", "left_semi"
        )
        latest = materialize(changes.latest_changes(incoming.unionByName(existing)))
        old_rows = changes.apply_changes(
            invoices.join(latest, "invoice_id", "left_semi"), existing
        )
        new_rows = latest.where(changes.is_upsert()).select(*billing_columns)
        signed_rows = old_rows.withColumn("sign", lit(-1)).unionByName(
            new_rows.withColumn("sign", lit(1))
        )
        location_table.apply(batch_id, _location_deltas(signed_rows))
        change_table.apply(batch_id, latest)

    stream = table_stream(store, "invoice_change", output, pace)
    valid_changes = changes.filter_valid_changes(changes.with_status(stream))
    consume(
        valid_changes.select(*billing_columns, *changes.CHANGE_ORDER_COLUMNS, "op"),
        process_batch,
        output,
        pace,
    )
    return location_table.read().drop("invoices_with_total")


def _location_deltas(invoices: DataFrame) -> DataFrame:
    """Aggregate invoices into per-location deltas, subtracting rows whose ``sign`` is -1."""
    sign, total = col("sign"), col("total")
    return invoices.groupBy(*LOCATION_COLUMNS).agg(
        F.sum(sign * total).alias("total_revenue"),
        F.sum(sign).alias("number_of_invoices"),
        F.sum(when(total.isNotNull(), sign).otherwise(0)).alias("invoices_with_total"),
    )


def _drop_empty_locations(totals: DataFrame) -> DataFrame:
    """Drop locations with no invoices, and set revenue to null where no invoice has a total."""
    revenue = when(col("invoices_with_total") > 0, col("total_revenue"))
    return totals.where(col("number_of_invoices") > 0).withColumn(
        "total_revenue", revenue
    )
