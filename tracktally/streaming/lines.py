"""Streaming jobs that deduplicate invoice lines and aggregate them into baskets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tracktally.plans.sales import LINE_DEDUP_KEYS, line_revenue
from tracktally.sources.id_ranges import id_range
from tracktally.sources.scratch import output_folder
from tracktally.sources.store import Source, Store
from tracktally.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    Pace,
    consume,
    table_stream,
)
from tracktally.streaming.running_table import RunningTotals


def stream_dedup_invoice_lines(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    pace: Pace = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Deduplicate invoice lines, keeping each line's lowest id and its number of occurrences.

    The stored table serves as the job's state, so duplicates are detected however late they arrive.
    """
    output = output_folder(spark, output_dir) / "stream_dedup_invoice_lines"
    dedup_table = RunningTotals(
        output / "distinct_lines",
        "invoice_line_id bigint, invoice_id bigint, track_id bigint, unit_price decimal(12,2),"
        " quantity int, postings bigint",
        keys=LINE_DEDUP_KEYS,
        label=id_range("invoice_id"),
        aggregates={"invoice_line_id": F.min("invoice_line_id")},
    )

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        line_counts = dedup_table.combine(lines.withColumn("postings", lit(1)))
        dedup_table.apply(batch_id, line_counts)

    stream = table_stream(Store.open(spark, source), "invoice_line", output, pace)
    consume(stream, process_batch, output, pace)
    return dedup_table.read()


def stream_invoice_baskets(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    pace: Pace = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Join the invoice and invoice line streams into baskets, regardless of arrival order.

    Both streams are aggregated into one stored row per invoice id, which is returned once it has
    the invoice and at least one line. Unlike a stream-stream join, this tolerates unbounded
    lateness without keeping every line in state.
    """
    store = Store.open(spark, source)
    output = output_folder(spark, output_dir) / "stream_invoice_baskets"
    basket_table = RunningTotals(
        output / "baskets",
        "invoice_id bigint, customer_id bigint, spending decimal(12,2), total_track bigint,"
        " line_revenue decimal(38,2), invoiced boolean",
        keys=["invoice_id"],
        label=id_range("invoice_id"),
        # Invoice ids are unique, so max just picks the only non-null value.
        aggregates={
            name: F.max(name) for name in ("customer_id", "spending", "invoiced")
        },
    )
    invoices = table_stream(store, "invoice", output, pace).select(
        "invoice_id",
        "customer_id",
        col("total").alias("spending"),
        lit(True).alias("invoiced"),
    )
    lines = table_stream(store, "invoice_line", output, pace).select(
        "invoice_id", lit(1).alias("total_track"), line_revenue().alias("line_revenue")
    )
    stream = invoices.unionByName(lines, allowMissingColumns=True)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        basket_table.apply(batch_id, basket_table.combine(batch_df))

    consume(stream.where(col("invoice_id").isNotNull()), process_batch, output, pace)
    return (
        basket_table.read()
        .where(col("invoiced") & (col("total_track") > 0))
        .drop("invoiced")
    )
