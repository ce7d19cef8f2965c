"""Streaming job that updates each customer's churn and inactivity status from invoices."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    flatten,
    get,
    least,
    lit,
    sort_array,
    to_date,
    transform,
    when,
)

from tracktally.defaults import CHURN_MONTHS, INACTIVE_MONTHS
from tracktally.functions.dates import add_months
from tracktally.operators.joins import union_all
from tracktally.sources.id_ranges import id_range
from tracktally.sources.scratch import materialize, output_folder
from tracktally.sources.store import Source, Store
from tracktally.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    Pace,
    consume,
    table_stream,
)
from tracktally.streaming.running_table import UpsertTable, RunningTotals


def stream_churn_status(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    pace: Pace = DEFAULT_STREAM_OPTIONS,
    gap_months: int = CHURN_MONTHS,
    inactive_months: int = INACTIVE_MONTHS,
) -> DataFrame:
    """Return each customer's last purchase, first churn date and inactivity flag.

    A late-arriving invoice can fill any purchase gap and retract a churn, so the state holds each
    customer's distinct purchase dates, bounded at one entry per calendar day. Status is evaluated
    as of the latest invoice timestamp, including invoices with no customer. Customers outside the
    batch are re-evaluated only when that event time advances and their status is due to change.
    """
    output = output_folder(spark, output_dir) / "stream_churn_status"
    status_table = UpsertTable(
        output / "customer_status",
        "customer_id bigint, last_purchase timestamp_ntz, first_churn_date date, inactive boolean,"
        " next_due timestamp_ntz, days array<date>",
        keys=["customer_id"],
        label=id_range("customer_id"),
    )
    event_time_table = RunningTotals(
        output / "clock",
        "stream string, clock timestamp_ntz",
        keys=["stream"],
        label=col("stream"),
        aggregates={"clock": F.max("clock")},
    )

    def get_event_time_before(batch_id: int) -> str | None:
        rows = (
            event_time_table.before(batch_id)
            .select(col("clock").cast("string"))
            .collect()
        )
        return rows[0].clock if rows else None

    def process_batch(invoices: DataFrame, batch_id: int) -> None:
        batch_purchases = materialize(
            invoices.groupBy("customer_id").agg(
                F.max("invoice_date").alias("last_purchase"),
                collect_set(to_date("invoice_date")).alias("days"),
            )
        )
        batch_event_time = batch_purchases.agg(lit("invoice"), F.max("last_purchase"))
        event_time_table.apply(batch_id, batch_event_time.toDF("stream", "clock"))
        max_event_time = get_event_time_before(batch_id + 1)
        as_of = lit(max_event_time).cast("timestamp_ntz")

        buyers = batch_purchases.where(col("customer_id").isNotNull())
        history_dfs = [
            buyers,
            status_table.before(batch_id, buyers).join(
                buyers, "customer_id", "left_semi"
            ),
        ]
        if max_event_time != get_event_time_before(batch_id):
            history_dfs.append(
                status_table.before(batch_id).where(col("next_due") < as_of)
            )
        histories = _merge_histories(*history_dfs)
        status_table.apply(
            batch_id, _with_status(histories, as_of, gap_months, inactive_months)
        )

    stream = table_stream(Store.open(spark, source), "invoice", output, pace)
    dated_invoices = stream.select("customer_id", "invoice_date").where(
        col("invoice_date").isNotNull()
    )
    consume(dated_invoices, process_batch, output, pace)
    return status_table.read().drop("next_due", "days")


def _with_status(
    histories: DataFrame, as_of: Column, gap_months: int, inactive_months: int
) -> DataFrame:
    """Add the status columns, evaluated at ``as_of``.

    Also adds ``next_due``, the time until which the status cannot change without a new purchase.
    """
    deadline = add_months(to_date("last_purchase"), gap_months)
    active_until = add_months("last_purchase", inactive_months)
    trailing_churn = when(deadline < to_date(as_of), deadline)
    first_churn = coalesce(_first_gap_churn_date("days", gap_months), trailing_churn)
    next_due = least(
        when(~col("inactive"), active_until),
        when(col("first_churn_date").isNull(), deadline.cast("timestamp_ntz")),
    )
    status_columns = {"first_churn_date": first_churn, "inactive": active_until < as_of}
    return histories.withColumns(status_columns).withColumn("next_due", next_due)


def _merge_histories(*dfs: DataFrame) -> DataFrame:
    """Merge purchase histories into one row per customer. Each input is unique by customer."""
    histories = union_all(
        [df.select("customer_id", "last_purchase", "days") for df in dfs]
    )
    days = sort_array(array_distinct(flatten(collect_list("days"))))
    return histories.groupBy("customer_id").agg(
        F.max("last_purchase").alias("last_purchase"), days.alias("days")
    )


def _first_gap_churn_date(days_column: str, gap_months: int) -> Column:
    """Return the earliest churn date between consecutive purchases in a sorted date array."""

    def get_churn_date(day: Column, index: Column) -> Column:
        deadline = add_months(day, gap_months)
        return when(deadline < get(days_column, index + 1), deadline)

    return array_min(transform(days_column, get_churn_date))
