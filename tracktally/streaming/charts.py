"""Streaming jobs that update weekly track charts and genre co-purchases from invoice lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    coalesce,
    col,
    collect_set,
    concat_ws,
    desc,
    quarter,
    size,
    sort_array,
    year,
)

from tracktally.defaults import HOME_MARKET
from tracktally.functions.dates import week_start
from tracktally.operators.joins import lookup
from tracktally.operators.pairs import PAIR, array_pairs, count_pairs
from tracktally.operators.ranking import first_per_group
from tracktally.plans.co_purchases import basket_contents
from tracktally.plans.sales import invoiced_lines, sum_revenue
from tracktally.sources.id_ranges import id_range
from tracktally.sources.scratch import materialize, output_folder
from tracktally.sources.store import Source, Store
from tracktally.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    Pace,
    batch_store,
    consume,
    table_stream,
)
from tracktally.streaming.running_table import UpsertTable, RunningTotals


def stream_weekly_track_chart(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    pace: Pace = DEFAULT_STREAM_OPTIONS,
    market: str = HOME_MARKET,
    k: int = 10,
) -> DataFrame:
    """Return a market's top ``k`` tracks by line revenue for each week (Monday to Sunday).

    Revenue is stored for every track, not just the top ``k``, because a refund or a late-arriving
    line can move any track into the chart.
    """
    store = Store.open(spark, source)
    output = output_folder(spark, output_dir) / "stream_weekly_track_chart"
    revenue_table = RunningTotals(
        output / "weekly_revenue",
        "week_start date, track_id bigint, revenue decimal(38,2)",
        keys=["week_start", "track_id"],
        label=concat_ws("-", year("week_start"), quarter("week_start")),
    )
    chart_table = UpsertTable(
        output / "weekly_chart",
        "week_start date, ranking int, track_id bigint, revenue decimal(38,2)",
        keys=["week_start"],
        label=year("week_start"),
    )

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        market_lines = (
            invoiced_lines(batch_store(store, lines), "billing_country", "invoice_date")
            .where((col("billing_country") == market) & col("invoice_date").isNotNull())
            .withColumn("week_start", week_start("invoice_date"))
        )
        sales = sum_revenue(market_lines, "week_start", "track_id")
        sales = materialize(sales.join(store["track"], "track_id", "left_semi"))
        revenue_table.apply(batch_id, sales)

        weeks = materialize(sales.select("week_start").distinct())
        weekly_totals = lookup(
            revenue_table.before(batch_id + 1, near=weeks),
            weeks,
            "week_start",
            "left_semi",
        )
        rank_order = [desc("revenue"), "track_id"]
        chart_table.apply(
            batch_id, first_per_group(weekly_totals, ["week_start"], rank_order, k)
        )

    stream = table_stream(store, "invoice_line", output, pace).drop("invoice_line_id")
    consume(stream, process_batch, output, pace)
    return chart_table.read()


def stream_genre_pairs(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    pace: Pace = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Count the invoices that contain each pair of genres, using catalogued lines only.

    The state holds each invoice's set of genres, whose size is bounded by the genre table. A batch
    counts only the pairs that are new to an invoice.
    """
    store = Store.open(spark, source)
    output = output_folder(spark, output_dir) / "stream_genre_pairs"
    basket_table = UpsertTable(
        output / "invoice_genres",
        "invoice_id bigint, genres array<bigint>",
        keys=["invoice_id"],
        label=id_range("invoice_id"),
    )
    pair_table = RunningTotals(
        output / "genre_pairs",
        "genre_id bigint, genre_id2 bigint, pairs_count bigint",
        keys=["genre_id", "genre_id2"],
        label=id_range("genre_id"),
    )

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        batch_genres = materialize(
            basket_contents(batch_store(store, lines))
            .groupBy("invoice_id")
            .agg(collect_set("genre_id").alias("arrived"))
        )
        updated_baskets = (
            batch_genres.join(
                basket_table.before(batch_id, near=batch_genres), "invoice_id", "left"
            )
            .withColumn("known", coalesce("genres", array()))
            .withColumn("genres", sort_array(array_union("known", "arrived")))
            .where(size("genres") > size("known"))
        )
        had_first, had_second = (array_contains("known", col(name)) for name in PAIR)
        deltas = count_pairs(
            array_pairs(updated_baskets, "genres").where(~(had_first & had_second))
        )
        pair_table.apply(batch_id, deltas.toDF("genre_id", "genre_id2", "pairs_count"))
        basket_table.apply(batch_id, updated_baskets)

    stream = table_stream(store, "invoice_line", output, pace).select(
        "invoice_id", "track_id"
    )
    consume(stream, process_batch, output, pace)
    return pair_table.read()
