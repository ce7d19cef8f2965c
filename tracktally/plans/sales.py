"""Join invoice lines to their invoices and to the catalog.

The joins also filter: a line is *catalogued* only if its track, genre, album and artist all exist.
The large joins carry ids rather than names; names are looked up for a report's final rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, month, sequence, year

from tracktally.functions.arithmetic import money_sum
from tracktally.functions.dates import month_start
from tracktally.functions.text import full_name
from tracktally.operators.joins import lookup
from tracktally.operators.ranking import extreme_sums
from tracktally.sources.scratch import materialize_for_reuse
from tracktally.sources.store import Store

LOCATION_COLUMNS = ["billing_country", "billing_state", "billing_city"]
MONTH_COLUMNS = ["purchase_year", "purchase_month"]

# Invoice lines that match on these columns are treated as duplicates.
LINE_DEDUP_KEYS = ["invoice_id", "track_id", "unit_price", "quantity"]


def line_revenue() -> Column:
    """Return quantity times unit price, or null if either is missing."""
    return col("quantity") * col("unit_price")


def billed_totals() -> list[Column]:
    """Return invoice aggregates for billed ``total_revenue`` and ``number_of_invoices``."""
    return [
        money_sum("total").alias("total_revenue"),
        count("*").alias("number_of_invoices"),
    ]


def names(store: Store, table: str) -> DataFrame:
    """Select ``<table>_id`` and ``<table>_name`` (``title`` for albums) from a catalog table."""
    name = col("title") if table == "album" else col("name").alias(f"{table}_name")
    return store[table].select(f"{table}_id", name)


def customer_names(store: Store) -> DataFrame:
    """Return each ``customer_id`` with its ``full_name``."""
    return store["store_customer"].select("customer_id", full_name().alias("full_name"))


def album_tracks(store: Store) -> DataFrame:
    """Return ``track_id`` and ``album_id`` for tracks whose album exists."""
    tracks = store["track"].select("track_id", "album_id")
    return lookup(tracks, store["album"], "album_id", "left_semi")


def genre_tracks(store: Store) -> DataFrame:
    """Return ``track_id``, ``album_id`` and ``genre_id`` for tracks whose genre exists."""
    tracks = store["track"].select("track_id", "album_id", "genre_id")
    return lookup(tracks, store["genre"], "genre_id", "left_semi")


def catalog(store: Store) -> DataFrame:
    """Return track, genre, album and artist ids for tracks whose genre, album and artist exist."""
    albums = store["album"].select("album_id", "artist_id")
    albums = lookup(albums, store["artist"], "artist_id", "left_semi")
    return lookup(genre_tracks(store), albums, "album_id", keys_like=store["track"])


def invoiced_lines(store: Store, *invoice_columns: str) -> DataFrame:
    """Return lines whose invoice exists, with their ``revenue`` and the given invoice columns."""
    return _with_invoices(store["invoice_line"], store, invoice_columns)


def invoiced_lines_for_tracks(
    store: Store, tracks: DataFrame, *invoice_columns: str, how: str = "inner"
) -> DataFrame:
    """Return the `invoiced_lines` for the given tracks, including the track columns.

    With ``how="left"``, unmatched lines are kept with null track columns. Invoices are joined
    last so that grouping by invoice needs no further shuffle.
    """
    lines = lookup(store["invoice_line"], tracks, "track_id", how)
    return _with_invoices(lines, store, invoice_columns)


def _with_invoices(lines: DataFrame, store: Store, columns: Sequence[str]) -> DataFrame:
    invoices = store["invoice"].select("invoice_id", *columns)
    lines = lookup(lines, invoices, "invoice_id", keys_like=store["invoice_line"])
    return lines.withColumn("revenue", line_revenue())


def track_lines(store: Store) -> DataFrame:
    """Return customer, market, track, genre and revenue for invoiced lines whose track exists."""
    tracks = store["track"].select("track_id", "genre_id")
    lines = invoiced_lines_for_tracks(store, tracks, "customer_id", "billing_country")
    return lines.select("customer_id", "billing_country", *tracks.columns, "revenue")


def genre_lines(store: Store) -> DataFrame:
    """Return the `track_lines` whose genre exists."""
    return lookup(store.derive(track_lines), store["genre"], "genre_id", "left_semi")


def catalogued_lines(store: Store, *invoice_columns: str) -> DataFrame:
    """Return invoiced, catalogued lines with their catalog ids and the given invoice columns."""
    return invoiced_lines_for_tracks(store, store.derive(catalog), *invoice_columns)


def track_sales(store: Store) -> DataFrame:
    """Aggregate worldwide ``lines`` and ``revenue`` per track, including lines with no invoice."""
    return _line_totals(store["invoice_line"], "track_id")


def market_track_sales(store: Store, market: str) -> DataFrame:
    """Sum one market's ``revenue`` per ``track_id``, reducing each hot key to a single row."""
    lines = invoiced_lines(store, "billing_country")
    return sum_revenue(lines.where(col("billing_country") == market), "track_id")


def customer_track_extremes(store: Store) -> DataFrame:
    """Compute the `extreme_sums` of line revenue per ``customer_id`` and existing ``track_id``."""
    lines = store.derive(track_lines, reread=True).where(col("customer_id").isNotNull())
    return extreme_sums(lines, ["customer_id"], "track_id", "revenue")


def sum_revenue(sales: DataFrame, *keys: str) -> DataFrame:
    """Sum ``revenue`` per group; the result is null if all of the group's values are null."""
    return sales.groupBy(*keys).agg(money_sum("revenue").alias("revenue"))


def invoice_sales(lines: DataFrame) -> DataFrame:
    """Aggregate the number of ``lines`` and their ``revenue`` per ``invoice_id``."""
    return _line_totals(lines, "invoice_id")


def _line_totals(lines: DataFrame, key: str) -> DataFrame:
    return lines.groupBy(key).agg(
        count("*").alias("lines"), money_sum(line_revenue()).alias("revenue")
    )


def purchase_aggregates() -> list[Column]:
    """Return line aggregates for ``revenue`` and ``tracks``, the count of non-null track ids."""
    return [
        money_sum(line_revenue()).alias("revenue"),
        count("track_id").alias("tracks"),
    ]


def customer_invoice_sales(store: Store) -> DataFrame:
    """Return the ``customer_id`` and `purchase_aggregates` for each invoice that has lines."""
    totals = store["invoice_line"].groupBy("invoice_id").agg(*purchase_aggregates())
    return totals.join(store["invoice"], "invoice_id").select(
        "customer_id", "revenue", "tracks"
    )


def invoice_month() -> list[Column]:
    """Derive the `MONTH_COLUMNS` from ``invoice_date``; both are null if the date is null."""
    return [
        year("invoice_date").alias("purchase_year"),
        month("invoice_date").alias("purchase_month"),
    ]


def dated_invoice_sales(store: Store) -> DataFrame:
    """Return the `invoice_sales` of existing invoices, with their `invoice_month`."""
    months = store["invoice"].select("invoice_id", *invoice_month())
    return months.join(invoice_sales(store["invoice_line"]), "invoice_id")


def market_months(invoices: DataFrame, *measures: Column) -> DataFrame:
    """Aggregate ``invoices``, billed ``revenue`` and ``measures`` per market and ``month_start``.

    All markets share one continuous range of months. Months without invoices are filled with 0
    for ``invoices`` and ``revenue``.
    """
    monthly_totals = materialize_for_reuse(
        invoices.where(
            col("billing_country").isNotNull() & col("invoice_date").isNotNull()
        )
        .groupBy("billing_country", month_start("invoice_date").alias("month_start"))
        .agg(
            count("*").alias("invoices"), money_sum("total").alias("revenue"), *measures
        )
    )
    calendar = sequence(
        F.min("month_start"), F.max("month_start"), expr("interval 1 month")
    )
    month_spine = (
        monthly_totals.select("billing_country")
        .distinct()
        .withColumn("calendar", monthly_totals.agg(calendar).scalar())
        .select("billing_country", explode("calendar").alias("month_start"))
    )
    gap_filled = month_spine.join(
        monthly_totals, ["billing_country", "month_start"], "left"
    )
    return gap_filled.fillna(0, ["invoices", "revenue"])
