"""Each stream's final result must match the equivalent batch query over the same tables."""

import random
from collections import Counter
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests import stores
from tests.support import assert_matches_sql, assert_same_rows, create_df, rows
from tracktally import Store, StoredTable
from tracktally.sources.folder import Folder
from tracktally.sources.id_ranges import within_id_spans
from tracktally.streaming import (
    charts,
    charts_sql,
    churn,
    churn_sql,
    lines,
    lines_sql,
    revenue,
    revenue_sql,
)
from tracktally.streaming.runner import Pace
from tracktally.streaming.running_table import RunningTotals

ONE_FILE_PER_BATCH = Pace(batch_bytes=1)

# (streaming job, reference SQL, last table the job updates in each micro-batch)
STREAMS = [
    (revenue.stream_daily_revenue, revenue_sql.STREAM_DAILY_REVENUE, "daily_revenue"),
    (
        revenue.stream_monthly_sales,
        revenue_sql.STREAM_MONTHLY_SALES,
        "counted_invoices",
    ),
    (
        revenue.stream_corrected_location_revenue,
        revenue_sql.STREAM_CORRECTED_LOCATION_REVENUE,
        "latest_change",
    ),
    (
        lines.stream_dedup_invoice_lines,
        lines_sql.STREAM_DEDUP_INVOICE_LINES,
        "distinct_lines",
    ),
    (lines.stream_invoice_baskets, lines_sql.STREAM_INVOICE_BASKETS, "baskets"),
    (churn.stream_churn_status, churn_sql.STREAM_CHURN_STATUS, "customer_status"),
    (
        charts.stream_weekly_track_chart,
        charts_sql.STREAM_WEEKLY_TRACK_CHART,
        "weekly_chart",
    ),
    (charts.stream_genre_pairs, charts_sql.STREAM_GENRE_PAIRS, "invoice_genres"),
]


class LandingZone:
    """A source directory with one folder per table; each delivery adds a Parquet file."""

    def __init__(self, folder):
        self.folder = folder
        self.deliveries = 0

    def deliver(self, **tables):
        self.deliveries += 1
        for name, data in tables.items():
            target = self.folder / f"{name}.parquet"
            target.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                stores.arrow_table(name, data), target / f"{self.deliveries}.parquet"
            )


@pytest.fixture
def inbox(tmp_path):
    return LandingZone(tmp_path / "in")


def deliver_in_shuffled_thirds(landing_zone):
    tables = stores.awkward()
    for data in tables.values():
        random.Random(4).shuffle(data)
    for offset in range(3):
        landing_zone.deliver(**{name: data[offset::3] for name, data in tables.items()})


def test_running_totals_stay_correct_and_rewrite_only_affected_partitions(
    spark, tmp_path, as_if_large
):
    partition_expr = (col("id") / 1000).cast("int")
    totals = RunningTotals(
        Folder(spark, tmp_path), "id bigint, n bigint", ["id"], partition_expr
    )
    table = StoredTable(spark, tmp_path)
    expected = Counter()

    def apply_and_get_rewritten_partitions(batch_id, ids):
        totals.apply(
            batch_id, create_df(spark, "id bigint, n bigint", [(i, 1) for i in ids])
        )
        expected.update(ids)
        assert_same_rows(table.read(), expected.items())
        previous_folders = table.version(batch_id).folders
        return {
            name
            for name, _ in table.version().folders.items() - previous_folders.items()
        }

    assert apply_and_get_rewritten_partitions(0, range(0, 3000, 10)) == {"0", "1", "2"}
    assert apply_and_get_rewritten_partitions(1, [1, 1000]) == {"0", "1"}
    assert apply_and_get_rewritten_partitions(2, range(1000)) == {"0"}


def test_stream_from_stored_table_cannot_resume_after_overwrite(
    spark, corner_shop, tmp_path
):
    invoices = StoredTable(spark, tmp_path / "invoice")
    invoices.replace(Store(spark, corner_shop)["invoice"], col("invoice_id") % 3)
    for _ in range(2):
        daily = revenue.stream_daily_revenue(spark, tmp_path, tmp_path / "out")
        assert_matches_sql(daily, corner_shop, revenue_sql.STREAM_DAILY_REVENUE)
    invoices.replace(invoices.read())
    with pytest.raises(ValueError, match="rewritten"):
        revenue.stream_daily_revenue(spark, tmp_path, tmp_path / "out")
    daily = revenue.stream_daily_revenue(spark, tmp_path, tmp_path / "anew")
    assert_matches_sql(daily, corner_shop, revenue_sql.STREAM_DAILY_REVENUE)


def test_paused_stream_returns_current_result_without_ingesting(spark, inbox, tmp_path):
    job = partial(
        lines.stream_dedup_invoice_lines, spark, inbox.folder, tmp_path / "out"
    )
    inbox.deliver(invoice_line=[(1, 1, 101, "1.00", 1)])
    with pytest.raises(FileNotFoundError, match="no stream has run"):
        job(Pace(paused=True))
    job()
    inbox.deliver(invoice_line=[(2, 1, 102, "1.00", 1)])
    assert (job(Pace(paused=True)).count(), job().count()) == (1, 2)


def test_streams_can_share_an_output_folder(spark, corner_shop, tmp_path):
    assert lines.stream_dedup_invoice_lines(spark, corner_shop, tmp_path).count() == 13
    assert revenue.stream_monthly_sales(spark, corner_shop, tmp_path).count() == 8


def invoice(invoice_id, customer_id, invoice_date):
    return invoice_id, customer_id, invoice_date, "USA", "CA", "Fresno", "1.00"


def test_churn_tracks_event_time_and_is_retracted_by_late_invoice(
    spark, inbox, tmp_path
):
    def ingest_and_get_status(*new_invoices):
        inbox.deliver(invoice=new_invoices)
        (status,) = churn.stream_churn_status(
            spark, inbox.folder, tmp_path / "out"
        ).collect()
        return str(status.first_churn_date), status.inactive

    assert ingest_and_get_status(invoice(1, 1, "2020-02-29")) == ("None", False)
    assert ingest_and_get_status(invoice(2, None, "2021-06-01")) == ("2021-02-28", True)
    assert ingest_and_get_status(invoice(3, 1, "2021-05-01")) == ("2021-02-28", False)
    assert ingest_and_get_status(invoice(4, 1, "2020-10-01")) == ("None", False)


def test_batch_reads_only_affected_partitions_when_max_event_time_is_unchanged(
    spark, inbox, tmp_path, monkeypatch
):
    inbox.deliver(
        invoice=[invoice(1, 1, "2021-06-01"), invoice(2, 10**9, "2020-01-01")]
    )
    churn.stream_churn_status(spark, inbox.folder, tmp_path / "out")
    original_read = StoredTable.read
    requested_partitions = []

    def spy_read(table, partitions=None, number=None):
        if table.folder.path.endswith("customer_status") and number == 1:
            requested_partitions.append(partitions and set(partitions))
        return original_read(table, partitions, number)

    monkeypatch.setattr(StoredTable, "read", spy_read)
    inbox.deliver(invoice=[invoice(3, 1, "2021-01-01")])
    assert churn.stream_churn_status(spark, inbox.folder, tmp_path / "out").count() == 2
    assert requested_partitions and all(
        partitions == {"0"} for partitions in requested_partitions
    )


def test_refund_restores_previously_outranked_track_to_chart(spark, inbox, tmp_path):
    inbox.deliver(
        invoice=[invoice(1, 1, "2021-01-06")], track=stores.SMALL_STORE["track"]
    )

    def ingest_and_get_top_track(*new_lines):
        inbox.deliver(invoice_line=new_lines)
        chart = charts.stream_weekly_track_chart(
            spark, inbox.folder, tmp_path / "out", k=1
        )
        return rows(chart.select("track_id", "revenue"))

    assert ingest_and_get_top_track((1, 1, 101, "1.00", 2), (2, 1, 102, "1.00", 3)) == [
        (102, "3.00")
    ]
    assert ingest_and_get_top_track((3, 1, 102, "1.00", -2)) == [(101, "2.00")]


def test_empty_location_is_removed_and_not_restored_by_stale_change(
    spark, inbox, tmp_path
):
    inbox.deliver(invoice=[invoice(1, 1, "2021-01-06")])

    def ingest_and_get_revenue(change_id, op, day, total):
        location = ("Fiji", None, "Ur")
        inbox.deliver(
            invoice_change=[
                (change_id, op, f"2022-01-0{day}", 1, 1, None, *location, total)
            ]
        )
        return revenue.stream_corrected_location_revenue(
            spark, inbox.folder, tmp_path / "out"
        )

    assert_same_rows(
        ingest_and_get_revenue(1, "U", 1, "2.50"), [("Fiji", None, "Ur", "2.50", 1)]
    )
    assert_same_rows(
        ingest_and_get_revenue(2, "U", 2, None), [("Fiji", None, "Ur", None, 1)]
    )
    assert ingest_and_get_revenue(3, "D", 4, None).isEmpty()
    assert ingest_and_get_revenue(4, "I", 3, "9.00").isEmpty()


def test_batch_of_new_invoices_does_not_rewrite_existing_files(spark, inbox, tmp_path):
    for invoice_id in (1, 10**9):
        inbox.deliver(invoice_line=[(invoice_id, invoice_id, 101, "1.00", 1)])
        lines.stream_dedup_invoice_lines(spark, inbox.folder, tmp_path / "out")
    table = StoredTable(
        spark, tmp_path / "out/stream_dedup_invoice_lines/distinct_lines"
    )
    assert table.version(1).folders.items() < table.version(2).folders.items()


def test_id_spans_cover_all_ids_and_exclude_large_gaps(spark):
    rng = random.Random(6)
    ids = [*(rng.randrange(-(10**9), 10**9) for _ in range(200)), 10**10, None]
    batch = create_df(spark, "id bigint", [(value,) for value in ids])
    span_filter = within_id_spans(batch, "id")
    assert batch.where(span_filter).count() == 201
    assert spark.range(2 * 10**9, 10**10, 10**8).where(span_filter).isEmpty()
