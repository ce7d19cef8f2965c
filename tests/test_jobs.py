"""Tests for job outputs, recovery from interruptions, and idempotent reruns."""

from datetime import datetime

import pytest

from tests import stores
from tests.stores import SMALL_STORE
from tests.support import (
    Interrupted,
    assert_matches_sql,
    assert_same_rows,
    snapshot_files,
    create_df,
    recorded_stages,
    rows,
)
from tracktally import Store, StoredTable
from tracktally.jobs import restatement
from tracktally.jobs.cleanup import clean_store_tables, merge_same_name_playlists
from tracktally.jobs.corrections import merge_invoice_changes, validate_invoice_changes
from tracktally.jobs.invoice_history import invoice_version_history
from tracktally.jobs.load import export_store_tables, load_store_tables
from tracktally.jobs.marts import customer_value_table, sales_fact_table
from tracktally.jobs.monthly_refresh import refresh_monthly_sales
from tracktally.jobs.release_years import album_with_release_year, backfill_release_year
from tracktally.jobs.report_run import store_report_run
from tracktally.jobs.restatement import (
    ReconciliationError,
    current_release,
    publish_restated_sales,
)
from tracktally.sources.schemas import STORE_TABLES
from tracktally.sources.store import SchemaError


def make_change(change_id, op, hour, invoice_id, invoice_date=None, total="1.00"):
    changed_at = datetime(2022, 1, 1, hour)
    return (
        change_id,
        op,
        changed_at,
        invoice_id,
        1,
        invoice_date,
        "USA",
        "CA",
        "Fresno",
        total,
    )


class TestReportRun:

    def test_writes_nothing_on_column_type_mismatch(self, spark, corner_shop, tmp_path):
        genres = create_df(spark, "genre_id string, name string", [])
        with pytest.raises(SchemaError, match="genre.genre_id"):
            store_report_run(
                spark, Store(spark, corner_shop, {"genre": genres}), tmp_path
            )
        assert not snapshot_files(tmp_path)


class TestLoad:
    @pytest.fixture
    def exports(self, tmp_path):
        """Return a directory with a header-only CSV export for each table."""
        for name, schema in STORE_TABLES.items():
            (tmp_path / f"{name}.csv").write_text(",".join(schema.names) + "\n")
        return tmp_path

    def test_csv_round_trip_is_lossless_and_idempotent(self, spark, awkward, tmp_path):
        export_store_tables(spark, awkward, tmp_path / "csv")
        for _ in range(2):
            summary = load_store_tables(spark, tmp_path / "csv", tmp_path / "loaded")
        assert summary.where("rows_rejected > 0").isEmpty()
        loaded = Store(spark, tmp_path / "loaded")
        for name in STORE_TABLES:
            assert_matches_sql(loaded[name], awkward, f"SELECT * FROM {name}")

    def test_quarantines_invalid_records_with_reason(self, spark, exports):
        # Synthetic records, deliberately corrupted for this test.
        records = {
            "1,1,101,0.99,1": None,
            "2,,,,": None,
            '3,1,101,"12,50",1': "bad_unit_price",
            "4,1,101,0.999,1": "bad_unit_price",
            "5,1,101,0.99,many": "bad_quantity",
            "6,1,101": "wrong_field_count",
            "7,1,101,0.99,1,1": "wrong_field_count",
            ",1,101,0.99,1": "null_key",
            "8,1,101,0.99,1": "duplicate_key",
            "8,1,102,0.99,1": "duplicate_key",
        }
        with open(exports / "invoice_line.csv", "a") as file:
            file.write("\n".join(records))

        summary = load_store_tables(spark, exports, exports / "out")

        assert ("invoice_line", 2, 8, 4, 0) in rows(summary)
        rejected = StoredTable(spark, exports / "out/rejected/invoice_line").read()
        assert_same_rows(
            rejected.select("problem"), [(err,) for err in records.values() if err]
        )
        assert sum("12,50" in record for _, record in rows(rejected)) == 1

    def test_writes_valid_records_once_despite_rejections(self, spark, exports):
        # Synthetic data: 1,000 valid records and two deliberately corrupted ones.
        records = [f"{line_id},1,101,0.99,1" for line_id in range(1000)] + [
            "x,,,,",
            ",,,,",
        ]
        with open(exports / "invoice_line.csv", "a") as file:
            file.write("\n".join(records))

        with recorded_stages(spark) as stages:
            summary = rows(load_store_tables(spark, exports, exports / "out"))

        assert ("invoice_line", 1000, 2, 0, 0) in summary
        assert sum(stage.outputRecords() for stage in stages) == 1000 + 2 * 2
        assert sum(stage.inputRecords() for stage in stages) == 3 * 1002
        assert not any(
            stage.peakExecutionMemory() for stage in stages if stage.outputRecords()
        )
        files = (exports / "out/invoice_line").rglob("*.parquet")
        assert spark.read.parquet(*map(str, files)).count() == 1000

    def test_handles_null_keys_duplicate_keys_and_empty_tables(
        self, spark, exports, as_if_large
    ):
        # Synthetic records, deliberately corrupted for this test.
        records = {
            "artist": '1,Ann\n1,Ann\n2,\n3,""\n3,Bo,extra\n,Cy\n,Cy\n4,夜🎵\n',
            "genre": "1,Folk\n1,\n",
            "media_type": "x,MP3\n",
            "playlist_track": "1,2\n1,2\n1,\n",
        }
        for name, text in records.items():
            with open(exports / f"{name}.csv", "a", encoding="utf-8") as file:
                file.write(text)

        summary = load_store_tables(spark, exports, exports / "out")

        expected = dict.fromkeys(STORE_TABLES, (0, 0, 0, 0)) | {
            "artist": (3, 5, 1, 2),
            "genre": (0, 2, 0, 0),
            "media_type": (0, 1, 0, 0),
            "playlist_track": (2, 1, 0, 0),
        }
        assert_same_rows(
            summary, [(name, *counts) for name, counts in expected.items()]
        )
        for name, schema in STORE_TABLES.items():
            assert StoredTable(spark, exports / "out" / name).read().schema == schema
            assert len(list((exports / "out" / name / "data").iterdir())) == 1
        assert_same_rows(
            Store(spark, exports / "out")["artist"], [(2, None), (3, ""), (4, "夜🎵")]
        )
        assert_same_rows(
            StoredTable(spark, exports / "out/rejected/artist").read(),
            [("duplicate_key", '{"artist_id":1,"name":"Ann"}')] * 2
            + [("null_key", '{"artist_id":null,"name":"Cy"}')] * 2
            + [("wrong_field_count", "3,Bo,extra")],
        )

    def test_interrupted_load_leaves_table_unchanged(
        self, spark, exports, stop_before_publishing
    ):
        (exports / "genre.csv").write_text("genre_id,name\n1,Folk\n")
        load_store_tables(spark, exports, exports / "out")
        before = snapshot_files(exports / "out/genre")
        (exports / "genre.csv").write_text("genre_id,name\n2,Dub\n")
        stop_before_publishing("genre")
        with pytest.raises(Interrupted):
            load_store_tables(spark, exports, exports / "out")
        assert snapshot_files(exports / "out/genre") == before

    def test_raises_on_column_order_mismatch(self, spark, exports):
        (exports / "playlist_track.csv").write_text("track_id,playlist_id\n1,2\n")
        with pytest.raises(Exception, match="header does not conform"):
            load_store_tables(spark, exports)

    def test_missing_export_raises_before_writing(self, spark, tmp_path):
        with pytest.raises(SchemaError, match="no export of store_customer"):
            load_store_tables(spark, tmp_path, tmp_path / "out")
        assert not snapshot_files(tmp_path)


class TestCleanup:
    @pytest.mark.parametrize("stop_at", ["playlist_track", "playlist"])
    def test_in_place_cleanup_recovers_from_interruption(
        self, spark, tmp_path, stop_before_publishing, stop_at
    ):
        store_dir = stores.write(tmp_path, SMALL_STORE)
        source_files = snapshot_files(store_dir)
        stop_before_publishing(stop_at)
        with pytest.raises(Interrupted):
            clean_store_tables(spark, store_dir, store_dir)
        clean_store_tables(spark, store_dir, store_dir)

        assert_same_rows(
            Store(spark, store_dir)["playlist_track"], [(1, 101), (2, 102)]
        )
        assert_same_rows(
            clean_store_tables(spark, store_dir, store_dir),
            [
                ("invoice_line", 13, 0, 13),
                ("playlist", 2, 0, 2),
                ("playlist_track", 2, 0, 2),
            ],
        )
        assert source_files.items() <= snapshot_files(store_dir).items()

    def test_merged_playlists_keep_all_tracks(self, spark, tmp_path):
        store_dir = stores.write(
            tmp_path,
            {
                "playlist": [(1, "Café"), (2, " CAFE"), (3, None), (4, None), (5, "")],
                "playlist_track": [(1, 10), (2, 10), (2, 11), (4, 12), (9, 13)],
            },
        )
        merged = merge_same_name_playlists(spark, store_dir, store_dir)
        assert_same_rows(merged, [(1, "Café", 2, 2), (3, None, 2, 1), (5, "", 1, 0)])

        merge_same_name_playlists(spark, store_dir, store_dir)
        store = Store(spark, store_dir)
        assert_same_rows(store["playlist"], [(1, "Café"), (3, None), (5, "")])
        assert_same_rows(store["playlist_track"], [(1, 10), (1, 11), (3, 12), (9, 13)])


def test_backfilled_release_years_persist_across_runs(spark, corner_shop, tmp_path):
    reports = [
        (10, 1990, "2020-01-01"),
        (10, 1995, "2021-01-01"),
        (10, 1994, "2021-01-01"),
        (10, 87, "2022-01-01"),
        (20, 2001, None),
        (99, 2001, "2020-01-01"),
    ]
    store_dir = stores.write(tmp_path / "shop", SMALL_STORE, album_release=reports)
    expected = [
        (*album, 1994 if album[0] == 10 else None) for album in SMALL_STORE["album"]
    ]
    assert_same_rows(backfill_release_year(spark, store_dir, tmp_path), expected)
    assert_same_rows(album_with_release_year(spark, store_dir, tmp_path), expected)
    assert_same_rows(backfill_release_year(spark, corner_shop, tmp_path), expected)


@pytest.mark.parametrize("step", [1, -1])
def test_release_year_backfill_handles_out_of_order_reports(spark, tmp_path, step):
    for report in [(10, 1995, "2021-01-01"), (10, 1990, "2020-01-01")][::step]:
        store_dir = stores.write(tmp_path, SMALL_STORE, album_release=[report])
        albums = backfill_release_year(spark, store_dir, store_dir)
    assert albums.where("album_id = 10").first().ReleaseYear == 1995


@pytest.mark.parametrize(
    "build, size", [(sales_fact_table, 14), (customer_value_table, 4)]
)
def test_mart_rebuild_overwrites_table(
    spark, awkward, corner_shop, tmp_path, build, size
):
    build(spark, awkward, tmp_path)
    assert build(spark, corner_shop, tmp_path).count() == size


class TestCorrections:
    def test_rejected_changes_keep_raw_values(self, spark, tmp_path):
        valid = make_change(1, "U", 0, 1, "2020-05-05 05:05:05")
        invalid = make_change(2, "U", 0, 1, total="12,50")
        store_dir = stores.write(
            tmp_path, SMALL_STORE, invoice_change=[valid, valid, invalid]
        )
        validate_invoice_changes(spark, store_dir, store_dir)

        accepted = StoredTable(spark, tmp_path / "accepted_change").read()
        assert rows(accepted.select("invoice_date", "deliveries")) == [
            (datetime(2020, 5, 5, 5, 5, 5), 2)
        ]
        rejected = StoredTable(spark, tmp_path / "rejected_change").read()
        assert rows(rejected) == [(*invalid, 1, "bad_total")]

    def test_validation_appends_to_quarantine_from_merge(self, spark, tmp_path):
        for change_id, job in enumerate(
            [merge_invoice_changes, validate_invoice_changes]
        ):
            store_dir = stores.write(
                tmp_path,
                SMALL_STORE,
                invoice_change=[make_change(change_id, "?", 0, 1)],
            )
            result = job(spark, store_dir, store_dir)
        assert rows(result.select("change_id")) == [(1,)]
        rejected = StoredTable(spark, tmp_path / "rejected_change").read()
        assert_same_rows(rejected.select("change_id"), [(0,), (1,)])

    def test_merge_rewrites_only_partitions_with_new_changes(self, spark, tmp_path):
        invoices = StoredTable(spark, tmp_path / "invoice")
        high_id_invoice = (10**9, 1, None, None, None, None, "1.00")
        tables = {"invoice": [*SMALL_STORE["invoice"], high_id_invoice]}
        invoices.replace(Store(spark, stores.write(tmp_path, tables))["invoice"])

        def merge_and_count_rewritten_partitions(*changes):
            before = invoices.version().folders.items()
            store_dir = stores.write(tmp_path, tables, invoice_change=changes)
            assert merge_invoice_changes(
                spark, store_dir, store_dir
            ).count() == 11 - len(changes)
            return len(invoices.version().folders.items() - before)

        first = make_change(1, "D", 0, 1)
        second = make_change(2, "D", 0, 2)
        assert merge_and_count_rewritten_partitions(first) == 2
        assert merge_and_count_rewritten_partitions(first, second) == 1
        assert merge_and_count_rewritten_partitions(first, second) == 0

    def test_late_arriving_change_updates_history(self, spark, tmp_path):
        def apply_and_collect_versions(*changes):
            store_dir = stores.write(tmp_path, SMALL_STORE, invoice_change=changes)
            history = invoice_version_history(spark, store_dir, store_dir).where(
                "invoice_id = 1"
            )
            hours = ["hour(valid_from)", "hour(valid_to)"]
            return sorted(rows(history.selectExpr("version", "total", *hours)))

        after_updates = apply_and_collect_versions(
            make_change(1, "U", 1, 1), make_change(2, "U", 5, 1)
        )
        assert after_updates == [(1, "6.00", None, 1), (2, "1.00", 1, None)]
        after_late_delete = apply_and_collect_versions(make_change(3, "D", 3, 1))
        assert after_late_delete == [
            (1, "6.00", None, 1),
            (2, "1.00", 1, 3),
            (3, "1.00", 5, None),
        ]


def test_interrupted_or_unreconciled_release_is_not_published(
    spark, corner_shop, tmp_path, stop_before_publishing, monkeypatch
):
    def count_published_rows():
        release = Store(spark, current_release(spark, tmp_path))
        return release["invoice"].count(), release["invoice_line"].count()

    publish_restated_sales(spark, corner_shop, tmp_path)
    store_dir = stores.write(
        tmp_path / "shop", SMALL_STORE, invoice_change=[make_change(1, "D", 0, 1)]
    )
    source_files = snapshot_files(store_dir)
    stop_before_publishing("restated_sales")
    with pytest.raises(Interrupted):
        publish_restated_sales(spark, store_dir, tmp_path)

    reconcile = restatement._reconcile
    with monkeypatch.context() as patch, pytest.raises(ReconciliationError):
        patch.setattr(
            restatement, "_reconcile", lambda *tables: reconcile(*tables).limit(1)
        )
        publish_restated_sales(spark, store_dir, tmp_path)
    assert count_published_rows() == (10, 13)

    first_months = rows(
        publish_restated_sales(spark, store_dir, tmp_path).orderBy("month_start")
    )[:2]
    assert [month[1:] for month in first_months] == [
        ("USA", "6.00", "0.00", "6.00", "0.00", "0.00", "0.00"),
        ("USA", "2.00", "1.00", "0.00", "0.00", "0.00", "1.00"),
    ]
    assert (
        count_published_rows() == (9, 10) and snapshot_files(store_dir) == source_files
    )
    orphans_path = current_release(spark, tmp_path) / "orphan_line.parquet"
    assert spark.read.parquet(orphans_path.path).count() == 3


def test_release_does_not_rescan_lines_for_duplicates_or_orphans(spark, tmp_path):
    lines = [(i, 1, i, "1.00", 1) for i in range(1000)]
    store_dir = stores.write(
        tmp_path, SMALL_STORE, invoice_line=[*lines, (1000, 99, 1, "1.00", 1)]
    )
    with recorded_stages(spark) as stages:
        publish_restated_sales(spark, store_dir)
    # One pass each to clean, reconcile, write and verify the lines.
    assert sum(stage.inputRecords() for stage in stages) // len(lines) == 4


def test_release_reconciles_null_keys_and_duplicate_line_ids(
    spark, tmp_path, as_if_large
):
    matched = [(1, 1, None, "2.00", 3), (2, 1, 101, None, 1), (3, 1, 102, "1.00", -1)]
    orphans = [
        (4, None, 101, "1.00", 1),
        (5, 99, 101, "1.00", 1),
        (5, 2, 101, "4.00", 1),
    ]
    lines = matched * 3 + orphans * 2
    changes = [make_change(1, "D", 0, 2)]
    store_dir = stores.write(
        tmp_path / "shop", SMALL_STORE, invoice_line=lines, invoice_change=changes
    )

    reconciliation = publish_restated_sales(spark, store_dir, tmp_path)

    assert [month[2:] for month in rows(reconciliation.orderBy("month_start"))] == [
        ("15.00", "10.00", "0.00", "0.00", "0.00", "5.00"),
        ("8.00", "4.00", "4.00", "0.00", "0.00", "0.00"),
    ]
    for name, expected in [("invoice_line", matched), ("orphan_line", orphans)]:
        table = spark.read.parquet(
            (current_release(spark, tmp_path) / f"{name}.parquet").path
        )
        assert table.schema == STORE_TABLES["invoice_line"]
        assert_same_rows(table, expected)


def test_release_allows_all_orphan_lines_but_rejects_duplicate_invoices(
    spark, tmp_path
):
    store_dir = stores.write(tmp_path / "bare", SMALL_STORE, invoice=[])
    assert publish_restated_sales(spark, store_dir, tmp_path).isEmpty()
    orphans_path = current_release(spark, tmp_path) / "orphan_line.parquet"
    assert spark.read.parquet(orphans_path.path).count() == 13

    store_dir = stores.write(
        tmp_path / "twice", SMALL_STORE, invoice=SMALL_STORE["invoice"][:1] * 2
    )
    with pytest.raises(ReconciliationError):
        publish_restated_sales(spark, store_dir, tmp_path)


def test_net_zero_duplicate_invoice_is_counted_per_pair_of_copies(spark, tmp_path):
    lines = [(1, 1, 101, "1.00", 1), (2, 1, 101, "1.00", 1), (3, 1, 101, "1.00", -1)]
    store_dir = stores.write(
        tmp_path, {}, invoice=SMALL_STORE["invoice"][:1] * 2, invoice_line=lines
    )
    (month,) = rows(publish_restated_sales(spark, store_dir))
    assert month[2:] == ("4.00", "4.00", "0.00", "0.00", "0.00", "0.00")
