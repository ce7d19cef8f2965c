from contextlib import ExitStack
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests import stores
from tests.support import Interrupted, assert_same_rows, rows, session_settings
from tracktally import Store, StoredTable
from tracktally.sources import scratch
from tracktally.sources.schemas import INTEGER, TEXT
from tracktally.sources.sizes import input_bytes
from tracktally.sources.store import SchemaError, CachingStore
from tracktally.sources.stored_table import RETAINED_VERSIONS


def test_schema_check_reports_all_errors(spark, tmp_path):
    pq.write_table(pa.table({"genre_id": ["1"]}), tmp_path / "genre.parquet")
    with pytest.raises(SchemaError) as exc_info:
        Store(spark, tmp_path).check(["genre", "artist"])
    assert str(exc_info.value).split("; ") == [
        "genre.genre_id is string, not bigint",
        "genre.name is missing",
        "table artist is missing",
    ]


def test_caching_store_builds_each_plan_once(spark, corner_shop):
    calls = []

    def filter_genres(store, max_id):
        calls.append(max_id)
        return store["genre"].where(col("genre_id") <= max_id)

    store = CachingStore(Store(spark, corner_shop))
    assert [store.derive(filter_genres, max_id).count() for max_id in (2, 3, 2)] == [
        2,
        3,
        2,
    ]
    assert calls == [2, 3]


def test_input_bytes_of_join_sums_source_file_sizes(spark, corner_shop):
    store = Store(spark, corner_shop)
    sizes = [
        (Path(corner_shop) / f"{name}.parquet").stat().st_size
        for name in ("track", "album")
    ]
    assert input_bytes(store["track"].join(store["album"], "album_id")) == sum(sizes)


def test_materialize_writes_to_shared_folder(spark):
    file, *_ = scratch.materialize(spark.range(3)).inputFiles()
    assert scratch.shared_folder(spark).removeprefix("file:") in file


def test_scratch_scope_deletes_only_its_own_tables(spark):
    unscoped_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope(spark):
        scoped_files = scratch.materialize(unscoped_df).inputFiles()
    assert not any(Path(file.removeprefix("file:")).exists() for file in scoped_files)
    assert unscoped_df.count() == 3


def test_iterative_operator_deletes_intermediate_files(spark):
    step_files = []

    @scratch.keeps_only_its_result
    def double_ids(df, times):
        for _ in range(times):
            df = scratch.materialize(df.select((col("id") * 2).alias("id")))
            step_files.extend(df.inputFiles())
        return df

    assert_same_rows(double_ids(spark.range(2), times=2), [(0,), (4,)])
    assert step_files and not any(
        Path(file.removeprefix("file:")).exists() for file in step_files
    )


def test_overlapping_jobs_restore_shuffle_cleanup_config(spark):
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    with session_settings(spark, {conf_key: "false"}), ExitStack() as first_job:
        first_job.enter_context(scratch.releasing_shuffles(spark))
        with scratch.releasing_shuffles(spark):
            first_job.close()
            assert spark.conf.get(conf_key) == "true"
        assert spark.conf.get(conf_key) == "false"


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_raises_on_cluster_without_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(conf={}, sparkContext=context))


class TestStoredTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        return StoredTable(spark, tmp_path / "numbers")

    def test_reading_before_writing_fails(self, table):
        assert not table.exists()
        with pytest.raises(FileNotFoundError):
            table.read()

    def test_replace_can_read_from_same_table(self, spark, table):
        table.replace(spark.range(3))
        table.replace(table.read().select((col("id") * 2).alias("id")))
        assert_same_rows(table.read(), [(0,), (2,), (4,)])

    def test_uncommitted_write_is_not_visible(
        self, spark, table, stop_before_publishing
    ):
        table.replace(spark.range(1))
        stop_before_publishing("numbers")
        with pytest.raises(Interrupted):
            table.replace(spark.range(5))
        assert rows(table.read()) == [(0,)]

    def test_replace_partitions_leaves_other_partitions_unchanged(self, spark, table):
        partition_expr = col("id") % 3
        table.replace_partitions(spark.range(6), partition_expr)
        before = table.version().folders
        table.replace_partitions(spark.range(9, 10), partition_expr, replaced=["1"])

        assert_same_rows(table.read(), [(9,), (2,), (5,)])
        assert table.version().folders["2"] == before["2"]
        assert rows(table.read(["0"])) == [(9,)]
        expired = [(table.folder / before[name]).path for name in ("0", "1")]
        assert table.superseded_folders(keep_versions=1) == expired

    def test_writer_expires_only_its_own_unreferenced_files(self, spark, table):
        partition_expr = col("id") % 2
        StoredTable(spark, table.folder).replace_partitions(
            spark.range(1), partition_expr
        )
        table.replace_partitions(spark.range(1, 2), partition_expr)
        for _ in range(RETAINED_VERSIONS + 1):
            table.replace_partitions(spark.range(2, 3), partition_expr)

        assert_same_rows(table.read(), [(1,), (2,)])
        assert rows(table.read(number=0)) == [(0,)]
        assert not table.folder.contains(table.version(2).folders["0"])

    def test_add_column_is_idempotent_and_metadata_only(self, spark, table):
        table.replace(spark.range(1))
        folders = table.version().folders
        table.add_column("year", INTEGER)
        table.add_column("year", INTEGER)
        assert rows(table.read()) == [(0, None)]
        assert table.version().folders == folders
        with pytest.raises(TypeError):
            table.add_column("year", TEXT)

    def test_store_prefers_stored_table_over_plain_parquet(self, spark, tmp_path):
        store_dir = stores.write(tmp_path, stores.SMALL_STORE)
        StoredTable(spark, tmp_path / "genre").replace(
            Store(spark, store_dir)["genre"].limit(1)
        )
        assert Store(spark, store_dir)["genre"].count() == 1
