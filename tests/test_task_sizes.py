"""Larger tables must increase the task count, not the task size, without affecting results."""

from pathlib import Path

import pytest

from tests.support import NO_BROADCASTS, Interrupted, rows, session_settings
from tracktally.models.genres import genre_imputation
from tracktally.reports.catalog import whole_album_sales
from tracktally.reports.network import artist_affinity_groups
from tracktally.sources import task_sizes
from tracktally.sources.folder import Folder
from tracktally.sources.store import Store
from tracktally.streaming.charts import stream_weekly_track_chart
from tracktally.streaming.lines import stream_dedup_invoice_lines
from tracktally.streaming.runner import DEFAULT_STREAM_OPTIONS, consume, table_stream

ONE_PARTITION = NO_BROADCASTS | {
    "spark.sql.shuffle.partitions": "1",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
}


def next_stage_id(spark, job_group: str) -> int:
    context = spark.sparkContext
    context.setLocalProperty("spark.jobGroup.id", job_group)
    spark.range(1).collect()
    context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    return (
        max(tracker.getJobInfo(max(tracker.getJobIdsForGroup(job_group))).stageIds) + 1
    )


def test_bounded_tasks_keeps_lower_limits_and_restores_config_on_failure(spark):
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1MB"}):
        original_conf = spark.conf.getAll
        with pytest.raises(Interrupted), task_sizes.bounded_tasks(spark, 4 << 30):
            bounded_conf = spark.conf.getAll
            raise Interrupted
        assert spark.conf.getAll == original_conf
    assert int(bounded_conf["spark.sql.files.maxPartitionBytes"]) == 1 << 20
    assert (
        int(bounded_conf["spark.sql.adaptive.advisoryPartitionSizeInBytes"]) == 8 << 20
    )
    assert (
        int(bounded_conf["spark.sql.adaptive.coalescePartitions.initialPartitionNum"])
        == 1024
    )


def test_stream_splits_large_file_into_multiple_partitions(
    spark, awkward, tmp_path, monkeypatch
):
    file_bytes = (Path(awkward) / "invoice_line.parquet").stat().st_size
    monkeypatch.setattr(task_sizes, "TASK_BYTES", file_bytes // 4)
    output = Folder(spark, tmp_path)
    partition_counts = []
    stream = table_stream(
        Store(spark, awkward), "invoice_line", output, DEFAULT_STREAM_OPTIONS
    )
    consume(
        stream,
        lambda batch, _: partition_counts.append(batch.rdd.getNumPartitions()),
        output,
        DEFAULT_STREAM_OPTIONS,
    )
    assert len(partition_counts) == 1 and partition_counts[0] >= 4
