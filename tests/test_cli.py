from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tests.support import rows, session_settings
from tracktally import StoredTable
from tracktally.cli import discover_commands, main
from tracktally.session import size_shuffles


def test_streaming_command_writes_tables_to_own_directory(spark, corner_shop, tmp_path):
    main(["stream_dedup_invoice_lines", corner_shop, "--output-dir", str(tmp_path)])
    table = StoredTable(spark, tmp_path / "stream_dedup_invoice_lines/distinct_lines")
    assert table.read().count() == 13


@pytest.mark.parametrize("given, chosen", [(False, "32768"), (True, "12")])
def test_shuffle_partitions_scale_with_input_unless_configured(spark, given, chosen):
    config_key = "spark.sql.shuffle.partitions"
    with session_settings(spark, {config_key: "12"}):
        if not given:
            spark.conf.unset(config_key)
        size_shuffles(spark, stored_bytes=1 << 40)
        assert spark.conf.get(config_key) == chosen


def test_readme_lists_every_command():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in discover_commands() if f"`{name}`" not in readme] == []
