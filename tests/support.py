"""Helpers for comparing Spark results with expected rows and DuckDB query results."""

from collections import Counter
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Treat every table as too large to broadcast, forcing shuffle joins and salting.
NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]):
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def create_df(spark: SparkSession, ddl: str, data) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow so that no Python workers are needed."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in data]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_basket_df(spark: SparkSession, baskets) -> DataFrame:
    """Create a DataFrame with one ``(basket, item)`` row per item in each basket."""
    data = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    return create_df(spark, "basket bigint, item bigint", data)


def rows(df: DataFrame) -> list[tuple]:
    """Collect rows in order, converting decimals to strings so that scale is compared too."""
    return [
        tuple(str(v) if isinstance(v, Decimal) else v for v in row)
        for row in df.collect()
    ]


def assert_same_rows(df: DataFrame, expected) -> None:
    assert Counter(rows(df)) == Counter(expected)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the folder."""
    db = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        db.read_parquet(str(path / "*.parquet" if path.is_dir() else path)).create_view(
            path.stem
        )
    return db


def assert_matches_sql(df: DataFrame, folder: str, sql: str) -> None:
    """Assert schema and rows match DuckDB's, ignoring row order; compare doubles to ten digits."""
    actual = df.toArrow()
    expected = connect_duckdb(folder).sql(sql).to_arrow_table()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert _row_counts(actual) == _row_counts(expected)


def _row_counts(table: pa.Table) -> Counter:
    return Counter(
        tuple(f"{v:.10g}" if isinstance(v, float) else v for v in record.values())
        for record in table.to_pylist()
    )


@contextmanager
def recorded_stages(spark: SparkSession):
    """Yield a list that is populated on exit with the metrics of each stage run in the block."""
    context, stages = spark.sparkContext._jsc.sc(), []
    first_stage_id = context.dagScheduler().nextStageId()
    yield stages
    context.listenerBus().waitUntilEmpty()
    stage_ids = range(first_stage_id, context.dagScheduler().nextStageId())
    attempts = map(context.statusStore().lastStageAttempt, stage_ids)
    stages.extend(stage for stage in attempts if stage.numCompleteTasks())


def snapshot_files(folder) -> dict[Path, bytes]:
    """Return the contents of every file under a folder, so tests can verify none has changed."""
    return {
        path: path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    }


class Interrupted(Exception):
    """Raised to simulate a killed job."""
