"""Single-pass writes partitioned by a boolean column, so each partition can be read separately."""

from pyspark.sql import DataFrame

from tracktally.session import overriding

# Spark sorts a task's rows by partition unless the concurrent writer limit exceeds the number of
# partition values. There are up to three here: true, false and null.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": 4}


def write_split(df: DataFrame, path: str, flag_column: str, **options) -> None:
    """Append Parquet files partitioned by a boolean column to ``<path>/<flag_column>=<value>``."""
    with overriding(df.sparkSession, _CONCURRENT_WRITER_SETTINGS):
        df.write.options(**options).parquet(path, "append", partitionBy=flag_column)
