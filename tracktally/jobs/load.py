"""CSV import and export jobs for the store's tables."""

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    length,
    lit,
    when,
    zeroifnull,
)

from tracktally.jobs.parallel import in_parallel
from tracktally.operators.joins import lookup, union_all
from tracktally.sources.csv_files import to_json_record, read_csv, write_csv
from tracktally.sources.folder import Folder
from tracktally.sources.schemas import STORE_TABLES, TEXT, key_columns
from tracktally.sources.scratch import materialize, output_folder, scratch_scope
from tracktally.sources.store import SchemaError, Source, Store
from tracktally.sources.stored_table import StoredTable

_log = logging.getLogger(__name__)


def export_store_tables(spark: SparkSession, source: Source, output_dir: str) -> None:
    """Write each of the store's tables to the new folder ``<output_dir>/<table>.csv``."""
    store = Store.open(spark, source)
    store.check()
    output = Folder(spark, output_dir)
    in_parallel(
        spark,
        lambda name: write_csv(store[name], (output / f"{name}.csv").path),
        STORE_TABLES,
    )


def load_store_tables(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Load each ``<source>/<table>.csv`` into a typed table and return load statistics.

    Reports can then use ``output_dir`` as their source. Records that do not match the schema, or
    have a null or duplicate key, are written to ``<output_dir>/rejected/<table>`` with the reason.
    Rerunning the load overwrites the tables.
    """
    exports = Folder(spark, source)
    missing = [name for name in STORE_TABLES if not exports.contains(f"{name}.csv")]
    if missing:
        raise SchemaError(f"no export of {', '.join(missing)} in {exports.path}")
    output = output_folder(spark, output_dir)

    def load_table(name: str) -> DataFrame:
        records = read_csv(spark, (exports / f"{name}.csv").path, STORE_TABLES[name])
        table = StoredTable(spark, output / name)
        rejected_table = StoredTable(spark, output / "rejected" / name)
        is_valid = col("problem").isNull()
        with table.draft(
            _flag_null_keys(records, name), is_valid, STORE_TABLES[name]
        ) as staged:
            invalid_rows = staged.set_aside.select("problem", "record")
            valid_rows, duplicates = _check_keys(staged.rows, name)
            if duplicates is None:
                rejected_table.replace(invalid_rows)
                staged.publish()
            else:
                rejected_table.replace(invalid_rows.unionByName(duplicates))
                table.replace(valid_rows)
        return _summarise_load(name, table.read(), rejected_table.read())

    with scratch_scope(spark):
        return union_all(in_parallel(spark, load_table, STORE_TABLES))


def _flag_null_keys(records: DataFrame, name: str) -> DataFrame:
    schema = STORE_TABLES[name]
    null_key = coalesce(
        *(when(col(key).isNull(), "null_key") for key in key_columns(name))
    )
    return records.select(
        *schema.names,
        coalesce("problem", null_key).alias("problem"),
        coalesce("record", when(null_key.isNotNull(), to_json_record(schema))).alias(
            "record"
        ),
    )


def _check_keys(df: DataFrame, name: str) -> tuple[DataFrame, DataFrame | None]:
    """Check key uniqueness and return the valid rows and the rejected duplicates (or None).

    All rows sharing a key are rejected, since the correct one is unknown. If the key covers every
    column, duplicates cannot conflict, so they are logged but still loaded.
    """
    schema = STORE_TABLES[name]
    keys = key_columns(name)
    observation = Observation()
    duplicate_keys = df.groupBy(*keys).count().where(col("count") > 1).select(*keys)
    duplicate_keys = materialize(
        duplicate_keys.observe(observation, count("*").alias("repeats"))
    )
    if duplicate_key_count := observation.get["repeats"]:
        _log.warning("%s: %d keys occur more than once", name, duplicate_key_count)
    if not duplicate_key_count or keys == schema.names:
        return df, None
    duplicates = lookup(df, duplicate_keys, keys, "left_semi").select(
        lit("duplicate_key").alias("problem"), to_json_record(schema).alias("record")
    )
    return lookup(df, duplicate_keys, keys, "left_anti"), duplicates


def _summarise_load(name: str, loaded: DataFrame, rejected: DataFrame) -> DataFrame:
    def sum_columns(columns: list[Column]) -> Column:
        return sum((zeroifnull(column.cast("long")) for column in columns), lit(0))

    text_columns = [field.name for field in loaded.schema if field.dataType == TEXT]
    row_metrics = loaded.select(
        lit(1).alias("rows_loaded"),
        lit(0).alias("rows_rejected"),
        sum_columns([isnull(column) for column in loaded.columns]).alias("null_cells"),
        sum_columns([length(column) for column in text_columns]).alias("text_chars"),
    ).unionByName(
        rejected.select(lit(1).alias("rows_rejected")), allowMissingColumns=True
    )
    totals = [zeroifnull(F.sum(metric)).alias(metric) for metric in row_metrics.columns]
    return row_metrics.agg(lit(name).alias("table_name"), *totals)
