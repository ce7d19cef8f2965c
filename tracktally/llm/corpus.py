"""Helpers for reading a corpus, assigning unique row ids and joining results back to documents."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    crc32,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from tracktally.operators.joins import lookup
from tracktally.sources.scratch import materialize


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` from any file system that Spark supports."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def sanitised_text() -> Column:
    """Return the ``text`` column with nulls as empty strings and invalid UTF-8 replaced."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit(""))


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether ``crc32(doc_id) % num_folds`` equals ``fold``. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that a side that grows with the corpus is never broadcast."""
    return df.hint("merge")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Compute a struct once per row and add each of its fields as a column."""
    name = unique_column_name(df, "_result")
    df = df.withColumn(name, struct_column)
    fields = df.schema[name].dataType.names
    return df.withColumns({field: col(name)[field] for field in fields}).drop(name)


def filter_by_operator(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Filter rows by a condition on the output of ``operator``, keeping only the input columns."""
    aliases = [
        name if name.lower() in ("doc_id", "text") else f"column_{index}"
        for index, name in enumerate(docs.columns)
    ]
    return (
        operator(docs.toDF(*aliases))
        .where(condition)
        .select(*aliases)
        .toDF(*docs.columns)
    )


def lot(*columns: str) -> Column:
    """Hash the columns to a deterministic pseudo-random sample key between 0 and 1."""
    return xxhash64(*columns) / 2.0**64 + 0.5


def bottom_k_prefilter(sample_key: Column, k: int, row_count: Column | int) -> Column:
    """Prefilter for the ``k`` lowest sample keys, with a safety margin, to keep the sort small."""
    return sample_key * row_count <= 2 * k + 100


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_column: str, limit: int
) -> DataFrame:
    """Materialize a training sample of up to ``limit`` documents with ``text`` and a 0/1 ``label``.

    Sampling is deterministic, based on a hash of ``doc_id``. Labels other than 0 and 1 are ignored.
    Texts are deduplicated, and conflicting labels resolve to 1.
    """
    label = col(label_column).try_cast("int")
    valid_labels = (
        labels.where(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label).alias("label"))
    )
    valid_labels = materialize(
        valid_labels.join(docs.select("doc_id").distinct(), "doc_id")
    )
    candidates = valid_labels.where(
        bottom_k_prefilter(lot("doc_id"), limit, valid_labels.count())
    )
    sampled = candidates.orderBy(lot("doc_id"), "doc_id").limit(limit)
    texts = docs.select("doc_id", sanitised_text().alias("text")).join(
        broadcast(sampled), "doc_id"
    )
    deduped_by_id = texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    return materialize(deduped_by_id.groupBy("text").agg(F.max("label").alias("label")))


class NumberedRows:
    """Documents with a unique surrogate key, ``row``, that increases with ``doc_id``.

    Unique integer ids are used directly. Otherwise the rows are sorted, numbered and materialized.
    """

    def __init__(self, docs: DataFrame):
        self._key = unique_column_name(docs, "_row")
        self._numbered_by_id = _has_unique_integer_ids(docs)
        if self._numbered_by_id:
            self._docs = docs.withColumn(self._key, col("doc_id").cast("long"))
        else:
            self._docs = _assign_row_ids(docs, self._key)

    def texts(self, *extra_columns: Column) -> DataFrame:
        """Select ``row``, a non-null ``text`` and any extra columns."""
        return self._docs.select(
            col(self._key).alias("row"), sanitised_text().alias("text"), *extra_columns
        )

    def texts_of(self, rows: DataFrame) -> DataFrame:
        """Return `texts` filtered to the row ids in ``rows``."""
        return self.texts().join(
            disable_broadcast(rows.select("row")), "row", "left_semi"
        )

    def to_ids(self, df: DataFrame, column: str) -> DataFrame:
        """Map the row ids in ``column`` back to their ``doc_id`` values."""
        if self._numbered_by_id:
            return df.withColumn(
                column, col(column).cast(self._docs.schema["doc_id"].dataType)
            )
        id_mapping = self._docs.select(
            col(self._key).alias(column), col("doc_id").alias("_id")
        )
        return lookup(df, id_mapping, column).withColumn(column, col("_id")).drop("_id")

    def attach(self, results: DataFrame) -> DataFrame:
        """Left join ``results`` to the documents on ``row``. Unmatched documents get nulls."""
        results = results.withColumnRenamed("row", self._key)
        docs = self._docs.drop(*(name for name in results.columns if name != self._key))
        return docs.join(disable_broadcast(results), self._key, "left").drop(self._key)


def _has_unique_integer_ids(docs: DataFrame) -> bool:
    if not isinstance(docs.schema["doc_id"].dataType, IntegralType):
        return False
    row_count, distinct_id_count = docs.agg(
        count("*"), count_distinct("doc_id")
    ).first()
    return row_count == distinct_id_count


def _assign_row_ids(docs: DataFrame, key: str) -> DataFrame:
    # A temporary id breaks ties, so the sort can split many identical rows across partitions.
    with_temp_ids = materialize(docs.withColumn(key, monotonically_increasing_id()))
    ordered = with_temp_ids.orderBy(asc_nulls_last("doc_id"), sanitised_text(), key)
    return materialize(ordered.withColumn(key, monotonically_increasing_id()))
