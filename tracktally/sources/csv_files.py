"""Lossless CSV writing and strictly validated CSV reading.

Dialect: UTF-8, a header row, LF record separators, and quotes doubled inside quoted fields.
An empty field is null and ``""`` is an empty string, so no null sentinel is needed in the files.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, struct, to_json, when
from pyspark.sql.types import StringType, StructField, StructType

from tracktally.functions.text import parse_strictly

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable, so cap each file at a size one task can handle.
_RECORDS_PER_FILE = 2_000_000

_CORRUPT_RECORD_COLUMN = "_malformed"


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new folder of CSV files."""
    df.write.options(
        **_CSV_OPTIONS,
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        maxRecordsPerFile=_RECORDS_PER_FILE,
    ).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read all records as ``schema``, adding ``problem`` and raw ``record`` columns.

    Both columns are null for valid records. A header that does not match ``schema`` is an error.
    Fields are read as strings and parsed here, because Spark's own parsing would turn ``12,50``
    into 1250 and round away fractions of a cent.
    """
    raw_schema = StructType(
        [
            StructField(name, StringType())
            for name in [*schema.names, _CORRUPT_RECORD_COLUMN]
        ]
    )
    # Spark reads `""` as null when nullValue is empty, so use a sentinel that no file contains.
    reader = spark.read.options(
        **_CSV_OPTIONS,
        nullValue=uuid.uuid4().hex,
        multiLine=True,
        enforceSchema=False,
        columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN,
    )
    # Parse in a separate projection so Spark does not repeat the work for every use of a value.
    typed_columns = {
        f"typed_{field.name}": parse_strictly(field.name, field.dataType)
        for field in schema
    }
    records = reader.schema(raw_schema).csv(path).withColumns(typed_columns)

    problem = when(col(_CORRUPT_RECORD_COLUMN).isNotNull(), "wrong_field_count")
    for name in schema.names:
        problem = problem.when(
            col(name).isNotNull() & isnull(f"typed_{name}"), f"bad_{name}"
        )
    raw_record = coalesce(_CORRUPT_RECORD_COLUMN, to_json_record(schema))
    return records.withColumn("problem", problem).select(
        *(col(f"typed_{name}").alias(name) for name in schema.names),
        "problem",
        when(col("problem").isNotNull(), raw_record).alias("record"),
    )


def to_json_record(schema: StructType) -> Column:
    """Serialize a row's fields to a JSON string for quarantine output."""
    return to_json(struct(*schema.names), {"ignoreNullFields": "false"})
