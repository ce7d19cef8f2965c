"""Find exact duplicates by most-significant-digit radix partitioning, without content digests.

Texts are partitioned by their length and leading bytes. Singleton groups are dropped as unique; the
others are split by their next bytes until each group is a singleton or has been fully compared.
Every byte of a duplicate is compared, while most unique texts are eliminated in the first pass. The
digit width grows with each pass, so long texts need few passes.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    pmod,
    replace,
    struct,
    substring,
    when,
)

from tracktally.llm.corpus import NumberedRows
from tracktally.operators.joins import shuffle_partitions, union_all
from tracktally.sources.scratch import materialize, releasing_shuffles

_WHITE_SPACE = " \t\n\v\f\r"

_DIGIT_GROWTH_FACTOR = 32
_MAX_DIGIT_BYTES = 4 << 20


def without_white_space(text: Column) -> Column:
    """Remove all ASCII whitespace from the text."""
    for character in _WHITE_SPACE:
        text = replace(text, lit(character))
    return text


def exact_duplicates(
    docs: DataFrame,
    normalise: Callable[[Column], Column] = without_white_space,
    first_digit: int = 64,
) -> DataFrame:
    """Group documents whose texts are identical after ``normalise``, and pick one per group.

    The document with the most characters in its original text is kept, with ties broken by lowest
    id. Adds ``keep_id``, the id of that document; ``group_size``; and ``kept``. ``first_digit`` is
    the number of bytes compared in the first pass; it does not affect the result.

    Null and empty texts are equal. Among identical rows, exactly one is kept and all are counted.
    """
    if first_digit < 1:
        raise ValueError("a digit must hold at least one byte")
    numbered = NumberedRows(docs)
    with releasing_shuffles(docs.sparkSession):
        groups = _find_duplicate_groups(
            numbered, normalise(col("text")).cast("binary"), first_digit
        )
    groups = groups.select(
        "row",
        col("group").alias("keep_id"),
        "group_size",
        (col("row") == col("group")).alias("kept"),
    )
    return numbered.attach(numbered.to_ids(groups, "keep_id")).withColumns(
        {
            "keep_id": when(col("kept").isNull(), col("doc_id")).otherwise(
                col("keep_id")
            ),
            "group_size": coalesce("group_size", lit(1)),
            "kept": coalesce("kept", lit(True)),
        }
    )


def _find_duplicate_groups(
    numbered: NumberedRows, content: Column, width: int
) -> DataFrame:
    """Return the ``group`` and ``group_size`` of each ``row`` whose ``content`` is duplicated."""
    columns = ["row", F.length("text").alias("characters"), content.alias("bytes")]
    texts = numbered.texts().select(*columns)
    length = F.length("bytes")
    initial_groups = texts.withColumns(
        {"length": length, "group": length, "digit": _radix_digit(0, width)}
    )
    members = materialize(_split_groups(initial_groups.drop("bytes")))
    bytes_compared = width
    unresolved = members.where(col("length") > bytes_compared)
    resolved = [members.where(col("length") <= bytes_compared)]
    remaining_texts = materialize(numbered.texts_of(unresolved).select(*columns))
    while not unresolved.isEmpty():
        width = min(width * _DIGIT_GROWTH_FACTOR, _MAX_DIGIT_BYTES)
        digits = remaining_texts.where(length > bytes_compared).withColumn(
            "digit", _radix_digit(bytes_compared, width)
        )
        members = materialize(
            _split_groups(digits.drop("bytes").join(unresolved, "row"))
        )
        bytes_compared += width
        unresolved = members.where(col("length") > bytes_compared)
        resolved.append(members.where(col("length") <= bytes_compared))
    return union_all(resolved)


def _radix_digit(offset: int, width: int) -> Column:
    return substring("bytes", offset + 1, width)


def _split_groups(df: DataFrame) -> DataFrame:
    """Split each ``group`` by ``digit``, key subgroups by their best row, and drop singletons.

    A subgroup can be arbitrarily large, so rows are pre-aggregated in salted buckets to avoid skew.
    Only one row per bucket is then used to compute the subgroup's id and size.
    """
    bucket_keys = ["group", "digit", "salt"]
    salted = df.withColumn("salt", pmod(F.hash("row"), shuffle_partitions(df)))
    repartitioned = salted.select(
        *bucket_keys, "row", "characters", "length"
    ).repartition(*bucket_keys)
    best = F.min(struct(-col("characters"), "row", "length"))
    members = repartitioned.select(
        "row", best.over(Window.partitionBy(*bucket_keys))["row"].alias("leader")
    )

    subgroup_window = Window.partitionBy("group", "digit")
    buckets = repartitioned.groupBy(*bucket_keys).agg(
        best.alias("best"), count("*").alias("rows")
    )
    buckets = buckets.select(
        col("best.row").alias("leader"),
        col("best.length").alias("length"),
        F.min("best").over(subgroup_window)["row"].alias("group"),
        F.sum("rows").over(subgroup_window).alias("group_size"),
    )
    return members.join(buckets.where(col("group_size") > 1), "leader").drop("leader")
