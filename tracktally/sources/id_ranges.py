"""Range partitioning and pruning by id, so a batch reads and rewrites only part of a table."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, shiftright

_IDS_PER_RANGE_LOG2 = 21
_RANGE_PARTITIONS = 32_768
_MAX_SPANS = 32


def id_range(column: str) -> Column:
    """Return a partition key that co-locates nearby ids, so a recent batch touches few files.

    The ranges wrap around, which bounds the number of partitions however sparse the ids are.
    """
    range_index = shiftright(coalesce(column, lit(0)), _IDS_PER_RANGE_LOG2)
    return pmod(range_index, lit(_RANGE_PARTITIONS))


def within_id_spans(df: DataFrame, column: str) -> Column:
    """Build a compact range predicate that covers every id in ``df`` and skips the largest gaps."""
    bounds = (
        df.dropna(subset=column)
        .groupBy(id_range(column))
        .agg(F.min(column), F.max(column))
    )
    spans: list[list[int]] = []
    for low, high in sorted(row[1:] for row in bounds.collect()):
        if spans and low <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], high)
        else:
            spans.append([low, high])
        if len(spans) > _MAX_SPANS:
            merge_index = min(
                range(1, len(spans)), key=lambda i: spans[i][0] - spans[i - 1][1]
            )
            spans[merge_index - 1][1] = spans.pop(merge_index)[1]
    return reduce(
        operator.or_, (col(column).between(*span) for span in spans), lit(False)
    )
