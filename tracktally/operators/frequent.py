"""Approximate heavy hitters of a large id column, using a fixed number of counters per task.

Implements the summary from Misra and Gries, "Finding repeated elements" (1982). Per-partition
summaries are mergeable, so the long tail of rare ids is never shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def frequent_ids(df: DataFrame, id_col: str, counters: int) -> DataFrame:
    """Return frequent non-null ids, with ``count`` underestimated by less than rows / ``counters``.

    Omitted ids occur less often than that bound. Returns at least ``counters`` ids (all, if fewer).
    """

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        def merge_summaries(tables: list[pa.Table]) -> pa.Table:
            sums = pa.concat_tables(tables).group_by("id", use_threads=False)
            sums = sums.aggregate([("count", "sum")])
            ids = sums["id"].to_numpy()
            counts = sums["count_sum"].to_numpy()
            if len(ids) > counters:
                order = np.argpartition(-counts, counters)
                top_idx = order[:counters]
                threshold_idx = order[counters]
                ids = ids[top_idx]
                counts = counts[top_idx] - counts[threshold_idx]
            return pa.table({"id": ids, "count": counts})

        buffer: list[pa.Table] = []
        for batch in batches:
            buffer.append(
                pa.table({"id": batch[0], "count": np.ones(len(batch), np.int64)})
            )
            if sum(map(len, buffer)) > 10 * counters:
                buffer = [merge_summaries(buffer)]
        if buffer:
            yield from merge_summaries(buffer).to_batches()

    ids = df.select(col(id_col).cast("long")).dropna()
    summaries = ids.mapInArrow(summarise_partition, "id bigint, count bigint")
    return summaries.groupBy(col("id").alias(id_col)).agg(F.sum("count").alias("count"))
