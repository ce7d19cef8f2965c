"""Estimate a DataFrame's input size from file sizes, without executing it."""

from pyspark.sql import DataFrame


def input_bytes(df: DataFrame) -> int:
    """Return the on-disk size of the distinct tables ``df`` reads, before filtering or pruning.

    Spark's own estimate multiplies the sizes of joined tables, so it overestimates key joins
    between small tables. A source of unknown size is treated as very large.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    scans = [leaves.apply(index) for index in range(leaves.size())]
    tables = {scan.semanticHash(): scan for scan in scans}
    return sum(int(table.computeStats().sizeInBytes()) for table in tables.values())


def is_table_scan(df: DataFrame) -> bool:
    """Return whether ``df`` is only a projection over a single table."""
    plan = df._jdf.queryExecution().analyzed()
    while plan.nodeName() in ("Project", "SubqueryAlias"):
        plan = plan.child()
    return plan.children().isEmpty()


def is_broadcastable(df: DataFrame) -> bool:
    """Whether all that ``df`` reads fits within ``spark.sql.autoBroadcastJoinThreshold``."""
    return input_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
