"""Build validity periods (SCD Type 2) from a log of state events."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tracktally.operators.ranking import running_totals
from tracktally.sources.scratch import materialize


def validity_periods(events: DataFrame, key: str) -> DataFrame:
    """Collapse each ``key``'s runs of equal ``state`` into periods, numbered in ``version``.

    ``events`` has at most one row per key and ``valid_from``, where null means no lower bound. A
    null state marks absence and produces no period. ``valid_to`` is null for open periods. Adjacent
    events are joined by row number instead of using lag/lead, so a key may have any number of them.
    """
    state, join_keys = col("state"), [key, "step"]

    def add_row_numbers(df: DataFrame, **sums) -> DataFrame:
        return materialize(
            running_totals(df, ["valid_from"], {"step": lit(1), **sums}, [key])
        )

    def add_offset_value(
        df: DataFrame, offset: int, column: str, alias: str
    ) -> DataFrame:
        shifted = df.select(key, col("step") - offset, column).toDF(*join_keys, alias)
        return df.join(shifted, join_keys, "left").drop("step")

    events = add_offset_value(add_row_numbers(events), -1, "state", "before")
    changes = events.where(~state.eqNullSafe(col("before"))).drop("before")
    changes = add_row_numbers(changes, version=state.isNotNull().cast("int"))
    return add_offset_value(changes, 1, "valid_from", "valid_to").where(
        state.isNotNull()
    )
