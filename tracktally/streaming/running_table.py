"""Versioned tables that apply each micro-batch exactly once.

Batch n reads version n of a table and writes version n + 1. When Spark replays a batch after a
restart, tables that already have the new version skip it, and the rest start from the same snapshot
as before. Writes are idempotent, so a job can update several tables without a shared transaction.

A batch rewrites only the affected partitions, and every version is a full snapshot of the table.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tracktally.operators.joins import join_on
from tracktally.sources.folder import Folder
from tracktally.sources.scratch import materialize
from tracktally.sources.stored_table import StoredTable, count_rows_per_partition


class UpsertTable:
    """A table that upserts each batch, replacing all stored rows with matching keys.

    ``label`` is the partition expression, derived from the keys. ``initial`` seeds the table before
    the first batch. ``tidy`` is a post-merge transformation, which may drop rows.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        keys: Sequence[str],
        label: Column,
        initial: DataFrame | None = None,
        tidy: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self._table = StoredTable(folder.spark, folder)
        self._schema = StructType.fromDDL(schema)
        self._keys = list(keys)
        self._label = label.cast("string")
        self._tidy = tidy
        if self._table.exists(0):
            return
        if initial is None:
            self._table.create_empty(self._schema)
        else:
            self._table.replace(initial.to(self._schema), label)

    def read(self) -> DataFrame:
        return self.before(self._table.next_number() - 1)

    def before(self, batch_id: int, near: DataFrame | None = None) -> DataFrame:
        """Read the snapshot before a batch, pruned to the partitions of ``near`` if given."""
        full_scan = near is None or self._was_empty(batch_id)
        partitions = None if full_scan else count_rows_per_partition(near, self._label)
        return self._table.read(partitions, batch_id)

    def apply(self, batch_id: int, df: DataFrame) -> None:
        """Merge a batch into the table, unless an earlier attempt already committed it."""
        if self._table.exists(batch_id + 1):
            return
        df, affected_partitions = df.to(self._schema), {}
        if not self._was_empty(batch_id):
            df = materialize(df)
            affected_partitions = count_rows_per_partition(df, self._label)
            df = self._merge(self._table.read(affected_partitions, batch_id), df)
        self._table.replace_partitions(
            self._tidy(df), self._label, affected_partitions, batch_id + 1
        )

    def _merge(self, existing: DataFrame, incoming: DataFrame) -> DataFrame:
        return self._matching(existing, incoming, "left_anti").unionByName(incoming)

    def _matching(
        self, existing: DataFrame, incoming: DataFrame, how: str
    ) -> DataFrame:
        return join_on(
            existing, incoming.select(*self._keys), self._keys, how, nulls_match=True
        )

    def _was_empty(self, batch_id: int) -> bool:
        return not self._table.version(batch_id).folders


class RunningTotals(UpsertTable):
    """A table of running aggregates per key. Each batch must have at most one row per key.

    Non-key columns are summed unless ``aggregates`` specifies another aggregate expression.
    """

    def __init__(
        self, *args, aggregates: Mapping[str, Column] | None = None, **options
    ):
        super().__init__(*args, **options)
        sums = {
            name: F.sum(name) for name in self._schema.names if name not in self._keys
        }
        self._aggregates = sums | dict(aggregates or {})

    def combine(self, df: DataFrame) -> DataFrame:
        """Aggregate a DataFrame with this table's columns to one row per key."""
        aggregates = (
            aggregate.alias(name) for name, aggregate in self._aggregates.items()
        )
        return df.groupBy(*self._keys).agg(*aggregates).to(self._schema)

    def _merge(self, existing: DataFrame, incoming: DataFrame) -> DataFrame:
        updated = self.combine(
            self._matching(existing, incoming, "left_semi").unionByName(incoming)
        )
        return self._matching(existing, incoming, "left_anti").unionByName(updated)
