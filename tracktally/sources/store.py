"""Access to the store's tables from DataFrames, files or the Spark catalog."""

import os
from collections.abc import Callable, Hashable, Iterable, Mapping
from threading import Lock

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tracktally.sources.folder import Folder
from tracktally.sources.schemas import SCHEMAS, STORE_TABLES
from tracktally.sources.scratch import materialize, materialize_for_reuse
from tracktally.sources.stored_table import StoredTable

Plan = Callable[..., DataFrame]


class SchemaError(ValueError):
    """A table or column is missing, or a column's type does not match the declared schema."""


class Store:
    """Provides access to tables by name: ``store["invoice"]``.

    A table is looked up in ``tables`` first. Otherwise it is read from ``folder``: from the
    `StoredTable` at ``<name>`` if there is one, or else from ``<name>.parquet``, which may be a
    file or a folder.

    Spark reads a missing Parquet column as nulls, so a ``strict`` store validates each table's
    schema on first access.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | os.PathLike | None = None,
        tables: Mapping[str, DataFrame] | None = None,
        strict: bool = False,
    ):
        self.spark = spark
        self.folder = None if folder is None else Folder(spark, folder)
        self.given = dict(tables or {})
        self.strict = strict
        self._opened: dict[str, DataFrame] = {}

    @staticmethod
    def open(spark: SparkSession, source: "Source") -> "Store":
        """Open the store at the path ``source``, or return ``source`` if it is already a store."""
        return source if isinstance(source, Store) else Store(spark, source)

    @staticmethod
    def from_catalog(
        spark: SparkSession, database: str, **name_overrides: str
    ) -> "Store":
        """Create a store from a Spark catalog database, upcasting narrower column types.

        Pass catalog table names that differ as keywords, e.g. ``store_customer="customer"``.
        """
        qualified_names = {
            name: f"{database}.{name_overrides.get(name, name)}" for name in SCHEMAS
        }
        tables = {
            name: spark.table(qualified_name)
            .select(*SCHEMAS[name].names)
            .to(SCHEMAS[name])
            for name, qualified_name in qualified_names.items()
            if spark.catalog.tableExists(qualified_name)
        }
        return Store(spark, tables=tables)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            if self.strict:
                self.check([name])
            schema = SCHEMAS[name]
            self._opened[name] = self._read(name, schema).select(*schema.fieldNames())
        return self._opened[name]

    def replacing(self, **tables: DataFrame) -> "Store":
        """Return a new store with some tables overridden, e.g. by cleaned data or a micro-batch."""
        return Store(self.spark, self.folder, self.given | tables, self.strict)

    def derive(self, plan: Plan, *args: Hashable, reread: bool = False) -> DataFrame:
        """Return ``plan(self, *args)`` for a plan shared by several reports.

        Set ``reread`` if the caller reads the result more than once.
        """
        derived_df = plan(self, *args)
        return materialize_for_reuse(derived_df) if reread else derived_df

    def check(self, table_names: Iterable[str] = STORE_TABLES) -> None:
        """Validate table schemas, reporting all mismatches in a single `SchemaError`."""
        errors = [error for name in table_names for error in self._problems(name)]
        if errors:
            raise SchemaError("; ".join(errors))

    def _problems(self, name: str) -> Iterable[str]:
        try:
            actual_types = dict(self._read(name, schema=None).dtypes)
        except (SchemaError, AnalysisException):
            yield f"table {name} is missing"
            return
        for field in SCHEMAS[name]:
            expected_type = field.dataType.simpleString()
            if field.name not in actual_types:
                yield f"{name}.{field.name} is missing"
            elif actual_types[field.name] != expected_type:
                yield f"{name}.{field.name} is {actual_types[field.name]}, not {expected_type}"

    def _read(self, name: str, schema: StructType | None) -> DataFrame:
        if name in self.given:
            return self.given[name]
        if self.folder is not None:
            stored_table = StoredTable(self.spark, self.folder / name)
            if stored_table.exists():
                return stored_table.read()
            parquet_location = self.folder / f"{name}.parquet"
            if parquet_location.exists():
                reader = (
                    self.spark.read
                    if schema is None
                    else self.spark.read.schema(schema)
                )
                return reader.parquet(parquet_location.path)
        raise SchemaError(f"table {name} is missing")


class CachingStore(Store):
    """A store that materializes each shared plan once, even when reports run concurrently.

    ``views`` maps a plan to an equivalent one that derives its rows from other shared plans.
    """

    def __init__(self, store: Store, views: Mapping[Plan, Plan] | None = None):
        super().__init__(store.spark, store.folder, store.given)
        self._views = dict(views or {})
        self._derived: dict[tuple, DataFrame] = {}
        self._locks: dict[tuple, Lock] = {}

    def derive(self, plan: Plan, *args: Hashable, reread: bool = False) -> DataFrame:
        if plan in self._views:
            return self._views[plan](self, *args)
        key = (plan, *args)
        with self._locks.setdefault(key, Lock()):
            if key not in self._derived:
                self._derived[key] = materialize(plan(self, *args))
        return self._derived[key]


Source = str | os.PathLike | Store
