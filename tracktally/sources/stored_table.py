"""Versioned Parquet tables with atomic updates.

Overwriting a Parquet folder deletes the old rows before the new ones exist. Instead, every write
goes to a new folder and then publishes a numbered JSON manifest listing the table's data folders,
so a failed job leaves either the old version or the new one, never a mix::

    <table>/data/<write id>/[part=<value>/]*.parquet
    <table>/versions/00000003.json

A table supports one writer at a time. A writer removes its own folders once no retained version
references them. Other unreferenced folders are left in place; see `StoredTable.superseded_folders`.
"""

import json
import logging
import os
from collections.abc import Callable, Collection, Iterable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import DataType, StructField, StructType

from tracktally.sources.folder import Folder, ManagedFolder
from tracktally.sources.split_files import write_split

_PARTITION_COLUMN = "part"
_WHOLE_TABLE = "*"
_SLICES_PER_PARTITION = 32

# Number of recent versions retained so that in-flight readers can finish.
RETAINED_VERSIONS = 5

_log = logging.getLogger(__name__)


class Version(NamedTuple):
    """A table snapshot: its schema and the data folder of each partition."""

    schema: StructType
    folders: dict[str, str]


class StagedWrite(NamedTuple):
    """Staged ``rows`` that overwrite the table on ``publish``; ``set_aside`` has rejected rows."""

    rows: DataFrame
    set_aside: DataFrame
    publish: Callable[[], None]


class StoredTable:
    """A versioned table that supports full and per-partition overwrites."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._versions = self.folder / "versions"
        self._own_folders: dict[ManagedFolder, set[str]] = {}

    def version_numbers(self) -> list[int]:
        manifest_names = (
            name for name in self._versions.names() if name.endswith(".json")
        )
        return [int(name.removesuffix(".json")) for name in manifest_names]

    def next_number(self) -> int:
        return max(self.version_numbers(), default=-1) + 1

    def exists(self, number: int | None = None) -> bool:
        """Return whether the given version (default: any version) has been published."""
        if number is None:
            return bool(self.version_numbers())
        return self._versions.contains(_version_file_name(number))

    def version(self, number: int | None = None) -> Version:
        """Load the manifest of the given version (default: latest)."""
        if number is None:
            number = self.next_number() - 1
        if number < 0:
            raise FileNotFoundError(f"no table has been stored at {self.folder.path}")
        manifest = json.loads(self._versions.read_text(_version_file_name(number)))
        return Version(StructType.fromJson(manifest["schema"]), manifest["folders"])

    def read(
        self, partitions: Collection[str] | None = None, number: int | None = None
    ) -> DataFrame:
        """Read the given version (default: latest), optionally restricted to ``partitions``."""
        schema, folders = self.version(number)
        paths = [
            (self.folder / folder).path
            for partition, folder in folders.items()
            if partitions is None or partition in partitions
        ]
        if not paths:
            return empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def replace(
        self,
        df: DataFrame,
        partition_key: Column | None = None,
        number: int | None = None,
    ) -> None:
        """Overwrite the whole table with ``df``, which may be derived from the table itself.

        ``partition_key`` gives each row's partition value, made of letters, digits and dashes.
        ``number`` is the version to publish and defaults to the next one.
        """
        number = self.next_number() if number is None else number
        self._publish(number, Version(df.schema, self._write(df, partition_key)))

    @contextmanager
    def draft(
        self, df: DataFrame, is_valid: Column, schema: StructType
    ) -> Iterator[StagedWrite]:
        """Stage ``df`` so rows matching ``is_valid`` can be checked and published in place.

        Valid rows are read with only the columns of ``schema``. Unpublished data is removed when
        the context exits.
        """
        target = ManagedFolder(self.folder / "data", "write")
        valid_dir = f"{_PARTITION_COLUMN}=true"
        rejected_dir = f"{_PARTITION_COLUMN}=false"

        def read_partition(partition_dir: str, read_schema: StructType) -> DataFrame:
            if not target.contains(partition_dir):
                return empty_table(self.spark, read_schema)
            return self.spark.read.schema(read_schema).parquet(
                (target / partition_dir).path
            )

        def publish() -> None:
            if target.contains(valid_dir):
                folder = (target / valid_dir).path.removeprefix(f"{self.folder.path}/")
                self._own_folders[target] = {folder}
                self._publish(
                    self.next_number(), Version(schema, {_WHOLE_TABLE: folder})
                )
            else:
                self.replace(empty_table(self.spark, schema))

        try:
            write_split(
                df.withColumn(_PARTITION_COLUMN, is_valid.eqNullSafe(True)),
                target.path,
                _PARTITION_COLUMN,
            )
            yield StagedWrite(
                read_partition(valid_dir, schema),
                read_partition(rejected_dir, df.schema),
                publish,
            )
        finally:
            if target in self._own_folders:
                target.remove_subfolder(rejected_dir)
            else:
                target.remove()

    def create_if_missing(
        self, df: DataFrame, partition_key: Column | None = None
    ) -> None:
        """Create the table from ``df`` if it does not exist.

        If ``partition_key`` is given, an existing unpartitioned table is rewritten as partitioned.
        """
        if not self.exists():
            self.replace(df, partition_key)
        elif partition_key is not None and _WHOLE_TABLE in self.version().folders:
            self.replace(self.read(), partition_key)

    def create_empty(self, schema: StructType) -> None:
        """Publish version 0 with the given schema and no rows."""
        self._publish(0, Version(schema, {}))

    def replace_partitions(
        self,
        df: DataFrame,
        partition_key: Column,
        replaced: Collection[str] = (),
        number: int | None = None,
    ) -> None:
        """Like `replace`, but overwrite only the partitions present in ``df``.

        Partitions listed in ``replaced`` are dropped if ``df`` has no rows for them.
        """
        number = self.next_number() if number is None else number
        previous_folders = self.version(number - 1).folders if number else {}
        if _WHOLE_TABLE in previous_folders:
            raise ValueError(f"the table at {self.folder.path} is not partitioned")
        retained = {
            name: path
            for name, path in previous_folders.items()
            if name not in replaced
        }
        self._publish(
            number, Version(df.schema, retained | self._write(df, partition_key))
        )

    def add_column(self, name: str, data_type: DataType) -> None:
        """Append a nullable column if it does not exist, without rewriting data files."""
        schema, folders = self.version()
        if name not in schema.fieldNames():
            evolved_schema = StructType([*schema.fields, StructField(name, data_type)])
            self._publish(self.next_number(), Version(evolved_schema, folders))
        elif schema[name].dataType != data_type:
            raise TypeError(
                f"{name} already exists as {schema[name].dataType.simpleString()}"
            )

    def superseded_folders(self, keep_versions: int = RETAINED_VERSIONS) -> list[str]:
        """List data folders referenced only by older versions, for a retention policy to expire."""
        if keep_versions < 1:
            raise ValueError("at least the latest version must be kept")
        numbers = self.version_numbers()
        unused = self._paths_in(numbers[:-keep_versions]) - self._paths_in(
            numbers[-keep_versions:]
        )
        return sorted(
            (self.folder / name).path for name in unused if self.folder.contains(name)
        )

    def _write(self, df: DataFrame, partition_key: Column | None) -> dict[str, str]:
        """Write ``df`` to a new data folder and return each partition's table-relative path."""
        target = ManagedFolder(self.folder / "data", "write")
        folder = target.path.removeprefix(f"{self.folder.path}/")
        if partition_key is None:
            df.write.parquet(target.path, "append")
            partition_paths = {_WHOLE_TABLE: folder}
        else:
            _rebalance_by_partition(df, partition_key).write.parquet(
                target.path, "append", partitionBy=_PARTITION_COLUMN
            )
            prefix = f"{_PARTITION_COLUMN}="
            dir_names = [name for name in target.names() if name.startswith(prefix)]
            partition_paths = {
                name.removeprefix(prefix): f"{folder}/{name}" for name in dir_names
            }
        self._own_folders[target] = set(partition_paths.values())
        return partition_paths

    def _publish(self, number: int, version: Version) -> None:
        manifest = {
            "schema": version.schema.toNullable().jsonValue(),
            "folders": version.folders,
        }
        self._versions.publish_text(
            _version_file_name(number), json.dumps(manifest, indent=1)
        )
        _log.info("published version %d of %s", number, self.folder.path)
        if number >= RETAINED_VERSIONS:
            self._remove_own_unused(range(number + 1 - RETAINED_VERSIONS, number + 1))

    def _remove_own_unused(self, retained_versions: range) -> None:
        referenced_paths = self._paths_in(filter(self.exists, retained_versions))
        for folder, paths in list(self._own_folders.items()):
            if referenced_paths.isdisjoint(paths):
                del self._own_folders[folder]
                folder.remove()

    def _paths_in(self, numbers: Iterable[int]) -> set[str]:
        return {
            path for number in numbers for path in self.version(number).folders.values()
        }


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame whose size is known to the optimizer."""
    return spark.range(0).select(
        *(lit(None).cast(f.dataType).alias(f.name) for f in schema)
    )


def count_rows_per_partition(df: DataFrame, partition_key: Column) -> dict[str, int]:
    """Count the rows of ``df`` by partition, collecting at most one entry per table partition."""
    return dict(df.groupBy(partition_key.cast("string")).count().collect())


def _rebalance_by_partition(df: DataFrame, partition_key: Column) -> DataFrame:
    """Shuffle by partition key and a hash salt, letting AQE coalesce or split the output by size."""
    salt = pmod(xxhash64(*df.columns), lit(_SLICES_PER_PARTITION))
    salted_df = df.withColumns(
        {_PARTITION_COLUMN: partition_key.cast("string"), "_slice": salt}
    )
    return salted_df.hint("rebalance", _PARTITION_COLUMN, "_slice").drop("_slice")


def _version_file_name(number: int) -> str:
    return f"{number:08d}.json"
