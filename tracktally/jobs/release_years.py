"""Add and backfill the release year column of the stored album table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, max_by, struct

from tracktally.sources.folder import Folder
from tracktally.sources.schemas import INTEGER
from tracktally.sources.scratch import output_folder
from tracktally.sources.store import Source, Store
from tracktally.sources.stored_table import StoredTable

RELEASE_YEAR = "ReleaseYear"

# Years that record labels report outside this range are treated as typos.
PLAUSIBLE_YEARS = (1900, 2100)


def album_with_release_year(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Add a nullable ``ReleaseYear`` column to the stored album table and return the table.

    This is a schema-only change. The table is created from ``source`` if it does not exist.
    """
    return _ensure_release_year_column(
        Store.open(spark, source), output_folder(spark, output_dir)
    ).read()


def backfill_release_year(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Backfill ``ReleaseYear`` from record label reports and return the stored album table.

    Each album uses its latest report with a timestamp and a plausible year; ties go to the earliest
    year. Albums without one keep their current value. The selected reports are persisted in
    ``album_release_log``, so reports can arrive out of order and across multiple runs.
    """
    store = Store.open(spark, source)
    output = output_folder(spark, output_dir)
    albums = _ensure_release_year_column(store, output)
    release_log = StoredTable(spark, output / "album_release_log")
    year = col("release_year")
    reported_at = col("reported_at")
    reports = store["album_release"].where(
        reported_at.isNotNull() & year.between(*PLAUSIBLE_YEARS)
    )
    if release_log.exists():
        reports = reports.unionByName(release_log.read())
    release_log.replace(
        reports.groupBy("album_id").agg(
            max_by(year, struct(reported_at, -year)).alias("release_year"),
            F.max(reported_at).alias("reported_at"),
        )
    )
    albums.replace(
        albums.read()
        .join(release_log.read(), "album_id", "left")
        .withColumn(RELEASE_YEAR, coalesce(year, RELEASE_YEAR))
        .drop("release_year", "reported_at")
    )
    return albums.read()


def _ensure_release_year_column(store: Store, output: Folder) -> StoredTable:
    albums = StoredTable(store.spark, output / "album")
    albums.create_if_missing(store["album"])
    albums.add_column(RELEASE_YEAR, INTEGER)
    return albums
