"""The store's regular run of all its sales and customer reports."""

import inspect
import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tracktally.defaults import HOME_MARKET
from tracktally.jobs.parallel import in_parallel
from tracktally.operators.joins import union_all
from tracktally.plans.shared_joins import VIEWS
from tracktally.reports import (
    affinity,
    behavior,
    churn,
    customers,
    promotion,
    quality,
    revenue,
    sales,
    value,
)
from tracktally.session import overriding
from tracktally.sources.folder import Folder
from tracktally.sources.scratch import output_folder, scratch_scope
from tracktally.sources.sizes import input_bytes
from tracktally.sources.store import CachingStore, Source, Store
from tracktally.sources.stored_table import StoredTable
from tracktally.sources.task_sizes import bounded_tasks

MARKET_REPORTS = [
    sales.top_track,
    sales.top_artist,
    sales.top_genre,
    sales.genre_share,
    sales.genre_rank,
    sales.top_genre_abroad,
    promotion.albums_to_promote,
]

STOREWIDE_REPORTS = [
    quality.missing_value_profile,
    sales.media_type_revenue,
    revenue.revenue_by_location,
    revenue.top_cities,
    revenue.monthly_sales,
    customers.customers_by_country,
    customers.top_customers_by_country,
    customers.customer_top_track,
    customers.customer_bottom_track,
    customers.multi_genre_customers,
    customers.country_customer_value,
    behavior.new_vs_old_behavior,
    behavior.regional_behavior,
    churn.inactive_customers,
    churn.yearly_churn,
    churn.regional_churn,
    value.segment_churn,
    value.clv_by_churn,
    value.clv_by_frequency,
    affinity.genre_pairs,
    affinity.album_pairs,
    affinity.artist_pairs,
]

_RUN_FILE = "run.json"
_CODEC = "spark.sql.parquet.compression.codec"

_log = logging.getLogger(__name__)


def store_report_run(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    market: str = HOME_MARKET,
) -> DataFrame:
    """Store each report as the table ``<output_dir>/<report>``; return their row counts.

    Nothing is written unless all tables match their schemas. A report that an earlier attempt
    finished is kept, so use a new ``output_dir`` for new data. The joins that reports have in
    common are computed once, and only if an unfinished report needs them. Files are compressed
    with zstd unless the session names a codec.
    """
    store = CachingStore(Store.open(spark, source), VIEWS)
    store.check()
    output = output_folder(spark, output_dir)
    _bind_run_settings(
        output, {"source": store.folder and store.folder.path, "market": market}
    )

    def run(report) -> DataFrame:
        table = StoredTable(spark, output / report.__name__)
        if table.exists():
            _log.info("%s was finished by an earlier attempt", report.__name__)
        else:
            options = {"market": market} if report in MARKET_REPORTS else {}
            # The run bounds all tasks, so no report has to store a copy of its result for that.
            table.replace(inspect.unwrap(report)(spark, store, **options))
        counts = lit(report.__name__).alias("report"), count("*").alias("row_count")
        return table.read().agg(*counts)

    stored_bytes = sum(
        input_bytes(store[name]) for name in ("invoice_line", "invoice", "track")
    )
    with (
        scratch_scope(spark),
        bounded_tasks(spark, stored_bytes),
        overriding(spark, {_CODEC: spark.conf.get(_CODEC, "zstd")}),
    ):
        return union_all(in_parallel(spark, run, STOREWIDE_REPORTS + MARKET_REPORTS))


def _bind_run_settings(output: Folder, settings: dict[str, str | None]) -> None:
    """Tie the folder to one source and market, so that a restart cannot mix two runs."""
    if not output.contains(_RUN_FILE):
        output.publish_text(_RUN_FILE, json.dumps(settings))
    earlier = json.loads(output.read_text(_RUN_FILE))
    if earlier != settings:
        raise ValueError(f"{output.path} holds a run with {earlier}, not {settings}")
