"""Maintain an SCD Type 2 history of invoices so that past reports can be reproduced."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from tracktally.jobs.corrections import union_new_changes, quarantine
from tracktally.operators.dedup import keep_last
from tracktally.operators.periods import validity_periods
from tracktally.plans import changes
from tracktally.sources.id_ranges import id_range
from tracktally.sources.schemas import SCHEMAS, TIME
from tracktally.sources.scratch import materialize, output_folder, materialize_for_reuse
from tracktally.sources.store import Source, Store
from tracktally.sources.stored_table import StoredTable, count_rows_per_partition

_VALUE_COLUMNS = SCHEMAS["invoice"].names[1:]
_COLUMNS = ["invoice_id", "version", *_VALUE_COLUMNS, "valid_from", "valid_to"]


def invoice_version_history(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write and return ``invoice_history``: every invoice version with its validity period.

    A version is valid from the change that created it until the next change that modifies or
    deletes the invoice. ``valid_from`` is null for the initial source row and ``valid_to`` is null
    for a current version. Changes may arrive in any batches and in any order. The initial version
    is the source row when this job first reads it, so run it before merging a feed into the source.
    """
    store = Store.open(spark, source)
    output = output_folder(spark, output_dir)
    history = StoredTable(spark, output / "invoice_history")
    partition_expr = id_range("invoice_id")
    change_log = StoredTable(spark, output / "invoice_history_changes")
    if history.exists():
        new_invoices = store["invoice"].join(history.read(), "invoice_id", "left_anti")
        _replace_versions(history, materialize(_to_initial_versions(new_invoices)))
    else:
        history.replace(_to_initial_versions(store["invoice"]), partition_expr)

    validated = materialize_for_reuse(changes.validate_changes(store["invoice_change"]))
    quarantine(validated, output)
    valid_changes = union_new_changes(
        change_log, changes.filter_valid_changes(validated)
    )
    change_log.replace(
        keep_last(valid_changes, ["invoice_id", "changed_at"], ["change_id"])
    )

    changed_ids = materialize(change_log.read().select("invoice_id").distinct())
    existing = history.read(count_rows_per_partition(changed_ids, partition_expr)).join(
        changed_ids, "invoice_id", "left_semi"
    )
    recomputed = materialize(
        _versions(existing.where(col("valid_from").isNull()), change_log.read())
    )
    symmetric_diff = (
        existing.union(recomputed).groupBy(*_COLUMNS).count().where(col("count") == 1)
    )
    stale_ids = materialize(symmetric_diff.select("invoice_id").distinct())
    _replace_versions(
        history, recomputed.join(stale_ids, "invoice_id", "left_semi"), stale_ids
    )
    return history.read()


def _to_initial_versions(invoices: DataFrame) -> DataFrame:
    unbounded_period = dict.fromkeys(["valid_from", "valid_to"], lit(None).cast(TIME))
    return invoices.withColumns({"version": lit(1), **unbounded_period}).select(
        *_COLUMNS
    )


def _versions(initial_versions: DataFrame, logged_changes: DataFrame) -> DataFrame:
    state = struct(*_VALUE_COLUMNS)
    events = initial_versions.select(
        "invoice_id", "valid_from", state.alias("state")
    ).union(
        logged_changes.select(
            "invoice_id", "changed_at", when(changes.is_upsert(), state)
        )
    )
    periods = validity_periods(events, "invoice_id").select("*", "state.*")
    return periods.withColumn("version", col("version").cast("int")).select(*_COLUMNS)


def _replace_versions(
    history: StoredTable, versions: DataFrame, invoices: DataFrame | None = None
) -> None:
    """Replace the history of ``invoices`` with ``versions``, rewriting only affected partitions.

    ``invoices`` defaults to the invoices present in ``versions``.
    """
    invoices = versions if invoices is None else invoices
    partition_expr = id_range("invoice_id")
    if affected_partitions := count_rows_per_partition(invoices, partition_expr):
        unchanged = history.read(affected_partitions).join(
            invoices, "invoice_id", "left_anti"
        )
        history.replace_partitions(
            unchanged.union(versions), partition_expr, affected_partitions
        )
