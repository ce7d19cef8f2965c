"""Jobs that validate the invoice change feed (CDC) and merge it into the invoice table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from tracktally.plans import changes
from tracktally.sources.folder import Folder
from tracktally.sources.id_ranges import id_range
from tracktally.sources.scratch import output_folder, materialize_for_reuse
from tracktally.sources.store import Source, Store
from tracktally.sources.stored_table import StoredTable, count_rows_per_partition


def validate_invoice_changes(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write valid changes to ``accepted_change`` and add invalid ones to ``rejected_change``.

    Redelivered changes are deduplicated. Returns every change in the feed with its status and,
    for an accepted insert or update, its parsed date and total.
    """
    output = output_folder(spark, output_dir)
    validated = materialize_for_reuse(
        changes.validate_changes(Store.open(spark, source)["invoice_change"])
    )
    quarantine(validated, output)
    accepted = StoredTable(spark, output / "accepted_change")
    accepted.replace(changes.filter_valid_changes(validated))

    status_columns = ["change_id", "deliveries", "status"]
    parsed = accepted.read().select(*status_columns, "invoice_date", "total")
    return parsed.unionByName(
        changes.rejected(validated).select(*status_columns), allowMissingColumns=True
    )


def merge_invoice_changes(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Apply the feed's inserts, updates and deletes to the stored ``invoice`` table and return it.

    The table is initialized from ``source`` if it does not exist. Invalid changes are quarantined
    in ``rejected_change``. Pending changes are detected by comparing against the table, so the job
    can be rerun after an interruption or a reload. Only affected id-range partitions are rewritten.
    """
    store = Store.open(spark, source)
    output = output_folder(spark, output_dir)
    invoices = StoredTable(spark, output / "invoice")
    partition_expr = id_range("invoice_id")
    invoices.create_if_missing(store["invoice"], partition_expr)

    validated = materialize_for_reuse(changes.validate_changes(store["invoice_change"]))
    quarantine(validated, output)
    latest_changes = resolve_latest_changes(validated, output)
    pending = materialize_for_reuse(
        _filter_unapplied_changes(
            latest_changes,
            invoices.read(count_rows_per_partition(latest_changes, partition_expr)),
        )
    )
    if affected_partitions := count_rows_per_partition(pending, partition_expr):
        merged = changes.apply_changes(invoices.read(affected_partitions), pending)
        invoices.replace_partitions(merged, partition_expr, affected_partitions)
    return invoices.read()


def resolve_latest_changes(validated: DataFrame, output: Folder) -> DataFrame:
    """Merge valid changes into ``invoice_change_log`` and return the latest change per invoice.

    The log allows later feeds to repeat or omit earlier changes, or deliver them out of order.
    """
    change_log = StoredTable(output.spark, output / "invoice_change_log")
    change_log.replace(
        changes.latest_changes(
            union_new_changes(change_log, changes.filter_valid_changes(validated))
        )
    )
    return change_log.read()


def _filter_unapplied_changes(
    latest_changes: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Return the changes that are not yet reflected in ``invoices``."""
    row = struct(*invoices.columns)
    joined = latest_changes.join(
        invoices.select("invoice_id", row.alias("stored")), "invoice_id", "left"
    )
    return joined.where(~col("stored").eqNullSafe(when(changes.is_upsert(), row))).drop(
        "stored"
    )


def quarantine(validated: DataFrame, output: Folder) -> None:
    """Add invalid changes to ``rejected_change``, skipping any already recorded."""
    table = StoredTable(output.spark, output / "rejected_change")
    table.replace(union_new_changes(table, changes.rejected(validated)))


def union_new_changes(table: StoredTable, incoming: DataFrame) -> DataFrame:
    """Union the rows of ``table`` with the incoming changes that have a new ``change_id``."""
    if not table.exists():
        return incoming
    existing = table.read()
    return existing.unionByName(incoming.join(existing, "change_id", "left_anti"))
