"""Incrementally refresh the stored monthly sales report with late invoice corrections.

A ledger table next to the report stores partial aggregates per block of consecutive invoice ids,
each with a fingerprint of its inputs: every invoice's month and every line's amount. A refresh
recomputes only the blocks whose fingerprint changed. The result matches a full rebuild regardless
of the cause (change feed, late-arriving line or reload), and the job is idempotent and restartable.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    concat,
    count,
    lit,
    lpad,
    shiftright,
    xxhash64,
)

from tracktally.functions.arithmetic import money_sum
from tracktally.jobs.corrections import resolve_latest_changes
from tracktally.operators.joins import lookup
from tracktally.plans import changes
from tracktally.plans.sales import (
    MONTH_COLUMNS,
    dated_invoice_sales,
    invoice_month,
    line_revenue,
)
from tracktally.sources.scratch import materialize, output_folder
from tracktally.sources.store import Source, Store
from tracktally.sources.stored_table import StoredTable, count_rows_per_partition

_IDS_PER_BLOCK_LOG2 = 8
_BLOCK_VERSION_COLUMNS = ["block", "fingerprint"]


def refresh_monthly_sales(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Update the stored ``monthly_sales`` report from the change feed and return it.

    The first run initializes the report from the source invoices before applying changes. Only
    month partitions that differ are rewritten. Safe to run whether or not the feed has been merged.
    """
    store = Store.open(spark, source)
    output = output_folder(spark, output_dir)
    ledger = StoredTable(spark, output / "monthly_sales_ledger")
    report = StoredTable(spark, output / "monthly_sales")
    if not ledger.exists():
        ledger.replace(_block_totals(store, _block_fingerprints(store)))
    report.create_if_missing(_build_report(ledger.read()), _month_label())

    latest_changes = resolve_latest_changes(
        changes.validate_changes(store["invoice_change"]), output
    )
    _refresh_changed_blocks(
        store.replacing(
            invoice=changes.apply_changes(store["invoice"], latest_changes)
        ),
        ledger,
    )
    new_report = materialize(_build_report(ledger.read()))
    if changed_months := _find_changed_months(report.read(), new_report):
        report.replace_partitions(
            new_report.where(_month_label().isin(changed_months)),
            _month_label(),
            changed_months,
        )
    return report.read()


def _refresh_changed_blocks(store: Store, ledger: StoredTable) -> None:
    """Recompute new and changed ledger blocks, reusing those whose fingerprint still matches."""
    current = materialize(_block_fingerprints(store))
    changed = materialize(
        current.join(ledger.read(), _BLOCK_VERSION_COLUMNS, "left_anti")
    )
    tables = {
        name: lookup(
            store[name].withColumn("block", _block()), changed, "block", "left_semi"
        )
        for name in ("invoice", "invoice_line")
    }
    unchanged = ledger.read().join(current, _BLOCK_VERSION_COLUMNS, "left_semi")
    ledger.replace(
        unchanged.unionByName(_block_totals(store.replacing(**tables), changed))
    )


def _block() -> Column:
    return shiftright("invoice_id", _IDS_PER_BLOCK_LOG2).alias("block")


def _block_fingerprints(store: Store) -> DataFrame:
    """Hash the report's inputs into one fingerprint per ``block``. Only these are shuffled."""
    invoice_hashes = store["invoice"].select(
        _block(), xxhash64("invoice_id", *invoice_month())
    )
    line_hash = xxhash64("invoice_id", "invoice_line_id", line_revenue())
    hashes = (
        invoice_hashes.union(store["invoice_line"].select(_block(), line_hash))
        .toDF(*_BLOCK_VERSION_COLUMNS)
        .dropna()
    )
    return hashes.groupBy("block").agg(bit_xor("fingerprint").alias("fingerprint"))


def _block_totals(store: Store, blocks: DataFrame) -> DataFrame:
    """Compute ledger rows for the given blocks. A block without sales gets a row of null totals."""
    totals = (
        dated_invoice_sales(store)
        .groupBy(_block(), *MONTH_COLUMNS)
        .agg(
            count("*").alias("invoices"),
            money_sum("revenue").alias("revenue"),
            F.sum("lines").alias("lines"),
        )
    )
    return blocks.join(totals, "block", "left")


def _build_report(ledger: DataFrame) -> DataFrame:
    return (
        ledger.where(col("invoices") > 0)
        .groupBy(*MONTH_COLUMNS)
        .agg(
            F.sum("invoices").alias("sales_count"),
            money_sum("revenue").alias("revenue_gen"),
            F.sum("lines").alias("tracks_bought"),
        )
    )


def _month_label() -> Column:
    """Return the report's partition key: the year and month, or ``undated``."""
    year, month = (col(name).cast("string") for name in MONTH_COLUMNS)
    return coalesce(concat(year, lit("-"), lpad(month, 2, "0")), lit("undated"))


def _find_changed_months(old_report: DataFrame, new_report: DataFrame) -> set[str]:
    """Return the months with a row that appears in only one of the two reports."""
    row_counts = old_report.unionByName(new_report).groupBy(*old_report.columns).count()
    return set(
        count_rows_per_partition(row_counts.where(col("count") == 1), _month_label())
    )
