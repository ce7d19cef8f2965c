"""Atomically publish corrected invoices and deduplicated lines with a revenue reconciliation.

Each release is a new folder of Parquet tables. It becomes visible only once a numbered commit file
points to it, so readers see either the old release or the new one, never a mix::

    restated_sales/release-<id>/invoice.parquet, invoice_line.parquet, reconciliation.parquet, ...
    restated_sales/published/00000003
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, posexplode, struct, when

from tracktally.functions.arithmetic import MONEY_TOTAL, money_sum_or_zero
from tracktally.functions.dates import month_start
from tracktally.operators.dedup import keep_first
from tracktally.operators.joins import lookup
from tracktally.plans import changes
from tracktally.plans.sales import LINE_DEDUP_KEYS, line_revenue
from tracktally.sources.folder import Folder, ManagedFolder
from tracktally.sources.scratch import materialize, output_folder, materialize_for_reuse
from tracktally.sources.sizes import input_bytes
from tracktally.sources.store import Source, Store
from tracktally.sources.task_sizes import bounded_tasks

_RECONCILIATION_KEY = ["month_start", "billing_country"]


class ReconciliationError(RuntimeError):
    """Raised when revenue in the written tables does not match the reconciliation."""


def publish_restated_sales(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Publish the corrected invoices and their deduplicated lines as one release.

    Invalid changes and lines without an invoice are quarantined in the release as
    ``rejected_change`` and ``orphan_line``. Returns its ``reconciliation``: per month and market,
    published revenue = raw - repeated - deleted - moved out + moved in. The release is published
    only if the written tables match the reconciliation.
    """
    store = Store.open(spark, source)
    releases_dir = output_folder(spark, output_dir) / "restated_sales"
    release = ManagedFolder(releases_dir, "release")

    def write_and_reload(name: str, df: DataFrame) -> DataFrame:
        path = (release / f"{name}.parquet").path
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    validated_changes = materialize_for_reuse(
        changes.validate_changes(store["invoice_change"])
    )
    write_and_reload("rejected_change", changes.rejected(validated_changes))
    latest_changes = materialize_for_reuse(
        changes.latest_changes(changes.filter_valid_changes(validated_changes))
    )
    invoices = write_and_reload(
        "invoice", changes.apply_changes(store["invoice"], latest_changes)
    )

    deduped_lines = keep_first(
        store["invoice_line"],
        LINE_DEDUP_KEYS,
        ["invoice_line_id"],
        repeats=count("*") - 1,
    )
    invoice_keys = invoices.select("invoice_id", lit(True).alias("invoiced"))
    with bounded_tasks(spark, input_bytes(deduped_lines)):
        flagged_lines = lookup(
            deduped_lines,
            invoice_keys,
            "invoice_id",
            "left",
            keys_like=store["invoice_line"],
        )
        flagged_lines = materialize(flagged_lines, split_by="invoiced")
        reconciliation = write_and_reload(
            "reconciliation", _reconcile(store, flagged_lines, invoices)
        )
    write_and_reload(
        "orphan_line",
        flagged_lines.where(col("invoiced").isNull()).drop("invoiced", "repeats"),
    )
    lines = write_and_reload(
        "invoice_line", flagged_lines.where("invoiced").drop("invoiced", "repeats")
    )

    _verify_reconciliation(reconciliation, invoices, lines)
    commits_dir = releases_dir / "published"
    next_version = max(_numbers(commits_dir), default=-1) + 1
    commits_dir.publish_text(
        f"{next_version:08d}", release.path.removeprefix(f"{releases_dir.path}/")
    )
    return reconciliation


def current_release(spark: SparkSession, output_dir: str) -> Folder:
    """Return the latest release folder, usable as a source for reports on invoices and lines."""
    releases_dir = Folder(spark, output_dir) / "restated_sales"
    commits_dir = releases_dir / "published"
    if not (versions := _numbers(commits_dir)):
        raise FileNotFoundError(f"no release has been published in {releases_dir.path}")
    return releases_dir / commits_dir.read_text(f"{max(versions):08d}")


def _numbers(commits_dir: Folder) -> list[int]:
    return [int(name) for name in commits_dir.names() if name.isdigit()]


def _revenue(lines: DataFrame, name: str, *extra_aggs: Column) -> DataFrame:
    return lines.groupBy("invoice_id").agg(
        money_sum_or_zero(line_revenue()).alias(name), *extra_aggs
    )


def _select_reconciliation_keys(invoices: DataFrame, name: str) -> DataFrame:
    key = struct(month_start("invoice_date").alias("month_start"), "billing_country")
    return invoices.select("invoice_id", key.alias(name))


def _reconcile(raw: Store, kept: DataFrame, invoices: DataFrame) -> DataFrame:
    """Aggregate each invoice's revenue under both its original and corrected (month, market) key.

    Dropped duplicates share the retained line's invoice, price and quantity, so their revenue is
    derived from the ``repeats`` count in ``kept``.
    """
    duplicate_revenue = when(col("repeats") > 0, line_revenue() * col("repeats"))
    rows_per_invoice = count("*").over(Window.partitionBy("invoice_id"))
    invoice_totals = (
        _revenue(kept, "kept", money_sum_or_zero(duplicate_revenue).alias("repeated"))
        .join(_select_reconciliation_keys(raw["invoice"], "old"), "invoice_id", "left")
        .join(
            _select_reconciliation_keys(invoices, "new").withColumn(
                "copies", rows_per_invoice
            ),
            "invoice_id",
            "left",
        )
    )
    # A duplicate invoice fans out its retained lines in the join, but must not inflate raw revenue.
    raw_revenue = col("kept") + col("repeated")
    revenue_per_copy = (raw_revenue / col("copies")).cast(MONEY_TOTAL)
    invoice_totals = invoice_totals.withColumn(
        "raw", when(col("copies") > 1, revenue_per_copy).otherwise(raw_revenue)
    )
    entries = invoice_totals.select(
        "*", posexplode(array("old", "new")).alias("side", "cell")
    )
    is_old = col("side") == 0
    is_new = col("side") == 1
    amount = col("kept")
    is_deleted = col("new").isNull()
    is_moved = ~col("old").eqNullSafe(col("new"))

    def sum_revenue(name: str, condition: Column, value: Column = amount) -> Column:
        return money_sum_or_zero(when(condition, value)).alias(f"{name}_revenue")

    keyed_entries = entries.where(col("cell").isNotNull()).select("*", "cell.*")
    return keyed_entries.groupBy(*_RECONCILIATION_KEY).agg(
        sum_revenue("raw", is_old, col("raw")),
        sum_revenue("repeated", is_old, col("raw") - amount),
        sum_revenue("deleted", is_old & is_deleted),
        sum_revenue("moved_out", is_old & is_moved & ~is_deleted),
        sum_revenue("moved_in", is_new & is_moved),
        sum_revenue("published", is_new),
    )


def _verify_reconciliation(
    reconciliation: DataFrame, invoices: DataFrame, lines: DataFrame
) -> None:
    sales = _revenue(lines, "found").join(
        _select_reconciliation_keys(invoices, "cell"), "invoice_id"
    )
    actual = sales.groupBy("cell").agg(F.sum("found").alias("found"))
    expected = reconciliation.withColumn("cell", struct(*_RECONCILIATION_KEY))
    deductions = (
        col("repeated_revenue") + col("deleted_revenue") + col("moved_out_revenue")
    )
    balance = col("raw_revenue") - deductions + col("moved_in_revenue")
    is_mismatch = (col("found") != balance) | (col("found") != col("published_revenue"))
    if (
        mismatch := expected.join(actual, "cell", "full")
        .fillna(0)
        .where(is_mismatch)
        .first()
    ):
        raise ReconciliationError(
            f"the release does not add up, for example in {mismatch}"
        )
