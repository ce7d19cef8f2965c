"""Validate the invoice change feed and apply it to invoices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, when

from tracktally.functions.text import WHOLE_SECOND_TIME, parse_strictly
from tracktally.operators.dedup import keep_last
from tracktally.sources.schemas import MONEY, TIME

STATUS_OK = "ok"

# When an invoice has multiple changes, the last one in this sort order takes precedence.
CHANGE_ORDER_COLUMNS = ["changed_at", "change_id"]


def validate_changes(feed: DataFrame) -> DataFrame:
    """Deduplicate the raw feed, adding a ``deliveries`` count and a validation ``status``."""
    changes = feed.groupBy(*feed.columns).agg(count("*").alias("deliveries"))
    return with_status(changes)


def with_status(feed: DataFrame) -> DataFrame:
    """Add ``status``: the first validation error, or "ok". Deletes skip date and total checks."""
    typed_columns = _typed_values()

    def is_malformed(name: str) -> Column:
        return col(name).isNotNull() & typed_columns[name].isNull()

    op = col("op")
    status = (
        when(op.isNull() | ~op.isin("I", "U", "D"), "bad_op")
        .when(col("invoice_id").isNull(), "no_invoice_id")
        .when(col("changed_at").isNull(), "no_changed_at")
        .when(op == "D", STATUS_OK)
        .when(is_malformed("invoice_date"), "bad_date")
        .when(is_malformed("total"), "bad_total")
        .otherwise(STATUS_OK)
    )
    return feed.withColumn("status", status)


def filter_valid_changes(validated_changes: DataFrame) -> DataFrame:
    """Return the valid changes with date and total parsed; both are null for deletes."""
    typed_columns = {
        name: when(is_upsert(), value) for name, value in _typed_values().items()
    }
    return validated_changes.where(col("status") == STATUS_OK).withColumns(
        typed_columns
    )


def rejected(validated_changes: DataFrame) -> DataFrame:
    """Return the invalid changes with their raw values intact."""
    return validated_changes.where(col("status") != STATUS_OK)


def latest_changes(valid_changes: DataFrame) -> DataFrame:
    """Return the latest change for each invoice, regardless of arrival order."""
    return keep_last(valid_changes, ["invoice_id"], CHANGE_ORDER_COLUMNS)


def apply_changes(invoices: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the upserts and deletes from `latest_changes` to the invoices."""
    unchanged = invoices.join(changes, "invoice_id", "left_anti")
    return unchanged.unionByName(changes.where(is_upsert()).select(*invoices.columns))


def is_upsert() -> Column:
    """Check whether a valid change is an insert or update; both write the full invoice row."""
    return col("op") != "D"


def _typed_values() -> dict[str, Column]:
    return {
        "invoice_date": parse_strictly("invoice_date", TIME, WHOLE_SECOND_TIME),
        "total": parse_strictly("total", MONEY),
    }
