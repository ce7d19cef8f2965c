"""Customer baskets, purchase habits, segments and churn, derived from invoices."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, year

from tracktally.operators import churn, habits
from tracktally.sources.store import Store


def billings(store: Store) -> DataFrame:
    """Return each invoice's customer, date, market and total."""
    return store["invoice"].drop("billing_state", "billing_city")


def baskets(store: Store) -> DataFrame:
    """Return invoices that have line items, with their ``basket_size``."""
    return habits.order_baskets(billings(store), store["invoice_line"], "invoice_id")


def buyer_habits(store: Store) -> DataFrame:
    """Aggregate baskets into purchase habits per ``customer_id``. Null IDs form one group."""
    return habits.purchase_habits(
        store.derive(baskets), ["customer_id"], "invoice_date", "total"
    )


def buyer_segments(store: Store) -> DataFrame:
    """Segment `buyer_habits` by splitting at the mean frequency and the mean order value."""
    return habits.mean_split_segments(
        store.derive(buyer_habits, reread=True),
        {
            "freq_segment": ("frequency", "Frequency"),
            "value_segment": ("avg_amount", "Value"),
        },
    )


def lifetimes(store: Store, gap_months: int) -> DataFrame:
    """Return when each customer first purchased, first churned and reactivated."""
    return churn.first_churn(
        store.derive(billings), "customer_id", "invoice_date", gap_months
    )


def with_value_and_churn(buyers: DataFrame, store: Store, gap_months: int) -> DataFrame:
    """Add ``clv`` and ``churned`` to `buyer_habits` or `buyer_segments`."""
    return habits.customer_value(
        buyers, store.derive(lifetimes, gap_months), "customer_id"
    )


def invoice_years(store: Store) -> DataFrame:
    """Return each distinct ``year`` that has an invoice."""
    return (
        store["invoice"].select(year("invoice_date").alias("year")).dropna().distinct()
    )


def purchases(store: Store) -> DataFrame:
    """Return invoices with a non-null customer and date."""
    has_customer_and_date = (
        col("customer_id").isNotNull() & col("invoice_date").isNotNull()
    )
    return store["invoice"].where(has_customer_and_date)
