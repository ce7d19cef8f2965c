"""Test the sketch-based reports against exact counts."""

from collections import Counter

import numpy as np
import pytest

from tests.support import connect_duckdb, create_df, rows
from tracktally.operators.frequent import frequent_ids
from tracktally.plans.shared_sql import GENRE_LINES, PURCHASES
from tracktally.reports import estimates


@pytest.fixture(params=["large_sample", "awkward", "empty"])
def folder(request):
    return request.getfixturevalue(request.param)


def index_by_key(data, key_length):
    by_key = {row[:key_length]: row[key_length:] for row in data}
    assert len(by_key) == len(data)
    return by_key


def pair_estimates_with_exact(result_df, folder, sql, key_length):
    """Return (estimated, exact) values per key, asserting that both sides have the same keys."""
    estimated = index_by_key(rows(result_df), key_length)
    exact = index_by_key(connect_duckdb(folder).execute(sql).fetchall(), key_length)
    assert estimated.keys() == exact.keys()
    return [(estimated[key], exact[key]) for key in exact]


def test_buyer_counts(spark, folder):
    sql = f"""
    SELECT ['country_month', 'country', 'month', 'all'][grouping(billing_country, month) + 1],
           billing_country, month, count(*), count(DISTINCT customer_id)
    FROM (SELECT *, date_trunc('month', invoice_date)::DATE AS month FROM {PURCHASES})
    GROUP BY CUBE (billing_country, month) HAVING count(*) > 0"""
    for estimated, (invoices, buyers) in pair_estimates_with_exact(
        estimates.approx_buyer_counts(spark, folder), folder, sql, 3
    ):
        assert estimated == (invoices, pytest.approx(buyers, rel=0.05, abs=3))


def test_rolling_active_buyers(spark, folder):
    sql = f"""
    SELECT day, count(customer_id), count(DISTINCT customer_id)
    FROM (SELECT unnest(generate_series(
              min(invoice_date)::DATE, max(invoice_date)::DATE, INTERVAL 1 DAY))::DATE AS day
          FROM {PURCHASES})
    LEFT JOIN {PURCHASES}
      ON invoice_date::DATE > (day - INTERVAL 3 MONTH)::DATE AND invoice_date::DATE <= day
    GROUP BY day"""
    for estimated, (invoices, buyers) in pair_estimates_with_exact(
        estimates.approx_rolling_active_buyers(spark, folder), folder, sql, 1
    ):
        assert estimated == (
            invoices,
            pytest.approx(buyers, rel=0.05, abs=3 if buyers else 0),
        )


def test_invoice_percentiles(spark, folder):
    sql = """
    SELECT billing_country, year(invoice_date), list(total::DOUBLE) FROM invoice
    WHERE total IS NOT NULL AND invoice_date IS NOT NULL GROUP BY ALL"""
    for (invoices, *estimated), (totals,) in pair_estimates_with_exact(
        estimates.approx_invoice_percentiles(spark, folder), folder, sql, 2
    ):
        assert invoices == len(totals)
        for quantile, value in zip([0.5, 0.9, 0.99], map(float, estimated)):
            assert value in totals
            assert (
                sum(total <= value for total in totals) >= (quantile - 0.005) * invoices
            )
            assert (
                sum(total < value for total in totals) <= (quantile + 0.005) * invoices
            )


def test_best_sellers(spark, folder):
    sql = "SELECT track_id, count(*) FROM invoice_line WHERE track_id IS NOT NULL GROUP BY ALL"
    exact = dict(connect_duckdb(folder).execute(sql).fetchall())
    error_bound = sum(exact.values()) / 100_000
    estimated = dict(rows(estimates.approx_best_sellers(spark, folder)))

    assert len(estimated) == min(100, len(exact))
    max_excluded_count = max(
        (exact[track] for track in exact.keys() - estimated.keys()), default=0
    )
    for track, count in estimated.items():
        assert abs(count - exact[track]) <= error_bound
        assert max_excluded_count <= exact[track] + 2 * error_bound


def test_frequent_ids_undercount_is_bounded_with_few_counters(spark):
    ids = np.random.default_rng(0).zipf(1.3, 60_000).tolist()
    df = create_df(
        spark, "id bigint", [(value,) for value in [*ids, None]]
    ).repartition(2)
    estimated = dict(rows(frequent_ids(df, "id", counters=50)))

    assert 50 <= len(estimated) <= 100
    for value, count in Counter(ids).items():
        assert count - len(ids) / 50 < estimated.get(value, 0) <= count


def test_genre_audience_overlap(spark, folder):
    sql = f"""
    WITH audiences AS (
        SELECT genre_id, list(DISTINCT customer_id) AS fans FROM {GENRE_LINES}
        WHERE customer_id IS NOT NULL GROUP BY genre_id)
    SELECT a.genre_id, b.genre_id, list_unique(a.fans || b.fans) AS either,
           len(a.fans) + len(b.fans) - either
    FROM audiences AS a JOIN audiences AS b ON a.genre_id < b.genre_id"""
    for (union_size, intersection_size), exact in pair_estimates_with_exact(
        estimates.approx_genre_audience_overlap(spark, folder), folder, sql, 2
    ):
        assert (union_size, intersection_size) == pytest.approx(
            exact, abs=max(3, 0.05 * exact[0])
        )
        assert 0 <= intersection_size <= union_size
