"""Tests for model accuracy on holdout data and for data leakage."""

from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, to_date, when

from tests import stores
from tests.support import connect_duckdb, rows
from tracktally import Store
from tracktally.models.customers import (
    churn_prediction,
    churn_risk_factors,
    clv_forecast,
    customer_habit_clusters,
    customer_outlook,
)
from tracktally.models.forecast import country_revenue_forecast
from tracktally.models.genres import genre_imputation
from tracktally.models.recommender import track_recommender
from tracktally.plans.shared_sql import LATEST_DATE, PURCHASES

CUTOFF = f"({LATEST_DATE} - INTERVAL 12 MONTH)::DATE"

CUSTOMER_HISTORY = f"""
SELECT customer_id, min(age) FILTER (age >= 0) / 365 AS recency, max(age) / 365 AS tenure,
       ln(count(*) FILTER (age >= 0)) AS frequency,
       ln(1 + greatest(avg(total) FILTER (age >= 0), 0)) AS spending,
       avg((billing_country IS NOT DISTINCT FROM 'USA')::INT) FILTER (age >= 0) AS home,
       bool_or(last_year) AS active, (min(age) >= 0)::INT AS churned,
       coalesce(sum(total) FILTER (last_year), 0) AS last_year_spend,
       coalesce(sum(total) FILTER (age < 0), 0) AS actual_spend
FROM (SELECT *, {CUTOFF} - invoice_date::DATE AS age,
             invoice_date::DATE <= {CUTOFF}
             AND invoice_date::DATE > {CUTOFF} - INTERVAL 12 MONTH AS last_year
      FROM {PURCHASES})
GROUP BY customer_id HAVING max(age) >= 0 ORDER BY customer_id"""


def customer_history(store_dir) -> pd.DataFrame:
    return (
        connect_duckdb(store_dir)
        .execute(CUSTOMER_HISTORY)
        .df()
        .set_index("customer_id")
    )


def to_pandas_by_customer(df) -> pd.DataFrame:
    return df.toPandas().set_index("customer_id").sort_index()


def test_churn_prediction_meets_auc_and_brier_thresholds(spark, sample):
    scored = to_pandas_by_customer(churn_prediction(spark, sample))
    assert (
        scored.churned.to_dict()
        == customer_history(sample).query("active").churned.to_dict()
    )

    churned, retained = (
        scored.churn_probability[scored.churned == y].to_numpy() for y in (1, 0)
    )
    assert (churned[:, None] > retained).mean() >= 0.78
    assert (
        (scored.churn_probability - scored.churned) ** 2
    ).mean() <= 0.8 * scored.churned.var()


@pytest.mark.parametrize("store", ["sample", "small_sample"])
def test_odds_ratios_match_newtons_method(spark, request, store):
    store_dir = request.getfixturevalue(store)
    features = ["recency", "tenure", "frequency", "spending", "home"]
    customers = customer_history(store_dir).query("active")
    x = np.column_stack([np.ones(len(customers)), customers[features]])
    penalty = np.diag([0, 1, 1, 1, 1, 1])
    weights = np.zeros(6)
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ weights))
        gradient = x.T @ (p - customers.churned.to_numpy()) + penalty @ weights
        weights -= np.linalg.solve((x.T * p * (1 - p)) @ x + penalty, gradient)

    expected = dict(zip(features, np.exp(weights[1:])))
    assert dict(rows(churn_risk_factors(spark, store_dir))) == pytest.approx(
        expected, rel=1e-7
    )


def test_clv_forecast_outperforms_prior_year_baseline(spark, sample):
    result = to_pandas_by_customer(clv_forecast(spark, sample)).astype(float)
    observed_cols = ["last_year_spend", "actual_spend"]
    pd.testing.assert_frame_equal(
        result[observed_cols], customer_history(sample)[observed_cols]
    )

    mae = result.sub(result.actual_spend, axis=0).abs().mean()
    assert mae.predicted_spend < 0.85 * mae.last_year_spend
    assert result.predicted_spend.rank().corr(result.actual_spend.rank()) >= 0.6


def test_outlook_as_of_cutoff_matches_backtest_predictions(spark, sample):
    store = Store(spark, sample)
    ((cutoff,),) = connect_duckdb(sample).execute(f"SELECT {CUTOFF}").fetchall()
    invoices_at_cutoff = store["invoice"].where(to_date("invoice_date") <= cutoff)
    store_at_cutoff = store.replacing(invoice=invoices_at_cutoff)
    outlook = to_pandas_by_customer(customer_outlook(spark, store_at_cutoff))

    backtest = to_pandas_by_customer(churn_prediction(spark, store))
    backtest = backtest.join(to_pandas_by_customer(clv_forecast(spark, store)))
    prediction_cols = ["churn_probability", "predicted_spend"]
    pd.testing.assert_frame_equal(
        outlook[prediction_cols], backtest[prediction_cols], rtol=1e-4
    )
    assert outlook.revenue_at_risk.between(
        0, outlook.last_year_spend.astype(float).clip(0)
    ).all()


def test_habit_clusters_are_compact(spark, sample):
    result = to_pandas_by_customer(customer_habit_clusters(spark, sample))
    sql = f"""
    SELECT customer_id, {LATEST_DATE} - max(invoice_date)::DATE, count(*), greatest(avg(total), 0)
    FROM {PURCHASES} GROUP BY customer_id ORDER BY customer_id"""
    features = result.drop(columns="segment")
    np.testing.assert_allclose(
        features.reset_index(), connect_duckdb(sample).execute(sql).df()
    )

    points = np.log1p(features)
    points = (points - points.mean()) / points.std(ddof=0)
    centroids = points.groupby(result.segment).mean()
    assert list(centroids.index) == [0, 1, 2, 3]
    assert centroids.recency_days.is_monotonic_increasing
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(points)), result.segment]
    assert (assigned_distances == distances.min(axis=1)).mean() >= 0.98
    assert assigned_distances.sum() <= 0.5 * points.size


def test_four_imbalanced_customer_profiles_form_four_segments(spark, tmp_path):
    totals = ["1.00"] * 300 + ["1.01", "1.02", "900.00"]
    invoices = [
        (i, i, "2020-01-01", None, None, None, total) for i, total in enumerate(totals)
    ]
    clusters = customer_habit_clusters(
        spark, stores.write(tmp_path, {"invoice": invoices})
    )
    assert sorted(Counter(row.segment for row in clusters.collect()).values()) == [
        1,
        1,
        1,
        300,
    ]


def test_revenue_forecast_outperforms_seasonal_naive_baseline(spark, sample):
    sql = """
    SELECT billing_country, date_trunc('month', invoice_date)::DATE, sum(total)::DOUBLE
    FROM invoice GROUP BY ALL"""
    revenue = {
        row[:2]: row[2] or 0 for row in connect_duckdb(sample).execute(sql).fetchall()
    }
    forecasts = rows(country_revenue_forecast(spark, sample))
    assert set(Counter(row[0] for row in forecasts).values()) == {12}

    error = naive_error = 0
    for country, month, actual, forecast in forecasts:
        assert float(actual) == pytest.approx(revenue.get((country, month), 0))
        prior_year_revenue = revenue.get(
            (country, month.replace(year=month.year - 1)), 0
        )
        error += abs(forecast - float(actual))
        naive_error += abs(prior_year_revenue - float(actual))
    assert error < 0.9 * naive_error


def purchases_by_customer(store_dir) -> tuple[dict[int, set], dict[int, set]]:
    """Return the tracks each customer purchased on or before the cutoff, and after it."""
    sql = f"""
    SELECT customer_id, track_id, invoice_date::DATE > {CUTOFF}
    FROM invoice_line JOIN {PURCHASES} USING (invoice_id) JOIN track USING (track_id)"""
    train = defaultdict(set)
    holdout = defaultdict(set)
    for customer, track, is_holdout in (
        connect_duckdb(store_dir).execute(sql).fetchall()
    ):
        (holdout if is_holdout else train)[customer].add(track)
    return train, holdout


def collect_validated_recommendations(spark, store_dir, owned) -> dict[int, set]:
    """Return recommendations, asserting each list is full, ranked 1..n and has no owned tracks."""
    recommendations = defaultdict(dict)
    for customer, ranking, track in rows(track_recommender(spark, store_dir)):
        recommendations[customer][ranking] = track
    assert recommendations.keys() <= owned.keys()
    sold_tracks = set().union(*owned.values())
    for customer, tracks in owned.items():
        recommended_tracks = set(recommendations[customer].values())
        assert recommended_tracks <= sold_tracks - tracks
        assert len(recommended_tracks) == min(10, len(sold_tracks - tracks))
        assert sorted(recommendations[customer]) == list(
            range(1, len(recommended_tracks) + 1)
        )
    return {
        customer: set(ranked.values()) for customer, ranked in recommendations.items()
    }


def test_recommender_outperforms_popularity_baseline(spark, sample):
    owned, holdout = purchases_by_customer(sample)
    recommendations = collect_validated_recommendations(spark, sample, owned)
    buyer_counts = Counter(track for tracks in owned.values() for track in tracks)
    popular_tracks = sorted(
        buyer_counts, key=lambda track: (-buyer_counts[track], track)
    )

    hits = baseline_hits = 0
    for customer in owned.keys() & holdout.keys():
        best_sellers = [
            track for track in popular_tracks if track not in owned[customer]
        ][:10]
        hits += bool(holdout[customer] & recommendations[customer])
        baseline_hits += bool(holdout[customer].intersection(best_sellers))
    assert hits > 1.05 * baseline_hits


@pytest.mark.parametrize("store", ["awkward", "corner_shop"])
def test_recommender_fills_lists_from_available_candidates(spark, request, store):
    store_dir = request.getfixturevalue(store)
    collect_validated_recommendations(
        spark, store_dir, purchases_by_customer(store_dir)[0]
    )


@pytest.mark.parametrize(
    "model, columns",
    [
        (churn_prediction, ["customer_id", "churn_probability"]),
        (clv_forecast, ["customer_id", "predicted_spend"]),
        (
            country_revenue_forecast,
            ["billing_country", "month_start", "forecast_revenue"],
        ),
        (track_recommender, ["customer_id", "ranking", "track_id"]),
    ],
)
def test_holdout_year_does_not_leak_into_predictions(
    spark, small_sample, model, columns
):
    store = Store(spark, small_sample)
    ((cutoff,),) = (
        connect_duckdb(small_sample).execute(f"SELECT last_day({CUTOFF})").fetchall()
    )
    is_holdout = to_date("invoice_date") > cutoff
    perturbed_cols = {
        name: when(is_holdout, lit(value)).otherwise(col(name))
        for name, value in {
            "customer_id": 3,
            "total": 77,
            "billing_country": "Atlantis",
        }.items()
    }
    perturbed_store = store.replacing(
        invoice=store["invoice"].withColumns(perturbed_cols)
    )

    before, after = (
        {row[:-1]: row[-1] for row in rows(model(spark, source).select(columns))}
        for source in (store, perturbed_store)
    )
    assert before and after == pytest.approx(before, rel=1e-9)


def test_genre_imputation_meets_accuracy_threshold(spark, sample):
    result = genre_imputation(spark, sample).toPandas()
    assert (
        len(result)
        == result.track_id.nunique()
        == Store(spark, sample)["track"].count()
    )
    assert result.predicted_genre_id.notna().all()
    assert (
        result.filled_genre_id
        == result.known_genre_id.fillna(result.predicted_genre_id)
    ).all()
    labelled = result.dropna()
    assert (labelled.known_genre_id == labelled.predicted_genre_id).mean() >= 0.8


@pytest.mark.parametrize(
    "labels, predicted",
    [
        pytest.param([1, None, 99], [None, 1, 1], id="one labelled track"),
        pytest.param([1, 2, None], [2, 1, 1], id="each sees only the other"),
    ],
)
@pytest.mark.parametrize("album", [10, None])
def test_genre_imputation_has_no_target_leakage(
    spark, tmp_path, labels, predicted, album
):
    tracks = [(i, "T", album, genre, 1) for i, genre in enumerate(labels)]
    store_dir = stores.write(
        tmp_path, stores.SMALL_STORE, track=tracks, playlist_track=[(1, 0)] * 2
    )
    result = genre_imputation(spark, store_dir).orderBy("track_id")
    assert [row.predicted_genre_id for row in result.collect()] == predicted


@pytest.mark.parametrize(
    "model, estimate",
    [
        (churn_prediction, "churn_probability"),
        (churn_risk_factors, "odds_ratio"),
        (clv_forecast, "predicted_spend"),
        (country_revenue_forecast, "forecast_revenue"),
        (customer_habit_clusters, "segment"),
        (customer_outlook, "revenue_at_risk"),
    ],
)
@pytest.mark.parametrize("store", ["awkward", "corner_shop"])
def test_estimates_are_finite_on_sparse_and_edge_case_data(
    spark, request, store, model, estimate
):
    values = (
        model(spark, request.getfixturevalue(store)).toPandas()[estimate].astype(float)
    )
    assert np.isfinite(values).all() and (values >= 0).all()
