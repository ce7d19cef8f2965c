"""Customer churn prediction, churn risk factors, spend forecasts and segmentation.

Predictive models are trained on the year before their as-of date. `customer_outlook` predicts as of
the latest invoice. The others use a cutoff one year earlier, so that they can return actual
outcomes from the holdout year for evaluation.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, exp, greatest, lit, log, log1p

from tracktally.defaults import HOME_MARKET
from tracktally.models.clustering import assign_clusters
from tracktally.models.history import (
    as_of_date,
    build_customer_snapshot,
    behavior_features,
    holdout_cutoff,
    build_training_snapshot,
)
from tracktally.models.linear import fit_logistic, fit_ridge
from tracktally.plans.buyers import purchases
from tracktally.sources.scratch import materialize_for_reuse
from tracktally.sources.store import Source, Store

# Annual invoice count at which a customer's own spend and the model are weighted equally.
_CREDIBILITY_INVOICES = 100


def churn_prediction(spark: SparkSession, source: Source) -> DataFrame:
    """Return each active customer's probability of no purchase for a year, and the actual outcome."""
    store = Store.open(spark, source)
    cutoff = holdout_cutoff(store)
    probability = _fit_churn_model(build_training_snapshot(purchases(store), cutoff))
    customers = _label_active_customers(
        build_customer_snapshot(purchases(store), cutoff)
    )
    return customers.select(
        "customer_id", "churned", probability.alias("churn_probability")
    )


def churn_risk_factors(
    spark: SparkSession, source: Source, market: str = HOME_MARKET
) -> DataFrame:
    """Return the odds ratio of churning last year per unit increase in each feature.

    Recency and tenure are in years, frequency and spending are the log invoice count and log mean
    invoice total, and home is the share of invoices billed in ``market``. The result is empty
    unless there are both retained and churned customers.
    """
    store = Store.open(spark, source)
    is_home_market = col("billing_country") == market
    snapshot = build_customer_snapshot(
        purchases(store), holdout_cutoff(store), home_share=is_home_market
    )
    features = {
        "recency": col("recency_days") / 365,
        "tenure": col("tenure_days") / 365,
        "frequency": log("invoices"),
        "spending": log1p("avg_amount"),
        "home": col("home_share"),
    }
    model = fit_logistic(
        _label_active_customers(snapshot), list(features.values()), col("churned")
    )
    odds_ratios = [
        (name, math.exp(weight)) for name, weight in zip(features, model.coefficients)
    ]
    return spark.createDataFrame(odds_ratios, "factor string, odds_ratio double")


def clv_forecast(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's predicted and actual holdout-year spend, and prior-year spend."""
    store = Store.open(spark, source)
    cutoff = holdout_cutoff(store)
    predicted_spend = _fit_spend_model(
        materialize_for_reuse(build_training_snapshot(purchases(store), cutoff))
    )
    return build_customer_snapshot(purchases(store), cutoff).select(
        "customer_id",
        "last_year_spend",
        col("later_spend").alias("actual_spend"),
        predicted_spend.alias("predicted_spend"),
    )


def customer_outlook(spark: SparkSession, source: Source) -> DataFrame:
    """Predict each active customer's churn probability and spend for the next year.

    ``revenue_at_risk`` is last year's spend times the churn probability, for prioritising outreach.
    """
    store = Store.open(spark, source)
    as_of = as_of_date(store)
    training_data = materialize_for_reuse(
        build_training_snapshot(purchases(store), as_of)
    )
    outlook = _label_active_customers(
        build_customer_snapshot(purchases(store), as_of)
    ).select(
        "customer_id",
        "last_year_spend",
        _fit_churn_model(training_data).alias("churn_probability"),
        _fit_spend_model(training_data).alias("predicted_spend"),
    )
    return outlook.withColumn(
        "revenue_at_risk", col("churn_probability") * _spent_last_year()
    )


def customer_habit_clusters(
    spark: SparkSession, source: Source, k: int = 4
) -> DataFrame:
    """Cluster customers into ``k`` segments by recency, invoice count and average order value.

    Segments are ordered by recency, with segment 0 having purchased most recently.
    """
    store = Store.open(spark, source)
    feature_cols = ["recency_days", "invoices", "avg_amount"]
    snapshot = build_customer_snapshot(purchases(store), as_of_date(store))
    customers = snapshot.select("customer_id", *feature_cols)
    return assign_clusters(
        customers, [log1p(name) for name in feature_cols], k, "segment"
    )


def _fit_churn_model(training_data: DataFrame) -> Column:
    """Fit a churn model and return a probability expression for scoring other snapshots."""
    features = behavior_features()
    model = fit_logistic(
        _label_active_customers(training_data), features, col("churned")
    )
    return model.probability(features)


def _fit_spend_model(training_data: DataFrame) -> Column:
    """Fit a hurdle model: purchase probability times typical spend given a purchase.

    Two parts are needed because spend is zero-inflated and heavy-tailed. Very frequent buyers have
    no comparable training examples, so their predictions are weighted towards their prior-year
    spend.
    """
    features = behavior_features()
    has_spend = col("later_spend") > 0
    purchase_probability = fit_logistic(training_data, features, has_spend).probability(
        features
    )
    log_amount = fit_ridge(
        training_data.where(has_spend), features, log("later_spend")
    ).score(features)
    credibility = col("last_year_invoices") / (
        col("last_year_invoices") + _CREDIBILITY_INVOICES
    )
    return (1 - credibility) * purchase_probability * exp(
        log_amount
    ) + credibility * _spent_last_year()


def _spent_last_year() -> Column:
    return greatest(col("last_year_spend").cast("double"), lit(0.0))


def _label_active_customers(snapshot: DataFrame) -> DataFrame:
    """Keep customers who purchased in the year before the cutoff and add the ``churned`` label."""
    churned = (col("later_invoices") == 0).cast("int")
    return snapshot.where(col("last_year_invoices") > 0).withColumn("churned", churned)
