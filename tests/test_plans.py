"""Tests for the physical plan properties that the library relies on to scale."""

import re

import pytest
from pyspark.sql.functions import col

from tracktally import Store
from tracktally.operators.dedup import keep_first
from tracktally.operators.ranking import first_per_group
from tracktally.plans.sales import catalogued_lines


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_partial_limit_and_aggregation_run_before_shuffle(spark, plan_of):
    df = spark.range(100).withColumn("team", col("id") % 2)
    assert "row_number(), 3, Partial" in plan_of(
        first_per_group(df, ["team"], ["id"], 3)
    )
    assert "partial_min" in plan_of(keep_first(df, ["team"], ["id"]))


def test_small_lookup_tables_use_broadcast_join(spark, small_sample, plan_of):
    assert "hashpartitioning" not in plan_of(
        catalogued_lines(Store(spark, small_sample))
    )


def test_large_lookup_tables_use_salted_shuffle_join(
    spark, small_sample, as_if_large, plan_of
):
    plan = plan_of(catalogued_lines(Store(spark, small_sample)))
    assert "Broadcast" not in plan
    assert re.search(r"hashpartitioning\(track_id#\d+L, _salt", plan)


def test_baskets_reuse_invoice_join_partitioning(
    spark, small_sample, as_if_large, plan_of
):
    lines = catalogued_lines(Store(spark, small_sample))
    baskets = lines.select("invoice_id", "artist_id").distinct()
    assert plan_of(baskets).count("hashpartitioning") == plan_of(lines).count(
        "hashpartitioning"
    )
