import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    explode,
    lit,
    rank,
    sequence,
    spark_partition_id,
    when,
)

from tests.support import assert_same_rows, create_df, rows, session_settings
from tracktally.operators.charts import RankedLists
from tracktally.operators.dedup import cascade_delete, keep_first, keep_last
from tracktally.operators.joins import block_join, join_on, lookup, repeated_lookup
from tracktally.operators.ranking import running_totals, share_of_total, top_n_per_group


@pytest.fixture
def skewed(spark):
    """Return 6,000 rows in 8 partitions, a third with hot key 7 and a third with a null key."""
    remainder = col("id") % 3
    key = when(remainder == 0, 7).when(remainder == 1, col("id"))
    return spark.range(0, 6000, 1, 8).withColumn("key", key)


@pytest.fixture
def details(spark):
    return create_df(
        spark, "key int, detail int", [(None, 0), *((key, -key) for key in range(3000))]
    )


@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(
    skewed, details, as_if_large, how, nulls_match
):
    expected = join_on(skewed, details, ["key"], how, nulls_match=nulls_match)
    assert_same_rows(
        lookup(skewed, details, "key", how, nulls_match=nulls_match), rows(expected)
    )


def test_lookup_distributes_hot_keys_across_partitions(
    spark, skewed, details, as_if_large
):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined = lookup(skewed, details, "key", "left").withColumn(
            "task", spark_partition_id()
        )
        max_rows = (
            joined.groupBy("key", "detail", "task")
            .count()
            .agg(F.max("count"))
            .first()[0]
        )
    assert max_rows <= 2000 / 2


def test_repeated_lookup_shuffles_only_lookup_table(skewed, details, as_if_large):
    with repeated_lookup(skewed, "key") as join:
        joined = join(details)
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert plan.count("ENSURE_REQUIREMENTS") == 1 and "InMemoryTableScan" in plan
        assert_same_rows(joined, rows(join_on(skewed, details, ["key"])))


def test_block_join_distributes_hot_key_across_partitions(spark, as_if_large):
    left = spark.range(0, 300, 1, 1).select((col("id") > 0).alias("key"), "id")
    right = spark.range(0, 3000, 1, 1).select(
        (col("id") > 0).alias("key"), col("id") * 2
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined = block_join(left, right.toDF("key", "other"), ["key"])
        sizes = [size for _, size in rows(joined.groupBy(spark_partition_id()).count())]
    assert sum(sizes) == 299 * 2999 + 1 and max(sizes) < sum(sizes) / 3


def test_lookup_rejects_full_outer_join(skewed, details):
    with pytest.raises(ValueError, match="full"):
        lookup(skewed, details, "key", "full")


def test_keep_first_and_keep_last_deduplicate_by_key(spark):
    data = [
        (None, 2, "b"),
        (None, 1, None),
        ("x", 4, "a"),
        ("x", 3, "z"),
        ("X", 5, "c"),
    ]
    df = create_df(spark, "name string, id int, note string", data)
    deduplicated = keep_first(df, ["name"], ["id"])
    assert_same_rows(deduplicated, [(None, 1, None), ("x", 3, "z"), ("X", 5, "c")])
    assert_same_rows(keep_first(deduplicated, ["name"], ["id"]), rows(deduplicated))
    assert_same_rows(keep_last(df, ["name"], ["id"]), [data[0], data[2], data[4]])
    with_counts = keep_first(df, ["name"], ["id"], copies=count("*"))
    assert_same_rows(
        with_counts, [(None, 1, None, 2), ("x", 3, "z", 2), ("X", 5, "c", 1)]
    )


def test_cascade_delete_preserves_existing_orphans(spark):
    children = create_df(
        spark, "parent int, child int", [(1, 10), (2, 20), (9, 90), (None, 0)]
    )
    remaining = cascade_delete(
        children, create_df(spark, "parent int", [(2,)]), "parent"
    )
    assert_same_rows(remaining, [(1, 10), (9, 90), (None, 0)])


@pytest.fixture
def scores(spark):
    rng = random.Random(1)
    data = [
        (
            i,
            rng.choice([None, "a", "a", "b", str(i % 20)]),
            rng.choice([None, *range(-3, 30)]),
        )
        for i in range(300)
    ]
    return create_df(
        spark, "id int, team string, score int", [*data, (300, "unscored", None)]
    )


@pytest.mark.parametrize("ascending", [False, True])
@pytest.mark.parametrize("n", [1, 5])
def test_top_n_matches_window_rank(scores, n, ascending):
    order = asc("score") if ascending else desc("score")
    ranked = scores.withColumn(
        "ranking", rank().over(Window.partitionBy("team").orderBy(order))
    )
    top_n = top_n_per_group(scores, ["team"], "score", n, ascending)
    assert_same_rows(top_n, rows(ranked.where(col("ranking") <= n)))


@pytest.mark.parametrize("by", [[], ["team"]])
def test_running_totals_accumulate_across_range_partitions(spark, scores, by):
    scores = scores.fillna({"score": 0})
    order = [desc("score"), "id"]
    sums = {"position": lit(1), "so_far": col("score")}
    window = Window.partitionBy(*by).orderBy(*order)
    expected = scores.withColumns(
        {name: F.sum(value).over(window) for name, value in sums.items()}
    )

    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert_same_rows(running_totals(scores, order, sums, by), rows(expected))


def test_share_of_total_within_groups(spark):
    data = [
        ("a", 1, 1),
        ("a", 2, 1),
        ("a", 2, 1),
        (None, 1, 5),
        ("zero", 1, 1),
        ("zero", 2, -1),
    ]
    df = create_df(spark, "team string, kind int, amount int", data)
    shares = share_of_total(df, ["kind"], "amount", within=["team"]).drop("amount")
    assert_same_rows(
        shares,
        [
            ("a", 1, "33.33"),
            ("a", 2, "66.67"),
            (None, 1, "100.00"),
            ("zero", 1, None),
            ("zero", 2, None),
        ],
    )


def test_first_unowned_does_not_materialize_unused_pages(spark, as_if_large):
    users = spark.range(20).toDF("reader")
    owned = users.withColumn("id", explode(sequence(lit(0), lit(1279), lit(64))))
    result = RankedLists(spark.range(1280), "id", order=[]).first_unowned(
        users, owned, "reader", 2
    )
    expected = [(user, item) for user in range(20) for item in (1, 2)]
    assert_same_rows(result.select("reader", "id"), expected)
    tables = map(
        spark.read.parquet, {file.rpartition("/")[0] for file in result.inputFiles()}
    )
    assert [table.count() for table in tables if "taken" in table.columns] == [20]


def test_first_unowned_finds_top_items_across_pages(spark):
    all_items = set(range(300))
    user_items = {
        "nothing": set(),
        "a few": {0, 2, 250},
        "exactly a page": set(range(64)),
        "all but scattered ones": all_items - {5, 130, 131, 298, 299},
        "all but one": all_items - {200},
        "all": all_items,
    }
    owned = create_df(
        spark,
        "reader string, id bigint",
        [(u, i) for u in user_items for i in user_items[u]],
    )
    users = create_df(spark, "reader string", [(user,) for user in user_items])
    result = RankedLists(spark.range(300), "id", order=[]).first_unowned(
        users, owned, "reader", 4
    )

    result = rows(result.select("reader", "id"))
    for user, items in user_items.items():
        candidates = sorted(item for name, item in result if name == user)
        assert candidates[:4] == sorted(all_items - items)[:4]
        assert not items.intersection(candidates)
