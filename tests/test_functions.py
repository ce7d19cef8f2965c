import itertools
import math
import random
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import lit
from tests.support import create_df, rows
from tracktally.functions.arithmetic import exact_ratio, wide_product
from tracktally.functions.dates import add_months, week_start, completed_months_between


@pytest.mark.parametrize("places", [0, 2, 3, 4, 6])
def test_ratios_round_halves_away_from_zero(spark, places):
    rng = random.Random(places)
    cases = [
        (rng.randint(-3000, 3000), rng.choice([-8, 3, 7, 16, 200, 640]))
        for _ in range(2000)
    ]
    # Values just below, at and just above the midpoint catch double-rounding errors.
    cases += [(10**16 + offset, 2 * 10 ** (14 + places)) for offset in (-1, 0, 1)]
    cases += [(10**23 + 1, 3)]
    data = [(Decimal(cents).scaleb(-2), Decimal(divisor)) for cents, divisor in cases]
    df = create_df(spark, "n decimal(38,2), d decimal(38,0)", data)

    for n, d, ratio in df.select("n", "d", exact_ratio("n", "d", places, 38)).collect():
        scaled = Fraction(n) / Fraction(d) * 10**places
        rounded = math.floor(abs(scaled) + Fraction(1, 2))
        assert Fraction(ratio) * 10**places == (rounded if scaled >= 0 else -rounded)


def test_ratio_is_null_for_zero_divisor_or_null_operand(spark):
    df = create_df(spark, "n int, d int", [(1, 0), (1, None), (None, 1)])
    assert rows(df.select(exact_ratio("n", "d"))) == [(None,)] * 3


def test_products_of_counts_do_not_overflow(spark):
    assert (
        spark.range(1).select(wide_product(lit(10**13), lit(10**13))).first()[0]
        == 10**26
    )


def test_completed_months_between_compares_day_then_time(spark):
    days = [
        "2020-01-15",
        "2020-01-30",
        "2020-01-31",
        "2020-02-29",
        "2020-03-01",
        "2021-02-28",
    ]
    timestamps = [
        datetime.fromisoformat(f"{day} {hour:02}:00")
        for day in days
        for hour in (0, 1, 23)
    ]
    intervals = list(itertools.combinations_with_replacement(timestamps, 2))
    df = create_df(spark, "a timestamp_ntz, b timestamp_ntz", intervals)

    for a, b, months in df.select(
        "a", "b", completed_months_between("a", "b")
    ).collect():
        is_partial_month = (b.day, b.time()) < (a.day, a.time())
        assert months == (b.year - a.year) * 12 + b.month - a.month - is_partial_month


def test_add_months_clamps_to_month_end_and_preserves_time(spark):
    # 00:30 on 14 March 2021 falls in a DST gap in the session time zone.
    timestamps = [(datetime(2020, 11, 30, 9, 5),), (datetime(2020, 12, 14, 0, 30),)]
    shifted_df = create_df(spark, "t timestamp_ntz", timestamps).select(
        add_months("t", 3)
    )
    assert rows(shifted_df) == [
        (datetime(2021, 2, 28, 9, 5),),
        (datetime(2021, 3, 14, 0, 30),),
    ]


def test_weeks_start_on_monday(spark):
    df = create_df(
        spark,
        "t timestamp_ntz",
        [(datetime(2021, 1, 3, 23, 59),), (datetime(2021, 1, 4),)],
    )
    assert rows(df.select(week_start("t"))) == [
        (date(2020, 12, 28),),
        (date(2021, 1, 4),),
    ]
