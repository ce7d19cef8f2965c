"""Test the churn operator against a brute-force reference for various inactivity gaps."""

import calendar
import random
from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest

from tests.support import assert_same_rows, create_df
from tracktally.operators.churn import first_churn

SCHEMA = "id int, who int, at timestamp_ntz, shop string"


def purchases() -> list[tuple]:
    """Generate purchases near month ends, with many tied timestamps and a third by one customer."""
    rng = random.Random(7)

    def random_timestamp() -> datetime | None:
        month_start = datetime(
            rng.randint(2019, 2023), rng.randint(1, 12), 1, rng.choice([0, 23])
        )
        return (
            None
            if rng.random() < 0.03
            else month_start - timedelta(days=rng.randint(0, 3))
        )

    customer_ids = [0] * 30 + [None, *range(1, 60)]
    return [
        (i, rng.choice(customer_ids), random_timestamp(), rng.choice(["a", "b", None]))
        for i in range(700)
    ]


def add_months(day: date, months: int) -> date:
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


def brute_force_churn(
    data: list[tuple], gap_months: int, per_shop: bool
) -> list[tuple]:
    as_of = max(timestamp for _, _, timestamp, _ in data if timestamp).date()
    histories, churn_by_key = defaultdict(list), {}
    for purchase_id, customer_id, timestamp, shop in data:
        if customer_id is not None and timestamp is not None:
            histories[customer_id].append((timestamp, purchase_id, shop))
    for customer_id, history in histories.items():
        history.sort()
        days = [timestamp.date() for timestamp, _, _ in history]
        for (_, _, shop), day, next_day in zip(history, days, [*days[1:], None]):
            key = (customer_id, shop, days[0]) if per_shop else (customer_id, days[0])
            deadline = add_months(day, gap_months)
            if churn_by_key.setdefault(key, (None, None))[0] is None and deadline < (
                next_day or as_of
            ):
                churn_by_key[key] = (deadline, next_day)
    return [(*key, *dates) for key, dates in churn_by_key.items()]


@pytest.mark.parametrize("per_shop", [False, True])
@pytest.mark.parametrize("gap_months", [1, 5, 12, 18])
def test_first_churn_matches_brute_force(spark, gap_months, per_shop):
    data = purchases()
    group_kwargs = {"by": ["shop"], "tiebreak": "id"} if per_shop else {}
    actual = first_churn(
        create_df(spark, SCHEMA, data), "who", "at", gap_months, **group_kwargs
    )
    assert_same_rows(actual, brute_force_churn(data, gap_months, per_shop))


def test_rejects_zero_month_gap(spark):
    with pytest.raises(ValueError, match="at least one month"):
        first_churn(create_df(spark, SCHEMA, []), "who", "at", 0)
