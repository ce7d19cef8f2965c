"""Tests that the set similarity join chooses the cheaper of its exact strategies."""

from fractions import Fraction

import pytest

from tests.support import assert_same_rows
from tests.test_graphs import members_of, make_overlapping_sets, find_similar_pairs
from tracktally.operators import set_similarity
from tracktally.operators.set_similarity import similar_pairs

HALF = Fraction("0.5")


def test_join_keys_are_not_extended_when_cost_exceeds_savings(spark, monkeypatch):
    monkeypatch.setattr(
        set_similarity, "_extended", lambda *_: pytest.fail("keys were lengthened")
    )
    sets = make_overlapping_sets(1000, 200)
    sets[1000] = sets[0] | {200}
    assert_same_rows(
        similar_pairs(members_of(spark, sets), HALF), find_similar_pairs(sets, HALF)
    )


def test_finds_pairs_across_single_task_and_tiered_ordering(spark, monkeypatch):
    monkeypatch.setattr(set_similarity, "_RANKED_SIZE", 6)
    sets = make_overlapping_sets(60, 16, sizes=range(4, 10))
    assert_same_rows(
        similar_pairs(members_of(spark, sets), HALF), find_similar_pairs(sets, HALF)
    )
