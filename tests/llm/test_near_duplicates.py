import random
from fractions import Fraction

import pytest

from tests.llm.corpora import (
    documents,
    apply_random_edits,
    collect_sorted_by_id,
    edge_case_documents,
    random_text,
    collect_edge_case_results,
)
from tests.support import session_settings
from tracktally.llm import crowds
from tracktally.llm import near_duplicates as module
from tracktally.llm.near_duplicates import near_duplicates

RESULT_COLUMNS = ("n_shingles", "component_id", "kept")


def brute_force(texts, shingle_size, threshold):
    shingle_sets = []
    for words in (text.encode().lower().split() for text in texts):
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )
    labels = list(range(len(texts)))
    for i, left in enumerate(shingle_sets):
        for j, right in enumerate(shingle_sets[:i]):
            if left and len(left & right) >= Fraction(str(threshold)) * len(
                left | right
            ):
                min_label, max_label = sorted((labels[i], labels[j]))
                labels = [
                    min_label if label == max_label else label for label in labels
                ]
    return [
        (len(shingle_sets[doc_id]), label, label == doc_id)
        for doc_id, label in enumerate(labels)
    ]


def corpus():
    """Build texts with similar pairs, an edit chain, variants of an omitted original, boilerplate and short strings."""
    rng = random.Random(5)
    texts = [random_text(0, 100)]
    for _ in range(30):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    for seed in range(10, 70):
        texts += [
            random_text(seed, 120),
            apply_random_edits(rng, random_text(seed, 120), rng.randrange(6)),
        ]
    texts += [
        apply_random_edits(rng, random_text(1, 150), rng.randrange(2, 7))
        for _ in range(300)
    ]
    texts += [
        f"{random_text(2, 60)} {random_text(seed, rng.randrange(2, 25))}"
        for seed in range(100, 200)
    ]
    texts += [random_text(3, 50)] * 100 + ["a b", "A\tB", "a", "b a", "É", "é", "", " "]
    numbers = [str(number) for number in range(104)]
    texts += [" ".join(numbers[:end]) for end in (102, 87, 22, 19)]
    rng.shuffle(texts)
    return texts


def test_matches_brute_force(spark):
    texts = corpus()
    result_df = near_duplicates(
        documents(spark, texts), shingle_words=3, threshold=0.85
    )
    assert collect_sorted_by_id(result_df, *RESULT_COLUMNS) == brute_force(
        texts, 3, 0.85
    )


def test_matches_brute_force_with_small_batches_and_many_tasks(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(module, "LINKS_PER_TASK", 100)
    monkeypatch.setattr(crowds, "HOLDERS_PER_TASK", 20)
    monkeypatch.setattr(crowds, "OUTSIDERS_PER_TASK", 50)
    texts = corpus()
    docs = documents(spark, texts)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert collect_sorted_by_id(
            near_duplicates(docs), *RESULT_COLUMNS
        ) == brute_force(texts, 5, 0.8)


def test_edge_case_rows(spark):
    actual = collect_edge_case_results(
        near_duplicates(edge_case_documents(spark)), *RESULT_COLUMNS
    )
    assert actual[:3] + actual[9:] == [
        (0, 1, True),
        (0, 2, True),
        (0, 3, True),
        (0, None, True),
    ]
    assert sorted(actual[3:5]) == [(36, 4, False), (36, 4, True)]
    assert [actual[5], actual[6], actual[8]] == [
        (36, 5, True),
        (1, 5, True),
        (36, 5, False),
    ]
    assert actual[7] == (pytest.approx(60_000, rel=0.01), -6, True)


def test_empty_input(spark):
    assert (
        near_duplicates(edge_case_documents(spark, []))
        .select(*RESULT_COLUMNS)
        .collect()
        == []
    )
