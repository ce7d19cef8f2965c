import random
import re

import pytest

from tests.llm.corpora import (
    PASSAGE,
    VERY_LONG,
    documents,
    collect_sorted_by_id,
    edge_case_documents,
    collect_edge_case_results,
)
from tests.support import create_df
from tracktally.llm import decontamination
from tracktally.llm.decontamination import mark_contamination, remove_contaminated_words

RESULT_COLUMNS = ("n_words", "n_hit", "item_ids", "contaminated")


def benchmark(spark, items):
    return create_df(spark, "item_id bigint, text string", items)


def split(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", text.encode().lower())


def brute_force(text, items, ngram_size):
    doc_words = split(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = split(item_text)
        width = min(ngram_size, len(item_words))
        ngrams = [
            item_words[i : i + width]
            for i in range(len(item_words) - width + 1)
            if width
        ]
        for i in range(len(doc_words)):
            if doc_words[i : i + width] in ngrams:
                matched_positions.update(range(i, i + width))
                matched_ids.add(item_id)
    return (
        len(doc_words),
        len(matched_positions),
        sorted(matched_ids),
        bool(matched_positions) and 20 * len(matched_positions) >= len(doc_words),
    )


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 2_000])
def test_matches_brute_force_with_single_or_multiple_broadcasts(spark, broadcast_bytes):
    rng = random.Random(1)

    def generate_text(num_words):
        vocabulary = ["a", "A", "b", "é", "É", "7", "c d"]
        return "".join(
            rng.choice(vocabulary) + rng.choice(" ,_\n[") for _ in range(num_words)
        )

    items = [
        (item_id, generate_text(num_words))
        for item_id, num_words in enumerate([0, 3, 4, 5, 6, 12, 12])
    ]
    texts = [generate_text(rng.randrange(90)) for _ in range(80)] + [
        generate_text(3_000),
        items[1][1],
    ]
    texts += [
        "x " * prefix_length + items[5][1] for prefix_length in range(1_010, 1_026)
    ]
    marked_df = mark_contamination(
        documents(spark, texts),
        benchmark(spark, items),
        5,
        broadcast_bytes=broadcast_bytes,
    )
    assert collect_sorted_by_id(marked_df, *RESULT_COLUMNS) == [
        brute_force(text, items, 5) for text in texts
    ]


def test_removes_contaminated_spans(spark):
    texts = [
        "- Keep: One, two; THREE! and this.",
        "one two three",
        "one two four",
        None,
    ]
    marked_df = mark_contamination(
        documents(spark, texts), benchmark(spark, [(1, "one two three")])
    )
    expected = ["- Keep: and this.", "", "one two four", None]
    assert collect_sorted_by_id(remove_contaminated_words(marked_df), "text") == [
        (text,) for text in expected
    ]


def test_physical_plans_contain_no_python_udfs(spark, monkeypatch):
    original_materialize = decontamination.materialize
    plans = []

    def record_plan(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_materialize(df)

    monkeypatch.setattr(decontamination, "materialize", record_plan)
    mark_contamination(documents(spark, [PASSAGE]), benchmark(spark, [(1, PASSAGE)]))
    assert "BroadcastHashJoin" in plans[-1]
    assert not re.search("Python|Pandas|InArrow", "".join(plans))


def test_edge_case_rows(spark):
    suffix = " ".join(VERY_LONG.split()[-20:])
    items = [
        (1, PASSAGE),
        (1, PASSAGE),
        (2, None),
        (3, ""),
        (None, "12 34"),
        (4, suffix),
    ]
    actual = collect_edge_case_results(
        mark_contamination(edge_case_documents(spark), benchmark(spark, items)),
        *RESULT_COLUMNS,
    )
    assert actual[:3] + actual[9:] == [(0, 0, [], False)] * 4
    assert actual[3:5] == [(40, 40, [1], True)] * 2
    assert actual[5] == actual[8] == (40, 0, [], False)
    assert actual[6:8] == [(2, 2, [], True), (60_000, 20, [4], False)]


def test_empty_documents_or_benchmark(spark):
    empty_benchmark_df = benchmark(spark, [])
    assert (
        mark_contamination(edge_case_documents(spark, []), empty_benchmark_df)
        .select(*RESULT_COLUMNS)
        .collect()
        == []
    )
    marked_df = mark_contamination(documents(spark, ["a b"]), empty_benchmark_df)
    assert collect_sorted_by_id(marked_df, *RESULT_COLUMNS) == [(2, 0, [], False)]
