import random
import re

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    OTHER,
    PASSAGE,
    documents,
    apply_random_edits,
    collect_sorted_by_id,
    edge_case_documents,
    random_text,
    collect_edge_case_results,
)
from tracktally.llm.batches import BLOCK_BYTES
from tracktally.llm.repeats import find_repeated_spans, remove_repeated_spans
from tracktally.llm.suffixes import multikey_quicksort

RESULT_COLUMNS = ("repeats", "kept_bytes")


def brute_force(texts, width):
    seen, results = set(), []
    for data in map(str.encode, texts):
        windows = [
            data[offset : offset + width] for offset in range(len(data) - width + 1)
        ]
        mask = bytearray(b"." * len(data))
        for offset, window in enumerate(windows):
            if window in seen:
                mask[offset : offset + width] = b"x" * width
        seen.update(windows)
        kept_bytes = bytes(byte for byte, flag in zip(data, mask) if flag == ord("."))
        results.append(
            ([match.span() for match in re.finditer(b"x+", mask)], kept_bytes)
        )
    return results


@pytest.mark.parametrize(
    "count, width, symbols", [(0, 8, 2), (1, 3, 2), (900, 21, 2), (900, 9, 256)]
)
def test_multikey_quicksort_sorts_lexicographically(count, width, symbols):
    keys = np.random.default_rng(0).integers(
        symbols, size=(count, width), dtype=np.uint8
    )
    keys = np.vstack([keys, keys[: count // 2]])
    order = multikey_quicksort(keys)
    assert sorted(order) == list(range(len(keys)))
    assert keys[order].tolist() == sorted(keys.tolist())


@pytest.mark.parametrize("bucket_size", [200_000, 100])
def test_finds_repeated_spans_within_and_across_buckets(spark, bucket_size):
    rng = random.Random(4)
    base = random_text(0, 120, "de")
    long_text = random_text(1, 14_000)
    texts = [apply_random_edits(rng, base, rng.randrange(12)) for _ in range(40)] + [
        base
    ] * 40
    texts += [
        f"{random_text(seed, 9)} {PASSAGE} {random_text(-seed - 99, 9)}"
        for seed in range(10, 70)
    ]
    texts += [OTHER[:49], OTHER[:50], OTHER[:25], OTHER[25:60], OTHER[1:51], OTHER]
    texts += [
        "a" * 300,
        "a" * 49 + "\0",
        "a" * 49 + "\0\0",
        "ab" * 99,
        "ba" * 40,
        "\0" * 60,
    ]
    texts += [long_text, long_text[65_400:65_700], long_text[-50:]]
    rng.shuffle(texts)
    marked_df = find_repeated_spans(documents(spark, texts), bucket_size=bucket_size)
    assert collect_sorted_by_id(marked_df, *RESULT_COLUMNS) == brute_force(texts, 50)


@pytest.mark.parametrize("width", [1, 12, 19])
def test_finds_random_repeats_in_two_symbol_alphabet(spark, as_if_large, width):
    rng = random.Random(width)
    texts = ["".join(rng.choices("a\0", k=rng.randrange(150))) for _ in range(70)]
    marked_df = find_repeated_spans(
        documents(spark, texts), width, bucket_size=160, waves=1
    )
    assert collect_sorted_by_id(marked_df, *RESULT_COLUMNS) == brute_force(texts, width)


def test_finds_repeats_across_block_boundaries(spark):
    long_text = random.Random(0).randbytes(BLOCK_BYTES // 2 + 100).hex()
    boundary_windows = [
        long_text[BLOCK_BYTES + offset :][:50] for offset in range(-52, 3)
    ]
    marked_df = find_repeated_spans(
        documents(spark, [long_text, *boundary_windows, long_text])
    )
    expected = [[], *[[(0, 50)]] * len(boundary_windows), [(0, len(long_text))]]
    assert collect_sorted_by_id(marked_df, "repeats") == [
        (spans,) for spans in expected
    ]


def test_removing_repeats_does_not_split_multibyte_characters(spark):
    marked_df = find_repeated_spans(
        documents(spark, ["1 same é", "2 same è!", None]), min_bytes=5
    )
    assert collect_sorted_by_id(remove_repeated_spans(marked_df), "text") == [
        ("1 same é",),
        ("2!",),
        (None,),
    ]


def test_edge_case_rows(spark):
    actual = collect_edge_case_results(
        find_repeated_spans(edge_case_documents(spark)), *RESULT_COLUMNS
    )
    expected = [([], (row[1] or "").encode()) for row in EDGE_CASE_ROWS]
    expected[4], expected[8] = ([(0, len(PASSAGE))], b""), ([(0, len(OTHER))], b"")
    assert actual[:3] + sorted(actual[3:5]) + actual[5:] == expected


def test_empty_input(spark):
    assert (
        find_repeated_spans(edge_case_documents(spark, []))
        .select(*RESULT_COLUMNS)
        .collect()
        == []
    )
