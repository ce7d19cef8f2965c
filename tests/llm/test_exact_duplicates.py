import random
from collections import defaultdict

from tests.llm.corpora import (
    documents,
    collect_sorted_by_id,
    edge_case_documents,
    random_text,
    collect_edge_case_results,
)
from tracktally.llm.exact_duplicates import exact_duplicates

RESULT_COLUMNS = ("keep_id", "group_size", "kept")


def brute_force(texts):
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[b"".join(text.encode().split())].append(doc_id)
    results = {}
    for doc_ids in groups.values():
        keep_id = min(doc_ids, key=lambda doc_id: (-len(texts[doc_id]), doc_id))
        results |= {
            doc_id: (keep_id, len(doc_ids), doc_id == keep_id) for doc_id in doc_ids
        }
    return [results[doc_id] for doc_id in range(len(texts))]


def test_distinguishes_texts_differing_by_one_byte(spark, as_if_large):
    base = random_text(0, 400).replace(" ", "")
    boundary_offsets = (0, 1, 2, 65, 66, 67, len(base) - 1)
    texts = [
        base[:offset] + "#" + base[offset + 1 :] for offset in boundary_offsets
    ] * 2
    texts += [base] * 300 + [
        f"\v{base}\f",
        f"{base[:9]}\r\n{base[9:]}",
        base[:-1],
        base + "é",
    ]
    texts += ["a b", "ab", "a b", "AB", "é é", "éé ", "a\0", "a"]
    random.Random(0).shuffle(texts)
    result_df = exact_duplicates(documents(spark, texts), first_digit=2)
    assert collect_sorted_by_id(result_df, *RESULT_COLUMNS) == brute_force(texts)


def test_supports_custom_normalisation_and_string_ids(spark):
    docs = documents(spark, ["a b", "ab", "a b"]).selectExpr(
        "'d' || doc_id AS doc_id", "text"
    )
    result_df = exact_duplicates(docs, normalise=lambda text: text)
    assert collect_sorted_by_id(result_df, *RESULT_COLUMNS) == [
        ("d0", 2, True),
        ("d1", 1, True),
        ("d0", 2, False),
    ]


def test_edge_case_rows(spark):
    actual = collect_edge_case_results(
        exact_duplicates(edge_case_documents(spark)), *RESULT_COLUMNS
    )
    assert actual[:3] + actual[9:] == [
        (3, 4, False),
        (3, 4, False),
        (3, 4, True),
        (3, 4, False),
    ]
    assert sorted(actual[3:5]) == [(4, 2, False), (4, 2, True)]
    assert actual[5:9] == [(5, 2, True), (5, 1, True), (-6, 1, True), (5, 2, False)]


def test_empty_input(spark):
    assert (
        exact_duplicates(edge_case_documents(spark, []))
        .select(*RESULT_COLUMNS)
        .collect()
        == []
    )
