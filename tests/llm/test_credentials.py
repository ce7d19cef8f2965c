"""Tests for secret detection and redaction. All credentials in this file are fake."""

import random
import re

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    VERY_LONG,
    documents,
    collect_sorted_by_id,
    edge_case_documents,
    collect_edge_case_results,
)
from tests.support import create_df
from tracktally.llm.credentials import find_secrets, redact

ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
HIGH_CONFIDENCE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
]
HIGH_CONFIDENCE_RULES += [("hex", "[0-9a-f]+", 0, 24)]


def brute_force(text, with_names=False):
    matches = [
        (match.start(0 if with_names else group), priority, kind, match.end(group))
        for priority, (kind, pattern, group, min_length) in enumerate(
            HIGH_CONFIDENCE_RULES
        )
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def test_high_confidence_secrets_match_regex_reference(spark):
    rng = random.Random(2)
    fragments = [
        "token",
        "ToKen",
        "toKen",
        "api_key",
        "=",
        ": ",
        "'",
        " ",
        "\n",
        "😀",
        "AKIA",
    ]
    fragments += ["0123456789ab", "ABCDEFGH", "abc", "secret="]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(500)] + [
        "token: token: abcdefg"
    ]
    scanned_df = find_secrets(documents(spark, texts), "doc_id", "doc_id")
    high_confidence_spans = [
        [secret[:3] for secret in secrets if secret.kind in ("assign", "access", "hex")]
        for (secrets,) in collect_sorted_by_id(scanned_df, "secrets")
    ]
    assert high_confidence_spans == [brute_force(text) for text in texts]


def test_ownership_distinguishes_examples_from_live_credentials(spark, as_if_large):
    example_token = "tk_9fQ2xLm8ZpR4vB7nW3sY6cHd"
    live_token = "tk_4Hs7Kd2Pq9Xw5Nv8Bz3Lm6Rt"
    tutorial = f"password=k3Jd8sLq2m or {example_token}"
    data = [(i, tutorial, f"repo{i}", f"owner{i % 3}") for i in range(6)]
    data += [(6 + i, f"é {live_token}.", f"repo{i}", "owner0") for i in range(30)]
    data += [(36, "secret: changeme1, db://app:s8Kq2Lx7@host", "repo0", None)]
    docs = create_df(spark, "doc_id bigint, text string, repo string, org string", data)
    scanned_df = find_secrets(docs, "repo", "org")

    actual = [
        [tuple(secret) for secret in row[0]]
        for row in collect_sorted_by_id(scanned_df, "secrets")
    ]
    assert actual[0] == [("assign", 9, 19, 6, 3, "example")]
    assert actual[6] == [("opaque", 2, 29, 30, 1, "live")]
    assert actual[36] == [
        ("assign", 8, 17, 1, 1, "placeholder"),
        ("url", 28, 36, 1, 1, "live"),
    ]
    redacted_texts = [
        text for (text,) in collect_sorted_by_id(redact(scanned_df), "text")
    ]
    assert redacted_texts[5:7] == [tutorial, "é <SECRET>."]
    assert redacted_texts[36] == "secret: changeme1, db://app:<SECRET>@host"


def test_edge_case_rows(spark):
    scanned_df = find_secrets(edge_case_documents(spark), "doc_id", "source")
    assert collect_edge_case_results(scanned_df, "secrets") == [([],)] * len(
        EDGE_CASE_ROWS
    )

    duplicates_df = edge_case_documents(
        spark, [(None, f"{VERY_LONG} token=a1b2c3d4", None, None)] * 3
    )
    scanned_df = find_secrets(duplicates_df, "doc_id", "source")
    expected_finding = ("assign", len(VERY_LONG) + 7, len(VERY_LONG) + 15, 1, 1, "live")
    assert [row.secrets for row in scanned_df.select("secrets").collect()] == [
        [expected_finding]
    ] * 3


def test_empty_input(spark):
    assert (
        redact(
            find_secrets(edge_case_documents(spark, []), "doc_id", "source")
        ).collect()
        == []
    )
