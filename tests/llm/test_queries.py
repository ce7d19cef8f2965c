"""Tests for the corpus queries, run against the sample tables."""

import hashlib
import math
import zlib

import numpy as np
import pytest

from tests.llm import (
    test_credentials,
    test_near_duplicates,
    test_repeats,
    test_token_counts,
)
from tests.llm.corpora import collect_sorted_by_id, edge_case_documents
from tests.support import assert_matches_sql, connect_duckdb, create_df
from tracktally.llm import queries, queries_sql


def sha256(data):
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def texts(small_sample):
    rows = (
        connect_duckdb(small_sample)
        .sql("SELECT text FROM documents ORDER BY doc_id")
        .fetchall()
    )
    return [text or "" for (text,) in rows]


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.exact_dedup, queries_sql.EXACT_DEDUP),
        (queries.decontamination, queries_sql.DECONTAMINATION),
    ],
    ids=["exact_dedup", "decontamination"],
)
def test_matches_reference_sql(spark, sample, query, sql):
    assert_matches_sql(query(spark, sample), sample, sql)


@pytest.mark.parametrize(
    "query, truth, answer, fold, folds, recall",
    [
        (queries.toxicity, "toxic", "predicted", 1, 3, 0.8),
        (queries.quality, "quality", "predicted", 0, 5, 0.9),
        (queries.language_id, "lang", "lang_pred", 0, 5, 0.95),
    ],
)
def test_per_class_recall_meets_threshold_on_held_out_documents(
    spark, sample, query, truth, answer, fold, folds, recall
):
    db = connect_duckdb(sample)
    db.register("found", query(spark, sample).toArrow())
    for doc_id, held_out, score in db.sql(
        "SELECT doc_id, held_out, score FROM found"
    ).fetchall():
        assert (
            held_out == (zlib.crc32(str(doc_id).encode()) % folds == fold)
            and 0 <= score <= 1
        )
    recall_by_class = db.sql(f"""SELECT avg(({truth} = {answer})::int)
        FROM found JOIN documents USING (doc_id) LEFT JOIN labels USING (doc_id)
        WHERE held_out AND {truth} IS NOT NULL GROUP BY {truth}""")
    assert len(recall_by_class) > 1 and min(recall_by_class.fetchall())[0] >= recall


def test_near_dedup(spark, small_sample, texts):
    actual = collect_sorted_by_id(
        queries.near_dedup(spark, small_sample), *test_near_duplicates.RESULT_COLUMNS
    )
    assert actual == test_near_duplicates.brute_force(texts, 3, 0.85)


def test_secret_scan(spark, small_sample, texts):
    expected = []
    for spans in (
        test_credentials.brute_force(text, with_names=True) for text in texts
    ):
        kinds = [span[0] for span in spans]
        formatted_spans = [":".join(map(str, span)) for span in spans]
        counts = map(kinds.count, ("assign", "access", "hex"))
        expected.append((*counts, sha256(",".join(formatted_spans).encode())))
    result_df = queries.secret_scan(spark, small_sample)
    assert (
        collect_sorted_by_id(result_df, "n_assign", "n_access", "n_hex", "base_sha256")
        == expected
    )


def test_assignment_span_includes_name_and_precedes_nested_key(spark, tmp_path):
    # These credentials are fake.
    texts = [
        "😀 Token: '" + "0a" * 12 + "'",
        "secret=AKIA" + "A1" * 8,
        "password=short",
    ]
    docs = spark.createDataFrame(enumerate(texts), "doc_id bigint, text string")
    docs.selectExpr("*", "'web' AS source").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = ["assign:2:34,hex:10:34", "assign:0:27,access:7:27", ""]
    actual = collect_sorted_by_id(
        queries.secret_scan(spark, str(tmp_path)), "spans", "base_sha256"
    )
    assert actual == [(spans, sha256(spans.encode())) for spans in expected]


def test_substring_dedup(spark, small_sample, texts):
    expected = [
        (
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            sha256(kept_bytes),
        )
        for text, (spans, kept_bytes) in zip(texts, test_repeats.brute_force(texts, 50))
    ]
    result_df = queries.substring_dedup(spark, small_sample)
    assert (
        collect_sorted_by_id(
            result_df, "n_bytes", "n_removed", "n_spans", "kept_sha256"
        )
        == expected
    )


def test_token_counts_and_packing(spark, small_sample, texts):
    encoded = test_token_counts.encode(queries.TOKENIZER, texts)
    result_df = queries.token_counts(spark, small_sample)
    expected = [
        (len(t.encode()), len(ids), len(ids) > 2048) for t, ids in zip(texts, encoded)
    ]
    assert (
        collect_sorted_by_id(result_df, "n_bytes", "n_tokens", "over_limit") == expected
    )

    pieces = queries.packing(spark, small_sample).collect()
    for piece in pieces:
        ids = np.array([*encoded[piece.doc_id], 1], "<u4")[piece.start :][:4096]
        assert (piece.length, piece.ids_crc32) == (len(ids), zlib.crc32(ids))
    total_tokens = sum(len(ids) + 1 for ids in encoded)
    assert sum(piece.length for piece in pieces) == total_tokens
    assert (
        len({piece.sequence_id for piece in pieces})
        <= math.ceil(total_tokens / 4096) + 1
    )


@pytest.fixture(scope="module")
def blank_corpus(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("blank")
    tables = {
        "documents": edge_case_documents(
            spark, [(1, None, "en", None), (2, "", "de", None)]
        ),
        "labels": create_df(
            spark, "doc_id bigint, quality int, toxic int", [(1, 0, 1), (2, 1, 0)]
        ),
        "benchmark": create_df(spark, "item_id bigint, text string", [(None, None)]),
    }
    for name, df in tables.items():
        df.write.parquet(str(path / f"{name}.parquet"))
    return str(path)


@pytest.mark.parametrize(
    "query",
    [
        queries.toxicity,
        queries.quality,
        queries.language_id,
        queries.near_dedup,
        queries.secret_scan,
        queries.token_counts,
        queries.substring_dedup,
        queries.packing,
        queries.exact_dedup,
        queries.decontamination,
    ],
)
def test_blank_corpus_yields_one_row_per_document_without_nulls(
    spark, blank_corpus, query
):
    rows = query(spark, blank_corpus).collect()
    assert sorted(row.doc_id for row in rows) == [1, 2]
    assert all(None not in tuple(row) for row in rows)
