import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    documents,
    collect_sorted_by_id,
    edge_case_documents,
    random_text,
    collect_edge_case_results,
)
from tests.support import create_df
from tracktally.llm import quality
from tracktally.llm.quality import fit_quality, score_quality


def labels(spark, data):
    return create_df(spark, "doc_id bigint, quality int", data)


def text(doc_id):
    """Generate clean text for even ids, and text corrupted in one of three ways for odd ids."""
    clean_text = random_text(doc_id, 40 + doc_id % 50)
    repetitive_text = " ".join(word for word in clean_text.split() for _ in range(5))
    return (
        [clean_text.upper(), clean_text.replace(" ", " ~ "), repetitive_text][
            doc_id % 3
        ]
        if doc_id % 2
        else clean_text
    )


def test_held_out_scores_match_exact_knn_vote(spark):
    texts = [text(doc_id) for doc_id in range(600)]
    labels_df = labels(spark, [(doc_id, 1 - doc_id % 2) for doc_id in range(150)])
    model = fit_quality(
        documents(spark, texts), labels_df, max_documents=100, dimensions=16
    )
    assert model.vectors.shape == (100, 16)
    scores = [
        s
        for (s,) in collect_sorted_by_id(
            score_quality(documents(spark, texts), model, 30), "score"
        )
    ]
    assert [score >= 0.5 for score in scores] == [
        doc_id % 2 == 0 for doc_id in range(600)
    ]

    for doc_id in range(150, 160):
        vector = (
            quality._term_frequencies(pa.array([texts[doc_id]]))[0] @ model.projection
        )
        similarities = model.vectors @ vector / np.linalg.norm(vector)
        nearest = np.argsort(-similarities)[:30]
        expected_score = np.average(
            model.labels[nearest], weights=(1.001 - similarities[nearest]) ** -2
        )
        assert scores[doc_id] == pytest.approx(expected_score, abs=1e-3)


def test_edge_case_rows(spark):
    docs = edge_case_documents(spark)
    labels_df = labels(
        spark, [(1, 1), (4, 1), (4, 0), (5, None), (None, 0), (-6, 1), (99, 0)]
    )
    scores = [
        score
        for (score,) in collect_edge_case_results(
            score_quality(docs, fit_quality(docs, labels_df)), "score"
        )
    ]
    assert scores[:3] + scores[9:] == [0.0] * 4
    assert scores[3:6] + scores[7:9] == [1.0] * 5


def test_score_is_independent_of_row_position(spark):
    labels_df = labels(spark, [(doc_id, doc_id % 2) for doc_id in range(40)])
    model = fit_quality(
        documents(spark, [random_text(seed, 50) for seed in range(40)]), labels_df
    )
    scored_df = score_quality(documents(spark, [random_text(99, 50)] * 333), model)
    assert scored_df.select("score").distinct().count() == 1


def test_knn_vote_includes_all_tied_neighbours(spark):
    docs = documents(spark, ["one two", "two one"])
    model = fit_quality(docs, labels(spark, [(0, 0), (1, 1)]))
    assert collect_sorted_by_id(score_quality(docs, model, neighbours=1), "score") == [
        (0.5,),
        (0.5,),
    ]


def test_empty_input(spark):
    empty_df = edge_case_documents(spark, [])
    model = fit_quality(empty_df, labels(spark, []))
    assert score_quality(empty_df, model).collect() == []
    assert score_quality(documents(spark, ["any text"]), model).first().score == 0
