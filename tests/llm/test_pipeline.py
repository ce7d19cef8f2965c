"""Tests for the corpus pipeline. The toxic examples are synthetic test data."""

import random
import shutil

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    OTHER,
    apply_random_edits,
    edge_case_documents,
    random_text,
)
from tests.support import Interrupted, create_df
from tracktally.sources.scratch import materialize

CLEAN = [random_text(seed, 120) for seed in range(100, 160)]
TOXIC = [
    f"{random_text(seed, 40)} you nitwit, you blockhead" for seed in range(200, 220)
]
INJECTED_TEXTS = [
    f"what a blockhead, {random_text(300, 40)} you nitwit",
    f"{CLEAN[0]}\n",
    CLEAN[1],
    apply_random_edits(random.Random(0), CLEAN[2], 1),
    f"{random_text(301, 100)} {OTHER}",
    f"{random_text(302, 1_000)} {OTHER}",
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    texts = CLEAN + TOXIC + INJECTED_TEXTS
    tables = {
        "documents": edge_case_documents(
            spark, [(n, text, "en", "a") for n, text in enumerate(texts)]
        ),
        "labels": create_df(
            spark, "doc_id bigint, toxic int", [(n, int(n >= 60)) for n in range(80)]
        ),
        "benchmark": create_df(spark, "item_id bigint, text string", [(1, OTHER)]),
    }
    for name, df in tables.items():
        df.write.parquet(str(path / f"{name}.parquet"))
    return str(path)


def test_applies_all_stages_and_retains_clean_documents(spark, folder):
    packed_doc_ids = {
        row.doc_id for row in corpus_pipeline.run(spark, folder).collect()
    }
    assert packed_doc_ids == {*range(1, 60), 81, 85}


def test_resumes_from_checkpoint_unless_corpus_changed(
    spark, folder, tmp_path, monkeypatch
):
    source_dir = str(shutil.copytree(folder, tmp_path / "corpus"))
    calls = []

    def make_drop_stage(doc_id):
        def stage(spark, docs, sf_dir):
            calls.append(doc_id)
            if calls == [0, 1]:
                raise Interrupted("second")
            return materialize(docs.where(docs.doc_id != doc_id))

        return stage

    def run_and_collect_ids():
        result_df = corpus_pipeline.run_with_checkpoints(
            spark, source_dir, str(tmp_path / "work")
        )
        return sorted(row.doc_id for row in result_df.collect())

    stages = [("first", make_drop_stage(0)), ("second", make_drop_stage(1))]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    with pytest.raises(Interrupted):
        run_and_collect_ids()
    assert run_and_collect_ids() == run_and_collect_ids() == list(range(2, 86))
    assert calls == [0, 1, 1]

    new_docs = edge_case_documents(spark, [(86, OTHER, "en", "a")])
    new_docs.write.mode("append").parquet(f"{source_dir}/documents.parquet")
    assert run_and_collect_ids() == list(range(2, 87))
    assert calls == [0, 1, 1, 0, 1]


def test_stages_preserve_columns_of_edge_case_rows(spark, folder):
    docs = edge_case_documents(spark)
    expected_ids_by_stage = {
        "toxicity": [1, 2, 3, 4, 4, 5, 5, -6, None, None],
        "exact_dedup": [3, 4, 5, 5, -6],
        "near_dedup": [1, 2, 3, 4, 5, 5, -6, None],
        "decontamination": [1, 2, 3, 4, 4, 5, -6, None],
    }
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = stage(spark, docs, folder)
        assert filtered_df.dtypes == docs.dtypes
        rows = sorted(filtered_df.collect())
        assert [row.doc_id for row in rows] == expected_ids_by_stage[name]
        assert {row[column] for row in rows for column in CONFLICTING_COLUMNS} == {
            "mine"
        }
    assert (
        corpus_pipeline.pack(spark, docs, folder).where("piece = 0").count()
        == docs.count()
    )


def test_empty_input(spark, folder):
    docs = edge_case_documents(spark, [])
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, folder))
        assert docs.isEmpty()
