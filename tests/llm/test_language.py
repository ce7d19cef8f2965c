import itertools

import numpy as np
import pytest

from tests.llm.corpora import (
    SYLLABLES,
    documents,
    collect_sorted_by_id,
    edge_case_documents,
    random_text,
    collect_edge_case_results,
)
from tests.support import create_df
from tracktally.llm.chains import forward_backward, required_context_length
from tracktally.llm.language import fit_languages, identify_languages

RESULT_COLUMNS = ("lang_pred", "score", "runs")


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([2, 0, 5, 1, 5, 3])
    scores = rng.normal(size=(lengths.sum(), 3))
    transitions = rng.normal(size=(3, 3))
    expected_marginals = np.zeros_like(scores)
    expected_transitions = np.zeros((3, 3))
    for chain in np.split(np.arange(len(scores)), np.cumsum(lengths)[:-1]):
        paths = np.array(list(itertools.product(range(3), repeat=len(chain))), int)
        weights = np.exp(
            [scores[chain, p].sum() + transitions[p[:-1], p[1:]].sum() for p in paths]
        )
        for path, probability in zip(paths, weights / weights.sum()):
            expected_marginals[chain, path] += probability
            np.add.at(expected_transitions, (path[:-1], path[1:]), probability)
    actual = forward_backward(scores, lengths, transitions)
    assert actual.labels == pytest.approx(expected_marginals)
    assert actual.transitions == pytest.approx(expected_transitions)


def test_scores_have_negligible_effect_beyond_required_context_length():
    transitions = 3 * np.eye(2)
    scores = np.zeros((required_context_length(transitions) + 1, 2))
    scores[0, 0] = 100
    marginals = forward_backward(scores, np.array([len(scores)]), transitions).labels[
        :, 0
    ]
    assert marginals[len(scores) // 2] - 0.5 > 1e-9 > abs(marginals[-1] - 0.5)


def test_identifies_languages_in_unseen_and_code_switched_texts(spark):
    languages = ["en"] * 80 + ["de", "es"] * 10
    data = [
        (doc_id, random_text(doc_id, 80, lang), lang)
        for doc_id, lang in enumerate(languages)
    ]
    model = fit_languages(
        create_df(spark, "doc_id bigint, text string, lang string", data), 30
    )

    monolingual_texts = [random_text(500, 12, lang).upper() for lang in SYLLABLES]
    mixed_text = f"{random_text(501, 10, 'es')}, 42: {random_text(502, 30, 'de')} {random_text(503, 8, 'en')}"
    unknown_word_text = f"{random_text(504, 5, 'de')} xx {random_text(505, 5, 'de')}"
    minority_prefix_text = (
        f"{random_text(506, 2_000, 'en')} {random_text(507, 30_000, 'es')}"
    )
    docs = documents(
        spark, [*monolingual_texts, mixed_text, unknown_word_text, minority_prefix_text]
    )
    actual = collect_sorted_by_id(identify_languages(docs, model), *RESULT_COLUMNS)
    assert [lang for lang, _, _ in actual] == [*SYLLABLES, "de", "de", "es"]
    assert all(score > 0.9 for _, score, _ in actual[:3]) and 0.5 < actual[3][1] < 0.8
    assert actual[3][2] == [("es", 0, 10), ("de", 10, 40), ("en", 40, 48)]
    assert actual[4][2] == [("de", 0, 11)]
    assert actual[5][2] == [("en", 0, 2_000), ("es", 2_000, 32_000)]


def test_training_uses_full_text_when_language_has_one_long_document(spark):
    # Synthetic language in which each section of the document uses a disjoint set of letters.
    vocabulary = ["αβγ", "δεζ", "ηθι", "κλμ", "νξο", "πρτ"]
    data = [(doc_id, random_text(doc_id, 80), "en") for doc_id in range(20)]
    data.append((20, "".join(f"{word} " * 500 for word in vocabulary), "xx"))
    model = fit_languages(
        create_df(spark, "doc_id bigint, text string, lang string", data)
    )
    assert set(vocabulary) <= set(model.lexicon)

    docs = documents(spark, [f"{word} " * 5 for word in vocabulary])
    actual = collect_sorted_by_id(identify_languages(docs, model), "lang_pred", "score")
    assert [(lang, score > 0.9) for lang, score in actual] == [("xx", True)] * len(
        vocabulary
    )


def test_edge_case_rows(spark):
    docs = edge_case_documents(spark)
    actual = collect_edge_case_results(
        identify_languages(docs, fit_languages(docs)), *RESULT_COLUMNS
    )
    assert [actual[i] for i in (0, 1, 2, 6, 9)] == [("und", 0.0, [])] * 5
    assert [actual[i] for i in (3, 4, 5, 8)] == [("en", 1.0, [("en", 0, 40)])] * 4
    assert actual[7] == ("en", 1.0, [("en", 0, 60_000)])


def test_empty_input(spark):
    empty_df = edge_case_documents(spark, [])
    model = fit_languages(empty_df)
    assert identify_languages(empty_df, model).collect() == []
    predictions_df = identify_languages(documents(spark, ["any text"]), model)
    assert collect_sorted_by_id(predictions_df, *RESULT_COLUMNS) == [("und", 0.0, [])]
