"""Tests for toxicity scoring. The insults and their misspellings are synthetic test data."""

import random

import pyarrow as pa

from tests.llm.corpora import (
    documents,
    collect_sorted_by_id,
    edge_case_documents,
    random_text,
    collect_edge_case_results,
    words,
)
from tests.support import create_df
from tracktally.llm import automaton
from tracktally.llm.automaton import LexiconAutomaton, Term
from tracktally.llm.toxicity import Entry, ToxicityModel, fit_toxicity, score_toxicity

MODEL = ToxicityModel(
    [Entry.of("nitwit"), Entry.of("blockhead"), Entry.of("dunce", is_stem=True)]
)


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def find_closest_term(word, terms):
    candidates = []
    for index, term in enumerate(terms):
        ends = range(len(word) + 1) if term.is_stem else [len(word)]
        edits = min(edit_distance(word[:end], term.text) for end in ends)
        if edits <= term.max_edits:
            candidates.append((edits, term.is_stem, index))
    edits, _, index = min(candidates, default=(0, False, -1))
    return index, edits


def labels(spark, data):
    return create_df(spark, "doc_id bigint, toxic int", data)


def test_automaton_matches_brute_force_edit_distance(monkeypatch):
    monkeypatch.setattr(automaton, "_MAX_STATES", 50)
    rng = random.Random(8)

    def random_word(alphabet, min_length, max_length):
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    terms = [
        Term(random_word("abé", 3, 7), rng.randrange(3), rng.random() < 0.2)
        for _ in range(15)
    ]
    matcher = LexiconAutomaton(terms)
    for _ in range(3):
        queries = [random_word("abé😀", 0, 9) for _ in range(300)]
        actual = list(zip(*matcher.match(pa.array(queries))))
        assert actual == [find_closest_term(query, terms) for query in queries]


def test_flags_misspellings_and_downweights_quoted_terms(spark):
    abusive = ["You NITWIT!", "what a n1twit you are", "you blokhed", "dunces,dunces"]
    abusive += ['"Hello" you nitwit "again"', 'an open " quote, nitwit']
    harmless = [
        'The word "nitwit" is rude.',
        "She said «you blockhead» once.",
        "a nit and a wit",
    ]
    scored_df = score_toxicity(documents(spark, abusive + harmless), MODEL)
    actual = collect_sorted_by_id(scored_df, "score", "matches")
    assert [score >= 0.7 for score, _ in actual] == [True] * 6 + [False] * 3
    assert actual[2][1][0][:4] == ("blokhed", "blockhead", 2, False)
    assert actual[6][1][0][:4] == ("nitwit", "nitwit", 0, True)


def test_symbol_substitution_counts_as_misspelling(spark):
    texts = [
        "you n*twit",
        "you bl*ckhe@d",
        "you **nitwit** *",
        "write to nitwit@mail.test",
        "* $",
    ]
    actual = collect_sorted_by_id(
        score_toxicity(documents(spark, texts), MODEL), "score", "matches"
    )
    assert [score >= 0.7 for score, _ in actual] == [True, True, True, False, False]
    assert [match[:3] for _, matches in actual for match in matches] == [
        ("n*twit", "nitwit", 1),
        ("bl*ckhe@d", "blockhead", 2),
        ("nitwit", "nitwit", 0),
    ]


def test_learned_lexicon_flags_unseen_misspellings_but_not_similar_benign_words(spark):
    rng = random.Random(9)

    def make_text(*extra):
        return " ".join(rng.sample([*words(rng, 60), *extra], 60 + len(extra)))

    texts = [
        make_text("numbskull", "clown") if n % 5 == 0 else make_text("crown")
        for n in range(300)
    ]
    labels_df = labels(spark, [(n, int(n % 5 == 0)) for n in range(300)])
    model = fit_toxicity(documents(spark, texts), labels_df, max_documents=250)

    unseen = [
        make_text("numskul", "cl0wn", "numbskulll"),
        make_text("crown", "crown"),
        make_text(),
    ]
    unseen.append(f"{random_text(0, 2_000)} {'you clown ' * 4}")
    scores = collect_sorted_by_id(
        score_toxicity(documents(spark, unseen), model), "score"
    )
    assert [score >= 0.7 for (score,) in scores] == [True, False, False, True]


def test_edge_case_rows(spark):
    docs = edge_case_documents(spark)
    labels_df = labels(
        spark, [(1, 0), (4, 0), (4, 0), (5, None), (None, 1), (-6, 0), (2, 7), (99, 1)]
    )
    actual = collect_edge_case_results(
        score_toxicity(docs, fit_toxicity(docs, labels_df, ["nitwit"])),
        "score",
        "matches",
    )
    assert all(0 <= score < 0.1 and matches == [] for score, matches in actual)
    assert actual[0] == actual[1] == actual[9] and actual[3] == actual[4]


def test_empty_input(spark):
    empty_df = edge_case_documents(spark, [])
    model = fit_toxicity(empty_df, labels(spark, []))
    assert score_toxicity(empty_df, model).collect() == []
    assert score_toxicity(documents(spark, ["any text"]), model).first().score < 0.1
