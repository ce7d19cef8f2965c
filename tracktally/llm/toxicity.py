"""Lexicon-based toxicity scoring with fuzzy matching and context weighting.

Words are matched by `LexiconAutomaton`. Matches are down-weighted in quotations and reported
speech, and up-weighted when they address someone. A logistic model scores each text from its total
match weight, its densest window and its length. Both the lexicon and the model are learned from
labelled documents.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    explode,
    left,
    length,
    lit,
    log,
    pmod,
)

from tracktally.llm.automaton import LexiconAutomaton, Term
from tracktally.llm.batches import (
    WorkerSingleton,
    Words,
    to_numpy_mask,
    list_array,
    map_texts,
    split_words,
    struct_array,
)
from tracktally.llm.corpus import labelled_sample, sanitised_text, with_struct_fields
from tracktally.sources.scratch import materialize

# Cue words for reported speech and for addressing the reader, in English, German, French and
# Spanish.
REPORTING_WORDS = (
    *(
        "said",
        "says",
        "called",
        "calling",
        "wrote",
        "quoted",
        "word",
        "term",
        "slur",
        "insult",
    ),
    *("sagte", "nannte", "schrieb", "wort", "beleidigung"),
    *("dit", "traité", "écrit", "mot", "insulte"),
    *("dijo", "llamó", "escribió", "palabra", "insulto"),
)
ADDRESSING_WORDS = (
    "you",
    "your",
    "yourself",
    "dich",
    "dir",
    "bist",
    "tu",
    "toi",
    "vous",
    "tú",
)

_QUOTE = '"'

# Characters substituted for letters to evade word filters.
_MASK_CHARACTERS = "*@$"

# Prior logistic regression coefficients: the log-odds of toxicity per unit of each of `_features`.
_PRIOR = (3.0, 3.0, 1.0, -0.5)

# Minimum odds ratio and log-likelihood ratio for adding a word or stem to the lexicon.
_MIN_ODDS_RATIO = 8
_MIN_EVIDENCE = 10
_STEM_LENGTHS = (4, 5, 6, 7, 8)
_MIN_WORDS_PER_STEM = 4
_MAX_TERM_LENGTH = 40

# Assumed frequency and weight of misspellings, relative to the exact term.
_MISSPELLING_RATE = 0.1
_MISSPELLING_WEIGHT = 0.8


class ContextWeights(NamedTuple):
    """Window sizes and multipliers that adjust a match's weight for its context."""

    cue_window: int = 4
    density_window: int = 50
    longest_quotation: int = 40
    quoted: float = 0.2
    reported: float = 0.5
    addressed: float = 1.5


class Entry(NamedTuple):
    """A lexicon term with its weights for exact and misspelt matches."""

    term: Term
    weight: float = 1.0
    misspelt_weight: float = _MISSPELLING_WEIGHT

    @classmethod
    def of(cls, text: str, weight: float = 1.0, is_stem: bool = False) -> "Entry":
        """Create an entry allowing one edit for 4-8 letters, two for more, and none for stems."""
        max_edits = 0 if is_stem else (len(text) >= 4) + (len(text) >= 9)
        return cls(
            Term(text.lower(), max_edits, is_stem), weight, weight * _MISSPELLING_WEIGHT
        )


class ToxicityModel(NamedTuple):
    """A ``lexicon`` and an allowlist of ``harmless`` words that resemble misspelt terms."""

    lexicon: Sequence[Entry]
    harmless: Sequence[str] = ()
    context: ContextWeights = ContextWeights()
    coefficients: Sequence[float] = _PRIOR


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 and lexicon ``matches``, in one pass without a shuffle.

    Each match holds the ``word``, its ``term``, their edit distance (``edits``), a ``quoted`` flag
    and the context-adjusted ``weight``. Null and empty texts are scored as having no matches.
    Duplicate rows each get the same result.
    """
    scorer = WorkerSingleton(docs.sparkSession, _Scorer, model)
    match_fields = (
        "word: string, term: string, edits: long, quoted: boolean, weight: double"
    )
    schema = f"score double, matches array<struct<{match_fields}>>"
    return with_struct_fields(
        docs, map_texts(sanitised_text(), lambda t: scorer.get().score(t), schema)
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    known_terms: Sequence[str] = (),
    max_documents: int = 20_000,
    max_terms: int = 2_000,
    max_harmless: int = 100_000,
) -> ToxicityModel:
    """Fit a model on up to ``max_documents`` documents with a binary ``toxic`` value in ``labels``.

    The lexicon contains ``known_terms`` plus the ``max_terms`` words and stems most associated with
    toxic documents. Scores are calibrated on a 25% holdout using a lexicon learned from the other
    75%, because a lexicon performs optimistically on its own training documents.
    """
    sample = labelled_sample(docs, labels, "toxic", max_documents)
    sample = sample.withColumn("calibrates", pmod(F.hash("text"), 4) == 0)
    words = sample.withColumn(
        "words", map_texts(col("text"), _distinct_words, "array<string>")
    )
    counts = materialize(
        words.select("calibrates", "label", explode("words").alias("word"))
        .groupBy("word")
        .agg(
            *_label_counts(lit(True), "toxic", "clean"),
            *_label_counts(~col("calibrates"), "trial_toxic", "trial_clean"),
        )
    )

    def fit_lexicon(toxic_col: str, clean_col: str) -> ToxicityModel:
        word_counts = counts.select("word", toxic_col, clean_col).toDF(
            "word", "toxic", "clean"
        )
        lexicon = dict.fromkeys(map(Entry.of, known_terms), max_documents)
        return _weigh_misspellings(
            lexicon | _select_toxic_terms(word_counts, max_terms),
            word_counts,
            max_harmless,
        )

    calibration_scorer = WorkerSingleton(
        docs.sparkSession, _Scorer, fit_lexicon("trial_toxic", "trial_clean")
    )
    features = map_texts(
        col("text"), lambda t: calibration_scorer.get().features(t), "array<double>"
    )
    examples = sample.where("calibrates").select(features, "label").collect()
    return fit_lexicon("toxic", "clean")._replace(coefficients=_calibrate(examples))


def _words(texts: pa.Array) -> Words:
    """Split texts into lowercase alphanumeric words, treating each quotation mark as a word.

    `_MASK_CHARACTERS` inside a word are kept so that the automaton treats them as misspellings.
    """
    texts = pc.replace_substring_regex(pc.utf8_lower(texts), '["“”„«»]', f" {_QUOTE} ")
    words = split_words(
        pc.replace_substring_regex(
            texts, rf"[^\pL\pM\pN\s{_QUOTE}{_MASK_CHARACTERS}]+", " "
        )
    )
    trimmed = pc.utf8_trim(words.distinct, _MASK_CHARACTERS).dictionary_encode()
    words = Words(
        trimmed.dictionary, trimmed.indices.to_numpy()[words.codes], words.offsets
    )
    return words.keep(pc.binary_length(words.distinct).to_numpy() > 0)


def _distinct_words(texts: pa.Array) -> pa.Array:
    words = _words(texts)
    lengths = pc.utf8_length(words.distinct).to_numpy()
    words = words.keep((lengths > 1) & (lengths <= _MAX_TERM_LENGTH))
    text_indices, codes = np.divmod(
        np.unique(words.owners << 32 | words.codes), 1 << 32
    )
    offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
    return list_array(words.distinct.take(codes), offsets)


def _label_counts(condition: Column, toxic_col: str, clean_col: str) -> list[Column]:
    is_toxic = col("label") == 1
    return [
        count_if(condition & is_toxic).alias(toxic_col),
        count_if(condition & ~is_toxic).alias(clean_col),
    ]


def _select_toxic_terms(counts: DataFrame, limit: int) -> dict[Entry, int]:
    """Return the words and stems most associated with toxicity, with their toxic document counts."""
    total_toxic, total_clean = (
        total or 0 for total in counts.groupBy().sum("toxic", "clean").first()
    )
    base_rate = (total_toxic + 1) / (total_toxic + total_clean + 2)
    toxic, clean = col("toxic"), col("clean")
    stems = (
        counts.withColumn("length", explode(lit(list(_STEM_LENGTHS))))
        .where(length("word") >= col("length"))
        .groupBy(left("word", "length").alias("word"))
        .agg(F.sum(toxic), F.sum(clean), count_if(toxic > 0) >= _MIN_WORDS_PER_STEM)
        .toDF("word", "toxic", "clean", "is_stem")
    )
    toxic_rate = (toxic + 0.01) / (toxic + clean + 0.02)
    log_likelihood_ratio = toxic * log(toxic_rate / base_rate) + clean * log(
        (1 - toxic_rate) / (1 - base_rate)
    )
    meets_odds_ratio = toxic * (1 - base_rate) >= _MIN_ODDS_RATIO * clean * base_rate
    ranked_terms = (
        counts.withColumn("is_stem", lit(False))
        .union(stems.where("is_stem"))
        .where(meets_odds_ratio & (log_likelihood_ratio >= _MIN_EVIDENCE))
        .orderBy(desc(log_likelihood_ratio), "word", "is_stem")
    )

    def compute_weight(term) -> float:
        # Smooth rare terms towards the base rate with a pseudocount of four documents.
        precision = (term.toxic + 4 * base_rate) / (term.toxic + term.clean + 4)
        return ((precision - base_rate) / (1 - base_rate)) ** 2

    return {
        Entry.of(t.word, compute_weight(t), t.is_stem): t.toxic
        for t in ranked_terms.take(limit)
    }


def _weigh_misspellings(
    lexicon: dict[Entry, int], counts: DataFrame, limit: int
) -> ToxicityModel:
    """Allowlist fuzzy matches from clean documents, and down-weight error-prone terms' misspellings.

    False positives seen only once estimate the rate of unseen ones (the Good-Turing estimate).
    """
    automaton = WorkerSingleton(
        counts.sparkSession, LexiconAutomaton, [e.term for e in lexicon]
    )

    def find_fuzzy_matches(words: pa.Array) -> pa.Array:
        terms, edits = automaton.get().match(words)
        return pa.array(terms, mask=edits == 0)

    clean_words = counts.where((col("clean") > 0) & (col("clean") >= col("toxic")))
    false_positives = clean_words.withColumn(
        "term", map_texts(col("word"), find_fuzzy_matches, "long")
    )
    false_positives = (
        false_positives.where(col("term").isNotNull())
        .orderBy(desc("clean"), "word")
        .take(limit)
    )
    singleton_counts = np.bincount(
        [row.term for row in false_positives if row.clean == 1], minlength=len(lexicon)
    )
    expected = _MISSPELLING_RATE * np.array(list(lexicon.values()))
    entries = [
        entry._replace(misspelt_weight=entry.misspelt_weight * precision)
        for entry, precision in zip(
            lexicon, (expected / (expected + singleton_counts + 0.5)).tolist()
        )
    ]
    return ToxicityModel(entries, [row.word for row in false_positives])


def _calibrate(examples: list) -> list[float]:
    """Fit a logistic regression by Newton's method, with L2 regularisation towards `_PRIOR`."""
    features = np.array([row[0] for row in examples]).reshape(-1, len(_PRIOR))
    labels = np.array([row[1] for row in examples])
    coefficients = np.array(_PRIOR)
    for _ in range(100):
        scores = _logistic(features @ coefficients)
        gradient = features.T @ (scores - labels) + coefficients - _PRIOR
        hessian = (features.T * scores * (1 - scores)) @ features + np.eye(len(_PRIOR))
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1, 2 * np.abs(step).max())
    return coefficients.tolist()


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


class _Matches(NamedTuple):
    """Lexicon matches, with batch-wide word positions (``places``) and text indices (``owners``)."""

    places: np.ndarray
    owners: np.ndarray
    terms: np.ndarray
    edits: np.ndarray
    quoted: np.ndarray
    weights: np.ndarray


class _Scorer:
    def __init__(self, model: ToxicityModel):
        self._context = model.context
        self._coefficients = np.array(model.coefficients)
        self._automaton = LexiconAutomaton([entry.term for entry in model.lexicon])
        self._harmless = pa.array(model.harmless, pa.string())
        self._names = pa.array(
            [entry.term.text for entry in model.lexicon], pa.string()
        )
        weights = [(entry.weight, entry.misspelt_weight) for entry in model.lexicon]
        self._weights = np.array(weights).reshape(-1, 2)

    def score(self, texts: pa.Array) -> pa.Array:
        words = _words(texts)
        matches = self._matches(words)
        match_structs = struct_array(
            word=words.distinct.take(words.codes[matches.places]),
            term=self._names.take(matches.terms),
            edits=matches.edits,
            quoted=matches.quoted,
            weight=matches.weights,
        )
        return struct_array(
            score=_logistic(self._features(words, matches) @ self._coefficients),
            matches=list_array(
                match_structs, np.searchsorted(matches.places, words.offsets)
            ),
        )

    def features(self, texts: pa.Array) -> pa.Array:
        words = _words(texts)
        return pa.array(self._features(words, self._matches(words)).tolist())

    def _matches(self, words: Words) -> _Matches:
        terms, edits = self._automaton.match(words.distinct)
        is_match = (terms >= 0) & ~to_numpy_mask(
            pc.is_in(words.distinct, self._harmless)
        )
        positions = np.flatnonzero(is_match[words.codes])
        text_indices = np.searchsorted(words.offsets, positions, "right") - 1
        terms = terms[words.codes[positions]]
        edits = edits[words.codes[positions]]
        text_starts = words.offsets[text_indices]
        text_ends = words.offsets[text_indices + 1]
        context = self._context

        def find_positions(targets: Sequence[str]) -> np.ndarray:
            return np.flatnonzero(
                to_numpy_mask(pc.is_in(words.distinct, pa.array(targets)))[words.codes]
            )

        def is_near(cues: np.ndarray) -> np.ndarray:
            first_cue = np.searchsorted(
                cues, np.maximum(positions - context.cue_window, text_starts)
            )
            return first_cue < np.searchsorted(
                cues, np.minimum(positions + context.cue_window + 1, text_ends)
            )

        # A match is quoted if an odd number of quotation marks precede it in its text and the
        # quotation is at most `longest_quotation` words long.
        quote_positions = np.r_[-1, find_positions([_QUOTE]), len(words.codes)]
        next_quote = np.searchsorted(quote_positions, positions)
        is_open = (next_quote - np.searchsorted(quote_positions, text_starts)) % 2 == 1
        quote_limit = np.minimum(
            quote_positions[next_quote - 1] + context.longest_quotation + 2, text_ends
        )
        quoted = is_open & (quote_positions[next_quote] < quote_limit)

        weights = self._weights[terms, np.minimum(edits, 1)]
        address_factor = np.where(
            is_near(find_positions(ADDRESSING_WORDS)), context.addressed, 1
        )
        weights *= np.where(quoted, context.quoted, address_factor)
        weights *= np.where(
            is_near(find_positions(REPORTING_WORDS)), context.reported, 1
        )
        return _Matches(positions, text_indices, terms, edits, quoted, weights)

    def _features(self, words: Words, matches: _Matches) -> np.ndarray:
        """Return an intercept and log-scaled total weight, peak window weight and length per text."""
        num_texts = len(words.counts)
        total_weights = np.bincount(matches.owners, matches.weights, num_texts)
        window_ends = matches.places + self._context.density_window
        end_indices = np.searchsorted(
            matches.places, np.minimum(window_ends, words.offsets[matches.owners + 1])
        )
        window_bounds = np.column_stack(
            [np.arange(len(end_indices)), end_indices]
        ).ravel()
        peak_weights = np.zeros(num_texts)
        np.maximum.at(
            peak_weights,
            matches.owners,
            np.add.reduceat(np.r_[matches.weights, 0], window_bounds)[::2],
        )
        log_features = np.log(
            [total_weights + 0.1, peak_weights + 1, words.counts + 10]
        )
        return np.column_stack([np.ones(num_texts), *log_features])
