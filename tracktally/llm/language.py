"""Word-level language identification with a linear-chain conditional random field (CRF).

A word's emission scores come from its character n-grams, its prefixes and suffixes and a lexicon of
common words; learned transitions resolve ambiguous words from context. Documents have only one
label each, so the CRF is trained on runs of their words, concatenated into code-switched sequences.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    desc,
    explode,
    row_number,
    size,
)

from tracktally.llm.batches import (
    WorkerSingleton,
    Words,
    iter_blocks,
    code_points,
    to_numpy_mask,
    list_array,
    map_texts,
    lengths_to_offsets,
    concat_ranges,
    split_words,
    struct_array,
    iter_text_blocks,
)
from tracktally.llm.chains import forward_backward, required_context_length
from tracktally.llm.corpus import (
    lot,
    bottom_k_prefilter,
    sanitised_text,
    with_struct_fields,
)
from tracktally.sources.scratch import materialize, scratch_scope

UNDETERMINED = "und"

_MAX_LANGUAGES = 128
_LEXICON_WORDS = 300
_NGRAM_LENGTHS = (1, 2, 3)
_AFFIX_LENGTHS = (1, 2, 3, 4)
_HASH_BITS = 17
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Each training sequence concatenates a few short runs of words; training uses mini-batches.
_MAX_RUN_WORDS = 24
_RUNS_PER_CHAIN = 4
_RUNS_PER_STEP = 512
_TRAINING_STEPS = 80
_LEARNING_RATE = 0.1

# Inference chunk size in words, and the limit on matrix cells (words times languages) per batch.
_CHUNK_WORDS = 4096
_MAX_MATRIX_CELLS = 2 << 20

_RESULT_SCHEMA = "lang_pred string, score double, runs array<struct<lang: string, start: long, end: long>>"


class LanguageModel(NamedTuple):
    """CRF log-potentials, indexed as ``weights[language, feature]``, ``transitions[from, to]``."""

    languages: list[str]
    lexicon: list[str]
    weights: np.ndarray
    transitions: np.ndarray


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of every word in each text, in one pass without a shuffle.

    Adds ``runs``, the spans of words in one language; ``lang_pred``, the language with the highest
    expected letter count, with ties broken alphabetically; and ``score``, its share of the letters.
    A text that is null or has no letters is `UNDETERMINED` with score 0, as is every text if the
    model has no languages. Duplicate rows each get the same result.
    """
    broadcast_model = WorkerSingleton(docs.sparkSession, LanguageModel, *model)
    return with_struct_fields(
        docs,
        map_texts(
            sanitised_text(), lambda t: _label(broadcast_model.get(), t), _RESULT_SCHEMA
        ),
    )


def fit_languages(
    docs: DataFrame, documents_per_language: int = 1_000
) -> LanguageModel:
    """Train a language identification model on the documents with a non-null ``lang``.

    Samples ``documents_per_language`` whole texts per language by a hash of their ids; the sample
    stays on the executors. All its words are counted for the lexicon, and the 40,960 training runs
    are drawn from any position in it. At most 128 languages are supported.
    """
    with scratch_scope(docs.sparkSession):
        sample = materialize(_sample_documents(docs, documents_per_language))
        metadata = sample.drop("words").toArrow()
        metadata = metadata.sort_by([("lang", "ascending"), ("rank", "ascending")])
        languages = metadata["lang"].unique().to_pylist()
        lexicon = _build_lexicon(sample)
        weights = np.zeros(
            (len(languages), (1 << _HASH_BITS) + len(lexicon)), np.float32
        )
        model = LanguageModel(
            languages, lexicon, weights, np.zeros((len(languages),) * 2)
        )
        if languages:
            labels = pc.index_in(metadata["lang"], pa.array(languages)).to_numpy()
            _train(model, *_sample_training_runs(sample, metadata, labels))
    return model


def _sample_documents(docs: DataFrame, per_language: int) -> DataFrame:
    """Sample texts per language, returning ``lang``, ``rank``, ``words`` and their ``size``."""
    labelled = docs.select(
        "doc_id", col("lang").cast("string"), sanitised_text().alias("text")
    )
    labelled = labelled.where(col("lang").isNotNull()).withColumn(
        "lot", lot("doc_id", "text")
    )
    lang_counts = labelled.groupBy("lang").count().limit(_MAX_LANGUAGES + 1).toArrow()
    if len(lang_counts) > _MAX_LANGUAGES:
        raise ValueError(f"there are more than {_MAX_LANGUAGES} values of lang")
    candidates = labelled.join(
        broadcast(docs.sparkSession.createDataFrame(lang_counts)), "lang"
    )
    candidates = candidates.where(
        bottom_k_prefilter(col("lot"), per_language, col("count"))
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy("lot", "text"))
    sampled = candidates.withColumn("rank", rank).where(col("rank") <= per_language)
    words = map_texts(col("text"), _word_lists, "array<string>")
    tokenized = sampled.select("lang", "rank", words.alias("words"))
    return tokenized.withColumn("size", size("words")).where(col("size") > 0)


def _build_lexicon(sample: DataFrame) -> list[str]:
    """Return the sorted union of each language's most frequent words."""
    counts = (
        sample.select("lang", explode("words").alias("word"))
        .groupBy("lang", "word")
        .count()
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("count"), "word"))
    top_words = counts.withColumn("place", rank).where(col("place") <= _LEXICON_WORDS)
    return sorted({row.word for row in top_words.select("word").collect()})


def _sample_training_runs(
    sample: DataFrame, metadata: pa.Table, labels: np.ndarray
) -> tuple[Words, np.ndarray]:
    """Sample runs of words for all training steps, and return them with a label per word.

    Languages are sampled uniformly regardless of how much text they have, and a run can start at
    any word.
    """
    rng = np.random.default_rng(0)
    sizes = metadata["size"].to_numpy()
    weights = sizes / np.bincount(labels, sizes)[labels]
    text_indices = rng.choice(
        len(metadata), _TRAINING_STEPS * _RUNS_PER_STEP, p=weights / weights.sum()
    )
    run_specs = {
        "lang": metadata["lang"].take(text_indices),
        "rank": metadata["rank"].take(text_indices),
        "run": np.arange(len(text_indices)),
        "start": rng.integers(sizes[text_indices]) + 1,
        "length": rng.integers(1, _MAX_RUN_WORDS + 1, len(text_indices)),
    }
    run_specs_df = broadcast(sample.sparkSession.createDataFrame(pa.table(run_specs)))
    text = array_join(F.slice("words", col("start"), col("length")), " ").alias("text")
    runs = (
        sample.join(run_specs_df, ["lang", "rank"])
        .select("run", text)
        .toArrow()
        .sort_by("run")
    )
    words = split_words(runs["text"].combine_chunks())
    return words, labels[text_indices][words.owners]


def _word_lists(texts: pa.Array) -> pa.Array:
    words = _words(texts)
    return list_array(words.distinct.take(words.codes), words.offsets)


def _words(texts: pa.Array) -> Words:
    """Split texts into lowercase words made of letters and combining marks."""
    words = split_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\s]+", " ")
    )
    return words.keep(to_numpy_mask(pc.match_substring_regex(words.distinct, r"\pL")))


class _Features(NamedTuple):
    """Sparse word features, as parallel arrays of feature ids and word indices."""

    ids: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, lexicon: list[str]) -> "_Features":
        chars, offsets = code_points(words)
        lengths = np.diff(offsets)
        word_indices = np.repeat(np.arange(len(words)), lengths)
        remaining = offsets[word_indices + 1] - np.arange(len(chars))
        lexicon_ids = (
            pc.index_in(words, pa.array(lexicon, words.type)).fill_null(-1).to_numpy()
        )
        lexicon_hits = np.flatnonzero(lexicon_ids >= 0)
        features = [((1 << _HASH_BITS) + lexicon_ids[lexicon_hits], lexicon_hits)]

        ngram_hashes = np.zeros(len(chars), np.uint32)
        for length in range(1, max(*_NGRAM_LENGTHS, *_AFFIX_LENGTHS) + 1):
            ngram_hashes = (
                ngram_hashes + np.roll(chars, 1 - length)
            ) * _HASH_MULTIPLIER
            starts_by_kind = []
            if length in _AFFIX_LENGTHS:
                long_enough = np.flatnonzero(lengths >= length)
                starts_by_kind += [
                    offsets[long_enough],
                    offsets[long_enough + 1] - length,
                ]
            if length in _NGRAM_LENGTHS:
                starts_by_kind.append(np.flatnonzero(remaining >= length))
            for kind, starts in enumerate(starts_by_kind):
                feature_ids = (
                    ngram_hashes[starts] + np.uint32(kind)
                ) * _HASH_MULTIPLIER >> (32 - _HASH_BITS)
                features.append((feature_ids, word_indices[starts]))
        return cls(
            *(np.concatenate(column, dtype=np.int64) for column in zip(*features))
        )

    def scores(self, weights: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [np.bincount(self.owners, row.take(self.ids)) for row in weights]
        )


def _train(model: LanguageModel, words: Words, labels: np.ndarray) -> None:
    """Maximise the conditional likelihood of sequences built from these runs, using AdaGrad."""
    num_languages = len(model.languages)
    parameters = (model.weights, model.transitions)
    accumulators = [np.ones_like(param) for param in parameters]
    for starts, run_lengths in zip(
        np.split(words.offsets[:-1], _TRAINING_STEPS),
        np.split(words.counts, _TRAINING_STEPS),
    ):
        positions = concat_ranges(starts, run_lengths)
        lengths = run_lengths.reshape(-1, _RUNS_PER_CHAIN).sum(axis=1)
        batch_vocab, codes = np.unique(words.codes[positions], return_inverse=True)
        features, targets = (
            _Features.of(words.distinct.take(batch_vocab), model.lexicon),
            labels[positions],
        )
        scores = features.scores(model.weights)[codes]
        expected = forward_backward(scores, lengths, model.transitions)

        residuals = (np.eye(num_languages)[targets] - expected.labels).T
        word_grads = [
            np.bincount(codes, residual)[features.owners] for residual in residuals
        ]
        feature_grads = [
            np.bincount(features.ids, row, model.weights.shape[1]) for row in word_grads
        ]
        non_initial = np.setdiff1d(np.arange(len(targets)), lengths_to_offsets(lengths))
        observed = np.bincount(
            targets[non_initial - 1] * num_languages + targets[non_initial],
            minlength=num_languages**2,
        )
        grads = (
            np.array(feature_grads),
            observed.reshape(num_languages, -1) - expected.transitions,
        )
        for param, accumulator, grad, lr_scale in zip(
            parameters, accumulators, grads, (1, 5)
        ):
            accumulator += grad**2
            param += lr_scale * _LEARNING_RATE * grad / np.sqrt(accumulator)


def _predict_probabilities(
    model: LanguageModel, words: Words
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of word positions and their per-language probabilities.

    Long texts are split into independent chunks, each padded with all context that can affect it.
    """
    blocks = iter_text_blocks(words.distinct)
    scores = np.concatenate(
        [
            _Features.of(words.distinct[block], model.lexicon).scores(model.weights)
            for block in blocks
        ]
    )
    context_length = required_context_length(model.transitions)
    stride = max(_CHUNK_WORDS, 2 * context_length)
    chunk_counts = -(-words.counts // stride)
    text_starts = np.repeat(words.offsets[:-1], chunk_counts)
    text_ends = np.repeat(words.offsets[1:], chunk_counts)
    starts = (
        text_starts + concat_ranges(np.zeros_like(chunk_counts), chunk_counts) * stride
    )
    chunk_lengths = np.minimum(text_ends - starts, stride)
    left_context = np.minimum(starts - text_starts, context_length)
    padded_lengths = left_context + np.minimum(
        text_ends - starts, stride + context_length
    )
    for block in iter_blocks(padded_lengths, _MAX_MATRIX_CELLS // len(model.languages)):
        codes = words.codes[
            concat_ranges(starts[block] - left_context[block], padded_lengths[block])
        ]
        probs = forward_backward(
            scores[codes], padded_lengths[block], model.transitions
        ).labels
        unpadded_indices = concat_ranges(
            lengths_to_offsets(padded_lengths[block])[:-1] + left_context[block],
            chunk_lengths[block],
        )
        yield concat_ranges(starts[block], chunk_lengths[block]), probs[
            unpadded_indices
        ]


def _label(model: LanguageModel, texts: pa.Array) -> pa.Array:
    words = _words(texts)
    if not model.languages:
        words = words.keep(np.zeros(len(words.distinct), bool))
    word_lengths = pc.utf8_length(words.distinct).to_numpy()[words.codes]
    expected_letters = np.zeros((len(texts), len(model.languages) + 1))
    predictions = np.zeros(len(words.codes), np.int64)
    text_indices = words.owners
    for positions, probs in (
        _predict_probabilities(model, words) if len(predictions) else ()
    ):
        predictions[positions] = probs.argmax(axis=1) + 1
        for language, prob in enumerate(probs.T, start=1):
            expected_letters[:, language] += np.bincount(
                text_indices[positions], prob * word_lengths[positions], len(texts)
            )

    lang_names = pa.array([UNDETERMINED, *model.languages])
    starts = np.flatnonzero(
        np.diff(predictions, prepend=-1) | np.diff(text_indices, prepend=-1)
    )
    text_offsets = words.offsets[text_indices[starts]]
    runs = struct_array(
        lang=lang_names.take(predictions[starts]),
        start=starts - text_offsets,
        end=np.r_[starts, len(predictions)][1:] - text_offsets,
    )
    return struct_array(
        lang_pred=lang_names.take(expected_letters.argmax(axis=1)),
        score=expected_letters.max(axis=1)
        / np.maximum(expected_letters.sum(axis=1), 1e-9),
        runs=list_array(runs, np.searchsorted(starts, words.offsets)),
    )
