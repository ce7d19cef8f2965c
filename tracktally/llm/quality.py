"""Score text quality with a weighted k-nearest-neighbours classifier.

Each text is a bag of hashed words and word shapes, IDF-weighted and projected onto the top latent
semantic (LSA) components of a labelled sample. The sample's vectors are broadcast, and documents
are scored in blocks by exact search over all of them. No shuffle is needed.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tracktally.llm.batches import (
    WorkerSingleton,
    binary_array,
    code_points,
    to_numpy_mask,
    map_texts,
    mix64,
    split_words,
    word_hashes,
)
from tracktally.llm.corpus import labelled_sample, sanitised_text

_WORD_BUCKETS = 1024
_SHAPE_BUCKETS = 512
_TERMS = _WORD_BUCKETS + _SHAPE_BUCKETS
_ITERATIONS = 6

# Number of texts held in memory at a time as dense term or similarity rows.
_BLOCK_ROWS = 256


class QualityModel(NamedTuple):
    """A ``projection`` from terms to latent space, and the training unit vectors and labels."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def fit_quality(
    docs: DataFrame, labels: DataFrame, max_documents: int = 8_192, dimensions: int = 64
) -> QualityModel:
    """Fit a model on up to ``max_documents`` documents with a 0/1 ``quality`` in ``labels``.

    Each example is collected as 3 KB of term frequencies and broadcast as ``dimensions`` floats.
    """
    sample = labelled_sample(docs, labels, "quality", max_documents)
    terms = map_texts(col("text"), _packed_frequencies, "binary").alias("terms")
    examples = sample.select(terms, "label").toArrow()
    examples = examples.sort_by([("terms", "ascending"), ("label", "ascending")])
    matrix = np.frombuffer(b"".join(examples["terms"].to_pylist()), np.float16)
    matrix = matrix.reshape(-1, _TERMS).astype(np.float32)

    idf = 1 + np.log(
        (len(matrix) + 1) / (np.count_nonzero(matrix, axis=0) + 1), dtype="f4"
    )
    projection = idf[:, None] * _truncated_svd_basis(
        _normalise_rows(matrix * idf), dimensions
    )
    return QualityModel(
        projection, _normalise_rows(matrix @ projection), examples["label"].to_numpy()
    )


def score_quality(
    docs: DataFrame, model: QualityModel, neighbours: int = 15
) -> DataFrame:
    """Add ``score``, the weighted vote share of label 1 among the nearest ``neighbours``.

    Votes are weighted by inverse squared cosine distance, and all ties with the k-th neighbour are
    included. A text similar to no example, such as a null or empty one, scores 0. Duplicate rows
    get the same score.
    """
    broadcast_model = WorkerSingleton(docs.sparkSession, QualityModel, *model)

    def score_texts(texts: pa.Array) -> pa.Array:
        scores = [
            _knn_scores(broadcast_model.get(), _term_frequencies(block), neighbours)
            for block in _split_into_blocks(texts)
        ]
        return pa.array(np.concatenate(scores))

    return docs.withColumn("score", map_texts(sanitised_text(), score_texts, "double"))


def _truncated_svd_basis(matrix: np.ndarray, n_components: int) -> np.ndarray:
    """Compute a basis for the leading right singular vectors by subspace iteration."""
    basis = np.random.default_rng(0).standard_normal(
        (_TERMS, min(n_components, len(matrix))), np.float32
    )
    for _ in range(_ITERATIONS):
        basis, _ = np.linalg.qr(matrix.T @ (matrix @ basis))
    return basis


def _knn_scores(
    model: QualityModel, frequencies: np.ndarray, neighbours: int
) -> np.ndarray:
    n_texts = len(frequencies)
    neighbours = min(neighbours, len(model.labels))
    if not neighbours:
        return np.zeros(n_texts)
    # Floating-point error depends on a text's position in its block, so round it off to float32.
    latent = _normalise_rows(frequencies.astype(np.float64) @ model.projection)
    cosines = (latent @ model.vectors.T).astype(np.float32)
    kth_cosine = np.partition(cosines, -neighbours, axis=1)[:, [-neighbours]]
    text_idx, neighbour_idx = np.nonzero(cosines >= np.maximum(kth_cosine, 1e-6))
    weights = (1.001 - cosines[text_idx, neighbour_idx].astype(np.float64)) ** -2
    positive_weights = np.bincount(
        text_idx, weights * model.labels[neighbour_idx], n_texts
    )
    return positive_weights / np.maximum(np.bincount(text_idx, weights, n_texts), 1e-9)


def _split_into_blocks(texts: pa.Array) -> list[pa.Array]:
    return [
        texts[start : start + _BLOCK_ROWS]
        for start in range(0, len(texts), _BLOCK_ROWS)
    ]


def _packed_frequencies(texts: pa.Array) -> pa.Array:
    packed = np.concatenate(
        [
            _term_frequencies(block).astype(np.float16)
            for block in _split_into_blocks(texts)
        ]
    )
    return binary_array(packed.ravel(), np.arange(len(texts) + 1) * _TERMS)


def _term_frequencies(texts: pa.Array) -> np.ndarray:
    """Return the square root of each text's term counts, normalised by its word count.

    Each word contributes two terms: its lowercase form and its shape. The shape term also encodes
    whether the word repeats the previous one.
    """
    words = split_words(texts)
    codes, text_idx = words.codes, words.owners
    word_buckets = (word_hashes(pc.utf8_lower(words.distinct)) % _WORD_BUCKETS).astype(
        np.int64
    )
    shape_buckets = _WORD_BUCKETS + 2 * (
        _word_shape_hashes(words.distinct) % (_SHAPE_BUCKETS // 2)
    ).astype(np.int64)
    is_repeat = (np.diff(codes, prepend=-1) == 0) & (np.diff(text_idx, prepend=-1) == 0)
    flat_idx = text_idx * _TERMS + np.array(
        [word_buckets[codes], shape_buckets[codes] + is_repeat]
    )
    counts = np.bincount(flat_idx.ravel(), minlength=len(texts) * _TERMS).reshape(
        -1, _TERMS
    )
    return np.sqrt(counts / np.maximum(words.counts, 1)[:, None], dtype=np.float32)


def _word_shape_hashes(words: pa.Array) -> np.ndarray:
    """Hash each word's case, length bucket, and first and last character classes."""
    points, offsets = code_points(words)
    characters, inverse = np.unique(
        points[[offsets[:-1], offsets[1:] - 1]], return_inverse=True
    )
    char_classes = np.array(
        [_character_class(chr(point)) for point in characters], np.int64
    )
    first, last = char_classes[inverse].reshape(2, -1)
    length_bucket = np.digitize(np.diff(offsets), (5, 20))
    is_upper = to_numpy_mask(pc.utf8_is_upper(words))
    is_alpha = to_numpy_mask(pc.utf8_is_alpha(words))
    return mix64(
        (first << 32 | last << 8 | length_bucket << 2 | 2 * is_upper | is_alpha).astype(
            np.uint64
        )
    )


def _character_class(character: str) -> int:
    if character.isalpha():
        return ord("A" if character.isupper() else "a")
    return ord("0" if character.isdigit() else character)


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    matrix /= np.maximum(np.sqrt(np.einsum("ij,ij->i", matrix, matrix)), 1e-12)[:, None]
    return matrix
