"""Encode texts as token ids with a `tokenizers` (.json) or `sentencepiece` (.model) file."""

import os
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import SparkSession

from tracktally.llm.batches import (
    WorkerSingleton,
    lengths_to_offsets,
    concat_ranges,
    split_words,
)

# Per-worker memory budget for the word-to-tokens cache.
_MEMORY_BYTES = 48 << 20
_WORDS_PER_CALL = 256

# A varied sample of words, used to test whether whitespace affects tokenization.
_PROBE_WORDS = (
    "The",
    "cat's",
    "'s",
    "12",
    "3.5",
    "(a)",
    "-",
    "\u0301e",
    "naïve",
    "中文",
    "end.",
)


class Tokens(NamedTuple):
    """A text's token ids, their starting character offsets, and a mask of word-initial tokens."""

    ids: np.ndarray
    starts: np.ndarray
    opens_word: np.ndarray


class JsonEncoder:
    """A `tokenizers` model, without truncation, padding or added special tokens."""

    def __init__(self, model_bytes: bytes):
        # Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._model = tokenizers.Tokenizer.from_buffer(model_bytes)
        self._model.no_truncation()
        self._model.no_padding()
        added_tokens = self._model.get_added_tokens_decoder().values()
        self.longest_special = max(
            (len(token.content) for token in added_tokens), default=0
        )
        can_cache_words = self._drops_white_space() and all(
            len(t.content.split()) == 1 for t in added_tokens
        )
        self._memory = _WordCache(self._model) if can_cache_words else None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if self._memory is not None:
            return self._memory.encode(texts)
        encoded = (
            self._model.encode_batch_fast([text], add_special_tokens=False)[0]
            for text in texts.to_pylist()
        )
        return _concat_with_offsets(
            [np.array(encoding.ids, np.uint32) for encoding in encoded]
        )

    def with_offsets(self, text: str) -> Tokens:
        encoding = self._model.encode(text, add_special_tokens=False)
        starts = np.array([start for start, _ in encoding.offsets], np.int64)
        is_word_start = np.diff(np.array(encoding.word_ids, np.int64), prepend=-1) != 0
        return Tokens(np.array(encoding.ids, np.int64), starts, is_word_start)

    def _drops_white_space(self) -> bool:
        """Check whether encoding a text gives the same tokens as encoding each word separately."""

        def encode_ids(text: str) -> list[int]:
            return self._model.encode(text, add_special_tokens=False).ids

        per_word_ids = [token for word in _PROBE_WORDS for token in encode_ids(word)]
        separators = [*" \t\n\v\f\r", "  ", "\n\n"]
        return all(
            encode_ids(sep + sep.join(_PROBE_WORDS) + sep) == per_word_ids
            for sep in separators
        )


class PieceEncoder:
    """A `sentencepiece` model, without BOS and EOS tokens."""

    def __init__(self, model_bytes: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model_bytes)
        pieces = self._model.id_to_piece(list(range(self._model.get_piece_size())))
        self._after_space = np.array([piece.startswith("\u2581") for piece in pieces])
        self._only_space = np.array([not piece.strip("\u2581") for piece in pieces])
        self.longest_special = max(map(len, pieces))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        return _concat_with_offsets(
            [np.array(self._model.encode(t), np.uint32) for t in texts.to_pylist()]
        )

    def with_offsets(self, text: str) -> Tokens:
        encoding = self._model.encode(text, return_type="offset_mapping")
        ids = np.array(encoding["ids"], np.int64)
        # Treat a run of spaces and the following word as a single word.
        is_word_start = self._after_space[ids] & ~np.roll(self._only_space[ids], 1)
        return Tokens(
            ids, np.array([start for start, _ in encoding["offsets"]]), is_word_start
        )


Encoder = JsonEncoder | PieceEncoder


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_encoder(spark: SparkSession, path: str) -> WorkerSingleton[Encoder]:
    """Read a tokenizer file on the driver and broadcast it to the workers."""
    encoder_classes = {".json": JsonEncoder, ".model": PieceEncoder}
    if Path(path).suffix not in encoder_classes:
        raise ValueError(f"{path} is neither a .json nor a .model file")
    return WorkerSingleton(
        spark, encoder_classes[Path(path).suffix], Path(path).read_bytes()
    )


def _concat_with_offsets(encoded: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate(encoded), lengths_to_offsets(
        np.array([len(ids) for ids in encoded])
    )


class _WordCache:
    """Cache of token ids per word. When full, it evicts the newer half, which tends to be rarer."""

    def __init__(self, model: tokenizers.Tokenizer):
        self._model = model
        self._words = pa.array([], pa.string())
        self._ids = np.zeros(0, np.uint32)
        self._offsets = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts)
        cache_indices = self._entries(words.distinct.cast(pa.string()))
        starts = self._offsets[cache_indices]
        ends = self._offsets[cache_indices + 1]
        lengths = (ends - starts)[words.codes]
        return (
            self._ids[concat_ranges(starts[words.codes], lengths)],
            lengths_to_offsets(lengths)[words.offsets],
        )

    def _entries(self, words: pa.Array) -> np.ndarray:
        while (
            self._words.nbytes + self._ids.nbytes + self._offsets.nbytes > _MEMORY_BYTES
        ):
            self._words = self._words[: len(self._words) // 2]
            self._offsets = self._offsets[: len(self._words) + 1]
            self._ids = self._ids[: self._offsets[-1]]
        # Arrow rehashes the second argument on every call, so pass the smaller array there.
        positions = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(positions >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[positions[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._learn(words.take(misses))
        return cache_indices

    def _learn(self, words: pa.Array) -> None:
        ids = [self._ids]
        lengths = [np.zeros(0, np.int64)]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = (
                words[start : start + _WORDS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoding = self._model.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, np.uint32))
            lengths.append(
                np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
            )
        ends = self._offsets[-1] + np.cumsum(np.concatenate(lengths))
        self._words = pa.concat_arrays([self._words, words])
        self._ids = np.concatenate(ids)
        self._offsets = np.concatenate([self._offsets, ends])
