"""Task-local suffix extraction and sorting for a sparse suffix array.

Each window of ``window`` bytes is anchored at its minimizer, the position of the k-gram with the
lowest hash (Roberts et al., "Reducing storage requirements for biological sequence comparison",
2004). The anchor depends only on the window's content, so equal windows have the same prefix at
their anchors. Adjacent windows usually share an anchor and are shuffled as a single suffix that
holds only the bytes they cover before and after it.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tracktally.llm.batches import BLOCK_BYTES, lengths_to_offsets, concat_ranges

_PREFIX_BYTES = 16

# Windows per slice when finding anchors. Small enough to pack a position and a hash into 64 bits.
_SLICE_SIZE = 1 << 16
_POSITION_MASK = np.uint64((1 << 20) - 1)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class ContextLayout(NamedTuple):
    """Suffix context layout: two 16-bit lengths, bytes before the anchor, then bytes from it on."""

    window: int

    @property
    def lead(self) -> int:
        """Length in bytes of the prefix, starting at the anchor, that all its windows contain."""
        return min(_PREFIX_BYTES, (self.window + 1) // 2)

    @property
    def anchor(self) -> int:
        return _align_to_8_bytes(4 + self.window - self.lead)

    @property
    def width(self) -> int:
        return self.anchor + _align_to_8_bytes(self.window)


class Suffixes(NamedTuple):
    """Anchored suffixes, each with its text's row ID, anchor position in the text, and context."""

    layout: ContextLayout
    rows: np.ndarray
    places: np.ndarray
    contexts: np.ndarray

    @property
    def before(self) -> np.ndarray:
        return self.contexts.view("<u2")[:, 0].astype(np.int32)

    @property
    def after(self) -> np.ndarray:
        return self.contexts.view("<u2")[:, 1].astype(np.int32)

    @property
    def leads(self) -> np.ndarray:
        return _as_byte_strings(
            self.contexts[:, self.layout.anchor :][:, : self.layout.lead]
        )

    def take(self, selection: np.ndarray | slice) -> "Suffixes":
        return Suffixes(
            self.layout,
            self.rows[selection],
            self.places[selection],
            self.contexts[selection],
        )

    def windows(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the suffix index, start and bytes of each suffix's first ``counts`` windows."""
        suffix_indices = np.repeat(np.arange(len(counts)), counts)
        shifts = concat_ranges(-self.before, counts)
        all_windows = sliding_window_view(self.contexts, self.layout.window, axis=1)
        return (
            suffix_indices,
            self.places[suffix_indices] + shifts,
            all_windows[suffix_indices, self.layout.anchor + shifts],
        )


def find_anchors(
    layout: ContextLayout, rows: np.ndarray, texts: pa.Array
) -> Iterator["Anchors"]:
    """Yield the anchors of all windows in blocks of bounded size, regardless of text length."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset :][
        : len(texts) + 1
    ]
    data = np.frombuffer(texts.buffers()[2], np.uint8)[: offsets[-1]]
    for start in range(offsets[0], offsets[-1], BLOCK_BYTES):
        yield Anchors(
            layout,
            rows,
            data[start:][: BLOCK_BYTES + layout.window - 1],
            offsets - start,
        )


class Anchors:
    """Anchors of the windows in ``data`` that do not cross a text boundary in ``offsets``."""

    def __init__(
        self,
        layout: ContextLayout,
        rows: np.ndarray,
        data: np.ndarray,
        offsets: np.ndarray,
    ):
        self._layout = layout
        self._padded = np.pad(data, (layout.anchor, layout.width))
        clipped_offsets = offsets.clip(0, len(data))
        invalid_counts = np.minimum(np.diff(clipped_offsets), layout.window - 1)
        valid_mask = np.ones(len(data), bool)
        valid_mask[
            concat_ranges(clipped_offsets[1:] - invalid_counts, invalid_counts)
        ] = False
        self._at, self._before, self._after, self.hashes = np.hstack(
            list(self._runs(valid_mask))
        )
        text_indices = np.searchsorted(offsets, self._at, "right") - 1
        self.rows, self.places = rows[text_indices], (
            self._at - offsets[text_indices]
        ).astype(np.int32)

    def suffixes(self, selection: np.ndarray) -> Suffixes:
        layout = self._layout
        contexts = sliding_window_view(self._padded, layout.width)[self._at[selection]]
        before = self._before[selection]
        after = self._after[selection]
        # Row i of this mask table keeps the last i bytes and zeroes the rest.
        masks = sliding_window_view(
            np.repeat(np.uint8([0, 255]), layout.width), layout.width
        )
        contexts &= masks[layout.width - layout.anchor + before]
        contexts &= ~masks[layout.width - layout.anchor - after]
        contexts.view("<u2")[:, 0], contexts.view("<u2")[:, 1] = before, after
        return Suffixes(layout, self.rows[selection], self.places[selection], contexts)

    def _runs(self, valid_mask: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each run's shared anchor position, byte counts before and after it, and hash."""
        layout = self._layout
        kgrams_per_window = layout.window - layout.lead + 1
        kgram_mask = np.uint64((1 << 8 * min(layout.lead, 8)) - 1)
        for start in range(0, len(valid_mask), _SLICE_SIZE):
            valid = valid_mask[start : start + _SLICE_SIZE]
            num_kgrams = len(valid) + kgrams_per_window - 1
            kgrams = np.ndarray(
                num_kgrams, "<u8", self._padded, layout.anchor + start, (1,)
            )
            kgram_hashes = (kgrams & kgram_mask) * _HASH_MULTIPLIER & ~_POSITION_MASK
            minimizers = _sliding_minimum(
                kgram_hashes | np.arange(num_kgrams, dtype=np.uint64), kgrams_per_window
            )
            changes = (minimizers[1:] != minimizers[:-1]) | (valid[1:] != valid[:-1])
            run_offsets = np.r_[0, np.flatnonzero(changes) + 1, len(valid)]
            is_valid_run = valid[run_offsets[:-1]]
            first = run_offsets[:-1][is_valid_run]
            last = run_offsets[1:][is_valid_run] - 1
            positions = (minimizers[first] & _POSITION_MASK).astype(np.int64)
            hashes = (minimizers[first] >> np.uint64(40)).astype(np.int64)
            yield np.array(
                [
                    start + positions,
                    positions - first,
                    last + layout.window - positions,
                    hashes,
                ]
            )


def multikey_quicksort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort byte rows, using 8-byte digits (Bentley and Sedgewick, 1997).

    Each partition is split three ways on its current digit, and only rows equal to the pivot
    advance to the next digit. All partitions at the same recursion depth are split together.
    """
    num_rows, width = keys.shape
    padded = (
        np.pad(keys, ((0, 0), (0, -width % 8)))
        if width % 8
        else np.ascontiguousarray(keys)
    )
    digits = padded.view(">u8").T.astype(np.uint64, order="C").ravel()
    rng = np.random.default_rng(0)
    order = np.arange(num_rows)
    # A cursor indexes its row's current digit. A partition is a run of cursors with an output offset.
    cursors = order.copy()
    starts = np.array([0])
    sizes = np.array([num_rows])
    while len(cursors):
        offsets, current = lengths_to_offsets(sizes)[:-1], digits.take(cursors)
        a, b, c = current[
            offsets + (rng.random((3, len(sizes))) * sizes).astype(np.int64)
        ]
        pivots = np.repeat(
            np.maximum(np.minimum(a, b), np.minimum(np.maximum(a, b), c)), sizes
        )
        less, equal, greater = current < pivots, current == pivots, current > pivots
        num_less, num_greater = (
            np.add.reduceat(mask, offsets, dtype=np.int64) for mask in (less, greater)
        )
        cursors = np.concatenate(
            [
                cursors.compress(less),
                cursors.compress(equal) + num_rows,
                cursors.compress(greater),
            ]
        )
        starts = np.concatenate(
            [starts, starts + num_less, starts + sizes - num_greater]
        )
        sizes = np.concatenate([num_less, sizes - num_less - num_greater, num_greater])
        exhausted = cursors.take(lengths_to_offsets(sizes)[:-1], mode="clip") >= len(
            digits
        )
        done = (sizes <= 1) | exhausted
        is_sorted = np.repeat(done, sizes)
        order[concat_ranges(starts[done], sizes[done])] = (
            cursors.compress(is_sorted) % num_rows
        )
        cursors = cursors.compress(~is_sorted)
        starts = starts[~done]
        sizes = sizes[~done]
    return order


def equal_run_offsets(sorted_rows: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal byte rows."""
    strings = _as_byte_strings(sorted_rows)
    return np.r_[0, np.flatnonzero(strings[1:] != strings[:-1]) + 1, len(strings)]


def longest_common_prefixes(sorted_rows: np.ndarray) -> np.ndarray:
    """Return the length of the longest prefix each sorted byte row shares with any other row."""
    differs = np.pad(
        sorted_rows[1:] != sorted_rows[:-1], ((1, 1), (0, 1)), constant_values=True
    )
    prefix_lengths = differs.argmax(axis=1)
    return np.maximum(prefix_lengths[:-1], prefix_lengths[1:])


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _as_byte_strings(rows: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel()


def _align_to_8_bytes(length: int) -> int:
    return length + -length % 8
