"""Tokenization with dictionary encoding, so each distinct word is processed only once."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyshelf.llm.arrays import (
    to_binary_array,
    lengths_to_bounds,
    byte_lookup_table,
    flatten_bytes,
    mix64,
    numbers,
    concat_ranges,
    row_sums,
)

WHITE_SPACE = byte_lookup_table(b" \t\n\v\f\r")
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


class Words(NamedTuple):
    """Dictionary-encoded texts: ``uses`` indexes ``vocabulary``; ``bounds`` holds text offsets."""

    vocabulary: pa.Array
    uses: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values``, one per vocabulary entry, over the words of each text."""
        return row_sums(word_values[self.uses], self.bounds)

    def expand(
        self, values: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Replace each word with its row of ``values``; return the result and new text bounds."""
        lengths = np.diff(bounds)[self.uses]
        return (
            values[concat_ranges(bounds[self.uses], lengths)],
            lengths_to_bounds(lengths)[self.bounds],
        )

    def filter(self, mask: np.ndarray) -> "Words":
        """Return the texts selected by ``mask``, dropping unused words from the vocabulary."""
        word_ids, indices = np.unique(
            self.uses[np.repeat(mask, self.counts)], return_inverse=True
        )
        return Words(
            self.vocabulary.take(word_ids),
            indices,
            lengths_to_bounds(self.counts[mask]),
        )


def split_at_boundaries(
    data: np.ndarray, bounds: np.ndarray, is_word_start: np.ndarray
) -> Words:
    """Split texts before each byte flagged in ``is_word_start``, without dropping any bytes."""
    is_boundary = np.append(is_word_start, True)
    is_boundary[bounds] = True
    word_bounds = np.flatnonzero(is_boundary)
    encoded = to_binary_array(data, word_bounds).dictionary_encode()
    return Words(
        encoded.dictionary,
        numbers(encoded.indices),
        np.searchsorted(word_bounds, bounds),
    )


def split_words(
    texts: pa.Array,
    separators: np.ndarray = WHITE_SPACE,
    also_cut: Callable[[np.ndarray], np.ndarray] | None = None,
) -> Words:
    """Tokenize texts on ``separators``. ``also_cut`` flags additional bytes that start a word."""
    data, bounds = flatten_bytes(texts)
    is_separator = separators[data]
    is_word_start = np.roll(is_separator, 1)
    if also_cut:
        is_word_start |= also_cut(data)
    in_word = ~is_separator
    return split_at_boundaries(
        data[in_word],
        bounds - np.flatnonzero(is_separator).searchsorted(bounds),
        is_word_start[in_word],
    )


def prefix_hashes(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every prefix of each word, along with the per-word bounds."""
    byte_hashes, bounds = _byte_hashes(words)
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(byte_hashes)])
    return (
        prefix_sums[1:] - np.repeat(prefix_sums[bounds[:-1]], np.diff(bounds)),
        bounds,
    )


def word_hashes(words: pa.Array) -> np.ndarray:
    return mix64(row_sums(*_byte_hashes(words)))


def _byte_hashes(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = flatten_bytes(words)
    return mix64(concat_ranges(0, np.diff(bounds)) << 8 | data), bounds
