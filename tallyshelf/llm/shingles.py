"""Convert texts to sets of word shingles and compute exact intersection sizes."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyshelf.llm.arrays import (
    lengths_to_bounds,
    mix64,
    row_indices,
    concat_ranges,
    row_sums,
    run_bounds,
)
from tallyshelf.llm.words import split_words, word_hashes

LOOKUP_BATCH_SIZE = 1 << 19


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct 64-bit hashes of each text's ``width``-word shingles, and row bounds.

    ASCII letters are lowercased. A text with fewer than ``width`` words yields one shingle, and a
    text with no words yields an empty set.
    """
    words = split_words(pc.ascii_lower(texts))
    hashes = word_hashes(words.vocabulary)[words.uses]
    # Pad each text with zeros so that shingles do not cross text boundaries.
    padded = np.insert(hashes, np.repeat(words.bounds[1:], width), 0)
    rolling = np.zeros(len(padded) - width + 1, np.uint64)
    for offset in range(width):
        rolling *= np.uint64(0x9E3779B97F4A7C15)
        rolling += padded[offset : offset + len(rolling)]
    counts = np.minimum(words.counts, np.maximum(words.counts - width + 1, 1))
    shingles = mix64(
        rolling[
            concat_ranges(words.bounds[:-1] + width * np.arange(len(texts)), counts)
        ]
    )

    bounds = lengths_to_bounds(counts)
    for start, stop in pairwise(bounds.tolist()):
        shingles[start:stop].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[bounds] = True
    first_indices = np.flatnonzero(is_first)
    return shingles[first_indices[:-1]], np.searchsorted(first_indices, bounds)


class IntersectionCounter:
    """Compute exact intersection sizes for sets in the same contiguous run of ``groups``.

    Each set is delta-encoded against the elements present in a majority of its group's sets. This
    preserves pairwise symmetric differences and reduces near-duplicates to a few edits.
    """

    def __init__(self, elements: np.ndarray, bounds: np.ndarray, groups: np.ndarray):
        self._sizes = np.diff(bounds)
        group_sizes = np.diff(run_bounds(groups))
        set_to_group = np.repeat(np.arange(len(group_sizes)), group_sizes)
        set_ids = row_indices(bounds)
        # Dictionary-encode elements separately for each group, with codes ordered by group.
        self._span = len(elements) + 1
        keys = (
            set_to_group[set_ids] * self._span
            + np.unique(elements, return_inverse=True)[1]
        )
        unique_keys, codes, frequencies = np.unique(
            keys, return_inverse=True, return_counts=True
        )
        code_to_group = unique_keys // self._span
        majority_codes = np.flatnonzero(2 * frequencies > group_sizes[code_to_group])
        majority_bounds = np.searchsorted(
            code_to_group[majority_codes], np.arange(len(group_sizes) + 1)
        )

        counts = np.diff(majority_bounds)[set_to_group]
        baseline = majority_codes[concat_ranges(majority_bounds[set_to_group], counts)]
        baseline += row_indices(lengths_to_bounds(counts)) * self._span
        self._edits = np.setxor1d(
            set_ids * self._span + codes, baseline, assume_unique=True
        )
        self._bounds = np.searchsorted(self._edits, np.arange(len(bounds)) * self._span)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        edit_counts = np.diff(self._bounds)
        shared_edits = np.zeros(len(left), np.int64)
        for start, stop in pairwise(
            run_bounds(np.cumsum(edit_counts[left]) // LOOKUP_BATCH_SIZE)
        ):
            a, b = left[start:stop], right[start:stop]
            lookup_keys = self._edits[concat_ranges(self._bounds[a], edit_counts[a])]
            lookup_keys += np.repeat((b - a) * self._span, edit_counts[a])
            found = (
                self._edits.take(np.searchsorted(self._edits, lookup_keys), mode="clip")
                == lookup_keys
            )
            shared_edits[start:stop] = row_sums(
                found.astype(np.int64), lengths_to_bounds(edit_counts[a])
            )
        symmetric_diff_sizes = edit_counts[left] + edit_counts[right] - 2 * shared_edits
        return (self._sizes[left] + self._sizes[right] - symmetric_diff_sizes) // 2
