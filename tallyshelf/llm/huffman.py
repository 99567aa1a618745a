"""Canonical, length-limited Huffman coding of token ids, vectorized across documents."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from tallyshelf.llm.arrays import (
    to_binary_array,
    lengths_to_bounds,
    flatten_bytes,
    to_list_array,
    numbers,
    concat_ranges,
)

# A code plus its offset within a byte (up to seven bits) must fit in one 32-bit read.
MAX_CODE_BITS = 24


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Return optimal code lengths of at most ``max_bits``, with 0 for ids that never occur.

    Uses package-merge: Larmore and Hirschberg, "A fast algorithm for optimal length-limited
    Huffman codes", JACM 1990. When counts are tied, the larger id never gets the longer code.
    """
    rarest_first = np.argsort(counts, kind="stable")[np.count_nonzero(counts == 0) :]
    if not 1 <= max_bits <= MAX_CODE_BITS or len(rarest_first) > 1 << max_bits:
        raise ValueError(
            f"{len(rarest_first)} ids have no code of at most {max_bits} bits"
        )
    lengths = np.zeros(len(counts), np.uint8)
    if len(rarest_first) < 2:
        lengths[rarest_first] = 1
        return lengths

    leaves = counts[rarest_first]
    merged = counts[:0]
    levels = []
    for _ in range(max_bits):
        packages = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
        items = np.concatenate([leaves, packages])
        order = np.argsort(items, kind="stable")
        merged = items[order]
        levels.append(order < len(leaves))
    num_selected = 2 * len(leaves) - 2
    for is_leaf in reversed(levels):
        num_selected_leaves = np.count_nonzero(is_leaf[:num_selected])
        lengths[rarest_first[:num_selected_leaves]] += 1
        num_selected = 2 * (num_selected - num_selected_leaves)
    return lengths


@dataclass(frozen=True)
class HuffmanCode:
    """Canonical Huffman code, with codewords assigned in order of length, then id.

    Bits are packed MSB first. A checkpoint stores the bit offset of each block of
    ``block_tokens`` ids, so blocks can be decoded independently.
    """

    lengths: np.ndarray
    block_tokens: int

    def encode(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[pa.Array, pa.Array]:
        """Encode each row of ids, returning its byte-padded payload and its checkpoints."""
        counts = np.diff(bounds)
        bit_bounds = lengths_to_bounds(self.lengths[ids])
        byte_bounds = lengths_to_bounds((np.diff(bit_bounds[bounds]) + 7) // 8)
        row_starts = bit_bounds[bounds[:-1]]
        block_counts, block_starts = self._blocks(bounds)
        checkpoints = bit_bounds[block_starts] - np.repeat(row_starts, block_counts)

        offsets = bit_bounds[:-1] + np.repeat(8 * byte_bounds[:-1] - row_starts, counts)
        # Each element holds a 32-bit output word and the bits that overflow into the next word.
        buffer = np.zeros(byte_bounds[-1] // 4 + 2, np.uint64)
        np.add.at(
            buffer,
            offsets >> 5,
            self._top_aligned[ids] >> (offsets & 31).view(np.uint64),
        )
        words = (buffer >> np.uint64(32)).astype(np.uint32) | np.roll(
            buffer.astype(np.uint32), 1
        )
        payload = to_binary_array(words.astype(">u4").view(np.uint8), byte_bounds)
        return payload, to_list_array(checkpoints, lengths_to_bounds(block_counts))

    def decode(
        self, payload: pa.Array, checkpoints: pa.Array, bounds: np.ndarray
    ) -> np.ndarray:
        """Decode the output of ``encode``, reading one id from every block per step."""
        data, byte_bounds = flatten_bytes(payload)
        padded = np.concatenate([data, np.zeros(4, np.uint8)])
        windows = np.ndarray(len(data), ">u4", padded, strides=1).astype(np.uint32)
        block_counts, block_starts = self._blocks(bounds)
        sizes = np.diff(block_starts, append=bounds[-1])
        longest_first = np.argsort(-sizes, kind="stable")
        offsets = numbers(checkpoints.flatten()) + np.repeat(
            8 * byte_bounds[:-1], block_counts
        )
        offsets = offsets[longest_first]
        block_starts = block_starts[longest_first]
        active_counts = np.searchsorted(
            -sizes[longest_first], -np.arange(sizes.max(initial=0))
        )

        ids = np.empty(bounds[-1], np.uint32)
        table = self._table
        spare_bits = 32 - self._longest
        for step, count in enumerate(active_counts.tolist()):
            offsets = offsets[:count]
            patterns = windows[offsets >> 3] >> (spare_bits - (offsets & 7))
            entries = table[patterns & (len(table) - 1)]
            ids[block_starts[:count] + step] = entries >> 5
            offsets += entries & 31
        return ids

    def _blocks(self, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the number of blocks per row and the index of each block's first id."""
        counts = -(-np.diff(bounds) // self.block_tokens)
        return (
            counts,
            np.repeat(bounds[:-1], counts)
            + concat_ranges(0, counts) * self.block_tokens,
        )

    @cached_property
    def _longest(self) -> int:
        return int(self.lengths.max())

    @cached_property
    def _spans(self) -> tuple[np.ndarray, np.ndarray]:
        """The ids in canonical order, and the number of decoding table entries for each."""
        ids = np.argsort(self.lengths, kind="stable")[
            np.count_nonzero(self.lengths == 0) :
        ]
        return ids, 1 << (self._longest - self.lengths[ids].astype(np.int64))

    @cached_property
    def _top_aligned(self) -> np.ndarray:
        ids, spans = self._spans
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[ids] = lengths_to_bounds(spans)[:-1].astype(np.uint64) << np.uint64(
            64 - self._longest
        )
        return codes

    @cached_property
    def _table(self) -> np.ndarray:
        """Decoding table mapping each bit pattern to ``id << 5 | length`` of its leading code."""
        ids, spans = self._spans
        entries = (ids << 5 | self.lengths[ids]).astype(np.uint32)
        return np.resize(np.repeat(entries, spans), 1 << self._longest)
