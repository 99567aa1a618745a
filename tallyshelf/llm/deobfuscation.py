"""Deobfuscate words such as ``1d10t``, ``i d i o t`` or ``idiooot``.

Each input character has several candidate decodings: itself, a lookalike letter, a word break, or
a deletion. A noisy channel model assigns a cost to each candidate, and a character n-gram model of
the corpus scores the resulting text. The Viterbi algorithm finds the lowest-cost path through that
lattice, vectorized over all distinct, potentially obfuscated segments in a batch.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyshelf.llm.arrays import (
    to_binary_array,
    lengths_to_bounds,
    byte_lookup_table,
    chunked_udf,
    chunk_slices,
    flatten_bytes,
    to_list_array,
    numbers,
    row_indices,
    concat_ranges,
    row_sums,
    run_bounds,
)
from tallyshelf.llm.words import WHITE_SPACE, Words, split_at_boundaries, split_words

# Leetspeak digits and symbols mapped to the letters they replace. An asterisk masks a vowel.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "(": "c",
    "*": "aeiou",
    "+": "t",
    "@": "a",
    "|": "il",
}
# Noisy channel costs, in nats.
LOOKALIKE_COST = 2.5
SUSPECT_BREAK_COST = 9.0
SPACING_COST = 0.3
JOINING_COST = 8.0
DOUBLING_COST = 9.0
ELONGATION_COST = 0.5
# Prune paths whose cost exceeds the best path's by more than this.
BEAM_THRESHOLD = 14.0

# Characters are encoded as 5-bit symbols: a word break, a to z, and five buckets for other letters.
SYMBOL_BITS, ORDER = 5, 4
NUM_CONTEXTS = 1 << SYMBOL_BITS * (ORDER - 1)
BREAK, NOTHING = ord(" "), 0
# Longer runs without whitespace are decoded in segments of about this many bytes.
MAX_SEGMENT_LENGTH = 256

_CLOSING_PUNCTUATION = ".,;:?"


@dataclass(frozen=True)
class CharacterModel:
    """Word-internal 4-gram model, where ``costs[context, symbol]`` is -log P(symbol | context)."""

    costs: np.ndarray

    @classmethod
    def fit(cls, documents: DataFrame) -> "CharacterModel":
        """Fit on the alphabetic words in ``text``. Collects at most 2**20 counts to the driver."""
        texts = documents.select(F.make_valid_utf8("text").alias("text"))
        partial_counts = texts.mapInArrow(_count_ngrams, "gram long, uses double")
        totals = (
            partial_counts.groupBy("gram").agg(F.sum("uses").alias("uses")).toArrow()
        )
        counts = np.zeros(NUM_CONTEXTS << SYMBOL_BITS)
        counts[numbers(totals["gram"])] = numbers(totals["uses"])
        return cls.from_counts(counts)

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "CharacterModel":
        """Build a model from n-gram counts using Witten-Bell interpolation."""
        num_symbols = 1 << SYMBOL_BITS
        probs = np.full((1, num_symbols), 1 / num_symbols)
        for length in range(ORDER):
            observed = counts.reshape(-1, num_symbols**length, num_symbols).sum(axis=0)
            num_types = np.maximum(np.count_nonzero(observed, axis=1, keepdims=True), 1)
            backoff = np.tile(probs, (len(observed) // len(probs), 1))
            estimate = (observed + num_types * backoff) / (
                observed.sum(axis=1, keepdims=True) + num_types
            )
            # Reserve probability mass for unseen words, regardless of corpus size.
            probs = 0.95 * estimate + 0.05 * backoff
        return cls(-np.log(probs).astype(np.float32))

    def restored_text(self, text: Column | str) -> Column:
        """Return the deobfuscated words, lowercased and joined by single spaces; empty for null."""

        def restore_text(texts: pa.Array) -> pa.Array:
            words = self.restore(texts)
            tokens = words.vocabulary.cast(pa.string()).take(words.uses)
            return pc.binary_join(to_list_array(tokens, words.bounds), " ")

        return chunked_udf(restore_text, "string")(F.make_valid_utf8(text))

    def restore(self, texts: pa.Array) -> Words:
        """Return the deobfuscated words of each text."""
        segments = _split_segments(texts)
        vocabulary = segments.vocabulary
        characters, bounds = _to_code_points(vocabulary)
        is_triple = (characters == np.roll(characters, 1)) & (
            characters == np.roll(characters, 2)
        )
        is_elongated = row_sums(
            is_triple & (concat_ranges(0, np.diff(bounds)) >= 2), bounds
        )
        # Skip decoding for alphabetic words in which no letter occurs three times in a row.
        needs_decoding = is_elongated | ~numbers(pc.utf8_is_alpha(vocabulary))
        decoded = self._decode(*_to_code_points(vocabulary.filter(needs_decoding)))
        words = split_words(pc.replace_with_mask(vocabulary, needs_decoding, decoded))
        return Words(words.vocabulary, *segments.expand(words.uses, words.bounds))

    def _decode(self, characters: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """Return the lowest-cost decoding of each row of code points."""
        num_rows = len(bounds) - 1
        characters = np.insert(characters, bounds[1:], BREAK)
        bounds = bounds + np.arange(num_rows + 1)
        candidates, channel_costs, edge_bounds = _build_lattice(characters, bounds)
        symbols = _to_symbols(candidates)

        row = np.arange(num_rows)
        context = np.zeros(num_rows, np.int64)
        cost = np.zeros(num_rows)
        backpointers = []
        for position in range(np.diff(bounds).max(initial=0)):
            active = np.flatnonzero(bounds[row] + position < bounds[row + 1])
            char_index = bounds[row[active]] + position
            counts = edge_bounds[char_index + 1] - edge_bounds[char_index]
            parent = np.repeat(active, counts)
            edge = concat_ranges(edge_bounds[char_index], counts)
            row = row[parent]
            prev_context = context[parent]
            symbol = symbols[edge]
            is_epsilon = (candidates[edge] == NOTHING) | (
                (symbol == 0) & (prev_context == 0)
            )
            model_cost = np.where(is_epsilon, 0, self.costs[prev_context, symbol])
            cost = cost[parent] + channel_costs[edge] + model_cost
            context = np.where(
                symbol == 0, 0, (prev_context << SYMBOL_BITS | symbol) % NUM_CONTEXTS
            )
            context = np.where(is_epsilon, prev_context, context)
            best = _prune_beam(row, context, cost)
            row = row[best]
            context = context[best]
            cost = cost[best]
            backpointers.append((row, parent[best], edge[best]))

        # Every row ends in a word break, so it has exactly one path to backtrack.
        decoded = np.empty(len(characters), np.uint32)
        path = np.empty(0, np.int64)
        for position, (row, parent, edge) in reversed(list(enumerate(backpointers))):
            path = np.append(
                path, np.flatnonzero(bounds[row] + position + 1 == bounds[row + 1])
            )
            decoded[bounds[row[path]] + position] = candidates[edge[path]]
            path = parent[path]
        sizes = np.searchsorted([1, 0x80, 0x800, 0x10000], decoded, side="right")
        utf8 = (
            decoded[decoded != NOTHING]
            .astype("<u4")
            .tobytes()
            .decode("utf-32-le")
            .encode()
        )
        restored = to_binary_array(
            np.frombuffer(utf8, np.uint8), lengths_to_bounds(sizes)[bounds]
        )
        return restored.cast(pa.string())


def _prune_beam(row: np.ndarray, context: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Return the index of the lowest-cost path per (row, context), if it is within the beam."""
    bounds = run_bounds(row)
    limit = (
        np.repeat(np.minimum.reduceat(cost, bounds[:-1]), np.diff(bounds))
        + BEAM_THRESHOLD
    )
    in_beam = np.flatnonzero(cost <= limit)
    state = row[in_beam] * NUM_CONTEXTS + context[in_beam]
    order = np.lexsort((cost[in_beam], state))
    return in_beam[order[run_bounds(state[order])[:-1]]]


def _build_lattice(
    characters: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return all candidate decodings, their channel costs, and their bounds per character."""

    def lag(flags: np.ndarray, distance: int = 1) -> np.ndarray:
        return np.roll(flags, distance) & (position >= distance)

    def lead(flags: np.ndarray, distance: int = 1) -> np.ndarray:
        return np.roll(flags & (position >= distance), -distance)

    def add_edges(
        mask: np.ndarray, candidate: np.ndarray | int, cost: np.ndarray | float
    ) -> None:
        indices = np.flatnonzero(mask)
        edges.append(
            [
                indices,
                *(np.broadcast_to(x, len(mask))[indices] for x in (candidate, cost)),
            ]
        )

    position = concat_ranges(0, np.diff(bounds))
    edges = []
    distinct, inverse = np.unique(characters, return_inverse=True)
    is_letter = np.array([chr(code).isalpha() for code in distinct.tolist()], bool)[
        inverse
    ]
    is_lookalike = np.isin(distinct, [ord(char) for char in LOOKALIKES])[inverse]
    is_word_char = is_letter | is_lookalike
    is_repeat = (characters == np.roll(characters, 1)) & (position > 0)
    is_elongated = lag(is_repeat) | lead(is_repeat)
    is_inner = lag(is_word_char) & lead(is_word_char)
    is_single = ~is_repeat & ~lead(is_repeat)
    is_punct = np.isin(characters, list(b"!(*"))
    between_singles = (
        ~lag(is_letter, 2) & ~lead(is_letter, 2) & ~lag(is_lookalike & ~is_punct, 2)
    )
    is_spacer = is_inner & between_singles & (~is_lookalike | (characters == ord("*")))
    # A non-letter is a zero-cost word break unless it is likely a lookalike or letter spacing.
    has_letters = np.repeat(row_sums(is_letter, bounds), np.diff(bounds))
    is_suspect = has_letters & (
        is_spacer | (is_lookalike & is_single & (is_inner | ~is_punct))
    )

    add_edges(is_letter, characters, 0.0)
    add_edges(~is_letter, BREAK, np.where(is_suspect, SUSPECT_BREAK_COST, 0.0))
    for char, letters in LOOKALIKES.items():
        for letter in letters:
            add_edges(characters == ord(char), ord(letter), LOOKALIKE_COST)
    add_edges(
        is_word_char & is_repeat,
        NOTHING,
        np.where(is_elongated, ELONGATION_COST, DOUBLING_COST),
    )
    add_edges(
        ~is_letter & is_inner & is_single,
        NOTHING,
        np.where(is_spacer, SPACING_COST, JOINING_COST),
    )

    indices, candidates, costs = map(np.concatenate, zip(*edges))
    order = np.argsort(indices, kind="stable")
    return (
        candidates[order],
        costs[order],
        lengths_to_bounds(np.bincount(indices, minlength=len(characters))),
    )


def _split_segments(texts: pa.Array) -> Words:
    """Split on whitespace and lowercase, keeping runs of 3+ single characters in one segment."""
    data, bounds = flatten_bytes(texts)
    is_space = WHITE_SPACE[data]
    is_char_start = (data & 0xC0) != 0x80
    is_text_start = np.zeros(len(data) + 1, bool)
    is_text_start[bounds] = True
    is_boundary = (np.roll(is_space, 1) & ~is_space) | is_text_start[:-1]
    starts = np.flatnonzero(is_boundary)

    next_pos = starts + np.searchsorted(
        [0, 0x80, 0xE0, 0xF0], data[starts], side="right"
    )
    is_end = is_text_start | np.append(is_space, True)
    is_closing = byte_lookup_table(f"{_CLOSING_PUNCTUATION}!".encode())[
        data.take(next_pos, mode="clip")
    ]
    is_single_char = is_end[next_pos] | (
        is_closing & is_end.take(next_pos + 1, mode="clip")
    )
    extends_run = is_single_char & np.roll(is_end[next_pos], 1) & ~is_text_start[starts]
    is_boundary[
        starts[extends_run & (np.roll(extends_run, 1) | np.roll(extends_run, -1))]
    ] = False

    starts = np.flatnonzero(is_boundary)
    num_splits = (np.diff(starts, append=len(data)) - 1) // MAX_SEGMENT_LENGTH
    split_points = (
        np.repeat(starts, num_splits)
        + concat_ranges(1, num_splits) * MAX_SEGMENT_LENGTH
    )
    for _ in range(3):
        split_points -= ~is_char_start[split_points]
    is_boundary[split_points] = True
    segments = split_at_boundaries(data, bounds, is_boundary)
    lowered = pc.utf8_lower(segments.vocabulary.cast(pa.string()))
    encoded = pc.ascii_trim(
        lowered, string.whitespace + _CLOSING_PUNCTUATION
    ).dictionary_encode()
    return Words(
        encoded.dictionary, numbers(encoded.indices)[segments.uses], segments.bounds
    )


def _to_code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    utf32 = flatten_bytes(strings)[0].tobytes().decode().encode("utf-32-le")
    return np.frombuffer(utf32, "<u4").astype(np.int32), lengths_to_bounds(
        numbers(pc.utf8_length(strings))
    )


def _to_symbols(characters: np.ndarray) -> np.ndarray:
    ascii_symbols = np.where(characters > BREAK, characters - (ord("a") - 1), 0)
    return np.where(characters > 0x7F, 27 + characters % 5, ascii_symbols)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(NUM_CONTEXTS << SYMBOL_BITS)
    for batch in batches:
        for chunk in chunk_slices(batch["text"]):
            segments = _split_segments(batch["text"][chunk])
            is_alpha = numbers(pc.utf8_is_alpha(segments.vocabulary))
            word_counts = np.bincount(segments.uses, minlength=len(is_alpha))[is_alpha]
            characters, bounds = _to_code_points(segments.vocabulary.filter(is_alpha))
            symbols = np.insert(_to_symbols(characters), bounds[1:], 0)
            bounds = bounds + np.arange(len(bounds))
            ngrams = sum(
                np.roll(symbols, lag) << SYMBOL_BITS * lag for lag in range(ORDER)
            )
            # Truncate each context so it does not extend into the previous word.
            ngram_lengths = np.minimum(concat_ranges(1, np.diff(bounds)), ORDER)
            ngrams = ngrams & ((1 << SYMBOL_BITS * ngram_lengths) - 1)
            np.add.at(counts, ngrams, word_counts[row_indices(bounds)].astype(float))
    observed = np.flatnonzero(counts)
    yield pa.record_batch({"gram": observed, "uses": counts[observed]})
