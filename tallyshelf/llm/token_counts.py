"""Count greedy WordPiece tokens in linear time, without materializing the tokens.

The automaton is LinMaxMatch from Song et al., "Fast WordPiece Tokenization", EMNLP 2021. It is a
vocabulary trie in which each node stores a failure link, followed when the next byte has no edge,
and the number of pieces completed by following it. Matching never backtracks over the input.
"""

import string
from collections import deque
from collections.abc import Iterable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tallyshelf.llm.arrays import byte_lookup_table, chunked_udf, flatten_bytes
from tallyshelf.llm.words import split_words

COUNT_COLUMNS = ("n_words", "n_tokens", "n_unknown")
# Trie roots for word-initial and continuation pieces, and the dead state for unmatched words.
FIRST, LATER, DEAD = 0, 1, 2
# With fewer words remaining than this, a scalar loop is faster than vectorized steps.
MIN_LANES = 16

_PUNCTUATION = byte_lookup_table(string.punctuation.encode())


def count_tokens(documents: DataFrame, automaton: "PieceAutomaton") -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_tokens`` and ``n_unknown`` for each row's full ``text``.

    Words are split on ASCII whitespace, and each ASCII punctuation mark is its own word. Each word
    is tokenized by greedy longest-match-first. If matching fails, the word is unknown and counts
    as one token. There is no limit on word length.

    Null or empty text gives zero counts. Rows are counted independently, including duplicates and
    rows with a null ``doc_id``. Other columns are ignored, empty input returns no rows, and no
    shuffle is needed.
    """

    def count_pieces(texts: pa.Array) -> pa.Array:
        words = split_words(texts, also_cut=_punctuation_boundaries)
        piece_counts = automaton.piece_counts(words.vocabulary)
        is_unknown = (piece_counts == 0).astype(np.int64)
        counts = [
            words.counts,
            words.totals(piece_counts + is_unknown),
            words.totals(is_unknown),
        ]
        return pa.StructArray.from_arrays(counts, COUNT_COLUMNS)

    count_udf = chunked_udf(
        count_pieces, ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    )
    return documents.select("doc_id", count_udf("text").alias("counts")).select(
        "doc_id", "counts.*"
    )


class PieceAutomaton:
    """Longest-match automaton over word-initial and continuation pieces."""

    def __init__(
        self, initial_pieces: Iterable[str], continuation_pieces: Iterable[str]
    ):
        children: list[dict[int, int]] = [{}, {}, {}]
        terminal_nodes = set()
        for root, pieces in ((FIRST, initial_pieces), (LATER, continuation_pieces)):
            for piece in pieces:
                node = root
                for byte in piece.encode():
                    node = children[node].setdefault(byte, len(children))
                    if node == len(children):
                        children.append({})
                terminal_nodes.add(node)

        links = [DEAD] * len(children)
        pops = [0] * len(children)
        queue = deque([FIRST, LATER])
        while queue:
            parent = queue.popleft()
            for byte, node in children[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    links[node], pops[node] = LATER, 1
                    continue
                fallback, pops[node] = links[parent], pops[parent]
                while fallback != DEAD and byte not in children[fallback]:
                    fallback, pops[node] = links[fallback], pops[node] + pops[fallback]
                links[node] = children[fallback].get(byte, DEAD)

        self._links = np.array(links)
        self._pops = np.array(pops)
        edges = {
            src << 8 | byte: dst
            for src, outgoing in enumerate(children)
            for byte, dst in outgoing.items()
        }
        self._edges = pd.Index(list(edges), dtype=np.int64)
        self._targets = np.array([*edges.values(), DEAD])

    @classmethod
    def from_word_pieces(
        cls, vocabulary: Iterable[str], prefix: str = "##"
    ) -> "PieceAutomaton":
        """Build from a WordPiece vocabulary whose continuation pieces start with ``prefix``."""
        pieces = list(vocabulary)
        continuations = [
            piece.removeprefix(prefix) for piece in pieces if piece.startswith(prefix)
        ]
        return cls(
            [piece for piece in pieces if not piece.startswith(prefix)], continuations
        )

    @classmethod
    def from_sentencepiece(cls, path: str) -> "PieceAutomaton":
        """Build from a SentencePiece model's text pieces. Single characters match anywhere."""
        model = SentencePieceProcessor(model_file=path)
        pieces = [
            model.id_to_piece(piece_id)
            for piece_id in range(len(model))
            if not (
                model.is_control(piece_id)
                or model.is_unknown(piece_id)
                or model.is_byte(piece_id)
            )
        ]
        initial = [piece[1:] for piece in pieces if piece.startswith("▁")]
        continuations = [piece for piece in pieces if not piece.startswith("▁")]
        return cls(
            initial + [piece for piece in continuations if len(piece) == 1],
            continuations,
        )

    def piece_counts(self, words: pa.Array) -> np.ndarray:
        """Return the number of pieces in each non-empty word, or 0 for an unknown word.

        Matching is vectorized: at each step, every word follows an edge or its failure link.
        """
        data, bounds = flatten_bytes(words)
        data = np.append(data, np.uint8(0))
        counts = np.zeros(len(words), np.int64)
        word_ids, pos, end = np.arange(len(words)), bounds[:-1], bounds[1:]
        node, n_pieces = np.full(len(words), FIRST), np.zeros(len(words), np.int64)
        while len(word_ids) >= MIN_LANES:
            edge = self._edges.get_indexer(node << 8 | data[pos])
            has_edge = (edge >= 0) & (pos < end)
            n_pieces = n_pieces + np.where(has_edge, 0, self._pops[node])
            node = np.where(has_edge, self._targets[edge], self._links[node])
            pos = pos + has_edge
            done = (node == LATER) & (pos == end)
            counts[word_ids[done]] = n_pieces[done]
            active = np.flatnonzero(~done & (node != DEAD))
            word_ids, pos, end, node, n_pieces = (
                arr[active] for arr in (word_ids, pos, end, node, n_pieces)
            )
        for i, word_id in enumerate(word_ids):
            counts[word_id] = self._finish(data[pos[i] : end[i]], node[i], n_pieces[i])
        return counts

    def _finish(self, remaining: np.ndarray, node: int, n_pieces: int) -> int:
        for byte in remaining.tobytes():
            while node << 8 | byte not in self._edges:
                if node == DEAD:
                    return 0
                node, n_pieces = self._links[node], n_pieces + self._pops[node]
            node = self._targets[self._edges.get_loc(node << 8 | byte)]
        while node not in (LATER, DEAD):
            node, n_pieces = self._links[node], n_pieces + self._pops[node]
        return n_pieces if node == LATER else 0


def _punctuation_boundaries(data: np.ndarray) -> np.ndarray:
    is_punctuation = _PUNCTUATION[data]
    return is_punctuation | np.roll(is_punctuation, 1)
