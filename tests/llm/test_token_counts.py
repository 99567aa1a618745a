import re
import string

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tallyshelf.llm.queries import word_piece_counts
from tallyshelf.llm.token_counts import PieceAutomaton, count_tokens
from tallyshelf.llm.tokenizer import tokenizer_file
from tests.llm.odd_rows import EDGE_CASE_DOCUMENTS
from tests.support.compare import assert_rows, get_executed_plan

ESCAPED_PUNCTUATION = re.escape(string.punctuation)


def count_greedy_wordpieces(
    word: str, prefixes: set[str], continuations: set[str]
) -> int:
    """Count pieces using greedy longest-match-first search. Return 0 if tokenization fails."""
    pos = count = 0
    while pos < len(word):
        ends = range(min(pos + 20, len(word)), pos, -1)
        pos = next(
            (
                end
                for end in ends
                if word[pos:end] in (continuations if pos else prefixes)
            ),
            None,
        )
        if pos is None:
            return 0
        count += 1
    return count


def reference_token_counts(
    text: str | None, prefixes: set[str], continuations: set[str]
) -> tuple[int, int, int]:
    words = re.findall(
        rf"[{ESCAPED_PUNCTUATION}]|[^{ESCAPED_PUNCTUATION} \t-\r]+", text or ""
    )
    piece_counts = [
        count_greedy_wordpieces(word, prefixes, continuations) for word in words
    ]
    return len(words), sum(piece_counts) + piece_counts.count(0), piece_counts.count(0)


wordpiece_sets = st.sets(st.text("abé", min_size=1, max_size=5), max_size=25)


@settings(deadline=None, max_examples=300)
@given(
    wordpiece_sets,
    wordpiece_sets,
    st.lists(st.text("abé", min_size=1, max_size=12)),
    st.sampled_from([1, 20]),
)
def test_automaton_counts_match_greedy_search(prefixes, continuations, words, repeats):
    counts = PieceAutomaton(prefixes, continuations).piece_counts(
        pa.array(words * repeats, pa.string())
    )
    assert (
        counts.tolist()
        == [count_greedy_wordpieces(word, prefixes, continuations) for word in words]
        * repeats
    )


def test_long_failed_match_emits_multiple_pieces():
    automaton = PieceAutomaton.from_word_pieces(
        ["a", "abcdx", "##b", "##c", "##cdy", "##dz"]
    )
    assert automaton.piece_counts(pa.array(["abcdz", "abcdx", "abcd"])).tolist() == [
        4,
        1,
        0,
    ]


def test_counts_tokens_for_edge_case_and_empty_inputs(odd_documents, no_documents):
    prefixes = {*string.printable, "the", "xx"}
    continuations = {*string.printable, "é", "xxx"}
    automaton = PieceAutomaton(prefixes, continuations)
    expected = [
        (doc_id, *reference_token_counts(text, prefixes, continuations))
        for doc_id, text, _ in EDGE_CASE_DOCUMENTS
    ]
    assert_rows(count_tokens(odd_documents, automaton), expected)
    assert_rows(count_tokens(no_documents, automaton), [])


def test_corpus_tokens_are_counted_without_shuffle(spark, corpus, corpus_dir):
    model = SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    vocabulary = {model.id_to_piece(piece_id) for piece_id in range(len(model))}
    continuations = {piece for piece in vocabulary if piece[0] != "▁"}
    prefixes = {piece[1:] for piece in vocabulary - continuations} | {
        piece for piece in continuations if len(piece) == 1
    }
    counts_df = word_piece_counts(spark, corpus_dir)
    rows = corpus.collect()
    assert_rows(
        counts_df,
        [
            (row.doc_id, *reference_token_counts(row.text, prefixes, continuations))
            for row in rows
        ],
    )
    assert "Exchange" not in get_executed_plan(counts_df)
