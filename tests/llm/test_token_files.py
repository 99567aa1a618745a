import heapq
import itertools
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from tallyshelf.llm.arrays import lengths_to_bounds
from tallyshelf.llm.huffman import HuffmanCode, code_lengths
from tallyshelf.llm.queries import token_file_digests
from tallyshelf.llm.token_files import read_token_files, write_token_files
from tallyshelf.llm.tokenizer import TextEncoder, tokenizer_file
from tests.llm.odd_rows import EDGE_CASE_DOCUMENTS, reference_token_ids
from tests.support.compare import assert_rows

FRAGMENTS = [*"ab Z9.,!'\n\t\r\x1c\x85  　́éЖΣİ🙂<≠", "  ", "'s", "'ll", " the"]


@pytest.fixture(scope="module")
def encoder(spark):
    return TextEncoder(spark, tokenizer_file("word_bpe_49k.json"), end_id=1)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_per_word_encoding_matches_full_text_encoding(spark, name):
    rng = np.random.default_rng(0)
    texts = ["".join(rng.choice(FRAGMENTS, size % 25)) for size in range(20_000)]
    texts += [text for _, text, _ in EDGE_CASE_DOCUMENTS]
    encoder = TextEncoder(spark, tokenizer_file(name), end_id=0)
    expected = reference_token_ids(name, texts, 0)
    for _ in ("cold", "remembered"):
        encoded = encoder.encode(pa.array(texts)).to_pylist()
        assert [
            np.frombuffer(ids, encoder.dtype).tolist() for ids in encoded
        ] == expected


def test_encoder_uses_full_text_when_tokens_span_words(spark, tmp_path):
    vocabulary = {"a": 0, " ": 1, "a ": 2, "a a": 70_000}
    Tokenizer(models.BPE(vocabulary, [("a", " "), ("a ", "a")])).save(
        f"{tmp_path}/spans.json"
    )
    encoder = TextEncoder(spark, f"{tmp_path}/spans.json", end_id=5)
    (encoded,) = encoder.encode(pa.array(["a a"])).to_pylist()
    assert np.frombuffer(encoded, "<u4").tolist() == [70_000, 5]


@settings(deadline=None)
@given(st.lists(st.integers(1, 10**6), min_size=2, max_size=6), st.integers(3, 4))
def test_length_limited_code_is_optimal(counts, max_bits):
    lengths = code_lengths(np.array(counts), max_bits)
    candidates = np.array(
        list(itertools.product(range(1, max_bits + 1), repeat=len(counts)))
    )
    decodable = candidates[(0.5**candidates).sum(axis=1) <= 1]
    assert lengths.max() <= max_bits and (0.5**lengths).sum() == 1
    assert np.dot(lengths, counts) == (decodable @ counts).min()


def test_large_length_limit_matches_unconstrained_huffman_cost():
    counts = np.random.default_rng(1).integers(0, 1000, 3000)
    heap = sorted(counts[counts > 0].tolist())
    cost = 0
    while len(heap) > 1:
        merged = heapq.heappop(heap) + heapq.heappop(heap)
        heapq.heappush(heap, merged)
        cost += merged
    assert np.dot(code_lengths(counts, 24), counts) == cost
    with pytest.raises(ValueError, match="no code"):
        code_lengths(counts, 11)


def test_codes_are_canonical_and_blocks_decode_independently():
    code = HuffmanCode(np.array([2, 1, 0, 3, 3], np.uint8), block_tokens=2)
    payload, checkpoints = code.encode(np.array([0, 1, 3, 4]), lengths_to_bounds([4]))
    assert payload.to_pylist() == [bytes([0b10_0_110_11, 0b1_0000000])]
    assert checkpoints.to_pylist() == [[0, 3]]
    assert code.decode(payload, pa.array([[3]]), lengths_to_bounds([2])).tolist() == [
        3,
        4,
    ]


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 39), max_size=70), min_size=1), st.integers(1, 9)
)
def test_huffman_round_trip_preserves_token_ids(rows, block_tokens):
    code = HuffmanCode(code_lengths(2 ** np.arange(40), 17), block_tokens)
    ids = np.array(sum(rows, []), int)
    bounds = lengths_to_bounds([len(row) for row in rows])
    assert code.decode(*code.encode(ids, bounds), bounds).tolist() == ids.tolist()


def test_edge_case_documents_are_written_in_order_across_files(
    spark, tmp_path, odd_documents, encoder
):
    shuffled_df = odd_documents.repartition(3)
    write_token_files(
        shuffled_df, str(tmp_path), encoder, block_tokens=64, tokens_per_file=100_000
    )

    rows = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    token_ids = reference_token_ids(
        "word_bpe_49k.json", [text for _, text, _ in EDGE_CASE_DOCUMENTS], 1
    )
    actual = [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows]
    expected = [
        (doc_id, ids) for (doc_id, _, _), ids in zip(EDGE_CASE_DOCUMENTS, token_ids)
    ]
    assert sorted(map(repr, actual)) == sorted(map(repr, expected))
    assert [row.start for row in rows] == lengths_to_bounds(
        [len(ids) for _, ids in actual]
    )[:-1].tolist()

    files = sorted(Path(tmp_path, "tokens").glob("part-*"))
    stored_ids = [
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ]
    assert len(files) > 2
    assert (
        stored_ids
        == [row.doc_id for row in rows]
        == [None, None, *sorted(stored_ids[2:])]
    )


@pytest.mark.parametrize("kept", ["false", "doc_id = 3"])
def test_round_trip_with_zero_or_one_distinct_token(
    spark, tmp_path, odd_documents, encoder, kept
):
    write_token_files(odd_documents.filter(kept), str(tmp_path), encoder)
    expected = [] if kept == "false" else [(3, 0, 1, b"\x01\0\0\0")]
    assert_rows(read_token_files(spark, str(tmp_path)), expected)


def test_corpus_digests_match_reference(spark, corpus, corpus_dir):
    doc_ids, texts = zip(*corpus.select("doc_id", "text").orderBy("doc_id").collect())
    token_ids = reference_token_ids("word_bpe_49k.json", texts, 1)
    sizes = [len(ids) for ids in token_ids]
    checksums = [zlib.crc32(np.array(ids, "<u4")) for ids in token_ids]
    expected = zip(doc_ids, lengths_to_bounds(sizes).tolist(), sizes, checksums)
    assert_rows(token_file_digests(spark, corpus_dir), expected)
