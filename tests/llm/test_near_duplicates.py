import random
import re
import string
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyshelf.llm import documents
from tallyshelf.llm.arrays import lengths_to_bounds, mix64
from tallyshelf.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tallyshelf.llm.queries import near_duplicate_documents
from tallyshelf.llm.set_sketch import REGISTERS, estimate_jaccard, merge, sketch_sets
from tallyshelf.llm.shingles import IntersectionCounter
from tests.llm.odd_rows import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    make_document_table,
    make_text_table,
)
from tests.llm.plain_groups import find_connected_components
from tests.support.compare import assert_rows

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_shingles(text: str | None, width: int) -> set[tuple]:
    words = re.findall(r"[^ \t-\r]+", (text or "").translate(ASCII_LOWERCASE_TABLE))
    starts = range(max(len(words) - width + 1, 1)) if words else []
    return {tuple(words[start : start + width]) for start in starts}


def reference_duplicate_groups(
    ids: list[int], texts: list[str], width: int, threshold_pct: int
) -> list[tuple]:
    inverted_index = defaultdict(list)
    intersections = np.zeros((len(texts), len(texts)), int)
    shingle_sets = [reference_shingles(text, width) for text in texts]
    for row, shingles in enumerate(shingle_sets):
        for shingle in shingles:
            inverted_index[shingle].append(row)
    for rows in inverted_index.values():
        if len(rows) > 1:
            intersections[np.ix_(rows, rows)] += 1
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    adjacency = (intersections > 0) & (
        100 * intersections >= threshold_pct * (sizes[:, None] + sizes - intersections)
    )
    groups = zip(ids, sizes.tolist(), find_connected_components(ids, adjacency))
    return [
        (doc_id, size, group_id, doc_id == group_id)
        for doc_id, size, group_id in groups
    ]


def build_sketches(*sets: np.ndarray) -> np.ndarray:
    return sketch_sets(
        mix64(np.concatenate(sets)),
        lengths_to_bounds([len(members) for members in sets]),
    )


def test_merged_sketches_equal_sketch_of_union():
    first, second, empty = build_sketches(
        np.arange(3), np.arange(2, 5000), np.arange(0)
    )
    (union,) = build_sketches(np.arange(5000))
    assert (merge(first, second) == union).all() and not empty.any()


@pytest.mark.parametrize(
    "shared, only_a, only_b", [(17, 1, 2), (850, 150, 0), (100, 200, 100)]
)
def test_jaccard_estimate_is_unbiased_and_no_worse_than_minhash(shared, only_a, only_b):
    starts = np.arange(300) * 10_000
    a = build_sketches(*(start + np.arange(-only_a, shared) for start in starts))
    b = build_sketches(*(start + np.arange(shared + only_b) for start in starts))
    estimates = estimate_jaccard(a, b, shared + only_a, shared + only_b)
    exact_jaccard = shared / (shared + only_a + only_b)
    assert abs(estimates.mean() - exact_jaccard) < 0.01
    assert estimates.std() < 1.15 * np.sqrt(
        exact_jaccard * (1 - exact_jaccard) / REGISTERS
    )


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 2), st.sets(st.integers(0, 9))), min_size=1))
def test_intersection_counts_are_exact(rows):
    groups, sets = zip(*sorted(rows, key=lambda row: row[0]))
    elements = np.array([element for members in sets for element in members], np.uint64)
    counter = IntersectionCounter(
        elements,
        lengths_to_bounds([len(members) for members in sets]),
        np.array(groups),
    )
    left, right = np.nonzero(np.equal.outer(groups, groups))
    assert counter(left, right).tolist() == [
        len(sets[a] & sets[b]) for a, b in zip(left, right)
    ]


def test_corpus_groups_match_brute_force(spark, corpus, corpus_dir):
    ids, texts = zip(*corpus.select("doc_id", "text").collect())
    assert_rows(
        near_duplicate_documents(spark, corpus_dir),
        reference_duplicate_groups(ids, texts, 3, 85),
    )


@pytest.mark.parametrize("block_bytes", [20_000, 1 << 21])
def test_clusters_and_chains_near_threshold_match_brute_force(
    spark, monkeypatch, block_bytes
):
    monkeypatch.setattr(documents, "MAX_BROADCAST_KEYS", block_bytes // 1000)
    rng = random.Random(0)

    def generate_words(count: int) -> list[str]:
        return [f"w{rng.getrandbits(30)}" for _ in range(count)]

    def mutate(words: list[str], num_edits: int) -> list[str]:
        positions = rng.sample(range(len(words)), num_edits)
        return [
            generate_words(1)[0] if i in positions else word
            for i, word in enumerate(words)
        ]

    dense_base = generate_words(100)
    sparse_base = generate_words(100)
    prefix = generate_words(60)
    chain = [generate_words(100)]
    for _ in range(80):
        chain.append(mutate(chain[-1], rng.choice([1, 2, 2, 2, 3])))
    texts = [
        mutate(dense_base, rng.choice([0, 1, 1, 2, 3])) for _ in range(250)
    ] + chain
    texts += [mutate(sparse_base, rng.choice([2] * 30 + [1])) for _ in range(150)]
    texts += [prefix + generate_words(rng.randrange(3, 60)) for _ in range(150)]
    texts = [" ".join(words) for words in rng.sample(texts, len(texts))]

    actual_df = near_duplicate_groups(
        make_text_table(spark, texts), 3, 0.85, block_bytes=block_bytes
    )

    assert_rows(
        actual_df, reference_duplicate_groups(list(range(len(texts))), texts, 3, 85)
    )


def test_groups_edge_case_documents(spark):
    words = [f"w{n}" for n in range(24)]
    boundary_rows = [
        (20 + n, " ".join(words[:size]), None) for n, size in enumerate([24, 20, 16])
    ]
    rows = [*EDGE_CASE_DOCUMENTS, (13, LONG_TEXT[5000:], None), *boundary_rows]
    duplicate_of = {2**62: -2, 13: 11, 21: 20}
    assert_rows(
        near_duplicate_groups(make_document_table(spark, rows)),
        [
            (
                n,
                len(reference_shingles(text, 5)),
                duplicate_of.get(n, n),
                n not in duplicate_of,
            )
            for n, text, _ in rows
        ],
    )


def test_deduplication_keeps_one_row_per_group(odd_documents):
    deduplicated_df = drop_near_duplicates(odd_documents)
    assert deduplicated_df.columns == odd_documents.columns
    dropped_rows = [(2**62, "ONE", "blog"), (10, "one id with two texts", "news")]
    assert_rows(
        deduplicated_df.select("doc_id", "text", "source"),
        set(EDGE_CASE_DOCUMENTS) - set(dropped_rows),
    )


def test_empty_input_returns_no_rows(no_documents):
    assert drop_near_duplicates(no_documents).count() == 0
