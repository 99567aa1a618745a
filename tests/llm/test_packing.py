import zlib

import numpy as np
import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyshelf.llm.packing import Piece, fill_windows, pack_documents, plan_steps
from tallyshelf.llm.queries import packed_pieces, sequence_encoder
from tests.llm.odd_rows import EDGE_CASE_DOCUMENTS, reference_token_ids


def assert_contiguous(pieces: pd.DataFrame, group_col: str, offset_col: str) -> None:
    ordered = pieces.sort_values([group_col, offset_col])
    assert (
        ordered.groupby(group_col).length.cumsum() - ordered.length
        == ordered[offset_col]
    ).all()


@settings(deadline=None)
@given(st.lists(st.integers(1, 100), min_size=1, max_size=60))
def test_each_token_is_packed_once_and_only_last_window_has_padding(lengths):
    windows, sequences = fill_windows(lengths, [4, 8, 32])
    positions = [
        (p.document, p.start + k)
        for seq in sequences
        for p in seq
        for k in range(p.length)
    ]
    assert sorted(positions) == [
        (n, k) for n, length in enumerate(lengths) for k in range(length)
    ]
    padding = windows - [sum(piece.length for piece in seq) for seq in sequences]
    assert not padding[:-1].any() and padding[-1] >= 0


def test_long_window_is_filled_from_shorter_tiers_before_splitting_documents():
    windows, sequences = fill_windows([3, 11, 4, 1, 6, 3], [4, 8, 16])
    assert windows.tolist() == [16, 8, 4]
    assert sequences == [
        [Piece(11, 1, 0), Piece(4, 2, 0), Piece(1, 3, 0)],
        [Piece(6, 4, 0), Piece(2, 0, 0)],
        [Piece(3, 5, 0), Piece(1, 0, 2)],
    ]


def test_each_step_has_one_window_size_and_balanced_device_load():
    rng = np.random.default_rng(0)
    windows = rng.permutation([16] * 400 + [8] * 400)
    costs = rng.integers(windows, windows**2)
    steps, devices = plan_steps(windows, costs, step_tokens=128, devices=4)
    schedule = pd.DataFrame(
        {"step": steps, "device": devices, "window": windows, "cost": costs}
    )
    assert (schedule.groupby("step").window.nunique() == 1).all()
    assert (schedule.groupby(["step", "device"]).window.sum() == 32).all()
    loads = schedule.groupby(["step", "device"]).cost.sum().groupby("step")
    assert loads.max().sum() < 1.01 * loads.mean().sum()


def test_edge_case_documents_can_be_reconstructed_from_pieces(
    spark, configure, odd_documents
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    pieces = pack_documents(
        odd_documents, sequence_encoder(spark), group_bytes=30
    ).toPandas()
    actual = [
        (group.doc_id.isna().all(), np.frombuffer(b"".join(group.ids), "<u4").tolist())
        for _, group in pieces.sort_values("start").groupby("row_id")
    ]
    token_ids = reference_token_ids(
        "byte_bpe_50k.json", [text for _, text, _ in EDGE_CASE_DOCUMENTS], 0
    )
    assert sorted(actual) == sorted(
        (row[0] is None, ids) for row, ids in zip(EDGE_CASE_DOCUMENTS, token_ids)
    )
    assert_contiguous(pieces, "row_id", "start")
    assert_contiguous(pieces, "sequence_id", "offset")


def test_packing_is_independent_of_partitioning_and_spreads_copies_across_steps(
    spark, corpus
):
    def pack_two_copies(documents):
        duplicated_df = documents.withColumn(
            "time", F.explode(F.array(F.lit(1), F.lit(2)))
        )
        return pack_documents(
            duplicated_df, encoder, step_tokens=2048, group_bytes=20_000
        ).collect()

    subset_df = corpus.where("doc_id < 100")
    encoder = sequence_encoder(spark)
    pieces = pack_two_copies(subset_df)
    assert sorted(pieces) == sorted(pack_two_copies(subset_df.repartition(2)))
    assert (
        len({(piece.doc_id, piece.step_id) for piece in pieces if piece.start == 0})
        > 190
    )


def test_empty_input_returns_no_rows(spark, no_documents):
    assert pack_documents(no_documents, sequence_encoder(spark)).count() == 0


def test_corpus_is_packed_with_minimal_padding(spark, corpus, corpus_dir):
    doc_ids, texts = zip(*corpus.select("doc_id", "text").collect())
    tokens_by_doc = dict(
        zip(doc_ids, reference_token_ids("byte_bpe_50k.json", texts, 0))
    )
    pieces = packed_pieces(spark, corpus_dir).toPandas()
    for piece in pieces.itertuples():
        token_ids = np.array(tokens_by_doc[piece.doc_id], "<u4")
        assert piece.doc_tokens == len(token_ids)
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
    assert_contiguous(pieces, "doc_id", "start")
    assert_contiguous(pieces, "sequence_id", "offset")
    sequences = pieces.groupby("sequence_id").agg({"length": "sum", "window": "first"})
    assert sequences.length.sum() == sum(map(len, tokens_by_doc.values()))
    assert (
        sequences.length.max() == 1024
        and (sequences.length != sequences.window).sum() <= 1
    )
