"""Tests for the jobs that update stored tables. Malformed records are synthetic test data."""

import math
import pickle
import unicodedata

import pytest

from tallyshelf.plans import products, upkeep
from tallyshelf.plans.loads import QUARANTINE
from tallyshelf.queries import jobs
from tallyshelf.queries.books import BOOKS_WITHOUT_NAN_SQL
from tallyshelf.sources.tables import TABLE_SCHEMAS, read_tables
from tallyshelf.storage.store import Store
from tests.support import plain_loader
from tests.support.compare import assert_rows, run_sql
from tests.support.encoders import (
    make_file_table,
    make_dataframe,
    key_value_text,
    message_pack,
)
from tests.support.stops import Stopped, stop_at_commit

SONG_FIELDS = "duration_ms year tempo genre instrumentalness explicit loudness".split()


def test_book_merge_matches_reference_implementation(spark, data_dir):
    def get_merge_key(book: dict) -> tuple | object:
        return (
            (book["title"], book["author"])
            if book["title"] and book["author"]
            else object()
        )

    columns, rows = run_sql(data_dir, BOOKS_WITHOUT_NAN_SQL)
    books = [dict(zip(columns, row)) for row in rows]
    latest_by_key = {
        get_merge_key(record): record
        for record in plain_loader.load_valid_records(data_dir, "book_files")
    }
    expected = []
    for book in books:
        record = latest_by_key.get(get_merge_key(book), book)
        non_null_fields = [
            field for field in ("views", "rating") if record[field] is not None
        ]
        merged = book | {field: record[field] for field in non_null_fields}
        expected.append(
            merged | {"action": "unchanged" if merged == book else "updated"}
        )
    inserts = sorted(
        map(latest_by_key.get, latest_by_key.keys() - map(get_merge_key, books)),
        key=lambda row: row["id"],
    )
    for book_id, record in enumerate(inserts, max(book["id"] for book in books) + 1):
        expected.append(record | {"id": book_id, "action": "inserted"})

    assert_rows(jobs.books_merge_delivery(spark, data_dir), expected)


@pytest.mark.parametrize("after", [False, True])
def test_retrying_interrupted_merge_does_not_insert_duplicates(spark, tmp_path, after):
    books_df = make_dataframe(spark, [], TABLE_SCHEMAS["books"])
    files_df = make_file_table(
        spark, pickle.dumps([{"pages": 1, "published_year": 1, "views": 1}, {}])
    )
    with stop_at_commit(1, after), pytest.raises(Stopped):
        upkeep.merge_books(Store(spark, str(tmp_path)), books_df, files_df)

    store = Store(spark, str(tmp_path))
    upkeep.merge_books(store, books_df, files_df)

    assert_rows(store.read(upkeep.CATALOGUE).select("id", "action"), [(1, "inserted")])
    assert store.read(QUARANTINE).count() == 3


def test_derive_change_log_produces_expected_commands(spark, tmp_path):
    stock_rows = [
        ("gone", 1.0, 1, True),
        ("only bad", 1.0, 1, True),
        ("lamp", 5.0, 9, True),
        ("lamp", math.nan, 9, None),
        ("mat", -3.0, 1, False),
        ("mat", 0.0, 2, False),
        ("Rug", 1.0, 1, True),
        (None, 1.0, 1, True),
    ]
    records = [
        {"name": "only bad", "quantity": "many"},
        {"name": "lamp", "price": 5, "quantity": 4, "isAvailable": True},
        {"name": "mat", "price": -1, "quantity": 7},
        {"name": "Rug", "price": 2, "quantity": 3},
        {"name": "Rug", "quantity": 3},
        {"name": "new", "quantity": 1},
    ]
    stock_df = make_dataframe(
        spark,
        stock_rows,
        "name STRING, price DOUBLE, quantity BIGINT, is_available BOOLEAN",
    )
    files_df = make_file_table(
        spark, key_value_text(record | {"views": 0} for record in records)
    )
    store = Store(spark, str(tmp_path))

    upkeep.derive_change_log(store, stock_df, files_df)

    assert_rows(
        store.read(upkeep.COMMANDS),
        [
            (1, "Rug", "available", None, "False"),
            (2, "Rug", "quantity_add", 2.0, None),
            (3, "gone", "remove", None, None),
            (4, "lamp", "available", None, "True"),
            (5, "lamp", "price_abs", 5.0, None),
            (6, "lamp", "quantity_sub", 5.0, None),
        ],
    )
    assert_rows(store.read(upkeep.NEW_NAMES), [("new",)])
    assert_rows(store.read(QUARANTINE).select("record_no"), [(1,)])


def test_derived_change_log_is_empty_after_replay(spark, tmp_path, shop_tables):
    stock_df, files_df = read_tables(spark, shop_tables, "products", "product_files")
    commands_df = jobs.products_derive_change_log(spark, shop_tables)
    store = Store(spark, str(tmp_path))
    upkeep.derive_change_log(store, products.replay(stock_df, commands_df), files_df)
    assert commands_df.count() > 0 and store.read(upkeep.COMMANDS).count() == 0


def test_song_master_matches_reference_implementation(spark, data_dir):
    songs_by_key = {}
    for record in plain_loader.load_valid_records(
        data_dir, "song_text_files", "song_pack_files"
    ):
        missing_fields = [
            field
            for field in ("explicit", "loudness")
            if record["raw"].get(field) is None
        ]
        record |= dict.fromkeys(missing_fields)
        key_parts = [
            (record[field] or "").strip().lower() for field in ("artist", "song")
        ]
        key = tuple(unicodedata.normalize("NFC", part) for part in key_parts)
        initial_song = record | {"song_id": record["id"], "record_count": 0}
        song = songs_by_key.setdefault(key if all(key) else record["id"], initial_song)
        song |= {field: record[field] for field in SONG_FIELDS if song[field] is None}
        song["record_count"] += 1
    assert_rows(jobs.songs_master_table(spark, data_dir), songs_by_key.values())


def test_song_matching_uses_full_unicode_lowercasing(spark, tmp_path):
    song = {"song": "a", "duration_ms": 1, "year": 1}
    text_data = key_value_text([song | {"artist": "ΟΔΟΣ"}, song | {"artist": "İ"}])
    msgpack_data = message_pack(
        [song | {"artist": " οδος", "explicit": 0}, song | {"artist": "i"}]
    )
    store = Store(spark, str(tmp_path))
    upkeep.build_song_master(
        store, make_file_table(spark, text_data), make_file_table(spark, msgpack_data)
    )
    assert_rows(
        store.read(upkeep.SONG_MASTER).select(
            "artist", "explicit", "loudness", "record_count"
        ),
        [("ΟΔΟΣ", False, None, 2), ("İ", None, None, 1), ("i", None, None, 1)],
    )
