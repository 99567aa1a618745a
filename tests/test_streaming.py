"""Tests for how streaming jobs handle late data, interruptions and restarts."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallyshelf.plans.loads import QUARANTINE
from tallyshelf.plans.products import PRODUCTS, STOCK_RULES
from tallyshelf.queries import streams
from tallyshelf.sources.tables import TABLE_SCHEMAS
from tallyshelf.storage.store import Store
from tallyshelf.streaming import products, sales, songs
from tallyshelf.streaming.batches import start_micro_batches
from tallyshelf.streaming.inputs import backfill_table, read_table_stream
from tests.support.compare import assert_matches_sql, assert_rows
from tests.support.encoders import make_dataframe, key_value_text, message_pack
from tests.support.plain_loader import load_valid_records
from tests.support.plain_replay import reference_replay
from tests.support.stops import stop_at_commit
from tests.test_queries_match_sql import STREAMING_CASES


class FileStreamSource:
    """A Parquet streaming source where each `deliver` call produces one micro-batch."""

    def __init__(self, spark, folder: Path, schema: str):
        folder.mkdir()
        self.spark = spark
        self.folder = str(folder)
        self.schema = schema

    def deliver(self, *rows: tuple) -> None:
        make_dataframe(self.spark, rows, self.schema).coalesce(1).write.parquet(
            self.folder, mode="append"
        )

    def stream(self):
        reader = self.spark.readStream.schema(self.schema).option(
            "maxFilesPerTrigger", 1
        )
        return reader.parquet(self.folder)


@pytest.fixture
def inbox(spark, tmp_path):
    return lambda table: FileStreamSource(spark, tmp_path / table, TABLE_SCHEMAS[table])


@pytest.fixture
def open_store(spark, tmp_path):
    return lambda: Store(spark, str(tmp_path / "store"))


@pytest.mark.parametrize("files", [1, 6])
def test_backfill_loads_all_rows_in_multiple_batches(
    spark, tmp_path, open_store, files
):
    spark.range(12, numPartitions=files).write.parquet(f"{tmp_path}/songs.parquet")
    store = open_store()
    stream_df = backfill_table(store, str(tmp_path), "songs", batches=3).select("id")

    start_micro_batches(
        stream_df, store, lambda df, txn: txn.append("rows", df)
    ).awaitTermination()

    assert len(store.folders("rows")) == 3
    assert_rows(store.read("rows"), [(n,) for n in range(12)])


def test_single_file_table_can_be_streamed(spark, awkward_tables, open_store):
    for _ in range(2):
        stream_df = read_table_stream(spark, awkward_tables, "book_sales")
        sales.keep_daily_sales(stream_df, open_store()).awaitTermination()
    daily_sales_df = open_store().read(sales.DAILY_SALES)
    assert_matches_sql(daily_sales_df, awkward_tables, streams.DAILY_SALES_SQL)


@pytest.mark.parametrize(
    "query, sql",
    [*STREAMING_CASES, (streams.stream_song_files, None)],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_interrupted_backfill_resumes(
    spark, awkward_tables, open_store, monkeypatch, query, sql
):
    monkeypatch.setattr(streams, "scratch_store", lambda _: open_store())
    with stop_at_commit(3), pytest.raises(StreamingQueryException, match="stopped for"):
        query(spark, awkward_tables)

    resumed_df = query(spark, awkward_tables)

    if sql:
        assert_matches_sql(resumed_df, awkward_tables, sql)
    else:
        assert_rows(
            resumed_df,
            load_valid_records(awkward_tables, "song_text_files", "song_pack_files"),
        )


@pytest.mark.parametrize("after", [False, True])
def test_daily_sales_are_counted_exactly_once_across_restart(inbox, open_store, after):
    source = inbox("book_sales")
    source.deliver(
        (1, "a", 10.0, None, "2024-12-31"), (2, "a", None, "web", "2023-01-01")
    )
    source.deliver(
        (3, "a", 5.0, None, "2024-12-31"), (4, "a", 1.0, "web", "2023-02-29")
    )
    with stop_at_commit(2, after), pytest.raises(
        StreamingQueryException, match="stopped for"
    ):
        sales.keep_daily_sales(source.stream(), open_store()).awaitTermination()

    source.deliver((5, "a", 2.0, "web", "2023-01-01"))
    sales.keep_daily_sales(source.stream(), open_store()).awaitTermination()

    assert_rows(
        open_store().read(sales.DAILY_SALES),
        [(date(2024, 12, 31), None, 2, 15.0), (date(2023, 1, 1), "web", 2, 2.0)],
    )
    assert_rows(open_store().read(QUARANTINE).select("id"), [(4,)])


def test_resume_fails_when_checkpoint_is_missing(inbox, open_store):
    with open_store().transaction(batch_id=0):
        pass
    with pytest.raises(RuntimeError, match="checkpoint is gone"):
        sales.keep_daily_sales(inbox("book_sales").stream(), open_store())


def test_micro_batch_upserts_only_changed_authors(spark, inbox, open_store):
    books_df = make_dataframe(
        spark, [("a", None), ("a", None), ("b", "x")], "title STRING, author STRING"
    )
    source, store = inbox("book_sales"), open_store()
    source.deliver((1, "a", 10.0, None, None), (2, "b", None, None, None))
    source.deliver((3, "a", -1.0, None, None))

    sales.keep_author_totals(source.stream(), books_df, store).awaitTermination()

    assert_rows(store.read(sales.AUTHOR_TOTALS), [(None, 18.0), ("x", None)])
    (upsert_dir,) = store.outputs[sales.AUTHOR_TOTALS].upsert_folders
    assert spark.read.parquet(f"{store.root}/{upsert_dir}").count() == 1


def test_longest_songs_are_published_while_stream_is_running(inbox, open_store):
    def make_song_row(song_id: int, duration: int | None) -> tuple:
        return song_id, "artist", "song", duration, *[None] * 6

    def process_and_read_ranking():
        query.processAllAvailable()
        return open_store().read(songs.LONGEST_SONGS).select("position", "id")

    source = inbox("songs")
    query = songs.keep_longest_songs(
        source.stream(), open_store(), k=2, interval="0 seconds"
    )
    try:
        source.deliver(make_song_row(5, 100), make_song_row(6, None))
        assert_rows(process_and_read_ranking(), [(1, 5), (2, 6)])
        source.deliver(make_song_row(1, 100), make_song_row(2, 99))
        assert_rows(process_and_read_ranking(), [(1, 1), (2, 5)])
    finally:
        query.stop()


def test_song_files_are_appended_once_and_corrupt_input_is_quarantined(
    inbox, open_store
):
    valid_record = {"duration_ms": 1, "year": 2000}
    text_source = inbox("song_text_files")
    msgpack_source = inbox("song_pack_files")

    def run_ingestion() -> None:
        songs.keep_loading_songs(
            text_source.stream(), msgpack_source.stream(), open_store()
        ).awaitTermination()

    # The malformed record and the truncated file are synthetic test data.
    text_source.deliver(
        (1, "_a", key_value_text([valid_record | {"year": "soon"}, valid_record]))
    )
    msgpack_source.deliver((1, "_b", message_pack([valid_record])[:-1]))
    with stop_at_commit(1, after=True), pytest.raises(StreamingQueryException):
        run_ingestion()
    msgpack_source.deliver((2, "_c", message_pack([valid_record])))
    run_ingestion()

    assert_rows(
        open_store()
        .read(songs.SONGS)
        .select("source", "file_id", "record_no", "loudness"),
        [("song_text_files", 1, 2, None), ("song_pack_files", 2, 1, 0.0)],
    )
    quarantined_df = open_store().read(QUARANTINE).select("file_name", "reason")
    assert_rows(quarantined_df, [("_a", "malformed"), ("_b", "unreadable")])


def test_late_commands_are_applied_in_sequence_order(
    spark, inbox, open_store, monkeypatch
):
    monkeypatch.setattr(products, "PRUNE_EVERY", 1)
    rows = [
        (1, "lamp", 100.0, 5, None),
        (2, "rug", 10.0, 1, True),
        (3, "mat", 1.0, 1, True),
    ]
    schema = (
        "id BIGINT, name STRING, price DOUBLE, quantity BIGINT, is_available BOOLEAN"
    )
    stock_df = make_dataframe(spark, rows, schema)
    initial_stock = [dict(zip(stock_df.columns, row)) for row in rows]
    batches = [
        [
            (10, "lamp", "price_percent", 50.0, None),
            (40, "lamp", "available", None, "True"),
        ],
        [
            (30, "lamp", "price_percent", -50.0, None),
            (31, "rug", "quantity_add", 2.0, None),
        ],
        [(20, "lamp", "price_abs", 8.0, None), (2, "rug", "remove", None, None)],
        [(5, "lamp", "price_abs", 1.0, None), (6, "lamp", "available", None, "False")]
        + [(50, "rug", "price_abs", 3.0, None), (7, "lamp", "quantity_sub", 9.0, None)]
        + [
            (51, "rug", "price_percent", 3.0, None),
            (52, "ghost", "price_percent", 3.0, None),
        ],
    ]
    source = inbox("product_updates")
    received_commands = []
    for batch in batches:
        source.deliver(*batch)
        received_commands += batch
        products.keep_products(
            source.stream(), stock_df, open_store()
        ).awaitTermination()
        expected = reference_replay(initial_stock, received_commands, STOCK_RULES)
        assert_rows(open_store().read(PRODUCTS), expected)

    # The pruned journal holds totals for the two known products, plus the one percentage
    # change after the lamp's last absolute price update.
    assert open_store().read(products.JOURNAL).count() == 3
