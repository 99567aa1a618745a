"""Incrementally update song tables from streams of songs and song files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyshelf.operators.relational import union_all
from tallyshelf.plans import feeds
from tallyshelf.plans.loads import QUARANTINE
from tallyshelf.plans.songs import TOP_SONGS, get_longest_songs
from tallyshelf.sources.feed import filter_valid_records, build_quarantine_rows
from tallyshelf.storage.store import Store, Transaction
from tallyshelf.streaming.batches import start_micro_batches

SONGS = "songs"
LONGEST_SONGS = "longest_songs"


def keep_loading_songs(
    text_files: DataFrame,
    packed_files: DataFrame,
    store: Store,
    interval: str | None = None,
) -> StreamingQuery:
    """Append valid records from incoming song files to one table and quarantine invalid ones.

    A row is identified by its feed, file and position, which do not depend on arrival order.
    """
    parsed_df = union_all(
        [
            feeds.TEXT_SONGS_FEED.parse(text_files),
            feeds.MSGPACK_SONGS_FEED.parse(packed_files),
        ]
    )

    def append_batch(batch_df: DataFrame, txn: Transaction) -> None:
        batch_df.persist()
        try:
            txn.append(SONGS, filter_valid_records(batch_df).drop("file_name"))
            txn.append(QUARANTINE, build_quarantine_rows(batch_df))
            txn.wait()
        finally:
            batch_df.unpersist()

    return start_micro_batches(parsed_df, store, append_batch, interval)


def keep_longest_songs(
    songs: DataFrame, store: Store, k: int = TOP_SONGS, interval: str | None = None
) -> StreamingQuery:
    """Maintain a ranked table of the top ``k`` songs by duration.

    The current top ``k`` is the only state needed, since an evicted song can never re-enter it.
    """
    columns = ["id", "artist", "song", "duration_ms"]

    def rank_batch(batch_df: DataFrame, txn: Transaction) -> None:
        if LONGEST_SONGS in store:
            batch_df = batch_df.unionByName(store.read(LONGEST_SONGS).select(columns))
        # A top-k result is a single sorted partition, so the generated IDs are consecutive.
        position = (F.monotonically_increasing_id() + 1).alias("position")
        txn.replace(
            LONGEST_SONGS, get_longest_songs(batch_df, k).select(position, *columns)
        )

    return start_micro_batches(songs.select(columns), store, rank_batch, interval)
