"""CLI command handlers. Each takes a session and parsed arguments and returns the output store."""

from argparse import Namespace
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyshelf.plans import feeds, jobs, loads, source_audit, upkeep
from tallyshelf.plans.products import merge_change_log
from tallyshelf.queries.catalogue import QUERIES
from tallyshelf.sinks.json_lines import JsonLayout
from tallyshelf.sources.feed import Delivery, Feed
from tallyshelf.sources.files import list_folder
from tallyshelf.sources.formats import KeyValueText, scan_key_value_text
from tallyshelf.sources.tables import read_tables
from tallyshelf.storage.store import PARQUET, Store
from tallyshelf.streaming.inputs import read_table_stream
from tallyshelf.streaming.products import keep_products
from tallyshelf.streaming.sales import (
    keep_author_totals,
    keep_daily_sales,
    keep_genre_place_counts,
)
from tallyshelf.streaming.songs import keep_loading_songs, keep_longest_songs


class StreamingJob(NamedTuple):
    start: Callable[..., StreamingQuery]
    arriving_tables: Sequence[str]
    fixed_tables: Sequence[str] = ()


FEEDS = {feed.name: feed for feed in feeds.ALL_FEEDS}
LOADS = {
    "books": (loads.load_books, [feeds.BOOKS]),
    "sales": (loads.load_sales, [feeds.SALES]),
    "songs": (loads.load_songs, [feeds.TEXT_SONGS_FEED, feeds.MSGPACK_SONGS_FEED]),
    "products": (loads.load_products, [feeds.PRODUCTS_FEED]),
    "updates": (loads.load_updates, [feeds.UPDATES_FEED]),
}
STREAMS = {
    "song-files": StreamingJob(
        keep_loading_songs, ["song_text_files", "song_pack_files"]
    ),
    "longest-songs": StreamingJob(keep_longest_songs, ["songs"]),
    "genre-counts": StreamingJob(keep_genre_place_counts, ["book_sales"], ["books"]),
    "author-totals": StreamingJob(keep_author_totals, ["book_sales"], ["books"]),
    "daily-sales": StreamingJob(keep_daily_sales, ["book_sales"]),
    "products": StreamingJob(keep_products, ["product_updates"], ["products"]),
}


def books(spark: SparkSession, args: Namespace) -> Store:
    """Load pickled book files and generate reports."""
    files_df = _read_input_files(spark, args.books)
    return jobs.run_books_job(
        files_df,
        args.output,
        top=args.top,
        pages_over=args.pages_over,
        strict=args.strict,
    )


def sales(spark: SparkSession, args: Namespace) -> Store:
    """Load and join pickled book files and JSON sales files, then generate reports."""
    file_dfs = _read_input_files(spark, args.books), _read_input_files(
        spark, args.sales
    )
    return jobs.run_sales_job(*file_dfs, args.output, top=args.top, strict=args.strict)


def songs(spark: SparkSession, args: Namespace) -> Store:
    """Load text and MessagePack song files into one table and generate reports."""
    file_dfs = _read_input_files(
        spark, args.text_songs, feeds.TEXT_SONGS_FEED
    ), _read_input_files(spark, args.packed_songs)
    return jobs.run_songs_job(
        *file_dfs,
        args.output,
        top=args.top,
        tempo_over=args.tempo_over,
        strict=args.strict,
    )


def products(spark: SparkSession, args: Namespace) -> Store:
    """Load text product files, replay MessagePack change log files and generate reports."""
    return jobs.run_products_job(
        _read_input_files(spark, args.products, feeds.PRODUCTS_FEED),
        _read_input_files(spark, args.updates),
        args.output,
        top=args.top,
        price_under=args.price_under,
        rules=args.rules,
        strict=args.strict,
    )


def load(spark: SparkSession, args: Namespace) -> Store:
    """Load source files into a typed table, assigning ids in input order."""
    load_table, required_feeds = LOADS[args.name]
    if len(args.files) != len(required_feeds):
        raise SystemExit(
            f"--files needs {' and then '.join(feed.name for feed in required_feeds)}"
        )
    file_dfs = [
        _read_input_files(spark, path, feed)
        for path, feed in zip(args.files, required_feeds)
    ]
    store = Store(spark, args.output)
    loads.publish(store, args.name, load_table(*file_dfs, strict=args.strict))
    return store


def append(spark: SparkSession, args: Namespace) -> Store:
    """Append a feed's files to a stored table, skipping files that are already loaded."""
    store = Store(spark, args.output)
    feed = FEEDS[args.feed]
    loads.append_delivery(
        store,
        args.table,
        Delivery(feed, _read_input_files(spark, args.files, feed)),
        identity=_file_key_column(args.files),
        id_column=args.id_column,
        strict=args.strict,
    )
    return store


def merge_log(spark: SparkSession, args: Namespace) -> Store:
    """Merge a change log into the stored products, resuming from the last commit."""
    store = Store(spark, args.output)
    initial_df = spark.read.parquet(*args.products)
    change_log_df = spark.read.parquet(*args.updates)
    merge_change_log(store, initial_df, change_log_df, args.batches, args.rules)
    return store


def merge_books(spark: SparkSession, args: Namespace) -> Store:
    """Merge book files into a stored catalogue, skipping files that are already merged."""
    store = Store(spark, args.output)
    catalogue_df = spark.read.parquet(*args.catalogue)
    upkeep.merge_books(
        store,
        catalogue_df,
        _read_input_files(spark, args.files),
        _file_key_column(args.files),
    )
    return store


def derive_log(spark: SparkSession, args: Namespace) -> Store:
    """Write the change log that syncs the stored products with an incoming product snapshot."""
    store = Store(spark, args.output)
    files_df = _read_input_files(spark, args.files, feeds.PRODUCTS_FEED)
    upkeep.derive_change_log(store, spark.read.parquet(*args.products), files_df)
    return store


def song_master(spark: SparkSession, args: Namespace) -> Store:
    """Build a master table with one row per song from text and MessagePack song files."""
    store = Store(spark, args.output)
    file_dfs = _read_input_files(
        spark, args.text_songs, feeds.TEXT_SONGS_FEED
    ), _read_input_files(spark, args.packed_songs)
    upkeep.build_song_master(store, *file_dfs)
    return store


def query(spark: SparkSession, args: Namespace) -> Store:
    """Run a predefined query on the stored tables and publish its result."""
    store = Store(spark, args.output)
    result_df = QUERIES[args.name](spark, args.tables)
    with store.transaction() as txn:
        if args.format == PARQUET:
            txn.replace(args.name, result_df)
        else:
            txn.export(args.name, result_df, JsonLayout(args.format))
    return store


def stream(spark: SparkSession, args: Namespace) -> Store:
    """Run a resumable streaming job that updates a table as files arrive in its source tables."""
    store = Store(spark, args.output)
    job = STREAMS[args.name]
    streaming_dfs = [
        read_table_stream(spark, args.tables, name, args.files_per_batch)
        for name in job.arriving_tables
    ]
    static_dfs = read_tables(spark, args.tables, *job.fixed_tables)
    job.start(
        *streaming_dfs, *static_dfs, store, interval=args.interval
    ).awaitTermination()
    return store


def audit(spark: SparkSession, args: Namespace) -> Store:
    """Validate and profile a feed's files without loading them into a table."""
    store = Store(spark, args.output)
    deliveries = [Delivery(FEEDS[args.feed], _read_input_files(spark, args.files))]
    with store.transaction() as txn:
        txn.export("files", source_audit.audit_files(deliveries))
        txn.export("fields", source_audit.profile_fields(deliveries))
        txn.export("bad_values", source_audit.bad_values(deliveries))
    return store


def scan_text(spark: SparkSession, args: Namespace) -> Store:
    """Parse key-value text files of unknown schema into one row per record and field."""
    store = Store(spark, args.output)
    files_df = _read_input_files(spark, args.files)
    store.publish(
        "fields",
        scan_key_value_text(files_df, args.record_separator, args.pair_separator),
    )
    return store


def compact(spark: SparkSession, args: Namespace) -> Store:
    """Compact a stored table, including all appends and changes, into one Parquet directory."""
    store = Store(spark, args.output)
    store.publish(args.table, store.read(args.table))
    return store


def outputs(spark: SparkSession, args: Namespace) -> Store:
    """List the directories of the current outputs."""
    return Store(spark, args.output)


def _read_input_files(
    spark: SparkSession, path: str, feed: Feed | None = None
) -> DataFrame:
    """Return a DataFrame of the files at ``path``, splitting large ones if the format allows."""
    if _is_table(path):
        return spark.read.parquet(path)
    if feed and isinstance(file_format := feed.file_format, KeyValueText):
        return list_folder(
            spark,
            path,
            separators=(file_format.record_separator, file_format.pair_separator),
        )
    return list_folder(spark, path)


def _file_key_column(path: str) -> str:
    return "file_id" if _is_table(path) else "file_name"


def _is_table(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")
