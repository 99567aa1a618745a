"""The four end-to-end jobs, from input files to published JSON reports.

Each job takes file tables or directory listings, plus an output directory. It atomically commits
its quarantine table and four reports there, and returns the ``Store``. A rerun overwrites them all.
With ``strict``, any unreadable file or invalid record fails the job before it writes.
"""

from functools import partial

from pyspark.sql import DataFrame

from tallyshelf.operators.change_rules import Rules
from tallyshelf.plans import books, feeds, products, sales, songs
from tallyshelf.plans.loads import (
    QUARANTINE,
    load_books,
    load_products,
    load_songs,
    load_updates,
    validate_deliveries,
    stage,
)
from tallyshelf.session import run_concurrently
from tallyshelf.sinks.json_lines import JsonLayout
from tallyshelf.sources.feed import Delivery
from tallyshelf.storage.scratch import materialize, scratch_scope
from tallyshelf.storage.store import Store


@scratch_scope()
def run_books_job(
    book_files: DataFrame,
    output: str,
    *,
    top: int = books.TOP_BOOKS,
    pages_over: int = books.LONG_BOOK_PAGES,
    strict: bool = False,
) -> Store:
    """Load books from pickle files and publish view, rating and genre reports."""
    books_df, quarantine_df = load_books(book_files, strict)
    store = Store(book_files.sparkSession, output)
    with store.transaction() as txn:
        txn.replace(QUARANTINE, quarantine_df)
        txn.export("sorted_books", books.top_viewed(books_df, top))
        txn.export("filtered_books", books.long_top_rated(books_df, pages_over, top))
        txn.export("genre_frequency", books.genre_frequency(books_df))
        txn.export("rating_stats", books.rating_stats(books_df))
    return store


@scratch_scope()
def run_sales_job(
    book_files: DataFrame,
    sale_files: DataFrame,
    output: str,
    *,
    top: int = sales.TOP_TITLES,
    strict: bool = False,
) -> Store:
    """Load sales from JSON files and publish reports by book genre, author and views.

    Sales are aggregated once by title and channel, then reused for all four reports.
    """
    deliveries = [Delivery(feeds.BOOKS, book_files), Delivery(feeds.SALES, sale_files)]
    if strict:
        validate_deliveries(deliveries)
    (books_df, books_quarantine_df), (sales_df, sales_quarantine_df) = run_concurrently(
        book_files.sparkSession, *(partial(stage, delivery) for delivery in deliveries)
    )
    title_sales_df = materialize(
        sales.aggregate_sales_by_title(sales_df, "place"), "title-totals"
    )
    store = Store(book_files.sparkSession, output)
    with store.transaction() as txn:
        txn.replace(QUARANTINE, books_quarantine_df.unionByName(sales_quarantine_df))
        txn.export(
            "avg_price_by_genre", sales.avg_price_by_genre(books_df, title_sales_df)
        )
        txn.export(
            "sales_count_by_genre_and_place",
            sales.count_by_genre_place(books_df, title_sales_df),
        )
        txn.export(
            "total_sales_by_author",
            sales.sum_revenue_by_author(books_df, title_sales_df),
        )
        txn.export(
            "top_books_by_views",
            sales.count_top_viewed_sales(books_df, title_sales_df, top),
        )
    return store


@scratch_scope()
def run_songs_job(
    song_text_files: DataFrame,
    song_pack_files: DataFrame,
    output: str,
    *,
    top: int = songs.TOP_SONGS,
    tempo_over: float = songs.FAST_TEMPO_BPM,
    strict: bool = False,
) -> Store:
    """Load songs from text and MessagePack files and publish duration, genre and tempo reports."""
    songs_df, quarantine_df = load_songs(song_text_files, song_pack_files, strict)
    store = Store(song_text_files.sparkSession, output)
    with store.transaction() as txn:
        txn.replace(QUARANTINE, quarantine_df)
        txn.export("sorted_songs", songs.get_longest_songs(songs_df, top))
        txn.export("filtered_songs", songs.filter_fast_tempo(songs_df, tempo_over))
        txn.export("genre_frequency", songs.genre_frequency(songs_df))
        txn.export(
            "duration_analysis",
            songs.summarize_duration_by_genre(songs_df).orderBy("genre"),
        )
    return store


@scratch_scope()
def run_products_job(
    product_files: DataFrame,
    update_files: DataFrame,
    output: str,
    *,
    top: int = products.TOP_PRODUCTS,
    price_under: float = products.LOW_PRICE_THRESHOLD,
    rules: Rules = products.STOCK_RULES,
    strict: bool = False,
) -> Store:
    """Replay a MessagePack change log on products from text files and report on the final state.

    Replay always starts from the product files, so reruns are idempotent. Despite its name, which
    consumers depend on, the ``expensive_products`` report lists products below ``price_under``.
    """
    if strict:
        updates_delivery = Delivery(feeds.build_updates_feed(rules), update_files)
        validate_deliveries(
            [Delivery(feeds.PRODUCTS_FEED, product_files), updates_delivery]
        )
    (opening_df, products_quarantine_df), (updates_df, updates_quarantine_df) = (
        run_concurrently(
            product_files.sparkSession,
            lambda: load_products(product_files),
            lambda: load_updates(update_files, rules=rules),
        )
    )
    store = Store(product_files.sparkSession, output)
    with store.transaction() as txn:
        txn.replace(products.PRODUCTS, products.replay(opening_df, updates_df, rules))
        txn.replace(
            QUARANTINE, products_quarantine_df.unionByName(updates_quarantine_df)
        )
        stock_df = txn.written(products.PRODUCTS)
        low_price_df = products.filter_below_price(stock_df.orderBy("id"), price_under)
        txn.export(
            "top_updated_products",
            products.get_most_updated(stock_df, top),
            JsonLayout.ARRAYS,
        )
        txn.export("expensive_products", low_price_df, JsonLayout.ARRAYS)
        txn.export(
            "price_analysis",
            products.summarize_price_by_category(stock_df).orderBy("category"),
        )
        txn.export(
            "quantity_analysis",
            products.summarize_quantity_by_category(stock_df).orderBy("category"),
        )
    return store
