"""Streaming jobs, run over full tables in multiple micro-batches. Each returns its final table."""

from pyspark.sql import DataFrame, SparkSession

from tallyshelf.plans.products import PRODUCTS
from tallyshelf.queries.sales import SALE_DAY_SQL, SALES_WITHOUT_NAN_SQL
from tallyshelf.sources.tables import read_table
from tallyshelf.storage.store import scratch_store
from tallyshelf.streaming import products, sales, songs
from tallyshelf.streaming.inputs import backfill_table


def stream_song_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load text and MessagePack song files into one table as they arrive."""
    store = scratch_store(spark)
    text_stream = backfill_table(store, data_dir, "song_text_files")
    msgpack_stream = backfill_table(store, data_dir, "song_pack_files")
    songs.keep_loading_songs(text_stream, msgpack_stream, store).awaitTermination()
    return store.read(songs.SONGS)


def stream_songs_longest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of the 35 longest songs as songs arrive."""
    store = scratch_store(spark)
    songs_stream = backfill_table(store, data_dir, "songs")
    songs.keep_longest_songs(songs_stream, store).awaitTermination()
    return store.read(songs.LONGEST_SONGS)


RANKED_LONGEST_SONGS_SQL = """
    SELECT row_number() OVER (ORDER BY duration_ms DESC, id) AS position,
           id, artist, song, duration_ms
    FROM songs QUALIFY position <= 35
"""


def stream_sales_count_by_genre_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running sales counts per genre and channel as sales arrive."""
    books_df = read_table(spark, data_dir, "books")
    store = scratch_store(spark)
    sales_stream = backfill_table(store, data_dir, "book_sales")
    sales.keep_genre_place_counts(sales_stream, books_df, store).awaitTermination()
    return store.read(sales.GENRE_PLACE_COUNTS)


def stream_sales_total_by_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running revenue totals per author as sales arrive."""
    books_df = read_table(spark, data_dir, "books")
    store = scratch_store(spark)
    sales_stream = backfill_table(store, data_dir, "book_sales")
    sales.keep_author_totals(sales_stream, books_df, store).awaitTermination()
    return store.read(sales.AUTHOR_TOTALS)


def stream_sales_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily sales totals per channel, updating past days with late-arriving sales."""
    store = scratch_store(spark)
    sales_stream = backfill_table(store, data_dir, "book_sales")
    sales.keep_daily_sales(sales_stream, store).awaitTermination()
    return store.read(sales.DAILY_SALES)


DAILY_SALES_SQL = f"""
    SELECT {SALE_DAY_SQL} AS sale_day, place, count(*) AS sales_count, sum(price) AS total_sales
    FROM ({SALES_WITHOUT_NAN_SQL}) WHERE sale_day IS NOT NULL GROUP BY ALL
"""


def stream_apply_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change log stream to the products table, handling out-of-order commands."""
    stock_df = read_table(spark, data_dir, "products")
    store = scratch_store(spark)
    change_log_stream = backfill_table(store, data_dir, "product_updates")
    products.keep_products(change_log_stream, stock_df, store).awaitTermination()
    return store.read(PRODUCTS)
