"""End-to-end jobs. Each reads back and returns its published output, unioning multiple reports."""

from pyspark.sql import DataFrame, SparkSession

from tallyshelf.plans import jobs, upkeep
from tallyshelf.sources.reports import union_reports, union_reports_with_position
from tallyshelf.sources.tables import read_table, read_tables
from tallyshelf.storage.scratch import create_scratch_folder
from tallyshelf.storage.store import scratch_store


def books_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build four JSON reports from the pickled book files."""
    files_df = read_table(spark, data_dir, "book_files")
    return union_reports_with_position(
        jobs.run_books_job(files_df, create_scratch_folder(spark, "books"))
    )


def sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the pickled book files with the JSON sales files to build four JSON reports."""
    file_dfs = read_tables(spark, data_dir, "book_files", "sale_files")
    reports_df = union_reports(
        jobs.run_sales_job(*file_dfs, create_scratch_folder(spark, "sales"))
    )
    group_columns = ["genre", "place", "author", "title", "views"]
    return reports_df.select(
        "report", *group_columns, "avg_price", "sales_count", "total_sales"
    )


def songs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build four JSON reports from the text and MessagePack song files."""
    file_dfs = read_tables(spark, data_dir, "song_text_files", "song_pack_files")
    return union_reports_with_position(
        jobs.run_songs_job(*file_dfs, create_scratch_folder(spark, "songs"))
    )


def products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the final table and four JSON reports from the product and change log files."""
    file_dfs = read_tables(spark, data_dir, "product_files", "update_files")
    return union_reports_with_position(
        jobs.run_products_job(*file_dfs, create_scratch_folder(spark, "products"))
    )


def books_merge_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the delivered book files into a stored copy of the catalogue."""
    store = scratch_store(spark)
    upkeep.merge_books(store, *read_tables(spark, data_dir, "books", "book_files"))
    return store.read(upkeep.CATALOGUE)


def products_derive_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the commands that sync the stored products with the delivered product list."""
    store = scratch_store(spark)
    upkeep.derive_change_log(
        store, *read_tables(spark, data_dir, "products", "product_files")
    )
    return store.read(upkeep.COMMANDS)


def songs_master_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate songs across both feeds, filling missing values from each song's duplicates."""
    store = scratch_store(spark)
    file_dfs = read_tables(spark, data_dir, "song_text_files", "song_pack_files")
    upkeep.build_song_master(store, *file_dfs)
    return store.read(upkeep.SONG_MASTER)
