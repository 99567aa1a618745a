"""Queries that export tables and reports as JSON, then read the output back and return it."""

from pyspark.sql import DataFrame, SparkSession

from tallyshelf.operators.relational import sort_by
from tallyshelf.queries.books import books_rating_stats
from tallyshelf.queries.products import products_below_price
from tallyshelf.queries.sales import SALES_WITHOUT_NAN_SQL
from tallyshelf.sinks.json_lines import JsonLayout, read_json, write_json
from tallyshelf.sources.reports import union_reports_with_position
from tallyshelf.sources.tables import read_table
from tallyshelf.storage.scratch import create_scratch_folder
from tallyshelf.storage.store import scratch_store


def songs_export_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all songs as JSON objects and include each raw line in the result."""
    return _round_trip_json(
        read_table(spark, data_dir, "songs"), JsonLayout.OBJECTS, "line"
    )


def products_export_tuples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all products as positional JSON arrays and include each raw line in the result."""
    return _round_trip_json(
        read_table(spark, data_dir, "products"), JsonLayout.ARRAYS, "line"
    )


def sink_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the catalogue as JSON objects."""
    return _round_trip_json(read_table(spark, data_dir, "books"), JsonLayout.OBJECTS)


def sink_json_object(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the rating summary as a single top-level JSON object."""
    return _round_trip_json(books_rating_stats(spark, data_dir), JsonLayout.OBJECTS)


def sink_json_tuples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export products with a final price below 100 as positional JSON arrays."""
    return _round_trip_json(products_below_price(spark, data_dir), JsonLayout.ARRAYS)


def sales_sorted_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export sales sorted by title, descending price and id; return them numbered in file order."""
    sales_df = read_table(spark, data_dir, "book_sales")
    store = scratch_store(spark)
    with store.transaction() as txn:
        txn.export(
            "sorted_sales", sort_by(sales_df, title="asc", price="desc", id="asc")
        )
    return union_reports_with_position(store).drop("report")


SORTED_SALES_SQL = f"""
    SELECT row_number() OVER (ORDER BY title NULLS FIRST, price DESC, id) AS position, *
    FROM ({SALES_WITHOUT_NAN_SQL})
"""


def _round_trip_json(
    df: DataFrame, layout: JsonLayout, line_column: str | None = None
) -> DataFrame:
    output_dir = f"{create_scratch_folder(df.sparkSession, 'export')}/rows"
    schema = write_json(df, output_dir, layout, finite_only=True)
    return read_json(df.sparkSession, output_dir, schema, layout, line_column)
