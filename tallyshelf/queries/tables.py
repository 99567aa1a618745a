"""Basic queries on the stored tables, each built with a single operator."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyshelf.functions.numbers import clamp_lower, nan_to_null
from tallyshelf.operators import relational, skew
from tallyshelf.operators.row_ids import assign_row_ids
from tallyshelf.plans import products, sales, source_audit
from tallyshelf.queries.books import BOOKS_WITHOUT_NAN_SQL
from tallyshelf.queries.products import OPENING_STOCK_SQL
from tallyshelf.queries.sales import SALES_WITHOUT_NAN_SQL
from tallyshelf.sources.tables import read_table, read_tables

HIGH_SALE_PRICE = 1000


def numbered_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive row IDs to the change log, ordered by its non-contiguous ``seq``."""
    updates_df = read_table(spark, data_dir, "product_updates").select(
        "seq", "name", "method"
    )
    return assign_row_ids(updates_df, ["seq"], "row_id").select(
        "seq", "row_id", "name", "method"
    )


NUMBERED_COMMANDS_SQL = """
    SELECT seq, row_number() OVER (ORDER BY seq) AS row_id, name, method FROM product_updates
"""


def numeric_column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the numeric columns of the books, sales, songs and products tables."""
    table_names = ("books", "book_sales", "songs", "products")
    return source_audit.profile_numeric_columns(
        {name: read_table(spark, data_dir, name).drop("id") for name in table_names}
    )


NUMERIC_COLUMN_STATS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(v) AS value_count,
           count(*) - count(v) AS null_count, sum(v) AS sum_value, min(v) AS min_value,
           max(v) AS max_value, avg(v) AS avg_value
    FROM (SELECT if(isnan({column}), NULL, {column})::DOUBLE AS v FROM {table})
    """
    for table, columns in {
        "books": ["pages", "published_year", "rating", "views"],
        "book_sales": ["price"],
        "songs": ["duration_ms", "year", "tempo", "instrumentalness", "loudness"],
        "products": ["price", "quantity", "views"],
    }.items()
    for column in columns
)


def clamped_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product prices with negative values clamped to zero and missing values as null."""
    price = clamp_lower(nan_to_null("price")).alias("price")
    return read_table(spark, data_dir, "products").select("id", price)


CLAMPED_PRICES_SQL = f"SELECT id, price FROM ({OPENING_STOCK_SQL})"


def opening_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the initial product state for replay, with every update counter set to zero."""
    return products.prepare_opening_stock(read_table(spark, data_dir, "products"))


def catalogue_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID, title, author and year of every book."""
    year = F.col("published_year").alias("year")
    return read_table(spark, data_dir, "books").select("id", "title", "author", year)


CATALOGUE_INDEX_SQL = "SELECT id, title, author, published_year AS year FROM books"


def high_priced_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales with a price above 1000."""
    sales_df = read_table(spark, data_dir, "book_sales")
    return relational.filter_threshold(sales_df, "price", ">", HIGH_SALE_PRICE)


HIGH_PRICED_SALES_SQL = f"SELECT * FROM ({SALES_WITHOUT_NAN_SQL}) WHERE price > 1000"


def sold_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join books to sales on title."""
    return skew.join_inner(
        *_read_book_and_sale_keys(spark, data_dir), ["title"], "book_id", "sale_id"
    )


SOLD_EDITIONS_SQL = """
    SELECT title, b.id AS book_id, s.id AS sale_id FROM books b JOIN book_sales s USING (title)
"""


def sold_and_unsold_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join books to sales on title, with a null ``sale_id`` for unsold books."""
    return skew.join_left(
        *_read_book_and_sale_keys(spark, data_dir), ["title"], "book_id", "sale_id"
    )


SOLD_AND_UNSOLD_EDITIONS_SQL = """
    SELECT title, b.id AS book_id, s.id AS sale_id FROM books b LEFT JOIN book_sales s USING (title)
"""


def sale_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sum, minimum, maximum and mean of all sale prices."""
    return relational.summarise(read_table(spark, data_dir, "book_sales"), "price")


PRICE_SUMMARY_SQL = """
    sum(price) AS sum_price, min(price) AS min_price,
    max(price) AS max_price, avg(price) AS avg_price
"""
SALE_PRICE_STATS_SQL = f"SELECT {PRICE_SUMMARY_SQL} FROM ({SALES_WITHOUT_NAN_SQL})"


def sale_price_stats_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price statistics and the sales count for each sales channel."""
    sales_df = read_table(spark, data_dir, "book_sales")
    return relational.summarise(sales_df, "price", ["place"], count="count")


SALE_PRICE_STATS_BY_PLACE_SQL = f"""
    SELECT place, {PRICE_SUMMARY_SQL}, count(*) AS count
    FROM ({SALES_WITHOUT_NAN_SQL}) GROUP BY place
"""


def title_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales per title, most frequent first."""
    return relational.value_counts(read_table(spark, data_dir, "book_sales"), "title")


TITLE_FREQUENCY_SQL = """
    SELECT title, count(*) AS count FROM book_sales GROUP BY title ORDER BY count DESC, title DESC
"""


def lots_by_category_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count product rows per category and city of origin."""
    products_df = read_table(spark, data_dir, "products")
    return relational.count_by(products_df, ["category", "from_city"], "product_count")


PRODUCT_COUNT_BY_CATEGORY_CITY_SQL = """
    SELECT category, from_city, count(*) AS product_count FROM products GROUP BY ALL
"""


def sales_count_by_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales per author, with 0 for authors who have no sales."""
    sales_by_book_df = sales.aggregate_sales_by_book(
        *read_tables(spark, data_dir, "books", "book_sales")
    )
    return sales_by_book_df.groupBy("author").agg(
        F.sum("sales_count").alias("sales_count")
    )


SALES_COUNT_BY_AUTHOR_SQL = """
    SELECT author, count(s.id) AS sales_count FROM books LEFT JOIN book_sales s USING (title)
    GROUP BY author
"""


def books_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all books sorted by rating in descending order."""
    return relational.sort_descending(read_table(spark, data_dir, "books"), "rating")


BOOKS_BY_RATING_SQL = (
    f"SELECT * FROM ({BOOKS_WITHOUT_NAN_SQL}) ORDER BY rating DESC, id"
)


def books_by_genre_and_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all books sorted by genre, then by views in descending order."""
    books_df = read_table(spark, data_dir, "books")
    return relational.sort_by(books_df, genre="asc", views="desc", id="asc")


BOOKS_BY_GENRE_AND_VIEWS_SQL = (
    f"{BOOKS_WITHOUT_NAN_SQL} ORDER BY genre NULLS FIRST, views DESC, id"
)


def dearest_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 35 sales by price."""
    return relational.top_k(read_table(spark, data_dir, "book_sales"), "price", 35)


TOP_SALES_BY_PRICE_SQL = (
    f"SELECT * FROM ({SALES_WITHOUT_NAN_SQL}) ORDER BY price DESC, id LIMIT 35"
)


def _read_book_and_sale_keys(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    books_df, sales_df = read_tables(spark, data_dir, "books", "book_sales")
    return (
        books_df.select("title", F.col("id").alias("book_id")),
        sales_df.select("title", F.col("id").alias("sale_id")),
    )
