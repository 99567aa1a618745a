"""Queries on book sales."""

from pyspark.sql import DataFrame, SparkSession

from tallyshelf.plans import sales, sales_audit
from tallyshelf.sources.tables import read_table, read_tables
from tallyshelf.storage.store import scratch_store

SALES_WITHOUT_NAN_SQL = (
    "SELECT * REPLACE (if(isnan(price), NULL, price) AS price) FROM book_sales"
)
SALE_DAY_SQL = """
    CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND date >= '0001'
         THEN try_cast(date AS DATE) END
"""


def sales_with_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join sales to books on title and publish one row per matching pair."""
    joined_df = sales.join_with_books(*_read_books_and_sales(spark, data_dir))
    return scratch_store(spark).publish("sales_with_books", joined_df)


SALES_WITH_BOOKS_SQL = f"""
    SELECT s.id AS sale_id, b.id AS book_id, title, author, genre, price, place, date
    FROM ({SALES_WITHOUT_NAN_SQL}) s JOIN books b USING (title)
"""


def sales_avg_price_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average sale price per genre, highest first."""
    return sales.avg_price_by_genre(*_read_books_and_title_totals(spark, data_dir))


SALES_AVG_PRICE_BY_GENRE_SQL = f"""
    SELECT genre, avg(price) AS avg_price FROM ({SALES_WITH_BOOKS_SQL})
    GROUP BY genre ORDER BY avg_price DESC, genre DESC
"""


def sales_count_by_genre_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales per genre and channel."""
    return sales.count_by_genre_place(
        *_read_books_and_title_totals(spark, data_dir, "place")
    )


SALES_COUNT_BY_GENRE_PLACE_SQL = f"""
    SELECT genre, place, count(*) AS sales_count FROM ({SALES_WITH_BOOKS_SQL})
    GROUP BY genre, place ORDER BY genre NULLS FIRST, sales_count DESC, place NULLS FIRST
"""


def sales_of_top_viewed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales for each of the five most viewed books."""
    return sales.count_top_viewed_sales(*_read_books_and_title_totals(spark, data_dir))


SALES_OF_TOP_VIEWED_SQL = """
    SELECT title, views, count(s.id) AS sales_count FROM books LEFT JOIN book_sales s USING (title)
    GROUP BY title, views ORDER BY views DESC, title NULLS FIRST LIMIT 5
"""


def sales_total_by_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total revenue per author, highest first."""
    return sales.sum_revenue_by_author(*_read_books_and_title_totals(spark, data_dir))


SALES_TOTAL_BY_AUTHOR_SQL = f"""
    SELECT author, sum(price) AS total_sales FROM ({SALES_WITH_BOOKS_SQL})
    GROUP BY author ORDER BY total_sales DESC, author DESC
"""


def sales_shares_by_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum sales and revenue per author, allocating each sale evenly across books with its title."""
    return sales.allocate_sales_by_author(
        *_read_books_and_title_totals(spark, data_dir)
    )


SALES_SHARES_BY_AUTHOR_SQL = f"""
    SELECT author, sum(1 / books) AS sales_count, sum(price / books) AS total_sales
    FROM (SELECT *, count(*) OVER (PARTITION BY sale_id) AS books FROM ({SALES_WITH_BOOKS_SQL}))
    GROUP BY author
"""


def books_with_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales count and revenue per book, including books with no sales."""
    book_totals_df = sales.aggregate_sales_by_book(
        *_read_books_and_sales(spark, data_dir)
    )
    return book_totals_df.select("id", "title", "views", "sales_count", "total_sales")


BOOKS_WITH_SALES_SQL = f"""
    SELECT b.id, title, views, count(s.id) AS sales_count, sum(price) AS total_sales
    FROM books b LEFT JOIN ({SALES_WITHOUT_NAN_SQL}) s USING (title) GROUP BY ALL
"""


def sales_unknown_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sold titles with no match in the catalogue."""
    return sales_audit.find_unmatched_titles(*_read_books_and_sales(spark, data_dir))


SALES_UNKNOWN_TITLES_SQL = f"""
    SELECT title, count(*) AS sales_count, sum(price) AS total_sales, min(id) AS first_sale_id
    FROM ({SALES_WITHOUT_NAN_SQL}) ANTI JOIN books USING (title) GROUP BY title
"""


def sales_title_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sold titles that match the catalogue only after normalization.

    Normalization covers case, leading and trailing spaces, and Unicode form.
    """
    return sales_audit.suggest_title_corrections(
        *_read_books_and_sales(spark, data_dir)
    )


SALES_TITLE_REPAIRS_SQL = f"""
    SELECT s.title, arg_min(b.title, b.id) AS catalogue_title, sales_count, total_sales
    FROM ({SALES_UNKNOWN_TITLES_SQL}) s JOIN books b
      ON nfc_normalize(lower(trim(s.title))) = nfc_normalize(lower(trim(b.title)))
    GROUP BY ALL
"""


def sales_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales count and revenue by channel and arrival delay in days."""
    return sales_audit.compute_arrival_delays(read_table(spark, data_dir, "book_sales"))


SALES_ARRIVAL_DELAYS_SQL = f"""
    WITH dated AS (
        SELECT *, (row_number() OVER (PARTITION BY place ORDER BY id) - 1) // 15 AS batch
        FROM (SELECT *, {SALE_DAY_SQL} AS day FROM ({SALES_WITHOUT_NAN_SQL})) WHERE day IS NOT NULL
    ), batches AS (
        SELECT place, batch, list(day ORDER BY day)[8] AS today FROM dated GROUP BY place, batch
    )
    SELECT d.place, greatest(today - day, 0) AS days_late,
           count(*) AS sales_count, sum(price) AS total_sales
    FROM dated d
    LEFT JOIN batches b ON d.place IS NOT DISTINCT FROM b.place AND d.batch = b.batch + 1
    GROUP BY ALL
"""


def sales_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure report overcounting caused by join fan-out on titles shared by multiple books."""
    return sales_audit.audit_join_fanout(*_read_books_and_sales(spark, data_dir))


SALES_FANOUT_AUDIT_SQL = f"""
    SELECT title, count(DISTINCT book_id) AS book_count, count(DISTINCT author) AS author_count,
           count(DISTINCT sale_id) AS sales_count, count(*) AS pair_count,
           sum(price) / book_count AS total_sales, sum(price) - total_sales AS overcounted_sales
    FROM ({SALES_WITH_BOOKS_SQL}) GROUP BY title HAVING book_count > 1
"""


def sales_monthly_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales count, revenue and average price per month and genre."""
    return sales.aggregate_monthly_by_genre(*_read_books_and_sales(spark, data_dir))


SALES_MONTHLY_BY_GENRE_SQL = f"""
    SELECT strftime({SALE_DAY_SQL}, '%Y-%m') AS month, genre, count(*) AS sales_count,
           sum(price) AS total_sales, avg(price) AS avg_price
    FROM ({SALES_WITH_BOOKS_SQL}) GROUP BY ALL
"""


def sales_best_sellers_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five best-selling titles in each genre."""
    return sales.get_best_sellers_per_genre(*_read_books_and_sales(spark, data_dir))


SALES_BEST_SELLERS_PER_GENRE_SQL = f"""
    SELECT genre,
           row_number() OVER (PARTITION BY genre ORDER BY sales_count DESC, title) AS position,
           title, sales_count
    FROM (SELECT genre, title, count(DISTINCT sale_id) AS sales_count
          FROM ({SALES_WITH_BOOKS_SQL}) GROUP BY ALL)
    QUALIFY position <= 5
"""


def approx_price_quantiles_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of sale price per genre."""
    return sales.estimate_price_quantiles_by_genre(
        *_read_books_and_sales(spark, data_dir)
    )


def approx_titles_sold_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct titles sold per month and channel."""
    return sales.estimate_titles_sold_by_month(
        read_table(spark, data_dir, "book_sales")
    )


def _read_books_and_sales(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "books", "book_sales")


def _read_books_and_title_totals(
    spark: SparkSession, data_dir: str, *keys: str
) -> list[DataFrame]:
    books_df, sales_df = _read_books_and_sales(spark, data_dir)
    return [books_df, sales.aggregate_sales_by_title(sales_df, *keys)]
