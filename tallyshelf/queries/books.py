"""Queries on the book catalogue."""

from pyspark.sql import DataFrame, SparkSession

from tallyshelf.plans import books
from tallyshelf.sources.tables import read_table

BOOKS_WITHOUT_NAN_SQL = (
    "SELECT * REPLACE (if(isnan(rating), NULL, rating) AS rating) FROM books"
)


def books_top_viewed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 35 most viewed books."""
    return books.top_viewed(read_table(spark, data_dir, "books"))


BOOKS_TOP_VIEWED_SQL = f"{BOOKS_WITHOUT_NAN_SQL} ORDER BY views DESC, id LIMIT 35"


def books_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sum, min, max and mean of the ratings."""
    return books.rating_stats(read_table(spark, data_dir, "books"))


BOOKS_RATING_STATS_SQL = f"""
    SELECT sum(rating) AS sum_rating, min(rating) AS min_rating,
           max(rating) AS max_rating, avg(rating) AS avg_rating
    FROM ({BOOKS_WITHOUT_NAN_SQL})
"""


def books_genre_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count books per genre, most frequent first."""
    return books.genre_frequency(read_table(spark, data_dir, "books"))


BOOKS_GENRE_FREQUENCY_SQL = """
    SELECT genre, count(*) AS count FROM books GROUP BY genre ORDER BY count DESC, genre DESC
"""


def books_long_top_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 35 highest-rated books with more than 200 pages."""
    return books.long_top_rated(read_table(spark, data_dir, "books"))


BOOKS_LONG_TOP_RATED_SQL = f"""
    SELECT * FROM ({BOOKS_WITHOUT_NAN_SQL}) WHERE pages > 200 ORDER BY rating DESC, id LIMIT 35
"""


def books_linked_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each edition to its work: the connected component formed by shared titles and ISBNs."""
    return books.linked_editions(read_table(spark, data_dir, "books"))


BOOKS_LINKED_EDITIONS_SQL = """
    WITH RECURSIVE links AS (
        SELECT a.id, b.id AS other FROM books a JOIN books b USING (title) WHERE title <> ''
        UNION
        SELECT a.id, b.id AS other FROM books a JOIN books b USING (isbn) WHERE isbn <> ''
    ), reached AS (
        SELECT id, id AS other FROM books
        UNION
        SELECT reached.id, links.other FROM reached JOIN links ON links.id = reached.other
    )
    SELECT id, min(other) AS work_id, count(*) AS work_size FROM reached GROUP BY id
"""
