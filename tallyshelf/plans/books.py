"""Reports on the book catalogue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyshelf.operators.components import connected_components
from tallyshelf.operators.relational import (
    filter_threshold,
    value_counts,
    summarise,
    top_k,
)
from tallyshelf.operators.skew import lookup_join
from tallyshelf.storage.scratch import materialize

# Default size of top-k reports, and the page count above which a book is considered long.
TOP_BOOKS = 35
LONG_BOOK_PAGES = 200


def top_viewed(books: DataFrame, k: int = TOP_BOOKS) -> DataFrame:
    """Return the ``k`` most viewed books, breaking ties by id."""
    return top_k(books, "views", k)


def rating_stats(books: DataFrame) -> DataFrame:
    """Return one row with the sum, min, max and mean rating, ignoring missing values."""
    return summarise(books, "rating")


def genre_frequency(books: DataFrame) -> DataFrame:
    """Count books per genre, most frequent first."""
    return value_counts(books, "genre")


def long_top_rated(
    books: DataFrame, pages_over: int = LONG_BOOK_PAGES, k: int = TOP_BOOKS
) -> DataFrame:
    """Return the ``k`` top-rated books with more than ``pages_over`` pages, breaking ties by id."""
    return top_k(filter_threshold(books, "pages", ">", pages_over), "rating", k)


def linked_editions(books: DataFrame) -> DataFrame:
    """Group editions into works using connected components over shared titles and ISBNs.

    Returns each ``id`` with its work's minimum id and edition count. Null and empty values never
    match. Each edition maps to the minimum id for its title, and each title links to the minimum
    title node sharing an ISBN, so the edge count is linear in group size rather than quadratic.
    """
    editions_df = books.select("id", "title", "isbn")
    nodes_df = materialize(
        _with_group_min(editions_df, "title", "id", "node").drop("title"), "editions"
    )
    edges_df = _with_group_min(nodes_df, "isbn", "node", "b").select(
        F.col("node").alias("a"), "b"
    )
    components_df = lookup_join(
        nodes_df, connected_components(edges_df), ["node"], ["id"], "left"
    )
    components_df = materialize(
        components_df.select("id", F.coalesce("component", "node").alias("work")),
        "works",
    )
    works_df = components_df.groupBy("work").agg(
        F.min("id").alias("work_id"), F.count("*").alias("work_size")
    )
    return lookup_join(components_df, works_df, ["work"], ["id"]).drop("work")


def _with_group_min(
    df: DataFrame, key: str, value_col: str, output_col: str
) -> DataFrame:
    """Add the minimum ``value_col`` per ``key``; rows with a null or empty key use their own."""
    group_min_df = (
        df.filter(F.col(key) != "").groupBy(key).agg(F.min(value_col).alias(output_col))
    )
    return lookup_join(df, group_min_df, [key], ["id"], "left").withColumn(
        output_col, F.coalesce(output_col, value_col)
    )
