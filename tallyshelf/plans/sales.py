"""Reports on sales joined to the catalogue.

Several books may share a title, and a sale counts once for each of them. To avoid this join
fan-out, the reports pre-aggregate both sides to counts and sums per title and multiply them, so
even a hot title is a single row in the join. See Yan and Larson,
"Eager aggregation and lazy aggregation", VLDB 1995.

A ``title_sales`` argument is the output of ``aggregate_sales_by_title`` and can be reused across
reports.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyshelf.functions.dates import parse_date, parse_year_month
from tallyshelf.functions.numbers import nan_to_null
from tallyshelf.operators.relational import (
    count_by,
    sort_by,
    top_k,
    top_k_per_group,
    replace_nan_with_null,
)
from tallyshelf.operators.sketches import distinct_estimates, weighted_quantiles
from tallyshelf.operators.skew import join_inner, lookup_join
from tallyshelf.storage.scratch import materialize

# Default row limit for the most-viewed and best-seller reports.
TOP_TITLES = 5
PRICE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
MEASURES = ("sales_count", "total_sales", "priced")


def build_sales_aggregates() -> list[Column]:
    """Build aggregate expressions for the sales count and the sum of non-null, non-NaN prices."""
    return [
        F.count("*").alias("sales_count"),
        F.sum(nan_to_null("price")).alias("total_sales"),
    ]


def aggregate_sales_by_title(sales: DataFrame, *keys: str | Column) -> DataFrame:
    """Return the sales count, revenue and count of ``priced`` sales per title and ``keys``."""
    priced_count = F.count(nan_to_null("price")).alias("priced")
    return sales.groupBy("title", *keys).agg(*build_sales_aggregates(), priced_count)


def count_editions_by_title(books: DataFrame, key: str) -> DataFrame:
    """Count the ``editions`` per title and ``key``."""
    return count_by(books, ["title", key], "editions")


def aggregate_joined_sales(
    editions: DataFrame, title_sales: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute ``sales_count``, ``total_sales`` and ``avg_price`` over book-sale pairs by ``keys``.

    ``editions`` is the output of ``count_editions_by_title``. Grouping keys may come from either
    side. Any other keys of ``title_sales`` are rolled up first to avoid join fan-out.
    """
    sale_keys = [key for key in keys if key in title_sales.columns]
    title_sales = title_sales.groupBy("title", *sale_keys).agg(
        *(F.sum(name).alias(name) for name in MEASURES)
    )

    def weighted_sum(measure: str) -> Column:
        return F.sum(F.col(measure) * F.col("editions"))

    return (
        lookup_join(editions, title_sales, ["title"], spread_by=editions.columns)
        .groupBy(*keys)
        .agg(
            weighted_sum("sales_count").alias("sales_count"),
            weighted_sum("total_sales").alias("total_sales"),
            F.try_divide(weighted_sum("total_sales"), weighted_sum("priced")).alias(
                "avg_price"
            ),
        )
    )


def avg_price_by_genre(books: DataFrame, title_sales: DataFrame) -> DataFrame:
    """Return the mean sale price per genre, highest first."""
    totals = aggregate_joined_sales(
        count_editions_by_title(books, "genre"), title_sales, ["genre"]
    )
    return sort_by(totals.select("genre", "avg_price"), avg_price="desc", genre="desc")


def count_by_genre_place(books: DataFrame, title_sales: DataFrame) -> DataFrame:
    """Count sales per genre and channel, highest count first within each genre.

    ``title_sales`` must include ``place`` as a grouping key.
    """
    totals = aggregate_joined_sales(
        count_editions_by_title(books, "genre"), title_sales, ["genre", "place"]
    )
    counts = totals.select("genre", "place", "sales_count")
    return sort_by(counts, genre="asc", sales_count="desc", place="asc")


def sum_revenue_by_author(books: DataFrame, title_sales: DataFrame) -> DataFrame:
    """Return the revenue per author, highest first."""
    totals = aggregate_joined_sales(
        count_editions_by_title(books, "author"), title_sales, ["author"]
    )
    return sort_by(
        totals.select("author", "total_sales"), total_sales="desc", author="desc"
    )


def allocate_sales_by_author(books: DataFrame, title_sales: DataFrame) -> DataFrame:
    """Return sales and revenue per author, allocating each sale evenly across its title's books.

    Unlike ``sum_revenue_by_author``, the results sum to the actual sales of the catalogue's titles.
    """
    with_book_counts = title_sales.join(count_by(books, ["title"], "books"), "title")
    allocated_sales = with_book_counts.withColumns(
        {name: F.col(name) / F.col("books") for name in MEASURES}
    )
    totals = aggregate_joined_sales(
        count_editions_by_title(books, "author"), allocated_sales, ["author"]
    )
    return totals.select("author", "sales_count", "total_sales")


def count_top_viewed_sales(
    books: DataFrame, title_sales: DataFrame, k: int = TOP_TITLES
) -> DataFrame:
    """Count sales of the most viewed books, returning 0 for unsold books.

    Books with the same title and views are grouped and their counts summed. Selecting the top books
    first lets Spark filter out the sales of all other titles before aggregating.
    """
    top_viewed = materialize(
        top_k(count_editions_by_title(books, "views"), "views", k, tie_break="title"),
        "top",
    )
    sales_count = F.sum(F.col("editions") * F.coalesce("sales_count", F.lit(0)))
    counts = (
        top_viewed.join(
            title_sales.join(top_viewed, "title", "left_semi"), "title", "left"
        )
        .groupBy("title", "views")
        .agg(sales_count.alias("sales_count"))
    )
    return top_k(counts, "views", k, tie_break="title")


def get_best_sellers_per_genre(
    books: DataFrame, sales: DataFrame, k: int = TOP_TITLES
) -> DataFrame:
    """Return each genre's ``k`` best-selling titles, without weighting by edition count."""
    editions = count_editions_by_title(books, "genre")
    title_sales = lookup_join(
        editions, aggregate_sales_by_title(sales), ["title"], ["genre"]
    )
    best_sellers = top_k_per_group(
        title_sales, ["genre"], "sales_count", k, tie_break="title"
    )
    return best_sellers.select("genre", "position", "title", "sales_count")


def aggregate_monthly_by_genre(books: DataFrame, sales: DataFrame) -> DataFrame:
    """Return sales, revenue and mean price per month and genre. Invalid dates get a null month."""
    title_sales = aggregate_sales_by_title(
        sales, parse_year_month(F.col("date")).alias("month")
    )
    return aggregate_joined_sales(
        count_editions_by_title(books, "genre"), title_sales, ["month", "genre"]
    )


def aggregate_daily_by_place(sales: DataFrame) -> DataFrame:
    """Return the sales count and revenue per day and channel, excluding invalid dates."""
    dated_sales = sales.withColumn("sale_day", parse_date(F.col("date"))).dropna(
        subset="sale_day"
    )
    return dated_sales.groupBy("sale_day", "place").agg(*build_sales_aggregates())


def join_with_books(books: DataFrame, sales: DataFrame) -> DataFrame:
    """Inner join sales to books on title, returning one row per sale and matching book."""
    joined = join_inner(
        replace_nan_with_null(sales).withColumnRenamed("id", "sale_id"),
        books.select(F.col("id").alias("book_id"), "title", "author", "genre"),
        ["title"],
        left_id="sale_id",
        right_id="book_id",
    )
    return joined.select(
        "sale_id", "book_id", "title", "author", "genre", "price", "place", "date"
    )


def aggregate_sales_by_book(books: DataFrame, sales: DataFrame) -> DataFrame:
    """Return every book with its title's sales count and revenue, including unsold books."""
    title_sales = aggregate_sales_by_title(sales).drop("priced")
    return lookup_join(books, title_sales, ["title"], ["id"], "left").fillna(
        {"sales_count": 0}
    )


def estimate_price_quantiles_by_genre(
    books: DataFrame, sales: DataFrame, quantiles: Mapping[str, float] = PRICE_QUANTILES
) -> DataFrame:
    """Return approximate price quantiles and an exact count of book-sale pairs per genre.

    Null and NaN prices are excluded.
    """
    priced_sales = replace_nan_with_null(sales.select("id", "title", "price")).dropna(
        subset="price"
    )
    editions = materialize(count_editions_by_title(books, "genre"), "editions")
    weighted_sales = lookup_join(priced_sales, editions, ["title"], ["id"])
    estimates = weighted_quantiles(
        weighted_sales, ["genre"], "price", "editions", quantiles
    )
    return estimates.withColumnRenamed("total_weight", "price_count")


def estimate_titles_sold_by_month(sales: DataFrame) -> DataFrame:
    """Return the exact sales count and approximate distinct title count per month and channel."""
    sales_with_month = sales.withColumn("month", parse_year_month(F.col("date")))
    estimates = distinct_estimates(sales_with_month, ["month", "place"], "title")
    return estimates.withColumnsRenamed(
        {"total": "sales_count", "estimate": "title_estimate"}
    )
