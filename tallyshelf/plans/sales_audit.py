"""Data quality checks for the sales reports: unmatched titles, join fan-out and late arrivals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyshelf.functions.dates import parse_date
from tallyshelf.functions.text import normalize_text_key
from tallyshelf.operators.ordered import running_totals
from tallyshelf.operators.relational import count_by
from tallyshelf.operators.skew import lookup_join
from tallyshelf.plans.sales import build_sales_aggregates, aggregate_sales_by_title
from tallyshelf.storage.scratch import materialize

# A channel's current date is estimated as the median date of this many consecutive sales.
SALES_PER_BATCH = 15


def find_unmatched_titles(books: DataFrame, sales: DataFrame) -> DataFrame:
    """Return sold titles missing from the catalogue, which the joined reports silently drop."""
    title_sales = sales.groupBy("title").agg(
        *build_sales_aggregates(), F.min("id").alias("first_sale_id")
    )
    # Avoid an anti join: Spark may push it below the aggregation, where hot titles cause skew.
    joined = title_sales.join(count_by(books, ["title"], "editions"), "title", "left")
    return joined.filter(F.isnull("editions")).drop("editions")


def suggest_title_corrections(books: DataFrame, sales: DataFrame) -> DataFrame:
    """Return unmatched titles that match a book after case, trim and Unicode normalization.

    Each row includes the title's sales and a suggested ``catalogue_title``: the matching spelling
    that was added to the catalogue first.
    """
    normalized_title = normalize_text_key("title").alias("loosely")
    first_spelling = F.min_by("title", "id").alias("catalogue_title")
    title_lookup = (
        books.select("id", "title", normalized_title)
        .groupBy("loosely")
        .agg(first_spelling)
    )
    unmatched = materialize(
        find_unmatched_titles(books, sales).select("*", normalized_title),
        "unknown-titles",
    )
    corrections = lookup_join(unmatched, title_lookup, ["loosely"], ["title"])
    return corrections.select("title", "catalogue_title", "sales_count", "total_sales")


def audit_join_fanout(books: DataFrame, sales: DataFrame) -> DataFrame:
    """Measure how much the joined reports overcount each sold title shared by multiple books."""
    duplicate_titles = (
        books.groupBy("title")
        .agg(
            F.count("*").alias("book_count"),
            F.count_distinct("author").alias("author_count"),
        )
        .filter(F.col("book_count") > 1)
    )
    return duplicate_titles.join(aggregate_sales_by_title(sales), "title").select(
        "title",
        "book_count",
        "author_count",
        "sales_count",
        (F.col("book_count") * F.col("sales_count")).alias("pair_count"),
        "total_sales",
        (F.col("total_sales") * (F.col("book_count") - 1)).alias("overcounted_sales"),
    )


def compute_arrival_delays(sales: DataFrame) -> DataFrame:
    """Aggregate sales by channel and days late, to show when a day's totals are final.

    Each channel's sales with valid dates are split into batches of ``SALES_PER_BATCH`` in arrival
    order. A sale's delay is the number of days from its date to the previous batch's median date.
    The median is robust to late sales and mistyped dates, and they do not affect later medians.
    """
    parsed_sales = sales.select(
        "id", "place", "price", parse_date(F.col("date")).alias("day")
    )
    dated_sales = parsed_sales.dropna(subset="day").withColumn(
        "arrival", F.lit(1).cast("long")
    )
    batch = F.floor((F.col("arrival") - 1) / SALES_PER_BATCH)
    # Emit each sale twice: for its own batch (votes = 0) and the next batch's median (votes = 1).
    exploded = running_totals(dated_sales, "place", "id", arrival=F.sum).select(
        "place",
        "price",
        "day",
        F.posexplode(F.array(batch, batch + 1)).alias("votes", "batch"),
    )
    previous_batch_day = F.when(F.col("votes") == 1, F.unix_date("day"))
    reference_day = (
        F.median(previous_batch_day)
        .over(Window.partitionBy("place", "batch"))
        .cast("long")
    )
    delays = exploded.withColumn(
        "days_late", F.greatest(reference_day - F.unix_date("day"), F.lit(0))
    )
    return (
        delays.filter("votes = 0")
        .groupBy("place", "days_late")
        .agg(*build_sales_aggregates())
    )
