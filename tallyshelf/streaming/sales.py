"""Incrementally update sales reports from a stream. Late-arriving sales are never dropped."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyshelf.functions.dates import parse_date
from tallyshelf.operators.merge import add_to_totals
from tallyshelf.plans.loads import QUARANTINE
from tallyshelf.plans.sales import (
    aggregate_daily_by_place,
    aggregate_joined_sales,
    count_editions_by_title,
    aggregate_sales_by_title,
)
from tallyshelf.storage.scratch import materialize
from tallyshelf.storage.store import Store, Transaction
from tallyshelf.streaming.batches import start_micro_batches

GENRE_PLACE_COUNTS = "sales_count_by_genre_and_place"
AUTHOR_TOTALS = "total_sales_by_author"
DAILY_SALES = "sales_by_day"


def keep_genre_place_counts(
    sales: DataFrame, books: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Maintain a table of sales counts per genre and channel."""
    editions_df = materialize(count_editions_by_title(books, "genre"), "editions")
    keys = ["genre", "place"]

    def merge_batch(batch_df: DataFrame, txn: Transaction) -> None:
        totals_df = aggregate_joined_sales(
            editions_df, aggregate_sales_by_title(batch_df, "place"), keys
        )
        _upsert_increments(
            store, txn, GENRE_PLACE_COUNTS, totals_df.select(*keys, "sales_count"), keys
        )

    return start_micro_batches(
        sales.select("title", "price", "place"), store, merge_batch, interval
    )


def keep_author_totals(
    sales: DataFrame, books: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Maintain a table of revenue per author."""
    editions_df = materialize(count_editions_by_title(books, "author"), "editions")
    keys = ["author"]

    def merge_batch(batch_df: DataFrame, txn: Transaction) -> None:
        totals_df = aggregate_joined_sales(
            editions_df, aggregate_sales_by_title(batch_df), keys
        )
        _upsert_increments(
            store, txn, AUTHOR_TOTALS, totals_df.select(*keys, "total_sales"), keys
        )

    return start_micro_batches(
        sales.select("title", "price"), store, merge_batch, interval
    )


def keep_daily_sales(
    sales: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Maintain a table of sales counts and revenue per day and channel.

    Late-arriving sales update the totals for their sale date. Sales without a valid date are
    quarantined.
    """

    def merge_batch(batch_df: DataFrame, txn: Transaction) -> None:
        _upsert_increments(
            store,
            txn,
            DAILY_SALES,
            aggregate_daily_by_place(batch_df),
            ["sale_day", "place"],
        )
        txn.append(QUARANTINE, batch_df.filter(parse_date(F.col("date")).isNull()))

    return start_micro_batches(sales, store, merge_batch, interval)


def _upsert_increments(
    store: Store,
    txn: Transaction,
    table_name: str,
    increments_df: DataFrame,
    keys: Sequence[str],
) -> None:
    """Add a batch's increments to the stored totals and upsert the affected groups.

    The stored table is the only state, so each batch can pre-aggregate its sales by title before
    joining the catalogue. A stateful aggregation after the join would not allow that.
    """
    if table_name in store:
        increments_df = add_to_totals(store.read(table_name), increments_df, keys)
    txn.upsert(table_name, increments_df, keys)
