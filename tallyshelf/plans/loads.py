"""Load delivered files into typed tables, assigning ids in input order.

Inputs are file tables or directory listings (see ``tallyshelf.sources.files``). Unreadable files
and invalid records are quarantined. With ``strict``, the files are validated first and any error
fails the load before it writes anything.
"""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyshelf.operators.change_rules import Rules
from tallyshelf.operators.conform import PROBLEMS
from tallyshelf.operators.relational import union_all
from tallyshelf.operators.row_ids import (
    TASK_POSITION,
    RUN,
    assign_row_ids,
    collect_run_stats,
    assign_ids_by_run,
    materialize_positions,
)
from tallyshelf.plans import feeds
from tallyshelf.plans.products import STOCK_RULES, prepare_opening_stock
from tallyshelf.sources.feed import (
    Delivery,
    filter_valid_records,
    build_quarantine_rows,
)
from tallyshelf.sources.files import FILE_ORDER, sort_into_runs, with_split_id
from tallyshelf.storage.scratch import materialize, scratch_scope
from tallyshelf.storage.store import Store, Transaction

QUARANTINE = "quarantine"
LOADED_FILES = "loaded_files"
MAX_ERRORS_SHOWN = 5


class BadDeliveryError(ValueError):
    """Raised when a strict load encounters an unreadable file or an invalid record."""


class LoadResult(NamedTuple):
    rows: DataFrame
    quarantine: DataFrame


def load(
    deliveries: Sequence[Delivery],
    id_column: str = "id",
    first_id: int = 1,
    strict: bool = False,
) -> LoadResult:
    """Union the valid records of feeds with the same schema, in the order given.

    Ids are sequential from ``first_id``, ordered by delivery, file and position in the file. Each
    file is parsed once, by the task that reads it. If the input splits cover non-overlapping file
    ranges, ids are assigned without a shuffle; otherwise the records are sorted.
    """
    if strict:
        validate_deliveries(deliveries)
    parsed_df = union_all(
        feed.parse(sort_into_runs(files), keep=[RUN, FILE_ORDER]).withColumn(
            "_delivery", F.lit(index)
        )
        for index, (feed, files) in enumerate(deliveries)
    )
    is_valid = F.isnull(PROBLEMS)
    materialized_df = materialize_positions(
        parsed_df.withColumn(RUN, F.xxhash64("_delivery", RUN)), counted=is_valid
    )
    valid_df = materialized_df.filter(F.isnotnull(TASK_POSITION))

    bounds = [
        F.struct(F.min("_delivery"), agg_fn(FILE_ORDER)) for agg_fn in (F.min, F.max)
    ]
    runs = collect_run_stats(
        valid_df, bounds[0].alias("first"), bounds[1].alias("last")
    )
    runs.sort(key=lambda run: run.first)
    if all(prev_run.last < next_run.first for prev_run, next_run in pairwise(runs)):
        indexed_df = assign_ids_by_run(valid_df, runs, id_column, first_id)
    else:
        indexed_df = assign_row_ids(
            valid_df, ["_delivery", FILE_ORDER, "record_no"], id_column, first_id
        )
    result_df = indexed_df.select(id_column, *deliveries[0].feed.columns)
    return LoadResult(
        result_df,
        build_quarantine_rows(materialized_df.filter(F.isnull(TASK_POSITION))),
    )


def stage(delivery: Delivery) -> LoadResult:
    """Load valid records without ids, for order-independent processing. Requires no shuffle."""
    parsed_df = materialize(delivery.parse(), "records")
    return LoadResult(
        filter_valid_records(parsed_df).select(delivery.feed.columns),
        build_quarantine_rows(parsed_df),
    )


def validate_deliveries(deliveries: Sequence[Delivery]) -> None:
    """Raise ``BadDeliveryError`` if anything would be quarantined."""
    errors_df = union_all(
        build_quarantine_rows(delivery.parse()) for delivery in deliveries
    )
    if sample_errors := errors_df.take(MAX_ERRORS_SHOWN):
        messages = [
            (
                f"{row.file_name}, record {row.record_no}: {row.field} is {row.reason}"
                if row.record_no
                else f"{row.file_name} is {row.reason}"
            )
            for row in sample_errors
        ]
        raise BadDeliveryError(
            "The delivery has problems, among them:\n" + "\n".join(messages)
        )


def load_books(files: DataFrame, strict: bool = False) -> LoadResult:
    """Load the book catalogue from pickled lists of dicts."""
    return load([Delivery(feeds.BOOKS, files)], strict=strict)


def load_sales(files: DataFrame, strict: bool = False) -> LoadResult:
    """Load sales from JSON arrays. Titles and dates are not validated."""
    return load([Delivery(feeds.SALES, files)], strict=strict)


def load_songs(
    text_files: DataFrame, packed_files: DataFrame, strict: bool = False
) -> LoadResult:
    """Load both song feeds into one table, text feed first, without deduplicating across feeds."""
    deliveries = [
        Delivery(feeds.TEXT_SONGS_FEED, text_files),
        Delivery(feeds.MSGPACK_SONGS_FEED, packed_files),
    ]
    return load(deliveries, strict=strict)


def load_products(files: DataFrame, strict: bool = False) -> LoadResult:
    """Load products for change log replay, with no negative prices and update counters at zero."""
    products_df, quarantine_df = load(
        [Delivery(feeds.PRODUCTS_FEED, files)], strict=strict
    )
    return LoadResult(prepare_opening_stock(products_df), quarantine_df)


def load_updates(
    files: DataFrame, strict: bool = False, rules: Rules = STOCK_RULES
) -> LoadResult:
    """Load the change log, with each command's sequence number in ``seq``."""
    return load(
        [Delivery(feeds.build_updates_feed(rules), files)],
        id_column="seq",
        strict=strict,
    )


def publish(store: Store, name: str, load_result: LoadResult) -> DataFrame:
    """Commit a loaded table and its quarantine atomically, and return the stored table."""
    with store.transaction() as txn:
        txn.replace(name, load_result.rows)
        txn.replace(QUARANTINE, load_result.quarantine)
    return store.read(name)


@scratch_scope()
def append_delivery(
    store: Store,
    name: str,
    delivery: Delivery,
    identity: str = "file_id",
    id_column: str = "id",
    strict: bool = False,
) -> None:
    """Incrementally append new files to a stored table, continuing from its maximum id.

    The rows, their quarantine and the list of loaded files are committed atomically, so reruns
    are idempotent. See ``find_unloaded_files`` for ``identity``.
    """
    delivery = find_unloaded_files(store, name, delivery, identity)
    if delivery is None:
        return
    max_id = (
        store.read(name).agg(F.max(id_column)).first()[0] if name in store else None
    )
    load_result = load([delivery], id_column, (max_id or 0) + 1, strict)
    with store.transaction() as txn:
        txn.append(name, load_result.rows)
        txn.append(QUARANTINE, load_result.quarantine)
        record_loaded_files(txn, name, delivery)


def find_unloaded_files(
    store: Store, name: str, delivery: Delivery, identity: str
) -> Delivery | None:
    """Return the files not yet committed to table ``name``, or ``None`` if all have been.

    ``identity`` is the column that uniquely identifies a file within a feed. Use ``file_name`` for
    a directory, because its file ids are reassigned on every listing.
    """
    if LOADED_FILES not in store:
        return delivery
    matches_source_and_table = (F.col("source") == delivery.feed.name) & (
        F.col("table_name") == name
    )
    loaded_files_df = store.read(LOADED_FILES).filter(matches_source_and_table)
    new_files_df = with_split_id(delivery.files).join(
        loaded_files_df, identity, "left_anti"
    )
    return None if new_files_df.isEmpty() else Delivery(delivery.feed, new_files_df)


def record_loaded_files(txn: Transaction, name: str, delivery: Delivery) -> None:
    lineage_columns = [
        F.lit(delivery.feed.name).alias("source"),
        F.lit(name).alias("table_name"),
    ]
    txn.append(
        LOADED_FILES, delivery.files.select(*lineage_columns, "file_id", "file_name")
    )
