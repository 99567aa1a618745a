"""End-to-end jobs that sync stored tables with source deliveries.

Each job commits all its outputs atomically, including the quarantine table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyshelf.functions.numbers import WIDE_INTEGER
from tallyshelf.functions.text import canonicalize_text_key, empty_to_null
from tallyshelf.operators.conform import PROBLEMS
from tallyshelf.operators.relational import union_all, replace_nan_with_null
from tallyshelf.operators.row_ids import assign_row_ids
from tallyshelf.operators.skew import lookup_join
from tallyshelf.plans import feeds
from tallyshelf.plans.loads import (
    QUARANTINE,
    load,
    record_loaded_files,
    find_unloaded_files,
)
from tallyshelf.plans.products import prepare_opening_stock
from tallyshelf.sources.feed import Delivery, build_quarantine_rows
from tallyshelf.storage.scratch import materialize, scratch_scope
from tallyshelf.storage.store import Store

CATALOGUE = "books"
COMMANDS = "product_updates"
NEW_NAMES = "new_product_names"
SONG_MASTER = "song_master"

_BOOK_KEY = ["title", "author"]
_COMMAND_TYPE = "struct<method: string, param_num: double, param_text: string>"
_SYNCED_FIELDS = ("price", "quantity", "is_available")


@scratch_scope()
def merge_books(
    store: Store, books: DataFrame, files: DataFrame, identity: str = "file_id"
) -> None:
    """Upsert unprocessed book files into the stored catalogue, which is initialized from ``books``.

    Books match on non-empty title and author, and incoming records are deduplicated on that key,
    keeping the latest. That record updates the views and rating of every matching stored book,
    unless the new value is null. Unmatched records are inserted with ids following the current
    maximum. ``action`` records the latest merge's effect on each row: ``inserted``, ``updated`` or
    ``unchanged``.
    """
    delivery = find_unloaded_files(
        store, CATALOGUE, Delivery(feeds.BOOKS, files), identity
    )
    if delivery is None:
        return
    target = (
        store.read(CATALOGUE).drop("action")
        if CATALOGUE in store
        else replace_nan_with_null(books)
    )
    records, quarantine = load([delivery])
    has_merge_key = ((F.col("title") != "") & (F.col("author") != "")).eqNullSafe(True)
    latest_record = F.max_by(F.struct("*"), "id").alias("last")
    latest_books = materialize(
        records.filter(has_merge_key).groupBy(_BOOK_KEY).agg(latest_record),
        "latest-books",
    )

    updated = lookup_join(target, latest_books, _BOOK_KEY, ["id"], "left")
    new_values = {
        name: F.coalesce(f"last.{name}", name) for name in ("rating", "views")
    }
    same_rating, same_views = (
        value.eqNullSafe(F.col(name)) for name, value in new_values.items()
    )
    action = F.when(same_rating & same_views, "unchanged").otherwise("updated")
    updated = updated.withColumns(new_values | {"action": action}).select(
        *target.columns, "action"
    )

    unmatched = latest_books.join(
        target.select(_BOOK_KEY).distinct(), _BOOK_KEY, "left_anti"
    )
    new_books = union_all([unmatched.select("last.*"), records.filter(~has_merge_key)])
    first_id = (target.agg(F.max("id")).first()[0] or 0) + 1
    new_books = assign_row_ids(
        new_books.withColumnRenamed("id", "_order"), ["_order"], first_id=first_id
    )
    inserted = new_books.select(*target.columns, F.lit("inserted").alias("action"))
    with store.transaction() as txn:
        txn.replace(CATALOGUE, updated.union(inserted))
        txn.append(QUARANTINE, quarantine)
        record_loaded_files(txn, CATALOGUE, delivery)


@scratch_scope()
def derive_change_log(store: Store, products: DataFrame, files: DataFrame) -> None:
    """Diff ``products`` against a full source snapshot and publish the resulting change log.

    Names absent from both valid and invalid source records are removed. Otherwise, a command is
    emitted for a field if all valid records for the name share a value that differs from at least
    one stored row. Quantity commands also require all stored rows for the name to share a quantity.
    There is no insert command, so names missing from ``products`` are published separately.
    """
    parsed = materialize(Delivery(feeds.PRODUCTS_FEED, files).parse(), "records")
    source_values = _get_unanimous_values(
        prepare_opening_stock(parsed), F.isnull(PROBLEMS), "wanted"
    )
    current_values = _get_unanimous_values(
        prepare_opening_stock(products), F.lit(True), "held"
    )
    joined = materialize(current_values.join(source_values, "name", "full"), "names")

    def build_command(
        method: str,
        condition: Column,
        number: Column | None = None,
        text: Column | None = None,
    ):
        return F.when(
            condition, F.struct(*map(F.lit, (method, number, text))).cast(_COMMAND_TYPE)
        )

    def has_changed(field: str) -> Column:
        source_value = F.col(f"wanted.{field}")
        return source_value.isNotNull() & ~source_value.eqNullSafe(
            F.col(f"held.{field}")
        )

    quantity_delta = F.col("wanted.quantity").cast(WIDE_INTEGER) - F.col(
        "held.quantity"
    )
    availability_text = F.when(F.col("wanted.is_available"), "True").otherwise("False")
    candidates = F.array(
        build_command("remove", F.isnull("wanted")),
        build_command("price_abs", has_changed("price"), F.col("wanted.price")),
        build_command("available", has_changed("is_available"), text=availability_text),
        build_command("quantity_add", quantity_delta > 0, quantity_delta),
        build_command("quantity_sub", quantity_delta < 0, -quantity_delta),
    )
    commands = joined.dropna(subset="held").select(
        "name", F.inline(F.array_compact(candidates))
    )
    with store.transaction() as txn:
        txn.replace(QUARANTINE, build_quarantine_rows(parsed))
        txn.replace(NEW_NAMES, joined.filter(F.isnull("held")).select("name"))
        txn.replace(COMMANDS, assign_row_ids(commands, ["name", "method"], "seq"))


@scratch_scope()
def build_song_master(
    store: Store, text_files: DataFrame, packed_files: DataFrame
) -> None:
    """Deduplicate songs across both feeds and publish one master record per song.

    Records match on artist and song name, ignoring case, surrounding whitespace and Unicode form.
    Records missing either field are never merged. A master record takes its id, artist and song
    name from the first record, and the first non-null value for every other field.
    """
    deliveries = list(map(Delivery, feeds.RAW_SONG_FEEDS, (text_files, packed_files)))
    records, quarantine = load(deliveries)
    artist_key, song_key = (
        empty_to_null(canonicalize_text_key(field)) for field in ("artist", "song")
    )
    keyed_records = records.withColumns({"_artist": artist_key, "_name": song_key})
    fallback_key = F.when(F.isnull("_artist") | F.isnull("_name"), F.col("id")).alias(
        "_alone"
    )

    def get_first_value(field: str) -> Column:
        is_eligible = F.lit(True) if field in ("artist", "song") else F.isnotnull(field)
        return F.min_by(field, F.when(is_eligible, F.col("id"))).alias(field)

    songs = keyed_records.groupBy("_artist", "_name", fallback_key).agg(
        F.min("id").alias("song_id"),
        *map(get_first_value, deliveries[0].feed.columns),
        F.count("*").alias("record_count"),
    )
    with store.transaction() as txn:
        txn.replace(SONG_MASTER, songs.drop("_artist", "_name", "_alone"))
        txn.replace(QUARANTINE, quarantine)


def _get_unanimous_values(
    df: DataFrame, condition: Column, output_column: str
) -> DataFrame:
    """Return a struct per product name of the values shared by all rows matching ``condition``.

    A field is null unless all those rows have the same non-null value.
    """

    def get_unanimous_value(field: str) -> Column:
        value = F.when(condition, F.col(field))
        is_unanimous = (F.min(value) == F.max(value)) & (
            F.count(value) == F.count_if(condition)
        )
        return F.when(is_unanimous, F.min(value)).alias(field)

    values = F.struct(*map(get_unanimous_value, _SYNCED_FIELDS)).alias(output_column)
    return df.dropna(subset="name").groupBy("name").agg(values)
