"""Maintain the products table from a stream of update commands that may arrive out of order.

A late command must be applied at its original position in the log, so the current row alone is
not enough and the store also keeps a journal of effects. Each batch appends to the journal, replays
the affected product names from the initial snapshot, and upserts only those rows. The journal is
periodically compacted to one row per name plus, for names that have not been deleted, the
order-dependent changes since the last assignment. Commands for unknown names are never stored.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyshelf.operators.change_log import DELETED_AT, ChangeLogReplay
from tallyshelf.operators.change_rules import Rules
from tallyshelf.operators.skew import lookup_join
from tallyshelf.plans.products import PRODUCTS, STOCK_RULES, prepare_opening_stock
from tallyshelf.storage.scratch import materialize
from tallyshelf.storage.store import Store, Transaction
from tallyshelf.streaming.batches import start_micro_batches

OPENING_PRODUCTS = "opening_products"
JOURNAL = "journal"
PRODUCT_NAMES = "product_names"
PRUNE_EVERY = 7


def keep_products(
    updates: DataFrame,
    products: DataFrame,
    store: Store,
    rules: Rules = STOCK_RULES,
    interval: str | None = None,
) -> StreamingQuery:
    """Update the products table to match a replay of all commands so far, including late ones."""
    if OPENING_PRODUCTS not in store:
        with store.transaction() as txn:
            txn.replace(OPENING_PRODUCTS, prepare_opening_stock(products))
            txn.replace(PRODUCTS, prepare_opening_stock(products))
            txn.replace(PRODUCT_NAMES, products.select("name").distinct())
    initial_df = store.read(OPENING_PRODUCTS)
    known_names_df = store.read(PRODUCT_NAMES)
    replay = ChangeLogReplay(rules, initial_df.schema)

    def merge_batch(batch_df: DataFrame, txn: Transaction) -> None:
        affected_names_df = (
            batch_df.select("name").distinct().join(known_names_df, "name")
        )
        affected_names_df = materialize(affected_names_df, "touched-names")
        batch_df = lookup_join(
            batch_df, affected_names_df, ["name"], ["seq"], "left_semi"
        )
        if JOURNAL in store and len(store.folders(JOURNAL)) >= PRUNE_EVERY:
            txn.replace(
                JOURNAL, replay.prune(store.read(JOURNAL).unionByName(batch_df))
            )
        else:
            txn.append(JOURNAL, replay.prune(batch_df))
        effects_df = lookup_join(
            txn.written(JOURNAL), affected_names_df, ["name"], ["seq"], "left_semi"
        )
        base_df = lookup_join(
            initial_df, affected_names_df, ["name"], ["id"], "left_semi"
        )
        changes_df = replay.apply(base_df, materialize(effects_df, "touched-effects"))
        changes_df = changes_df.withColumn(
            "deleted", F.col(DELETED_AT).isNotNull()
        ).drop(DELETED_AT)
        txn.upsert(PRODUCTS, changes_df, ["id"], deleted="deleted")

    return start_micro_batches(replay.effects(updates), store, merge_batch, interval)
