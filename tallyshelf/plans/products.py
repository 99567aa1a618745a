"""Change log replay and incremental merges for the products table, and reports on the result."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyshelf.functions.numbers import clamp_lower, nan_to_null
from tallyshelf.operators.change_log import apply_change_log
from tallyshelf.operators.change_rules import Action, Rule, Rules
from tallyshelf.operators.relational import filter_threshold, summarise, top_k
from tallyshelf.storage.scratch import scratch_scope
from tallyshelf.storage.store import Store

PRODUCTS = "products"
# Default row limit for the most-updated report, and exclusive upper bound for low prices.
TOP_PRODUCTS = 10
LOW_PRICE_THRESHOLD = 100
# Keep this small: each merge batch rewrites the table.
MERGE_BATCHES = 3

# Rules for each change log method. Prices are clamped at zero, but stock may go negative. Only the
# string "True" makes a product available; a boolean parameter does not.
STOCK_RULES: Rules = {
    "price_abs": Rule(Action.SET, "price", floor=0),
    "price_percent": Rule(Action.SCALE, "price", floor=0),
    "quantity_add": Rule(Action.ADD, "quantity"),
    "quantity_sub": Rule(Action.SUBTRACT, "quantity"),
    "available": Rule(Action.FLAG, "is_available", test="param_text = 'True'"),
    "remove": Rule(Action.DELETE),
}

# Variant of STOCK_RULES that clamps stock at zero and accepts boolean parameters.
NO_BACKORDER_RULES: Rules = {
    **STOCK_RULES,
    "quantity_add": Rule(Action.ADD, "quantity", floor=0),
    "quantity_sub": Rule(Action.SUBTRACT, "quantity", floor=0),
    "available": Rule(
        Action.FLAG, "is_available", test="param_text = 'True' OR param_num = 1"
    ),
}


class LateCommandsError(ValueError):
    """Raised when late-arriving commands fall within an already merged range of the log."""


def prepare_opening_stock(products: DataFrame) -> DataFrame:
    """Prepare for replay: clamp prices at zero, null out NaN prices and reset update counters."""
    return products.withColumns(
        {
            "price": clamp_lower(nan_to_null("price")),
            "update_counter": F.lit(0).cast("long"),
        }
    )


def replay(
    products: DataFrame,
    updates: DataFrame,
    rules: Rules = STOCK_RULES,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return the products left after a full replay. Pass ``columns`` to skip computing others."""
    return apply_change_log(prepare_opening_stock(products), updates, rules, columns)


def get_stock_as_of(
    products: DataFrame, updates: DataFrame, seq: int | None, rules: Rules = STOCK_RULES
) -> DataFrame:
    """Return a snapshot as of ``seq`` (inclusive), or the opening stock if ``seq`` is ``None``."""
    as_of_seq = F.lit(seq).cast("long")
    updates_to_apply = updates.filter(F.col("seq") <= as_of_seq)
    return replay(products, updates_to_apply, rules).withColumn("as_of_seq", as_of_seq)


def get_log_midpoint(updates: DataFrame) -> int | None:
    """Return the midpoint of the log's ``seq`` range, or ``None`` for an empty log."""
    min_seq, max_seq = updates.agg(F.min("seq"), F.max("seq")).first()
    return None if min_seq is None else (min_seq + max_seq) // 2


def merge_change_log(
    store: Store,
    products: DataFrame,
    updates: DataFrame,
    batches: int = MERGE_BATCHES,
    rules: Rules = STOCK_RULES,
) -> None:
    """Merge pending commands into the stored products table in batches of roughly equal size.

    An empty store is initialized from ``products``. Each batch covers a ``seq`` range and commits
    its upper bound as a checkpoint, so a later call resumes from there after an interruption or
    once the log has grown. New commands within the merged range raise ``LateCommandsError``;
    handle those with ``tallyshelf.streaming.products`` or a full replay.
    """
    seq = F.col("seq")
    checkpoint_seq = store.progress.get("last_seq")
    table = (
        store.read(PRODUCTS) if PRODUCTS in store else prepare_opening_stock(products)
    )
    pending = (
        updates if checkpoint_seq is None else updates.filter(seq > checkpoint_seq)
    )
    upper_bounds = _compute_batch_upper_bounds(pending, batches)
    merged_range_count, *counts = updates.agg(
        *(F.count_if(seq <= end) for end in [checkpoint_seq, *upper_bounds])
    ).first()
    if (late_count := merged_range_count - store.progress.get("commands", 0)) > 0:
        raise LateCommandsError(
            f"The log has gained {late_count} commands before position {checkpoint_seq}"
        )

    for last_seq, command_count in zip(upper_bounds, counts):
        with scratch_scope(), store.transaction(
            last_seq=last_seq, commands=command_count
        ) as txn:
            txn.replace(
                PRODUCTS,
                apply_change_log(table, pending.filter(seq <= last_seq), rules),
            )
        table = store.read(PRODUCTS)
        pending = updates.filter(seq > last_seq)
    if PRODUCTS not in store:
        store.publish(PRODUCTS, table)


def get_most_updated(stock: DataFrame, k: int = TOP_PRODUCTS) -> DataFrame:
    """Return the top ``k`` rows by update count, breaking ties by id. Names may repeat."""
    return top_k(stock, "update_counter", k).select("name", "update_counter")


def summarize_price_by_category(stock: DataFrame) -> DataFrame:
    """Return the row count and the sum, min, max and mean of non-null prices per category."""
    return summarise(stock, "price", ["category"], count="count")


def summarize_quantity_by_category(stock: DataFrame) -> DataFrame:
    """Return the sum, min, max and mean of non-null quantities per category."""
    return summarise(stock, "quantity", ["category"])


def filter_below_price(
    stock: DataFrame, threshold: float = LOW_PRICE_THRESHOLD
) -> DataFrame:
    """Return the rows priced below ``threshold``, preserving the order of ``stock``."""
    low_priced = filter_threshold(stock, "price", "<", threshold)
    return low_priced.select("name", "price", "quantity", "category")


def summarize_stock_value_by_city(stock: DataFrame) -> DataFrame:
    """Return the row count, total quantity and stock value per origin city and availability."""
    return stock.groupBy("from_city", "is_available").agg(
        F.count("*").alias("product_count"),
        F.sum("quantity").alias("sum_quantity"),
        F.sum(F.col("price") * F.col("quantity")).alias("stock_value"),
    )


def _compute_batch_upper_bounds(updates: DataFrame, batches: int) -> list[int]:
    fractions = [(batch + 1) / batches for batch in range(batches)]
    quantiles, max_seq = updates.agg(
        F.percentile_approx("seq", fractions), F.max("seq")
    ).first()
    if max_seq is None:
        return []
    return sorted({min(quantile, max_seq) for quantile in quantiles[:-1]} | {max_seq})
