"""Change log audits: net changes, skipped commands, deletions and stock reconciliation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyshelf.operators.change_log import DELETED_AT, ChangeLogReplay
from tallyshelf.operators.change_rules import (
    Rules,
    has_usable_param,
    is_delete,
    is_known_method,
)
from tallyshelf.operators.relational import count_by, replace_nan_with_null
from tallyshelf.operators.sketches import frequent_values
from tallyshelf.operators.skew import lookup_join
from tallyshelf.plans.products import PRODUCTS, STOCK_RULES, prepare_opening_stock
from tallyshelf.sources.tables import TABLE_SCHEMAS
from tallyshelf.storage.scratch import materialize
from tallyshelf.storage.store import Store

ARCHIVE = "removed_products"
FREQUENT_NAME_SHARE = 0.002
MAX_EDIT_DISTANCE = 2


def net_changes(updates: DataFrame) -> DataFrame:
    """Compact the change log to one row per product name. Deleted names have null change columns.

    A product's final price is ``coalesce(set_price, price) * price_factor``.
    """
    replay = ChangeLogReplay(STOCK_RULES, StructType.fromDDL(TABLE_SCHEMAS[PRODUCTS]))
    effects_df = replay.effects(updates)
    totals_df = replay.totals(effects_df)
    # Derive net changes by replaying onto a baseline row (price 1, quantity 0), ignoring price_set.
    baseline_df = totals_df.select(
        "name",
        F.xxhash64("name").alias("id"),
        F.col("price_set").alias("set_price"),
        F.lit(1.0).alias("price"),
        F.lit(0).cast("long").alias("quantity"),
        F.lit(None).cast("boolean").alias("is_available"),
    )
    relative_totals_df = totals_df.withColumn("price_set", F.lit(None).cast("double"))
    is_removed = F.col(DELETED_AT).isNotNull()
    change_columns = {
        "set_price": F.col("set_price"),
        "price_factor": F.col("price"),
        "quantity_delta": F.col("quantity"),
        "is_available": F.col("is_available"),
        "update_count": F.col("update_counter"),
    }
    return replay.apply(baseline_df, effects_df, relative_totals_df).select(
        "name",
        is_removed.alias("removed"),
        *(
            F.when(~is_removed, value).alias(name)
            for name, value in change_columns.items()
        ),
    )


def command_outcomes(
    products: DataFrame, updates: DataFrame, rules: Rules = STOCK_RULES
) -> DataFrame:
    """Return each command's affected row count and outcome: applied, or its first skip reason."""
    names_df = count_by(products, ["name"], "lots").join(
        _first_deletes(updates, rules), "name", "left"
    )
    # Materializing gives the lookup a known size, which often avoids shuffling the change log.
    names_df = materialize(names_df, "names")
    outcome = (
        F.when(~is_known_method(rules).eqNullSafe(True), "unknown_method")
        .when(~has_usable_param(rules).eqNullSafe(True), "bad_param")
        .when(F.isnull("lots"), "unknown_name")
        .when(F.col("removed_seq") < F.col("seq"), "already_removed")
        .otherwise("applied")
    )
    rows_affected = F.when(F.col("outcome") == "applied", F.col("lots")).otherwise(0)
    return (
        lookup_join(updates, names_df, ["name"], ["seq"], "left")
        .withColumn("outcome", outcome)
        .select("seq", "outcome", rows_affected.alias("rows_hit"))
    )


def unknown_methods(updates: DataFrame, rules: Rules = STOCK_RULES) -> DataFrame:
    """Return the unknown methods that replay skips, with their command count and ``seq`` range.

    ``likely_method`` is the closest known method within ``MAX_EDIT_DISTANCE`` edits, ignoring case
    and surrounding spaces. To apply a misspelled method's commands, map it to the same rule.
    """
    unknown_df = updates.filter(~is_known_method(rules).eqNullSafe(True))
    method_counts_df = unknown_df.groupBy("method").agg(
        F.count("*").alias("command_count"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )

    def score_candidate(known_method: str) -> Column:
        edit_distance = F.levenshtein(
            F.lower(F.trim("method")), F.lit(known_method.lower())
        )
        return F.struct(
            edit_distance.alias("typos"), F.lit(known_method).alias("known")
        )

    best_match = F.array_min(F.array(*map(score_candidate, rules)))
    return method_counts_df.withColumn(
        "likely_method", F.when(best_match.typos <= MAX_EDIT_DISTANCE, best_match.known)
    )


def archive_removed(
    store: Store, products: DataFrame, updates: DataFrame, rules: Rules = STOCK_RULES
) -> None:
    """Apply only the deletes, committing the remaining products and an archive of deleted ones."""
    deletes_df = materialize(_first_deletes(updates, rules), "removals")
    joined_df = lookup_join(
        replace_nan_with_null(products), deletes_df, ["name"], ["id"], "left"
    )
    is_removed = F.col("removed_seq").isNotNull()
    with store.transaction() as txn:
        txn.replace(
            ARCHIVE,
            joined_df.filter(is_removed).select(*products.columns, "removed_seq"),
        )
        txn.replace(PRODUCTS, joined_df.filter(~is_removed).select(*products.columns))


def replay_balance(
    products: DataFrame, updates: DataFrame, rules: Rules = STOCK_RULES
) -> DataFrame:
    """Reconcile rows and quantity per category across replay: after = before - removed + moved."""
    opening_df = prepare_opening_stock(products).withColumn(
        "opening", F.col("quantity")
    )
    replay = ChangeLogReplay(rules, opening_df.schema, columns=["quantity"])
    replayed_df = replay.apply(opening_df, replay.effects(updates))
    is_active = F.col(DELETED_AT).isNull()
    opening_qty = F.col("opening")
    closing_qty = F.col("quantity")

    def sum_or_zero(quantity: Column) -> Column:
        return F.coalesce(F.sum(quantity), F.lit(0))

    return replayed_df.groupBy("category").agg(
        F.count("*").alias("rows_before"),
        F.count_if(~is_active).alias("rows_removed"),
        F.count_if(is_active).alias("rows_after"),
        F.count_if(is_active & (F.col("update_counter") > 0)).alias("rows_updated"),
        sum_or_zero(opening_qty).alias("quantity_before"),
        sum_or_zero(F.when(~is_active, opening_qty)).alias("quantity_removed"),
        sum_or_zero(F.when(is_active, closing_qty - opening_qty)).alias(
            "quantity_moved"
        ),
        sum_or_zero(F.when(is_active, closing_qty)).alias("quantity_after"),
    )


def frequent_names(updates: DataFrame, share: float = FREQUENT_NAME_SHARE) -> DataFrame:
    """Return the names targeted by at least ``share`` of all commands, with estimated counts."""
    frequent_df = frequent_values(updates, "name", share)
    return frequent_df.toDF("name", "command_estimate", "total_commands")


def _first_deletes(updates: DataFrame, rules: Rules) -> DataFrame:
    return (
        updates.filter(is_delete(rules))
        .groupBy("name")
        .agg(F.min("seq").alias("removed_seq"))
    )
