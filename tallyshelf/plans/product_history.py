"""Per-row product history derived from the change log.

These reports need running aggregates over the commands for each product name, and the log can be
heavily skewed by name. They use ``ordered.running_aggregate``, which splits hot keys across tasks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyshelf.functions.numbers import clamp_lower, safe_multiply
from tallyshelf.operators import ordered
from tallyshelf.operators.change_log import DELETED_AT, UPDATES, ChangeLogReplay
from tallyshelf.operators.long_runs import compute_block_start_values
from tallyshelf.operators.ordered import (
    HEAVY,
    WindowFactory,
    plan_blocks,
    running_aggregate,
    running_totals,
    so_far,
)
from tallyshelf.operators.relational import union_all
from tallyshelf.operators.skew import join_inner, lookup_join
from tallyshelf.plans.products import STOCK_RULES, prepare_opening_stock
from tallyshelf.storage.scratch import materialize

_PERIOD_TYPE = (
    "struct<period_no: long, is_available: boolean, from_seq: long, to_seq: long>"
)


def change_history(products: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each row's state after every command applied to it, up to its first remove.

    Commands are accumulated once per name before being joined to the product rows. Percentage
    changes are subject to rounding, so they are applied sequentially per row, as in the replay.
    They are grouped into *runs*, which start at a name's first command and at each absolute price
    update, and are identified by that ``seq``.
    """
    commands = _compute_command_effects(
        products, updates, ["price", "quantity", "is_available"]
    ).select(
        "name",
        "seq",
        "method",
        "price_step",
        "price_set",
        "price_set_at",
        F.col("seq").alias("first_seq"),
        F.col("quantity_shift").alias("moved"),
        F.col("is_available_set").alias("flag"),
        UPDATES,
        DELETED_AT,
    )
    blocks = plan_blocks(commands, "name", "seq")
    state_columns = [
        "price_set",
        "price_set_at",
        "first_seq",
        "moved",
        "flag",
        UPDATES,
        DELETED_AT,
    ]
    states = (
        blocks.mark(
            running_aggregate(commands, blocks, state_columns, _accumulate_states)
        )
        .filter(F.coalesce(DELETED_AT, "seq") == F.col("seq"))
        .withColumn("run", F.coalesce("price_set_at", "first_seq"))
        .withColumn(
            "block", F.when(F.col(HEAVY), F.shiftright("seq", ordered.BLOCK_BITS))
        )
    )
    if blocks.levels:
        states = materialize(states, "command-states")
    opening_stock = prepare_opening_stock(products).select(
        "name", "id", "price", "quantity", "is_available"
    )
    product_states = join_inner(states, opening_stock, ["name"], "seq", "id")
    product_states = product_states.withColumn(
        "start", F.coalesce("price_set", "price")
    )
    if blocks.levels:
        product_states = _propagate_start_prices(product_states, states, opening_stock)
    return _with_running_price(product_states).select(
        "id",
        "seq",
        "method",
        "price",
        (F.col("quantity") + F.coalesce("moved", F.lit(0)))
        .cast("long")
        .alias("quantity"),
        F.coalesce("flag", "is_available").alias("is_available"),
        F.col(UPDATES).alias("update_counter"),
    )


def compute_availability_periods(products: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the numbered ``seq`` intervals during which each row's availability was constant.

    The first period has a null ``from_seq``, and an open period has a null ``to_seq``. Changes are
    detected once per name; rows sharing a name differ only in whether the first command changes
    their availability.
    """
    flag = F.col("is_available_set")
    commands = _compute_command_effects(products, updates, ["is_available"]).select(
        "name",
        "seq",
        DELETED_AT,
        flag.alias("first_flag"),
        flag.alias("last_flag"),
        F.lit(0).cast("long").alias("flips"),
    )
    states = running_aggregate(
        commands,
        plan_blocks(commands, "name", "seq"),
        [DELETED_AT, "first_flag", "last_flag", "flips"],
        _accumulate_flag_changes,
    )
    is_removal = F.col(DELETED_AT).eqNullSafe(F.col("seq"))
    is_transition = F.col(DELETED_AT).isNull() & ~F.col("last_flag").eqNullSafe(
        F.col("previous_flag")
    )
    opening_stock = products.select("name", "id", "is_available")
    events = join_inner(states, opening_stock, ["name"], "seq", "id").filter(
        is_transition | is_removal
    )

    # Event N closes period N and, unless it is a removal, opens period N + 1.
    initial_flag = F.col("is_available")
    first_flag_differs = ~F.coalesce("first_flag", initial_flag).eqNullSafe(
        initial_flag
    )
    closed_period_no = (
        F.col("flips") + first_flag_differs.cast("long") + is_removal.cast("long")
    )
    null = F.lit(None)
    bounds = F.array(
        F.struct(closed_period_no, null, null, "seq").cast(_PERIOD_TYPE),
        F.when(
            ~is_removal,
            F.struct(closed_period_no + 1, "last_flag", "seq", null).cast(_PERIOD_TYPE),
        ),
    )
    period_bounds = (
        events.filter(closed_period_no > 0)
        .select("id", F.inline(bounds))
        .dropna(subset="period_no")
    )
    initial_periods = opening_stock.select(
        "id", F.lit(1).cast("long").alias("period_no"), initial_flag
    )
    return (
        union_all([initial_periods, period_bounds])
        .groupBy("id", "period_no")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("is_available", "from_seq", "to_seq")
            )
        )
    )


def stock_shortfalls(products: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the rows whose stock is negative after any quantity command that precedes a remove.

    A name's *levels* are the running totals of its quantity changes. A row has a shortfall at every
    level up to ``-quantity - 1``. A second running total, ordered by level, evaluates this for all
    rows of the name at once, without joining every row to every command.
    """
    commands = _compute_command_effects(products, updates, ["quantity"]).select(
        "name", "seq", DELETED_AT, F.col("quantity_shift").alias("level")
    )
    net_changes = running_totals(
        commands, "name", "seq", level=F.sum, **{DELETED_AT: F.min}
    )
    # Clamp levels to 64 bits for sorting. Overflow is an error only if a result needs the value.
    clamped_level = F.least(
        F.greatest("level", F.lit(-(2**63))), F.lit(2**63 - 1)
    ).cast("long")
    net_changes = net_changes.filter(F.col(DELETED_AT).isNull()).select(
        "name", clamped_level.alias("level"), F.col("level").alias("moved"), "seq"
    )
    thresholds = products.selectExpr(
        "id", "name", "quantity", "-1 - quantity AS level"
    ).dropna()

    all_levels = union_all([net_changes, thresholds.select("name", "level")])
    level_stats = materialize(
        all_levels.groupBy("name", "level").agg(
            F.count("seq").alias("short_count"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            F.min("moved").alias("moved"),
            F.bool_or(F.col("seq").isNull()).alias("has_lots"),
        ),
        "stock-levels",
    )
    shortfalls = running_totals(
        level_stats, "name", "level", short_count=F.sum, first_seq=F.min
    )
    shortfalls = shortfalls.filter("has_lots AND short_count > 0")
    net_change_stats = (
        level_stats.dropna(subset="last_seq")
        .groupBy("name")
        .agg(
            F.min("moved").alias("lowest"),
            F.max_by("moved", "last_seq").alias("latest"),
        )
    )
    shortfall_products = lookup_join(
        thresholds, net_change_stats, ["name"], ["id"]
    ).filter("lowest <= level")
    return lookup_join(
        shortfall_products, shortfalls, ["name", "level"], ["id"]
    ).select(
        "id",
        "name",
        "first_seq",
        "short_count",
        (F.col("quantity") + F.col("lowest")).cast("long").alias("min_quantity"),
        (F.col("quantity") + F.col("latest")).cast("long").alias("last_quantity"),
    )


def _compute_command_effects(
    products: DataFrame, updates: DataFrame, target_columns: Sequence[str]
) -> DataFrame:
    """Return the effects of remove commands and of valid commands on ``target_columns``."""
    rule_targets = (*target_columns, None)
    rules = {
        method: rule
        for method, rule in STOCK_RULES.items()
        if rule.target in rule_targets
    }
    return ChangeLogReplay(rules, products.schema).effects(updates, keep=["method"])


def _accumulate_states(rows: DataFrame, over: WindowFactory) -> DataFrame:
    window = so_far(over())
    return rows.withColumns(
        {
            "price_set": F.last("price_set", ignorenulls=True).over(window),
            "price_set_at": F.max("price_set_at").over(window),
            "first_seq": F.min("first_seq").over(window),
            "moved": F.sum("moved").over(window),
            "flag": F.last("flag", ignorenulls=True).over(window),
            UPDATES: F.sum(UPDATES).over(window),
            DELETED_AT: F.min(DELETED_AT).over(window),
        }
    )


def _propagate_start_prices(
    product_states: DataFrame, states: DataFrame, opening_stock: DataFrame
) -> DataFrame:
    """Replace ``start`` with each block's starting price for runs that span multiple blocks."""
    steps = F.sort_array(F.collect_list("price_step")).alias("steps")
    blocks = (
        states.filter(HEAVY).groupBy("run", "name", "price_set", "block").agg(steps)
    )
    multi_block_runs = (
        blocks.groupBy("run", "name", "price_set").count().filter(F.col("count") > 1)
    )
    multi_block_runs = materialize(multi_block_runs, "spanning-runs")
    opening_prices = lookup_join(
        opening_stock, multi_block_runs.filter(F.isnull("price_set")), ["name"], ["id"]
    )
    run_start_prices = multi_block_runs.select("run", "price_set").union(
        opening_prices.select("run", "price")
    )
    block_start_prices = compute_block_start_values(
        run_start_prices.toDF("key", "start"),
        blocks.select(F.col("run").alias("key"), "block", "steps"),
    ).withColumnRenamed("key", "run")
    joined = lookup_join(
        product_states,
        block_start_prices,
        ["run", "start", "block"],
        ["id", "seq"],
        "left",
    )
    return joined.withColumn("start", F.coalesce("value", "start"))


def _with_running_price(product_states: DataFrame) -> DataFrame:
    """Multiply ``start`` by its block's factors in ``seq`` order. Null prices stay null."""
    block_window = Window.partitionBy("id", "run", "block").orderBy("seq")
    # Prices are never negative, so clamping each factor at zero also clamps the price.
    start = F.col("start")
    factor = F.coalesce(clamp_lower(F.col("price_step.factor")), F.lit(1.0))
    term = F.when(
        F.row_number().over(block_window) == 1, safe_multiply(start, factor)
    ).otherwise(factor)
    # NaN can only result from multiplying zero by a value that overflowed to infinity.
    price = F.nanvl(F.product("term").over(so_far(block_window)), F.lit(0.0))
    return product_states.withColumn("term", term).withColumn(
        "price", F.when(start.isNotNull(), price)
    )


def _accumulate_flag_changes(rows: DataFrame, over: WindowFactory) -> DataFrame:
    window = so_far(over())
    previous_flag = F.last("last_flag", ignorenulls=True).over(so_far(over(), end=-1))
    flag_changed = F.when(F.col("previous_flag") != F.col("first_flag"), 1).otherwise(0)
    return rows.withColumn("previous_flag", previous_flag).withColumns(
        {
            "flips": F.sum(F.col("flips") + flag_changed).over(window),
            "first_flag": F.first("first_flag", ignorenulls=True).over(window),
            "last_flag": F.coalesce("last_flag", "previous_flag"),
            DELETED_AT: F.min(DELETED_AT).over(window),
        }
    )
