"""Queries on products and their change log."""

from pyspark.sql import DataFrame, SparkSession

from tallyshelf.plans import change_audit, predictions, product_history, products
from tallyshelf.plans.products import NO_BACKORDER_RULES, PRODUCTS, STOCK_RULES
from tallyshelf.sources.tables import read_table, read_tables
from tallyshelf.storage.store import scratch_store

VALID_COMMANDS_SQL = """
    SELECT *, CASE method WHEN 'quantity_add' THEN trunc(param_num)
                          WHEN 'quantity_sub' THEN -trunc(param_num) END::BIGINT AS units
    FROM product_updates
    WHERE name IS NOT NULL
      AND (method IN ('available', 'remove')
           OR method IN ('price_abs', 'price_percent', 'quantity_add', 'quantity_sub')
              AND isfinite(param_num))
"""
OPENING_STOCK_SQL = """
    SELECT * REPLACE (CASE WHEN price < 0 THEN 0 ELSE if(isnan(price), NULL, price) END AS price),
           0::BIGINT AS update_counter
    FROM products
"""


def _build_replay_sql(
    commands: str = "true", stock_floor: str = "NULL", flag: str = "false"
) -> str:
    """Build SQL that applies the selected commands sequentially to each product row."""
    return f"""
        SELECT id, name, state.price, state.quantity, category, from_city, state.is_available,
               views, len(commands) AS update_counter
        FROM (
            SELECT *, list_reduce(
                [struct_concat(c, struct_pack(price, quantity, is_available)) FOR c IN commands],
                lambda s, c: struct_update(s,
                    price := CASE WHEN c.method = 'price_abs' THEN greatest(c.p, 0)
                                  WHEN c.method = 'price_percent' AND s.price IS NOT NULL
                                  THEN greatest(s.price * (1 + c.p / 100), 0) ELSE s.price END,
                    quantity := CASE WHEN s.quantity + c.units IS NULL THEN s.quantity
                                     ELSE greatest(s.quantity + c.units, {stock_floor}) END,
                    is_available := if(c.method = 'available', c.flag, s.is_available)),
                struct_pack(method := '', p := 0e0, units := 0::BIGINT, flag := false,
                            price, quantity, is_available)) AS state
            FROM (
                SELECT stock.*, coalesce(commands, []) AS commands
                FROM ({OPENING_STOCK_SQL}) stock LEFT JOIN (
                    SELECT name, bool_or(method = 'remove') AS removed,
                           list(struct_pack(method, p := param_num, units,
                                            flag := (param_text = 'True' OR {flag}) IS TRUE)
                                ORDER BY seq) AS commands
                    FROM ({VALID_COMMANDS_SQL}) WHERE {commands} GROUP BY name
                ) USING (name)
                WHERE removed IS NOT TRUE))
    """


def apply_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full change log and publish the resulting products table."""
    return scratch_store(spark).publish(
        PRODUCTS, products.replay(*_read_products_and_updates(spark, data_dir))
    )


PRODUCTS_AFTER_LOG_SQL = _build_replay_sql()


def change_log_resumable_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change log into the stored products in resumable batches."""
    store = scratch_store(spark)
    products.merge_change_log(store, *_read_products_and_updates(spark, data_dir))
    return store.read(PRODUCTS)


def change_log_custom_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the change log with rules that clamp stock at zero and accept boolean parameters."""
    return products.replay(
        *_read_products_and_updates(spark, data_dir), NO_BACKORDER_RULES
    )


PRODUCTS_WITHOUT_BACKORDERS_SQL = _build_replay_sql(
    stock_floor="0", flag="param_num = 1"
)


def products_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of the products as of the change log's midpoint."""
    stock_df, change_log_df = _read_products_and_updates(spark, data_dir)
    return products.get_stock_as_of(
        stock_df, change_log_df, products.get_log_midpoint(change_log_df)
    )


MIDDLE_OF_LOG_SQL = (
    "(SELECT min(seq) + (max(seq) - min(seq)) // 2 FROM product_updates)"
)
PRODUCTS_AS_OF_SQL = f"""
    SELECT *, {MIDDLE_OF_LOG_SQL} AS as_of_seq FROM ({_build_replay_sql(f"seq <= {MIDDLE_OF_LOG_SQL}")})
"""


def update_set_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products after applying only the commands that set an absolute price."""
    return _replay_single_method(spark, data_dir, "price_abs")


PRODUCTS_AFTER_SET_PRICES_SQL = _build_replay_sql("method = 'price_abs'")


def update_scale_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products after applying only the commands that change a price by a percentage."""
    return _replay_single_method(spark, data_dir, "price_percent")


PRODUCTS_AFTER_PERCENTAGES_SQL = _build_replay_sql("method = 'price_percent'")


def update_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products after applying only the commands that increment stock."""
    return _replay_single_method(spark, data_dir, "quantity_add")


PRODUCTS_AFTER_ADDITIONS_SQL = _build_replay_sql("method = 'quantity_add'")


def update_decrement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products after applying only the commands that decrement stock."""
    return _replay_single_method(spark, data_dir, "quantity_sub")


PRODUCTS_AFTER_SUBTRACTIONS_SQL = _build_replay_sql("method = 'quantity_sub'")


def update_set_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products after applying only the commands that set availability."""
    return _replay_single_method(spark, data_dir, "available")


PRODUCTS_AFTER_FLAGS_SQL = _build_replay_sql("method = 'available'")


def delete_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products after applying only the commands that delete by name."""
    return _replay_single_method(spark, data_dir, "remove")


PRODUCTS_AFTER_REMOVALS_SQL = _build_replay_sql("method = 'remove'")


def count_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the updates applied to each product row, excluding deleted rows."""
    columns = ["id", "name", "update_counter"]
    return products.replay(
        *_read_products_and_updates(spark, data_dir), columns=columns
    )


UPDATE_COUNTS_SQL = f"SELECT id, name, update_counter FROM ({PRODUCTS_AFTER_LOG_SQL})"


def products_most_updated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten product rows with the most updates."""
    return products.get_most_updated(count_updates(spark, data_dir))


PRODUCTS_MOST_UPDATED_SQL = f"""
    SELECT name, update_counter FROM ({UPDATE_COUNTS_SQL}) ORDER BY update_counter DESC, id LIMIT 10
"""


def products_price_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize prices per category after replaying the change log."""
    stock_df = products.replay(
        *_read_products_and_updates(spark, data_dir), columns=["category", "price"]
    )
    return products.summarize_price_by_category(stock_df)


PRODUCTS_PRICE_BY_CATEGORY_SQL = f"""
    SELECT category, sum(price) AS sum_price, min(price) AS min_price, max(price) AS max_price,
           avg(price) AS avg_price, count(*) AS count
    FROM ({PRODUCTS_AFTER_LOG_SQL}) GROUP BY category
"""


def products_quantity_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize stock quantities per category after replaying the change log."""
    stock_df = products.replay(
        *_read_products_and_updates(spark, data_dir), columns=["category", "quantity"]
    )
    return products.summarize_quantity_by_category(stock_df)


PRODUCTS_QUANTITY_BY_CATEGORY_SQL = f"""
    SELECT category, sum(quantity)::BIGINT AS sum_quantity, min(quantity) AS min_quantity,
           max(quantity) AS max_quantity, avg(quantity) AS avg_quantity
    FROM ({PRODUCTS_AFTER_LOG_SQL}) GROUP BY category
"""


def products_below_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products priced below 100 after replaying the change log."""
    return products.filter_below_price(
        products.replay(*_read_products_and_updates(spark, data_dir))
    )


PRODUCTS_BELOW_PRICE_SQL = f"""
    SELECT name, price, quantity, category FROM ({PRODUCTS_AFTER_LOG_SQL}) WHERE price < 100
"""


def products_stock_value_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum stock quantity and value by origin city and availability after change log replay."""
    return products.summarize_stock_value_by_city(
        products.replay(*_read_products_and_updates(spark, data_dir))
    )


PRODUCTS_STOCK_VALUE_BY_CITY_SQL = f"""
    SELECT from_city, is_available, count(*) AS product_count,
           sum(quantity)::BIGINT AS sum_quantity, sum(price * quantity) AS stock_value
    FROM ({PRODUCTS_AFTER_LOG_SQL}) GROUP BY ALL
"""


def change_log_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the change log to one net change per product name."""
    return change_audit.net_changes(read_table(spark, data_dir, "product_updates"))


NET_CHANGES_SQL = f"""
    WITH commands AS (
        SELECT *, bool_or(method = 'remove') OVER names AS removed,
               max(seq) FILTER (method = 'price_abs') OVER names AS priced_at
        FROM ({VALID_COMMANDS_SQL}) WINDOW names AS (PARTITION BY name)
    )
    SELECT * FROM (SELECT DISTINCT name, removed FROM commands) LEFT JOIN (
        SELECT name, max(greatest(param_num, 0)) FILTER (seq = priced_at) AS set_price,
               product(if(method = 'price_percent' AND (seq < priced_at) IS NOT TRUE,
                          greatest(1 + param_num / 100, 0), 1) ORDER BY seq) AS price_factor,
               coalesce(sum(units), 0)::BIGINT AS quantity_delta,
               arg_max((param_text = 'True') IS TRUE, seq) FILTER (method = 'available')
                   AS is_available,
               count(*) AS update_count
        FROM commands WHERE NOT removed GROUP BY name
    ) USING (name)
"""


def change_log_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each command was applied, or why it was skipped."""
    return change_audit.command_outcomes(*_read_products_and_updates(spark, data_dir))


REMOVALS_SQL = """
    SELECT name, min(seq) AS removed_seq FROM product_updates WHERE method = 'remove' GROUP BY name
"""
COMMAND_OUTCOMES_SQL = f"""
    SELECT seq,
           CASE WHEN (method IN ('price_abs', 'price_percent', 'quantity_add', 'quantity_sub',
                                 'available', 'remove')) IS NOT TRUE THEN 'unknown_method'
                WHEN method NOT IN ('available', 'remove') AND isfinite(param_num) IS NOT TRUE
                THEN 'bad_param'
                WHEN lots IS NULL THEN 'unknown_name'
                WHEN removed_seq < seq THEN 'already_removed'
                ELSE 'applied' END AS outcome,
           if(outcome = 'applied', lots, 0) AS rows_hit
    FROM product_updates
    LEFT JOIN (SELECT name, count(*) AS lots FROM products GROUP BY name) USING (name)
    LEFT JOIN ({REMOVALS_SQL}) USING (name)
"""


def change_log_unknown_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the unknown methods that replay skips, with suggested corrections for likely typos."""
    return change_audit.unknown_methods(read_table(spark, data_dir, "product_updates"))


UNKNOWN_METHODS_SQL = """
    WITH known(name) AS (
        VALUES ('price_abs'), ('price_percent'), ('quantity_add'), ('quantity_sub'),
               ('available'), ('remove')
    )
    SELECT method, count(*) AS command_count, min(seq) AS first_seq, max(seq) AS last_seq,
           (SELECT name FROM known WHERE levenshtein(lower(trim(method, ' ')), name) <= 2
            ORDER BY levenshtein(lower(trim(method, ' ')), name), name LIMIT 1) AS likely_method
    FROM product_updates ANTI JOIN known ON method = known.name GROUP BY method
"""


def products_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only the deletes, and return the archive of deleted rows."""
    store = scratch_store(spark)
    change_audit.archive_removed(store, *_read_products_and_updates(spark, data_dir))
    return store.read(change_audit.ARCHIVE)


PRODUCTS_REMOVED_SQL = f"""
    SELECT * REPLACE (if(isnan(price), NULL, price) AS price)
    FROM products JOIN ({REMOVALS_SQL}) USING (name)
"""


def products_replay_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts and stock per category before and after replaying the change log."""
    return change_audit.replay_balance(*_read_products_and_updates(spark, data_dir))


PRODUCTS_REPLAY_BALANCE_SQL = f"""
    SELECT old.category, count(*) AS rows_before, count(*) - count(new.id) AS rows_removed,
           count(new.id) AS rows_after, count(*) FILTER (update_counter > 0) AS rows_updated,
           coalesce(sum(old.quantity), 0)::BIGINT AS quantity_before,
           coalesce(sum(old.quantity) FILTER (new.id IS NULL), 0)::BIGINT AS quantity_removed,
           coalesce(sum(new.quantity - old.quantity), 0)::BIGINT AS quantity_moved,
           coalesce(sum(new.quantity), 0)::BIGINT AS quantity_after
    FROM products old LEFT JOIN ({PRODUCTS_AFTER_LOG_SQL}) new ON old.id = new.id GROUP BY ALL
"""


def products_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the state of each product row after every command applied to it."""
    history_df = product_history.change_history(
        *_read_products_and_updates(spark, data_dir)
    )
    return scratch_store(spark).publish("product_history", history_df)


PRODUCTS_CHANGE_HISTORY_SQL = f"""
    WITH hits AS (
        SELECT *, count(*) FILTER (method = 'price_abs') OVER (PARTITION BY id ORDER BY seq) AS era
        FROM ({OPENING_STOCK_SQL}) JOIN ({VALID_COMMANDS_SQL}) USING (name)
        LEFT JOIN ({REMOVALS_SQL}) USING (name)
        WHERE (seq > removed_seq) IS NOT TRUE
    )
    SELECT id, seq, method,
           list_reduce(
               coalesce(list(param_num) FILTER (method = 'price_percent') OVER priced, []),
               lambda x, p: if(x IS NULL, NULL, greatest(x * (1 + p / 100), 0)),
               if(era = 0, price, greatest(first(param_num) OVER priced, 0))) AS price,
           (quantity + coalesce(sum(units) OVER so_far, 0))::BIGINT AS quantity,
           coalesce(arg_max((param_text = 'True') IS TRUE, seq) FILTER (method = 'available')
                    OVER so_far, is_available) AS is_available,
           count(*) FILTER (method <> 'remove') OVER so_far AS update_counter
    FROM hits
    WINDOW so_far AS (PARTITION BY id ORDER BY seq), priced AS (PARTITION BY id, era ORDER BY seq)
"""


def products_availability_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequence ranges during which each product row was available or unavailable."""
    return product_history.compute_availability_periods(
        *_read_products_and_updates(spark, data_dir)
    )


PRODUCTS_AVAILABILITY_PERIODS_SQL = f"""
    WITH flags AS (
        SELECT id, name, NULL::BIGINT AS seq, is_available FROM products
        UNION ALL
        SELECT id, name, seq, (param_text = 'True') IS TRUE
        FROM products JOIN product_updates USING (name) WHERE method = 'available'
    ), starts AS (
        SELECT * FROM flags LEFT JOIN ({REMOVALS_SQL}) USING (name)
        WHERE (seq > removed_seq) IS NOT TRUE
        QUALIFY seq IS NULL OR is_available IS DISTINCT FROM
            lag(is_available) OVER (PARTITION BY id ORDER BY seq NULLS FIRST)
    )
    SELECT id, row_number() OVER in_order AS period_no, is_available, seq AS from_seq,
           coalesce(lead(seq) OVER in_order, removed_seq) AS to_seq
    FROM starts WINDOW in_order AS (PARTITION BY id ORDER BY seq NULLS FIRST)
"""


def products_stock_shortfalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the product rows whose stock falls below zero during change log replay."""
    return product_history.stock_shortfalls(
        *_read_products_and_updates(spark, data_dir)
    )


PRODUCTS_STOCK_SHORTFALLS_SQL = f"""
    SELECT id, name, min(seq) FILTER (stock < 0) AS first_seq,
           count(*) FILTER (stock < 0) AS short_count,
           min(stock) AS min_quantity, arg_max(stock, seq) AS last_quantity
    FROM (SELECT *, (quantity + sum(units) OVER (PARTITION BY id ORDER BY seq))::BIGINT AS stock
          FROM products JOIN ({VALID_COMMANDS_SQL}) USING (name)
          LEFT JOIN ({REMOVALS_SQL}) USING (name)
          WHERE units IS NOT NULL AND (seq > removed_seq) IS NOT TRUE)
    GROUP BY id, name HAVING short_count > 0
"""


def approx_busiest_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent product names in the change log, with approximate command counts."""
    return change_audit.frequent_names(read_table(spark, data_dir, "product_updates"))


def products_predict_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's category from its name."""
    return predictions.predict_category(read_table(spark, data_dir, "products"))


def _read_products_and_updates(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "products", "product_updates")


def _replay_single_method(spark: SparkSession, data_dir: str, method: str) -> DataFrame:
    return products.replay(
        *_read_products_and_updates(spark, data_dir), {method: STOCK_RULES[method]}
    )
