"""Tests with one hot key in both inputs. Results are small, but a naive join would take hours."""

import pytest
from pyspark.sql import DataFrame

from tallyshelf.plans import books, product_history, products, sales
from tests.support.compare import assert_rows

NUM_LOTS = 100_000
NUM_COMMANDS = 300_000


@pytest.fixture(autouse=True)
def nothing_is_broadcast(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture
def stock(spark):
    column_exprs = [
        "'hot' AS name",
        "3D AS price",
        "5L AS quantity",
        "false AS is_available",
    ]
    return spark.range(NUM_LOTS).selectExpr("id", *column_exprs)


def build_hot_key_command_log(
    spark, method_expr: str, param_expr: str = "1"
) -> DataFrame:
    """Build a command log with ``seq`` in steps of 10. The SQL expressions may reference ``id``."""
    return spark.range(NUM_COMMANDS).selectExpr(
        "id * 10 AS seq",
        "'hot' AS name",
        f"{method_expr} AS method",
        f"double({param_expr}) AS param_num",
        "'True' AS param_text",
    )


def assert_rows_per_lot(result: DataFrame, *expected_rows: tuple) -> None:
    row_counts = result.groupBy(result.drop("id", "name").columns).count()
    assert_rows(row_counts, [(*row, NUM_LOTS) for row in expected_rows])


def test_replay_percentage_price_changes(spark, stock):
    log = build_hot_key_command_log(
        spark, "'price_percent'", "if(id = 1 OR id % 2 = 0, 100, -50)"
    )
    assert_rows_per_lot(products.replay(stock, log), (12.0, 5, False, NUM_COMMANDS))


def test_replay_without_backorders_clamps_quantity_at_zero(spark, stock):
    log = build_hot_key_command_log(
        spark, "if(id < 200000, 'quantity_sub', 'quantity_add')"
    )
    replayed = products.replay(stock, log, products.NO_BACKORDER_RULES)
    assert_rows_per_lot(replayed, (3.0, NUM_COMMANDS - 200_000, False, NUM_COMMANDS))


def test_stock_shortfalls(spark, stock):
    shortfalls = product_history.stock_shortfalls(
        stock, build_hot_key_command_log(spark, "'quantity_sub'")
    )
    assert_rows_per_lot(
        shortfalls, (50, NUM_COMMANDS - 5, 5 - NUM_COMMANDS, 5 - NUM_COMMANDS)
    )


def test_availability_periods(spark, stock):
    periods = product_history.compute_availability_periods(
        stock, build_hot_key_command_log(spark, "'available'")
    )
    assert_rows_per_lot(periods, (1, False, None, 0), (2, True, 0, None))


def test_change_history_stops_at_early_removal(spark, stock):
    log = build_hot_key_command_log(spark, "if(id = 1, 'remove', 'quantity_add')")
    assert_rows_per_lot(
        product_history.change_history(stock, log),
        (0, "quantity_add", 3.0, 6, False, 1),
        (10, "remove", 3.0, 6, False, 1),
    )


def test_revenue_with_many_authors_and_channels(spark):
    editions = spark.range(NUM_LOTS).selectExpr(
        "'hot' AS title", "string(id) AS author"
    )
    sales_df = spark.range(NUM_LOTS).selectExpr(
        "'hot' AS title", "string(id) AS place", "2D AS price"
    )
    totals = sales.sum_revenue_by_author(
        editions, sales.aggregate_sales_by_title(sales_df, "place")
    )
    assert_rows_per_lot(totals.drop("author"), (2.0 * NUM_LOTS,))


def test_links_editions_by_shared_title_or_isbn(spark):
    editions = spark.range(NUM_LOTS).selectExpr(
        "id", "string(greatest(id, 50000)) AS title", "string(least(id, 50000)) AS isbn"
    )
    assert_rows_per_lot(books.linked_editions(editions), (0, NUM_LOTS))
