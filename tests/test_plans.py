"""Check that physical plans scale to large, skewed tables."""

import re

import pytest

from tallyshelf.plans import feeds
from tallyshelf.queries import books, deliveries, products, sales, songs, tables
from tallyshelf.sources.feed import filter_valid_records
from tallyshelf.sources.tables import read_table
from tests.support.compare import get_executed_plan


@pytest.fixture
def large_plan(spark, awkward_tables, salted_joins, tiny_blocks):
    """Return a function that gets a query's plan with broadcasts disabled and hot keys split."""
    return lambda query: get_executed_plan(query(spark, awkward_tables))


def by_name(query) -> str:
    return query.__name__


@pytest.mark.parametrize(
    "query",
    [
        sales.sales_total_by_author,
        sales.sales_arrival_delays,
        sales.approx_price_quantiles_by_genre,
        songs.songs_fast_tempo,
        products.change_log_custom_rules,
        products.change_log_outcomes,
        products.products_availability_periods,
        deliveries.scan_kv_text,
        deliveries.scan_json_array,
        tables.sold_and_unsold_editions,
    ],
    ids=by_name,
)
def test_plan_has_no_single_partition_cross_join_or_python_udf(large_plan, query):
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop|Python|Arrow", large_plan(query)
    )


@pytest.mark.parametrize(
    "query",
    [
        sales.sales_avg_price_by_genre,
        sales.sales_count_by_genre_place,
        sales.sales_of_top_viewed,
        sales.sales_unknown_titles,
        sales.sales_best_sellers_per_genre,
        sales.books_with_sales,
    ],
    ids=by_name,
)
def test_sales_are_aggregated_before_shuffle(large_plan, configure, query):
    configure("spark.sql.maxMetadataStringLength", "1000")
    plan_above_scan, _ = large_plan(query).split("book_sales.parquet")
    assert "HashAggregate" in plan_above_scan.rpartition("Exchange")[2]


def test_join_is_not_pushed_below_aggregation_for_small_catalogue(
    spark, awkward_tables
):
    plan = get_executed_plan(sales.sales_unknown_titles(spark, awkward_tables))
    assert plan.index("Join") < plan.index("HashAggregate")


def test_top_k_pushes_down_filter_and_avoids_global_sort(large_plan):
    plan = large_plan(books.books_long_top_rated)
    assert "GreaterThan(pages,200)" in plan
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


def test_best_sellers_apply_window_group_limit_before_shuffle(large_plan):
    assert re.search(
        r"WindowGroupLimit .* Partial", large_plan(sales.sales_best_sellers_per_genre)
    )


def test_reports_without_prices_do_not_collect_commands(large_plan):
    plan = large_plan(products.products_quantity_by_category)
    assert "collect_list" not in plan and "param_text" not in plan


@pytest.mark.parametrize("feed", feeds.ALL_FEEDS, ids=lambda feed: feed.name)
def test_feed_parser_codegen_stays_within_jit_limit(
    spark, awkward_tables, capsys, feed
):
    """The JVM does not JIT-compile methods over 8000 bytes. Interpreting them doubles load time."""
    filter_valid_records(
        feed.parse(read_table(spark, awkward_tables, feed.name))
    ).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        <= 8000
    )


def test_filtering_parsed_records_does_not_repeat_parsing(
    spark, awkward_tables, large_plan
):
    plan = large_plan(deliveries.load_typed_table)
    assert plan.count("ArrowEvalPython") == 1
    assert plan.count("regexp_extract") == 4

    sale_files = read_table(spark, awkward_tables, feeds.SALES.name)
    assert (
        get_executed_plan(filter_valid_records(feeds.SALES.parse(sale_files))).count(
            "from_json"
        )
        == 1
    )
