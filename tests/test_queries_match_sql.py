"""Check that every query with a SQL equivalent returns the same rows as DuckDB."""

import pytest

from tallyshelf.operators import skew
from tallyshelf.queries import (
    books,
    deliveries,
    exports,
    products,
    sales,
    songs,
    streams,
    tables,
)
from tests.support.compare import assert_matches_sql

ORDERED_CASES = [
    (books.books_top_viewed, books.BOOKS_TOP_VIEWED_SQL),
    (books.books_genre_frequency, books.BOOKS_GENRE_FREQUENCY_SQL),
    (books.books_long_top_rated, books.BOOKS_LONG_TOP_RATED_SQL),
    (sales.sales_avg_price_by_genre, sales.SALES_AVG_PRICE_BY_GENRE_SQL),
    (sales.sales_count_by_genre_place, sales.SALES_COUNT_BY_GENRE_PLACE_SQL),
    (sales.sales_of_top_viewed, sales.SALES_OF_TOP_VIEWED_SQL),
    (sales.sales_total_by_author, sales.SALES_TOTAL_BY_AUTHOR_SQL),
    (songs.songs_longest, songs.SONGS_LONGEST_SQL),
    (songs.songs_genre_frequency, songs.SONGS_GENRE_FREQUENCY_SQL),
    (songs.songs_fast_tempo, songs.SONGS_FAST_TEMPO_SQL),
    (products.products_most_updated, products.PRODUCTS_MOST_UPDATED_SQL),
    (tables.title_frequency, tables.TITLE_FREQUENCY_SQL),
    (tables.books_by_rating, tables.BOOKS_BY_RATING_SQL),
    (tables.books_by_genre_and_views, tables.BOOKS_BY_GENRE_AND_VIEWS_SQL),
    (tables.dearest_sales, tables.TOP_SALES_BY_PRICE_SQL),
]

# These queries use a different execution path when keys are skewed and broadcasts are disabled.
SKEW_AWARE_CASES = [
    (books.books_linked_editions, books.BOOKS_LINKED_EDITIONS_SQL),
    (sales.sales_with_books, sales.SALES_WITH_BOOKS_SQL),
    (sales.books_with_sales, sales.BOOKS_WITH_SALES_SQL),
    (sales.sales_shares_by_author, sales.SALES_SHARES_BY_AUTHOR_SQL),
    (sales.sales_best_sellers_per_genre, sales.SALES_BEST_SELLERS_PER_GENRE_SQL),
    (sales.sales_title_repairs, sales.SALES_TITLE_REPAIRS_SQL),
    (sales.sales_arrival_delays, sales.SALES_ARRIVAL_DELAYS_SQL),
    (sales.sales_monthly_by_genre, sales.SALES_MONTHLY_BY_GENRE_SQL),
    (products.apply_change_log, products.PRODUCTS_AFTER_LOG_SQL),
    (products.change_log_custom_rules, products.PRODUCTS_WITHOUT_BACKORDERS_SQL),
    (products.update_scale_percent, products.PRODUCTS_AFTER_PERCENTAGES_SQL),
    (products.change_log_compact, products.NET_CHANGES_SQL),
    (products.change_log_outcomes, products.COMMAND_OUTCOMES_SQL),
    (products.products_change_history, products.PRODUCTS_CHANGE_HISTORY_SQL),
    (
        products.products_availability_periods,
        products.PRODUCTS_AVAILABILITY_PERIODS_SQL,
    ),
    (products.products_stock_shortfalls, products.PRODUCTS_STOCK_SHORTFALLS_SQL),
    (tables.sold_and_unsold_editions, tables.SOLD_AND_UNSOLD_EDITIONS_SQL),
]

UNORDERED_CASES = [
    (books.books_rating_stats, books.BOOKS_RATING_STATS_SQL),
    (sales.sales_unknown_titles, sales.SALES_UNKNOWN_TITLES_SQL),
    (sales.sales_fanout_audit, sales.SALES_FANOUT_AUDIT_SQL),
    (songs.songs_duration_by_genre, songs.SONGS_DURATION_BY_GENRE_SQL),
    (songs.songs_repeated_records, songs.SONGS_DUPLICATE_RECORDS_SQL),
    (songs.songs_stats_by_single_genre, songs.SONGS_STATS_BY_SINGLE_GENRE_SQL),
    (products.change_log_resumable_merge, products.PRODUCTS_AFTER_LOG_SQL),
    (products.change_log_unknown_methods, products.UNKNOWN_METHODS_SQL),
    (products.products_as_of, products.PRODUCTS_AS_OF_SQL),
    (products.update_set_value, products.PRODUCTS_AFTER_SET_PRICES_SQL),
    (products.update_increment, products.PRODUCTS_AFTER_ADDITIONS_SQL),
    (products.update_decrement, products.PRODUCTS_AFTER_SUBTRACTIONS_SQL),
    (products.update_set_flag, products.PRODUCTS_AFTER_FLAGS_SQL),
    (products.delete_by_key, products.PRODUCTS_AFTER_REMOVALS_SQL),
    (products.count_updates, products.UPDATE_COUNTS_SQL),
    (products.products_price_by_category, products.PRODUCTS_PRICE_BY_CATEGORY_SQL),
    (
        products.products_quantity_by_category,
        products.PRODUCTS_QUANTITY_BY_CATEGORY_SQL,
    ),
    (products.products_below_price, products.PRODUCTS_BELOW_PRICE_SQL),
    (products.products_stock_value_by_city, products.PRODUCTS_STOCK_VALUE_BY_CITY_SQL),
    (products.products_removed, products.PRODUCTS_REMOVED_SQL),
    (products.products_replay_balance, products.PRODUCTS_REPLAY_BALANCE_SQL),
    (deliveries.scan_kv_text, deliveries.TEXT_FIELDS_SQL),
    (deliveries.products_load, deliveries.LOADED_PRODUCTS_SQL),
    (exports.sales_sorted_export, exports.SORTED_SALES_SQL),
    (exports.sink_json_records, books.BOOKS_WITHOUT_NAN_SQL),
    (exports.sink_json_object, books.BOOKS_RATING_STATS_SQL),
    (exports.sink_json_tuples, products.PRODUCTS_BELOW_PRICE_SQL),
    (tables.numbered_commands, tables.NUMBERED_COMMANDS_SQL),
    (tables.numeric_column_stats, tables.NUMERIC_COLUMN_STATS_SQL),
    (tables.clamped_prices, tables.CLAMPED_PRICES_SQL),
    (tables.opening_stock, products.OPENING_STOCK_SQL),
    (tables.catalogue_index, tables.CATALOGUE_INDEX_SQL),
    (tables.high_priced_sales, tables.HIGH_PRICED_SALES_SQL),
    (tables.sold_editions, tables.SOLD_EDITIONS_SQL),
    (tables.sale_price_stats, tables.SALE_PRICE_STATS_SQL),
    (tables.sale_price_stats_by_place, tables.SALE_PRICE_STATS_BY_PLACE_SQL),
    (tables.lots_by_category_city, tables.PRODUCT_COUNT_BY_CATEGORY_CITY_SQL),
    (tables.sales_count_by_author, tables.SALES_COUNT_BY_AUTHOR_SQL),
]

STREAMING_CASES = [
    (streams.stream_songs_longest, streams.RANKED_LONGEST_SONGS_SQL),
    (streams.stream_sales_count_by_genre_place, sales.SALES_COUNT_BY_GENRE_PLACE_SQL),
    (streams.stream_sales_total_by_author, sales.SALES_TOTAL_BY_AUTHOR_SQL),
    (streams.stream_sales_by_day, streams.DAILY_SALES_SQL),
    (streams.stream_apply_change_log, products.PRODUCTS_AFTER_LOG_SQL),
]


def parametrize_queries(cases):
    return pytest.mark.parametrize(
        "query, sql", cases, ids=[query.__name__ for query, _ in cases]
    )


@parametrize_queries(ORDERED_CASES)
def test_query_matches_sql_in_order(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), data_dir, sql, ordered=True)


@parametrize_queries(SKEW_AWARE_CASES + UNORDERED_CASES)
def test_query_matches_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), data_dir, sql)


@parametrize_queries(SKEW_AWARE_CASES)
@pytest.mark.usefixtures("salted_joins", "tiny_blocks")
def test_query_matches_sql_when_hot_keys_are_split(spark, awkward_tables, query, sql):
    assert_matches_sql(query(spark, awkward_tables), awkward_tables, sql)


@pytest.mark.usefixtures("salted_joins", "tiny_blocks")
def test_change_history_matches_sql_when_hot_key_detection_is_inaccurate(
    spark, awkward_tables, monkeypatch
):
    monkeypatch.setattr(skew, "PROBE_HITS", 1)
    history = products.products_change_history(spark, awkward_tables)
    assert_matches_sql(history, awkward_tables, products.PRODUCTS_CHANGE_HISTORY_SQL)


@parametrize_queries(STREAMING_CASES)
def test_streaming_query_matches_sql_with_out_of_order_input(
    spark, awkward_tables, query, sql
):
    assert_matches_sql(query(spark, awkward_tables), awkward_tables, sql)


@pytest.mark.usefixtures("tiny_blocks")
def test_streaming_change_log_matches_sql_when_hot_key_is_split(spark, awkward_tables):
    result = streams.stream_apply_change_log(spark, awkward_tables)
    assert_matches_sql(result, awkward_tables, products.PRODUCTS_AFTER_LOG_SQL)
