"""Compare queries on source files with a record-by-record reference loader in plain Python."""

import math
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyshelf.queries import books, deliveries, jobs, products, sales, songs, streams
from tallyshelf.sources.tables import TABLE_SCHEMAS
from tests.support import plain_loader
from tests.support.compare import assert_rows, run_sql

SONG_SOURCES = ["song_text_files", "song_pack_files"]
TABLE_SOURCES = {
    "books": ["book_files"],
    "book_sales": ["sale_files"],
    "songs": SONG_SOURCES,
    "products": ["product_files"],
    "product_updates": ["update_files"],
}
REPORT_SQL_BY_JOB = {
    jobs.books_job: {
        "sorted_books": books.BOOKS_TOP_VIEWED_SQL,
        "filtered_books": books.BOOKS_LONG_TOP_RATED_SQL,
        "rating_stats": books.BOOKS_RATING_STATS_SQL,
        "genre_frequency": books.BOOKS_GENRE_FREQUENCY_SQL,
    },
    jobs.sales_job: {
        "avg_price_by_genre": sales.SALES_AVG_PRICE_BY_GENRE_SQL,
        "sales_count_by_genre_and_place": sales.SALES_COUNT_BY_GENRE_PLACE_SQL,
        "total_sales_by_author": sales.SALES_TOTAL_BY_AUTHOR_SQL,
        "top_books_by_views": sales.SALES_OF_TOP_VIEWED_SQL,
    },
    jobs.songs_job: {
        "sorted_songs": (
            f"SELECT * REPLACE (explicit::INT AS explicit) FROM ({songs.SONGS_LONGEST_SQL})"
        ),
        "filtered_songs": songs.SONGS_FAST_TEMPO_SQL,
        "duration_analysis": f"{songs.SONGS_DURATION_BY_GENRE_SQL} ORDER BY genre NULLS FIRST",
        "genre_frequency": songs.SONGS_GENRE_FREQUENCY_SQL,
    },
    jobs.products_job: {
        "top_updated_products": products.PRODUCTS_MOST_UPDATED_SQL,
        "expensive_products": f"{products.PRODUCTS_BELOW_PRICE_SQL} ORDER BY id",
        "price_analysis": f"{products.PRODUCTS_PRICE_BY_CATEGORY_SQL} ORDER BY 1 NULLS FIRST",
        "quantity_analysis": f"{products.PRODUCTS_QUANTITY_BY_CATEGORY_SQL} ORDER BY 1 NULLS FIRST",
    },
}


def by_name(value):
    return getattr(value, "__name__", "")


@pytest.mark.parametrize(
    "query, sources",
    [
        (deliveries.books_load, ["book_files"]),
        (deliveries.sales_load, ["sale_files"]),
        (deliveries.songs_load, SONG_SOURCES),
        (deliveries.updates_load, ["update_files"]),
        (deliveries.load_typed_table, ["book_files"]),
        (deliveries.default_missing_columns, ["song_pack_files"]),
        (deliveries.flag_from_number, ["song_pack_files"]),
        (deliveries.optional_field, ["product_files"]),
        (deliveries.flag_from_text, ["product_files"]),
        (deliveries.union_sources, SONG_SOURCES),
        (streams.stream_song_files, SONG_SOURCES),
    ],
    ids=by_name,
)
@pytest.mark.usefixtures("many_tasks")
def test_loads_valid_records(spark, data_dir, query, sources):
    assert_rows(
        query(spark, data_dir), plain_loader.load_valid_records(data_dir, *sources)
    )


@pytest.mark.parametrize(
    "query, source",
    [
        (deliveries.scan_json_array, "sale_files"),
        (deliveries.ingest_msgpack, "song_pack_files"),
        (deliveries.ingest_pickle, "book_files"),
    ],
    ids=by_name,
)
def test_scans_include_invalid_records(spark, awkward_tables, query, source):
    scanned_rows = sorted(
        query(spark, awkward_tables).collect(), key=lambda row: row[:2]
    )
    records = plain_loader.load_records(awkward_tables, source)
    assert [row[:2] for row in scanned_rows] == [
        (row["file_id"], row["record_no"]) for row in records
    ]
    for row, record in zip(scanned_rows, records):
        for field in plain_loader.FIELDS[source].split():
            key = field.partition(":")[0]
            raw_value = record["raw"].get(key)
            if raw_value is None or isinstance(raw_value, str):
                assert row[key] == raw_value
            elif isinstance(raw_value, list | dict):
                assert row[key][0] in "[{"
            elif math.isnan(raw_value) and source == "sale_files":
                assert row[key] == '"NaN"'
            else:
                assert row[key].lower() == str(raw_value).lower()


@pytest.mark.parametrize("job", REPORT_SQL_BY_JOB, ids=by_name)
def test_job_reports_match_sql(spark, data_dir, tmp_path, job):
    for table in TABLE_SCHEMAS:
        rows = plain_loader.load_valid_records(data_dir, *TABLE_SOURCES.get(table, []))
        schema = pq.read_schema(f"{data_dir}/{table}.parquet")
        pq.write_table(
            pa.Table.from_pylist(rows, schema), tmp_path / f"{table}.parquet"
        )
    expected = []
    for report, sql in REPORT_SQL_BY_JOB[job].items():
        columns, rows = run_sql(str(tmp_path), sql)
        for position, row in enumerate(rows, 1):
            expected.append(dict(zip(columns, row), report=report, position=position))

    reports_df = job(spark, data_dir)

    assert {*reports_df.columns, "position"} == {
        column for row in expected for column in row
    }
    assert_rows(reports_df, expected)


def test_appended_sale_ids_continue_from_max_existing_id(spark, data_dir):
    _, existing_rows = run_sql(data_dir, sales.SALES_WITHOUT_NAN_SQL)
    max_id = max(row[0] for row in existing_rows)
    new_rows = plain_loader.load_valid_records(data_dir, "sale_files")
    appended_rows = [row | {"id": max_id + row["id"]} for row in new_rows]
    assert_rows(
        deliveries.sales_append_delivery(spark, data_dir), existing_rows + appended_rows
    )


def test_source_overlap(spark, data_dir):
    groups = defaultdict(list)
    for row in plain_loader.load_valid_records(data_dir, *SONG_SOURCES):
        groups[row["artist"], row["song"]].append(row)
    expected = []
    for key, rows in groups.items():
        counts = [
            sum(row["source"] == source for row in rows) for source in SONG_SOURCES
        ]
        durations = [row["duration_ms"] for row in rows]
        if None not in key:
            expected.append((*key, *counts, min(durations), max(durations)))
    assert_rows(deliveries.songs_source_overlap(spark, data_dir), expected)


def test_reports_invalid_values(spark, data_dir):
    expected = [
        (source, row["file_id"], row["record_no"], *error)
        for source in plain_loader.FIELDS
        for row in plain_loader.load_records(data_dir, source)
        for error in row["problems"]
    ]
    assert_rows(deliveries.source_bad_values(spark, data_dir), expected)


def test_field_completeness_profile(spark, data_dir):
    expected = []
    for source in plain_loader.FIELDS:
        rows = plain_loader.load_records(data_dir, source)
        for field, count in Counter(key for row in rows for key in row["raw"]).items():
            null_count = sum(row["raw"].get(field, "") is None for row in rows)
            file_ids = {row["file_id"] for row in rows if field in row["raw"]}
            expected.append(
                (source, field, count, null_count, len(rows) - count, len(file_ids))
            )
    assert_rows(deliveries.source_field_census(spark, data_dir), expected)


def test_file_audit(spark, data_dir):
    expected = []
    for source in plain_loader.FIELDS:
        first_id_by_content = {}
        for file in plain_loader.files(data_dir, source):
            content = file["content"]
            records = file["records"]
            size = len(content.encode() if isinstance(content, str) else content)
            count = None if records is None else len(records)
            status = {None: "unreadable", 0: "empty"}.get(count, "ok")
            expected.append(
                (
                    source,
                    file["file_id"],
                    size,
                    status,
                    count,
                    first_id_by_content.get(content),
                )
            )
            first_id_by_content.setdefault(content, file["file_id"])
    assert_rows(deliveries.source_file_audit(spark, data_dir), expected)


def test_load_reconciliation(spark, data_dir):
    expected = []
    for source in plain_loader.FIELDS:
        unreadable_count = sum(
            file["records"] is None for file in plain_loader.files(data_dir, source)
        )
        is_invalid = [
            bool(row["problems"]) for row in plain_loader.load_records(data_dir, source)
        ]
        expected.append(
            (
                source,
                unreadable_count,
                len(is_invalid),
                is_invalid.count(False),
                is_invalid.count(True),
            )
        )
    assert_rows(deliveries.source_load_balance(spark, data_dir), expected)
