"""Queries that scan, load and audit the delivered files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyshelf.operators.conform import RAW_RECORD
from tallyshelf.operators.relational import union_all, replace_nan_with_null
from tallyshelf.plans import feeds, loads, songs, source_audit
from tallyshelf.sources.feed import Delivery, Feed, filter_valid_records
from tallyshelf.sources.files import repartition_if_small
from tallyshelf.sources.formats import scan_key_value_text, scan_records
from tallyshelf.sources.tables import read_table, read_tables
from tallyshelf.storage.store import scratch_store


def scan_kv_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the key-value text files into one row per record and field."""
    return union_all(
        scan_key_value_text(files_df)
        .select(F.lit(feed.name).alias("source"), "*")
        .drop("file_name")
        for feed, files_df in _read_deliveries(
            spark, data_dir, feeds.TEXT_SONGS_FEED, feeds.PRODUCTS_FEED
        )
    )


TEXT_FIELDS_SQL = r"""
    WITH stretches AS (
        SELECT source, file_id, unnest(parts) AS stretch, generate_subscripts(parts, 1) AS place
        FROM (SELECT 'song_text_files' AS source, file_id, string_split(content, '=====') AS parts
              FROM song_text_files
              UNION ALL
              SELECT 'product_files', file_id, string_split(content, '=====') FROM product_files)
    ), lines AS (
        SELECT source, file_id, record_no,
               unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
        FROM (SELECT *, regexp_split_to_array(stretch, '\r\n|\r|\n') AS parts,
                     row_number() OVER (PARTITION BY source, file_id ORDER BY place) AS record_no
              FROM stretches WHERE contains(stretch, '::'))
    )
    SELECT source, file_id, record_no,
           regexp_replace(split_part(line, '::', 1), padding, '', 'g') AS field,
           arg_max(regexp_replace(line[instr(line, '::') + 2:], padding, '', 'g'), line_no) AS value
    FROM (SELECT *, '^[\pZ\t\v\f\x85]+|[\pZ\t\v\f\x85]+$' AS padding FROM lines)
    WHERE contains(line, '::') GROUP BY ALL
"""


def scan_json_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records from the readable JSON sales files, with values as unvalidated strings.

    An unquoted NaN is not valid JSON and is returned in quotes.
    """
    return _read_unvalidated_records(spark, data_dir, feeds.SALES)


def ingest_msgpack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records from readable MessagePack song files, with values as unvalidated strings."""
    return _read_unvalidated_records(spark, data_dir, feeds.MSGPACK_SONGS_FEED)


def ingest_pickle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records from the readable pickled book files, with values as unvalidated strings."""
    return _read_unvalidated_records(spark, data_dir, feeds.BOOKS)


def load_typed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid book records cast to their declared types, with lineage columns."""
    return _read_valid_records(spark, data_dir, feeds.BOOKS)


def default_missing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two song fields that get defaults when missing from an entire MessagePack file."""
    return _read_valid_records(
        spark, data_dir, feeds.MSGPACK_SONGS_FEED, "explicit", "loudness"
    )


def optional_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category of each delivered product, or null if the field is missing."""
    return _read_valid_records(spark, data_dir, feeds.PRODUCTS_FEED, "name", "category")


def flag_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each delivered product's availability flag; only the exact string "True" is true."""
    return _read_valid_records(
        spark, data_dir, feeds.PRODUCTS_FEED, "name", "is_available"
    )


def flag_from_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each MessagePack song's explicit flag; only boolean true or the number 1 is true."""
    return _read_valid_records(
        spark, data_dir, feeds.MSGPACK_SONGS_FEED, "song", "explicit"
    )


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the valid records of both song feeds under one schema, keeping duplicates."""
    song_feeds = (feeds.TEXT_SONGS_FEED, feeds.MSGPACK_SONGS_FEED)
    return union_all(_read_valid_records(spark, data_dir, feed) for feed in song_feeds)


def songs_source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which songs appear in one feed and which appear in both."""
    return songs.compute_source_overlap(
        _read_valid_records(spark, data_dir, feeds.TEXT_SONGS_FEED),
        _read_valid_records(spark, data_dir, feeds.MSGPACK_SONGS_FEED),
    )


def books_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pickled book files into a stored table."""
    return _publish_to_scratch_store(
        "books", loads.load_books(read_table(spark, data_dir, "book_files"))
    )


def sales_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the JSON sales files into a stored table."""
    return _publish_to_scratch_store(
        "sales", loads.load_sales(read_table(spark, data_dir, "sale_files"))
    )


def songs_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the text and MessagePack song files into one stored table."""
    file_dfs = read_tables(spark, data_dir, "song_text_files", "song_pack_files")
    return _publish_to_scratch_store("songs", loads.load_songs(*file_dfs))


def products_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the key-value product files into a stored table."""
    return _publish_to_scratch_store(
        "products", loads.load_products(read_table(spark, data_dir, "product_files"))
    )


LOADED_PRODUCTS_SQL = rf"""
    SELECT row_number() OVER (ORDER BY file_id, record_no) AS id, r['name'] AS name,
           if(r['price']::DOUBLE < 0, 0, nullif(r['price']::DOUBLE, 'nan')) AS price,
           r['quantity']::BIGINT AS quantity, r['category'] AS category, r['fromCity'] AS from_city,
           (r['isAvailable'] = 'True') IS TRUE AS is_available, r['views']::BIGINT AS views,
           0::BIGINT AS update_counter
    FROM (SELECT file_id, record_no, map_from_entries(list((field, value))) AS r
          FROM ({TEXT_FIELDS_SQL}) WHERE source = 'product_files' GROUP BY ALL)
    WHERE regexp_full_match(r['quantity'], '[+-]?\d+') AND regexp_full_match(r['views'], '[+-]?\d+')
      AND try_cast(r['quantity'] AS BIGINT) IS NOT NULL
      AND try_cast(r['views'] AS BIGINT) IS NOT NULL
      AND regexp_full_match(r['price'], '(?i)[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan') IS NOT FALSE
"""


def updates_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the MessagePack change log files into a stored command table."""
    return _publish_to_scratch_store(
        "updates", loads.load_updates(read_table(spark, data_dir, "update_files"))
    )


def sales_append_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the delivered sales files to a stored copy of the sales table."""
    store = scratch_store(spark)
    store.publish(
        "sales", replace_nan_with_null(read_table(spark, data_dir, "book_sales"))
    )
    loads.append_delivery(
        store, "sales", *_read_deliveries(spark, data_dir, feeds.SALES)
    )
    return store.read("sales")


def source_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields observed in each feed, including how often they are missing or null."""
    return source_audit.profile_fields(
        _read_deliveries(spark, data_dir, *feeds.ALL_FEEDS)
    )


def source_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each delivered file is readable, empty or a duplicate."""
    return source_audit.audit_files(
        _read_deliveries(spark, data_dir, *feeds.ALL_FEEDS)
    ).drop("file_name")


def source_bad_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every delivered value that would fail a strict load."""
    invalid_df = source_audit.bad_values(
        _read_deliveries(spark, data_dir, *feeds.ALL_FEEDS)
    )
    return (
        scratch_store(spark)
        .publish(loads.QUARANTINE, invalid_df)
        .drop("file_name", RAW_RECORD)
    )


def source_load_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the loaded and quarantined counts for each feed."""
    return source_audit.reconcile_load_counts(
        _read_deliveries(spark, data_dir, *feeds.ALL_FEEDS)
    )


def _read_deliveries(
    spark: SparkSession, data_dir: str, *chosen: Feed
) -> list[Delivery]:
    return [Delivery(feed, read_table(spark, data_dir, feed.name)) for feed in chosen]


def _read_unvalidated_records(
    spark: SparkSession, data_dir: str, feed: Feed
) -> DataFrame:
    files_df = repartition_if_small(read_table(spark, data_dir, feed.name))
    records_df = scan_records(files_df, feed.file_format, feed.keys)
    return records_df.dropna(subset="record_no").drop("file_name")


def _read_valid_records(
    spark: SparkSession, data_dir: str, feed: Feed, *columns: str
) -> DataFrame:
    valid_df = filter_valid_records(
        Delivery(feed, read_table(spark, data_dir, feed.name)).parse()
    )
    return valid_df.select("source", "file_id", "record_no", *(columns or feed.columns))


def _publish_to_scratch_store(name: str, load_result: loads.LoadResult) -> DataFrame:
    return loads.publish(
        scratch_store(load_result.rows.sparkSession), name, load_result
    )
