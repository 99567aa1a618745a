"""Data profiling and quality checks for deliveries and tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tallyshelf.functions.numbers import nan_to_null
from tallyshelf.operators.conform import PROBLEMS
from tallyshelf.operators.relational import STATISTICS, union_all
from tallyshelf.operators.skew import lookup_join
from tallyshelf.sources.feed import UNREADABLE, Delivery, build_quarantine_rows
from tallyshelf.sources.files import CONTENT, repartition_if_small, with_content
from tallyshelf.sources.formats import NO_KEYS, RECORDS, scan_fields
from tallyshelf.storage.scratch import materialize


def profile_fields(deliveries: Sequence[Delivery]) -> DataFrame:
    """Return record, null, missing and file counts for each field of each feed."""
    # Add a null-named sentinel field to every record; its count is the feed's total record count.
    sentinel_field = F.lit(None).cast("struct<field: string, value: string>")
    field_values = _scan_delivery_records(deliveries).select(
        "source", "file_id", F.inline(F.concat("fields", F.array(sentinel_field)))
    )
    counts = materialize(
        field_values.groupBy("source", "field").agg(
            F.count("*").alias("record_count"),
            F.count_if(F.col("value").isNull()).alias("null_count"),
            F.count_distinct("file_id").alias("file_count"),
        ),
        "field-counts",
    )
    # This has one row per feed, so it is safe to broadcast.
    feed_totals = counts.filter(F.col("field").isNull()).select(
        "source", F.col("record_count").alias("records")
    )
    field_counts = counts.dropna(subset="field").join(
        F.broadcast(feed_totals), "source"
    )
    missing_count = (F.col("records") - F.col("record_count")).alias("missing_count")
    return field_counts.select(
        "source", "field", "record_count", "null_count", missing_count, "file_count"
    )


def audit_files(deliveries: Sequence[Delivery]) -> DataFrame:
    """Report each file's size and status (``ok``, ``empty``, ``unreadable``) and flag duplicates.

    ``copy_of`` is the first file in the same feed with identical bytes. Contents are read once and
    compared by SHA-256, so they are never shuffled.
    """
    file_metadata = materialize(
        union_all(map(_describe_files, deliveries)), "file-audit"
    )
    duplicate_groups = (
        file_metadata.groupBy("source", "digest")
        .agg(F.min("file_id").alias("original"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    count = F.col("record_count")
    return lookup_join(
        file_metadata, duplicate_groups, ["source", "digest"], ["file_id"], "left"
    ).select(
        "source",
        "file_id",
        "file_name",
        "byte_count",
        F.when(count > 0, "ok")
        .when(count == 0, "empty")
        .otherwise(UNREADABLE)
        .alias("status"),
        "record_count",
        F.nullif("original", "file_id").alias("copy_of"),
    )


def bad_values(deliveries: Sequence[Delivery]) -> DataFrame:
    """Return values in readable files that would fail a strict load, with location and reason."""
    quarantine = union_all(
        build_quarantine_rows(delivery.parse()) for delivery in deliveries
    )
    return quarantine.filter(F.col("reason") != UNREADABLE)


def reconcile_load_counts(deliveries: Sequence[Delivery]) -> DataFrame:
    """Count unreadable files and the records a load would accept or quarantine, per feed.

    Feeds with neither records nor unreadable files are omitted.
    """
    parsed = union_all(
        delivery.parse().select("source", "record_no", PROBLEMS)
        for delivery in deliveries
    )
    is_record = F.col("record_no").isNotNull()
    is_valid = F.col(PROBLEMS).isNull()
    return parsed.groupBy("source").agg(
        F.count_if(~is_record).alias("unreadable_files"),
        F.count_if(is_record).alias("records"),
        F.count_if(is_valid).alias("good_records"),
        F.count_if(is_record & ~is_valid).alias("bad_records"),
    )


def profile_numeric_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute counts and statistics for every numeric column in a single pass over each table."""
    return union_all(
        _compute_column_stats(name, table) for name, table in tables.items()
    )


def _scan_delivery_records(deliveries: Sequence[Delivery]) -> DataFrame:
    return union_all(
        scan_fields(repartition_if_small(files), feed.file_format).withColumn(
            "source", F.lit(feed.name)
        )
        for feed, files in deliveries
    )


def _describe_files(delivery: Delivery) -> DataFrame:
    file_records = delivery.feed.file_format.split(
        with_content(repartition_if_small(delivery.files)), NO_KEYS
    )
    return file_records.select(
        F.lit(delivery.feed.name).alias("source"),
        "file_id",
        "file_name",
        F.octet_length(CONTENT).cast("long").alias("byte_count"),
        F.unhex(F.sha2(CONTENT, 256)).alias("digest"),
        F.array_size(RECORDS).cast("long").alias("record_count"),
    )


def _compute_column_stats(table_name: str, table: DataFrame) -> DataFrame:
    summaries = []
    for field in table.schema:
        if isinstance(field.dataType, NumericType):
            value = nan_to_null(F.col(field.name).cast("double"))
            summary = F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(field.name).alias("column_name"),
                F.count(value).alias("value_count"),
                F.count_if(value.isNull()).alias("null_count"),
                *(
                    agg_func(value).alias(f"{name}_value")
                    for name, agg_func in STATISTICS.items()
                ),
            )
            summaries.append(summary)
    return table.agg(F.array(*summaries).alias("columns")).select(F.inline("columns"))
