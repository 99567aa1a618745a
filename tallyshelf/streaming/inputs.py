"""Read stored tables as streaming sources."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyshelf.sources.files import repartition_if_small
from tallyshelf.sources.tables import TABLE_SCHEMAS, read_table, get_table_path
from tallyshelf.storage.filesystem import is_file
from tallyshelf.storage.store import Store

BACKFILL_BATCHES = 3


def read_table_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a table's Parquet files as they arrive. A single-file table yields one batch."""
    path = get_table_path(data_dir, table_name)
    # The file source requires a directory or glob, so match a single file with an exact glob.
    source_path = f"{path[:-1]}[{path[-1]}]" if is_file(spark, path) else path
    return _read_stream(spark, source_path, table_name, files_per_batch)


def backfill_table(
    store: Store, data_dir: str, table_name: str, batches: int = BACKFILL_BATCHES
) -> DataFrame:
    """Stream an unsorted table snapshot in about ``batches`` batches to backfill ``store``.

    A file cannot be split across batches, so the first call stages the table in the store as
    smaller files. Later calls reuse the staged copy, so the stream resumes where it stopped.
    """
    staging_table = f"backfill_of_{table_name}"
    if staging_table not in store:
        df = repartition_if_small(read_table(store.spark, data_dir, table_name))
        max_partition_rows = (
            df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        )
        with store.transaction() as txn:
            txn.replace(
                staging_table,
                df,
                rows_per_file=math.ceil((max_partition_rows or 0) / batches),
            )
    files_per_batch = max(
        round(len(store.read(staging_table).inputFiles()) / batches), 1
    )
    return _read_stream(
        store.spark, store.folders(staging_table)[0], table_name, files_per_batch
    )


def _read_stream(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int | None
) -> DataFrame:
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)
