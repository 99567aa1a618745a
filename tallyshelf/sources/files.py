"""Represent input files as a DataFrame with ``file_id`` (in delivery order) and ``file_name``.

A file table also has a ``content`` column. A folder listing has byte ranges instead: content is
fetched by the tasks that parse it, so only metadata is ever filtered, sorted or shuffled.
"""

from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyshelf.operators.relational import union_all
from tallyshelf.operators.row_ids import RUN, assign_row_ids
from tallyshelf.operators.skew import estimated_bytes
from tallyshelf.session import get_shuffle_partitions
from tallyshelf.sources import folder_tasks
from tallyshelf.storage.scratch import materialize

CONTENT = "content"
# Listing column with the number of records in the file that precede this chunk.
RECORD_OFFSET = "records_before"
# Sort key that puts files, and the chunks within a file, in delivery order.
FILE_ORDER = "_turn"
CHUNK_BYTES = 16 * 1024 * 1024
# Input files compress so well that even this much table data takes significant time to parse.
MIN_BYTES_PER_TASK = 96 * 1024
# The typical Parquet row group size, which is the smallest unit of work for a scan task.
ROW_GROUP_BYTES = 128 * 1024 * 1024


def list_folder(
    spark: SparkSession,
    location: str,
    pattern: str = "*",
    separators: tuple[str, str] | None = None,
) -> DataFrame:
    """Recursively list files whose names match ``pattern``, assigning IDs in path order.

    ``location`` may also be a single file. Names that start with a dot, ``_SUCCESS`` and
    ``_temporary`` are excluded. Given the record and pair ``separators`` of key-value text, large
    files are split at record boundaries so that they can be parsed in parallel. This requires an
    extra pass over those files and does not change file IDs or record numbers.
    """
    if separators and {"\r", "\n"} & set(separators[0]):
        raise ValueError("Files cannot be cut at a separator that spans lines")
    files_df = _list_files_recursively(
        spark, folder_tasks.normalize_location(location), pattern
    )
    chunks_df = assign_row_ids(files_df, ["file_name"], "file_id").select(
        "file_id",
        "file_name",
        F.lit(0).cast("long").alias("start"),
        F.col("size").alias("end"),
        F.lit(separators[0] if separators else "").alias("split_at"),
        F.lit(0).cast("long").alias(RECORD_OFFSET),
    )
    if separators:
        is_large = F.col("end") > CHUNK_BYTES
        split_df = _split_into_chunks(chunks_df.filter(is_large), separators[1])
        chunks_df = assign_row_ids(
            chunks_df.filter(~is_large).union(split_df),
            ["file_id", "start"],
            FILE_ORDER,
        )
    return sort_into_runs(chunks_df)


def with_content(files_df: DataFrame) -> DataFrame:
    """Add a ``content`` column by fetching each file, unless the column already exists."""
    if CONTENT in files_df.columns:
        return files_df
    template_df = files_df.withColumn(CONTENT, F.lit(None).cast("binary"))
    return files_df.mapInArrow(folder_tasks.fetch, template_df.schema)


def sort_into_runs(files_df: DataFrame) -> DataFrame:
    """Sort each partition by ``RUN`` and ``FILE_ORDER``, adding those columns if needed.

    A large table is not shuffled and gets one run per input split. A small table or a listing is
    range partitioned, with an explicit partition count to keep Spark from coalescing partitions.
    """
    if FILE_ORDER not in files_df.columns:
        files_df = files_df.withColumn(FILE_ORDER, F.col("file_id"))
    is_listing = CONTENT not in files_df.columns
    if num_partitions := (
        get_shuffle_partitions(files_df.sparkSession)
        if is_listing
        else _get_small_table_partition_count(files_df)
    ):
        files_df = files_df.repartitionByRange(num_partitions, FILE_ORDER).withColumn(
            RUN, F.lit(0).cast("long")
        )
    return with_split_id(files_df).sortWithinPartitions(RUN, FILE_ORDER)


def with_split_id(files_df: DataFrame) -> DataFrame:
    """Add a ``RUN`` column that identifies each row's input split, unless it already exists."""
    if RUN in files_df.columns:
        return files_df
    try:
        return files_df.withColumn(
            RUN, F.xxhash64(F.input_file_name(), F.input_file_block_start())
        )
    except AnalysisException:
        # Input split metadata is unavailable after a join of two tables.
        return files_df.withColumn(RUN, F.lit(0).cast("long"))


def repartition_if_small(files_df: DataFrame) -> DataFrame:
    """Repartition a file table that is too small for its scan to use every core for parsing."""
    num_partitions = (
        _get_small_table_partition_count(files_df)
        if CONTENT in files_df.columns
        else None
    )
    return (
        files_df.repartition(num_partitions, "file_id") if num_partitions else files_df
    )


def _get_small_table_partition_count(files_df: DataFrame) -> int | None:
    num_cores = files_df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimated_bytes(files_df)
    num_partitions = min(num_cores, size_bytes // MIN_BYTES_PER_TASK)
    return (
        num_partitions
        if num_partitions > 1 and size_bytes < num_cores * ROW_GROUP_BYTES
        else None
    )


def _split_into_chunks(files_df: DataFrame, pair_separator: str) -> DataFrame:
    """Split text files into byte ranges. A non-UTF-8 file keeps only its first unreadable chunk."""
    start_offsets = F.sequence("start", F.col("end") - 1, F.lit(CHUNK_BYTES))
    chunks_df = (
        files_df.withColumn("start", F.explode(start_offsets))
        .withColumn("end", F.least(F.col("start") + CHUNK_BYTES, "end"))
        .repartition(get_shuffle_partitions(files_df.sparkSession), "file_id", "start")
    )
    counts_df = chunks_df.mapInArrow(
        partial(folder_tasks.count_records, pair_separator=pair_separator),
        chunks_df.withColumn("records", F.lit(None).cast("long")).schema,
    )
    file_window = Window.partitionBy("file_id")
    unreadable_offset = F.min(F.when(F.isnull("records"), F.col("start"))).over(
        file_window
    )
    record_offset = F.sum("records").over(file_window.orderBy("start")) - F.col(
        "records"
    )
    return (
        counts_df.withColumns(
            {RECORD_OFFSET: record_offset, "unreadable_at": unreadable_offset}
        )
        .filter(F.coalesce("unreadable_at", "start") == F.col("start"))
        .select(files_df.columns)
    )


def _list_files_recursively(
    spark: SparkSession, location: str, pattern: str
) -> DataFrame:
    """Return ``file_name`` and ``size`` of matching files, listing each level in parallel."""
    list_entries = partial(folder_tasks.list_entries, pattern=pattern)
    folders_df = spark.range(1, numPartitions=1).select(
        F.lit(location).alias("file_name")
    )
    level_dfs = []
    while True:
        entries_df = folders_df.mapInArrow(list_entries, "file_name string, size long")
        level_dfs.append(materialize(entries_df, "listing"))
        subfolders_df = level_dfs[-1].filter(F.isnull("size"))
        if subfolders_df.isEmpty():
            return union_all(level_dfs).dropna(subset="size")
        folders_df = subfolders_df.repartition(
            get_shuffle_partitions(spark), "file_name"
        )
