"""Read published JSON reports, optionally with the original write order of their rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyshelf.operators.relational import union_all
from tallyshelf.operators.skew import lookup_join
from tallyshelf.sinks.json_lines import JsonLayout, parse_line
from tallyshelf.storage.scratch import materialize
from tallyshelf.storage.store import Store

# An input split is the byte range of a file that a single task reads sequentially.
_SPLIT_KEY = ["report", "_file", "_start"]


def union_reports(store: Store) -> DataFrame:
    """Union all reports in a store, adding a ``report`` name column. Missing columns are null."""
    return union_all(
        store.read(name).select(F.lit(name).alias("report"), "*")
        for name in store.reports
    )


def union_reports_with_position(store: Store) -> DataFrame:
    """Like ``union_reports``, but add each row's 1-based ``position`` in its report's files.

    Avoids sorting or rewriting the rows: one scan counts the lines per split, and the running
    total of those counts is joined to a second scan of the same splits.
    """
    lines_by_report = {name: _read_report_lines(store, name) for name in store.reports}
    splits = union_all(lines_by_report.values()).groupBy(*_SPLIT_KEY)
    splits = splits.agg(F.max("_place").alias("_last"), F.count("*").alias("_lines"))
    # Files are named ``part-<task>-...``. Sort numerically, as the ID can exceed its zero padding.
    task_id = F.split("_file", "-")[1].cast("long")
    window = Window.partitionBy("report").orderBy(
        task_id, F.length("_file"), "_file", "_start"
    )
    offset = F.sum("_lines").over(window) - F.col("_last")
    split_id = F.xxhash64(*_SPLIT_KEY).alias("_split")
    offsets_df = materialize(
        splits.select(split_id, offset.alias("_offset"), "_lines"), "report-splits"
    )

    def parse_report(name: str) -> DataFrame:
        output = store.outputs[name]
        parsed_columns = parse_line("value", output.schema, JsonLayout(output.layout))
        return lines_by_report[name].select(
            split_id, "_place", "report", *parsed_columns
        )

    parsed_df = union_all(map(parse_report, lines_by_report))
    joined_df = lookup_join(
        parsed_df, offsets_df, ["_split"], ["_place"], "left", row_count="_lines"
    )
    position = (F.col("_place") + F.col("_offset")).alias("position")
    return joined_df.select("report", position, *parsed_df.columns[3:])


def _read_report_lines(store: Store, name: str) -> DataFrame:
    """Read a report's lines with a split key and row ID that are stable across scans."""
    lines_df = store.spark.read.text(store.folders(name)).select(
        F.lit(name).alias("report"),
        F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_place"),
        "value",
    )
    # Spark sizes input splits by the current executor count. Planning the scan once pins the
    # splits, even if executors are added or removed.
    pinned_jdf = store.spark._jsparkSession.createDataFrame(
        lines_df._jdf.javaRDD(), lines_df._jdf.schema()
    )
    return DataFrame(pinned_jdf, store.spark)
