"""Merge changed rows into a table by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VERSION = "_version"
DELETED = "_deleted"


def merge_changes(
    table: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply the latest upsert or delete for each key to ``table``. Key matching is null-safe.

    ``changes`` has the table's columns, ``VERSION`` and ``DELETED``, and at most one row per key
    and version.
    """
    version_window = Window.partitionBy(*keys).orderBy(F.desc(VERSION))
    upserts_df = (
        changes.withColumn("_age", F.row_number().over(version_window))
        .filter((F.col("_age") == 1) & ~F.col(DELETED))
        .select(table.columns)
    )
    unchanged_df = table.alias("old").join(
        changes.alias("new"), _null_safe_join_condition(keys), "left_anti"
    )
    return unchanged_df.unionByName(upserts_df)


def add_to_totals(
    totals: DataFrame, increments: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return updated totals for the keys in ``increments``. Both inputs have one row per key.

    Non-key columns are added with ``sum`` semantics: the result is null only if both values are.
    """

    def merge_column(name: str) -> Column:
        old = F.col(f"old.{name}")
        new = F.col(f"new.{name}")
        return new if name in keys else F.coalesce(old + new, old, new).alias(name)

    joined_df = increments.alias("new").join(
        totals.alias("old"), _null_safe_join_condition(keys), "left"
    )
    return joined_df.select(*map(merge_column, increments.columns))


def _null_safe_join_condition(keys: Sequence[str]) -> list[Column]:
    return [F.col(f"old.{key}").eqNullSafe(F.col(f"new.{key}")) for key in keys]
