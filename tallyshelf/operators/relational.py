"""Relational operations shared by the reports: filters, aggregates, counts, sorting and top-k.

Null sorts first in ascending and last in descending order, and strings sort by code point.
"""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyshelf.functions.numbers import nan_to_null

STATISTICS = {"sum": F.sum, "min": F.min, "max": F.max, "avg": F.avg}
DIRECTIONS = {"asc": F.asc, "desc": F.desc}
COMPARISONS = {">": operator.gt, "<": operator.lt}


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_cols = [name for name, dtype in df.dtypes if dtype in ("double", "float")]
    return df.withColumns({name: nan_to_null(name) for name in float_cols})


def filter_threshold(
    df: DataFrame, column: str, comparison: str, threshold: float
) -> DataFrame:
    """Keep rows strictly above (``>``) or below (``<``) ``threshold``, excluding null and NaN."""
    return df.filter(
        COMPARISONS[comparison](F.col(column), threshold) & ~F.isnan(column)
    )


def summarise(
    df: DataFrame,
    column: str,
    keys: Sequence[str] = (),
    suffix: str | None = None,
    statistics: Iterable[str] = STATISTICS,
    count: str | None = None,
) -> DataFrame:
    """Aggregate ``column`` per group into ``sum_<suffix>`` and so on, ignoring null and NaN.

    Without keys the result always has exactly one row. ``count`` names an extra row count column,
    which includes rows with null values.
    """
    aggs = [
        STATISTICS[name](column).alias(f"{name}_{suffix or column}")
        for name in statistics
    ]
    if count:
        aggs.append(F.count("*").alias(count))
    return replace_nan_with_null(df).groupBy(*keys).agg(*aggs)


def count_by(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Count the rows for each distinct combination of ``keys``."""
    return df.groupBy(*keys).agg(F.count("*").alias(name))


def value_counts(df: DataFrame, key: str) -> DataFrame:
    """Count the rows per value, sorted by descending count and then by descending value."""
    return sort_by(count_by(df, [key]), count="desc", **{key: "desc"})


def sort_by(df: DataFrame, /, **directions: str) -> DataFrame:
    """Sort on several columns, as in ``sort_by(sales, title="asc", price="desc")``."""
    sort_cols = [DIRECTIONS[direction](name) for name, direction in directions.items()]
    return replace_nan_with_null(df).orderBy(*sort_cols)


def sort_descending(df: DataFrame, by: str, tie_break: str = "id") -> DataFrame:
    """Sort on ``by`` descending, breaking ties on ``tie_break`` ascending.

    A unique tie-breaker also lets Spark split a skewed value of ``by`` across tasks.
    """
    return sort_by(df, **{by: "desc", tie_break: "asc"})


def top_k(df: DataFrame, by: str, k: int, tie_break: str = "id") -> DataFrame:
    """Return the first ``k`` rows of ``sort_descending``. Tasks emit only their local top ``k``."""
    return sort_descending(df, by, tie_break).limit(k)


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], by: str, k: int, tie_break: str = "id"
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based ``position``.

    For ``k`` up to 1000, Spark limits every group to ``k`` rows before the shuffle, so group
    sizes do not matter.
    """
    rank_window = Window.partitionBy(*keys).orderBy(F.desc(by), tie_break)
    ranked_df = replace_nan_with_null(df).withColumn(
        "position", F.row_number().over(rank_window)
    )
    position = F.col("position")
    return ranked_df.filter(position <= k).withColumn("position", position.cast("long"))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
