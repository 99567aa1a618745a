"""Approximate aggregations using mergeable sketches, which are shuffled instead of raw rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
DISTINCT_PRECISION_BITS = 14
# Together these bound the quantile rank error at 0.12% of the row count.
QUANTILE_ACCURACY = 10_000
QUANTILE_POINTS = 1000
# Every task may produce a sketch for a hot key, so pre-merge them in shards of this many tasks.
TASKS_PER_SHARD = 1024


def distinct_estimates(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return each group's exact row ``total`` and an ``estimate`` of distinct non-null values."""
    # Hash first so that empty strings are counted; the sketch would otherwise ignore them.
    value_hash = F.when(F.isnotnull(column), F.xxhash64(column))
    sketch = F.hll_sketch_agg(value_hash, DISTINCT_PRECISION_BITS)
    shards_df = df.groupBy(*keys, _shard()).agg(
        F.count("*").alias("total"), sketch.alias("sketch")
    )
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return shards_df.groupBy(*keys).agg(
        F.sum("total").alias("total"), estimate.alias("estimate")
    )


def frequent_values(df: DataFrame, column: str, share: float) -> DataFrame:
    """Find the values that account for at least ``share`` of the non-null values in ``column``.

    Returns each value with an ``estimate`` of its count and the exact non-null ``total``. Values
    with a frequency below ``share / 2`` are never returned, and the estimation error is at most
    ``share / 8`` of the total.
    """
    if not 0.0001 <= share <= 1:
        raise ValueError("share must be between 0.0001 and 1")
    # A frequent-items sketch with n counters has a maximum error of 3.5 / n of the total.
    num_counters = int(8 * 3.5 / share) + 1
    k = int(2 / share)
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col(column), F.lit(num_counters)
    )
    shards_df = (
        df.filter(F.col(column).isNotNull())
        .groupBy(_shard())
        .agg(sketch.alias("sketch"), F.count("*").alias("total"))
    )
    top_k = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {k})"
    )
    # Group by a constant so that empty input, which has no sketch to read, produces no rows.
    merged_df = shards_df.groupBy(F.lit("all")).agg(
        top_k.alias("top"), F.sum("total").alias("total")
    )
    estimates_df = merged_df.select(F.inline("top").alias(column, "estimate"), "total")
    return estimates_df.filter(F.col("estimate") >= 0.75 * share * F.col("total"))


def weighted_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    weight: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute approximate quantiles per group, counting each row ``weight`` times.

    Returns the keys, the exact ``total_weight``, and one column per entry in ``quantiles``. Each
    quantile is a value present in the group. Values must be non-null and weights must be positive
    integers.

    Spark's sketch does not support weights, and replicating rows could cause unbounded row growth.
    Instead, each weight is decomposed into powers of two, with a separate sketch per power. Each
    sketch yields ``QUANTILE_POINTS`` evenly spaced quantiles, and only those points are ranked.
    """
    bit_index = F.explode(F.sequence(F.lit(0), F.ceil(F.log2(weight)).cast("int")))
    weight_bits_df = df.select(*keys, value, weight, bit_index.alias("_bit")).filter(
        F.getbit(weight, "_bit") == 1
    )
    midpoints = ",".join(
        str((i + 0.5) / QUANTILE_POINTS) for i in range(QUANTILE_POINTS)
    )
    probabilities = F.split(F.lit(midpoints), ",").cast("array<double>")
    sketches_df = weight_bits_df.groupBy(*keys, "_bit", _shard()).agg(
        F.percentile_approx(value, probabilities, QUANTILE_ACCURACY).alias("_points"),
        F.expr("shiftleft(count(*), _bit)").alias("_weight"),
    )
    group_window = Window.partitionBy(*keys)
    points_df = sketches_df.withColumn(
        "total_weight", F.sum("_weight").over(group_window)
    ).select(*keys, "total_weight", "_weight", F.explode("_points").alias(value))
    cumulative_weight = F.sum(F.col("_weight") / QUANTILE_POINTS).over(
        group_window.orderBy(value)
    )
    ranked_df = points_df.withColumn("_rank", cumulative_weight / F.col("total_weight"))
    return ranked_df.groupBy(*keys, "total_weight").agg(
        *(
            F.coalesce(
                F.min(F.when(F.col("_rank") >= q, F.col(value))), F.max(value)
            ).alias(name)
            for name, q in quantiles.items()
        )
    )


def _shard() -> Column:
    return F.floor(F.spark_partition_id() / TASKS_PER_SHARD).alias("_shard")
