"""Skew-aware joins using broadcasting and key salting.

A side whose size is within ``spark.sql.autoBroadcastJoinThreshold`` is broadcast. Otherwise any
hot keys are salted: their rows are distributed across several tasks, and the matching rows on the
other side are replicated for each of those tasks. Adaptive query execution alone is not enough
here, because it does not split a skewed join that reads directly from an aggregation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyshelf.session import get_shuffle_partitions

KEY_HASH = "_key_hash"
ROWS_PER_SALT = 4096
# Only salt keys above this fraction of the rows, which keeps the salted key count under 100,000.
MIN_SALTED_SHARE = 1e-5
# Expected number of sampled rows for a key that is exactly at the hot key threshold.
PROBE_HITS = 64
# A single task can process an input of this size, regardless of skew.
ONE_TASK_BYTES = 4 * 1024 * 1024


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    row_count: str | None = None,
) -> DataFrame:
    """Join ``rows``, which may be skewed, to a lookup table with few rows per join key.

    ``spread_by`` lists the columns of ``rows`` used to derive the salt. They should vary within a
    key, as an id does. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Null keys
    never match. ``row_count`` optionally names a ``lookup`` column holding each key's row count,
    which avoids sampling ``rows`` for hot keys.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"Unsupported join type: {how}")
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), list(keys), how)
    if fits_one_task(rows):
        salt_counts = None
    elif row_count:
        salt_counts = _allocate_salts(
            lookup.select(F.xxhash64(*keys), row_count).toDF(KEY_HASH, "row_count")
        )
    else:
        salt_counts = _salt_counts(rows, keys)
    if salt_counts is None:
        return rows.join(lookup, list(keys), how)
    salted_df, replicated_df = _salt(
        rows, lookup, keys, spread_by, salt_counts, "_salt"
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def join_inner(
    left: DataFrame, right: DataFrame, keys: Sequence[str], left_id: str, right_id: str
) -> DataFrame:
    """Perform a many-to-many inner equi-join, handling skew on either or both sides."""
    smaller_df = min(left, right, key=estimated_bytes)
    if fits_broadcast(smaller_df):
        left, right = (
            F.broadcast(df) if df is smaller_df else df for df in (left, right)
        )
        return left.join(right, list(keys))
    left_salt_counts = _salt_counts(left, keys)
    right_salt_counts = _salt_counts(right, keys)
    salt_columns = []
    if left_salt_counts is not None:
        salt_columns.append("_left_salt")
        left, right = _salt(
            left, right, keys, [left_id], left_salt_counts, salt_columns[-1]
        )
    if right_salt_counts is not None:
        salt_columns.append("_right_salt")
        right, left = _salt(
            right, left, keys, [right_id], right_salt_counts, salt_columns[-1]
        )
    return left.join(right, [*keys, *salt_columns]).drop(*salt_columns)


def join_left(
    left: DataFrame, right: DataFrame, keys: Sequence[str], left_id: str, right_id: str
) -> DataFrame:
    """Perform a skew-aware left outer join: ``join_inner`` plus the unmatched left rows."""
    if fits_broadcast(right):
        return left.join(F.broadcast(right), list(keys), "left")
    matched_df = join_inner(left, right, keys, left_id, right_id)
    unmatched_df = lookup_join(
        left, right.select(*keys).distinct(), keys, [left_id], "left_anti"
    )
    return matched_df.unionByName(unmatched_df, allowMissingColumns=True)


def estimate_key_counts(
    rows: DataFrame, keys: Sequence[str], threshold: int, *extra: Column
) -> DataFrame:
    """Return ``KEY_HASH``, an estimated ``row_count`` and the ``extra`` aggregates for each key.

    Estimates come from a random sample just large enough to detect keys with more than
    ``threshold`` rows. They only affect partitioning: an inaccurate estimate or a hash collision
    with a hot key does not change query results.
    """
    fraction = min(PROBE_HITS / threshold, 1.0)
    grouped_sample = rows.sample(fraction, seed=0).groupBy(
        F.xxhash64(*keys).alias(KEY_HASH)
    )
    return grouped_sample.agg((F.count("*") / fraction).alias("row_count"), *extra)


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether ``rows`` is within the session's auto-broadcast join threshold."""
    sql_conf = rows.sparkSession._jsparkSession.sessionState().conf()
    return estimated_bytes(rows) <= sql_conf.autoBroadcastJoinThreshold()


def fits_one_task(rows: DataFrame) -> bool:
    return estimated_bytes(rows) < ONE_TASK_BYTES


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, as in ``explain("cost")``, without running a job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _salt_counts(rows: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    return _allocate_salts(estimate_key_counts(rows, keys, ROWS_PER_SALT))


def _allocate_salts(key_counts: DataFrame) -> DataFrame | None:
    """Return the number of salts for each hot key, or ``None`` if there are no hot keys.

    The result is collected to the driver so that both join sides and any retried tasks use the
    same salt counts.
    """
    spark = key_counts.sparkSession
    row_count = F.col("row_count")
    total_rows = key_counts.agg(F.sum(row_count)).scalar()
    hot_keys_df = key_counts.filter(
        (row_count > ROWS_PER_SALT) & (row_count > MIN_SALTED_SHARE * total_rows)
    )
    # Several salts per partition smooth out uneven hash distribution; more would not help.
    max_salts = 8 * get_shuffle_partitions(spark)
    salt_count = F.least(F.ceil(row_count / ROWS_PER_SALT), F.lit(max_salts))
    arrow_table = hot_keys_df.select(
        KEY_HASH, salt_count.alias("_salt_count")
    ).toArrow()
    return (
        F.broadcast(spark.createDataFrame(arrow_table))
        if arrow_table.num_rows
        else None
    )


def _salt(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    salt_counts: DataFrame,
    name: str,
) -> tuple[DataFrame, DataFrame]:
    """Salt ``rows`` and replicate each row of ``other`` once for every salt of its key."""

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        hashed_df = df.withColumn(KEY_HASH, F.xxhash64(*keys))
        return hashed_df.join(salt_counts, KEY_HASH, "left").select(
            *df.columns, salt.alias(name)
        )

    salt_count = F.coalesce("_salt_count", F.lit(1))
    # Derive the salt from the row's values so that partitioning is deterministic across retries.
    row_salt = F.pmod(F.xxhash64(*spread_by), salt_count)
    exploded_salts = F.explode(F.sequence(F.lit(0), salt_count - 1))
    return with_salt(rows, row_salt), with_salt(other, exploded_salts)
