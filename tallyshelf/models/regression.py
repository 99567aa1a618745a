"""Hierarchical linear regression on numeric features and nested groups.

The model is a least-squares trend plus an offset per group. Each offset is shrunk toward its
parent group's, so rare or unseen groups fall back on the parent. The shrinkage strength depends on
the observed between-group variance. Offsets are joined as DataFrames, so the groups do not have to
fit on one machine.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyshelf.functions.numbers import finite_or_null
from tallyshelf.operators.skew import lookup_join
from tallyshelf.storage.scratch import materialize

# Minimum and maximum prior weight of a parent's offset, as an equivalent number of rows.
PRIOR_ROWS_RANGE = (0.001, 1e6)


def predict_number(
    df: DataFrame,
    label: Column,
    features: Sequence[str],
    groups: Sequence[Column],
    row_id: str = "id",
) -> DataFrame:
    """Train on rows with a non-null ``label`` and add a ``prediction`` to every row.

    ``groups`` are ordered from coarsest to finest, and null forms its own group. Null or non-finite
    features are imputed with the mean. Predictions are clipped to the range of the labels, and are
    null only if there are no labels.
    """
    keys = [f"_group_{level}" for level in range(len(groups))]
    keyed_df = df.withColumns(
        {"_label": label.cast("double")}
        | {key: F.xxhash64(group, group.isNull()) for key, group in zip(keys, groups)}
    )
    train_df = keyed_df.filter(F.col("_label").isNotNull())
    values = [finite_or_null(F.col(name).cast("double")) for name in features]
    label_mean, label_min, label_max, means, stddevs = train_df.agg(
        F.avg("_label"),
        F.min("_label"),
        F.max("_label"),
        F.array(*map(F.avg, values)),
        F.array(*map(F.stddev_pop, values)),
    ).first()
    if label_mean is None:
        return df.withColumn("prediction", F.lit(None).cast("double"))

    scaled_features = [
        F.coalesce((value - mean) / stddev, F.lit(0.0))
        for value, mean, stddev in zip(values, means, stddevs)
        if stddev and np.isfinite(stddev)
    ]
    trend = label_mean + _fit_slopes(
        train_df, F.col("_label") - label_mean, scaled_features
    )

    residual = F.col("_label") - trend
    residuals = keyed_df.groupBy(*keys).agg(
        F.count(residual).alias("size"),
        F.sum(residual).alias("total"),
        F.sum(residual * residual).alias("squares"),
    )
    offsets = _group_offsets(materialize(residuals, "group-residuals"), keys)
    prediction = F.least(
        F.greatest(trend + F.col("_offset"), F.lit(label_min)), F.lit(label_max)
    )
    joined = lookup_join(
        keyed_df, materialize(offsets, "group-offsets"), keys, [row_id]
    )
    return joined.select(*df.columns, prediction.alias("prediction"))


def _group_offsets(residuals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the ``_offset`` of each leaf group, top-down from the coarsest level."""
    offsets = residuals.select(*keys, F.lit(0.0).alias("_offset"))
    for key, prior_rows in zip(keys, _estimate_prior_rows(residuals, keys)):
        group_stats = residuals.groupBy(key).agg(*_sum_columns("size", "total"))
        total = F.coalesce("total", F.lit(0.0)) + prior_rows * F.col("_offset")
        shrunk_offset = (total / (F.col("size") + prior_rows)).alias("_offset")
        offsets = lookup_join(offsets, group_stats, [key], keys).select(
            *keys, shrunk_offset
        )
    return offsets


def _estimate_prior_rows(residuals: DataFrame, keys: Sequence[str]) -> list[float]:
    """Estimate each level's ratio of within-group variance to variance between sibling groups."""
    groups = residuals.filter(F.col("size") > 0).rollup(*keys)
    groups = groups.agg(
        F.grouping_id().alias("level"), *_sum_columns("size", "total", "squares")
    )
    explained = F.sum(F.col("total") ** 2 / F.col("size")).alias("explained")
    level_stats = groups.groupBy("level").agg(
        F.count("*").alias("groups"), explained, *_sum_columns("size", "squares")
    )
    levels = sorted(level_stats.collect(), reverse=True)
    finest = levels[-1]
    if finest.size == finest.groups:
        return [1.0] * len(keys)

    within_variance = (finest.squares - finest.explained) / (
        finest.size - finest.groups
    )
    priors = []
    for parent, level in pairwise(levels):
        explained_by_noise = within_variance * (level.groups - parent.groups)
        between_variance = (
            level.explained - parent.explained - explained_by_noise
        ) / level.size
        priors.append(
            within_variance / between_variance if between_variance > 0 else np.inf
        )
    return np.clip(priors, *PRIOR_ROWS_RANGE).tolist()


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _fit_slopes(
    train_df: DataFrame, target: Column, features: Sequence[Column]
) -> Column:
    """Fit least squares on centred features in one pass and return the linear predictor."""
    if not features:
        return F.lit(0.0)
    moments = [
        F.avg(left * right) for left in features for right in (*features, target)
    ]
    normal_equations = np.reshape(
        train_df.agg(F.array(*moments)).first()[0], (len(features), -1)
    )
    slopes = np.linalg.lstsq(
        normal_equations[:, :-1], normal_equations[:, -1], rcond=1e-10
    )[0]
    return sum(feature * slope for feature, slope in zip(features, slopes.tolist()))
