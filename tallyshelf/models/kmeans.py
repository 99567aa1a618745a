"""Multi-start k-means clustering, with every run fitted and evaluated on the full dataset.

All runs share the same passes over the data: one per centre sampled by k-means++ and one per Lloyd
iteration. Each pass collects only aggregates per run and cluster.
"""

import operator
import sys
import warnings
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyshelf.functions.numbers import is_finite
from tallyshelf.storage.scratch import materialize, scratch_scope

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class NotConvergedWarning(RuntimeWarning):
    """K-means reached the iteration limit before converging."""


def assign_clusters(
    df: DataFrame,
    features: Sequence[str],
    k: int,
    row_id: str = "id",
    seed: int = 0,
    starts: int = 12,
    max_iterations: int = 100,
    tolerance: float = 0.002,
) -> DataFrame:
    """Add a ``cluster`` column from 0 to ``k - 1``, or null where any feature is not finite.

    Features are standardized to zero mean and unit variance, so their units do not matter. A run
    converges when an iteration's relative cost reduction falls below ``tolerance``. If the best
    run has not converged, its centres are still used and a ``NotConvergedWarning`` is issued.
    """
    is_valid = reduce(operator.and_, map(is_finite, features))
    valid_df = df.filter(is_valid)
    count, means, stddevs = valid_df.agg(
        F.count("*"),
        F.array(*map(F.avg, features)),
        F.array(*map(F.stddev_pop, features)),
    ).first()
    if not count:
        return df.withColumn("cluster", F.lit(None).cast("int"))

    scaled_features = {
        f"_axis_{index}": (
            (F.col(name) - mean) / stddev if 0 < stddev < np.inf else F.lit(0.0)
        )
        for index, (name, mean, stddev) in enumerate(zip(features, means, stddevs))
    }
    with scratch_scope():
        row_hash = F.xxhash64(row_id, F.lit(seed)).alias("luck")
        points = materialize(
            valid_df.withColumns(scaled_features).select(row_hash, *scaled_features),
            "points",
        )
        centres = np.empty((starts, 0, len(scaled_features)))
        for _ in range(k):
            centres = np.concatenate(
                [centres, _sample_centres(points, centres)[:, None]], axis=1
            )
        best_centres = _fit_centres(points, centres, max_iterations, tolerance)
    cluster = F.when(is_valid, _nearest_cluster(list(scaled_features), best_centres))
    return df.withColumns(scaled_features).select(*df.columns, cluster.alias("cluster"))


def _sample_centres(points: DataFrame, centres: np.ndarray) -> np.ndarray:
    """Sample one point per run, weighted by squared distance to that run's nearest centre.

    Each point gets an exponential random key with its weight as the rate; the smallest is selected.
    """
    starts, num_centres, _ = centres.shape
    multipliers = (
        np.random.default_rng(num_centres).integers(
            2**64, size=(starts, 1), dtype=np.uint64
        )
        | 1
    )

    def sample_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coords = np.column_stack(batch.columns[1:])
            uniform = batch["luck"].to_numpy().view(np.uint64) * multipliers / 2.0**64
            weights = (
                [
                    _squared_distances(coords, run_centres).min(axis=0)
                    for run_centres in centres
                ]
                if num_centres
                else 1
            )
            with np.errstate(divide="ignore"):
                keys = -np.log(uniform) / weights
            samples = coords[keys.argmin(axis=1)].tolist()
            yield pa.record_batch(
                {"start": range(starts), "wait": keys.min(axis=1), "at": samples}
            )

    candidates = points.mapInArrow(
        sample_batches, "start long, wait double, at array<double>"
    )
    selected = candidates.groupBy("start").agg(F.min(F.struct("wait", "at"))["at"])
    return np.array([centre for _, centre in sorted(selected.collect())])


def _fit_centres(
    points: DataFrame, centres: np.ndarray, max_iterations: int, tolerance: float
) -> np.ndarray:
    """Apply Lloyd's algorithm and return the centres of the run with the lowest final cost."""
    costs = np.zeros(len(centres))
    active_runs = np.arange(len(centres))
    for _ in range(max_iterations):
        prev_centres = centres[active_runs]
        sizes, cluster_costs, sums = np.split(
            _cluster_sums(points, prev_centres), [1, 2], axis=2
        )
        centres[active_runs] = np.divide(
            sums, sizes, out=prev_centres.copy(), where=sizes > 0
        )
        improvements = (sizes * np.square(centres[active_runs] - prev_centres)).sum(
            axis=(1, 2)
        )
        costs[active_runs] = cluster_costs.sum(axis=(1, 2)) - improvements
        active_runs = active_runs[improvements > tolerance * costs[active_runs] + 1e-12]
        if not len(active_runs):
            break
    if costs.argmin() in active_runs:
        warnings.warn(
            NotConvergedWarning(f"Stopped at iteration {max_iterations}"), stacklevel=3
        )
    return centres[costs.argmin()]


def _cluster_sums(points: DataFrame, centres: np.ndarray) -> np.ndarray:
    """Return the point count, sum of squared distances and coordinate sums per run and cluster."""
    starts, k, num_features = centres.shape

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((starts, k, num_features + 2))
        for batch in batches:
            coords = np.column_stack(batch.columns[1:])
            for run, run_centres in enumerate(centres):
                distances = _squared_distances(coords, run_centres)
                nearest, terms = distances.argmin(axis=0), [
                    None,
                    distances.min(axis=0),
                    *coords.T,
                ]
                sums[run] += np.column_stack(
                    [np.bincount(nearest, term, k) for term in terms]
                )
        yield pa.record_batch({"cell": np.arange(sums.size), "total": sums.reshape(-1)})

    totals = (
        points.mapInArrow(aggregate_partition, "cell long, total double")
        .groupBy("cell")
        .sum("total")
    )
    return np.reshape(
        [total for _, total in sorted(totals.collect())], (starts, k, num_features + 2)
    )


def _squared_distances(coords: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return sum(np.square(x - c[:, None]) for x, c in zip(coords.T, centres.T))


def _nearest_cluster(features: list[str], centres: np.ndarray) -> Column:
    def build_candidate_sql(cluster_id: int, centre: list[float]) -> str:
        distance = " + ".join(
            f"pow({feature} - ({coord!r}D), 2)"
            for feature, coord in zip(features, centre)
        )
        return f"named_struct('distance', {distance}, 'cluster', {cluster_id})"

    candidates = [
        build_candidate_sql(cluster_id, centre)
        for cluster_id, centre in enumerate(centres.tolist())
    ]
    return F.expr(f"array_min(array({', '.join(candidates)})).cluster")
