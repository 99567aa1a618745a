"""Exact top-k maximum inner product search.

Queries are partitioned into blocks and candidates into shards. Each tile (a block-shard pair) is
scored with a matrix multiplication, keeping the top ``k`` per query. The partial results are merged
by tree aggregation, so a task merges at most ``fan_in`` lists per query at a time, regardless of
the number of shards.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tallyshelf.llm.arrays import to_list_array, numbers, run_bounds, rebatch_by_key
from tallyshelf.llm.vectors import as_matrix, is_finite
from tallyshelf.session import get_shuffle_partitions
from tallyshelf.storage.scratch import materialize

# Number of scores a task holds in memory at a time.
SCORE_BATCH_SIZE = 1 << 20
# A small search is still split across tasks, provided each shard gets at least this many rows.
MIN_SHARD_ROWS = 512


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    exclude_own: bool = True,
    tile_components: int = 1 << 21,
    fan_in: int = 32,
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` for each query's top ``k``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Ties are broken by
    ascending ``vec_id``, and ``exclude_own`` excludes candidates with the query's id. Integer
    vectors produce exact integer scores, clamped to 64 bits; other vectors are scored in double
    precision. Each side of a tile holds about ``tile_components`` vector components.

    Rows with a null id, a null vector, or null or non-finite components are dropped. Shorter
    vectors are zero-padded. Duplicate candidates are kept; queries are deduplicated by id, keeping
    the lexicographically smallest vector. If either input is empty, the result is empty.
    """
    if k < 1 or fan_in < 2:
        raise ValueError("k must be at least 1 and fan_in at least 2")
    is_integral = all(
        isinstance(df.schema["embedding"].dataType.elementType, IntegralType)
        for df in (queries, candidates)
    )
    element_type = "long" if is_integral else "double"
    queries = (
        _filter_valid_vectors(queries, element_type)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )
    queries, candidates = materialize(queries, "search-queries"), _filter_valid_vectors(
        candidates, element_type
    )

    num_partitions = get_shuffle_partitions(queries.sparkSession)
    num_blocks, _ = _count_shards_and_rows(queries, tile_components)
    num_shards, num_candidates = _count_shards_and_rows(candidates, tile_components)
    num_shards = max(
        num_shards, min(num_partitions // num_blocks, num_candidates // MIN_SHARD_ROWS)
    )

    def hash_to_bucket(num_buckets: int) -> Column:
        return F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(num_buckets))

    def explode_buckets(num_buckets: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(num_buckets - 1)))

    def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile"):
            bounds = run_bounds(numbers(batch["tile"]))
            for start, stop in zip(bounds, bounds[1:]):
                yield from _search_tile(batch[start:stop], k, exclude_own)

    tiled_queries = queries.select(
        "*",
        hash_to_bucket(num_blocks).alias("block"),
        explode_buckets(num_shards).alias("shard"),
    )
    tiled_candidates = candidates.select(
        "*",
        explode_buckets(num_blocks).alias("block"),
        hash_to_bucket(num_shards).alias("shard"),
    )
    num_partitions = min(num_partitions, num_blocks * num_shards)
    top_k = (
        tiled_queries.withColumn("is_query", F.lit(True))
        .unionByName(tiled_candidates.withColumn("is_query", F.lit(False)))
        .withColumn("tile", F.col("block") * num_shards + F.col("shard"))
        .repartitionById(num_partitions, (F.col("tile") % num_partitions).cast("int"))
        .sortWithinPartitions("tile", "is_query", "vec_id")
        .mapInArrow(
            search_tiles,
            f"query_id long, shard long, best array<struct<negated {element_type}, vec_id long>>",
        )
    )
    while num_shards > 1:
        merged = F.slice(F.sort_array(F.flatten(F.collect_list("best"))), 1, k)
        parent_shard = F.floor(F.col("shard") / fan_in).alias("shard")
        top_k = top_k.groupBy("query_id", parent_shard).agg(merged.alias("best"))
        num_shards = math.ceil(num_shards / fan_in)
    return top_k.select("query_id", F.posexplode("best").alias("place", "hit")).select(
        "query_id",
        (F.col("place") + 1).alias("rank"),
        "hit.vec_id",
        (0 - F.col("hit.negated")).alias("score"),
    )


def _filter_valid_vectors(df: DataFrame, element_type: str) -> DataFrame:
    typed = df.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast(f"array<{element_type}>")
    )
    finite = is_finite(F.col("embedding").cast("array<double>"))
    return typed.filter(F.col("vec_id").isNotNull() & finite)


def _count_shards_and_rows(df: DataFrame, tile_components: int) -> tuple[int, int]:
    num_rows, max_dim = df.agg(F.count("*"), F.max(F.size("embedding"))).first()
    return max(math.ceil(num_rows * (max_dim or 1) / tile_components), 1), num_rows


def _search_tile(
    tile: pa.RecordBatch, k: int, exclude_own: bool
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top ``k`` within one shard, in ascending order of negated score.

    In ``tile``, candidates must precede queries and be sorted by id.
    """
    ids = numbers(tile["vec_id"])
    vectors = as_matrix(tile["embedding"])
    num_candidates = len(tile) - int(numbers(tile["is_query"]).sum())
    if not num_candidates:
        return
    score_dtype = vectors.dtype
    vectors = vectors.astype(_exact_dtype(vectors))
    batch_size = max(SCORE_BATCH_SIZE // num_candidates, 1)
    for start in range(num_candidates, len(tile), batch_size):
        query_ids = ids[start : start + batch_size]
        neg_scores = -(vectors[start : start + batch_size] @ vectors[:num_candidates].T)
        if neg_scores.dtype == object:
            neg_scores = neg_scores.clip(1 - 2**63, 2**63 - 1).astype(np.int64)
        allowed = (query_ids[:, None] != ids[:num_candidates]) | (not exclude_own)
        rows, columns = _smallest_k_indices(neg_scores, allowed, k)
        hits = [neg_scores[rows, columns].astype(score_dtype), ids[columns]]
        bounds = np.searchsorted(rows, np.arange(len(query_ids) + 1))
        top_k = to_list_array(
            pa.StructArray.from_arrays(hits, ["negated", "vec_id"]), bounds
        )
        shard = tile["shard"][start : start + batch_size]
        yield pa.record_batch({"query_id": query_ids, "shard": shard, "best": top_k})


def _exact_dtype(vectors: np.ndarray) -> type:
    """Return ``float`` to use BLAS, or ``object`` if integer products could exceed 53 bits."""
    max_squared_norm = np.square(vectors, dtype=float).sum(axis=1).max()
    return (
        object if vectors.dtype.kind == "i" and max_squared_norm >= 2.0**52 else float
    )


def _smallest_k_indices(
    values: np.ndarray, allowed: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices of each row's ``k`` smallest allowed values, sorted by value, then column."""
    kth = min(k + int((~allowed).sum(axis=1).max()), values.shape[1]) - 1
    thresholds = np.partition(values, kth, axis=1)[:, kth, None]
    rows, columns = np.nonzero((values <= thresholds) & allowed)
    columns = columns[np.lexsort((values[rows, columns], rows))]
    in_top_k = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
    return rows[in_top_k], columns[in_top_k]
