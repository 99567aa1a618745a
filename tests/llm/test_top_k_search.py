import duckdb
import numpy as np
import pytest

from tallyshelf.llm.queries import NEAREST_VECTORS_SQL, nearest_vectors
from tallyshelf.llm.top_k_search import top_k_search
from tests.llm.odd_rows import EDGE_CASE_VECTORS, make_vector_table
from tests.support.compare import assert_rows


def reference_top_k_search(
    queries: list[tuple], candidates: list[tuple], k: int
) -> list[tuple]:
    results = []
    for query_id, query, _ in queries:
        ranked = sorted(
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector, _ in candidates
            if vec_id != query_id
        )
        results += [
            (query_id, rank, hit_id, -neg_score)
            for rank, (neg_score, hit_id) in enumerate(ranked[:k], 1)
        ]
    return results


def test_corpus_search_matches_sql(spark, corpus_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW embeddings AS FROM '{corpus_dir}/embeddings.parquet'"
        )
        expected = connection.sql(NEAREST_VECTORS_SQL).fetchall()
    assert_rows(nearest_vectors(spark, corpus_dir), expected)


@pytest.mark.parametrize("k", [1, 7, 500])
def test_tie_order_is_preserved_across_tiles_and_merge_levels(spark, k):
    vectors = np.random.default_rng(0).integers(-1, 2, (200, 4)).tolist()
    rows = [(100 - n, vector, None) for n, vector in enumerate(vectors)]
    queries, candidates = (
        make_vector_table(spark, data, "INT") for data in (rows[::3], rows)
    )
    actual_df = top_k_search(queries, candidates, k, tile_components=80, fan_in=3)
    assert_rows(actual_df, reference_top_k_search(rows[::3], rows, k))


def test_integer_scores_stay_exact_beyond_double_precision(spark):
    rows = [(n, [2**30, n], None) for n in range(4)]
    df = make_vector_table(spark, rows, "BIGINT")
    assert_rows(top_k_search(df, df, 2), reference_top_k_search(rows, rows, 2))


def test_search_on_edge_case_vectors_matches_reference(spark):
    df = make_vector_table(spark, EDGE_CASE_VECTORS)
    valid_rows = [row for row in EDGE_CASE_VECTORS if row[0] not in (None, 2, 3, 4, 5)]
    expected = [
        (*hit, float(score))
        for *hit, score in reference_top_k_search(valid_rows[:-1], valid_rows, 20)
    ]
    assert_rows(top_k_search(df, df), expected)


def test_self_matches_are_excluded_unless_requested(spark):
    df = make_vector_table(spark, EDGE_CASE_VECTORS[:1])
    assert_rows(top_k_search(df, df), [])
    assert_rows(top_k_search(df, df, exclude_own=False), [(0, 1, 0, 1.0)])


def test_empty_queries_or_candidates_return_no_rows(spark):
    df = make_vector_table(spark, EDGE_CASE_VECTORS)
    empty_df = make_vector_table(spark, [])
    assert top_k_search(df, empty_df).count() == top_k_search(empty_df, df).count() == 0
