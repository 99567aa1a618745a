"""Check that sketch estimates stay within their stated error bounds."""

from collections import Counter

import numpy as np
import pytest

from tallyshelf.operators import sketches
from tallyshelf.operators.sketches import (
    distinct_estimates,
    frequent_values,
    weighted_quantiles,
)
from tallyshelf.queries import products, sales
from tests.support.compare import collect_rows, run_sql


@pytest.fixture(params=[sketches.TASKS_PER_SHARD, 2])
def any_number_of_shards(request, monkeypatch):
    monkeypatch.setattr(sketches, "TASKS_PER_SHARD", request.param)


def assert_approx_quantile(
    estimate: float, q: float, values: np.ndarray, weights: np.ndarray
) -> None:
    assert estimate in values
    assert weights[values < estimate].sum() <= (q + 0.002) * weights.sum() + 1
    assert weights[values <= estimate].sum() >= (q - 0.002) * weights.sum() - 1


def assert_frequent_items(reported: list[tuple], exact_counts: Counter) -> None:
    total = exact_counts.total()
    frequent_names = {
        name for name in exact_counts if exact_counts[name] >= 0.002 * total
    }
    assert frequent_names <= {row[0] for row in reported}
    for name, estimate, reported_total in reported:
        assert exact_counts[name] >= 0.001 * total
        assert abs(estimate - exact_counts[name]) <= 0.001 * total
        assert reported_total == total


def test_approx_price_quantiles(spark, data_dir):
    joined_sql = sales.SALES_WITH_BOOKS_SQL
    sql = f"SELECT genre, list(price) FROM ({joined_sql}) WHERE price NOTNULL GROUP BY genre"
    prices = dict(run_sql(data_dir, sql)[1])
    estimates = collect_rows(sales.approx_price_quantiles_by_genre(spark, data_dir))
    assert len(estimates) == len(prices)
    for genre, count, *quantiles in estimates:
        assert count == len(prices[genre])
        assert quantiles == sorted(quantiles)
        for estimate, q in zip(quantiles, (0.5, 0.9, 0.99)):
            assert_approx_quantile(estimate, q, np.array(prices[genre]), np.ones(count))


@pytest.mark.usefixtures("any_number_of_shards")
def test_quantiles_with_high_cardinality_and_skewed_weights(spark):
    df = spark.range(200_000).selectExpr(
        "'all' AS key",
        "double(hash(id)) AS value",
        "if(id < 5, 100000 + id, if(hash(id) > 0, id % 7 + 1, 1)) AS weight",
    )
    probabilities = {f"q{n}": n / 20 for n in range(1, 20)}
    _, total, *estimates = weighted_quantiles(
        df, ["key"], "value", "weight", probabilities
    ).first()
    _, values, weights = (column.to_numpy() for column in df.toArrow().columns)
    assert total == weights.sum()
    for estimate, q in zip(estimates, probabilities.values()):
        assert_approx_quantile(estimate, q, values, weights)


def test_approx_titles_sold_by_month(spark, data_dir):
    month_expr = f"strftime({sales.SALE_DAY_SQL}, '%Y-%m')"
    sql = f"SELECT {month_expr}, place, count(*), count(DISTINCT title) FROM book_sales GROUP BY ALL"
    exact = {row[:3]: row[3] for row in run_sql(data_dir, sql)[1]}
    rows = collect_rows(sales.approx_titles_sold_by_month(spark, data_dir))
    estimated = {row[:3]: row[3] for row in rows}
    assert estimated.keys() == exact.keys()
    assert all(
        abs(estimated[key] - exact[key]) <= max(0.05 * exact[key], 2) for key in exact
    )


@pytest.mark.usefixtures("any_number_of_shards")
def test_distinct_estimate_with_high_cardinality(spark):
    values = spark.range(600_000).selectExpr("string(id % 200000) AS value")
    total, estimate = distinct_estimates(values, [], "value").first()
    assert total == 600_000
    assert abs(estimate - 200_000) < 5000


def test_approx_frequent_product_names(spark, data_dir):
    sql = "SELECT name, count(*) FROM product_updates WHERE name NOTNULL GROUP BY name"
    exact_counts = Counter(dict(run_sql(data_dir, sql)[1]))
    assert_frequent_items(
        collect_rows(products.approx_busiest_product_names(spark, data_dir)),
        exact_counts,
    )


@pytest.mark.usefixtures("any_number_of_shards")
def test_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    name_expr = """
        CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 1500 IN (1, 2, 4) THEN 'just frequent'
             WHEN id % 1002 = 5 THEN 'just rare' ELSE string(id) END AS name
    """
    names = spark.range(300_000, numPartitions=3).selectExpr(name_expr)
    exact_counts = Counter(names.toArrow()["name"].to_pylist())
    reported = collect_rows(frequent_values(names, "name", share=0.002))
    assert {row[0] for row in reported} == {"hot", "just frequent"}
    assert_frequent_items(reported, exact_counts)
