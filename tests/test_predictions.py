"""Check that the models roughly match or beat simple baselines on held-out rows."""

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyshelf.models.kmeans import NotConvergedWarning, assign_clusters
from tallyshelf.plans import predictions
from tallyshelf.queries import products, songs
from tallyshelf.sources.tables import read_table
from tests.support.compare import assert_rows, collect_rows
from tests.support.encoders import make_dataframe

SOUND_FEATURES = list(predictions.AUDIO_FEATURES)
MODEL_CASES = [
    (predictions.predict_explicit, "songs", "explicit", True),
    (predictions.predict_loudness, "songs", "loudness", 1e6),
    (predictions.predict_category, "products", "category", "leaked"),
]


def join_with_inputs(predictions_df, data_dir: str, table: str) -> pd.DataFrame:
    inputs = pd.read_parquet(f"{data_dir}/{table}.parquet")
    joined = inputs.merge(
        predictions_df.toArrow().to_pandas(), on="id", validate="one_to_one"
    )
    assert len(joined) == len(inputs)
    return joined


def split_train_test(pdf: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    return pdf[pdf.role == "train"], pdf[pdf.role == "test"]


def compute_inertia(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        points[labels == c].var(axis=0).sum() * (labels == c).sum() for c in set(labels)
    )


def compute_best_kmeans_inertia(points: np.ndarray, k: int) -> float:
    rng, inertias = np.random.default_rng(0), []
    for _ in range(10):
        centroids = rng.choice(points, k, replace=False)
        for _ in range(100):
            labels = np.square(points[:, None] - centroids).sum(axis=2).argmin(axis=1)
            centroids = np.array(
                [points[labels == c].mean(axis=0) for c in np.unique(labels)]
            )
        inertias.append(compute_inertia(points, labels))
    return min(inertias)


def test_explicit_model_is_as_good_as_genre_mean_baseline(spark, shop_tables):
    pdf = join_with_inputs(
        songs.songs_predict_explicit(spark, shop_tables), shop_tables, "songs"
    )
    train, test = split_train_test(
        pdf.astype({"explicit": float}).fillna({"genre": "(none)"})
    )
    baseline = test.genre.map(train.groupby("genre").explicit.mean()).fillna(
        train.explicit.mean()
    )
    assert pdf.probability.between(0, 1).all()
    error = np.linalg.norm(test.probability - test.explicit)
    assert error <= np.linalg.norm(baseline - test.explicit)


def test_small_genres_shrink_to_prior_unless_genre_is_predictive(spark):
    def compute_probability_stddev(explicit_expr: str) -> float:
        df = spark.range(3000).selectExpr(
            "id", "concat('pop, ', id div 10) AS genre", f"{explicit_expr} AS explicit"
        )
        return predictions.predict_explicit(df).agg(F.stddev("probability")).first()[0]

    assert compute_probability_stddev("hash(id div 10) > 0") > 0.49
    assert compute_probability_stddev("hash(id) > 0") < 0.03


def test_loudness_model_is_as_good_as_linear_regression(spark, shop_tables):
    pdf = join_with_inputs(
        songs.songs_predict_loudness(spark, shop_tables), shop_tables, "songs"
    )
    train, test = split_train_test(pdf)
    features = ["year", "tempo", "instrumentalness"]

    def build_design_matrix(split: pd.DataFrame) -> np.ndarray:
        return (
            split[features]
            .fillna(train[features].mean())
            .assign(intercept=1)
            .to_numpy()
        )

    baseline = (
        build_design_matrix(test)
        @ np.linalg.lstsq(build_design_matrix(train), train.loudness)[0]
    )
    error = np.linalg.norm(test.predicted_loudness - test.loudness)
    assert np.isfinite(pdf.predicted_loudness).all()
    assert error <= 1.02 * np.linalg.norm(baseline - test.loudness)


def test_category_model_is_as_good_as_dense_naive_bayes(spark, shop_tables):
    predictions_df = products.products_predict_category(spark, shop_tables)
    pdf = join_with_inputs(predictions_df, shop_tables, "products")
    train, test = split_train_test(
        pdf.assign(words=pdf.name.fillna("").str.lower().str.split())
    )
    word_counts = {
        label: Counter(group.words.sum()) for label, group in train.groupby("category")
    }
    priors = Counter(train.category)
    vocabulary = set(train.words.sum())

    def score(words: list[str], label: str) -> float:
        denominator = word_counts[label].total() + len(vocabulary)
        known_words = [word for word in words if word in vocabulary]
        return priors[label] * math.prod(
            (word_counts[label][word] + 1) / denominator for word in known_words
        )

    baseline = [
        max(word_counts, key=lambda label: score(words, label)) for words in test.words
    ]
    assert pdf.predicted_category.isin(word_counts).all()
    accuracy = np.mean(test.category == test.predicted_category)
    assert accuracy >= np.mean(test.category == baseline) - 0.01


@pytest.mark.parametrize("predict, table, label, value", MODEL_CASES)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, awkward_tables, predict, table, label, value
):
    df = read_table(spark, awkward_tables, table)
    modified_label = F.when(F.col("id") % 5 == 0, value).otherwise(F.col(label))
    expected = collect_rows(predict(df).drop("role"))
    assert not any(pd.isna(prediction) for _, prediction in expected)
    assert_rows(predict(df.withColumn(label, modified_label)).drop("role"), expected)


@pytest.mark.parametrize("predict, table, label, value", MODEL_CASES)
def test_empty_training_set_yields_null_predictions(
    spark, awkward_tables, predict, table, label, value
):
    single_row_df = read_table(spark, awkward_tables, table).limit(1)
    df = single_row_df.withColumn("id", F.explode(F.array(F.lit(1), F.lit(5))))
    df = df.withColumn(label, F.when(F.col("id") == 5, value))
    assert_rows(predict(df), [(1, "unlabelled", None), (5, "test", None)])


def test_audio_cluster_inertia_is_as_good_as_kmeans_with_restarts(spark, data_dir):
    pdf = join_with_inputs(
        songs.songs_sound_clusters(spark, data_dir), data_dir, "songs"
    )
    assert pdf.usable.equals(np.isfinite(pdf[SOUND_FEATURES]).all(axis=1))
    assert pdf.usable.equals(pdf.cluster.between(0, 7))
    points = pdf[pdf.usable][SOUND_FEATURES].to_numpy()
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    inertia = compute_inertia(points, pdf[pdf.usable].cluster.to_numpy())
    assert inertia <= 1.05 * compute_best_kmeans_inertia(points, 8)


def test_small_outlier_group_gets_its_own_cluster(spark):
    feature_exprs = [
        f"hash(id, '{name}') / 2e9 + if(id < 3, 1e4, 0) AS {name}"
        for name in SOUND_FEATURES
    ]
    clusters = predictions.cluster_by_audio_features(
        spark.range(100_000).selectExpr("id", *feature_exprs)
    )
    sizes = sorted(
        count for _, count in collect_rows(clusters.groupBy("cluster").count())
    )
    assert len(sizes) == 8 and sizes[0] == 3 and sizes[1] > 5000


def test_fewer_distinct_points_than_clusters(spark):
    rows = [
        (n, tempo, 0.5, -3.0) for n, tempo in enumerate([90.0, 90.0, 150.0, math.inf])
    ]
    df = make_dataframe(
        spark, rows, "id LONG, tempo DOUBLE, instrumentalness DOUBLE, loudness DOUBLE"
    )
    first, second, third, fourth = sorted(
        predictions.cluster_by_audio_features(df).collect()
    )
    assert first.cluster == second.cluster != third.cluster
    assert (fourth.usable, fourth.cluster) == (False, None)


def test_kmeans_warns_when_not_converged(spark):
    points = spark.range(1000).selectExpr("id", "double(id) AS x")
    with pytest.warns(NotConvergedWarning):
        assign_clusters(points, ["x"], 2, starts=1, max_iterations=1, tolerance=0)


def test_one_mislabelled_row_does_not_outweigh_a_strong_prior(spark):
    category_expr = (
        "if(pmod(hash(id), 100) < 85, 'usual', concat('odd ', pmod(hash(id, 1), 7)))"
    )
    df = spark.range(4000).selectExpr(
        "id", "concat('w', id div 2) name", f"{category_expr} category"
    )
    test = (
        predictions.predict_category(df)
        .join(df, "id")
        .where("role = 'test'")
        .toPandas()
    )
    accuracy = (test.predicted_category == test.category).mean()
    assert accuracy >= (test.category == "usual").mean()
