"""Predict values missing from some sources, and cluster songs by audio features.

Every prediction includes the row's ``role``: ``unlabelled`` if its target value is missing,
otherwise ``train`` or ``test``. Test rows are held out from training, so their error indicates how
reliable the predictions for the unlabelled rows are.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyshelf.functions.numbers import finite_or_null
from tallyshelf.functions.text import empty_to_null
from tallyshelf.models.kmeans import assign_clusters
from tallyshelf.models.naive_bayes import predict_label
from tallyshelf.models.regression import predict_number

# Labelled rows whose id is a multiple of this are held out for testing.
HOLD_OUT_EVERY = 5
AUDIO_FEATURES = ("tempo", "instrumentalness", "loudness")
NUM_AUDIO_CLUSTERS = 8


def predict_explicit(songs: DataFrame) -> DataFrame:
    """Predict the probability that each song is explicit from its genre's explicit rate."""
    split_df, label = _assign_split_roles(songs, F.col("explicit"))
    predictions_df = predict_number(split_df, label, [], _build_genre_hierarchy())
    return predictions_df.select("id", "role", F.col("prediction").alias("probability"))


def predict_loudness(songs: DataFrame) -> DataFrame:
    """Predict each song's loudness from its year, tempo, instrumentalness and genre."""
    split_df, label = _assign_split_roles(songs, finite_or_null(F.col("loudness")))
    features = ["year", "tempo", "instrumentalness"]
    predictions_df = predict_number(split_df, label, features, _build_genre_hierarchy())
    return predictions_df.select(
        "id", "role", F.col("prediction").alias("predicted_loudness")
    )


def predict_category(products: DataFrame) -> DataFrame:
    """Predict each product's category from the words in its name."""
    split_df, label = _assign_split_roles(products, empty_to_null(F.col("category")))
    predictions_df = predict_label(split_df, "name", label)
    return predictions_df.select(
        "id", "role", F.col("prediction").alias("predicted_category")
    )


def cluster_by_audio_features(
    songs: DataFrame, k: int = NUM_AUDIO_CLUSTERS
) -> DataFrame:
    """Cluster songs by audio features with k-means. A song is ``usable`` if none are missing."""
    clustered_df = assign_clusters(songs, AUDIO_FEATURES, k)
    return clustered_df.select(
        "id", F.col("cluster").isNotNull().alias("usable"), "cluster"
    )


def _assign_split_roles(df: DataFrame, target: Column) -> tuple[DataFrame, Column]:
    """Return ``df`` with a ``role`` column, and a label that is null outside the training set."""
    role = (
        F.when(target.isNull(), "unlabelled")
        .when(F.col("id") % HOLD_OUT_EVERY == 0, "test")
        .otherwise("train")
    )
    return df.withColumn("role", role), F.when(F.col("role") == "train", target)


def _build_genre_hierarchy() -> list[Column]:
    """Return grouping levels that let a rare genre string back off to its first listed genre."""
    return [F.lower(F.trim(F.substring_index("genre", ",", 1))), F.col("genre")]
