"""Reports on songs. Unless stated otherwise, a genre is the full comma-separated string."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyshelf.functions.text import split_distinct_items
from tallyshelf.operators.relational import (
    filter_threshold,
    value_counts,
    sort_descending,
    summarise,
    top_k,
    replace_nan_with_null,
)

# Default row limit for the longest-songs report, and exclusive lower bound for a fast tempo.
TOP_SONGS = 35
FAST_TEMPO_BPM = 120


def get_longest_songs(songs: DataFrame, k: int = TOP_SONGS) -> DataFrame:
    """Return the ``k`` longest songs, breaking ties by id."""
    return top_k(songs, "duration_ms", k)


def summarize_duration_by_genre(songs: DataFrame) -> DataFrame:
    """Return the sum, min, max and mean of non-null durations per genre."""
    return summarise(songs, "duration_ms", ["genre"], suffix="duration")


def genre_frequency(songs: DataFrame) -> DataFrame:
    """Count songs per genre, most frequent first."""
    return value_counts(songs, "genre")


def filter_fast_tempo(
    songs: DataFrame, threshold_bpm: float = FAST_TEMPO_BPM
) -> DataFrame:
    """Return songs with a tempo above ``threshold_bpm``, fastest first, breaking ties by id."""
    fast_songs = filter_threshold(songs, "tempo", ">", threshold_bpm)
    return sort_descending(fast_songs, "tempo").select(
        "artist", "song", "tempo", "genre"
    )


def summarize_by_single_genre(songs: DataFrame) -> DataFrame:
    """Return the song count and duration statistics for each individual genre.

    Songs are pre-aggregated by genre string, so each distinct string is split only once.
    """
    partial_aggregates = songs.groupBy("genre").agg(
        F.count("*").alias("songs"),
        F.count("duration_ms").alias("timed"),
        F.sum("duration_ms").alias("total"),
        F.min("duration_ms").alias("least"),
        F.max("duration_ms").alias("greatest"),
    )
    exploded = partial_aggregates.withColumn(
        "genre", F.explode(split_distinct_items(F.col("genre")))
    )
    return exploded.groupBy("genre").agg(
        F.sum("songs").alias("count"),
        F.sum("total").alias("sum_duration"),
        F.min("least").alias("min_duration"),
        F.max("greatest").alias("max_duration"),
        F.try_divide(F.sum("total"), F.sum("timed")).alias("avg_duration"),
    )


def find_duplicate_records(songs: DataFrame) -> DataFrame:
    """Find groups of songs that are identical except for id. Reports do not deduplicate these."""
    groups = replace_nan_with_null(songs).groupBy(songs.drop("id").columns)
    counts = groups.agg(
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
        F.count("*").alias("copies"),
    )
    return counts.filter("copies > 1").select(
        "first_id", "last_id", "copies", "artist", "song"
    )


def compute_source_overlap(text_songs: DataFrame, packed_songs: DataFrame) -> DataFrame:
    """Return per-feed record counts and the duration range for each non-null artist and song."""
    return (
        text_songs.withColumn("is_text", F.lit(True))
        .unionByName(packed_songs.withColumn("is_text", F.lit(False)))
        .dropna(subset=["artist", "song"])
        .groupBy("artist", "song")
        .agg(
            F.count_if("is_text").alias("text_count"),
            F.count_if(~F.col("is_text")).alias("pack_count"),
            F.min("duration_ms").alias("min_duration"),
            F.max("duration_ms").alias("max_duration"),
        )
    )
