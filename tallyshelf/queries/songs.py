"""Queries on songs."""

from pyspark.sql import DataFrame, SparkSession

from tallyshelf.plans import predictions, songs
from tallyshelf.sources.tables import read_table

SONGS_WITHOUT_NAN_SQL = """
    SELECT * REPLACE (if(isnan(tempo), NULL, tempo) AS tempo,
                      if(isnan(loudness), NULL, loudness) AS loudness,
                      if(isnan(instrumentalness), NULL, instrumentalness) AS instrumentalness)
    FROM songs
"""
DURATION_SUMMARY_SQL = """
    sum(duration_ms)::BIGINT AS sum_duration, min(duration_ms) AS min_duration,
    max(duration_ms) AS max_duration, avg(duration_ms) AS avg_duration
"""


def songs_longest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 35 longest songs."""
    return songs.get_longest_songs(read_table(spark, data_dir, "songs"))


SONGS_LONGEST_SQL = f"{SONGS_WITHOUT_NAN_SQL} ORDER BY duration_ms DESC, id LIMIT 35"


def songs_duration_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize song duration per genre string."""
    return songs.summarize_duration_by_genre(read_table(spark, data_dir, "songs"))


SONGS_DURATION_BY_GENRE_SQL = (
    f"SELECT genre, {DURATION_SUMMARY_SQL} FROM songs GROUP BY genre"
)


def songs_genre_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count songs per genre string, most frequent first."""
    return songs.genre_frequency(read_table(spark, data_dir, "songs"))


SONGS_GENRE_FREQUENCY_SQL = """
    SELECT genre, count(*) AS count FROM songs GROUP BY genre ORDER BY count DESC, genre DESC
"""


def songs_fast_tempo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all songs faster than 120 beats per minute, fastest first."""
    return songs.filter_fast_tempo(read_table(spark, data_dir, "songs"))


SONGS_FAST_TEMPO_SQL = f"""
    SELECT artist, song, tempo, genre FROM ({SONGS_WITHOUT_NAN_SQL})
    WHERE tempo > 120 ORDER BY tempo DESC, id
"""


def songs_repeated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate song records."""
    return songs.find_duplicate_records(read_table(spark, data_dir, "songs"))


SONGS_DUPLICATE_RECORDS_SQL = f"""
    SELECT min(id) AS first_id, max(id) AS last_id, count(*) AS copies, artist, song
    FROM ({SONGS_WITHOUT_NAN_SQL})
    GROUP BY artist, song, duration_ms, year, tempo, genre, instrumentalness, explicit, loudness
    HAVING copies > 1
"""


def songs_stats_by_single_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split comma-separated genres, then count songs and summarize duration per genre."""
    return songs.summarize_by_single_genre(read_table(spark, data_dir, "songs"))


SONGS_STATS_BY_SINGLE_GENRE_SQL = f"""
    SELECT genre, count(*) AS count, {DURATION_SUMMARY_SQL}
    FROM (SELECT DISTINCT id, duration_ms, trim(unnest(string_split(genre, ',')), ' ') AS genre
          FROM songs)
    WHERE genre <> '' GROUP BY genre
"""


def songs_sound_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group songs into eight clusters by tempo, instrumentalness and loudness."""
    return predictions.cluster_by_audio_features(read_table(spark, data_dir, "songs"))


def songs_predict_explicit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each song is explicit."""
    return predictions.predict_explicit(read_table(spark, data_dir, "songs"))


def songs_predict_loudness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the loudness of each song."""
    return predictions.predict_loudness(read_table(spark, data_dir, "songs"))
