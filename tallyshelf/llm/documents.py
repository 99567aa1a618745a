"""Helpers for filtering full documents by joining against narrow key tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Broadcast up to this many keys (a hash table of about 64 MB) to avoid shuffling the texts.
MAX_BROADCAST_KEYS = 1_000_000


def document_key() -> Column:
    """Return ``doc_id``, falling back to a hash of the text when it is null."""
    return F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a helper column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def semi_join_keys(df: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """Return rows whose ``key`` is in ``keys``, a materialized table of one integer column."""
    return _join_keys(df, key, keys, "left_semi")


def anti_join_keys(df: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """Return rows whose ``key`` is not in ``keys``, a materialized table of one integer column."""
    return _join_keys(df, key, keys, "left_anti")


def _join_keys(df: DataFrame, key: Column, keys: DataFrame, how: str) -> DataFrame:
    key_alias = unique_column_name(df, "listed_key")
    strategy = "broadcast" if keys.count() <= MAX_BROADCAST_KEYS else "shuffle_hash"
    return df.join(keys.toDF(key_alias).hint(strategy), key == F.col(key_alias), how)
