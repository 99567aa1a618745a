"""Text expressions."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex for Unicode whitespace, including non-breaking spaces.
WHITE_SPACE = r"\p{IsWhite_Space}"


def quote_pattern(literal: str) -> str:
    """Escape ``literal`` for use in a Java regular expression."""
    return "".join(
        char if char.isalnum() else rf"\x{{{ord(char):x}}}" for char in literal
    )


def words(text: Column) -> Column:
    """Split ``text`` on whitespace into lowercase words."""
    return F.regexp_extract_all(F.lower(text), F.lit(rf"[^{WHITE_SPACE}]+"), 0)


def split_distinct_items(text: Column) -> Column:
    """Split a comma-separated string into distinct, trimmed, non-empty items."""
    items = F.transform(F.split(text, ","), lambda item: F.trim(item))
    return F.array_remove(F.array_distinct(items), "")


def empty_to_null(text: Column) -> Column:
    return F.when(text != "", text)


def normalize_text_key(text: Column | str) -> Column:
    """Build a comparison key by trimming, lowercasing and NFD-normalizing. Accents are preserved.

    Spark has no built-in Unicode normalization, and collation-based comparison is much slower.
    """

    @F.arrow_udf("string")
    def normalize(texts: pa.Array) -> pa.Array:
        return pc.utf8_normalize(pc.utf8_lower(pc.utf8_trim_whitespace(texts)), "NFD")

    return normalize(text)


def canonicalize_text_key(text: Column | str) -> Column:
    """Build a key like ``normalize_text_key``, with full context-sensitive Unicode lowercasing."""

    @F.arrow_udf("string")
    def normalize(texts: pa.Array) -> pa.Array:
        return pc.utf8_normalize(texts, "NFD")

    trim_pattern = rf"\A{WHITE_SPACE}++|(?<!{WHITE_SPACE}){WHITE_SPACE}++\z"
    return normalize(F.lower(F.regexp_replace(text, trim_pattern, "")))
