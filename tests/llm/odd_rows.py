"""Synthetic edge-case documents and vectors for tests."""

import math
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyshelf.llm.tokenizer import tokenizer_file
from tests.support.encoders import make_dataframe

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = (
    "ids start length size score node key copies row listed_key weight label_ tile words kept "
    "component language host"
).split()

LONG_TEXT = (
    " ".join(f"w{n * n % 9973}x{n % 7}" for n in range(60_000))
    + " All rights reserved."
)
EDGE_CASE_DOCUMENTS = [
    (7, "The cat sat on the mat and the dog sat on the log.", "news"),
    (3, None, "news"),
    (4, "", None),
    (5, " \t\r\n ", None),
    (-2, "one", ""),
    (2**62, "ONE", "blog"),
    (8, "Привет,  мир!  漢字 🙂 é ́ İ K it's <|endoftext|> \x00 a\n\n b", "blog"),
    (9, "twice the same row here", "blog"),
    (9, "twice the same row here", "blog"),
    (10, "one id with two texts", "news"),
    (10, "and this is the other", "news"),
    (None, "a row without an id", "news"),
    (None, None, None),
    (11, LONG_TEXT, "books"),
    (12, "x" * 20_000 + "é" * 5_000, "books"),
]

EDGE_CASE_VECTORS = [
    (0, [1.0, 0.0, 0.0], 1),
    (1, [2.0, 0.0, 0.0], 1),
    (2, None, 1),
    (3, [1.0, None, 0.0], 1),
    (4, [1.0, math.nan, 0.0], 1),
    (5, [math.inf, 0.0, 0.0], 1),
    (6, [0.0, 0.0, 0.0], 1),
    (7, [1.0, 0.0, 0.0], None),
    (8, [1.0, 0.0, 0.0], 2),
    (9, [1.0, 0.0], 1),
    (10, [], 1),
    (11, [0.0, 1.0, 0.0], 1),
    (11, [0.0, 1.0, 0.0], 1),
    (None, [1.0, 0.0, 0.0], 1),
]


def make_document_table(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return _with_conflicting_columns(
        make_dataframe(spark, rows, "doc_id BIGINT, text STRING, source STRING")
    )


def make_text_table(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_document_table(
        spark, [(doc_id, text, "web") for doc_id, text in enumerate(texts)]
    )


def make_vector_table(
    spark: SparkSession, rows: Iterable[tuple], element_type: str = "DOUBLE"
) -> DataFrame:
    return _with_conflicting_columns(
        make_dataframe(
            spark, rows, f"vec_id BIGINT, embedding ARRAY<{element_type}>, label INT"
        )
    )


def reference_token_ids(
    tokenizer_name: str, texts: Iterable[str | None], end_id: int
) -> list[list[int]]:
    """Return the tokenizers library's token IDs for each full text, followed by ``end_id``."""
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    tokenizer.encode_special_tokens = True
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, end_id] for encoding in encodings]


def _with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})
