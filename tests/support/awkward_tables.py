"""Generate a small version of every table with nulls, ties, duplicates, hot keys and corrupt data.

All data is synthetic, including the corrupted files.
"""

import json
import math
import pickle
import random
from collections import OrderedDict
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallyshelf.sources.tables import TABLE_SCHEMAS
from tests.support.encoders import key_value_text, message_pack

ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "BOOLEAN": pa.bool_(),
    "BINARY": pa.binary(),
}

CONFUSABLE_STRINGS = [None, "", "ёж", "Ёж", "е\u0308ж", "ёж ", 'say "hi"\\', "🎶", "Ａ"]
MISSPELLED_KEYS = [" HOT", "Е\u0308Ж", "еж", "key  1"]
KEYS = ["hot"] * 12 + CONFUSABLE_STRINGS + [f"key {number}" for number in range(14)]
GROUPS = ["common"] * 4 + CONFUSABLE_STRINGS
GENRES = ["a", "a, b", "b,a", " a , a,,", "[]", "", "A", None]
AMOUNTS = [
    None,
    math.nan,
    -5.0,
    -0.0,
    0.0,
    0.5,
    12.25,
    99.5,
    100.0,
    120.0,
    120.5,
    1000.0,
    4096.0,
]
COUNTS = [None, -3, 0, 1, 7, 200, 200, 201, 350, 2**40]
FLAGS = [True, False, None]
DATES = [
    "2023-01-31",
    "2024-02-29",
    "2024-02-01",
    "2023-02-29",
    "2024-3-7",
    "2024-02-01 ",
    "",
]
DATES += ["2024-02-01\n", "2024-02-01T10:00", "0000-01-01", "٢٠٢٤-٠٢-٠١", None]
METHODS = ["price_percent", "quantity_add", "quantity_sub", "available"] * 12 + [
    "price_abs"
] * 3
METHODS += ["remove", "REMOVE", "price_abs ", None]
PARAMS = [None, math.nan, math.inf, -150.0] + [
    -50.0,
    -3.9,
    0.0,
    0.9,
    1.0,
    3.9,
    25.0,
    100.0,
] * 4
PARAM_TEXTS = ["True", "True", "False", "true", " True", "", None]

RAW_INTEGERS = [3, 201, 350, "12", " +7 ", -3.9, True, 2**53 + 1] * 6
RAW_INTEGERS += [None, "3.7", "", "1_0", "٣", str(2**63), 1e30, math.nan, [1]]
RAW_FLOATS = [
    0.1,
    130.25,
    120,
    "-5.",
    ".5",
    "2.5e-06",
    "NaN",
    math.nan,
    None,
    False,
] * 5
RAW_FLOATS += ["", "1d", "inf", "1,5", {"a": 1}]
RAW_FLAGS = [True, False, 1, 1.0, 0, 2, "True", "true", "1", None]
RAW_PARAMS = [5, -3.9, 25.0, "10", " 2.5 ", True, "True", "False"] * 3
RAW_PARAMS += [None, "", "nan", math.inf]


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> None:
    rng = random.Random(seed)
    isbns = [None, "", "hot"] + [f"isbn {number}" for number in range(200)]
    typed_table_specs = {
        "books": (
            60,
            KEYS[:-3],
            GROUPS,
            GROUPS,
            COUNTS,
            COUNTS,
            isbns,
            AMOUNTS,
            COUNTS,
        ),
        "book_sales": (
            300,
            KEYS[:-6] + KEYS[-3:] + MISSPELLED_KEYS,
            AMOUNTS,
            GROUPS,
            DATES,
        ),
        "songs": (
            120,
            GROUPS,
            KEYS,
            COUNTS,
            COUNTS,
            AMOUNTS,
            GENRES,
            AMOUNTS,
            FLAGS,
            AMOUNTS,
        ),
        "products": (60, KEYS[:-2], AMOUNTS, COUNTS, GROUPS, GROUPS, FLAGS, COUNTS),
        "product_updates": (600, KEYS[:-4] + KEYS[-2:], METHODS, PARAMS, PARAM_TEXTS),
    }
    for table, (num_rows, *choices) in typed_table_specs.items():
        rows = [[rng.choice(values) for values in choices] for _ in range(num_rows)]
        rows = [row for row in rows if row[:2] != ["hot", "remove"]]
        _write(output_dir, table, rows + rows[: num_rows // 10], rng)

    book = dict(title=KEYS, author=GROUPS, genre=GROUPS, isbn=isbns, rating=RAW_FLOATS)
    book |= dict.fromkeys(["pages", "published_year", "views"], RAW_INTEGERS)
    sale = dict(title=KEYS, price=RAW_FLOATS, place=GROUPS, date=DATES)
    song = dict(artist=GROUPS, song=KEYS, genre=GENRES, explicit=RAW_FLAGS)
    song |= dict.fromkeys(["duration_ms", "year"], RAW_INTEGERS)
    song |= dict.fromkeys(["tempo", "instrumentalness", "loudness"], RAW_FLOATS)
    product = dict(name=KEYS, price=RAW_FLOATS, quantity=RAW_INTEGERS, category=GROUPS)
    product |= dict(fromCity=GROUPS, isAvailable=RAW_FLAGS, views=RAW_INTEGERS)
    command = dict(name=KEYS, method=METHODS, param=RAW_PARAMS)
    file_table_specs = {
        "book_files": (book, pickle.dumps),
        "sale_files": (
            sale,
            lambda records: json.dumps(records, indent=rng.choice([None, 2])),
        ),
        "song_text_files": (song, key_value_text),
        "song_pack_files": (song, message_pack),
        "product_files": (
            product,
            lambda records: key_value_text(records, rng.choice("\r\n")),
        ),
        "update_files": (command, message_pack),
    }
    for table, (choices, encode) in file_table_specs.items():
        files = [encode(_generate_records(choices, rng)) for _ in range(8)]
        files += [
            files[0],
            files[1][: len(files[1]) // 2],
            files[2] * 2,
            files[0][:0],
            encode([]),
        ]
        files += [encode([{}]), encode([OrderedDict(title="x")])]
        if table not in ("song_text_files", "product_files"):
            files += [encode({"error": "failed"}), encode([{}, None]), encode([[]])]
        _write(output_dir, table, [["_file", content] for content in files], rng)


def _generate_records(choices: dict[str, list], rng: random.Random) -> list[dict]:
    choices = choices | {"Title": ["undeclared", None], "extra": [[1, {"deep": None}]]}
    if rng.random() < 0.5:
        choices.pop("loudness", None)
    return [
        {
            key: rng.choice(values)
            for key, values in choices.items()
            if rng.random() < 0.95
        }
        for _ in range(rng.randint(1, 25))
    ]


def _write(output_dir: Path, table: str, rows: list[list], rng: random.Random) -> None:
    """Write rows to Parquet with unique, non-contiguous, partly negative IDs in random order."""
    columns = [column.split() for column in TABLE_SCHEMAS[table].split(",")]
    schema = pa.schema([(name, ARROW_TYPES[sql_type]) for name, sql_type in columns])
    ids = rng.sample(range(-len(rows), 3 * len(rows)), len(rows))
    records = [
        dict(zip(schema.names, [row_id, *row])) for row_id, row in zip(ids, rows)
    ]
    pq.write_table(
        pa.Table.from_pylist(records, schema), output_dir / f"{table}.parquet"
    )
