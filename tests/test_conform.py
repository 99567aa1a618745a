import json
import math

import pytest
from pyspark.sql import functions as F

from tallyshelf.functions.raw_values import (
    FLOAT,
    INTEGER,
    NUMBER_FLAG,
    OPERAND,
    TEXT_FLAG,
)
from tallyshelf.operators.conform import Field, conform, default_missing_columns
from tallyshelf.sources.feed import Feed
from tallyshelf.sources.formats import JSON_ARRAY
from tests.support.compare import assert_rows, collect_rows
from tests.support.encoders import make_file_table, make_dataframe

# For each cast: pairs of (raw input, expected value or error reason).
CAST_CASES = {
    "integer": (
        INTEGER,
        [(12, 12), ("\u00a0+012 ", 12), (-3.7, -3), (1e3, 1000), (True, 1)]
        + [(2**63 - 1, 2**63 - 1), (str(-(2**63)), -(2**63)), (None, "missing")]
        + [
            (bad, "malformed")
            for bad in ("3.7", "1e3", "", "1 2", "1_0", "٣", "true", [1])
        ]
        + [
            (bad, "malformed")
            for bad in (2**63, 2.0**63, str(2**63), math.nan, -math.inf)
        ],
    ),
    "float": (
        FLOAT,
        [
            (0.1 + 0.2, 0.1 + 0.2),
            (5, 5.0),
            ("-5.", -5.0),
            (" .5\n", 0.5),
            ("2.5E-06", 2.5e-6),
        ]
        + [
            (False, 0.0),
            (math.inf, math.inf),
            (None, None),
            (math.nan, None),
            ("nAn", None),
        ]
        + [
            (bad, "malformed")
            for bad in ("", ".", "1d", "0x1p3", "inf", "1,5", "--1", {})
        ],
    ),
    "operand": (
        OPERAND,
        [(2.5, 2.5), ("7", 7.0), (True, 1.0), (None, "missing")]
        + [(bad, "malformed") for bad in (math.inf, math.nan, "nan", "True")],
    ),
    "text flag": (
        TEXT_FLAG,
        [("True", True)] + [(raw, False) for raw in ("true", True, 1, None)],
    ),
    "number flag": (
        NUMBER_FLAG,
        [(1, True), (1.0, True), (True, True)]
        + [(raw, False) for raw in (2, "1", "True", None)],
    ),
}


@pytest.mark.parametrize("reading, cases", CAST_CASES.values(), ids=list(CAST_CASES))
@pytest.mark.parametrize("ansi", ["true", "false"])
def test_casts_return_expected_value_or_error_reason(
    spark, configure, ansi, reading, cases
):
    configure("spark.sql.ansi.enabled", ansi)
    files = make_file_table(spark, json.dumps([{"x": raw} for raw, _ in cases]))
    rows = Feed("test", JSON_ARRAY, [Field("x", reading)]).parse(files).collect()
    actual = [row.problems[0].reason if row.problems else row.x for row in rows]
    assert actual == [expected for _, expected in cases]


def test_number_literals_are_parsed_by_json_grammar(spark):
    files = make_file_table(
        spark, '[{"x": 1e400}, {"x" :-0.5E1}]', '[{"x": 01}]', '[{"x": 1.}]'
    )
    parsed = Feed("test", JSON_ARRAY, [Field("x", FLOAT)]).parse(files)
    assert_rows(
        parsed.select("record_no", "x"), [(1, math.inf), (2, -5.0)] + [(None, None)] * 2
    )


def test_conform_supports_primitive_columns(spark):
    rows = [(1, -3.7, "x", "extra"), (2, None, "5", ""), (3, 4.0, "nan", None)]
    staged = make_dataframe(spark, rows, "n INT, a DOUBLE, b STRING, c STRING")
    fields = [Field("count", INTEGER, "a"), Field("b", FLOAT), Field("absent")]
    assert collect_rows(conform(staged, fields, keep=["n"])) == [
        (1, -3, None, None, [("b", "malformed", "x")], '{"a":"-3.7","b":"x"}'),
        (2, None, 5.0, None, [("a", "missing", None)], '{"b":"5"}'),
        (3, 4, None, None, None, None),
    ]


def test_defaults_fill_missing_columns_but_not_nulls(spark):
    df = make_dataframe(spark, [(None,)], "loudness DOUBLE")
    filled = default_missing_columns(
        df, {"loudness": F.lit(0.0), "explicit": F.lit(False)}
    )
    assert_rows(filled, [(None, False)])
