"""Tests for the source file formats. All corrupt and malicious files here are synthetic."""

import json
import os
import pickle

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyshelf.sources import binary
from tallyshelf.sources.binary import decode_message_pack, decode_pickle
from tallyshelf.sources.formats import (
    JSON_ARRAY,
    KEY_VALUE_TEXT,
    MESSAGE_PACK,
    PICKLE,
    KeyValueText,
    scan_fields,
    scan_records,
)
from tests.support.compare import assert_rows
from tests.support.encoders import make_file_table, message_pack
from tests.support.memory_probe import assert_memory_stable, with_memory_probe


def scan_records_by_file(spark, file_format, contents) -> list[list[dict]]:
    """Scan the given file contents and return one list of records per file."""
    records = [[] for _ in contents]
    for row in sorted(
        scan_fields(make_file_table(spark, *contents), file_format).collect()
    ):
        records[row.file_id - 1].append(dict(row.fields))
        assert len(row.fields) == len(dict(row.fields))
        assert row.record_no == len(records[row.file_id - 1])
    return records


def assert_all_unreadable(spark, file_format, contents) -> None:
    records = scan_records(
        make_file_table(spark, *contents), file_format, ["a"], untyped=["a"]
    )
    expected = [(file_id, None) for file_id in range(1, len(contents) + 1)]
    assert_rows(records.select("file_id", "record_no"), expected)
    assert scan_records_by_file(spark, file_format, contents) == [[]] * len(contents)


def test_parses_key_value_text(spark):
    cases = {
        "a::1\r\nb::Ж\r\n=====\r\n": [{"a": "1", "b": "Ж"}],
        "a::1\rb::2": [{"a": "1", "b": "2"}],
        " a :: x::y \njunk\n": [{"a": "x::y"}],
        "a:::b": [{"a": ":b"}],
        "a::1\nA::2\na::3": [{"A": "2", "a": "3"}],
        "a::\n=====\nno pair\n=====\nb::2": [{"a": ""}, {"b": "2"}],
        "a::x=====a::y======::": [{"a": "x"}, {"a": "y"}, {"=": ""}],
        "\u00a0a b\u2003::\t1\u20282\u0085\n \n :: \n": [{"a b": "1\u20282", "": ""}],
        "a:\n:b": [],
        "": [],
    }
    assert scan_records_by_file(spark, KEY_VALUE_TEXT, list(cases)) == list(
        cases.values()
    )


@pytest.mark.parametrize("filler", ["слово 🎶 ", " " * 10])
def test_long_lines_are_not_truncated(spark, filler):
    text = f"start{filler * 50_000}end"
    assert scan_records_by_file(
        spark, KEY_VALUE_TEXT, [f"{text}\n{text}::{text}  "]
    ) == [[{text: text}]]


@pytest.mark.parametrize(
    "record_end, pair",
    [("|", "."), ("\n\n", " = "), ("\\E", "\t"), ("'", "🎶"), ("#", "is")],
)
def test_separators_are_matched_literally(spark, record_end, pair):
    text = f"a {pair} 1{pair}2\nb{pair}{record_end}{pair}3"
    expected = [{"a": f"1{pair}2", "b": ""}, {"": "3"}]
    assert scan_records_by_file(spark, KeyValueText(record_end, pair), [text]) == [
        expected
    ]


@pytest.mark.parametrize("separators", [("", "::"), ("=", ""), ("=", ":\n")])
def test_rejects_invalid_separators(separators):
    with pytest.raises(ValueError):
        KeyValueText(*separators)


def test_duplicate_declared_key_keeps_last_value(spark):
    for file_format, content in [
        (KEY_VALUE_TEXT, "a::1\na::2"),
        (JSON_ARRAY, '[{"a":1,"a":2}]'),
    ]:
        records = scan_records(
            make_file_table(spark, content), file_format, ["a", "b.c"]
        )
        assert_rows(records, [(1, "_file_1", 1, "2", None)])


def test_parses_json_arrays(spark):
    cases = {
        ' [\n{"a": "\\u0416\\n", "b": null},\n{}\n] ': [{"a": "Ж\n", "b": None}, {}],
        '[{"a": 1, "a": 2}]': [{"a": "2"}],
        "[]": [],
    }
    assert scan_records_by_file(spark, JSON_ARRAY, list(cases)) == list(cases.values())


def test_untyped_fields_distinguish_strings_from_other_json_types(spark):
    strings = ["1", "true", "", ":", '":"', '\\":\\', '"a": null', "$1"]
    strings += ["Ж" * 100_000 + "\\" * 100_000]
    content = json.dumps(
        [{":": ":", "a": value, "b": value} for value in [*strings, 1, True, None]]
    )
    content = content.replace('"a"', r'"\u0061"', 1)
    records = scan_records(
        make_file_table(spark, content), JSON_ARRAY, ["a", "b"], untyped=["a"]
    )
    non_string_rows = [(None, "1", "1"), (None, "1", "true"), (None, None, None)]
    expected = [(text, None, text) for text in strings] + non_string_rows
    assert_rows(records.select("a.text", "a.literal", "b"), expected, ordered=True)


def test_json_must_be_a_single_valid_array_of_objects(spark):
    wrong_shape = ['{"a": 1}', "null", '""', "[1]", "[[]]", '[{"a": 1}, null]']
    malformed = [
        "",
        '[{"a": 1}, {"a":',
        '[{"a": 1},]',
        "[{'a': 1}]",
        "[] x",
        "[]]",
        "[],[]",
        "[] []",
    ]
    assert_all_unreadable(spark, JSON_ARRAY, wrong_shape + malformed)


def test_json_with_extra_closing_brackets_is_unreadable(spark):
    contents = [
        '[{"title":"a","price":1}]],"x":[1',
        '[{"title":"b"}]],"complete":true} junk',
        '[{"title":"c"}],[{"_seal":"0"}]]}',
        '[]],"lists":[[],[{"title":"d"}]',
    ]
    assert_all_unreadable(spark, JSON_ARRAY, contents)


def test_undeclared_fields_allow_arbitrary_values(spark):
    prefix = bytes.fromhex("91 82 a161 a178 a162")
    packed = [
        prefix + bytes.fromhex("81 9101 02"),
        prefix + b"\x91\x81\x01" * 5000 + b"\x00",
    ]
    for file_format, contents in [
        (MESSAGE_PACK, packed),
        (PICKLE, [pickle.dumps([{"a": "x", "b": 10**5000}])]),
    ]:
        records = scan_records(make_file_table(spark, *contents), file_format, ["a"])
        assert_rows(records.select("record_no", "a"), [(1, "x")] * len(contents))


def test_invalid_utf8_is_unreadable(spark):
    assert_all_unreadable(spark, JSON_ARRAY, [b'[{"a": "\xff"}]'])
    assert_all_unreadable(spark, KEY_VALUE_TEXT, [b"a::\xff"])


def test_reads_all_pickle_protocols(spark):
    contents = [
        pickle.dumps([{"a": "Ж", 5: "no field"}], protocol) for protocol in range(6)
    ]
    assert scan_records_by_file(spark, PICKLE, contents) == [[{"a": "Ж"}]] * 6


def test_pickle_with_lone_surrogates_is_readable(spark):
    content = pickle.dumps([{"Ж": "x\ud800", "\udc00": "no field", "none": None}])
    assert scan_records_by_file(spark, PICKLE, [content]) == [
        [{"Ж": "x?", "none": None}]
    ]


def test_pickle_with_circular_reference_in_undeclared_field_is_readable(spark):
    record = {"a": "x"}
    record["self"] = record
    records = scan_records(
        make_file_table(spark, pickle.dumps([record])), PICKLE, ["a"]
    )
    assert_rows(records.select("a"), [("x",)])


def test_rejects_malicious_and_invalid_pickles_without_executing_code(spark, tmp_path):
    class MaliciousPayload:
        def __reduce__(self):
            return os.mkdir, (str(tmp_path / "ran"),)

    valid = pickle.dumps([{"a": 1}])
    contents = [
        pickle.dumps([{"a": MaliciousPayload()}]),
        valid[:-1],
        valid * 2,
        pickle.dumps(({},)),
        b"",
    ]
    assert_all_unreadable(spark, PICKLE, contents)
    assert not (tmp_path / "ran").exists()


@pytest.mark.parametrize(
    "opcode", [pickle.LONG_BINPUT, pickle.BINBYTES, pickle.BINUNICODE]
)
def test_rejects_corrupt_pickle_before_allocating_memory(opcode):
    with pytest.raises(ValueError):
        decode_pickle(
            pickle.EMPTY_LIST + opcode + (2**24).to_bytes(4, "little") + pickle.STOP
        )


@pytest.mark.parametrize(
    "encoded, value",
    [
        ("91 83 a161 ff a162 c3 a163 c0", [{"a": -1, "b": True, "c": None}]),
        (
            "95 7f ccff cd0100 ce00010000 cfffffffffffffffff",
            [127, 255, 256, 65536, 2**64 - 1],
        ),
        ("93 e0 d080 d18000", [-32, -128, -(2**15)]),
        ("92 d280000000 d38000000000000000", [-(2**31), -(2**63)]),
        ("93 ca3fc00000 cb3fb999999999999a c2", [1.5, 0.1, False]),
        ("94 a0 d902d096 da000161 db0000000162", ["", "Ж", "a", "b"]),
        ("dc0002 de0001 a161 90 80", [{"a": []}, {}]),
        ("93 c40161 d50161 62 c7010161", [b"a", b"\x01ab", b"\x01a"]),
    ],
)
def test_message_pack_encodings(encoded, value):
    assert decode_message_pack(bytes.fromhex(encoded)) == value


@given(
    st.recursive(
        st.none()
        | st.booleans()
        | st.text()
        | st.floats(allow_nan=False)
        | st.integers(-9, 2**62),
        lambda children: st.lists(children) | st.dictionaries(st.text(), children),
        max_leaves=12,
    )
)
def test_message_pack_round_trip(value):
    assert decode_message_pack(message_pack(value)) == value


def test_truncated_or_invalid_message_pack_is_unreadable(spark):
    valid = message_pack([{"a": 1.5, "b": [None]}, {"a": "Жук"}])
    invalid = [
        valid + b"\x00",
        b"\xc1",
        b"\xdd\xff\xff\xff\xff",
        b"\x91" * 5000,
        message_pack({}),
    ]
    assert_all_unreadable(
        spark, MESSAGE_PACK, [valid[:end] for end in range(len(valid))] + invalid
    )


def test_default_applies_only_when_key_is_missing_from_entire_file(spark):
    files = [[{}, {}], [{}, {"a": 2.5}], [{}, {"a": None}]]
    files_df = make_file_table(spark, *map(message_pack, files))
    records = scan_records(files_df, MESSAGE_PACK, ["a"], defaults={"a": 0.0})
    assert_rows(
        records.selectExpr("file_id", "record_no", "double(a.literal)"),
        [
            (1, 1, 0.0),
            (1, 2, 0.0),
            (2, 1, None),
            (2, 2, 2.5),
            (3, 1, None),
            (3, 2, None),
        ],
    )


@pytest.mark.parametrize(
    "file_format, encode", [(MESSAGE_PACK, message_pack), (PICKLE, pickle.dumps)]
)
def test_decoding_does_not_leak_worker_memory(spark, file_format, encode):
    content = encode([{"a": f"{i:0200}"} for i in range(500)])
    files_df = make_file_table(spark, *[content] * 200).coalesce(1)
    records = scan_records(
        files_df, with_memory_probe(file_format, "reading"), ["a", "reading"]
    )
    count, memory_samples = records.selectExpr(
        "count(a)", "collect_list(reading)"
    ).first()
    assert (count, len(memory_samples)) == (100_000, 200)
    assert_memory_stable(memory_samples)


@pytest.mark.parametrize("batch_bytes", [1, 200])
def test_records_keep_their_file_id_across_batches(
    spark, configure, monkeypatch, batch_bytes
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    monkeypatch.setattr(binary, "BATCH_BYTES", batch_bytes)
    record_counts = dict(enumerate([3, 0, None, 40, 1] * 5, 1))
    contents = [
        b"\xc1" if count is None else message_pack([{"a": file_id}] * count)
        for file_id, count in record_counts.items()
    ]
    records = scan_records(
        make_file_table(spark, *contents).coalesce(1), MESSAGE_PACK, ["a"]
    )
    expected = [
        (file_id, None, None)
        for file_id, count in record_counts.items()
        if count is None
    ]
    for file_id, count in record_counts.items():
        expected += [(file_id, i + 1, str(file_id)) for i in range(count or 0)]
    assert_rows(records.drop("file_name"), expected)


@pytest.mark.parametrize(
    "file_format, encode", [(MESSAGE_PACK, message_pack), (PICKLE, pickle.dumps)]
)
def test_multi_slice_file_is_never_partially_read(
    spark, monkeypatch, file_format, encode
):
    monkeypatch.setattr(binary, "SLICE_RECORDS", 3)
    files = [[{"a": str(i)} for i in range(count)] for count in (0, 2, 3, 4, 6, 10)]
    assert scan_records_by_file(spark, file_format, list(map(encode, files))) == files
    valid = encode(files[-1])
    corrupt_at_end = [valid[:-1], valid + b"\x00", encode([*files[-1], None])]
    assert_all_unreadable(spark, file_format, corrupt_at_end)
