"""Reference loader that parses the source files one record at a time, without Spark."""

import json
import math
import pickle
import pickletools
import re

import pyarrow.parquet as pq

from tallyshelf.sources.binary import decode_message_pack

SONG_FIELDS = "artist song duration_ms:i year:i tempo:f genre instrumentalness:f explicit:b loudness:f"
FIELDS = {
    "book_files": "title author genre pages:i published_year:i isbn rating:f views:i",
    "sale_files": "title price:f place date",
    "song_text_files": SONG_FIELDS,
    "song_pack_files": SONG_FIELDS,
    "product_files": "name price:f quantity:i category fromCity isAvailable:b views:i",
    "update_files": "name method",
}
NUMERIC_METHODS = ("price_abs", "price_percent", "quantity_add", "quantity_sub")


def files(data_dir: str, source: str) -> list[dict]:
    """Return the files sorted by ID, each with its ``records`` (``None`` if unreadable)."""
    file_rows = pq.read_table(f"{data_dir}/{source}.parquet").to_pylist()
    return [
        file | {"source": source, "records": _decode(source, file["content"])}
        for file in sorted(file_rows, key=lambda file: file["file_id"])
    ]


def load_records(data_dir: str, source: str) -> list[dict]:
    """Load every record with its lineage, ``raw`` content, typed values and ``problems``."""
    records = []
    for file in files(data_dir, source):
        for record_no, raw in enumerate(file["records"] or [], 1):
            parsed = _parse_record(source, raw)
            if source == "song_pack_files" and all(
                "loudness" not in r for r in file["records"]
            ):
                parsed["loudness"] = 0.0
            lineage = {
                "source": source,
                "file_id": file["file_id"],
                "record_no": record_no,
            }
            records.append(lineage | parsed | {"raw": raw})
    return records


def load_valid_records(data_dir: str, *sources: str) -> list[dict]:
    """Load the sources' valid records, setting both ``id`` and ``seq`` to the row number."""
    valid_rows = [
        row
        for source in sources
        for row in load_records(data_dir, source)
        if not row["problems"]
    ]
    return [
        row | {"id": row_no, "seq": row_no} for row_no, row in enumerate(valid_rows, 1)
    ]


def _decode(source: str, content) -> list[dict] | None:
    if source in ("song_text_files", "product_files"):
        pair_pattern = re.compile(r"([^\r\n]*?)::([^\r\n]*)")
        pairs_per_record = map(pair_pattern.findall, content.split("====="))
        return [
            {k.strip(): v.strip() for k, v in pairs}
            for pairs in pairs_per_record
            if pairs
        ]
    decode = {"book_files": _unpickle, "sale_files": json.loads}.get(
        source, decode_message_pack
    )
    try:
        value = decode(content)
    except Exception:
        return None
    return (
        value
        if type(value) is list and all(type(item) is dict for item in value)
        else None
    )


def _unpickle(content: bytes):
    opcodes, _, offsets = zip(*pickletools.genops(content))
    if (
        any("GLOBAL" in opcode.name for opcode in opcodes)
        or offsets[-1] < len(content) - 1
    ):
        raise ValueError("Not one pickle of plain data")
    return pickle.loads(content)


def _parse_record(source: str, raw: dict) -> dict:
    row = {"problems": []}

    def parse_field(key: str, convert):
        value = raw.get(key)
        try:
            return convert(value)
        except (TypeError, ValueError, OverflowError):
            reason = "missing" if value is None else "malformed"
            row["problems"].append(
                (key, reason, value if isinstance(value, str) else None)
            )

    uses_text_flags = source != "song_pack_files"
    converters = {
        "": lambda value: value,
        "i": _parse_integer,
        "f": _parse_float,
        "b": lambda value: value == ("True" if uses_text_flags else 1),
    }
    for field_spec in FIELDS[source].split():
        key, _, type_code = field_spec.partition(":")
        row[re.sub("([A-Z])", r"_\1", key).lower()] = parse_field(
            key, converters[type_code]
        )
    if source == "update_files":
        param = raw.get("param")
        row["param_num"] = parse_field("param", _operand)
        row["param_text"] = param if isinstance(param, str) else None
        if row["method"] not in NUMERIC_METHODS:
            row["problems"] = []
    return row


def _parse_integer(value) -> int:
    if isinstance(value, str) and set(value.strip()) - set("+-0123456789"):
        raise ValueError(value)
    if not -(2**63) <= int(value) < 2**63:
        raise OverflowError(value)
    return int(value)


def _parse_float(value) -> float | None:
    if value is None or math.isnan(float(value)):
        return None
    if isinstance(value, str) and set(value.strip()) - set("+-.eE0123456789"):
        raise ValueError(value)
    return float(value)


def _operand(value) -> float:
    if not math.isfinite(_parse_float(value)):
        raise ValueError(value)
    return float(value)
