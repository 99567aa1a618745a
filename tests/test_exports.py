import json
import math
from pathlib import Path

import pytest

from tallyshelf.queries.exports import products_export_tuples, songs_export_records
from tallyshelf.sinks.json_lines import JsonLayout, read_json, write_json
from tallyshelf.sources.reports import union_reports_with_position
from tallyshelf.storage.store import Store
from tests.support.compare import (
    assert_rows,
    collect_rows,
    run_sql,
    read_exported_lines,
)
from tests.support.encoders import make_dataframe

SCHEMA = "n BIGINT, text STRING, x DOUBLE, flag BOOLEAN"
ROWS = [
    (2**63 - 1, 'Ж🎶 "q" \\ \n\r\t\x00\u2028', 0.1 + 0.2, True),
    (None, None, None, None),
    (-1, "null", math.nan, False),
    (0, "", -math.inf, True),
    (1, "12", 1.2345678e21, False),
    (2, " ", 5e-324, False),
]


def as_exported(row: tuple) -> list:
    return [None if isinstance(x, float) and not math.isfinite(x) else x for x in row]


@pytest.mark.parametrize("layout", JsonLayout)
def test_json_export_round_trips(spark, tmp_path, layout):
    folder = str(tmp_path / "export")
    schema = write_json(
        make_dataframe(spark, ROWS, SCHEMA).coalesce(1),
        folder,
        layout,
        finite_only=True,
    )

    lines = read_exported_lines(folder)
    parsed = [json.loads(line) for line in lines]
    if layout == JsonLayout.OBJECTS:
        assert all(list(record) == schema.names for record in parsed)
        parsed = [list(record.values()) for record in parsed]
    assert parsed == [as_exported(row) for row in ROWS]
    assert "Ж🎶" in lines[0] and "true" not in lines[0]
    assert [
        list(row) for row in collect_rows(read_json(spark, folder, schema, layout))
    ] == parsed


@pytest.mark.parametrize("layout", JsonLayout)
def test_infinities_are_preserved_as_valid_json(spark, tmp_path, layout):
    folder = str(tmp_path / "export")
    df = make_dataframe(
        spark, [(math.inf, -math.inf, math.nan)], "a DOUBLE, b DOUBLE, c DOUBLE"
    )
    schema = write_json(df, folder, layout)
    json.loads(*read_exported_lines(folder), parse_constant=pytest.fail)
    assert_rows(read_json(spark, folder, schema, layout), [(math.inf, -math.inf, None)])


@pytest.mark.parametrize(
    "query, table",
    [(songs_export_records, "songs"), (products_export_tuples, "products")],
)
def test_full_table_exports_round_trip_with_raw_json_lines(
    spark, data_dir, query, table
):
    exported = query(spark, data_dir)
    assert_rows(
        exported.drop("line"), map(as_exported, run_sql(data_dir, f"FROM {table}")[1])
    )
    for *values, line in collect_rows(exported):
        assert (
            json.loads(line, object_hook=lambda record: list(record.values())) == values
        )


@pytest.mark.usefixtures("many_tasks")
def test_row_positions_follow_file_order_across_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxRecordsPerFile", "200")
    configure("spark.sql.files.maxPartitionBytes", "1500")
    configure("spark.sql.files.openCostInBytes", "0")
    store = Store(spark, str(tmp_path))
    with store.transaction() as txn:
        txn.export("falling", spark.range(2000).orderBy("id", ascending=False))
        txn.export("empty", spark.range(0))
        txn.export("rising", spark.range(3), JsonLayout.ARRAYS)

    (folder,) = store.folders("falling")
    assert len(list(Path(folder).glob("part-*"))) > 8
    assert [json.loads(line)["id"] for line in read_exported_lines(folder)] == [
        *range(1999, -1, -1)
    ]
    expected = [("falling", 2000 - n, n) for n in range(2000)]
    assert_rows(
        union_reports_with_position(store),
        expected + [("rising", n + 1, n) for n in range(3)],
    )
