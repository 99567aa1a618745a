"""End-to-end tests of the CLI jobs, using files on disk. Malformed input is synthetic."""

import json
import os
import pickle
import subprocess
import sys
from pathlib import Path

import pytest

from tallyshelf.cli import main
from tallyshelf.cli.commands import STREAMS
from tallyshelf.queries.catalogue import QUERIES
from tallyshelf.queries.streams import DAILY_SALES_SQL
from tallyshelf.sources.tables import read_table
from tallyshelf.storage.store import Store
from tests.support.compare import assert_matches_sql, assert_rows, read_exported_lines
from tests.support.encoders import key_value_text, message_pack

BOOKS = [
    {"title": title, "author": author, "genre": genre, "pages": pages, "rating": rating}
    | {"views": views, "published_year": 2000}
    for title, author, genre, pages, rating, views in [
        ("Ёж", "x", "g1", 200, 5.0, 9),
        ("Ёж", "y", "g1", 201, None, 9),
        ("B", "x", "g1", 300, 1.0, 5),
        ("C", "z", "g2", 100, 3.0, 7),
    ]
]
SALES = [
    {"title": title, "price": price}
    for title, price in [("Ёж", 10), ("Ёж", 20), ("B", 40), ("D", 99)]
]
PRODUCTS = [
    dict(name=name, price=100, quantity=2, views=0) for name in ("lamp", "rug", "mat")
]
UPDATE_RULES = {
    "quantity_sub": {"action": "subtract", "target": "quantity", "floor": 0}
}
UPDATES = [
    {"name": "lamp", "method": "price_percent", "param": "-25"},
    {"name": "lamp", "method": "quantity_sub", "param": 5},
    {"name": "rug", "method": "remove", "param": ""},
]


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Write the sample files and provide a CLI runner that returns folders by output name."""
    song = {"artist": "a", "year": 2000, "genre": "rock, pop"}
    text_files = {
        "_sales.json": json.dumps(SALES),
        "_songs.text": key_value_text(
            [song | {"duration_ms": 5, "tempo": 120, "explicit": True}]
        ),
        "_products.text": key_value_text(PRODUCTS),
        "rules.json": json.dumps(UPDATE_RULES),
    }
    for name, content in {
        "_books.pkl": pickle.dumps(BOOKS),
        "_songs.pack": message_pack([song | {"duration_ms": 9, "tempo": 130.5}]),
        "_updates.pack": message_pack(UPDATES),
        **{name: text.encode() for name, text in text_files.items()},
    }.items():
        (tmp_path / name).write_bytes(content)

    def run_command(command: str, output: str = "out") -> dict[str, list[str]]:
        args = [arg.replace("./", f"{tmp_path}/") for arg in command.split()]
        main([*args, "--output", str(tmp_path / output)])
        lines = [line.split("\t") for line in capsys.readouterr().out.splitlines()]
        return {name: folders for name, *folders in lines}

    return run_command


def read_report(outputs: dict[str, list[str]], name: str) -> list:
    return [json.loads(line) for line in read_exported_lines(*outputs[name])]


def test_books_job_writes_reports_and_reruns_with_custom_limits(run):
    outputs = run("books --books ./_books.pkl --strict")
    assert [book["id"] for book in read_report(outputs, "sorted_books")] == [1, 2, 4, 3]
    assert [book["rating"] for book in read_report(outputs, "filtered_books")] == [
        1.0,
        None,
    ]
    assert read_report(outputs, "rating_stats") == [
        {"sum_rating": 9.0, "min_rating": 1.0, "max_rating": 5.0, "avg_rating": 3.0}
    ]

    outputs = run("books --books ./_books.pkl --top 1 --pages-over 0")
    assert [book["id"] for book in read_report(outputs, "filtered_books")] == [1]
    assert [row["count"] for row in read_report(outputs, "genre_frequency")] == [3, 1]


def test_sales_count_once_per_book_with_matching_title(run):
    outputs = run("sales --books ./_books.pkl --sales ./_sales.json")
    assert read_report(outputs, "avg_price_by_genre") == [
        {"genre": "g1", "avg_price": 20.0}
    ]
    assert [
        row["total_sales"] for row in read_report(outputs, "total_sales_by_author")
    ] == [70, 30]
    top_books = [
        tuple(row.values()) for row in read_report(outputs, "top_books_by_views")
    ]
    assert top_books == [("Ёж", 9, 4), ("C", 7, 0), ("B", 5, 1)]


def test_songs_job_combines_both_feeds(run):
    outputs = run("songs --text-songs ./_songs.text --packed-songs ./_songs.pack")
    sorted_songs = [
        (s["id"], s["explicit"], s["loudness"])
        for s in read_report(outputs, "sorted_songs")
    ]
    assert sorted_songs == [(2, 0, 0.0), (1, 1, None)]
    assert [song["tempo"] for song in read_report(outputs, "filtered_songs")] == [130.5]


def test_products_job_applies_default_and_custom_rules(run):
    command = "products --products ./_products.text --updates ./_updates.pack"
    outputs = run(command)
    assert read_report(outputs, "top_updated_products") == [["lamp", 2], ["mat", 0]]
    assert read_report(outputs, "expensive_products") == [["lamp", 75.0, -3, None]]
    assert read_report(outputs, "price_analysis")[0]["count"] == 2

    outputs = run(f"{command} --rules ./rules.json --price-under 101")
    assert [row[2] for row in read_report(outputs, "expensive_products")] == [0, 2, 2]


def test_maintenance_jobs_write_expected_tables(spark, run):
    def read_output_table(outputs: dict[str, list[str]], name: str):
        return spark.read.parquet(*outputs[name])

    (catalogue_dir,) = run("load books --files ./_books.pkl", "catalogue")["books"]
    merge_outputs = run(f"merge-books --catalogue {catalogue_dir} --files ./_books.pkl")
    assert_rows(
        read_output_table(merge_outputs, "books").select("action"),
        [("unchanged",)] * len(BOOKS),
    )

    (stock_dir,) = run(
        "products --products ./_products.text --updates ./_updates.pack"
    )["products"]
    derive_outputs = run(f"derive-log --products {stock_dir} --files ./_products.text")
    commands = read_output_table(derive_outputs, "product_updates").select(
        "method", "param_num"
    )
    assert_rows(commands, [("price_abs", 100.0), ("quantity_add", 5.0)])

    song_outputs = run(
        "song-master --text-songs ./_songs.text --packed-songs ./_songs.pack"
    )
    assert_rows(
        read_output_table(song_outputs, "song_master").select("song_id", "explicit"),
        [(1, True), (2, None)],
    )


def test_custom_rules_determine_which_commands_require_numeric_param(run, tmp_path):
    (tmp_path / "rules.json").write_text(
        json.dumps({"ship": UPDATE_RULES["quantity_sub"]})
    )
    (tmp_path / "_ship.pack").write_bytes(
        message_pack([{"method": "ship", "param": "some"}])
    )
    command = "products --products ./_products.text --updates ./_ship.pack"
    with pytest.raises(SystemExit, match="param is malformed"):
        run(f"{command} --rules ./rules.json --strict")


def test_preserves_unicode_when_jvm_default_charset_is_ascii(spark, tmp_path):
    product = {"name": "Ёж", "price": 1, "quantity": 2, "views": 0}
    params = ["\u00a05", "много"]
    commands = [
        {"name": "Ёж", "method": "price_abs", "param": param} for param in params
    ]
    (tmp_path / "products").write_bytes(key_value_text([product]).encode())
    (tmp_path / "updates").write_bytes(message_pack(commands))
    command = (
        "-m tallyshelf products --products products --updates updates --output out"
    )
    environment = {
        "JAVA_TOOL_OPTIONS": "-Dfile.encoding=US-ASCII",
        "PYTHONPATH": str(Path(__file__).parents[1]),
    }

    subprocess.run(
        [sys.executable, *command.split()],
        cwd=tmp_path,
        env=os.environ | environment,
        check=True,
    )

    store = Store(spark, str(tmp_path / "out"))
    assert read_exported_lines(*store.folders("expensive_products")) == [
        '["Ёж",5.0,2,null]'
    ]
    assert_rows(store.read("quarantine").select("raw_text"), [("много",)])


def test_strict_mode_writes_nothing_on_unreadable_input(run, tmp_path):
    with pytest.raises(SystemExit, match="_songs.text is unreadable"):
        run("sales --books ./_books.pkl --sales ./_songs.text --strict")
    assert not (tmp_path / "out").exists()


def test_appended_tables_can_be_merged(spark, run):
    stock_outputs = run(
        "append --feed product_files --files ./_products.text --table stock", "stock"
    )
    append_command = (
        "append --feed update_files --files ./_updates.pack --table log --id-column seq"
    )
    log_outputs = run(append_command, "log")
    assert run(append_command, "log") == log_outputs

    merge_outputs = run(
        f"merge-log --products {stock_outputs['stock'][0]} --updates {log_outputs['log'][0]} --batches 1"
    )

    table = spark.read.parquet(*merge_outputs["products"]).select("name", "price")
    assert_rows(table, [("lamp", 75.0), ("mat", 100.0)])
    assert run("outputs") == merge_outputs


def test_load_requires_one_path_per_feed(spark, run):
    outputs = run("load songs --files ./_songs.text ./_songs.pack --strict")
    assert_rows(
        spark.read.parquet(*outputs["songs"]).select("id", "duration_ms"),
        [(1, 5), (2, 9)],
    )
    with pytest.raises(SystemExit, match="song_text_files and then song_pack_files"):
        run("load songs --files ./_songs.text")


def test_quarantined_input_is_reported_on_stderr(run, tmp_path, capsys):
    main(
        [
            "load",
            "sales",
            "--files",
            f"{tmp_path}/_songs.text",
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert "the quarantine holds 1 entries" in capsys.readouterr().err


def test_scan_text_uses_custom_separators(spark, run, tmp_path):
    (tmp_path / "_other.text").write_text("a = 1\nb = 2 | a = 3")
    outputs = run(
        "scan-text --files ./_other.text --record-separator | --pair-separator ="
    )
    fields = spark.read.parquet(*outputs["fields"]).select(
        "record_no", "field", "value"
    )
    assert_rows(fields, [(1, "a", "1"), (1, "b", "2"), (2, "a", "3")])


def test_audit_reports_files_fields_and_invalid_values(run):
    outputs = run("audit --feed song_text_files --files ./_products.text")
    assert [file["record_count"] for file in read_report(outputs, "files")] == [3]
    assert {row["field"] for row in read_report(outputs, "fields")} == set(PRODUCTS[0])
    assert {row["field"] for row in read_report(outputs, "bad_values")} == {
        "duration_ms",
        "year",
    }


def test_invalid_rules_file_exits_with_error_message(run, tmp_path, capsys):
    (tmp_path / "rules.json").write_text('{"ship": {"action": "subtract"}}')
    with pytest.raises(SystemExit):
        run(
            "products --products ./_products.text --updates ./_updates.pack --rules ./rules.json"
        )
    assert "needs a target" in capsys.readouterr().err


def test_query_writes_parquet_table_or_json_report(spark, run, awkward_tables):
    name = "books_genre_frequency"
    expected = QUERIES[name](spark, awkward_tables).collect()

    table_outputs = run(f"query {name} --tables {awkward_tables}")
    report_outputs = run(
        f"query {name} --tables {awkward_tables} --format json-objects"
    )

    assert_rows(spark.read.parquet(*table_outputs[name]), expected)
    assert read_report(report_outputs, name) == [row.asDict() for row in expected]


@pytest.mark.parametrize("command, names", [("query", QUERIES), ("stream", STREAMS)])
def test_help_lists_available_queries_and_streams(capsys, command, names):
    with pytest.raises(SystemExit):
        main([command, "--help"])
    assert names.keys() <= set(capsys.readouterr().out.splitlines())


def test_stream_runs_incrementally_and_output_can_be_compacted(
    spark, run, tmp_path, awkward_tables
):
    sales = read_table(spark, awkward_tables, "book_sales")
    for batch_filter in ("id < 300", "id >= 300"):
        sales.filter(batch_filter).write.parquet(
            f"{tmp_path}/tables/book_sales.parquet", mode="append"
        )
        outputs = run("stream daily-sales --tables ./tables")
    assert "sales_by_day (changes to merge in)" in outputs

    outputs = run("compact --table sales_by_day")

    assert list(outputs) == ["sales_by_day", "quarantine"]
    daily_sales = spark.read.parquet(*outputs["sales_by_day"])
    assert_matches_sql(daily_sales, awkward_tables, DAILY_SALES_SQL)
