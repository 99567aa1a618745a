import pytest

from tallyshelf.llm.cli import main
from tallyshelf.llm.token_files import read_token_files
from tallyshelf.llm.tokenizer import tokenizer_file
from tallyshelf.storage.store import Store
from tests.llm.odd_rows import reference_token_ids, make_vector_table
from tests.support.compare import assert_rows
from tests.support.encoders import make_dataframe

# The documents, the page and its URL are synthetic test data.
DOCUMENTS = [
    (1, "the cat sat on the mat", "en", "news"),
    (2, "the cat sat on the log", "en", "news"),
    (3, "der hund und all rights reserved", "de", "blog"),
]
PAGES = [(7, "https://example.de/", "<html lang=de><p>der hund</p></html>")]
VECTORS = [(1, [1.0, 0.0], 1), (2, [2.0, 0.1], 2), (3, [0.0, 1.0], 1)]
TOKENIZER = "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    for name, df in {
        "documents": make_dataframe(
            spark, DOCUMENTS, "doc_id BIGINT, text STRING, lang STRING, source STRING"
        ),
        "labels": make_dataframe(spark, [(1, 0)], "doc_id BIGINT, toxic INT"),
        "pages": make_dataframe(
            spark, PAGES, "page_id BIGINT, url STRING, html STRING"
        ),
        "vectors": make_vector_table(spark, VECTORS),
    }.items():
        df.coalesce(1).write.parquet(f"{folder}/{name}")
    return folder


@pytest.fixture
def run(tables, tmp_path):
    def run_command(line: str) -> None:
        args = [
            arg.format(tables=tables, files=tokenizer_file("")) for arg in line.split()
        ]
        main([*args, "--output", f"{tmp_path}/out"])

    return run_command


@pytest.mark.parametrize(
    "line, columns, expected",
    [
        (
            "languages --input {tables}/documents",
            "language",
            [("en",), ("en",), ("de",)],
        ),
        (
            "languages --input {tables}/documents --pages {tables}/pages",
            "page_id language",
            [(7, "de")],
        ),
        (
            "toxicity --input {tables}/documents --labels {tables}/labels",
            "doc_id predicted",
            [(1, 0), (2, 0), (3, 0)],
        ),
        (
            "licenses --input {tables}/documents",
            "labels",
            [("",), ("",), ("reserved",)],
        ),
        (
            "near-duplicates --input {tables}/documents --shingle-words 2 --threshold 0.6",
            "doc_id component_id",
            [(1, 1), (2, 1), (3, 3)],
        ),
        (
            "vector-duplicates --input {tables}/vectors",
            "vec_id n_links",
            [(1, 1), (2, 1), (3, 0)],
        ),
        (
            "search --input {tables}/vectors --queries {tables}/vectors --k 1 --exclude-own",
            "query_id vec_id",
            [(1, 2), (2, 1), (3, 2)],
        ),
        ("mix --input {tables}/documents --weight news=0", "doc_id", [(3,)] * 3),
        (
            "token-counts --input {tables}/documents --vocabulary {files}piece_bpe_32k.model",
            "n_words",
            [(6,)] * 3,
        ),
    ],
)
def test_command_commits_result_and_prints_output_paths(
    spark, run, tmp_path, capsys, line, columns, expected
):
    run(line)
    store = Store(spark, f"{tmp_path}/out")
    table_name = line.split()[0]
    assert_rows(store.read(table_name).select(columns.split()), expected)
    assert capsys.readouterr().out.split() == store.folders(table_name)


def test_packed_sequences_and_token_files_preserve_token_counts(spark, run, tmp_path):
    options = "--input {tables}/documents --end-id 5 --tokenizer {files}" + TOKENIZER
    token_ids = reference_token_ids(TOKENIZER, [text for _, text, _, _ in DOCUMENTS], 5)
    expected = list(enumerate(map(len, token_ids), 1))

    run(f"pack {options} --tiers 2 4")
    chunks_df = Store(spark, f"{tmp_path}/out").read("pack").filter("window <= 4")
    assert_rows(chunks_df.groupBy("doc_id").sum("length"), expected)

    run(f"token-files {options}")
    assert_rows(
        read_token_files(spark, f"{tmp_path}/out").select("doc_id", "n_tokens"),
        expected,
    )
