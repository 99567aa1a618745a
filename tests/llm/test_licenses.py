import random
import re

import duckdb
import pytest

from tallyshelf.llm.license_templates import NOTICES, Template
from tallyshelf.llm.licenses import scan_licenses
from tallyshelf.llm.queries import BASE_LICENSE_PHRASES_SQL, document_licenses
from tests.llm.odd_rows import EDGE_CASE_DOCUMENTS, make_text_table
from tests.support.compare import assert_rows, get_executed_plan


def assert_base_matches_sql(result_df, documents_df) -> None:
    with duckdb.connect() as connection:
        connection.register(
            "documents", documents_df.select("doc_id", "text").toArrow()
        )
        expected = connection.sql(BASE_LICENSE_PHRASES_SQL)
        assert_rows(result_df.select(expected.columns), expected.fetchall())


def test_corpus_scan_matches_sql_without_python_udfs(spark, corpus, corpus_dir):
    result_df = document_licenses(spark, corpus_dir)
    assert_base_matches_sql(result_df, corpus)
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop|ExistingRDD", get_executed_plan(result_df)
    )
    labels = {row.labels for row in result_df.select("labels").distinct().collect()}
    assert labels >= {
        "",
        "apache-2.0",
        "cc-by,cc-by-nc",
        "gpl,gpl-3.0",
        "mit",
        "reserved",
    }


def test_finds_all_phrase_occurrences_in_random_text(spark):
    choice = random.Random(0).choice
    words = [
        "CC",
        "by",
        "cc by",
        "all",
        "All Rights",
        "reserved",
        "general public",
        "LICENSE",
        "é",
    ]
    separators = [" ", "-", "_\n", "", " "]
    texts = [
        "".join(choice(words) + choice(separators) for _ in range(n % 40))
        for n in range(400)
    ]
    documents_df = make_text_table(spark, [*texts, "cc by " * 3000])
    assert_base_matches_sql(scan_licenses(documents_df), documents_df)


def test_notice_matching_allows_variation_but_requires_key_phrases(spark):
    cases = {
        "Licensed to you under the Apache License, Version 2.0": "apache-2.0",
        "Licensed under the Apache License, Version 1.1": "",
        "The apache helicopter has a license, version 2.0": "",
        "MIT License": "",
        "Permission is hereby granted, free of charge, to anyone obtaining a copy of this work "
        "and associated documentation files": "mit",
        "Permission is hereby granted, for a charge, to any person obtaining a copy of this "
        "software and associated documentation files": "",
    }
    texts = [
        *cases,
        *(f"Some words first. {notice.text}, and so on." for notice in NOTICES),
    ]
    rows = scan_licenses(make_text_table(spark, texts)).orderBy("doc_id").collect()
    assert [row.labels for row in rows[: len(cases)]] == list(cases.values())
    assert 0.6 < rows[4].score < 1 and rows[5].score == 0
    for row, notice in zip(rows[len(cases) :], NOTICES):
        assert (3, notice.label, 1.0) in row.matches


def test_handles_edge_case_documents(odd_documents):
    rows = scan_licenses(odd_documents).drop("matches").collect()
    assert len(rows) == len(EDGE_CASE_DOCUMENTS)
    assert (None, 0, 0, None, None, "", "", 0.0) in rows
    assert rows.count((9, 5, 0, None, None, "", "", 0.0)) == 2
    assert (11, 60_003, 1, 60_000, 60_000, "reserved", "reserved", 1.0) in rows


def test_empty_input_returns_no_rows(no_documents):
    assert scan_licenses(no_documents).count() == 0


def test_rejects_key_phrase_missing_from_notice(no_documents):
    with pytest.raises(ValueError, match="own"):
        scan_licenses(
            no_documents, notices=[Template("own", "free to use", ("not free",))]
        )
