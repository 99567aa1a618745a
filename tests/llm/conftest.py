import os

import pytest

from tallyshelf.llm.queries import read_corpus_table
from tests.llm.odd_rows import EDGE_CASE_DOCUMENTS, make_document_table


@pytest.fixture(autouse=True)
def few_partitions(configure):
    configure("spark.sql.shuffle.partitions", "3")


@pytest.fixture(scope="session")
def corpus_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def corpus(spark, corpus_dir):
    return read_corpus_table(spark, corpus_dir, "documents")


@pytest.fixture(scope="session")
def odd_documents(spark):
    return make_document_table(spark, EDGE_CASE_DOCUMENTS)


@pytest.fixture(scope="session")
def no_documents(spark):
    return make_document_table(spark, [])
