"""Preprocess raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the corpus
tables. Every stage except the last preserves the columns of ``docs``. See the underlying operators
for how null, empty and duplicate rows are handled.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from tallyshelf.llm.arrays import CHUNK_BYTES
from tallyshelf.llm.language_id import drop_unidentified
from tallyshelf.llm.language_model import TextModel
from tallyshelf.llm.mixing import apply_mix, cycling_weights, plan_mix
from tallyshelf.llm.near_duplicates import drop_near_duplicates
from tallyshelf.llm.packing import pack_documents
from tallyshelf.llm.queries import (
    SOURCE_WEIGHTS,
    read_corpus_table,
    sequence_encoder,
    training_labels,
)
from tallyshelf.llm.toxicity import drop_toxic, fit_toxicity
from tallyshelf.session import build_session
from tallyshelf.storage.scratch import scratch_scope
from tallyshelf.storage.store import Store, scratch_store

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``CHUNK_BYTES`` unless the session already sets a limit.

    The operators process data in chunks anyway, and both the JVM and Python hold copies of each
    batch.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, CHUNK_BYTES)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that cannot be confidently assigned to one of the corpus languages."""
    configure_arrow_batch_size(spark)
    return drop_unidentified(docs, TextModel.fit(docs))


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop any document it flags."""
    configure_arrow_batch_size(spark)
    return drop_toxic(docs, fit_toxicity(docs, training_labels(spark, sf_dir)))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate group (5-word shingles, Jaccard >= 0.8)."""
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times to match the target source weights."""
    configure_arrow_batch_size(spark)
    return apply_mix(docs, plan_mix(docs, cycling_weights(SOURCE_WEIGHTS)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences and return the segments with their token ids."""
    configure_arrow_batch_size(spark)
    return pack_documents(docs, sequence_encoder(spark))


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet.

    If ``output_dir`` is given, results are committed there and an interrupted run resumes after the
    last completed stage. Raises ``ValueError`` if it holds results from different input tables.
    """
    store = Store(spark, output_dir) if output_dir else scratch_store(spark)
    tables_dir = sf_dir.rstrip("/")
    if store.progress.get("tables", tables_dir) != tables_dir:
        raise ValueError(
            f"{output_dir} holds stages of {store.progress['tables']}, not of {tables_dir}"
        )
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if name not in store:
            with scratch_scope(), store.transaction(tables=tables_dir) as txn:
                txn.replace(name, stage(spark, docs, sf_dir))
        docs = store.read(name)
    return docs


def main() -> None:
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--tables", required=True, help="the folder of documents and labels"
    )
    parser.add_argument(
        "--output", required=True, help="the folder for the stages' results"
    )
    args = parser.parse_args()
    spark = build_session()
    run(spark, args.tables, args.output)
    store = Store(spark, args.output)
    for name, _ in STAGES:
        print(name, store.read(name).count(), *store.folders(name))


if __name__ == "__main__":
    main()
