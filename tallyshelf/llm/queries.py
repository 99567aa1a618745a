"""Queries that run each operator on the stored corpus tables, given ``(spark, data_dir)``.

Where a result, or its exact part, can be expressed in SQL, a constant next to the query holds the
equivalent DuckDB SQL.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyshelf.llm.language_id import (
    extract_document_evidence,
    identify_languages,
    extract_page_evidence,
)
from tallyshelf.llm.language_model import TextModel
from tallyshelf.llm.licenses import scan_licenses
from tallyshelf.llm.mixing import cycling_weights, plan_mix
from tallyshelf.llm.near_duplicates import near_duplicate_groups
from tallyshelf.llm.packing import pack_documents
from tallyshelf.llm.token_counts import PieceAutomaton, count_tokens
from tallyshelf.llm.token_files import read_token_files, write_token_files
from tallyshelf.llm.tokenizer import TextEncoder, tokenizer_file
from tallyshelf.llm.top_k_search import top_k_search
from tallyshelf.llm.toxicity import fit_toxicity, score_toxicity
from tallyshelf.llm.vector_duplicates import duplicate_vector_groups
from tallyshelf.llm.vectors import is_finite
from tallyshelf.sources.tables import get_table_path
from tallyshelf.storage.scratch import create_scratch_folder

SOURCE_WEIGHTS = (1, 2, 3)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(get_table_path(data_dir, name))


def is_held_out() -> Column:
    """Return a predicate for the 20% holdout set, whose labels must not be used for training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())


def sequence_encoder(spark: SparkSession) -> TextEncoder:
    """Create the byte-level BPE encoder for training sequences, with end-of-document id 0."""
    return TextEncoder(spark, tokenizer_file("byte_bpe_50k.json"), end_id=0)


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files and read back each document's location and checksum."""
    output_dir = create_scratch_folder(spark, "token-files")
    encoder = TextEncoder(spark, tokenizer_file("word_bpe_49k.json"), end_id=1)
    write_token_files(
        read_corpus_table(spark, data_dir, "documents"), output_dir, encoder
    )
    return (
        read_token_files(spark, output_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses mentioned in each document."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents")).drop(
        "matches"
    )


BASE_LICENSE_PHRASES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split
), labelled AS (
    SELECT doc_id, place, CASE
        WHEN [word, lead(word) OVER w] = ['cc', 'by'] THEN 'cc-by'
        WHEN [word, lead(word) OVER w, lead(word, 2) OVER w] = ['general', 'public', 'license']
            THEN 'gpl'
        WHEN [word, lead(word) OVER w, lead(word, 2) OVER w] = ['all', 'rights', 'reserved']
            THEN 'reserved'
    END AS label
    FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place)
)
SELECT s.doc_id, any_value(len(words)) AS n_words, count(label) AS n_base,
       min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split s LEFT JOIN labelled l ON s.doc_id = l.doc_id AND label IS NOT NULL
GROUP BY s.doc_id
"""


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 1024 tokens, with a checksum per piece."""
    documents = read_corpus_table(spark, data_dir, "documents")
    pieces = pack_documents(documents, sequence_encoder(spark))
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        *("doc_tokens", "sequence_id", "offset", "window", "step_id", "device"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose three-word shingle sets have a Jaccard similarity of at least 0.85."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return near_duplicate_groups(documents, shingle_words=3, threshold=0.85)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the words sampled per document, with source weights cycling through 1, 2, 3."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return plan_mix(documents, cycling_weights(SOURCE_WEIGHTS)).drop("row_hash")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained without the held-out labels."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model = fit_toxicity(documents, training_labels(spark, data_dir))
    scored = score_toxicity(documents, model)
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every 20th vector's top 20 neighbors by inner product, after quantizing to 1/64."""
    finite = read_corpus_table(spark, data_dir, "embeddings").filter(
        is_finite("embedding")
    )
    quantized = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64))
    vectors = finite.select("vec_id", quantized.alias("embedding"))
    return top_k_search(vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20)


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS whole
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.whole, c.whole)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 20
"""


def corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every web page and document; the inapplicable id column is null."""
    documents = read_corpus_table(spark, data_dir, "documents")
    pages = extract_page_evidence(read_corpus_table(spark, data_dir, "pages"))
    evidence = extract_document_evidence(documents).unionByName(
        pages, allowMissingColumns=True
    )
    return identify_languages(evidence, TextModel.fit(documents), ["doc_id", "page_id"])


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vectors with the same label and a cosine similarity of at least 0.98."""
    return duplicate_vector_groups(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.98
    )


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's word pieces by greedy matching against a 32,000-piece vocabulary."""
    automaton = PieceAutomaton.from_sentencepiece(tokenizer_file("piece_bpe_32k.model"))
    return count_tokens(read_corpus_table(spark, data_dir, "documents"), automaton)
