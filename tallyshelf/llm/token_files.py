"""Read and write a corpus as Huffman-encoded token ids, in files ordered by ``doc_id``.

A corpus directory contains ``code.json``, which stores the code length of every token id, and
``tokens/``, which holds uncompressed Parquet files with one row per document:

``doc_id``, ``start``, ``n_tokens``
    The document's id, its token offset within the corpus, and its token count.
``payload``, ``checkpoints``
    Its encoded token ids, and the bit offset of each block (see ``huffman.HuffmanCode``).

Spark's built-in writer commits the files, so failed or retried tasks leave no partial or duplicate
output. ``code.json`` is written last and serves as the completion marker.
"""

import json
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyshelf.llm.arrays import (
    to_binary_array,
    lengths_to_bounds,
    chunked_udf,
    chunk_slices,
    from_binary_array,
    numbers,
)
from tallyshelf.llm.huffman import HuffmanCode, code_lengths
from tallyshelf.llm.tokenizer import OUTPUT_ID_DTYPE, TextEncoder
from tallyshelf.session import get_shuffle_partitions
from tallyshelf.storage.filesystem import create_text, read_text
from tallyshelf.storage.scratch import materialize

ENCODED_SCHEMA = "payload binary, checkpoints array<long>"
FILE_SCHEMA = f"doc_id long, start long, n_tokens long, {ENCODED_SCHEMA}"
# A small corpus is still split across tasks, provided each gets at least this many tokens.
MIN_TOKENS_PER_FILE = 1 << 18


def write_token_files(
    documents: DataFrame,
    path: str,
    encoder: TextEncoder,
    max_code_bits: int = 18,
    block_tokens: int = 256,
    tokens_per_file: int = 1 << 27,
) -> None:
    """Tokenize ``text`` and write it to the new directory ``path`` with a corpus-wide Huffman code.

    Texts are tokenized once, and only encoded ids are shuffled. Every row is written: null or
    empty text becomes just the end-of-text id, rows with a null ``doc_id`` sort first, and rows
    sharing a ``doc_id`` are adjacent, ordered by token count and payload. Other columns are
    ignored. Empty input produces a directory that reads back as an empty DataFrame.
    """
    tokenized = documents.select(
        F.col("doc_id").cast("long"), encoder("text").alias("ids")
    )
    n_tokens = (F.octet_length("ids") / np.dtype(encoder.dtype).itemsize).cast("long")
    tokenized = materialize(
        tokenized.withColumn("n_tokens", n_tokens), "token-ids", compression="zstd"
    )
    counts = _count_token_ids(tokenized, encoder)
    code = HuffmanCode(code_lengths(counts, max_code_bits), block_tokens)

    total_tokens = int(counts.sum())
    parallelism = min(
        get_shuffle_partitions(tokenized.sparkSession),
        total_tokens // MIN_TOKENS_PER_FILE,
    )
    file_count = max(math.ceil(total_tokens / tokens_per_file), parallelism, 1)
    tokenized = tokenized.withColumn("file", _file_number(tokenized, file_count))
    file_sizes = dict(tokenized.groupBy("file").sum("n_tokens").collect())
    file_offsets = lengths_to_bounds(
        [file_sizes.get(file, 0) for file in range(file_count)]
    )
    dtype = encoder.dtype

    def huffman_encode(packed: pa.Array) -> pa.Array:
        encoded = code.encode(*from_binary_array(packed, dtype))
        return pa.StructArray.from_arrays(encoded, ["payload", "checkpoints"])

    def add_start_offsets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for batch in batches:
            bounds = tokens_written + lengths_to_bounds(numbers(batch["n_tokens"]))
            tokens_written = bounds[-1]
            starts = file_offsets[numbers(batch["file"])] + bounds[:-1]
            yield batch.drop_columns("file").add_column(1, "start", pa.array(starts))

    (
        tokenized.withColumn(
            "coded", chunked_udf(huffman_encode, ENCODED_SCHEMA)("ids")
        )
        .select("doc_id", "n_tokens", "coded.*", "file")
        .repartitionById(file_count, "file")
        .sortWithinPartitions("doc_id", "n_tokens", "payload")
        .mapInArrow(add_start_offsets, FILE_SCHEMA)
        .write.parquet(f"{path}/tokens", compression="none")
    )
    header = {"block_tokens": block_tokens, "code_lengths": code.lengths.tolist()}
    create_text(tokenized.sparkSession, f"{path}/code.json", json.dumps(header))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (packed as little-endian uint32).

    Filters on the first three columns are pushed down, so only matching rows are decoded.
    """
    header = json.loads(read_text(spark, f"{path}/code.json"))
    code = HuffmanCode(
        np.array(header["code_lengths"], np.uint8), header["block_tokens"]
    )

    def huffman_decode(
        payload: pa.Array, checkpoints: pa.Array, n_tokens: pa.Array
    ) -> pa.Array:
        bounds = lengths_to_bounds(numbers(n_tokens))
        ids = code.decode(payload, checkpoints, bounds)
        return to_binary_array(ids.astype(OUTPUT_ID_DTYPE, copy=False), bounds)

    ids = chunked_udf(huffman_decode, "binary")("payload", "checkpoints", "n_tokens")
    encoded = spark.read.schema(FILE_SCHEMA).parquet(f"{path}/tokens")
    return encoded.select("doc_id", "start", "n_tokens", ids.alias("ids"))


def _count_token_ids(tokenized: DataFrame, encoder: TextEncoder) -> np.ndarray:
    """Return each token id's corpus frequency. At most one row per id is collected."""
    dtype = encoder.dtype
    vocab_size = encoder.id_count

    def count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            for chunk in chunk_slices(batch["ids"]):
                counts += np.bincount(
                    from_binary_array(batch["ids"][chunk], dtype)[0],
                    minlength=vocab_size,
                )
        seen_ids = np.flatnonzero(counts)
        yield pa.record_batch({"id": seen_ids, "uses": counts[seen_ids]})

    partial_counts = tokenized.select("ids").mapInArrow(count_ids, "id long, uses long")
    totals = partial_counts.groupBy("id").agg(F.sum("uses").alias("uses")).toArrow()
    counts = np.zeros(vocab_size, np.int64)
    counts[numbers(totals["id"])] = numbers(totals["uses"])
    return counts


def _file_number(df: DataFrame, file_count: int) -> Column:
    """Assign files by ``doc_id`` range. Boundaries are computed once so that all passes agree."""
    quantiles = [file / file_count for file in range(1, file_count)]
    boundaries = np.array(
        df.approxQuantile("doc_id", quantiles, 0.05 / file_count) if quantiles else []
    )

    def file_number(doc_ids: pa.Array) -> pa.Array:
        keys = numbers(doc_ids.cast(pa.float64(), safe=False).fill_null(-np.inf))
        return pa.array(np.searchsorted(boundaries, keys), pa.int32())

    return F.arrow_udf(file_number, "int")("doc_id")
