"""Per-language text likelihoods, estimated from the byte trigrams of each word."""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyshelf.llm.arrays import (
    byte_lookup_table,
    chunked_udf,
    chunk_slices,
    flatten_bytes,
    to_list_array,
    numbers,
    row_sums,
)
from tallyshelf.llm.words import Words, split_words

EVIDENCE_SCHEMA = "log_likelihoods array<double>, familiarity double"
BUCKET_BITS = 16
MAX_LANGUAGES = 256
# A language's most frequent trigrams, up to this cumulative frequency, are marked as familiar.
FAMILIAR_SHARE = 0.995
# Longer texts are counted in full but downweighted to this total, so none dominates a language.
FULL_WEIGHT_TRIGRAMS = 2000

_NOT_LETTER = ~byte_lookup_table([*string.ascii_letters.encode(), *range(0x80, 0x100)])


@dataclass(frozen=True)
class TextModel:
    """Hashed trigram model; ``log_chances`` has one row of log probabilities per language."""

    languages: tuple[str, ...]
    log_chances: np.ndarray
    familiar: np.ndarray

    @classmethod
    def fit(cls, documents: DataFrame) -> "TextModel":
        """Fit on the trigrams of every ``text`` that has a ``lang`` label.

        Collects at most 65,536 counts per language to the driver. Raises ``ValueError`` if there
        are more than ``MAX_LANGUAGES`` languages.
        """
        examples = documents.select(
            "lang", F.make_valid_utf8("text").alias("text")
        ).dropna()
        distinct_langs = (
            documents.select("lang").dropna().distinct().limit(MAX_LANGUAGES + 1)
        )
        languages = tuple(sorted(row.lang for row in distinct_langs.collect()))
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(f"The documents have more than {MAX_LANGUAGES} languages")

        partial_counts = examples.mapInArrow(
            lambda batches: _count_trigrams(batches, languages),
            "cell long, uses double",
        )
        # Round to remove floating-point differences caused by summation order.
        totals = (
            partial_counts.groupBy("cell")
            .agg(F.round(F.sum("uses"), 4).alias("uses"))
            .toArrow()
        )
        counts = np.zeros((len(languages), 1 << BUCKET_BITS))
        counts.reshape(-1)[numbers(totals["cell"])] = numbers(totals["uses"])

        freqs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        familiar = np.zeros(1 << BUCKET_BITS, bool)
        for lang_freqs in freqs:
            order = np.argsort(-lang_freqs, kind="stable")[
                : np.count_nonzero(lang_freqs)
            ]
            familiar[
                order[
                    : np.searchsorted(np.cumsum(lang_freqs[order]), FAMILIAR_SHARE) + 1
                ]
            ] = True
        # Give unseen trigrams the same probability in every language, regardless of corpus size.
        probs = 0.99 * freqs + 0.01 / (1 << BUCKET_BITS)
        return cls(languages, np.log(probs).astype(np.float32), familiar)

    def evidence(self, text: Column | str) -> Column:
        """Return ``log_likelihoods`` relative to the most likely language, and ``familiarity``.

        Familiarity is the fraction of the text's trigrams that are familiar in any language, or 0
        if the text has no letters.
        """

        def text_evidence(texts: pa.Array) -> pa.Array:
            words, trigrams, bounds = _extract_trigrams(texts)

            def sum_per_text(table: np.ndarray) -> np.ndarray:
                return words.totals(row_sums(table[trigrams].astype(float), bounds))

            # Each byte appears in three trigrams, so divide by 3 to avoid overcounting.
            scores = np.reshape(
                [sum_per_text(row) / 3 for row in self.log_chances], (-1, len(texts))
            ).T
            scores = scores - scores.max(axis=1, keepdims=True, initial=-np.inf)
            familiarity = sum_per_text(self.familiar) / np.maximum(
                words.totals(np.diff(bounds)), 1
            )
            log_likelihoods = to_list_array(
                scores.reshape(-1), np.arange(len(texts) + 1) * len(self.languages)
            )
            names = ["log_likelihoods", "familiarity"]
            return pa.StructArray.from_arrays([log_likelihoods, familiarity], names)

        return chunked_udf(text_evidence, EVIDENCE_SCHEMA)(F.make_valid_utf8(text))


def _extract_trigrams(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """Return the words, the hashed byte trigrams of each distinct word, and their row bounds."""
    words = split_words(texts, _NOT_LETTER)
    data, bounds = flatten_bytes(pc.utf8_lower(words.vocabulary.cast(pa.string())))
    data = data.astype(np.uint32)
    prev_bytes = np.roll(data, 1)
    next_bytes = np.roll(data, -1)
    prev_bytes[bounds[:-1]] = next_bytes[bounds[1:] - 1] = 0
    hashed = (prev_bytes << 16 | data << 8 | next_bytes) * np.uint32(0x9E3779B1)
    return words, (hashed >> (32 - BUCKET_BITS)).astype(np.int64), bounds


def _count_trigrams(
    batches: Iterator[pa.RecordBatch], languages: tuple[str, ...]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((len(languages), 1 << BUCKET_BITS))
    for batch in batches:
        lang_ids = numbers(pc.index_in(batch["lang"], pa.array(languages, pa.string())))
        for chunk in chunk_slices(batch["text"]):
            words, trigrams, bounds = _extract_trigrams(batch["text"][chunk])
            token_lang_ids = np.repeat(lang_ids[chunk], words.counts)
            lengths = np.maximum(words.totals(np.diff(bounds)), FULL_WEIGHT_TRIGRAMS)
            token_weights = np.repeat(FULL_WEIGHT_TRIGRAMS / lengths, words.counts)
            for lang_id in np.unique(lang_ids[chunk]):
                mask = token_lang_ids == lang_id
                word_counts = np.bincount(
                    words.uses[mask], token_weights[mask], len(bounds) - 1
                )
                weights = np.repeat(word_counts, np.diff(bounds))
                counts[lang_id] += np.bincount(trigrams, weights, counts.shape[1])
    observed = np.flatnonzero(counts)
    yield pa.record_batch({"cell": observed, "uses": counts.reshape(-1)[observed]})
