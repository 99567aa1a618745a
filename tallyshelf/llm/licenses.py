"""Detect license notices using a positional index of rare words. Runs entirely in the JVM.

1. Index the positions of all template words in a single pass over the texts.
2. Select each template's rarest words as anchors, based on corpus-wide document frequency.
3. Derive a candidate template start from each anchor hit, and intersect the hits by grouping on
   that start position.
4. Verify the key phrases and score each candidate that has enough anchor hits.

Every key phrase contains an anchor, so exact occurrences of a template are never missed.
"""

import json
import math
import re
import string
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyshelf.llm.license_templates import BASE_PHRASES, NOTICES, Template
from tallyshelf.storage.scratch import materialize

# Every ASCII character except digits and lowercase letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ANCHOR_SCHEMA = (
    "word int, template int, anchor_at int, n_template_words int, key_word int"
)
TEMPLATE_SCHEMA = (
    "template int, label string, is_base boolean, min_anchors int, words array<int>, "
    "weights array<double>, key_phrases array<array<int>>"
)


def scan_licenses(
    documents: DataFrame,
    base_phrases: Sequence[Template] = BASE_PHRASES,
    notices: Sequence[Template] = NOTICES,
    max_anchors: int = 5,
    slop: int = 4,
    min_score: float = 0.6,
) -> DataFrame:
    """Return one row per row of ``documents``, with the licenses detected in its ``text``.

    Words are runs of digits, letters and non-ASCII characters, with A to Z lowercased. Positions
    are zero-based. ``n_base`` counts occurrences of ``base_phrases``; ``first_word`` and
    ``last_word`` are their minimum and maximum start positions, or null if there are none.
    ``base_labels`` lists their labels, and ``labels`` also includes those of matched ``notices``;
    both are sorted and comma-separated. ``matches`` holds each match's ``start``, ``label`` and
    ``score``. The top-level ``score`` is the highest match score, or 0.

    A score is the IDF-weighted fraction of a template's words found within ``slop`` words of
    their expected position. A notice must reach ``min_score``, contain all its key phrases, and
    have two anchors at their exact relative offset. Anchors are the rarer half of its words,
    capped at ``max_anchors``, plus the rarest word of each key phrase.

    A null text has no words. Rows are scanned independently, including duplicates and rows with
    no ``doc_id``, in time linear in the text length. Other columns are ignored, and empty input
    returns no rows.
    """
    templates = [*base_phrases, *notices]
    vocabulary = sorted(
        {word for template in templates for word in words_of(template.text)}
    )
    word_to_id = {word: word_id for word_id, word in enumerate(vocabulary)}
    index = materialize(_build_postings(documents, vocabulary), "license-postings")
    idf = _inverse_document_frequencies(index, len(vocabulary))

    template_rows, anchor_rows = [], []
    for template_id, template in enumerate(templates):
        encoded, postings = _encode_template(template, word_to_id, idf, max_anchors)
        is_base = template_id < len(base_phrases)
        template_rows.append(encoded | {"template": template_id, "is_base": is_base})
        anchor_rows += [posting | {"template": template_id} for posting in postings]

    spark = documents.sparkSession
    matches = (
        _find_alignments(
            index, _create_lookup_table(spark, anchor_rows, ANCHOR_SCHEMA), slop
        )
        .join(_create_lookup_table(spark, template_rows, TEMPLATE_SCHEMA), "template")
        .filter(F.col("anchors") >= F.col("min_anchors"))
        .withColumn(
            "score", _alignment_score(F.when(F.col("is_base"), 0).otherwise(slop))
        )
        .filter(_has_key_phrases() & (F.col("score") >= min_score))
        .filter(~F.col("is_base") | (F.col("score") == 1))
    )
    return _aggregate_by_document(index, matches)


def words_of(text: str) -> list[str]:
    lowered = text.translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    return [word for word in re.split(SEPARATORS, lowered) if word]


def _build_postings(documents: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Return each row's word count and the (position, word id) postings of ``vocabulary`` words."""
    text = F.coalesce("text", F.lit(""))
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    tokens = F.array_remove(F.split(lowered, SEPARATORS), "")
    tokenized = documents.select("doc_id", tokens.alias("all"))
    vocabulary_array = F.split(F.lit(" ".join(vocabulary)), " ")

    def to_posting(word: Column, pos: Column) -> Column:
        word_id = (F.array_position(vocabulary_array, word) - 1).cast("int")
        return F.when(word.isin(vocabulary), _posting_struct(pos, word_id))

    return tokenized.select(
        "doc_id",
        F.size("all").cast("long").alias("n_words"),
        F.array_compact(F.transform("all", to_posting)).alias("postings"),
        F.monotonically_increasing_id().alias("row"),
    )


def _posting_struct(pos: Column, word_id: Column) -> Column:
    return F.struct(pos.alias("at"), word_id.alias("word"))


def _inverse_document_frequencies(index: DataFrame, vocab_size: int) -> list[float]:
    """Compute smoothed IDFs. Collects one count per word, plus the document count under id -1."""
    word_ids = F.array_append(F.array_distinct("postings.word"), -1)
    counts = dict(
        index.select(F.explode(word_ids).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    num_docs = counts.get(-1, 0)
    return [
        1 + math.log((1 + num_docs) / (1 + counts.get(word, 0)))
        for word in range(vocab_size)
    ]


def _encode_template(
    template: Template,
    word_to_id: Mapping[str, int],
    idf: list[float],
    max_anchors: int,
) -> tuple[dict, list[dict]]:
    """Return the template encoded as word ids, and the postings of its anchors."""
    tokens = words_of(template.text)
    word_ids = [word_to_id[word] for word in tokens]
    weights = [idf[word] for word in word_ids]
    rarest_first = sorted(range(len(word_ids)), key=lambda pos: -weights[pos])
    anchor_positions = set(
        rarest_first[: min(max_anchors, math.ceil(len(word_ids) / 2))]
    )
    key_phrases = []
    for key_phrase in map(words_of, template.key_phrases or [""]):
        size = len(key_phrase)
        start = next(
            (i for i in range(len(tokens)) if tokens[i : i + size] == key_phrase), None
        )
        if start is None or not size:
            raise ValueError(
                f"{template.label} needs key phrases that are part of its text"
            )
        anchor_positions.add(max(range(start, start + size), key=weights.__getitem__))
        key_phrases.append(word_ids[start : start + size])
    encoded = {
        "label": template.label,
        "min_anchors": min(2, len(anchor_positions)),
        "words": word_ids,
        "weights": weights,
        "key_phrases": key_phrases,
    }
    key_word = max(
        (word for phrase in key_phrases for word in phrase), key=idf.__getitem__
    )
    shared = {"n_template_words": len(word_ids), "key_word": key_word}
    return encoded, [
        shared | {"word": word_ids[pos], "anchor_at": pos}
        for pos in sorted(anchor_positions)
    ]


def _create_lookup_table(
    spark: SparkSession, rows: list[dict], schema: str
) -> DataFrame:
    """Create a broadcast table of template metadata. Its size is independent of the corpus."""
    parsed_rows = F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return F.broadcast(spark.range(1, numPartitions=1).select(F.inline(parsed_rows)))


def _find_alignments(index: DataFrame, anchors: DataFrame, slop: int) -> DataFrame:
    """Return the anchor hit count and nearby postings for each candidate template ``start``."""
    hits = index.select(
        "row", "postings", F.posexplode("postings").alias("number", "hit")
    )
    hits = hits.join(anchors, F.col("hit.word") == F.col("word"))
    # Postings are sorted by position, so a slice around the anchor covers the match window.
    slice_start = F.greatest(F.col("number") - F.col("anchor_at") - slop, F.lit(0))
    aligned = hits.select(
        "row",
        "template",
        "n_template_words",
        "key_word",
        (F.col("hit.at") - F.col("anchor_at")).alias("start"),
        F.slice(
            "postings", slice_start + 1, F.col("n_template_words") + 2 * slop
        ).alias("nearby"),
    )
    # Reduce the shuffle by dropping hits that lack the rarest required word nearby.
    aligned = aligned.filter(F.array_contains("nearby.word", F.col("key_word")))
    candidates = aligned.groupBy("row", "template", "n_template_words", "start").agg(
        F.count("*").alias("anchors"), F.first("nearby").alias("nearby")
    )
    window = (
        F.col("start") - slop,
        F.col("start") + F.col("n_template_words") + slop - 1,
    )
    window_postings = F.filter("nearby", lambda posting: posting["at"].between(*window))
    return candidates.withColumn("nearby", window_postings)


def _has_key_phrases() -> Column:
    def contains_phrase(key_phrase: Column) -> Column:
        def starts_at(first: Column) -> Column:
            expected = F.transform(
                key_phrase, lambda word, k: _posting_struct(first["at"] + k, word)
            )
            all_found = F.forall(
                expected, lambda posting: F.array_contains("nearby", posting)
            )
            return (first["word"] == key_phrase[0]) & all_found

        return F.exists("nearby", starts_at)

    return F.forall("key_phrases", contains_phrase)


def _alignment_score(slop: Column) -> Column:
    def weight_if_found(word: Column, k: Column) -> Column:
        def is_match(posting: Column) -> Column:
            return (posting["word"] == word) & (
                F.abs(posting["at"] - F.col("start") - k) <= slop
            )

        return F.when(F.exists("nearby", is_match), F.col("weights")[k]).otherwise(0.0)

    def sum_weights(weights: Column | str) -> Column:
        return F.aggregate(weights, F.lit(0.0), lambda acc, x: acc + x)

    return sum_weights(F.transform("words", weight_if_found)) / sum_weights("weights")


def _aggregate_by_document(index: DataFrame, matches: DataFrame) -> DataFrame:
    start = F.greatest("start", F.lit(0)).cast("long")
    base_start = F.when(F.col("is_base"), start)
    match_summary = matches.groupBy("row").agg(
        F.count(base_start).alias("n_base"),
        F.min(base_start).alias("first_word"),
        F.max(base_start).alias("last_word"),
        F.collect_set(F.when(F.col("is_base"), F.col("label"))).alias("base_labels"),
        F.collect_set("label").alias("labels"),
        F.max("score").alias("score"),
        F.collect_set(F.struct(start.alias("start"), "label", "score")).alias(
            "matches"
        ),
    )
    return index.join(match_summary, "row", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_base", F.lit(0)).alias("n_base"),
        "first_word",
        "last_word",
        *(
            F.concat_ws(",", F.sort_array(name)).alias(name)
            for name in ("base_labels", "labels")
        ),
        F.coalesce("score", F.lit(0.0)).alias("score"),
        F.coalesce(F.sort_array("matches"), F.array()).alias("matches"),
    )
