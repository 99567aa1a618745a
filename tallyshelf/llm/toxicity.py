"""Score texts for toxicity after deobfuscating them.

The classifier matches *cues*, which are whole words and word prefixes. A cue's strength measures
how reliably it predicts a toxic label, and a word's strength is the maximum over its cues. Logistic
regression on a text's total word strength and its length produces the score.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyshelf.llm.arrays import (
    lengths_to_bounds,
    chunked_udf,
    chunk_slices,
    mix64,
    numbers,
    row_indices,
    concat_ranges,
)
from tallyshelf.llm.deobfuscation import CharacterModel
from tallyshelf.llm.shingles import shingle_sets
from tallyshelf.llm.words import Words, prefix_hashes, split_words
from tallyshelf.storage.scratch import materialize

# Minimum and maximum length, in bytes, of the word prefixes used as cues.
SHORTEST_STEM, LONGEST_STEM = 4, 12
# A cue is either uninformative, or the texts containing it are toxic at one of these rates.
TOXIC_SHARES = (0.3, 0.5, 0.7, 0.9, 0.98)
# Prior odds of each of those rates. They are low because very few words are informative.
PRIOR_ODDS = 3e-5
# Each of the two training passes keeps at most this many of the strongest cues.
MAX_CUES = 100_000
# A cue above this strength is enough to explain a text's toxic label.
HIGH_CONFIDENCE_STRENGTH = 0.8
# Prior means of the logistic regression's intercept and its strength and length coefficients.
PRIOR_COEFFICIENTS = (-3.0, 5.0, -1.0)


@dataclass(frozen=True)
class Lexicon:
    """Maps each cue hash to a strength between 0 and 1."""

    strengths: pd.Series

    def features(self, words: Words) -> np.ndarray:
        """Return each text's features: intercept, log total word strength and log length."""
        cues, bounds = _extract_cues(words.vocabulary)
        cue_strengths = np.append(self.strengths, 0)[
            self.strengths.index.get_indexer(cues)
        ]
        strength = words.totals(np.maximum.reduceat(cue_strengths, bounds[:-1]))
        return np.column_stack(
            [np.ones(len(strength)), np.log1p(strength), np.log1p(words.counts / 100)]
        )


@dataclass(frozen=True)
class ToxicityModel:
    """The character model, lexicon and regression coefficients learned by ``fit_toxicity``."""

    characters: CharacterModel
    lexicon: Lexicon
    curve: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic. Null text is treated as empty."""

        def toxicity(texts: pa.Array) -> pa.Array:
            features = self.lexicon.features(self.characters.restore(texts))
            return pa.array(_logistic(features @ self.curve))

        return chunked_udf(toxicity, "double")(F.make_valid_utf8(text))


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, max_training_rows: int = 20_000
) -> ToxicityModel:
    """Fit a character model on all ``documents`` and a toxicity classifier on the labelled ones.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Rows with a null in either are ignored, and a
    document with multiple labels is toxic if any is positive. The classifier is trained on at most
    ``max_training_rows`` documents, sampled by id hash, with near-duplicates removed. Without
    toxic examples, every text scores close to 0.
    """
    char_model = CharacterModel.fit(documents)
    examples = _build_training_examples(
        documents, labels, char_model, max_training_rows
    )
    lexicon = _fit_lexicon(examples)
    return ToxicityModel(
        char_model, lexicon, _fit_logistic_regression(examples, lexicon)
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if score >= 0.5) for each row's full text.

    The score depends only on ``text``; null or empty text scores as harmless. Rows are scored
    independently, including duplicates and rows with a null id. Other columns are ignored, empty
    input returns no rows, and no shuffle is needed.
    """
    scored = documents.select("doc_id", model.score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, keeping all columns."""
    return documents.where(model.score("text") < threshold)


def _build_training_examples(
    documents: DataFrame, labels: DataFrame, char_model: CharacterModel, limit: int
) -> DataFrame:
    """Return the ``toxic`` label and deobfuscated ``text`` of at most ``limit`` documents."""
    valid_labels = labels.select(F.col("doc_id").cast("long"), "toxic").dropna()
    valid_labels = valid_labels.groupBy("doc_id").agg(
        (F.max("toxic").cast("int") > 0).alias("toxic")
    )
    sampled_labels = F.broadcast(
        valid_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    )
    texts = documents.select(F.col("doc_id").cast("long"), "text").join(
        sampled_labels, "doc_id"
    )
    deobfuscated = texts.select(
        "toxic",
        char_model.restored_text("text").alias("text"),
        chunked_udf(_extreme_shingles, "least long, greatest long")("text").alias(
            "ends"
        ),
        F.struct("doc_id", F.xxhash64("text"), F.monotonically_increasing_id()).alias(
            "row"
        ),
    )
    examples = materialize(deobfuscated, "examples")
    # Near-duplicates almost always share their minimum or maximum shingle hash.
    dedup_keys = [
        F.xxhash64("toxic", f"ends.{field}", F.lit(field))
        for field in ("least", "greatest")
    ]
    keyed = examples.select(
        "row", F.explode(F.array(*dedup_keys, "row.doc_id")).alias("mark")
    )
    first_row_counts = (
        keyed.groupBy("mark").agg(F.min("row").alias("row")).groupBy("row").count()
    )
    unique_rows = F.broadcast(first_row_counts.where(F.col("count") > len(dedup_keys)))
    return materialize(
        examples.join(unique_rows, "row").select("toxic", "text"), "examples"
    )


def _extreme_shingles(texts: pa.Array) -> pa.Array:
    shingles, bounds = shingle_sets(texts, 3)
    padded = np.append(shingles.view(np.int64), 0)
    non_empty = np.diff(bounds) > 0
    min_max = [padded[bounds[:-1]] * non_empty, padded[bounds[1:] - 1] * non_empty]
    return pa.StructArray.from_arrays(min_max, ["least", "greatest"])


def _fit_lexicon(examples: DataFrame) -> Lexicon:
    """Fit on all examples, then again without the toxic ones that contain a high-confidence cue.

    Few toxic examples remain in the second pass, so it can detect rare insults, such as those in
    low-resource languages.
    """
    counts = _cue_counts(examples)
    harmless_total = _smoothed_total(counts, "harmless")
    cues = _select_top_cues(counts, _smoothed_total(counts, "toxic"), harmless_total)
    broad_stems = _find_broad_stems(examples, cues["lead"])
    common_cues = cues["strength"].drop(broad_stems)
    high_confidence = Lexicon(common_cues[common_cues > HIGH_CONFIDENCE_STRENGTH])
    residual_counts = _cue_counts(
        examples.where("toxic"), explained_by=high_confidence
    ).drop("harmless")
    second_pass_counts = residual_counts.join(counts.select("cue", "harmless"), "cue")
    cues = _select_top_cues(
        second_pass_counts, _smoothed_total(residual_counts, "toxic"), harmless_total
    )
    rare_cues = cues["strength"].drop(broad_stems, errors="ignore")
    return Lexicon(pd.concat([common_cues, rare_cues]).groupby(level=0).max())


def _find_broad_stems(examples: DataFrame, leads: pd.Series) -> np.ndarray:
    """Return prefixes (e.g. ``lose``) with a lower ``lead`` than a longer cue (e.g. ``loser``)."""

    def find_dominated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words in _example_chunks(batches):
            cues, bounds = _extract_cues(words.vocabulary)
            reversed_leads = leads.reindex(cues[::-1])
            running_max = reversed_leads.groupby(row_indices(bounds)[::-1]).cummax()
            yield pa.record_batch({"cue": cues[::-1][reversed_leads < running_max]})

    dominated = (
        examples.where("toxic").mapInArrow(find_dominated, "cue long").distinct()
    )
    return numbers(dominated.toArrow()["cue"])


def _cue_counts(examples: DataFrame, explained_by: Lexicon | None = None) -> DataFrame:
    """Count each cue by label, skipping examples that contain a cue from ``explained_by``."""

    # Filtering in a separate step would start a second Python process per task.
    def filter_and_count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for toxic, words in _example_chunks(batches):
            if explained_by:
                _, strength, _ = explained_by.features(words).T
                toxic = toxic[strength == 0]
                words = words.filter(strength == 0)
            yield _count_cues(toxic, words)

    schema = "cue long, toxic double, harmless double, toxic_texts double"
    counts = examples.mapInArrow(filter_and_count, schema)
    sums = map(_rounded_sum, counts.columns[1:])
    return materialize(counts.groupBy("cue").agg(*sums), "cue-counts")


def _smoothed_total(counts: DataFrame, name: str) -> float:
    return 1 + (counts.agg(_rounded_sum(name)).first()[0] or 0)


def _rounded_sum(name: str) -> Column:
    """Sum a column, rounding away floating-point differences caused by summation order."""
    return F.round(F.sum(name), 6).alias(name)


def _select_top_cues(
    counts: DataFrame, toxic_total: float, harmless_total: float
) -> pd.DataFrame:
    """Return the ``strength`` and ``lead`` of the strongest cues, indexed by cue.

    ``lead`` is the toxic count minus the harmless count, and ``strength`` is the posterior expected
    lead as a fraction of the cue's total count. A cue must occur in at least two toxic texts, so
    that a single mislabelled example cannot mark a word as toxic.
    """
    toxic = F.col("toxic")
    harmless = F.col("harmless")
    base_rate = toxic_total / (toxic_total + harmless_total)
    hypotheses = [(base_rate, 1.0), *((rate, PRIOR_ODDS) for rate in TOXIC_SHARES)]
    log_weights = [
        toxic * np.log(q) + harmless * np.log1p(-q) + np.log(odds)
        for q, odds in hypotheses
    ]
    weights = [
        F.exp(log_weight - F.greatest(*log_weights)) for log_weight in log_weights
    ]
    margin = sum(
        weight * max(2 * q - 1, 0) for weight, q in zip(weights[1:], TOXIC_SHARES)
    )
    strength = F.round(margin / sum(weights), 6)
    top_cues = (
        counts.where((toxic > harmless) & (F.col("toxic_texts") > 1))
        .select(
            "cue",
            strength.alias("strength"),
            F.round(toxic - harmless, 4).alias("lead"),
        )
        .orderBy(F.desc("strength"), "cue")
        .limit(MAX_CUES)
        .toArrow()
    )
    return top_cues.to_pandas().set_index("cue")


def _fit_logistic_regression(examples: DataFrame, lexicon: Lexicon) -> np.ndarray:
    """Fit coefficients by damped Newton steps. Collects three values per example to the driver."""

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for toxic, words in _example_chunks(batches):
            _, strength, length = lexicon.features(words).T
            yield pa.record_batch(
                {"strength": strength, "length": length, "toxic": toxic}
            )

    featurized = examples.mapInArrow(
        extract_features, "strength double, length double, toxic boolean"
    )
    table = featurized.toArrow().sort_by(
        [(name, "ascending") for name in featurized.columns]
    )
    strength, length, toxic = map(numbers, table.columns)
    features = np.column_stack([np.ones(len(toxic)), strength, length])
    coefficients = np.array(PRIOR_COEFFICIENTS)
    for _ in range(100):
        scores = _logistic(features @ coefficients)
        gradient = features.T @ (scores - toxic) + coefficients - PRIOR_COEFFICIENTS
        hessian = features.T * scores * (1 - scores) @ features + np.eye(
            len(coefficients)
        )
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / (1 + np.linalg.norm(step))
    return coefficients


def _logistic(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _extract_cues(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's cue hashes (its prefixes, then the whole word) and the row bounds."""
    prefixes, bounds = prefix_hashes(vocabulary)
    counts = np.maximum(
        np.minimum(np.diff(bounds), LONGEST_STEM) - SHORTEST_STEM + 1, 0
    )
    stems = prefixes[concat_ranges(bounds[:-1] + SHORTEST_STEM - 1, counts)]
    cues = np.insert(stems, np.cumsum(counts), mix64(prefixes[bounds[1:] - 1]))
    return cues.view(np.int64), lengths_to_bounds(counts + 1)


def _example_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, Words]]:
    for batch in batches:
        for chunk in chunk_slices(batch["text"]):
            yield numbers(batch["toxic"][chunk]), split_words(batch["text"][chunk])


def _count_cues(toxic: np.ndarray, words: Words) -> pa.RecordBatch:
    """Count the toxic and harmless texts containing each cue, with sublinear TF weighting."""
    cues, bounds = _extract_cues(words.vocabulary)
    cue_codes, unique_cues = pd.factorize(cues)
    occurrences, bounds = words.expand(cue_codes, bounds)
    pairs, term_freqs = np.unique(
        row_indices(bounds) << 32 | occurrences, return_counts=True
    )
    cue = pairs & 0xFFFFFFFF
    is_toxic = toxic[pairs >> 32]
    weight = 1 + np.log(term_freqs) / 2
    terms = {
        "toxic": weight * is_toxic,
        "harmless": weight * ~is_toxic,
        "toxic_texts": is_toxic,
    }
    counts = {
        name: np.bincount(cue, term).astype(float) for name, term in terms.items()
    }
    return pa.record_batch({"cue": unique_cues, **counts})
