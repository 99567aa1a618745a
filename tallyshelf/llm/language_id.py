"""Language identification that combines evidence from a page's text, markup and URL.

The posterior of a language is the product of three terms:

- the likelihood of the text (``language_model``);
- the likelihood of the language declared in the markup, estimated from how often each declaration
  appears on pages of each language in the corpus;
- a hierarchical prior from the URL. The host's language distribution is smoothed toward the
  domain's, the domain's toward the suffix's, and the suffix's toward its country and the corpus.

All distributions are estimated by summing per-text predictions as soft votes, so they need no
labels. Each level excludes the one below it, and a text never contributes to its own prior.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyshelf.llm.documents import document_key, anti_join_keys
from tallyshelf.llm.language_model import TextModel
from tallyshelf.llm.web_pages import (
    declared_language,
    extract_domain,
    extract_host,
    extract_suffix,
    visible_text,
)
from tallyshelf.operators.skew import lookup_join
from tallyshelf.storage.scratch import materialize

# Country-code TLDs, grouped by their dominant language.
COUNTRY_SUFFIXES = {
    "de": "at de li",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe uy ve",
    "fr": "fr mc sn",
    "it": "it sm",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "tr": "tr",
    "zh": "cn tw",
}
# Prior weight given to a country's dominant language or a page's declared language.
TRUST = 0.8


def extract_page_evidence(pages: DataFrame) -> DataFrame:
    """Return ``page_id`` and the language evidence from each page's ``url`` and ``html``."""
    return pages.select(
        "page_id",
        visible_text("html").alias("text"),
        declared_language("html").alias("declared"),
        extract_host("url").alias("host"),
    )


def extract_document_evidence(documents: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the evidence for plain documents, using ``source`` as the host."""
    declared = F.lit(None).cast("string").alias("declared")
    return documents.select("doc_id", "text", declared, F.col("source").alias("host"))


def identify_languages(
    evidence: DataFrame,
    model: TextModel,
    keep: Sequence[str],
    smoothing: float = 5.0,
    min_confidence: float = 0.6,
    min_familiarity: float = 0.25,
) -> DataFrame:
    """Return the ``keep`` columns, ``language``, ``confidence``, ``familiarity`` and ``accepted``.

    ``evidence`` has nullable ``text``, ``declared`` and ``host`` columns; nulls add no evidence.
    ``language`` is the model's most probable language, with ties broken alphabetically, and
    ``confidence`` is its posterior. A row is ``accepted`` if it meets both ``min_confidence`` and
    ``min_familiarity``. A text with no letters, or in a script unknown to the model, is classified
    from its markup and prior alone and is not accepted. A model with no languages returns a null
    language and rejects every row.

    Returns one row per row of ``evidence``, including duplicates. Other columns are ignored.
    Texts are read once, in full, and are not shuffled.
    """
    num_langs = len(model.languages)
    passthrough = F.struct(*keep).alias("kept")
    if not num_langs:
        defaults = [F.lit(None).cast("string"), F.lit(0.0), F.lit(0.0), F.lit(False)]
        names = [*keep, "language", "confidence", "familiarity", "accepted"]
        return evidence.select(*keep, *defaults).toDF(*names)

    languages = F.lit(list(model.languages))
    declared = F.nullif(F.array_position(languages, F.col("declared")), F.lit(0)).alias(
        "declared"
    )
    scored = evidence.select(
        passthrough, declared, "host", model.evidence("text").alias("read")
    )
    is_familiar = F.col("read.familiarity") >= min_familiarity
    text_probs = F.when(
        is_familiar, _normalize(F.transform("read.log_likelihoods", F.exp))
    )
    predictions = scored.select(
        "kept", "declared", "host", "read.familiarity", text_probs.alias("verdict")
    )
    predictions = materialize(predictions, "language-evidence")

    votes_by_declared = dict(
        predictions.groupBy("declared").agg(_sum_votes("verdict", num_langs)).collect()
    )
    corpus_votes = [
        1 + sum(votes[i] for votes in votes_by_declared.values())
        for i in range(num_langs)
    ]
    hosts = materialize(
        _host_priors(predictions, model.languages, corpus_votes, smoothing),
        "host-priors",
    )

    other_votes = F.zip_with(
        "host_votes", F.coalesce("verdict", F.lit([0.0] * num_langs)), _subtract_clamped
    )
    prior = F.coalesce(
        _smooth_votes(other_votes, F.col("domain_prior"), smoothing),
        F.lit(_to_proportions(corpus_votes)),
    )
    uniform = F.lit([1.0] * num_langs)
    product = F.zip_with(prior, F.coalesce("verdict", uniform), _multiply)
    markup_likelihood = _declaration_likelihoods(votes_by_declared, num_langs)[
        F.col("declared") - 1
    ]
    posterior = _normalize(
        F.zip_with(product, F.coalesce(markup_likelihood, uniform), _multiply)
    )
    joined = lookup_join(predictions, hosts, ["host"], ["kept"], "left").withColumn(
        "posterior", posterior
    )

    confidence = F.array_max("posterior")
    return joined.select(
        "kept.*",
        languages[F.array_position("posterior", confidence) - 1].alias("language"),
        confidence.alias("confidence"),
        "familiarity",
        (F.col("verdict").isNotNull() & (confidence >= min_confidence)).alias(
            "accepted"
        ),
    )


def drop_unidentified(
    documents: DataFrame,
    model: TextModel,
    languages: Collection[str] | None = None,
    **options,
) -> DataFrame:
    """Return the documents accepted by ``identify_languages``, with all their columns.

    If ``languages`` is given, documents in other languages are also dropped. Rows sharing a
    ``doc_id`` are all dropped if any is rejected; rows without one are keyed by their text.
    """
    keyed = documents.select(document_key().alias("doc_id"), "text", "source")
    identified = identify_languages(
        extract_document_evidence(keyed), model, ["doc_id"], **options
    )
    is_accepted = F.col("accepted")
    if languages is not None:
        is_accepted &= F.col("language").isin(list(languages))
    rejected = materialize(identified.filter(~is_accepted).select("doc_id"), "rejected")
    return anti_join_keys(documents, document_key(), rejected)


def _host_priors(
    predictions: DataFrame,
    languages: Sequence[str],
    corpus_votes: list[float],
    smoothing: float,
) -> DataFrame:
    """Return ``host_votes`` per ``host``, with a ``domain_prior`` estimated from related hosts."""
    num_langs, host = len(languages), F.col("host")
    hosts = (
        predictions.dropna(subset="host")
        .groupBy("host")
        .agg(_sum_votes("verdict", num_langs).alias("votes"))
    )
    hosts = hosts.withColumns(
        {"domain": extract_domain(host), "suffix": extract_suffix(host)}
    )
    hosts = materialize(hosts, "host-votes")
    enriched = hosts
    for level in ("domain", "suffix"):
        totals = hosts.groupBy(level).agg(
            _sum_votes("votes", num_langs).alias(f"{level}_votes")
        )
        enriched = lookup_join(enriched, totals, [level], ["host"])

    country = F.substring_index("suffix", ".", -1)
    prior = F.lit(_to_proportions(corpus_votes))
    for lang_id, language in enumerate(languages):
        if language in COUNTRY_SUFFIXES:
            country_prior = [
                TRUST * (i == lang_id) + (1 - TRUST) * p
                for i, p in enumerate(_to_proportions(corpus_votes))
            ]
            in_country = country.isin(COUNTRY_SUFFIXES[language].split())
            prior = F.when(in_country, F.lit(country_prior)).otherwise(prior)
    for parent_col, child_col in (
        ("suffix_votes", "domain_votes"),
        ("domain_votes", "votes"),
    ):
        prior = _smooth_votes(
            F.zip_with(parent_col, child_col, _subtract_clamped), prior, smoothing
        )
    return enriched.select(
        "host", F.col("votes").alias("host_votes"), prior.alias("domain_prior")
    )


def _declaration_likelihoods(
    votes_by_declared: dict[int | None, list[float]], num_langs: int
) -> Column:
    """Return the matrix of P(declared language | true language), indexed by declared language."""
    prior_strength = 10

    def smoothed_count(declared: int, actual: int) -> float:
        prior = TRUST * (declared == actual) + (1 - TRUST) / num_langs
        return (
            votes_by_declared.get(declared + 1, [0.0] * num_langs)[actual]
            + prior_strength * prior
        )

    probs_by_actual = [
        _to_proportions([smoothed_count(d, actual) for d in range(num_langs)])
        for actual in range(num_langs)
    ]
    table = [list(row) for row in zip(*probs_by_actual)]
    return F.from_json(F.lit(str(table)), "array<array<double>>")


def _to_proportions(counts: list[float]) -> list[float]:
    total = sum(counts)
    return [count / total for count in counts]


def _sum_votes(votes_col: str, num_langs: int) -> Column:
    return F.array(
        *(F.coalesce(F.sum(F.col(votes_col)[i]), F.lit(0.0)) for i in range(num_langs))
    )


def _smooth_votes(votes: Column, prior: Column, strength: float) -> Column:
    """Return the Dirichlet posterior mean, weighting the prior as ``strength`` pseudo-counts."""
    return _normalize(
        F.zip_with(votes, prior, lambda count, prob: count + strength * prob)
    )


def _normalize(values: Column) -> Column:
    def divide_by_sum(array: Column) -> Column:
        return F.aggregate(
            array,
            F.lit(0.0),
            _add,
            lambda total: F.transform(array, lambda value: value / total),
        )

    # Bind the array to a lambda variable so it is evaluated only once.
    return F.transform(F.array(values), divide_by_sum)[0]


def _add(a: Column, b: Column) -> Column:
    return a + b


def _subtract_clamped(a: Column, b: Column) -> Column:
    return F.greatest(a - b, F.lit(0.0))


def _multiply(a: Column, b: Column) -> Column:
    return a * b
