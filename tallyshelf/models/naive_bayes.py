"""Multinomial naive Bayes classification of short texts.

The model is a DataFrame with one row per observed (word, label) pair, so neither the vocabulary
nor the set of labels has to fit on one machine.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyshelf.functions.text import words
from tallyshelf.operators.relational import count_by, top_k
from tallyshelf.operators.skew import lookup_join
from tallyshelf.storage.scratch import materialize


def predict_label(
    df: DataFrame, text_col: str, label: Column, row_id: str = "id"
) -> DataFrame:
    """Train on rows with a non-null ``label`` and add a ``prediction`` to every row.

    Each text is assigned its most likely label. Out-of-vocabulary words are ignored, so a text with
    no known words falls back to the most common label. Each distinct text is scored once.
    """
    train_df = df.select(label.alias("label"), words(F.col(text_col)).alias("words"))
    # Append a null sentinel word to every row; its count gives the number of rows per label.
    with_null_word = F.concat(F.coalesce("words", F.array()), F.array(F.lit(None)))
    occurrences = train_df.dropna(subset="label").withColumn(
        "word", F.explode(with_null_word)
    )
    counts = materialize(
        count_by(occurrences, ["word", "label"], "uses"), "word-counts"
    )
    priors = counts.filter(F.col("word").isNull())
    most_common = top_k(priors, "uses", 1, tie_break="label").first()

    best_labels = _most_likely_labels(df.select(text_col).distinct(), text_col, counts)
    prediction = F.coalesce(
        "prediction", F.lit(most_common.label if most_common else None)
    )
    predicted = lookup_join(df, best_labels, [text_col], [row_id], "left")
    return predicted.select(*df.columns, prediction.alias("prediction"))


def _most_likely_labels(
    texts: DataFrame, text_col: str, counts: DataFrame
) -> DataFrame:
    """Return the most likely label for each text that contains a known word.

    With Laplace smoothing, P(word | label) = (count + 1) / (label word count + vocabulary size).
    Unobserved (word, label) pairs add zero to the log numerator, so they are never generated. The
    baseline score of a label that shares no words with a text depends only on the text's number of
    known words, so the best baseline is computed once per length.
    """
    word_counts = counts.dropna(subset="word")
    vocabulary = word_counts.select("word").distinct()
    is_word = F.col("word").isNotNull()
    denominator = (
        F.sum(F.when(is_word, F.col("uses")).otherwise(0)) + vocabulary.count()
    )
    label_stats = counts.groupBy("label").agg(
        F.log(F.sum(F.when(~is_word, F.col("uses")))).alias("log_prior"),
        F.log(denominator).alias("log_denominator"),
    )

    tokens = texts.withColumn("word", F.explode(words(F.col(text_col))))
    known_tokens = lookup_join(
        tokens, vocabulary, ["word"], [text_col], "left_semi"
    ).withColumn("known_words", F.count("*").over(Window.partitionBy(text_col)))
    known_tokens = materialize(known_tokens, "known-words")
    log_counts = word_counts.select("word", "label", F.log1p("uses").alias("log_uses"))
    candidates = (
        lookup_join(known_tokens, log_counts, ["word"], [text_col])
        .groupBy(text_col, "known_words", "label")
        .agg(F.sum("log_uses").alias("log_numerator"))
    )
    baseline_score = F.col("log_prior") - F.col("known_words") * F.col(
        "log_denominator"
    )

    def max_by_score(score: Column) -> Column:
        return F.max(F.struct(score.alias("score"), "label"))

    lengths = known_tokens.agg(F.collect_set("known_words")).scalar()
    best_baselines = (
        label_stats.withColumn("lengths", lengths)
        .withColumn("known_words", F.explode("lengths"))
        .groupBy("known_words")
        .agg(max_by_score(baseline_score).alias("stranger"))
    )
    best_matches = (
        lookup_join(candidates, label_stats, ["label"], [text_col])
        .groupBy(text_col, "known_words")
        .agg(max_by_score(baseline_score + F.col("log_numerator")).alias("sharing"))
    )
    joined = lookup_join(
        best_matches,
        materialize(best_baselines, "best-strangers"),
        ["known_words"],
        [text_col],
    )
    return joined.select(
        text_col, F.greatest("sharing", "stranger")["label"].alias("prediction")
    )
