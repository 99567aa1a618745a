"""Tests for toxicity scoring. All insults and their obfuscated forms are synthetic test data."""

import os
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyshelf.llm.queries import (
    is_held_out,
    read_corpus_table,
    toxicity_scores,
    training_labels,
)
from tallyshelf.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.odd_rows import EDGE_CASE_DOCUMENTS, make_text_table
from tests.support.compare import assert_rows, collect_rows


@pytest.fixture(scope="module")
def model(spark, corpus, corpus_dir):
    return fit_toxicity(corpus, training_labels(spark, corpus_dir))


def reconstruct_texts(model, *texts: str | None) -> list[str]:
    words = model.characters.restore(pa.array(texts, pa.string()))
    tokens = words.vocabulary.cast(pa.string()).take(words.uses).to_pylist()
    return [
        " ".join(tokens[start:stop])
        for start, stop in zip(words.bounds, words.bounds[1:])
    ]


@pytest.mark.parametrize(
    "written, meant",
    [
        ("The 1d10t is a l0$er.", "the idiot is a loser"),
        ("a p@th3t1c c1own", "a pathetic clown"),
        ("the i d i o t, the m.o.r.o.n", "the idiot the moron"),
        ("s-t-u-p-1-d l*o*s*e*r", "stupid loser"),
        ("pa7h3t!c 10ser", "pathetic loser"),
        ("the 1053 and 3.14", "the and"),
        ("stuuuuupid traaash!!!", "stupid trash"),
        ("st*pid and d!sgusting", "stupid and disgusting"),
        ("w 0 r t h l e s s", "worthless"),
        ("This, that (and the rest)!", "this that and the rest"),
        ("the-and it/is", "the and it is"),
        ("scum### moron$$$ loser***", "scum moron loser"),
    ],
)
def test_restores_obfuscated_words_and_preserves_plain_words(model, written, meant):
    assert reconstruct_texts(model, written) == [meant]


@settings(deadline=None)
@given(st.lists(st.none() | st.text() | st.text("ai1$ .é\n", max_size=30), min_size=1))
def test_text_reconstruction_is_independent_of_batching(model, texts):
    assert reconstruct_texts(model, *texts) == [
        reconstruct_texts(model, text)[0] for text in texts
    ]


def test_held_out_accuracy(spark):
    """Use sf0.1: the smaller corpus holds out only six toxic texts, too few to measure accuracy."""
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = read_corpus_table(spark, data_dir, "labels")
    held_out = (
        toxicity_scores(spark, data_dir)
        .where("held_out")
        .join(labels, "doc_id")
        .toPandas()
    )
    assert held_out.predicted[held_out.toxic == 1].mean() >= 0.9
    assert held_out.predicted[held_out.toxic == 0].mean() <= 0.005


def test_scores_are_independent_of_held_out_labels_and_partitioning(
    spark, tmp_path, corpus, corpus_dir, model
):
    labels = read_corpus_table(spark, corpus_dir, "labels")
    flipped_label = F.when(is_held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    labels.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    corpus.select("doc_id", "text").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    scores = toxicity_scores(spark, str(tmp_path)).drop("held_out")
    assert_rows(scores, collect_rows(score_toxicity(corpus, model)))


def test_obfuscated_and_plain_insults_have_equal_scores(spark, model):
    plain = "the idiot is a stupid clown"
    obfuscated = "the 1d10t is a s.t.u.p.i.d cloooown"
    documents = make_text_table(
        spark, [plain, obfuscated, "this is the rest of it", None, ""]
    )
    rows = score_toxicity(documents, model).orderBy("doc_id").collect()
    assert [row.predicted for row in rows] == [1, 1, 0, 0, 0]
    assert rows[0].score == rows[1].score and 0 < rows[3].score == rows[4].score


@pytest.fixture(scope="module")
def small_model(spark):
    """Fit a model on synthetic texts of filler syllables and at most one informative word each."""
    rng = random.Random(0)
    fillers = [
        prefix + suffix
        for prefix in ("ba", "ko", "mi", "tu", "le")
        for suffix in "nrstl"
    ]
    toxic = ["loser"] * 60 + ["blorvak"] * 3 + ["teapot " * 200]
    nontoxic = ["loses"] * 4 + [""] * 500
    texts = [" ".join([*rng.choices(fillers, k=8), word]) for word in toxic + nontoxic]
    label_rows = [(doc_id, int(doc_id < len(toxic))) for doc_id in range(len(texts))]
    labels = spark.createDataFrame(label_rows, "doc_id long, toxic int")
    return fit_toxicity(make_text_table(spark, texts), labels)


@pytest.mark.parametrize(
    "word, predicted",
    [
        pytest.param("loser", 1, id="a common insult"),
        pytest.param("losers", 1, id="an unseen form of it"),
        pytest.param("loses", 0, id="a harmless word that begins like it"),
        pytest.param("blorvak", 1, id="a rare insult"),
        pytest.param("teapot", 0, id="a word repeated in one mislabelled text"),
    ],
)
def test_model_distinguishes_toxic_from_nontoxic_words(
    spark, small_model, word, predicted
):
    scores = score_toxicity(
        make_text_table(spark, [f"ban {word} kor {word}"]), small_model
    )
    assert scores.first().predicted == predicted


def test_detects_toxicity_at_end_of_long_text(spark, model):
    texts = [
        "this is the rest of it " * 5000 + suffix
        for suffix in ("", "stupid idiot " * 20)
    ]
    assert_rows(
        drop_toxic(make_text_table(spark, texts), model).select("doc_id"), [(0,)]
    )


def test_fits_and_scores_edge_case_documents(spark, odd_documents):
    label_rows = [
        (9, 1),
        (9, 0),
        (None, 1),
        (7, None),
        (3, 1),
        (4, 0),
        (10, 0),
        (99, 1),
    ]
    labels = spark.createDataFrame(label_rows, "doc_id long, toxic int")
    model = fit_toxicity(odd_documents, labels, max_training_rows=4)
    scores = [row.score for row in score_toxicity(odd_documents, model).collect()]
    assert len(scores) == len(EDGE_CASE_DOCUMENTS) and all(
        0 < score < 1 for score in scores
    )
    assert_rows(
        drop_toxic(odd_documents, model, threshold=1), collect_rows(odd_documents)
    )


def test_model_fitted_on_empty_input_drops_no_rows(spark, no_documents, odd_documents):
    model = fit_toxicity(
        no_documents, no_documents.select("doc_id", F.lit(1).alias("toxic"))
    )
    assert score_toxicity(no_documents, model).count() == 0
    assert drop_toxic(odd_documents, model).count() == len(EDGE_CASE_DOCUMENTS)
