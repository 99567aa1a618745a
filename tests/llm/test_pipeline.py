import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyshelf.llm.queries import read_corpus_table
from tallyshelf.storage.scratch import materialize
from tallyshelf.storage.store import Store
from tests.llm.test_near_duplicates import reference_duplicate_groups
from tests.support.stops import Stopped, stop_at_commit


def ids_of(rows) -> set[int]:
    return {row.doc_id for row in rows.select("doc_id").collect()}


def test_each_stage_processes_full_output_of_previous_stage(spark, corpus, corpus_dir):
    results = [corpus]
    for name, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], corpus_dir), name))
    all_ids, known_lang_ids, nontoxic_ids, deduplicated_ids, mixed_ids, packed_ids = (
        map(ids_of, results)
    )
    assert all(result.dtypes == corpus.dtypes for result in results[:-1])
    assert (
        all_ids
        >= known_lang_ids
        > nontoxic_ids
        > deduplicated_ids
        > mixed_ids
        == packed_ids
    )
    assert len(known_lang_ids) >= 0.99 * len(all_ids)

    labels = read_corpus_table(spark, corpus_dir, "labels")
    negatives, positives = (
        ids_of(labels.filter(F.col("toxic") == label)) & known_lang_ids
        for label in (0, 1)
    )
    assert len(negatives & nontoxic_ids) >= 0.98 * len(negatives) and len(
        positives & nontoxic_ids
    ) <= 0.2 * len(positives)

    groups = reference_duplicate_groups(
        *zip(*results[2].select("doc_id", "text").collect()), 5, 80
    )
    assert deduplicated_ids == {
        doc_id for doc_id, _, _, is_canonical in groups if is_canonical
    }
    assert results[5].filter("start = 0").count() == results[4].count() > len(mixed_ids)


@pytest.mark.parametrize("table", ["odd_documents", "no_documents"])
def test_pipeline_resumes_after_interruption_on_edge_case_and_empty_corpora(
    spark, tmp_path, request, table
):
    documents = request.getfixturevalue(table).withColumn(
        "lang", F.when(F.col("doc_id") > 5, "en")
    )
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    documents.select("doc_id", F.lit(0).alias("toxic")).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    with stop_at_commit(2), pytest.raises(Stopped):
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    with pytest.raises(ValueError, match="holds stages of"):
        corpus_pipeline.run(spark, f"{tmp_path}/other", f"{tmp_path}/out")

    packed_ids = ids_of(corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out"))

    assert Store(spark, f"{tmp_path}/out").version == len(corpus_pipeline.STAGES)
    assert (7 in packed_ids) == (table == "odd_documents") and not packed_ids & {
        3,
        4,
        5,
        2**62,
    }
