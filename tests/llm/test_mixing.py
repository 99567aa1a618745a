import re
from collections import Counter

import numpy as np
import pytest

from tallyshelf.llm.mixing import (
    apply_mix,
    cycling_weights,
    run_flight_phase,
    named_weights,
    plan_mix,
)
from tallyshelf.llm.queries import source_mix
from tests.llm.odd_rows import EDGE_CASE_DOCUMENTS, make_document_table
from tests.support.compare import assert_rows, collect_rows


def reference_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, capped = {name: 1 + n % 3 for n, name in enumerate(names)}, {}
    while True:
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        budget = sum(sizes.values()) - sum(capped.values())
        targets = {
            name: budget * weight / sum(uncapped.values())
            for name, weight in uncapped.items()
        }
        if not (
            over_cap := [name for name in uncapped if targets[name] > 3 * sizes[name]]
        ):
            return targets | capped
        capped |= {name: 3.0 * sizes[name] for name in over_cap}


def assert_targets_are_met(plan: list, documents: list) -> None:
    sizes = Counter()
    for _, text, source in documents:
        sizes[source] += len(re.findall(r"[^ \t-\r]+", text or ""))
    assert len(plan) == len(documents)
    for source, target in reference_targets(sizes).items():
        rows = [row for row in plan if row.source == source]
        rate, max_size = target / max(sizes[source], 1), max(row.size for row in rows)
        assert all(row.source_size == sizes[source] for row in rows)
        assert all(row.target == pytest.approx(target) for row in rows)
        assert all(
            abs(row.copies - rate) < 1 and row.taken == row.copies * row.size
            for row in rows
        )
        assert abs(sum(row.taken for row in rows) - target) <= max_size / 2 + 1e-6
        assert abs(sum(row.copies for row in rows) - rate * len(rows)) < 2


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(0)
    num_runs = 4000
    num_rows = 12
    initial_probs = rng.random(num_rows)
    balancing_vars = np.column_stack(
        [np.ones(num_rows), [5, 5, 5, 0, 0, 0, *rng.integers(1, 999, 6)]]
    )
    probs = np.tile(initial_probs, num_runs)
    seeds = rng.integers(2**62, size=len(probs))
    blocks = np.repeat(np.arange(num_runs), num_rows)

    run_flight_phase(
        probs,
        np.tile(balancing_vars, (num_runs, 1)),
        blocks,
        seeds,
        spare=np.full(len(probs), 2),
    )

    probs = probs.reshape(num_runs, num_rows)
    assert np.allclose(probs @ balancing_vars, initial_probs @ balancing_vars)
    assert (((probs > 0) & (probs < 1)).sum(axis=1) <= 2).all()
    assert np.abs(probs.mean(axis=0) - initial_probs).max() < 0.03


def test_corpus_mix_meets_source_targets(spark, corpus, corpus_dir):
    documents = corpus.select("doc_id", "text", "source").collect()
    plan = source_mix(spark, corpus_dir).collect()
    assert_targets_are_met(plan, documents)
    for source, target in {(row.source, row.target) for row in plan}:
        sampled_size = sum(row.taken for row in plan if row.source == source)
        assert sampled_size == pytest.approx(target, rel=0.05)


@pytest.mark.usefixtures("salted_joins")
def test_multilevel_sampling_of_skewed_source_is_independent_of_partitioning(spark):
    sources = ["hot"] * 30 + ["Zebra", "ärger", "ärger", "😀", None, None, None, "￿"]
    rows = [(n, "word " * (n * 7 % 50), sources[n % len(sources)]) for n in range(600)]
    documents = make_document_table(spark, rows)
    weights = cycling_weights([1, 2, 3])
    plan = plan_mix(documents, weights, block_rows=16).collect()
    assert_targets_are_met(plan, rows)
    assert_rows(plan_mix(documents.repartition(5), weights, block_rows=16), plan)


def test_edge_case_documents_are_replicated_as_planned(odd_documents):
    weights = named_weights({"news": 1, "blog": 1, "books": 1, None: 1})
    plan = plan_mix(odd_documents, weights, share=2.0)
    plan_rows = plan.collect()
    assert len(plan_rows) == len(EDGE_CASE_DOCUMENTS)
    assert {(row.source, row.copies) for row in plan_rows if row.source != "books"} == {
        ("news", 3),
        ("blog", 3),
        (None, 0),
        ("", 0),
    }
    mixed_df = apply_mix(odd_documents, plan)
    assert mixed_df.columns == odd_documents.columns
    assert set(collect_rows(mixed_df)) <= set(collect_rows(odd_documents))
    expected = [(row.doc_id,) for row in plan_rows for _ in range(row.copies)]
    assert_rows(mixed_df.select("doc_id"), expected)


def test_empty_input_returns_no_rows(no_documents):
    assert (
        apply_mix(no_documents, plan_mix(no_documents, cycling_weights([1]))).count()
        == 0
    )
