"""Tests for source mixing: target allocation, entropy-balanced sampling rates and rounding."""

from collections import Counter

import numpy as np
import pytest

from landloom.llm import mixing, queries
from landloom.llm.mixing import (
    apply_mix,
    allocate_capped_targets,
    plan_mix,
    round_rates,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, table, words

SCHEMA = "doc_id long, text string, source string"


def make_imbalanced_sources():
    rng = np.random.default_rng(0)
    source_specs = {"Z": (4, 20), "hot": (1200, 30), "é": (150, 90), None: (400, 50)}
    texts = [
        ("w " * int(size), source)
        for source, (count, mean) in source_specs.items()
        for size in rng.exponential(mean, count)
    ]
    return [(n, *row) for n, row in enumerate(texts)]


def test_excess_is_redistributed_until_no_target_exceeds_its_cap():
    targets = allocate_capped_targets(
        np.array([5.0, 2, 1, 0]), np.array([10.0, 50, 500, 500]), 100
    )
    assert targets.tolist() == [10, 50, 40, 0]
    assert allocate_capped_targets(np.ones(2), np.array([1.0, 2]), 100).tolist() == [
        1,
        2,
    ]


def test_entropy_balanced_rates_satisfy_all_constraints(spark):
    documents = table(spark, make_imbalanced_sources(), SCHEMA)
    plan = plan_mix(documents, queries.source_weights).orderBy("doc_id").toPandas()
    plan["expected"], plan["trait"] = plan.rate * plan["size"], np.log1p(plan["size"])
    by_source = plan.fillna({"source": "null"}).groupby("source")
    targets = by_source.target.first()
    sizes = by_source["size"].sum()
    assert targets["Z"] == 3 * sizes["Z"] and targets.sum() == pytest.approx(
        sizes.sum()
    )
    assert targets["null"] == pytest.approx(5 * targets["é"]) == 2.5 * targets["hot"]
    assert np.allclose(by_source.expected.sum(), targets, rtol=1e-5)
    assert np.allclose(by_source.taken.sum(), targets, rtol=0.005)
    assert (plan.taken <= 3 * plan["size"]).all()

    means = [
        np.average(plan.trait, weights=plan[weight]) for weight in ("size", "expected")
    ]
    uniform_mean = np.average(
        plan.trait, weights=plan["size"] * plan.target / plan.source_size
    )
    assert abs(means[1] - means[0]) < 0.05 * abs(uniform_mean - means[0])
    hot_plan = plan[plan.source == "hot"]
    assert abs(np.corrcoef(np.log(hot_plan.rate), hot_plan.trait)[0, 1]) > 0.9999

    repartitioned_plan = plan_mix(
        documents.repartition(5), queries.source_weights
    ).orderBy("doc_id")
    assert [row.copies for row in repartitioned_plan.collect()] == plan.copies.tolist()


def test_edge_case_rows_are_planned_and_upsampled(spark):
    rows = [(n, text, "odd") for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (7, "a b", None),
        (7, "a b", None),
        (None, "w " * 30_000, "long"),
        (8, None, "void"),
    ]
    documents = table(spark, rows, SCHEMA)
    plan = plan_mix(
        documents, {"odd": 1, None: 1, "void": 1}, traits=["size", "double('nan')"]
    )
    sizes = Counter((doc_id, len(words(text))) for doc_id, text, _ in rows)
    assert Counter(plan["doc_id", "size"].collect()) == sizes
    mixed = apply_mix(documents, plan)
    assert mixed.columns == documents.columns
    assert Counter(row[:3] for row in mixed.collect()) == Counter(rows[:8] * 3)


def test_heavily_duplicated_row_is_spread_across_buckets_and_partitions(
    spark, monkeypatch
):
    def round_with_size_check(rates, sizes, draws):
        assert len(rates) < 100
        return np.floor(rates + draws).astype(np.int64)

    monkeypatch.setattr(mixing, "LOT_DOCUMENTS", 20)
    rows = [(None, "a b c", "hot")] * 1000 + [
        (n, "w " * (1 + n % 5), "rest") for n in range(2000)
    ]
    documents = table(spark, rows, SCHEMA)
    weights = {"hot": 1, "rest": 1}
    plan = plan_mix(documents, weights, traits=())
    hot_stats = plan.where("source = 'hot'").selectExpr(
        "count(*)", "sum(copies)", "max(copies)"
    )
    assert hot_stats.first() == (1000, 1500, 2)
    mixed = (
        apply_mix(documents, plan)
        .selectExpr("source", "spark_partition_id()")
        .collect()
    )
    partition_counts = Counter(
        partition_id for source, partition_id in mixed if source == "hot"
    )
    assert partition_counts.total() == 1500 and max(partition_counts.values()) < 500

    monkeypatch.setattr(mixing, "round_rates", round_with_size_check)
    assert plan_mix(documents, weights, traits=()).count() == len(rows)


def test_rate_is_uniform_per_source_without_covariates(spark):
    rows = [(n, "w " * (1 + n), "ab"[n % 2]) for n in range(40)]
    plan = plan_mix(
        table(spark, rows, SCHEMA), {"a": 3, "b": 1}, share=0.5, traits=()
    ).collect()
    assert all(
        row.rate == pytest.approx(row.target / row.source_size, abs=1e-5)
        for row in plan
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_handles_corpus_without_words(spark, rows):
    plan = plan_mix(table(spark, rows, SCHEMA), queries.source_weights)
    assert [row.taken for row in plan.collect()] == [0] * len(rows)


def test_rounding_is_unbiased_and_preserves_total_size():
    rng = np.random.default_rng(0)
    rates = np.tile([0.2, 1.7, 3.0], 1000)
    sizes = rng.integers(1, 200, 3000)
    copies = round_rates(rates, sizes, rng.random(3000))
    assert abs((copies - rates) @ sizes) <= 1
    assert copies.reshape(-1, 3).mean(axis=0) == pytest.approx(
        [0.2, 1.7, 3.0], abs=0.04
    )


def test_query_meets_targets_on_sample_corpus(spark, plain_inputs):
    totals = (
        queries.mix_sources(spark, plain_inputs)
        .groupBy("source_size", "target")
        .sum("taken")
    )
    assert all(
        actual == pytest.approx(target, rel=0.02)
        for _, target, actual in totals.collect()
    )
