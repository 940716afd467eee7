"""Tests for quality filtering, with metrics checked against a pure-Python reference."""

from collections import Counter

from landloom.llm import quality, queries
from tests.llm.corpus import EDGE_CASE_TEXTS, make_random_text, table, words

CLEAN_TEXT = make_random_text(1, 100)
# Synthetic low-quality texts, keyed by the rule each should fail.
LOW_QUALITY_TEXTS = {
    "few_words": make_random_text(2, 9),
    "repeated_passages": f"{CLEAN_TEXT} {CLEAN_TEXT}",
    "many_symbols": CLEAN_TEXT.replace(" ", "## "),
    "shouting": CLEAN_TEXT.upper(),
    "few_letters": make_random_text(3, 50, "0123456789"),
}


def measurements(text):
    tokens = words(text)
    ngrams = [tuple(tokens[n : n + 5]) for n in range(len(tokens) - 4)]
    counts = Counter(ngrams)
    covered = {
        n + k for n, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)
    }
    lines = [line for line in (text or "").split("\n") if words(line)]
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(covered),
    )


def test_metrics_match_reference_on_edge_case_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a a",
        "a a a a a a",
        "x\n \nx\n \nx\r\n<y>",
        make_random_text(4, 30_000),
    ]
    texts += [
        " ".join(make_random_text(seed, 12, "ab").replace(" ", ""))
        for seed in range(20)
    ]
    rows = [*enumerate(texts), (0, None), (None, "a b")]
    result = quality.compute_quality_metrics(table(spark, rows)).collect()
    assert Counter(row[:6] for row in result) == Counter(
        (n, *measurements(t)) for n, t in rows
    )


def test_query_matches_reference_on_sample_corpus(spark, plain_inputs):
    texts = dict(
        queries.read_table(spark, plain_inputs, "documents")["doc_id", "text"].collect()
    )
    result = queries.judge_quality(spark, plain_inputs).collect()
    assert len(result) == len(texts)
    for row in result:
        assert row[1:6] == measurements(texts[row.doc_id])
        assert row.base_failed == (
            row.n_words < 10 or 5 * row.n_repeat_words > row.n_words
        )
        assert not (row.kept and row.base_failed)


def test_policies_and_ablations_require_only_metrics(spark):
    texts = [
        *LOW_QUALITY_TEXTS.values(),
        CLEAN_TEXT,
        LOW_QUALITY_TEXTS["many_symbols"].upper(),
    ]
    metrics = quality.compute_quality_metrics(table(spark, enumerate(texts)))
    result = quality.apply_policy(metrics).orderBy("doc_id").collect()
    assert [row.reasons for row in result[:6]] == [
        *([name] for name in LOW_QUALITY_TEXTS),
        [],
    ]
    assert [row.doc_id for row in result if row.kept] == [5]

    ablations = {row.rule: row for row in quality.rule_ablations(metrics).collect()}
    uppercase_stats = ablations["shouting"]
    assert (uppercase_stats.failing_documents, uppercase_stats.regained_documents) == (
        2,
        1,
    )
    assert (
        uppercase_stats.regained_words == 100
        and ablations["repeated_lines"].failing_documents == 0
    )
    comparison = quality.compare_policies(metrics).select("policy", "kept_documents")
    assert dict(comparison.collect()) == {"v1": 5, "v2": 1}


def test_metric_at_threshold_passes(spark):
    passage = make_random_text(5, 5)
    texts = [
        f"{passage} {make_random_text(6, n_filler)} {passage}" for n_filler in (40, 39)
    ]
    filtered = quality.filter_by_policy(
        table(spark, enumerate([*texts, make_random_text(7, 10)]))
    )
    assert sorted(row.doc_id for row in filtered.collect()) == [0, 2]


def test_filter_preserves_columns_without_python_udfs_or_shuffles(spark):
    documents = table(spark, [(1, CLEAN_TEXT), (1, CLEAN_TEXT), (2, None)])
    filtered = quality.filter_by_policy(documents)
    assert filtered.collect() == documents.filter("doc_id = 1").collect()
    plan = filtered._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Python", "MapInArrow", "Exchange"))
    assert quality.filter_by_policy(table(spark, [])).count() == 0
