"""Rule-based document quality filtering using only built-in Spark SQL functions.

Texts are scanned once to build a metrics table with each document's metrics and a bitmask of its
failed rules. Policies are masks over these bits, so evaluating a new policy or measuring a rule's
impact only needs bitwise operations on the metrics table and never rescans the text.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landloom.functions.names import get_option
from landloom.functions.values import quoted
from landloom.llm.text import WORD, split_words

REPEAT_WINDOW = 5

# Failure condition for each rule. A rule's position determines its bit in stored metrics tables,
# so new rules must be appended.
RULES = {
    "few_words": "n_words < 10",
    "repeated_passages": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "100 * n_symbols > 25 * n_words",
    "repeated_lines": "n_dup_lines >= 3 AND 100 * n_dup_lines > 50 * n_lines",
    "shouting": "100 * n_capitals > 60 * n_letters",
    "few_letters": "100 * n_letters < 40 * word_chars",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 20 * n_words",
    "small_vocabulary": "n_distinct_words * n_distinct_words < n_words",
}
RULE_BITS = {name: 1 << index for index, name in enumerate(RULES)}


def build_rule_mask(rules: Iterable[str]) -> int:
    """Return the bitmask for the named rules."""
    return sum(get_option(RULE_BITS, name, "quality rule") for name in set(rules))


@dataclass(frozen=True)
class QualityPolicy:
    """Rejects documents that fail any `fatal` rule or more than `tolerated` `minor` rules."""

    fatal: tuple[str, ...]
    minor: tuple[str, ...] = ()
    tolerated: int = 1

    def keeps(self, failed_rules: Column) -> Column:
        """Return a boolean column that is true where the failure bitmask passes this policy."""
        passes_fatal_rules = failed_rules.bitwiseAND(build_rule_mask(self.fatal)) == 0
        minor_failures = F.bit_count(
            failed_rules.bitwiseAND(build_rule_mask(self.minor))
        )
        return passes_fatal_rules & (minor_failures <= self.tolerated)


# Published versions are immutable so that a corpus can always be rebuilt from its metrics table.
POLICIES = {
    "v1": QualityPolicy(fatal=("few_words", "repeated_passages")),
    "v2": QualityPolicy(
        fatal=(
            "few_words",
            "repeated_passages",
            "many_symbols",
            "shouting",
            "few_letters",
        ),
        minor=("repeated_lines", "odd_word_length", "small_vocabulary"),
    ),
}
BASE_POLICY = POLICIES["v1"]
CURRENT_POLICY = POLICIES["v2"]


def _given(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `func`, which may reuse it freely, even in loops."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _find_duplicate_starts(entries: Column) -> Column:
    """Return the sorted `start` offsets of all entries with a duplicate `key`."""

    def find_in_sorted(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            before = F.get(sorted_entries, index - 1)
            after = F.get(sorted_entries, index + 1)
            return (entry["key"] == before["key"]) | (entry["key"] == after["key"])

        return F.sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    return _given(F.sort_array(entries), find_in_sorted)


def _count_covered_words(starts: Column) -> Column:
    def count_newly_covered(start: Column, index: Column) -> Column:
        return F.least(start - F.get(starts, index - 1), F.lit(REPEAT_WINDOW))

    return F.aggregate(
        F.transform(starts, count_newly_covered), F.lit(0), lambda acc, n: acc + n
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once in the text.

    N-grams are compared by hash first; only those with duplicate hashes are verified as strings.
    Trailing n-grams are each truncated to a different length, so they never match another n-gram.
    """

    def make_entry(key: Column, start: Column) -> Column:
        return F.struct(key.alias("key"), start.alias("start"))

    def ngram_at(start: Column) -> list[Column]:
        return [F.get(words, start + offset) for offset in range(REPEAT_WINDOW)]

    def count_from_hashes(hashes: Column) -> Column:
        candidates = _find_duplicate_starts(F.transform(hashes, make_entry))
        ngrams = F.transform(
            candidates, lambda n: make_entry(F.concat_ws(" ", *ngram_at(n)), n)
        )
        covered = _given(_find_duplicate_starts(ngrams), _count_covered_words)
        return F.when(_count_duplicates(hashes) > 0, covered).otherwise(0)

    return _given(
        F.transform(words, lambda _, start: F.xxhash64(*ngram_at(start))),
        count_from_hashes,
    )


def _compute_text_metrics(text: Column) -> Column:
    text = F.coalesce(text, F.lit(""))

    def length_without(pattern: str) -> Column:
        return F.length(F.regexp_replace(text, pattern, ""))

    def build_metrics(words: Column, lines: Column, length: Column) -> Column:
        metrics = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": length - length_without(r"[#*$%&|<>]+"),
            "n_dup_lines": _count_duplicates(lines),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_distinct_words": F.size(F.array_distinct(words)),
            "n_letters": length_without(r"[^\p{L}\p{M}]+"),
            "n_capitals": length - length_without(r"\p{Lu}+"),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in metrics.items())
        )

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    parts = F.struct(
        split_words(text).alias("words"),
        lines.alias("lines"),
        F.length(text).alias("n"),
    )
    return _given(
        parts, lambda part: build_metrics(part["words"], part["lines"], part["n"])
    )


def _with_quality_metrics(documents: DataFrame, passthrough: Column) -> DataFrame:
    # The generator blocks predicate pushdown, so downstream filters do not recompute the metrics.
    metrics = documents.select(
        passthrough, F.inline(F.array(_compute_text_metrics(F.col("text"))))
    )
    bitmask_sql = " | ".join(
        f"if({RULES[name]}, {bit}L, 0L)" for name, bit in RULE_BITS.items()
    )
    return metrics.withColumn("failed_rules", F.expr(bitmask_sql))


def compute_quality_metrics(documents: DataFrame) -> DataFrame:
    """Return each row's `doc_id`, quality metrics and `failed_rules` bitmask.

    Null or empty texts get 0 for every metric and fail `few_words`. Long texts are not truncated.
    A metric exactly at a rule's threshold passes. Rows are evaluated independently, so duplicate
    rows and null ids are preserved. Other columns are ignored, and empty input returns an empty
    result. No shuffle is required.
    """
    return _with_quality_metrics(documents, F.col("doc_id"))


def apply_policy(
    metrics: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Add a `kept` flag and a `reasons` array of all failed rule names to a metrics table."""
    failed = F.col("failed_rules")
    names = [
        F.when(failed.bitwiseAND(bit) != 0, name) for name, bit in RULE_BITS.items()
    ]
    return metrics.withColumns(
        {"kept": policy.keeps(failed), "reasons": F.array_compact(F.array(*names))}
    )


def filter_by_policy(
    documents: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Return the rows that pass a policy, preserving all input columns regardless of name."""
    row = F.struct(*map(quoted, documents.columns)).alias("row")
    return (
        _with_quality_metrics(documents, row)
        .filter(policy.keeps(F.col("failed_rules")))
        .select("row.*")
    )


def _count_by_condition(
    metrics: DataFrame, key: str, cases: dict[str, dict[str, Column]]
) -> DataFrame:
    """For each case, count the documents and words that meet each of its conditions."""
    counts_by_mask = metrics.groupBy("failed_rules").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    entries = [
        F.struct(
            F.lit(case).alias(key),
            *(cond.alias(name) for name, cond in conditions.items()),
        )
        for case, conditions in cases.items()
    ]
    totals = [
        F.expr(f"sum(if({name}, {unit}, 0)) AS {name}_{unit}")
        for name in next(iter(cases.values()))
        for unit in ("documents", "words")
    ]
    return (
        counts_by_mask.select("*", F.inline(F.array(*entries)))
        .groupBy(key)
        .agg(*totals)
    )


def rule_ablations(
    metrics: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Count the documents and words `failing` each rule and those `regained` by disabling it."""
    failed = F.col("failed_rules")
    cases = {
        name: {
            "failing": failed.bitwiseAND(bit) != 0,
            "regained": policy.keeps(failed.bitwiseAND(~bit)) & ~policy.keeps(failed),
        }
        for name, bit in RULE_BITS.items()
    }
    return _count_by_condition(metrics, "rule", cases)


def compare_policies(
    metrics: DataFrame, policies: dict[str, QualityPolicy] | None = None
) -> DataFrame:
    """Count the documents and words `kept` and `rejected` by each policy version."""
    predicates = {
        version: policy.keeps(F.col("failed_rules"))
        for version, policy in (policies or POLICIES).items()
    }
    cases = {
        version: {"kept": passes, "rejected": ~passes}
        for version, passes in predicates.items()
    }
    return _count_by_condition(metrics, "policy", cases)
