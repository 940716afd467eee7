"""A URL filter backed by an inverted index of rules, keyed by their rarest literal token.

A token is a run of ASCII letters and digits. Each rule is indexed by whichever of its whole tokens
appears in the fewest URLs. An equi-join on a URL's tokens finds the candidate rules, and regular
expressions are evaluated only for those candidates. As a result, the cost per URL is only slightly
higher with millions of rules than with ten.
"""

import string
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landloom.functions.values import quoted
from landloom.llm.skew import aggregate_for_skew_join
from landloom.llm.text import columns_except
from landloom.storage import prepare_lookup_table, create_small_dataframe

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_TOKEN = r"[A-Za-z0-9]+"
# A token next to a wildcard or at the unanchored end of a rule may be part of a longer token.
_WHOLE_TOKEN = r"(?<![A-Za-z0-9*])[A-Za-z0-9]++(?!\*|\z)"
_TOKEN_BOUNDARY = r"(?:(?<![A-Za-z0-9])|(?![A-Za-z0-9]))"
# Added to every URL's tokens; the index key for rules without a whole token.
_CATCH_ALL_TOKEN = ""

# Keywords that flag a host as gambling, pornography, spam or tracking.
BLOCKED_HOST_WORDS = (
    "ads adult bets betting casino malware phishing pills poker porn spam viagra warez xxx"
).split()


class Rule(NamedTuple):
    """Matches URLs on `host` or its subdomains whose path starts with `path`.

    In both patterns, `*` is a wildcard and `^` is a token boundary. Among matching rules, the
    highest `priority` wins, then the longest rule, then a block, then the last in code point order.
    """

    host: str
    path: str
    verdict: str
    priority: int = 0


BLOCKED_HOST_RULES = tuple(
    Rule(f"*^{word}^*", "", "block", -1) for word in BLOCKED_HOST_WORDS
)


def create_rules_df(spark: SparkSession, rules: Iterable[Rule]) -> DataFrame:
    """Create a DataFrame from a few rules. Large lists are read from files with the same schema."""
    schema = "host string, path string, verdict string, priority int"
    return create_small_dataframe(spark, [rule._asdict() for rule in rules], schema)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _tokens(text: Column | str, pattern: str) -> Column:
    return F.array_union(
        F.regexp_extract_all(text, F.lit(pattern), 0), F.array(F.lit(_CATCH_ALL_TOKEN))
    )


def _as_regex(pattern: Column, wildcard: str) -> Column:
    escaped = F.regexp_replace(pattern, r"[\p{Punct}&&[^*^]]", r"\\$0")
    return F.replace(
        F.replace(escaped, F.lit("^"), F.lit(_TOKEN_BOUNDARY)),
        F.lit("*"),
        F.lit(wildcard),
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return each distinct rule with its `regex` and its least frequent `token` in `url_tokens`."""
    host = _ascii_lower(F.coalesce("host", F.lit("*")))
    path = F.coalesce("path", F.lit(""))
    regex = F.concat(
        F.lit(r"(?s)\A(?:[^/]*\.)?"),
        _as_regex(host, "[^/]*"),
        F.lit(r"(?=/|\z)"),
        _as_regex(path, ".*"),
    )
    rule_tokens = rules.filter("verdict IS NOT NULL").select(
        F.concat(host, path).alias("rule"),
        "verdict",
        F.coalesce("priority", F.lit(0)).alias("priority"),
        regex.alias("regex"),
        F.explode(_tokens(F.concat_ws("/", host, path), _WHOLE_TOKEN)).alias("token"),
    )
    token_lookup = prepare_lookup_table(rule_tokens.select("token").distinct())
    token_counts = aggregate_for_skew_join(
        url_tokens.join(token_lookup, "token"), "token", F.count("*").alias("uses")
    )
    sort_key = F.struct(
        F.col("token") == _CATCH_ALL_TOKEN,
        F.zeroifnull("uses"),
        -F.length("token"),
        "token",
    )
    return (
        rule_tokens.join(token_counts, "token", "left")
        .groupBy("rule", "verdict", "priority", "regex")
        .agg(F.min_by("token", sort_key).alias("token"))
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add the `host`, `path`, best matching `rule`, `priority` and `verdict` for each `url`.

    The host follows the first `://` and is ASCII-lowercased; the path ends at `?` or `#`. Both are
    empty if the URL is null or has no `://`. If no rule matches, `rule` is null and the verdict is
    `default`. URLs are never truncated, and duplicate rows get the same verdict. Input columns are
    preserved unless they share a name with an added column. Either DataFrame may be empty. A rule
    with a null host matches every host, and a rule with a null verdict is ignored.
    """
    url = F.coalesce("url", F.lit(""))
    output_cols = ["host", "path", "rule", "priority", "verdict"]
    parsed = pages.select(
        F.struct(*map(quoted, columns_except(pages, output_cols))).alias("row"),
        _ascii_lower(F.regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
    ).withColumn("address", F.concat("host", "path"))

    url_tokens = parsed.select(
        "address", F.explode(_tokens("address", _TOKEN)).alias("token")
    )
    candidates = url_tokens.join(
        prepare_lookup_table(index_rules(rules, url_tokens)), "token"
    )
    matches = candidates.filter(F.regexp_like("address", "regex"))
    best_match = F.expr(
        "max(struct(priority, length(rule), verdict = 'block', rule, verdict)) AS best"
    )
    joined = parsed.join(
        aggregate_for_skew_join(matches, "address", best_match), "address", "left"
    )
    verdict = F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    return joined.select("row.*", "host", "path", "best.rule", "best.priority", verdict)
