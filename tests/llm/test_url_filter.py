"""Tests for URL filtering against brute-force rule matching."""

import re
from collections import Counter
from itertools import product

from pyspark.sql import functions as F

from landloom.llm import queries
from landloom.llm.url_filter import (
    BLOCKED_HOST_RULES,
    Rule,
    index_rules,
    apply_url_rules,
    create_rules_df,
)
from tests.llm.corpus import table

SCHEMA = "page_id long, url string"


def classify_url(url):
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = match.groups() if match else ("", "")
    host = re.sub("[A-Z]", lambda letter: letter[0].lower(), host)
    matching_rules = [
        (len(rule.host + rule.path), rule.host + rule.path, rule.verdict)
        for rule in queries.SITE_RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    return host, path, *max(matching_rules, default=(0, None, "allow"))[1:]


def test_longest_matching_rule_takes_precedence(spark):
    hosts = [
        "example.org",
        "A.EXAMPLE.ORG",
        "myexample.org",
        "org",
        "xorg",
        "É.com",
        "org:80",
        "",
    ]
    paths = [
        "",
        "/",
        "/es",
        "/es/",
        "/ES/",
        "/en/1",
        "/en/12?q#f",
        "/de/\n",
        "/fr/x",
        "?/es/",
    ]
    urls = [f"https://{host}{path}" for host, path in product(hosts, paths)]
    urls += [None, "", "example.org/es/", "a://b.net/c://example.org/es/"]
    urls += ["x://org/" + "a" * 70_000]
    rows = [*enumerate(urls), (1, urls[1]), (None, urls[3])]
    result = apply_url_rules(
        table(spark, rows, SCHEMA), create_rules_df(spark, queries.SITE_RULES)
    )
    assert result.first().row == "mine" and "Verdict" not in result.columns
    result = result.select("page_id", "host", "path", "rule", "verdict").collect()
    assert Counter(map(tuple, result)) == Counter(
        (n, *classify_url(url)) for n, url in rows
    )


def test_patterns_priorities_and_ties(spark):
    rules = [
        *BLOCKED_HOST_RULES,
        Rule("casino.test", "", "allow"),
        Rule(None, "/*.exe^", "block"),
    ]
    rules += [
        Rule("tie.test", "/", "allow"),
        Rule("tie.test", "/", "block"),
        Rule("*", "", None),
    ]
    rules += [Rule("*zz*", "", "block"), Rule("plus.test", "/a+(b)", "block")]
    expected = {
        "http://best-casino.example/": "block",
        "http://roads.example/casino": "unknown",
        "http://casino.test": "allow",
        "http://a.example/b/c.exe": "block",
        "http://a.example/b/c.exercise": "unknown",
        "http://tie.test/": "block",
        "http://pizza.example/": "block",
        "http://plus.test/a+(b)c": "block",
        "http://plus.test/aab": "unknown",
    }
    pages = table(spark, enumerate(expected), SCHEMA)
    result = apply_url_rules(pages, create_rules_df(spark, rules), default="unknown")
    assert dict(result["url", "verdict"].collect()) == expected


def test_rule_is_indexed_by_its_rarest_complete_token(spark):
    tokens = spark.range(1).select(
        F.explode(F.lit(["example", "example", "org", "org", "en"]))
    )
    rules = [Rule("example.org", "/en/1", "block"), Rule("*x*", "", "block")]
    index = index_rules(create_rules_df(spark, rules), tokens.toDF("token"))
    assert dict(index["rule", "token"].collect()) == {
        "example.org/en/1": "en",
        "*x*": "",
    }


def test_empty_tables(spark):
    pages = table(spark, [(1, "http://a.org/")], SCHEMA)
    assert apply_url_rules(pages, create_rules_df(spark, [])).first().verdict == "allow"
    assert (
        apply_url_rules(
            pages.limit(0), create_rules_df(spark, queries.SITE_RULES)
        ).count()
        == 0
    )


def test_query_matches_reference_on_sample_pages(spark, plain_inputs):
    urls = dict(
        queries.read_table(spark, plain_inputs, "pages")["page_id", "url"].collect()
    )
    result = queries.url_verdicts(spark, plain_inputs).collect()
    assert len(result) == len(urls)
    for row in result:
        *parts, verdict = classify_url(urls[row.page_id])
        assert [row.host, row.path, row.rule] == parts and (
            not row.rule or row.verdict == verdict
        )
