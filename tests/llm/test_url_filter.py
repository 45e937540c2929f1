"""Tests for the glob automaton against regular expressions, and for rule precedence on synthetic URLs."""

from __future__ import annotations

import re

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.samples import get_executed_plan, deterministic_settings
from textgate.llm.queries import SITE_RULES, SPAM_RULES
from textgate.llm.url_filter import (
    ALLOW,
    BLOCK,
    GlobAutomaton,
    UrlRule,
    with_url_verdicts,
)
from textgate.sources.tables import create_literal_table


def run_url_filter(spark, urls, rules=SITE_RULES + SPAM_RULES, **options):
    pages_df = create_literal_table(spark, [(url,) for url in urls], "url string")
    conflicting_columns_df = pages_df.withColumns(
        {name: lit(1) for name in ("HOST", "path", "rule")}
    )
    verdicts_df = with_url_verdicts(conflicting_columns_df, rules, **options)
    assert "Exchange" not in get_executed_plan(verdicts_df)
    return verdicts_df.select("host", "path", "rule", "verdict").collect()


@deterministic_settings
@given(
    st.lists(st.text("abé#*?", max_size=8), max_size=40),
    st.lists(st.text("abé🙂#\n", max_size=8), min_size=1),
)
def test_automaton_returns_first_matching_glob(globs, texts):
    wildcards = {"*": "[^#]*", "?": "[^#]"}
    patterns = ["".join(wildcards.get(char, char) for char in glob) for glob in globs]
    expected = [
        next(
            (i for i, pattern in enumerate(patterns) if re.fullmatch(pattern, text)), -1
        )
        for text in texts
    ]
    assert GlobAutomaton(globs).first_match(pa.array(texts)).tolist() == expected


def test_large_automaton_carries_state_bits_across_word_boundaries():
    automaton = GlobAutomaton([f"*.site{i}.test#*" for i in range(3000)])
    urls = pa.array([f".www.site{i}.test#/" for i in range(0, 3500, 7)])
    expected = [i if i < 3000 else -1 for i in range(0, 3500, 7)]
    assert automaton.first_match(urls).tolist() == expected


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://A.Example.ORG/es/1?x=/": (
            "a.example.org",
            "/es/1",
            "example.org/es/",
            BLOCK,
        ),
        "http://example.org/en/12#a": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            BLOCK,
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", ALLOW),
        "http://example.org": ("example.org", "", None, ALLOW),
        "http://x.net/a.com/de/": ("x.net", "/a.com/de/", None, ALLOW),
        "http://É.com/de/": ("É.com", "/de/", "com/de/", BLOCK),
        "http://casino.com/fr/": ("casino.com", "/fr/", "com/fr/", ALLOW),
        "http://my-casino.com/en/": ("my-casino.com", "/en/", "*casino*", BLOCK),
        "http://x.net/casino": ("x.net", "/casino", None, ALLOW),
        "x://com/de/" + "a" * 20_000: ("com", "/de/" + "a" * 20_000, "com/de/", BLOCK),
        "example.org/es/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    assert run_url_filter(spark, [*cases] * 2) == [*cases.values()] * 2


def test_ports_and_credentials_do_not_bypass_rules(spark):
    urls = ["http://ok.net@shop.com.:8080/de/"]
    assert run_url_filter(spark, urls) == [("shop.com", "/de/", "com/de/", BLOCK)]
    assert run_url_filter(spark, urls, bare_hosts=False) == [
        ("ok.net@shop.com.:8080", "/de/", None, ALLOW)
    ]


def test_block_wins_ties_and_unmatched_urls_use_default(spark):
    tied_rules = [UrlRule(ALLOW, "a.test", "/?"), UrlRule(BLOCK, "?.test", "/b")]
    assert run_url_filter(spark, ["http://a.test/b"], tied_rules)[0].verdict == BLOCK
    assert run_url_filter(spark, ["http://a.test/b"], [], default=BLOCK) == [
        ("a.test", "/b", None, BLOCK)
    ]
    assert run_url_filter(spark, []) == []


def test_rule_rejects_unknown_verdict():
    with pytest.raises(ValueError):
        UrlRule("maybe", "example.org")
