from fnmatch import fnmatchcase

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loanloom.llm import queries
from loanloom.llm.kernels.canonical_urls import (
    canonicalise_host,
    canonicalise_path,
    canonicalise_urls,
)
from loanloom.llm.kernels.glob_automaton import MAX_STATES, GlobAutomaton
from loanloom.llm.url_filter import UrlRule, apply_url_rules
from tests.llm import corpus
from tests.support import assert_same_rows, physical_plan, make_df

URL_CASES = {
    "https://WWW.Example.ORG/es/a?x=/#y": (
        "www.example.org",
        "/es/a",
        "example.org/es/",
        "block",
    ),
    "http://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
    "http://casino.org/": ("casino.org", "/", "org/", "allow"),
    "http://casino.net/": ("casino.net", "/", None, "block"),
    "http://a.net/casino.com/de/": ("a.net", "/casino.com/de/", None, "allow"),
    "http://com/de/\n": ("com", "/de/\n", "com/de/", "block"),
    "http://example.org?to=http://a.com/de/": ("example.org", "", None, "allow"),
    "://É.com/de/" + "x" * 50_000: ("É.com", "/de/" + "x" * 50_000, "com/de/", "block"),
    "example.com/de/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


@settings(max_examples=300, database=None, deadline=None)
@given(
    st.lists(st.text("ab*?é東", max_size=9), max_size=40),
    st.lists(st.text("abé東\n", max_size=8), max_size=20),
)
def test_automaton_agrees_with_fnmatch(patterns, strings):
    expected = [
        next(
            (i for i, pattern in enumerate(patterns) if fnmatchcase(text, pattern)), -1
        )
        for text in strings
    ]
    assert (
        GlobAutomaton(patterns).first_match(pa.array(strings, pa.string())).tolist()
        == expected
    )


def test_automaton_handles_many_patterns_and_long_patterns():
    patterns = [f"*.site{i}.com" for i in range(3000)] + ["ab" * 100 + "*"]
    strings = [f"www.site{i}.com" for i in range(0, 3001, 10)] + ["ab" * 101, "ab" * 99]
    matches = GlobAutomaton(patterns).first_match(pa.array(strings))
    assert matches.tolist() == [*range(0, 3000, 10), -1, 3000, -1]


def test_rejects_too_many_states_and_invalid_verdict():
    with pytest.raises(ValueError, match="states"):
        GlobAutomaton(["x" * MAX_STATES])
    with pytest.raises(ValueError):
        UrlRule("maybe", "org")


def test_handles_edge_case_urls_duplicate_rows_and_column_collisions(spark):
    rows = [(url, 1, 2, 3) for url in [*URL_CASES, *URL_CASES]]
    pages = make_df(spark, "url string, host int, rule int, verdict int", rows)
    result = apply_url_rules(pages, queries.CRAWL_RULES).select(
        "host", "path", "rule", "verdict"
    )
    assert list(map(tuple, result.collect())) == [*URL_CASES.values()] * 2
    assert apply_url_rules(pages.filter("false"), []).isEmpty()


def test_non_canonical_urls_do_not_bypass_rules(spark):
    # The usernames and password are dummy test values.
    expected = {
        "http://example.org:8080/es/a": ("block", "example.org/es/"),
        "http://example.org./es/a": ("block", "example.org/es/"),
        "http://a.com/en/../%64e//x": ("block", "com/de/"),
        "http://a.com/x/%2e%2E/de/.": ("block", "com/de/"),
        "http://ann:word@a.xxx:/": ("block", "xxx"),
        "http://ＣＡＳＩＮＯ.net": ("block", "*casino*"),
        "http://a.net//wp-admin/": ("block", "*/wp-admin/"),
        "http://casino@a.net/": ("allow", None),
        "http://a.net/wp-admin/../news": ("allow", None),
        "http://a.com/de%2Fx": ("allow", None),
        "http://a.com%23%2Fde%2F.net/": ("allow", None),
        "http://[::1]:80/": ("allow", None),
    }
    pages = make_df(spark, "url string", [[url] for url in expected])
    rows = apply_url_rules(pages, queries.CRAWL_RULES).filter("rule IS NULL").collect()
    assert {row.url: (row.verdict, row.fallback_rule) for row in rows} == expected


@settings(max_examples=500, database=None, deadline=None)
@given(
    st.text("a.:@%41Ａ", max_size=6), st.lists(st.text("a.%2e", max_size=3), max_size=4)
)
def test_canonicalisation_skips_only_already_canonical_urls(host, segments):
    path = "/".join(["", *segments])
    _, canonical = canonicalise_urls(pa.array([url := f".{host}#{path}"]))
    assert (canonical.to_pylist() or [url]) == [
        f".{canonicalise_host(host)}#{canonicalise_path(path)}"
    ]


def test_loads_rules_from_file(spark, tiny_dir, tmp_path):
    rules_path = tmp_path / "rules.txt"
    rules_path.write_text(
        "# only English pages\n\nblock *\n  allow /en/  # on any host\r\n"
    )
    rows = queries.page_verdicts(spark, tiny_dir, rules_file=str(rules_path)).collect()
    assert {(row.path.startswith("/en/"), row.rule, row.verdict) for row in rows} == {
        (True, "*/en/", "allow"),
        (False, "*", "block"),
    }
    with pytest.raises(ValueError, match="a verdict and a pattern"):
        UrlRule.parse("example.org")


def test_block_wins_ties_and_unmatched_urls_use_default(spark):
    rules = [UrlRule("allow", "a?c.org"), UrlRule("block", "ab*.org")]
    pages = make_df(
        spark, "url string", [["x://abc.org"], ["x://aéc.org"], ["x://ac.org"]]
    )
    result = apply_url_rules(pages, rules, fallback_rules=[], default="block")
    assert [row.verdict for row in result.collect()] == ["block", "allow", "block"]


def test_query_matches_reference_sql_and_prunes_html_column(spark, medium_dir):
    result = queries.page_verdicts(spark, medium_dir)
    plan = physical_plan(result)
    assert "Exchange" not in plan and "html" not in plan and plan.count("decide(") == 1
    rule_matches_df = result.selectExpr(
        *result.columns[:4], "if(rule IS NULL, NULL, verdict) AS verdict"
    )
    assert_same_rows(
        rule_matches_df,
        corpus.run_corpus_reference_query(medium_dir, "crawl_rule_matches"),
    )
