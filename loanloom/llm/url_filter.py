"""Shuffle-free URL filtering with all rules compiled into one bit-parallel glob automaton."""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    translate,
)

from loanloom.llm.kernels.canonical_urls import TO_LOWER_CASE, canonicalise_urls
from loanloom.llm.kernels.glob_automaton import MAX_STATES, GlobAutomaton
from loanloom.llm.tasks import prepare_workers

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """Rule matching URLs on ``host`` or its subdomains whose path starts with ``path``.

    Both support the wildcards ``*`` (any characters) and ``?`` (one character). A wildcard in the
    host never matches part of the path.
    """

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK) or "#" in self.name:
            raise ValueError(f"a rule allows or blocks, and holds no '#': {self}")

    @classmethod
    def parse(cls, line: str) -> "UrlRule":
        """Parse a rule from a line such as ``block example.org/drafts/``."""
        if len(fields := line.split()) != 2:
            raise ValueError(f"a rule is a verdict and a pattern: {line!r}")
        host, slash, path = fields[1].partition("/")
        return cls(fields[0], host or "*", slash + path)

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def pattern(self) -> str:
        """The glob pattern to match against URLs formatted as ``.<host>#<path>``."""
        return f"*.{self.host.translate(TO_LOWER_CASE)}#{self.path}*"


# Gambling, adult, pharmacy, spam and advertising hosts, and paths with no prose content.
_BLOCKED_HOSTS = (
    "*casino* *-bets.* *porn* adult-* xxx *-pills.* *viagra* spam-* ads.* ads-*"
)
_BLOCKED_PATHS = "/wp-admin/ /wp-login.php /cgi-bin/ */checkout/"

BLOCKLIST_RULES = (
    *(UrlRule(BLOCK, host) for host in _BLOCKED_HOSTS.split()),
    *(UrlRule(BLOCK, "*", path) for path in _BLOCKED_PATHS.split()),
)


def read_rules(spark: SparkSession, path: str) -> list[UrlRule]:
    """Read one rule per line from a text file, skipping blank lines and ``#`` comments."""
    lines = spark.read.text(path).select(
        regexp_replace("value", r"(^|\s)#.*", "").alias("rule")
    )
    rule_rows = lines.filter(col("rule").rlike(r"\S")).take(MAX_STATES + 1)
    if len(rule_rows) > MAX_STATES:
        raise ValueError(f"{path} holds more rules than an automaton has states")
    return [UrlRule.parse(row.rule) for row in rule_rows]


def apply_url_rules(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    fallback_rules: Sequence[UrlRule] = BLOCKLIST_RULES,
    default: str = ALLOW,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``fallback_rule`` based on ``url``.

    The host follows the first ``://`` and has its ASCII letters lowercased. The path ends before
    ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. The longest match in
    ``rules`` sets the verdict and is recorded in ``rule``. Ties are broken in favour of block
    rules, then alphabetically.

    If no rule matches, the URL is canonicalised so that userinfo, ports, escapes and ``..`` cannot
    bypass a rule. It is then matched against ``rules`` followed by ``fallback_rules``, and any
    match is recorded in ``fallback_rule``. Otherwise, the verdict is ``default``.

    URLs are never truncated. Rows are evaluated independently and none are dropped. Empty input
    yields empty output. Existing columns with the five output names are replaced.
    """

    def sort_by_precedence(tier: Sequence[UrlRule]) -> list[UrlRule]:
        return sorted(
            tier, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
        )

    primary = sort_by_precedence(rules)
    fallback = sort_by_precedence(fallback_rules)
    outcomes = [(None, default, None)]
    outcomes += [(rule.name, rule.verdict, None) for rule in primary]
    outcomes += [(None, rule.verdict, rule.name) for rule in primary + fallback]
    field_names = ("rule", "verdict", "fallback_rule")
    outcomes = pa.array(outcomes, pa.struct(dict.fromkeys(field_names, pa.string())))
    automaton = GlobAutomaton([rule.pattern for rule in primary + fallback])
    prepare_workers(pages.sparkSession)
    broadcast_rules = pages.sparkSession.sparkContext.broadcast(
        (automaton, outcomes, len(primary))
    )

    @arrow_udf("rule string, verdict string, fallback_rule string")
    def evaluate_rules(urls: pa.Array) -> pa.Array:
        matcher, outcome_lookup, n_primary = broadcast_rules.value
        raw_match = matcher.first_match(urls) + 1
        canonical_match, (rows, canonical_urls) = raw_match.copy(), canonicalise_urls(
            urls
        )
        canonical_match[rows] = matcher.first_match(canonical_urls) + 1
        conditions = [(raw_match > 0) & (raw_match <= n_primary), canonical_match > 0]
        return outcome_lookup.take(
            np.select(conditions, [raw_match, canonical_match + n_primary])
        )

    url = coalesce(col("url").cast("string"), lit(""))
    host, path = (
        regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    outcome = evaluate_rules(concat(lit("."), "host", lit("#"), "path"))
    parsed = pages.withColumns({"host": host, "path": path})
    return parsed.withColumns({name: outcome[name] for name in field_names})
