"""Incremental secret scanning backed by a ledger of content-addressed blobs.

Each file version is identified by the SHA-256 of its text. The ledger records which rule versions
have scanned each blob, along with their findings. A run scans only the (blob, rule version) pairs
missing from the ledger, so a blob is scanned once however many paths reference it, and changing a
rule reruns only that rule.
"""

import hashlib
import math
import re
import uuid
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    col,
    collect_list,
    element_at,
    first,
    flatten,
    inline,
    lit,
    lower,
    sha2,
    sort_array,
    struct,
    transform,
    unhex,
    xxhash64,
)

from loanloom.llm.documents import TEXT, split_by_key_bitmap, text_or_empty
from loanloom.llm.kernels.arrays import decode_texts
from loanloom.llm.tasks import map_texts
from loanloom.storage.scratch import resolve_output_folder
from loanloom.storage.tables import materialize
from loanloom.storage.versioned import AppendTable

BLOB = "blob"

_LEDGER_SCHEMA = (
    f"{BLOB} binary, rule_versions array<string>, "
    "findings array<struct<rule_version: string, start: int, end: int>>"
)


def _shannon_entropy(value: str) -> float:
    probs = [count / len(value) for count in Counter(value).values()]
    return -sum(p * math.log2(p) for p in probs)


@dataclass(frozen=True)
class SecretRule:
    """A detection rule for one kind of secret.

    ``pattern`` must behave the same in RE2 and Python's ``re``, as simple patterns do. Matches are
    leftmost and non-overlapping. A match is dropped unless its ``value_group`` has at least
    ``least_length`` characters and ``least_entropy`` bits of entropy per character.
    """

    kind: str
    pattern: str
    value_group: int = 0
    least_length: int = 1
    least_entropy: float = 0.0

    @property
    def version(self) -> str:
        """A hash of the rule's fields, which changes whenever the rule does."""
        return hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:16]

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        for match in re.finditer(self.pattern, text, re.ASCII):
            value = match[self.value_group] or ""
            if (
                len(value) >= self.least_length
                and _shannon_entropy(value) >= self.least_entropy
            ):
                yield match.span()


# Assignments to credential-like names, cloud access key IDs, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        value_group=2,
        least_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Publicly documented key and token formats, and long high-entropy strings.
FORMAT_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"),
    SecretRule(
        "jwt", r"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"
    ),
    SecretRule(
        "prefixed_token",
        r"\b(?:gh[pousr]_|xox[abprs]-|[sr]k_live_|AIza)[A-Za-z0-9_-]{20,}",
    ),
    SecretRule("url_password", r"://[^\x00-\x20/:@]+:[^\x00-\x20/@]+@"),
    SecretRule("random", r"[A-Za-z0-9+/]{40,}={0,2}", least_entropy=4.5),
)

DEFAULT_RULES = BASE_RULES + FORMAT_RULES


def scan_for_secrets(
    file_versions: DataFrame,
    ledger_dir: str | None = None,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
) -> DataFrame:
    """Return every row of ``file_versions`` with ``text`` replaced by ``blob`` and ``findings``.

    Existing ``blob`` and ``findings`` columns are replaced; others, such as path and commit, pass
    through. Each finding has a ``kind`` and the full match's ``start`` and exclusive ``end`` in
    code points. Findings are sorted by start, then by rule order. Null text is treated as empty,
    texts are not truncated, duplicate rows each get the findings, and empty input gives empty
    output.

    Reuse ``ledger_dir`` across runs, but not concurrently. The ledger stores only the locations of
    secrets, never their values.
    """
    spark = file_versions.sparkSession
    rules_by_version = {rule.version: rule for rule in rules}
    ledger = AppendTable(spark, f"{resolve_output_folder(spark, ledger_dir)}/ledger")
    hashed_files = materialize(
        file_versions.withColumn(BLOB, _content_hash()).drop(TEXT, "findings")
    )
    pending = materialize(
        _find_unscanned_blobs(hashed_files, ledger, list(rules_by_version))
    )
    if not ledger.version or not pending.isEmpty():
        ledger.append(
            _scan(_get_pending_texts(file_versions, pending), rules_by_version),
            uuid.uuid4().hex,
        )
    # Materialize so that Spark can split a skewed join key when many paths share a blob.
    findings = materialize(_get_current_findings(ledger, rules_by_version))
    return hashed_files.join(findings, BLOB, "left").withColumns(
        {BLOB: lower(F.hex(BLOB)), "findings": coalesce("findings", array())}
    )


def _content_hash() -> Column:
    return unhex(sha2(text_or_empty(), 256))


def _string_array(values: Sequence[str]) -> Column:
    return array(*map(lit, values)).cast("array<string>")


def _find_unscanned_blobs(
    hashed_files: DataFrame, ledger: AppendTable, rule_versions: list[str]
) -> DataFrame:
    """Return each blob that needs scanning, with the rule versions not yet applied to it."""
    blobs = hashed_files.select(BLOB).distinct()
    pending_versions = _string_array(rule_versions)
    if ledger.version:
        scanned_versions = flatten(collect_list("rule_versions")).alias("seen")
        blobs = blobs.join(
            ledger.read().groupBy(BLOB).agg(scanned_versions), BLOB, "left"
        )
        pending_versions = array_except(pending_versions, coalesce("seen", array()))
    return blobs.select(BLOB, pending_versions.alias("rule_versions")).filter(
        "size(rule_versions) > 0"
    )


def _get_pending_texts(file_versions: DataFrame, pending: DataFrame) -> DataFrame:
    """Join the pending blobs to their text.

    Each task shuffles one copy of each pending blob, plus a few prefilter false positives.
    """
    hash_key = {"number": xxhash64(BLOB)}
    texts = file_versions.select(
        _content_hash().alias(BLOB), text_or_empty().alias(TEXT)
    )
    candidates, _ = split_by_key_bitmap(
        texts.withColumns(hash_key), pending.withColumns(hash_key), "number"
    )
    return candidates.groupBy(BLOB).agg(first(TEXT).alias(TEXT)).join(pending, BLOB)


def _scan(blobs: DataFrame, rules_by_version: dict[str, SecretRule]) -> DataFrame:
    """Scan blobs and return ledger entries, prefiltering with RE2 before extracting match spans."""

    def scan_chunk(chunk: pa.RecordBatch) -> dict:
        pending_versions = chunk["rule_versions"].to_pylist()
        findings = [[] for _ in pending_versions]
        for version, rule in rules_by_version.items():
            rows = pa.array(
                [
                    row
                    for row, versions in enumerate(pending_versions)
                    if version in versions
                ],
                pa.int32(),
            )
            rows = rows.filter(
                pc.match_substring_regex(chunk[TEXT].take(rows), rule.pattern)
            )
            for row, text in zip(
                rows.to_pylist(), decode_texts(chunk[TEXT].take(rows))
            ):
                findings[row] += [(version, *span) for span in rule.spans(text)]
        return {
            BLOB: chunk[BLOB],
            "rule_versions": chunk["rule_versions"],
            "findings": findings,
        }

    return map_texts(blobs, scan_chunk, _LEDGER_SCHEMA)


def _get_current_findings(
    ledger: AppendTable, rules_by_version: dict[str, SecretRule]
) -> DataFrame:
    """Return each blob's findings under the current rules, omitting blobs with none."""
    all_findings = ledger.read().select(BLOB, inline("findings"))
    rank = array_position(
        _string_array(list(rules_by_version)), col("rule_version")
    ).cast("int")
    kinds = _string_array([rule.kind for rule in rules_by_version.values()])
    sorted_findings = sort_array(collect_list(struct("start", "rank", "end")))
    findings = transform(
        sorted_findings,
        lambda finding: struct(
            element_at(kinds, finding["rank"]).alias("kind"),
            finding["start"].alias("start"),
            finding["end"].alias("end"),
        ),
    )
    current_findings = all_findings.withColumn("rank", rank).filter("rank > 0")
    return current_findings.groupBy(BLOB).agg(findings.alias("findings"))
