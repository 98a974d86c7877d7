"""Small test corpora. All texts are synthetic."""

import re
import string
import zlib
from collections.abc import Iterable, Mapping
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from loanloom.definitions import load_sql_definition
from tests.support import make_df

# Column names that collide with the operators' own columns.
CLASHING_NAMES = (
    "word bits row count key start score lang_pred digest kept shard offset length block "
    "component_id item_id findings blob file number a.b"
).split()

LONG_TEXT = " ".join(f"long{number}" for number in range(120_000))

# Nulls, blank and very long texts, a duplicate row, a duplicate ID, and the min and max int64 IDs.
EDGE_CASE_ROWS = [
    (1, None, None),
    (2, "", "en"),
    (3, " \t\n\x0b\x0c\r", "en"),
    (4, "the same row twice", "en"),
    (4, "the same row twice", "en"),
    (5, "one id, first text", None),
    (5, "one id, second text", "de"),
    (None, "a row without an id", "en"),
    (2**63 - 1, LONG_TEXT, "en"),
    (-(2**63), "Größe\u00a0東京 \x00 🙂", "de"),
    (6, LONG_TEXT, "en"),
]

# Expected text per ID after dropping null IDs, deduplicating and replacing null text with "".
EDGE_CASE_TEXTS = {
    doc_id: text or "" for doc_id, text, _ in EDGE_CASE_ROWS if doc_id is not None
}


def make_documents(
    spark: SparkSession, texts: Mapping[int, str | None] | Iterable
) -> DataFrame:
    """Create a documents DataFrame with three partitions. IDs start at 0 unless provided."""
    rows = texts.items() if isinstance(texts, Mapping) else enumerate(texts)
    return make_df(spark, "doc_id long, text string", rows).repartition(3)


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    df = make_df(spark, "doc_id long, text string, lang string", EDGE_CASE_ROWS)
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CLASHING_NAMES))


def tokenize(text: str | None, *, lower: bool = False) -> list[str]:
    case_map = (
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase) if lower else {}
    )
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(case_map))


def random_words(rng: Random, count: int, vocab_size: int = 10**6) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def apply_random_edits(rng: Random, words: list[str], n_edits: int) -> list[str]:
    """Return an edited copy of ``words``. Each edit replaces a word with 0 to 2 random words."""
    words = list(words)
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = random_words(rng, rng.randrange(3))
    return words


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Collect a value, or tuple of values, per ``doc_id``, asserting that the IDs are unique."""
    rows = df.select("doc_id", *columns).collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}


def run_corpus_reference_query(folder: str, name: str) -> pa.Table:
    """Run the named reference SQL query in DuckDB over the corpus tables in ``folder``."""
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), [str], int
        )
        for view in ("documents", "pages"):
            connection.register(view, pq.read_table(Path(folder, f"{view}.parquet")))
        return pa.table(connection.sql(load_sql_definition(name)))


def read_texts(folder: str, name: str = "documents") -> dict[int, str]:
    table = pq.read_table(Path(folder, f"{name}.parquet"))
    return dict(zip(table.column(0).to_pylist(), table["text"].to_pylist()))
