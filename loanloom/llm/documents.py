"""Document table helpers, and prefiltered joins that avoid shuffling most of the text.

Operators that compare documents identify them by ``doc_id`` and follow these rules:

- Rows with a null id cannot be referenced and are dropped.
- Rows with the same id are deduplicated, keeping the row whose text sorts last.
- Other columns are ignored, regardless of their names.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    max_by,
    pmod,
    shiftright,
    struct,
    to_json,
)

from loanloom.functions.sql_text import quote
from loanloom.storage.tables import materialize

DOC_ID = "doc_id"
TEXT = "text"

# A prime just below 2**25, which limits the bitmap to 2**19 rows of two longs.
_KEY_BITMAP_BITS = 33_554_393


def text_or_empty() -> Column:
    return coalesce(col(TEXT).cast("string"), lit(""))


def split_by_key_bitmap(
    df: DataFrame, lookup: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose integer key may be in ``lookup`` and definite non-matches.

    The lookup keys are hashed into a fixed-size bitmap and broadcast, so ``df`` is not shuffled.
    A larger lookup table only increases the number of candidate rows.
    """

    def word_index(value: Column) -> Column:
        return shiftright(pmod(value.cast("long"), lit(_KEY_BITMAP_BITS)), 6)

    def bit_mask(value: Column) -> Column:
        bit_offset = (pmod(value, lit(_KEY_BITMAP_BITS)) % 64).cast("int")
        return call_function("shiftleft", lit(1).cast("long"), bit_offset)

    bitmap = lookup.groupBy(word_index(col(key)).alias("word")).agg(
        bit_or(bit_mask(col(key))).alias("bits")
    )
    condition = (bitmap["word"] == word_index(col(key))) & (
        bitmap["bits"].bitwiseAND(bit_mask(col(key))) != 0
    )
    bitmap = broadcast(bitmap)
    return df.join(bitmap, condition, "left_semi"), df.join(
        bitmap, condition, "left_anti"
    )


def prefiltered_inner_join(docs: DataFrame, lookup: DataFrame) -> DataFrame:
    """Inner join on ``doc_id`` with a materialized table that matches few of the documents."""
    return lookup.join(split_by_key_bitmap(docs, lookup, DOC_ID)[0], DOC_ID)


def prefiltered_left_join(docs: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left join on ``doc_id`` with a materialized table that matches few of the documents."""
    candidates, unmatched = split_by_key_bitmap(docs, lookup, DOC_ID)
    return candidates.join(lookup, DOC_ID, "left").unionByName(
        unmatched, allowMissingColumns=True
    )


def prefiltered_anti_join(docs: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is not in a materialized table, preserving all columns."""
    candidates, unmatched = split_by_key_bitmap(docs, lookup, DOC_ID)
    return unmatched.unionByName(
        candidates.join(lookup.select(DOC_ID), DOC_ID, "left_anti")
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Drop null ids and keep the row whose text sorts last per id, preserving all columns."""
    docs = docs.filter(col(DOC_ID).isNotNull())
    duplicate_ids = docs.groupBy(DOC_ID).count().filter("count > 1").select(DOC_ID)
    if duplicate_ids.isEmpty():
        return docs
    candidates, unique_docs = split_by_key_bitmap(
        docs, materialize(duplicate_ids), DOC_ID
    )
    row = struct(*map(quote, docs.columns))
    last_row = max_by(row, struct(text_or_empty(), to_json(row))).alias("row")
    return unique_docs.union(candidates.groupBy(DOC_ID).agg(last_row).select("row.*"))


def select_document_texts(docs: DataFrame) -> DataFrame:
    """Return one ``doc_id`` and ``text`` per document, replacing null text with an empty string."""
    doc_id = col(DOC_ID).cast("long").alias(DOC_ID)
    return deduplicate_by_id(docs.select(doc_id, text_or_empty().alias(TEXT)))
