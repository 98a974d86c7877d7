"""Benchmark decontamination that also catches questions with other numbers, names or units.

Documents and benchmark items are canonicalised into templates with typed slots. Windows of both
are hash-joined, and the windows that line up form a match. A match counts only if its slots are
consistent: what was one value in the item is one value in the document, and different names
stay different. Windows of the verbatim words are joined alongside, since a change of case hides
names from the template.

A Bloom filter of bounded size keeps nearly all windows of clean documents out of the join.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    count,
    expr,
    flatten,
    max_by,
    min_by,
    shiftright,
    size,
    struct,
)

from loanloom.llm.documents import (
    DOC_ID,
    TEXT,
    select_document_texts,
    deduplicate_by_id,
    prefiltered_anti_join,
)
from loanloom.llm.kernels import arrays, templates
from loanloom.llm.kernels.templates import TokenizedTexts
from loanloom.llm.tasks import (
    ddl_to_arrow_schema,
    iter_chunks,
    map_batches,
    to_record_batch,
)
from loanloom.storage.tables import materialize

ITEM_ID = "item_id"

_FILTER_BITS_PER_WINDOW = 256
_MOST_FILTER_BITS = 2**28
_WINDOW_SCHEMA = "id long, templated boolean, n_tokens int, start int, width int, key long, slots array<long>"


@dataclass(frozen=True)
class OverlapConfig:
    """Overlap thresholds for matching a document to a benchmark item.

    Matching windows of ``window`` tokens must cover at least ``enough_tokens`` tokens or the
    fraction ``enough_share`` of the item. Items shorter than a window must match in full. Items
    with fewer than ``least_tokens`` tokens are too short to identify and never match.
    """

    window: int = 8
    enough_tokens: int = 13
    enough_share: float = 0.7
    least_tokens: int = 5


def match_benchmark(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return one row per match: ``doc_id``, ``item_id``, ``coverage`` and ``reparameterised``.

    ``coverage`` is the fraction of the item's tokens that matched. ``reparameterised`` is true if
    slot values changed and verbatim matching alone covers less of the item. Edge cases are
    handled as in :func:`find_contamination`.
    """
    return _find_matches(select_document_texts(docs), benchmark, config)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return each document's ``contaminated`` flag, match count (``n_items``) and best match.

    ``benchmark`` has ``item_id`` and ``text`` columns. The best match has the highest ``coverage``,
    with ties broken by the smallest ``item_id``. Null and blank texts never match, an empty
    benchmark leaves every document clean, and empty input gives an empty result. Texts are not
    truncated. Null and duplicate ids in both tables are handled as in
    :mod:`loanloom.llm.documents`.
    """
    texts = select_document_texts(docs)
    match_order = struct(-col("coverage"), ITEM_ID)
    matches = _find_matches(texts, benchmark, config).groupBy(DOC_ID)
    matches = matches.agg(
        count("*").alias("n_items"),
        min_by(ITEM_ID, match_order).alias(ITEM_ID),
        F.max("coverage").alias("coverage"),
        min_by("reparameterised", match_order).alias("reparameterised"),
    )
    joined = texts.select(DOC_ID).join(matches, DOC_ID, "left")
    joined = joined.fillna({"n_items": 0, "coverage": 0.0, "reparameterised": False})
    return joined.select(
        DOC_ID, expr("n_items > 0 AS contaminated"), *matches.columns[1:]
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the documents that :func:`find_contamination` flags, preserving all columns."""
    docs = deduplicate_by_id(docs)
    matches = match_benchmark(docs, benchmark, config)
    return prefiltered_anti_join(docs, materialize(matches.select(DOC_ID)))


def _extract_windows(
    texts: DataFrame, select_windows: Callable[[TokenizedTexts], Iterator[tuple]]
) -> DataFrame:
    """Extract verbatim and templated windows. ``select_windows`` yields (width, starts, keys)."""
    schema = ddl_to_arrow_schema(_WINDOW_SCHEMA)

    def build_window_columns(tokens: TokenizedTexts, ids: pa.Array) -> Iterator[dict]:
        for width, starts, keys in select_windows(tokens):
            row_indices = arrays.positions_to_rows(tokens.offsets, starts)
            slots = (
                tokens.slots[starts[:, None] + np.arange(width)].ravel().view(np.int64)
            )
            yield {
                "id": ids.take(row_indices),
                "n_tokens": np.diff(tokens.offsets)[row_indices],
                "start": starts - tokens.offsets[row_indices],
                "width": np.full(len(starts), width),
                "key": keys,
                "slots": arrays.to_list_array(
                    np.arange(len(starts) + 1) * width, slots
                ),
            }

    def emit_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            for templated, tokens in zip((False, True), templates.read(chunk[TEXT])):
                for columns in build_window_columns(tokens, chunk[DOC_ID]):
                    columns["templated"] = np.full(len(columns["key"]), templated)
                    yield to_record_batch(columns, schema)

    return map_batches(texts, emit_windows, _WINDOW_SCHEMA)


def _is_distinctive(
    tokens: TokenizedTexts, starts: np.ndarray, width: int
) -> np.ndarray:
    """Return a mask of the windows that have no slots or at least ``width / 3`` distinct words.

    Other windows, such as "page <number> page <number>", would match any similar list.
    """
    positions = starts[:, None] + np.arange(width)
    is_word = tokens.slots[positions] == 0
    words = np.sort(tokens.symbols[positions] * is_word, axis=1)
    return is_word.all(axis=1) | (3 * (np.diff(words) != 0).sum(axis=1) >= width)


def _extract_item_windows(benchmark: DataFrame, config: OverlapConfig) -> DataFrame:
    """Extract the distinctive windows of each benchmark item."""

    def select_windows(tokens: TokenizedTexts) -> Iterator[tuple]:
        lengths = np.diff(tokens.offsets)
        widths = np.where(
            lengths >= config.least_tokens, np.minimum(lengths, config.window), 0
        )
        for width in set(widths.tolist()) - {0}:
            mask = widths == width
            starts = arrays.concat_ranges(
                tokens.offsets[:-1][mask], lengths[mask] - width + 1
            )
            starts = starts[_is_distinctive(tokens, starts, width)]
            yield width, starts, arrays.hash_windows(tokens.symbols, starts, width)

    items = select_document_texts(benchmark.select(col(ITEM_ID).alias(DOC_ID), TEXT))
    return _extract_windows(items, select_windows)


def _build_bloom_filter(windows: DataFrame, n_bits: int) -> np.ndarray:
    """Build a Bloom filter bitmap, using the low and high halves of each key as its two hashes."""
    bits = windows.selectExpr("explode(array(key, shiftright(key, 32))) AS half")
    bits = bits.selectExpr(f"int(half & {n_bits - 1}) AS bit")
    words = bits.groupBy(shiftright("bit", 6)).agg(
        expr("bit_or(shiftleft(1L, bit % 64))")
    )
    word_indices, values = (column.to_numpy() for column in words.toArrow().columns)
    bitmap = np.zeros(n_bits // 64, np.int64)
    bitmap[word_indices] = values
    return bitmap


def _extract_candidate_windows(texts: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Extract the document windows that pass a Bloom filter built from ``item_windows``."""
    counts_by_width = dict(item_windows.groupBy("width").count().collect())
    target_bits = max(sum(counts_by_width.values()), 1) * _FILTER_BITS_PER_WINDOW
    n_bits = min(2 ** (target_bits - 1).bit_length(), _MOST_FILTER_BITS)
    bitmap = texts.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_windows, n_bits)
    )

    def select_windows(tokens: TokenizedTexts) -> Iterator[tuple]:
        for width in counts_by_width:
            starts = arrays.window_starts(tokens.offsets, width)
            keys = arrays.hash_windows(tokens.symbols, starts, width).view(np.int64)
            for shift in (0, 32):
                bit = (keys >> shift) & (n_bits - 1)
                hits = np.flatnonzero((bitmap.value[bit >> 6] >> (bit & 63)) & 1)
                starts, keys = starts[hits], keys[hits]
            yield width, starts, keys

    return _extract_windows(texts, select_windows)


def _find_matches(
    texts: DataFrame, benchmark: DataFrame, config: OverlapConfig
) -> DataFrame:
    item_windows = materialize(_extract_item_windows(benchmark, config))
    doc_windows = _extract_candidate_windows(texts, item_windows).alias("doc")
    slots = "zip_with(item.slots, doc.slots, (was, now) -> named_struct('was', was, 'now', now))"
    pairs = doc_windows.join(
        item_windows.alias("item"), ["key", "templated", "width"]
    ).selectExpr(
        f"doc.id AS {DOC_ID}",
        f"item.id AS {ITEM_ID}",
        "templated",
        "item.n_tokens",
        "doc.start - item.start AS shift",
        "sequence(item.start, item.start + width - 1) AS places",
        f"filter({slots}, slot -> slot.was != 0) AS fillings",
    )

    def union_arrays(name: str) -> Column:
        return array_distinct(flatten(collect_set(name))).alias(name)

    group_cols = [DOC_ID, ITEM_ID, "templated", "n_tokens"]
    aligned = pairs.groupBy(*group_cols, "shift").agg(
        union_arrays("places"), union_arrays("fillings")
    )
    name_slots = f"filter(fillings, slot -> slot.was & 3 = {templates.NAME})"
    consistent = aligned.filter(
        "size(array_distinct(fillings.was)) = size(fillings)"
        f" AND size(array_distinct({name_slots}.now)) = size({name_slots})"
    )
    matches = consistent.groupBy(*group_cols).agg(
        size(union_arrays("places")).alias("n_covered"),
        expr("bool_or(exists(fillings, slot -> slot.was != slot.now))").alias(
            "refilled"
        ),
    )
    matches = matches.withColumn("coverage", col("n_covered") / col("n_tokens"))
    meets_threshold = (
        f"n_covered >= {config.enough_tokens} OR coverage >= {config.enough_share}"
    )
    match_order = struct("coverage", ~col("templated"))
    return (
        matches.filter(meets_threshold)
        .groupBy(DOC_ID, ITEM_ID)
        .agg(
            F.max("coverage").alias("coverage"),
            max_by("refilled", match_order).alias("reparameterised"),
        )
    )
