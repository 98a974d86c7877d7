"""Substring deduplication using difference-cover anchors.

A difference cover modulo a period contains, for every shift, two positions that differ by that
shift. Two copies of a long passage therefore share a covered position at the same offset within
the passage's first period, wherever they occur in their documents. Only the short windows at
covered positions (the anchors) are hashed and shuffled: about a fifth of all positions.

1. Link each repeated anchor to an earlier occurrence, its source.
2. Extend the match in both directions by comparing words with those around the source.
3. If an anchor occurs three or more times, two occurrences can share a longer match than either
   shares with its source. Resolve these remaining candidates with 128-bit fingerprints.

No step enumerates all pairs of an anchor's occurrences. A map-side combine keeps one document per
anchor key before the shuffle, so even a passage found in a third of the corpus creates no hot key.
"""

import itertools
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    isnotnull,
    sort_array,
    struct,
)

from loanloom.llm.documents import (
    DOC_ID,
    TEXT,
    prefiltered_inner_join,
    select_document_texts,
    prefiltered_left_join,
)
from loanloom.llm.kernels import arrays
from loanloom.llm.kernels.arrays import Words
from loanloom.llm.tasks import (
    ddl_to_arrow_schema,
    iter_chunks,
    coalesce_batches,
    split_batch,
    map_batches,
    map_texts,
    to_record_batch,
)
from loanloom.storage.tables import materialize

# Perfect difference sets by period: every shift is the difference of exactly one pair.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
    91: (0, 1, 3, 9, 27, 49, 56, 61, 77, 81),
}

_PAGE_WORDS = 64
_OCCURRENCE_BATCH_SIZE = 2**19
_ANCHOR_SCHEMA = f"key long, {DOC_ID} long, start int, source_id long, source_start int, stands_for int"


@dataclass(frozen=True)
class _AnchorConfig:
    """Anchor sizing: the longest period that keeps anchors at least a third of the window long."""

    window: int

    @property
    def period(self) -> int:
        return max(
            period for period in DIFFERENCE_COVERS if period - 1 <= self.window * 2 / 3
        )

    @property
    def anchor(self) -> int:
        return self.window - self.period + 1


def remove_repeated_passages(docs: DataFrame, window_words: int = 50) -> DataFrame:
    """Remove every window of words that also occurs in a document with a smaller id.

    Returns one row per document with ``doc_id``, ``n_words``, ``n_removed``, ``removed`` (spans
    of word positions, end exclusive) and ``text`` (the remaining words joined by single spaces).
    Words are split on ASCII whitespace and compared without normalisation. Windows are matched
    against the original input, and repeats confined to one document are kept. Null or blank
    texts have no words, and texts are never truncated. Empty input yields empty output. Ids
    follow :mod:`loanloom.llm.documents`.
    """
    if window_words < 1:
        raise ValueError("a window holds at least one word")
    texts = select_document_texts(docs)
    config = _AnchorConfig(window_words)
    anchors = materialize(_find_shared_anchors(texts, config))
    matches = _extend_matches(
        prefiltered_inner_join(
            texts, materialize(_gather_source_excerpts(texts, anchors, config))
        ),
        config,
    )
    spans = matches.groupBy(DOC_ID).agg(
        collect_list(struct("start", "end")).alias("spans")
    )
    schema_ddl = (
        f"{DOC_ID} long, n_words long, n_removed long, "
        f"removed array<struct<start: long, end: long>>, {TEXT} string"
    )
    return map_texts(
        prefiltered_left_join(texts, materialize(spans)), _remove_spans, schema_ddl
    )


def _find_first_occurrences(batch: pa.RecordBatch) -> np.ndarray:
    """For each row, return the index of its ``key``'s first row in the lowest-id document."""
    keys = batch["key"].to_numpy()
    ids = batch[DOC_ID].to_numpy()
    order = np.argsort(keys)
    group = np.empty(len(keys), np.int64)
    group[order] = arrays.lengths_to_offsets(np.diff(keys[order]) != 0)
    min_id = np.full(len(keys), np.iinfo(np.int64).max)
    np.minimum.at(min_id, group, ids)
    min_id_rows = np.flatnonzero(ids == min_id[group])
    first = np.full(len(keys), len(keys))
    np.minimum.at(first, group[min_id_rows], min_id_rows)
    return first[group]


def _salt_keys(batch: pa.RecordBatch, is_resolved: np.ndarray) -> np.ndarray:
    """Return the shuffle keys, giving each already resolved row its own key to avoid skew."""
    ids = batch[DOC_ID].to_numpy()
    starts = batch["start"].to_numpy()
    salted_keys = arrays.mix64(
        arrays.mix64(ids.view(np.uint64)) + starts.astype(np.uint64)
    )
    return np.where(is_resolved, salted_keys.view(np.int64), batch["key"].to_numpy())


def _map_and_combine(
    df: DataFrame,
    emit: Callable,
    combine: Callable[[pa.RecordBatch], Mapping],
    schema_ddl: str,
) -> DataFrame:
    """Emit occurrences from each chunk, then apply ``combine`` map-side across many chunks.

    Each partition is sorted by document id first, so that a retried task produces the same keys.
    """
    schema = ddl_to_arrow_schema(schema_ddl)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        parts = itertools.chain.from_iterable(map(emit, iter_chunks(batches)))
        emitted = (to_record_batch(part, schema) for part in parts)
        for batch in coalesce_batches(emitted, _OCCURRENCE_BATCH_SIZE):
            values = {**dict(zip(schema.names, batch.columns)), **combine(batch)}
            yield from split_batch(to_record_batch(values, schema))

    return map_batches(df.sortWithinPartitions(DOC_ID), process_partition, schema_ddl)


def _to_document_positions(
    chunk: pa.RecordBatch, words: Words, positions: np.ndarray
) -> dict:
    """Convert flat word positions to document ids and document-relative positions."""
    row = arrays.positions_to_rows(words.offsets, positions)
    return {DOC_ID: chunk[DOC_ID].take(row), "start": positions - words.offsets[row]}


def _find_shared_anchors(texts: DataFrame, config: _AnchorConfig) -> DataFrame:
    """Find repeated anchors and their sources; ``crowded`` ones may occur more than twice."""
    in_cover = np.isin(np.arange(config.period), DIFFERENCE_COVERS[config.period])

    def emit(chunk: pa.RecordBatch) -> Iterator[dict]:
        words = Words(chunk[TEXT])
        counts = np.where(
            words.counts >= config.window, words.counts - config.anchor + 1, 0
        )
        is_anchor = in_cover[arrays.concat_ranges(0, counts) % config.period]
        starts = arrays.concat_ranges(words.offsets[:-1], counts)[is_anchor]
        keys = arrays.hash_windows(words.hashes(), starts, config.anchor)
        yield {"key": keys, **_to_document_positions(chunk, words, starts)}

    def combine(batch: pa.RecordBatch) -> dict:
        first = _find_first_occurrences(batch)
        ids = batch[DOC_ID].to_numpy()
        is_resolved = ids > ids[first]
        source = pa.array(first, mask=~is_resolved)
        return {
            "key": _salt_keys(batch, is_resolved),
            "source_id": batch[DOC_ID].take(source),
            "source_start": batch["start"].take(source),
            "stands_for": 1 + np.bincount(first[is_resolved], minlength=len(batch)),
        }

    occurrences = _map_and_combine(texts, emit, combine, _ANCHOR_SCHEMA)
    by_key = Window.partitionBy("key").orderBy(DOC_ID, "start")
    by_key = by_key.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    with_source = occurrences.select(
        DOC_ID,
        "start",
        coalesce("source_id", F.first(DOC_ID).over(by_key)).alias("source"),
        (col("start") - coalesce("source_start", F.first("start").over(by_key))).alias(
            "shift"
        ),
        # The total count is unknown for occurrences resolved map-side, so always flag them.
        (isnotnull("source_id") | (F.sum("stands_for").over(by_key) > 2)).alias(
            "crowded"
        ),
    )
    return with_source.filter(f"crowded OR source < {DOC_ID}")


def _gather_source_excerpts(
    texts: DataFrame, anchors: DataFrame, config: _AnchorConfig
) -> DataFrame:
    """Collect each document's ``crowded`` anchors and the ``excerpts`` around its anchor sources.

    Each source is split into pages once, however many documents reference it. An anchor requests
    only a few pages, so a document's lists are bounded by its own length. Requests are
    deduplicated for an anchor that recurs within a document; it is flagged ``crowded``, and its
    other occurrences are resolved by fingerprint.
    """

    def extract_pages(chunk: pa.RecordBatch) -> dict:
        words = Words(chunk[TEXT])
        page_lists = chunk["pages"]
        row = pc.list_parent_indices(page_lists).to_numpy()
        page = page_lists.flatten().to_numpy()
        lengths = np.clip(words.counts[row] - page * _PAGE_WORDS, 0, _PAGE_WORDS)
        positions = arrays.concat_ranges(
            words.offsets[row] + page * _PAGE_WORDS, lengths
        )
        content = arrays.to_list_array(
            arrays.lengths_to_offsets(lengths), words.to_arrow().take(positions)
        )
        source = chunk[DOC_ID].take(row)
        return {"source": source, "page": page, "words": pc.binary_join(content, b" ")}

    first_page = f"greatest(at - {config.period - 1}, 0) div {_PAGE_WORDS}"
    last_page = f"(at + {config.window - 1}) div {_PAGE_WORDS}"
    page_expr = f"explode(sequence({first_page}, {last_page})) AS page"
    with_source = anchors.filter(f"source < {DOC_ID}").withColumn(
        "at", expr("start - shift")
    )
    deduplicated = with_source.groupBy(DOC_ID, "source", "at").agg(
        F.min("shift").alias("shift")
    )
    requests = deduplicated.selectExpr(DOC_ID, "source", "shift", page_expr)
    pages_by_source = with_source.selectExpr(f"source AS {DOC_ID}", page_expr).groupBy(
        DOC_ID
    )
    pages_by_source = pages_by_source.agg(collect_set("page").alias("pages"))
    sources = prefiltered_inner_join(texts, materialize(pages_by_source))
    pages = map_texts(sources, extract_pages, "source long, page long, words binary")
    excerpts = (
        requests.distinct()
        .join(pages, ["source", "page"])
        .select(DOC_ID, struct("source", "shift", "page", "words").alias("excerpt"))
    )
    frequent_anchors = anchors.filter("crowded").select(DOC_ID, "start")
    return (
        excerpts.unionByName(frequent_anchors, allowMissingColumns=True)
        .groupBy(DOC_ID)
        .agg(
            sort_array(collect_list("excerpt")).alias("excerpts"),
            collect_list("start").alias("crowded"),
        )
    )


def _flag_matching_windows(
    words: Words, excerpts: pa.ListArray, width: int
) -> np.ndarray:
    """Flag the start of each ``width``-word window that matches a single source."""
    row = pc.list_parent_indices(excerpts).to_numpy()
    pages = excerpts.flatten()
    source, shift, page = (
        pages.field(name).to_numpy() for name in ("source", "shift", "page")
    )
    breaks = (np.diff([row, source, shift]) != 0).any(axis=0) | (np.diff(page) != 1)
    source_words = Words(pages.field("words"))
    run_id = np.repeat(
        arrays.lengths_to_offsets(breaks)[: len(row)], source_words.counts
    )
    doc_position = arrays.concat_ranges(page * _PAGE_WORDS + shift, source_words.counts)
    row = np.repeat(row, source_words.counts)
    in_bounds = (doc_position >= 0) & (doc_position < words.counts[row])
    flat_position = np.where(in_bounds, words.offsets[row] + doc_position, 0)
    is_equal = pc.equal(words.to_arrow().take(flat_position), source_words.to_arrow())
    n_equal = arrays.lengths_to_offsets(
        in_bounds & is_equal.to_numpy(zero_copy_only=False)
    )
    starts = np.flatnonzero(n_equal[width:] - n_equal[:-width] == width)
    matched = np.zeros(len(words), bool)
    matched[flat_position[starts[run_id[starts] == run_id[starts + width - 1]]]] = True
    return matched


def _find_flagged_spans(
    words: Words, flags: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat starts and lengths of flagged runs, split at document boundaries."""
    continues = np.zeros(len(flags) + 1, bool)
    continues[1:-1] = flags[1:] & flags[:-1]
    continues[words.offsets] = False
    starts = np.flatnonzero(flags & ~continues[:-1])
    return starts, np.flatnonzero(flags & ~continues[1:]) + 1 - starts


def _extend_matches(candidate_docs: DataFrame, config: _AnchorConfig) -> DataFrame:
    """Extend anchor matches into word spans (``start``, ``end``) covered by repeated windows."""
    width = config.window

    def emit(chunk: pa.RecordBatch) -> Iterator[dict]:
        words = Words(chunk[TEXT])
        matched = _flag_matching_windows(words, chunk["excerpts"], width)
        starts, n_windows = _find_flagged_spans(words, matched)
        confirmed = _to_document_positions(chunk, words, starts)
        defaults = {
            "key": 0 * starts,
            "check": 0 * starts,
            "repeated": np.ones(len(starts), bool),
        }
        yield {
            **confirmed,
            **defaults,
            "end": confirmed["start"] + n_windows + width - 1,
        }

        row = pc.list_parent_indices(chunk["crowded"]).to_numpy()
        anchor = chunk["crowded"].flatten().to_numpy()
        earliest = words.offsets[row] + np.maximum(anchor - config.period + 1, 0)
        latest = words.offsets[row] + np.minimum(anchor, words.counts[row] - width)
        starts = np.flatnonzero(
            arrays.spans_to_mask(len(words), earliest, latest + 1) & ~matched
        )
        candidates = _to_document_positions(chunk, words, starts)
        hashes = words.hashes()
        yield {
            **candidates,
            "end": candidates["start"] + width,
            "key": arrays.hash_windows(hashes, starts, width),
            "check": arrays.hash_windows(hashes, starts, width, variant=1),
            "repeated": np.zeros(len(starts), bool),
        }

    def combine(batch: pa.RecordBatch) -> dict:
        first = _find_first_occurrences(batch)
        ids = batch[DOC_ID].to_numpy()
        checks = batch["check"].to_numpy()
        repeated = batch["repeated"].to_numpy(zero_copy_only=False)
        repeated = repeated | ((ids > ids[first]) & (checks == checks[first]))
        # Shuffle a window that recurs within a document as one row listing its other starts.
        recurs_in_doc = (
            ~repeated & (first != np.arange(len(batch))) & (checks == checks[first])
        )
        other_starts = batch["start"].to_numpy()[recurs_in_doc][
            np.argsort(first[recurs_in_doc])
        ]
        n_other_starts = np.bincount(first[recurs_in_doc], minlength=len(batch))[
            ~recurs_in_doc
        ]
        batch = batch.filter(pa.array(~recurs_in_doc))
        repeated = repeated[~recurs_in_doc]
        return {
            **dict(zip(batch.schema.names, batch.columns)),
            "key": _salt_keys(batch, repeated),
            "repeated": repeated,
            "also_at": arrays.to_list_array(
                arrays.lengths_to_offsets(n_other_starts), other_starts
            ),
        }

    schema_ddl = (
        f"key long, check long, {DOC_ID} long, start int, end int, repeated boolean, "
        "also_at array<int>"
    )
    windows = _map_and_combine(candidate_docs, emit, combine, schema_ddl)
    min_doc_id = F.min(DOC_ID).over(Window.partitionBy("key", "check"))
    return (
        windows.withColumn("holder", min_doc_id)
        .filter(f"repeated OR holder < {DOC_ID}")
        .withColumn("place", explode(array_append("also_at", col("start"))))
        .selectExpr(DOC_ID, "place", "place + end - start")
        .toDF(DOC_ID, "start", "end")
    )


def _remove_spans(chunk: pa.RecordBatch) -> dict:
    words = Words(chunk[TEXT])
    spans = chunk["spans"].flatten()
    base = np.repeat(
        words.offsets[:-1], pc.list_value_length(chunk["spans"]).fill_null(0)
    )
    is_removed = arrays.spans_to_mask(
        len(words), *(base + bound.to_numpy() for bound in spans.flatten())
    )
    starts, lengths = _find_flagged_spans(words, is_removed)
    relative_starts = _to_document_positions(chunk, words, starts)["start"]
    removed = pa.StructArray.from_arrays(
        [relative_starts, relative_starts + lengths], ["start", "end"]
    )
    return {
        DOC_ID: chunk[DOC_ID],
        "n_words": words.counts,
        "n_removed": np.diff(arrays.lengths_to_offsets(is_removed)[words.offsets]),
        "removed": arrays.to_list_array(
            np.searchsorted(starts, words.offsets), removed
        ),
        TEXT: words.joined(~is_removed),
    }
