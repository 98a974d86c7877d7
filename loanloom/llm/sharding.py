"""Minimax contiguous sharding: split ordered, indivisible groups to minimise the largest shard.

A distributed prefix sum gives each group a byte offset. A binary search then finds the smallest
shard capacity at which greedy packing fits all groups into the available shards.

The search only needs the groups near the split points. It first treats every byte offset as a
valid split point, fetches the page of groups around each chosen split, and repeats. Once all
splits fall on fetched pages they are true group boundaries. The result is optimal because the
constraints on unfetched pages were only relaxed, so no smaller capacity is feasible.
"""

import bisect

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    crc32,
    exists,
    expr,
    get,
    lit,
    octet_length,
    sha2,
    struct,
    unhex,
    when,
)

from loanloom.llm.documents import (
    DOC_ID,
    TEXT,
    select_document_texts,
    deduplicate_by_id,
)
from loanloom.operators.ordering import with_running_totals
from loanloom.storage.tables import materialize

ROW_OVERHEAD_BYTES = 8

# Average rows per page. The byte limit and the row overhead cap a page at 2**17 rows.
_PAGE_ROWS = 256
_MAX_PAGE_BYTES = 2**20


class _PagedGroupOffsets:
    """Driver-side index of each group's ``start``, ``end`` and ``rank``, loaded lazily by page."""

    def __init__(self, groups: DataFrame, n_bytes: int, n_rows: int):
        self.n_bytes = n_bytes
        self._groups = groups
        self._page_bytes = min(
            max(_PAGE_ROWS * n_bytes // max(n_rows, 1), 1), _MAX_PAGE_BYTES
        )
        self._pages: set[int] = set()
        self._starts: list[int] = []
        self._end_of: dict[int, int] = {}
        self.rank_at = {n_bytes: n_rows}

    def borders_around(self, offset: int) -> tuple[int, int]:
        """Return the nearest candidate split points at or before and at or after ``offset``."""
        offset = min(max(offset, 0), self.n_bytes)
        prev_idx = bisect.bisect_left(self._starts, offset) - 1
        if prev_idx >= 0 and offset < self._end_of[self._starts[prev_idx]]:
            return self._starts[prev_idx], self._end_of[self._starts[prev_idx]]
        return offset, offset

    def fetch_around(self, offsets: list[int]) -> bool:
        """Load the pages containing ``offsets``. Return False if all were already loaded."""
        pages = {
            offset // self._page_bytes for offset in offsets if offset < self.n_bytes
        }
        pages = sorted(pages - self._pages)
        if not pages:
            return False
        first, last = (
            expr(f"({bound}) div {self._page_bytes}") for bound in ("start", "end - 1")
        )
        overlaps_page = exists(lit(pages), lambda page: page.between(first, last))
        page_groups = self._groups.filter(
            first.isin(pages) | ((first < last) & overlaps_page)
        )
        for start, end, rank in page_groups.select("start", "end", "rank").collect():
            self._end_of[start], self.rank_at[start] = end, rank
        self._starts = sorted(self._end_of)
        self._pages.update(pages)
        return True


def _find_min_capacity(
    index: _PagedGroupOffsets, n_shards: int, max_group_bytes: int
) -> int:
    def is_feasible(capacity: int) -> bool:
        packed_bytes = 0
        for _ in range(n_shards):
            packed_bytes, _ = index.borders_around(packed_bytes + capacity)
        return packed_bytes == index.n_bytes

    avg_shard_bytes = -(-index.n_bytes // n_shards)
    capacities = range(
        max(avg_shard_bytes, max_group_bytes), avg_shard_bytes + max_group_bytes + 1
    )
    return capacities[bisect.bisect_left(capacities, True, key=is_feasible)]


def _compute_shard_starts(
    index: _PagedGroupOffsets, n_shards: int, capacity: int
) -> list[int]:
    """Return the starting byte offset of each shard.

    Greedy packing would leave all spare capacity in the last shards. Instead, each split targets
    an even share of the remaining bytes, clamped between the earliest boundary that lets the
    remaining shards fit and the latest that keeps this shard within capacity.
    """
    earliest = [index.n_bytes]
    for _ in range(n_shards - 1):
        earliest.append(index.borders_around(earliest[-1] - capacity)[1])
    starts = [0]
    for n_remaining in range(n_shards, 1, -1):
        start = starts[-1]
        target = start + (index.n_bytes - start) // n_remaining
        before, after = index.borders_around(max(target, start + 1))
        nearest = (
            before if before > start and target - before <= after - target else after
        )
        latest, _ = index.borders_around(start + capacity)
        starts.append(min(max(nearest, earliest[n_remaining - 1]), latest))
    return starts


def _compute_byte_offsets(docs: DataFrame) -> DataFrame:
    """Compute each document's ``start`` and ``rank``, and the group ``end`` on its first row."""
    df = select_document_texts(docs).select(
        DOC_ID,
        (octet_length(TEXT).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        crc32(col(TEXT).cast("binary")).alias("text_crc32"),
        unhex(sha2(TEXT, 256)).alias("digest"),
    )
    df = materialize(df)
    groups = df.groupBy("digest").agg(
        F.min(DOC_ID).alias("leader"), count("*").alias("n")
    )
    # Materialize the groups so that Spark can split skewed partitions in the join.
    grouped = df.join(materialize(groups.filter("n > 1")), "digest", "left").drop(
        "digest"
    )
    grouped = grouped.withColumns({"leader": coalesce("leader", DOC_ID), "one": lit(1)})
    running_totals = with_running_totals(
        grouped, [], struct("leader", DOC_ID), ["size", "one"]
    )
    return running_totals.selectExpr(
        DOC_ID,
        "size",
        "text_crc32",
        "size_so_far - size AS start",
        f"if(leader = {DOC_ID}, size_so_far + size * (coalesce(n, 1) - 1), NULL) AS end",
        "one_so_far - 1 AS rank",
    )


def _lookup_shard(offset: Column, starts: list[int], first_shard: int = 0) -> Column:
    """Build a binary search expression for the last shard starting at or before ``offset``."""
    if len(starts) == 1:
        return lit(first_shard)
    mid = len(starts) // 2
    lower = _lookup_shard(offset, starts[:mid], first_shard)
    upper = _lookup_shard(offset, starts[mid:], first_shard + mid)
    return when(offset < starts[mid], lower).otherwise(upper)


def assign_shards(docs: DataFrame, n_shards: int) -> DataFrame:
    """Assign each document to a shard and a slot within it, both zero-based.

    Returns ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``. The size is the UTF-8
    byte length of the full text plus 8; null is treated as empty. Duplicate texts form a group
    that is never split across shards, regardless of size. Groups are ordered by their smallest
    id, and documents within a group by id. With fewer groups than shards, the trailing shards
    are empty. Empty input yields empty output. Ids follow :mod:`loanloom.llm.documents`.
    """
    if n_shards < 1:
        raise ValueError("there is at least one shard")
    offsets_df = materialize(_compute_byte_offsets(docs))
    totals = offsets_df.selectExpr("max(end)", "count(*)", "max(end - start)").first()
    n_bytes, n_rows, max_group_bytes = (total or 0 for total in totals)
    index = _PagedGroupOffsets(offsets_df.filter("end IS NOT NULL"), n_bytes, n_rows)
    while True:
        starts = _compute_shard_starts(
            index, n_shards, _find_min_capacity(index, n_shards, max_group_bytes)
        )
        if not index.fetch_around(starts):
            break
    first_ranks = lit([index.rank_at[start] for start in starts])
    sharded_df = offsets_df.withColumn("shard", _lookup_shard(col("start"), starts))
    slot = col("rank") - get(first_ranks, "shard")
    return sharded_df.select(DOC_ID, "size", "text_crc32", "shard", slot.alias("slot"))


def write_shards(docs: DataFrame, assignment: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard, with files and rows in slot order.

    The number of tasks writing a shard scales with its size. Existing ``shard`` and ``slot``
    columns are replaced.
    """
    slots_df = assignment.select(DOC_ID, "shard", "slot")
    sharded_df = deduplicate_by_id(docs).drop("shard", "slot").join(slots_df, DOC_ID)
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
