"""Bulk-synchronous best-fit bin packing of pieces into fixed-capacity sequences.

Each round processes all pending pieces and the gaps (remaining capacity) of all open sequences:

1. New sequences are opened, but only as many as a lower bound requires.
2. Each gap is split into as many slots as it could fill with the longest piece that fits.
3. Slots and pieces are range-sorted together by descending size and scanned with a distributed
   running sum, where a slot counts +1 and a piece -1. This gives each piece the rank of its
   successor: the smallest slot that fits and is not taken by a longer piece. Pieces competing for
   the same gap get different ranks, so they overflow to the next best fit.
4. Gaps shrink by the length assigned to them, and unassigned pieces carry over to the next round.

A gap shrinks substantially whenever it receives pieces, so few rounds are needed. Each round is
materialized in shared storage. Only histograms of at most ``capacity`` sizes are collected to the
driver.
"""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    isnotnull,
    isnull,
    lag,
    sort_array,
    struct,
    when,
    xxhash64,
)

from loanloom.llm.documents import DOC_ID
from loanloom.operators.combine import union_tables
from loanloom.operators.ordering import with_running_totals, cumulative_window
from loanloom.storage.tables import materialize, create_report_table

SEQUENCE_ID = "sequence_id"

_PIECE_KEY = [DOC_ID, "piece"]

# Row types within a round. Each value is also the row's increment in the running sum.
_GAP, _PLACED, _WAITING = 1, 0, -1


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length``, keyed by ``doc_id, piece``.

    Sequences are numbered from 0 and filled contiguously from offset 0. Ties are broken by key, so
    the layout does not depend on partitioning. Existing ``sequence_id`` and ``offset`` columns are
    replaced; other columns pass through without being carried through the rounds. Empty input
    gives empty output. A length that is null or outside 1 to ``capacity`` raises ``ValueError``;
    ``tokenize_into_pieces`` never produces such lengths.
    """
    spark = pieces.sparkSession
    pieces = materialize(pieces.drop(SEQUENCE_ID, "offset"))
    state = pieces.selectExpr(
        *_PIECE_KEY,
        f"{_WAITING} AS step",
        "bigint(length) AS size",
        f"bigint(NULL) AS {SEQUENCE_ID}",
        "bigint(NULL) AS offset",
    )
    rounds, n_sequences = [state], 0
    while True:
        pending_counts, gap_counts = _compute_size_histograms(state, capacity)
        if not pending_counts.any():
            break
        n_new = _min_additional_sequences(pending_counts, gap_counts)
        gap_counts[capacity] += n_new
        new_sequences = spark.range(n_sequences, n_sequences + n_new).selectExpr(
            f"id AS {SEQUENCE_ID}", f"{_GAP} AS step", f"bigint({capacity}) AS size"
        )
        n_sequences += n_new
        slot_counts = create_report_table(
            spark,
            _allocate_gap_slots(pending_counts, gap_counts),
            "size long, n_seats int",
        )
        slots = (
            union_tables([state.filter(f"step = {_GAP}"), new_sequences])
            .join(broadcast(slot_counts), "size")
            .selectExpr(
                SEQUENCE_ID, "step", "size", "explode(sequence(1, n_seats)) AS seat"
            )
        )
        events = union_tables(
            [state.filter(f"step = {_WAITING}").drop("offset"), slots]
        )
        state = materialize(_update_gaps(_match_pieces_to_slots(events), capacity))
        rounds.append(state)
    placements = (
        union_tables(rounds)
        .filter(f"step = {_PLACED}")
        .select(*_PIECE_KEY, SEQUENCE_ID, "offset")
    )
    return pieces.join(placements, _PIECE_KEY)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each sequence's total ``length``, concatenated ``ids`` and list of ``pieces``."""
    parts = sort_array(collect_list(struct("offset", *_PIECE_KEY, "ids"))).alias(
        "parts"
    )
    return (
        packed.groupBy(SEQUENCE_ID)
        .agg(F.sum("length").alias("length"), parts)
        .selectExpr(
            SEQUENCE_ID,
            "length",
            "aggregate(parts.ids, X'', (before, next) -> concat(before, next)) AS ids",
            f"transform(parts, part -> struct(part.{DOC_ID}, part.piece, part.offset)) AS pieces",
        )
    )


def _compute_size_histograms(
    state: DataFrame, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count pending pieces and gaps by size."""
    valid_size = when(col("size").between(1, capacity), col("size"))
    size_counts = state.filter(f"step != {_PLACED}").groupBy("step", valid_size).count()
    pending_counts, gap_counts = np.zeros((2, capacity + 1), np.int64)
    for step, size, count in size_counts.collect():
        if size is None:
            raise ValueError(f"{count} pieces have no length from 1 to {capacity}")
        (gap_counts if step == _GAP else pending_counts)[size] = count
    return pending_counts, gap_counts


def _min_additional_sequences(
    pending_counts: np.ndarray, gap_counts: np.ndarray
) -> int:
    """Return a lower bound on the number of new sequences needed to pack the pending pieces.

    For every length, the pieces at least that long need both enough capacity and enough slots.
    """

    def suffix_sum(values: np.ndarray) -> np.ndarray:
        return np.cumsum(values[::-1])[::-1]

    capacity = len(pending_counts) - 1
    excess_tokens = suffix_sum(
        (pending_counts - gap_counts) * np.arange(capacity + 1)
    ).max()
    lower_bound = -(-excess_tokens // capacity)
    n_pieces = suffix_sum(pending_counts)
    n_gaps = suffix_sum(gap_counts)
    for length in np.flatnonzero(pending_counts):
        excess_pieces = n_pieces[length] - n_gaps[length::length].sum()
        lower_bound = max(lower_bound, -(-excess_pieces // (capacity // length)))
    return max(int(lower_bound), 0)


def _allocate_gap_slots(
    pending_counts: np.ndarray, gap_counts: np.ndarray
) -> list[dict]:
    """Return the slot count for each gap size. Gaps that fit no piece are dropped permanently.

    A gap gets extra slots only while some pieces lack one, so the number of slots in a round never
    exceeds the number of pieces plus gaps.
    """
    slot_counts, max_length, n_unassigned = [], 0, 0
    for size, (n_pieces, n_gaps) in enumerate(
        zip(pending_counts.tolist(), gap_counts.tolist())
    ):
        max_length = size if n_pieces else max_length
        n_unassigned = n_unassigned + n_pieces
        if n_gaps and max_length:
            n_slots = min(size // max_length, max(1, -(-n_unassigned // n_gaps)))
            n_unassigned = max(0, n_unassigned - n_slots * n_gaps)
            slot_counts.append({"size": size, "n_seats": n_slots})
    return slot_counts


def _match_pieces_to_slots(events: DataFrame) -> DataFrame:
    """Return one row per gap and piece, giving each matched piece its slot's sequence ID."""
    sort_key = struct(-col("size"), -col("step"), SEQUENCE_ID, "seat", *_PIECE_KEY)
    running_totals = with_running_totals(events, [], sort_key, ["step"])
    # Slots and pieces alternate within a rank, and each rank has at most two rows per size.
    rank = col("step_so_far") + (col("step") == _WAITING).cast("long")
    rank_window = Window.partitionBy(rank).orderBy(desc("size"), desc("step"))
    matched = running_totals.withColumn(
        SEQUENCE_ID, coalesce(SEQUENCE_ID, lag(SEQUENCE_ID).over(rank_window))
    )
    return matched.filter("seat IS NULL OR seat = 1").select(
        *_PIECE_KEY, "step", "size", SEQUENCE_ID
    )


def _update_gaps(matched: DataFrame, capacity: int) -> DataFrame:
    """Assign offsets to each sequence's new pieces, longest first, and shrink its gap."""
    is_gap = col("step") == _GAP
    is_assigned = ~is_gap & isnotnull(SEQUENCE_ID)
    # Each unassigned piece gets its own window partition.
    partition_keys = [SEQUENCE_ID, when(isnull(SEQUENCE_ID), xxhash64(*_PIECE_KEY))]
    running_window = cumulative_window(
        partition_keys, desc("step"), desc("size"), *_PIECE_KEY
    )
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    free_space = F.sum(col("step") * col("size"))
    updated = matched.withColumns(
        {
            "step": when(is_assigned, _PLACED).otherwise(col("step")),
            "size": when(is_gap, free_space.over(full_window)).otherwise(col("size")),
            "offset": when(
                is_assigned, capacity - free_space.over(running_window) - col("size")
            ),
        }
    )
    return updated.filter("size > 0")
