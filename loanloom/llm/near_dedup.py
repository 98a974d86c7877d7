"""Near-duplicate detection with SuperMinHash signatures, LSH banding, verification and union-find.

Exact duplicates are reduced to one representative. Documents whose signatures match in a band
share a bucket. A bucket can hold a third of the corpus, so its pairs are never enumerated.
Candidates are instead verified in two steps, both using full shingle sets:

1. Each bucket's most representative member is its leader. Each document is compared only with the
   leader it shares the most bands with, which connects nearly all duplicates at linear cost.
2. Buckets that still span multiple components are unresolved. Prefix filtering finds the few
   members that could match another component, and these are compared in bounded-size block pairs.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    mode,
    octet_length,
    row_number,
    struct,
)

from loanloom.llm.components import COMPONENT, connected_components, with_components
from loanloom.llm.documents import (
    DOC_ID,
    TEXT,
    prefiltered_inner_join,
    select_document_texts,
    deduplicate_by_id,
    split_by_key_bitmap,
    prefiltered_anti_join,
)
from loanloom.llm.kernels.arrays import to_list_array, lengths_to_offsets
from loanloom.llm.kernels.superminhash import (
    compute_band_keys,
    hash_shingles,
    shingle_set,
    compute_signatures,
)
from loanloom.llm.tasks import map_batches, map_texts
from loanloom.storage.tables import materialize

_BAND_ROWS = 4
_MIN_DOCUMENT_BYTES = 1024
_EDGE_SCHEMA = "one long, other long"


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching settings: documents match if their shingle sets reach the Jaccard ``threshold``.

    ``miss_chance`` bounds the probability that a pair exactly at the threshold shares no band.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_chance: float = 1e-7

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or not 0 < self.miss_chance < 1
        ):
            raise ValueError(f"not a usable similarity: {self}")

    @property
    def n_bands(self) -> int:
        band_miss_prob = 1 - self.threshold**_BAND_ROWS
        return (
            math.ceil(math.log(self.miss_chance, band_miss_prob))
            if band_miss_prob
            else 1
        )

    def reached(self, intersection_size, union_size):
        """Check whether the Jaccard similarity meets the threshold, in exact integer arithmetic."""
        ratio = Fraction(self.threshold).limit_denominator(10_000)
        return intersection_size * ratio.denominator >= union_size * ratio.numerator


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    block_bytes: int = 2**20,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    Words are split on ASCII whitespace and ASCII-lowercased. A text shorter than the shingle size
    has one shingle. Null or blank text has none and matches nothing. ``component_id`` is the
    smallest ID in the connected component, and only that document is ``kept``. Texts are not
    truncated, and empty input gives empty output. IDs are handled as in
    :mod:`loanloom.llm.documents`.

    Each task compares two blocks of about ``block_bytes`` at a time. The block size does not
    affect the result.
    """
    texts = select_document_texts(docs)
    minhashes = materialize(_compute_minhashes(texts, similarity))
    exact_edges = materialize(_find_exact_duplicate_edges(minhashes))
    candidates = materialize(
        _find_lsh_candidates(prefiltered_anti_join(minhashes, exact_edges))
    )
    components = connected_components(
        _find_bucket_leader_edges(texts, candidates, similarity)
    )
    edges = components.union(exact_edges)

    labeled = with_components(candidates, components)
    unresolved_members = labeled.join(
        _aggregate_shared_keys(labeled, "bucket", COMPONENT), "bucket", "left_semi"
    )
    unresolved = materialize(unresolved_members.select(DOC_ID, COMPONENT).distinct())
    if not unresolved.isEmpty():
        unresolved = materialize(prefiltered_inner_join(texts, unresolved))
        edges = edges.union(
            _find_cross_component_edges(unresolved, similarity, block_bytes)
        )
    components = connected_components(edges)
    result = with_components(minhashes.select(DOC_ID, "n_shingles"), components)
    return result.withColumn("kept", col(DOC_ID) == col(COMPONENT))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` keeps, with all their columns."""
    docs = deduplicate_by_id(docs)
    duplicates = find_near_duplicates(docs, similarity).filter("NOT kept")
    return prefiltered_anti_join(docs, materialize(duplicates.select(DOC_ID)))


def _compute_minhashes(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def hash_chunk(chunk: pa.RecordBatch) -> dict:
        shingle_sets = hash_shingles(chunk[TEXT], similarity.shingle_words)
        non_empty = shingle_sets.lengths > 0
        keys = compute_band_keys(
            compute_signatures(shingle_sets, similarity.n_bands * _BAND_ROWS)[
                non_empty
            ],
            _BAND_ROWS,
        )
        buckets = to_list_array(
            lengths_to_offsets(non_empty * similarity.n_bands),
            keys.ravel().view(np.int64),
        )
        return {
            DOC_ID: chunk[DOC_ID],
            "n_shingles": shingle_sets.lengths,
            "digest": [
                hashlib.sha256(text.as_buffer()).digest() for text in chunk[TEXT]
            ],
            "buckets": buckets,
        }

    schema = f"{DOC_ID} long, n_shingles long, digest binary, buckets array<long>"
    return map_texts(texts, hash_chunk, schema)


def _aggregate_shared_keys(
    df: DataFrame, key_col: str, value_col: str, *extra_aggs: Column
) -> DataFrame:
    """Return the minimum ID, row count and ``extra_aggs`` for keys whose ``value_col`` varies.

    The result is materialized so that Spark can split a skewed key when joining it back to ``df``.
    """
    key_stats = df.groupBy(key_col).agg(
        F.min(DOC_ID).alias("first_holder"),
        count("*").alias("n_holders"),
        *extra_aggs,
        (F.min(value_col) < F.max(value_col)).alias("varies"),
    )
    return materialize(key_stats.filter("varies").drop("varies"))


def _find_exact_duplicate_edges(minhashes: DataFrame) -> DataFrame:
    """Return an edge from each non-blank exact duplicate to the smallest ID with the same text."""
    digests = minhashes.filter("n_shingles > 0").select(DOC_ID, "digest")
    duplicates = digests.join(
        _aggregate_shared_keys(digests, "digest", DOC_ID), "digest"
    )
    return duplicates.filter(f"{DOC_ID} != first_holder").select(DOC_ID, "first_holder")


def _find_lsh_candidates(minhashes: DataFrame) -> DataFrame:
    """Return the members of every bucket that contains more than one document.

    ``company`` is the sum of a document's bucket sizes. In a group of edited copies, the
    original text has the highest value.
    """
    members = minhashes.select(DOC_ID, explode("buckets").alias("bucket"))
    total_bucket_size = (
        F.sum("n_holders").over(Window.partitionBy(DOC_ID)).alias("company")
    )
    candidates = members.join(
        _aggregate_shared_keys(members, "bucket", DOC_ID), "bucket"
    )
    return candidates.select(DOC_ID, "bucket", total_bucket_size)


def _find_bucket_leader_edges(
    texts: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return verified edges from each document to its most frequent bucket leader."""

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leader, leader_shingles = None, set()
        for batch in batches:
            doc_texts, leader_texts = (
                batch[name].cast(pa.binary()) for name in (TEXT, "led_by")
            )
            is_match = []
            for row, next_leader in enumerate(batch["leader"].to_pylist()):
                if next_leader != leader:
                    leader = next_leader
                    leader_shingles = shingle_set(
                        leader_texts[row].as_py(), similarity.shingle_words
                    )
                shingles = shingle_set(doc_texts[row].as_py(), similarity.shingle_words)
                overlap = len(shingles & leader_shingles)
                is_match.append(
                    similarity.reached(
                        overlap, len(shingles) + len(leader_shingles) - overlap
                    )
                )
            yield batch.select([DOC_ID, "leader"]).filter(
                pa.array(is_match, pa.bool_())
            )

    leader_id = min_by(DOC_ID, struct(-col("company"), DOC_ID)).alias("leader")
    leaders = materialize(candidates.groupBy("bucket").agg(leader_id))
    non_leaders = candidates.join(leaders, "bucket").filter(f"{DOC_ID} != leader")
    pairs = materialize(
        non_leaders.groupBy(DOC_ID).agg(mode("leader", True).alias("leader"))
    )
    leader_texts, _ = split_by_key_bitmap(
        texts, pairs.select(col("leader").alias(DOC_ID)), DOC_ID
    )
    text_pairs = prefiltered_inner_join(texts, pairs).join(
        leader_texts.toDF("leader", "led_by"), "leader"
    )
    return map_batches(text_pairs, verify_pairs, f"{DOC_ID} long, leader long")


def _build_candidate_groups(
    unresolved: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Group documents by prefix filtering so that every cross-component edge is within one group.

    Shingles are ordered by ascending frequency, starting with those unique to one component. In
    each of two matching documents, the first shared shingle is followed by enough others to reach
    the threshold against the smallest document containing that shingle. Documents that share only
    a frequent passage fail this test.
    """

    def explode_shingles(chunk: pa.RecordBatch) -> dict:
        shingle_sets = hash_shingles(chunk[TEXT], similarity.shingle_words)
        row_indices = np.repeat(np.arange(len(chunk)), shingle_sets.lengths)
        keys = {name: chunk[name].take(row_indices) for name in (DOC_ID, COMPONENT)}
        return {
            **keys,
            "n_shingles": shingle_sets.lengths[row_indices],
            "shingle": shingle_sets.values,
        }

    schema = f"{DOC_ID} long, {COMPONENT} long, n_shingles long, shingle long"
    shingles = map_texts(unresolved, explode_shingles, schema)
    shared_shingles = _aggregate_shared_keys(
        shingles, "shingle", COMPONENT, F.min("n_shingles").alias("smallest")
    )
    frequency_window = Window.partitionBy(DOC_ID).orderBy(desc("n_holders"), "shingle")
    max_overlap = row_number().over(frequency_window).cast("long")
    min_union = col("n_shingles") + greatest(col("smallest") - max_overlap, lit(0))
    in_prefix = similarity.reached(max_overlap, min_union)
    prefixes = (
        shingles.join(shared_shingles, "shingle")
        .withColumn("early", in_prefix)
        .filter("early")
    )
    prefixes = materialize(prefixes.select(DOC_ID, COMPONENT, "shingle"))
    prefix_matches = prefixes.join(
        _aggregate_shared_keys(prefixes, "shingle", COMPONENT), "shingle"
    )
    return connected_components(
        prefix_matches.select(DOC_ID, "first_holder").distinct()
    )


def _build_block_pairs(members: DataFrame, block_bytes: int) -> DataFrame:
    """Hash-partition each candidate group into blocks and generate the block pairs to compare.

    The largest component by bytes is the core, and the rest form the fringe. Core blocks need not
    be compared with each other, so a large group of duplicates is paired only with the few fringe
    blocks. When the fringe is small and cheap to replicate, the core is split into smaller blocks
    to increase parallelism.
    """
    core_bytes = F.max("weight")
    fringe_bytes = F.sum("weight") - F.max("weight")
    core_block_bytes = least(
        greatest(fringe_bytes, lit(block_bytes // 16)), lit(block_bytes)
    )
    component_sizes = members.groupBy("neighbourhood", COMPONENT).agg(
        F.sum("weight").alias("weight")
    )
    layouts = component_sizes.groupBy("neighbourhood").agg(
        max_by(COMPONENT, struct("weight", COMPONENT)).alias("core"),
        ceil(core_bytes / core_block_bytes).alias("n_core"),
        ceil(fringe_bytes / block_bytes).alias("n_fringe"),
    )
    in_core = f"{COMPONENT} = core"
    id_hash = f"xxhash64({DOC_ID})"
    blocks = members.join(
        materialize(layouts.filter("n_fringe > 0")), "neighbourhood"
    ).selectExpr(
        DOC_ID,
        "neighbourhood",
        f"if({in_core}, n_fringe + pmod({id_hash}, n_core), pmod({id_hash}, n_fringe)) AS own",
        f"explode(sequence(0, n_fringe + if({in_core}, 0, n_core) - 1)) AS met",
    )
    return blocks.filter("own != met").selectExpr(
        DOC_ID, "neighbourhood", "least(own, met) AS low", "greatest(own, met) AS high"
    )


def _find_cross_component_edges(
    unresolved: DataFrame, similarity: SimilarityConfig, block_bytes: int
) -> DataFrame:
    """Return edges connecting all components of ``unresolved`` that have matching documents."""
    doc_bytes = greatest(octet_length(TEXT), lit(_MIN_DOCUMENT_BYTES)).alias("weight")
    members = unresolved.select(DOC_ID, COMPONENT, doc_bytes)
    members = with_components(
        members, _build_candidate_groups(unresolved, similarity), "neighbourhood"
    )
    block_pairs = prefiltered_inner_join(
        unresolved, materialize(_build_block_pairs(members, block_bytes))
    )

    def find_edges(block_pair: pa.Table) -> pa.Table:
        edges = np.array(
            _find_spanning_edges(block_pair, similarity), np.int64
        ).reshape(-1, 2)
        return pa.table({"one": edges[:, 0], "other": edges[:, 1]})

    return block_pairs.groupBy("neighbourhood", "low", "high").applyInArrow(
        find_edges, _EDGE_SCHEMA
    )


def _find_spanning_edges(
    block_pair: pa.Table, similarity: SimilarityConfig
) -> list[tuple[int, int]]:
    """Merge components with matching documents in a block pair and return one edge per merge."""
    shingle_ids: dict[tuple, int] = {}
    shingle_sets = []
    for text in block_pair[TEXT].cast(pa.binary()):
        shingles = shingle_set(text.as_py(), similarity.shingle_words)
        shingle_sets.append(
            np.array(
                [
                    shingle_ids.setdefault(shingle, len(shingle_ids))
                    for shingle in shingles
                ]
            )
        )
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    flat_shingles = np.concatenate(shingle_sets)
    doc_offsets = lengths_to_offsets(sizes)[:-1]
    labels = block_pair[COMPONENT].to_numpy().copy()
    unique_labels, counts = np.unique(labels, return_counts=True)
    edges = []
    for row in np.flatnonzero(labels != unique_labels[counts.argmax()]):
        if len(edges) == len(unique_labels) - 1:
            break
        shingle_mask = np.zeros(len(shingle_ids), bool)
        shingle_mask[shingle_sets[row]] = True
        overlap = np.add.reduceat(
            shingle_mask[flat_shingles], doc_offsets, dtype=np.int64
        )
        is_match = similarity.reached(overlap, sizes + sizes[row] - overlap)
        matched_labels = np.unique(labels[is_match & (labels != labels[row])])
        edges += [(labels[row], label) for label in matched_labels]
        labels[np.isin(labels, matched_labels)] = labels[row]
    return edges
