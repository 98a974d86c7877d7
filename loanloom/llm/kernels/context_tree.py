"""Bit-level context-tree weighting (Willems, Shtarkov and Tjalkens, 1995) for byte sequences.

Each byte is decomposed into eight binary decisions. Each decision is identified by the preceding
bits and has its own context tree, whose nodes are the previous 0 to ``depth`` bytes. A node has
a Krichevsky-Trofimov (KT) probability for its observed bits and a weighted probability: the mean
of its KT probability and the product of its children's weighted probabilities. Both depend only
on counts, so the input can be processed in any order.

A *gram* packs a context and the next byte into an integer, with the oldest byte least significant.
A *node* is encoded as its context, shifted left by one byte, plus a decision.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from loanloom.llm.kernels.arrays import RaggedArray

_log_gamma = np.vectorize(math.lgamma, otypes=[np.float64])


class TreeLevel(NamedTuple):
    """The nodes at one tree depth. ``counts`` has one row per bit value (0 and 1)."""

    nodes: np.ndarray
    counts: np.ndarray
    log_weighted: np.ndarray
    own_share: np.ndarray

    def mixed(
        self, indices: np.ndarray, bits: np.ndarray, child_probs: np.ndarray
    ) -> np.ndarray:
        """Mix the KT probability of ``bits`` at the given node indices with ``child_probs``."""
        kt_probs = (self.counts[bits, indices] + 0.5) / (
            self.counts[:, indices].sum(axis=0) + 1
        )
        return (
            self.own_share[indices] * kt_probs
            + (1 - self.own_share[indices]) * child_probs
        )


def extract_grams(lines: RaggedArray, depth: int) -> np.ndarray:
    """Return the gram for each byte. Context before the start of a line is padded with newlines."""
    padded = np.pad(lines.values, (depth, 8))
    grams = np.ndarray(len(lines.values), "<i8", padded, strides=(1,)) & (
        256 ** (depth + 1) - 1
    )
    for position in range(depth):
        indices = lines.offsets[:-1][lines.lengths > position] + position
        padding = b"\n" * (depth - position)
        grams[indices] = grams[indices] & -(256 ** len(padding)) | int.from_bytes(
            padding, "little"
        )
    return grams


def compute_weighted_level(
    nodes: np.ndarray, counts: np.ndarray, child_log_probs: np.ndarray | None = None
) -> tuple[TreeLevel, np.ndarray]:
    """Aggregate rows by node, and return the tree level and each row's node index in it.

    ``child_log_probs`` is the log weighted probability of the child that each row represents.
    Omit it for leaves.
    """
    nodes, node_indices = np.unique(nodes, return_inverse=True)
    counts = np.stack([np.bincount(node_indices, row, len(nodes)) for row in counts])
    log_kt = _log_gamma(counts + 0.5).sum(axis=0) - 2 * math.lgamma(0.5)
    log_kt -= _log_gamma(counts.sum(axis=0) + 1)
    if child_log_probs is None:
        return TreeLevel(nodes, counts, log_kt, np.ones(len(nodes))), node_indices
    log_total = np.logaddexp(
        log_kt, np.bincount(node_indices, child_log_probs, len(nodes))
    )
    return (
        TreeLevel(nodes, counts, log_total - math.log(2), np.exp(log_kt - log_total)),
        node_indices,
    )


def get_parent_nodes(nodes: np.ndarray) -> np.ndarray:
    """Return each node's parent by dropping the oldest byte of its context."""
    return (nodes >> 16 << 8) | (nodes & 255)


def compute_subtree_weights(
    grams: np.ndarray, counts: np.ndarray, depth: int, root_depth: int
) -> Iterator[tuple[TreeLevel, np.ndarray, np.ndarray, np.ndarray]]:
    """Compute subtree weights from the leaves up to ``root_depth`` for each of the eight bits.

    ``grams`` must contain every gram of those subtrees, with its frequency in ``counts``. A count
    of 0 scores a gram without training on it. Yields the root level and, for each gram, its root
    node, its bit and that bit's probability at the root.
    """
    next_bytes = grams >> (8 * depth)
    contexts = grams & (256**depth - 1)
    for bit_index in range(8):
        decisions = (256 | next_bytes) >> (8 - bit_index)
        bits = (next_bytes >> (7 - bit_index)) & 1
        level, node_indices = compute_weighted_level(
            contexts << 8 | decisions, np.stack([1 - bits, bits]) * counts
        )
        probs = level.mixed(node_indices, bits, 0.0)
        for _ in range(depth - root_depth):
            level, parent_indices = compute_weighted_level(
                get_parent_nodes(level.nodes), level.counts, level.log_weighted
            )
            node_indices = parent_indices[node_indices]
            probs = level.mixed(node_indices, bits, probs)
        yield level, level.nodes[node_indices], bits, probs


class TopLevels:
    """Tree levels at depths 1 and 0, built from depth-2 node statistics summed by parent."""

    def __init__(
        self, nodes: np.ndarray, counts: np.ndarray, child_log_probs: np.ndarray
    ):
        dense = np.zeros((3, 256 * 256))
        dense[:, nodes] = [*counts, child_log_probs]
        self._last_byte, _ = compute_weighted_level(
            np.arange(256 * 256), dense[:2], dense[2]
        )
        level = self._last_byte
        self._no_context, _ = compute_weighted_level(
            get_parent_nodes(level.nodes), level.counts, level.log_weighted
        )

    def mixed(
        self, nodes: np.ndarray, bits: np.ndarray, probs: np.ndarray
    ) -> np.ndarray:
        """Return the model's probability of ``bits``, given their ``probs`` at depth-2 nodes."""
        probs = self._last_byte.mixed(get_parent_nodes(nodes), bits, probs)
        return self._no_context.mixed(nodes & 255, bits, probs)
