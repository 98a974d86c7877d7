"""Multi-pattern glob matching with a bit-parallel Shift-And automaton."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from loanloom.llm.kernels.arrays import encode_utf8_lines

# Maximum number of automaton states. At this limit the two mask tables take 64 MiB.
MAX_STATES = 2**20

_WORDS_PER_BATCH = 2**16
_IS_UTF8_CONTINUATION = (np.arange(256) >> 6) == 0b10


class GlobAutomaton:
    """Matches whole strings against patterns with ``*`` (any sequence) and ``?`` (one character).

    Each pattern uses one bit for its start state and one per literal byte or ``?``. The bits of
    all patterns are packed into 64-bit words. Each input byte advances an active state if the next
    state accepts it. States with a self-loop on that byte, such as those before ``*``, stay active.
    """

    def __init__(self, patterns: Sequence[str]):
        encoded = [pattern.encode() for pattern in patterns]
        self._ends = np.cumsum(
            [1 + len(pattern.replace(b"*", b"")) for pattern in encoded]
        )
        n_states = int(self._ends[-1]) if encoded else 1
        if n_states > MAX_STATES:
            raise ValueError(
                f"the patterns need {n_states} states; the most is {MAX_STATES}"
            )
        n_words = -(-n_states // 64)
        self._advance, self._loop = np.zeros((2, 256, n_words), np.uint64)
        self._initial, self._accepting = np.zeros((2, n_words), np.uint64)
        state = 0
        for pattern in encoded:
            self._initial[state >> 6] |= _state_bitmask(state)
            for byte in pattern:
                if byte == ord("*"):
                    self._loop[:, state >> 6] |= _state_bitmask(state)
                    continue
                state += 1
                if byte == ord("?"):
                    self._advance[~_IS_UTF8_CONTINUATION, state >> 6] |= _state_bitmask(
                        state
                    )
                    self._loop[_IS_UTF8_CONTINUATION, state >> 6] |= _state_bitmask(
                        state
                    )
                else:
                    self._advance[byte, state >> 6] |= _state_bitmask(state)
            self._accepting[state >> 6] |= _state_bitmask(state)
            state += 1

    def first_match(self, strings: pa.Array) -> np.ndarray:
        """Return the index of the first matching pattern for each string, or -1 if none match."""
        lines = encode_utf8_lines(strings)
        lengths = lines.lengths - 1
        longest_first = np.argsort(-lengths)
        matches = np.empty(len(strings), np.int32)
        batch_size = max(1, _WORDS_PER_BATCH // len(self._initial))
        for start in range(0, len(strings), batch_size):
            rows = longest_first[start : start + batch_size]
            accepted = (
                self._run(lines.values, lines.offsets[rows], lengths[rows])
                & self._accepting
            )
            word_indices = (accepted != 0).argmax(axis=1)
            bits = accepted[np.arange(len(rows)), word_indices]
            lowest_set_bit = np.frexp((bits & -bits).astype(np.float64))[1] - 1
            pattern_indices = np.searchsorted(
                self._ends, 64 * word_indices + lowest_set_bit, "right"
            )
            matches[rows] = np.where(bits != 0, pattern_indices, -1)
        return matches

    def _run(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return each string's final active states. Strings must be sorted longest first."""
        states = np.tile(self._initial, (len(starts), 1))
        for position, n_remaining in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0]))
        ):
            active = states[:n_remaining]
            byte = data[starts[:n_remaining] + position]
            shifted = active << 1
            shifted[:, 1:] |= active[:, :-1] >> 63
            active &= self._loop[byte]
            active |= shifted & self._advance[byte]
        return states


def _state_bitmask(state: int) -> np.uint64:
    return np.uint64(1 << (state & 63))
