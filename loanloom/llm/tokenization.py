"""Tokenize documents and split them into pieces that fit a training sequence."""

import functools
import itertools
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from loanloom.llm.documents import DOC_ID, TEXT, select_document_texts
from loanloom.llm.kernels import arrays
from loanloom.llm.kernels.arrays import RaggedArray, Words
from loanloom.llm.tasks import iter_chunk_slices, map_texts

_MAX_CACHE_BYTES = 2**26

# Encoding a chunk takes about 40 times its size in memory, plus one scan of the word cache.
_CHUNK_BYTES = 2**20

# Sample texts for detecting whether whitespace, context or case affects a word's token ids.
_PROBE_TEXTS = (
    "New York is  in the\tUnited States.\n\nIt's 1 2 ,  ok?! Yes; no: x.org, Éclair\r\n",
    " a\x0bb\x0cc ",
    " ",
    "",
)

_CLAUSE_PUNCTUATION = b".,;:!?"
_WORDS_PER_CALL = 256


def _normalise_words(texts: pa.Array) -> pa.Array:
    """Lowercase the initials of capitalised words and separate clause punctuation from words."""
    data, offsets = arrays.encode_utf8_lines(texts)
    is_lower = data - ord("a") < 26
    initials = 1 + np.flatnonzero(
        (data[:-2] <= 32) & (data[1:-1] - ord("A") < 26) & is_lower[2:]
    )
    is_punct = functools.reduce(
        np.logical_or, (data[1:] == char for char in _CLAUSE_PUNCTUATION)
    )
    punct_positions = 1 + np.flatnonzero(is_lower[:-1] & is_punct)
    normalised = np.insert(data, punct_positions, ord(" "))
    normalised[initials + np.searchsorted(punct_positions, initials)] += ord("a") - ord(
        "A"
    )
    return RaggedArray(
        normalised, offsets + np.searchsorted(punct_positions, offsets)
    ).to_binary()


class CachingEncoder:
    """Tokenizer wrapper that caches token ids per word when doing so does not change the output.

    Caching applies if the tokenizer drops whitespace, ignores case and splits on clause
    punctuation. Otherwise, full texts are encoded directly. The cache size is bounded.
    """

    def __init__(self, definition: str):
        # Spark already runs a task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab().items()
        self._word_ends = [
            id_ for token, id_ in vocabulary if suffix and token.endswith(suffix)
        ]
        self._forget()
        added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probes = pa.array(
            [*_PROBE_TEXTS, *(f" {token} {token.capitalize()}" for token in added)]
        )
        self.by_word = (
            self._whole(probes).to_arrow() == self._word_by_word(probes).to_arrow()
        )

    def encode(self, texts: pa.Array) -> RaggedArray:
        return self._word_by_word(texts) if self.by_word else self._whole(texts)

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.binary()), pa.array(
            [], pa.list_(pa.uint32())
        )

    def _whole(self, texts: pa.Array) -> RaggedArray:
        values, lengths = [np.empty(0, np.uint32)], []
        for row_slice in iter_chunk_slices(texts):
            strings = arrays.decode_texts(texts[row_slice])
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            ids = [encoding.ids for encoding in encodings]
            values.append(np.fromiter(itertools.chain.from_iterable(ids), np.uint32))
            lengths += map(len, ids)
        return RaggedArray(
            np.concatenate(values),
            arrays.lengths_to_offsets(np.array(lengths, np.int64)),
        )

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Encode and cache new words, and return their indices in insertion order."""
        *strings, _ = str(
            arrays.encode_utf8_lines(words).values, errors="replace"
        ).split("\n")
        is_alpha = np.fromiter(map(str.isalpha, strings), bool)
        alpha_idx = np.flatnonzero(is_alpha)
        other_idx = np.flatnonzero(~is_alpha)
        encoded = self._of_letters([*itertools.compress(strings, is_alpha)])
        encoded = [encoded.to_arrow(), self._whole(words.take(other_idx)).to_arrow()]
        order = np.concatenate([alpha_idx, other_idx])
        self._ids = pa.concat_arrays([self._ids, *encoded])
        self._words = pa.concat_arrays([self._words, words.take(order)])
        return order

    def _of_letters(self, words: list[str]) -> RaggedArray:
        """Encode alphabetic words, many per call if end-of-word tokens mark their boundaries."""
        starts = range(0, len(words), _WORDS_PER_CALL)
        lines = [" ".join(words[start : start + _WORDS_PER_CALL]) for start in starts]
        ids = self._whole(pa.array(lines, pa.string())).values
        ends = 1 + np.flatnonzero(np.isin(ids, self._word_ends))
        if len(ends) != len(words):
            return self._whole(pa.array(words))
        return RaggedArray(ids, np.concatenate([[0], ends]))

    def _word_by_word(self, texts: pa.Array) -> RaggedArray:
        if self._words.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        words = Words(_normalise_words(texts))
        dict_array = words.to_arrow().dictionary_encode()
        dict_idx = (
            pc.index_in(self._words, value_set=dict_array.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        hits = np.flatnonzero(dict_idx >= 0)
        cache_idx = np.full(len(dict_array.dictionary), -1)
        cache_idx[dict_idx[hits]] = hits
        misses = np.flatnonzero(cache_idx < 0)
        n_cached = len(self._words)
        order = self._learn(dict_array.dictionary.take(misses))
        cache_idx[misses[order]] = n_cached + np.arange(len(misses))
        ids = self._ids.take(cache_idx).take(dict_array.indices)
        return RaggedArray(
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[words.offsets].astype(np.int64),
        )


@functools.lru_cache(maxsize=1)
def _get_worker_encoder(definition: str) -> CachingEncoder:
    """Return one encoder per worker process, so that its word cache is reused across tasks."""
    return CachingEncoder(definition)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str | Path, eos_id: int, max_tokens: int
) -> DataFrame:
    """Tokenize documents into pieces with ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    Each text is encoded in full, without special tokens, and ``eos_id`` is appended. Documents
    longer than ``max_tokens`` are split, and only the last piece may be shorter than that.
    ``ids`` contains little-endian unsigned 32-bit integers. A null or empty text yields only
    ``eos_id``. Empty input yields empty output. Document ids follow :mod:`loanloom.llm.documents`.

    ``tokenizer_file`` is a JSON file in the ``tokenizers`` format. It is read once and broadcast
    to the executors.
    """
    if max_tokens < 1:
        raise ValueError("a piece holds at least one token")
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    definition = docs.sparkSession.sparkContext.broadcast(definition)

    def tokenize_chunk(chunk: pa.RecordBatch) -> dict:
        encoded = _get_worker_encoder(definition.value).encode(chunk[TEXT])
        ids = np.insert(encoded.values, encoded.offsets[1:], eos_id).astype(
            "<u4", copy=False
        )
        n_pieces = encoded.lengths // max_tokens + 1
        row = np.repeat(np.arange(len(chunk)), n_pieces)
        piece = arrays.concat_ranges(0, n_pieces)
        lengths = np.minimum(encoded.lengths[row] + 1 - piece * max_tokens, max_tokens)
        token_bytes = RaggedArray(
            ids.view(np.uint8), ids.itemsize * arrays.lengths_to_offsets(lengths)
        )
        return {
            DOC_ID: chunk[DOC_ID].take(row),
            "piece": piece,
            "start": piece * max_tokens,
            "length": lengths,
            "ids": token_bytes.to_binary(),
        }

    schema_ddl = f"{DOC_ID} long, piece int, start long, length long, ids binary"
    return map_texts(
        select_document_texts(docs), tokenize_chunk, schema_ddl, _CHUNK_BYTES
    )
