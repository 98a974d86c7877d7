"""Language identification by multinomial naive Bayes over hashed character n-grams."""

import functools
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, isnotnull

from loanloom.llm.documents import TEXT, text_or_empty
from loanloom.llm.kernels import arrays
from loanloom.llm.tasks import (
    iter_chunk_slices,
    iter_chunks,
    map_batches,
    prepare_workers,
)

LANG = "lang"
UNDETERMINED = "und"

# Maximum model size in cells (languages times buckets). Caps the broadcast at 128 MiB.
MAX_MODEL_CELLS = 2**25

_SPACE = ord(" ")


@functools.cache
def _build_letter_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables for each code point's normalised form and whether it is a letter."""
    major_categories = arrays.unicode_categories().astype("S1")
    is_word_char = np.isin(major_categories, [b"L", b"M"])
    return (
        np.where(is_word_char, arrays.unicode_lower_case(), np.uint32(_SPACE)),
        major_categories == b"L",
    )


@dataclass(frozen=True)
class NGramHasher:
    """Hashes character n-grams of length 1 to ``longest`` into ``2**bits`` buckets.

    Letters are lowercased, and each run of other characters is collapsed to one space.
    """

    longest: int = 3
    bits: int = 17

    @property
    def n_buckets(self) -> int:
        return 2**self.bits

    def prepare(self, texts: pa.Array) -> tuple[np.ndarray, arrays.RaggedArray]:
        """Return a mask of texts containing a letter, and all texts normalised and space-padded."""
        code_points, offsets = arrays.to_code_points(
            [f" {text} " for text in arrays.decode_texts(texts)]
        )
        normalisation_table, is_letter = _build_letter_tables()
        has_letter = np.logical_or.reduceat(is_letter.take(code_points), offsets[:-1])
        code_points = normalisation_table.take(code_points)
        keep_mask = (code_points != _SPACE) | (np.roll(code_points, 1) != _SPACE)
        keep_mask[offsets[:-1]] = True
        lengths = np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64)
        return has_letter, arrays.RaggedArray(
            code_points[keep_mask], arrays.lengths_to_offsets(lengths)
        )

    def buckets(self, characters: arrays.RaggedArray) -> Iterator[np.ndarray]:
        """For each n-gram length, yield the bucket of the n-gram ending at each character.

        Together with ``characters.offsets``, each array forms a sparse count matrix in CSR format.
        N-grams that cross a text boundary go to the sentinel bucket ``n_buckets``.
        """
        state = np.zeros(len(characters.values), np.uint32)
        for lookback in range(self.longest):
            state = (np.roll(state, 1) ^ characters.values) * 0x9E3779B1
            state ^= state >> 15
            buckets = (state * 0x85EBCA6B >> (32 - self.bits)).astype(np.intp)
            boundary_positions = arrays.concat_ranges(
                characters.offsets[:-1], np.minimum(characters.lengths, lookback)
            )
            buckets[boundary_positions] = self.n_buckets
            yield buckets

    def log_chance(self, characters: arrays.RaggedArray) -> np.ndarray:
        """Return each text's log likelihood under a uniform distribution over buckets."""
        n_grams = sum(
            np.maximum(characters.lengths - lookback, 0)
            for lookback in range(self.longest)
        )
        return -np.log(self.n_buckets) * n_grams


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Naive Bayes language classifier.

    ``log_likelihoods`` has a row per language and a column per bucket. The sentinel column is 0.
    """

    ngrams: NGramHasher
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's most likely language, its posterior and a ``has_letter`` flag."""
        has_letter, characters = self.ngrams.prepare(texts)
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            log_likelihoods = np.zeros((len(self.languages), len(texts)))
            for buckets in self.ngrams.buckets(characters):
                for total, weights in zip(log_likelihoods, self.log_likelihoods):
                    terms = weights.take(buckets)
                    total += np.add.reduceat(
                        terms, characters.offsets[:-1], dtype=np.float64
                    )
            log_joint = log_likelihoods[:, has_letter] + self.log_priors[:, None]
            labels[has_letter] = np.array(self.languages, object)[
                log_joint.argmax(axis=0)
            ]
            scores[has_letter] = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(
                axis=0
            )
            # The posterior only compares known languages, so it is near 1 even for an unknown one.
            scores[log_likelihoods.max(axis=0) < self.ngrams.log_chance(characters)] = 0
        values = [pa.array(labels, pa.string()), pa.array(scores), pa.array(has_letter)]
        return pa.StructArray.from_arrays(values, ["lang_pred", "score", "has_letter"])


def fit_language_model(
    labelled: DataFrame, ngrams: NGramHasher = NGramHasher(), smoothing: float = 0.5
) -> LanguageModel:
    """Train on the full ``text`` of every row with a non-null ``lang``.

    Tasks pre-aggregate counts in dense arrays, so the shuffled and collected data is bounded by
    the model size. A language is included only if at least one of its texts contains a letter, so
    the model may have no languages.
    """
    rows = labelled.select(
        col(LANG).cast("string").alias(LANG), text_or_empty().alias(TEXT)
    )
    rows = rows.filter(isnotnull(LANG))
    max_languages = MAX_MODEL_CELLS // ngrams.n_buckets
    labels = sorted(
        row[LANG] for row in rows.select(LANG).distinct().take(max_languages + 1)
    )
    if len(labels) > max_languages:
        raise ValueError(
            f"more than {max_languages} languages need fewer than {ngrams.bits} hash bits"
        )
    label_to_index = {label: index for index, label in enumerate(labels)}
    sentinel = ngrams.n_buckets

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(sentinel + 1, np.int64))
        for batch in batches:
            for label in batch[LANG].unique():
                total = totals[label_to_index[label.as_py()]]
                for chunk in iter_chunks([batch.filter(pc.equal(batch[LANG], label))]):
                    has_letter, characters = ngrams.prepare(chunk[TEXT])
                    for buckets in ngrams.buckets(characters):
                        total[:sentinel] += np.bincount(buckets, minlength=sentinel)[
                            :sentinel
                        ]
                    total[sentinel] += has_letter.sum()
        for index, total in totals.items():
            nonzero = np.flatnonzero(total)
            yield pa.record_batch(
                {"cell": index * (sentinel + 1) + nonzero, "n": total[nonzero]}
            )

    aggregated = (
        map_batches(rows, count_ngrams, "cell long, n long")
        .groupBy("cell")
        .agg(F.sum("n"))
    )
    cells, cell_counts = (column.to_numpy() for column in aggregated.toArrow().columns)
    counts = np.zeros((len(labels), sentinel + 1), np.float32)
    counts.ravel()[cells] = cell_counts
    # While counting, the sentinel bucket holds the number of texts that contain a letter.
    trained_indices = np.flatnonzero(counts[:, sentinel])
    n_texts = counts[trained_indices, sentinel].astype(np.float64)
    weights = counts[trained_indices] + smoothing
    weights /= weights[:, :sentinel].sum(axis=1, keepdims=True)
    weights[:, sentinel] = 1
    languages = tuple(labels[index] for index in trained_indices)
    return LanguageModel(
        ngrams, languages, np.log(n_texts / n_texts.sum()), np.log(weights)
    )


def _build_prediction_column(spark: SparkSession, model: LanguageModel) -> Column:
    prepare_workers(spark)
    broadcast_model = spark.sparkContext.broadcast(model)

    @arrow_udf("lang_pred string, score double, has_letter boolean")
    def predict(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                broadcast_model.value.predict(texts[rows])
                for rows in iter_chunk_slices(texts)
            ]
        )

    return predict(text_or_empty())


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its posterior probability ``score``, predicted from the full text.

    Null texts and texts without letters get ``und`` and score 0, as do all texts if the model has
    no languages. A text whose likelihood is below the uniform baseline for every language, such as
    one in an unseen script, gets the most likely language and score 0. Ties are broken
    alphabetically. Rows are scored independently and all are kept, including duplicates. Existing
    ``lang_pred`` and ``score`` columns are overwritten.
    """
    prediction = _build_prediction_column(docs.sparkSession, model)
    return docs.withColumns({name: prediction[name] for name in ("lang_pred", "score")})


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, least_score: float = 0.5
) -> DataFrame:
    """Return the rows whose language score is at least ``least_score``, with all their columns.

    Texts without letters are always dropped. A model with no languages keeps all other rows.
    """
    prediction = _build_prediction_column(docs.sparkSession, model)
    least_score = least_score if model.languages else 0.0
    return docs.filter(prediction["has_letter"] & (prediction["score"] >= least_score))
