"""Language model scoring with a byte-level context-tree weighting model and a unigram baseline.

Both models are count tables over the full training corpus, and neither is broadcast. For scoring,
documents are hash-partitioned into blocks of bounded size. Each block looks up its distinct
n-grams and words once, and is cogrouped with the results in a single task. An n-gram that occurs
in every document therefore costs one row per block.

The context trees are split at depth 2. Contexts ending in the same two bytes form a subtree of at
most 256**3 n-grams, whose weights are computed in one task. Only the fixed-size top levels are
collected to the driver.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    lit,
    octet_length,
    pmod,
    shiftright,
    xxhash64,
)

from loanloom.llm.documents import DOC_ID, TEXT, select_document_texts, text_or_empty
from loanloom.llm.kernels import arrays, context_tree
from loanloom.llm.kernels.arrays import RaggedArray, Words
from loanloom.llm.tasks import (
    iter_chunks,
    coalesce_batches,
    split_batch,
    map_batches,
    prepare_workers,
)
from loanloom.storage.tables import materialize

_ROOT_DEPTH = 2
_MAX_DEPTH = 4
_COUNT_BATCH_BYTES = 2**25
_SCORE_SCHEMA = f"{DOC_ID} long, n_tokens long, n_known long, base_score double, score double, n_bytes long"


@dataclass(frozen=True, eq=False)
class CorpusModel:
    """Training corpus statistics. Both count tables are materialized in shared storage."""

    depth: int
    gram_counts: DataFrame
    crown: context_tree.TopLevels
    word_counts: DataFrame
    n_texts: int
    n_tokens: int
    n_distinct_tokens: int


def fit_corpus_model(train: DataFrame, depth: int = 4) -> CorpusModel:
    """Count the n-grams and words in each row's full ``text``, with ``depth`` bytes of context.

    A text's tokens are its ASCII-lowercased words plus an end-of-text token. Its bytes are those
    words joined by spaces and terminated by a newline. Null text is treated as empty, and
    duplicate rows are counted each time. With empty input, every byte costs eight bits.
    """
    if not _ROOT_DEPTH <= depth <= _MAX_DEPTH:
        raise ValueError(f"the depth is {_ROOT_DEPTH} to {_MAX_DEPTH} bytes")
    texts = train.select(text_or_empty().alias(TEXT))

    def aggregate_counts(key_col: str, key_type: str, count_fn: Callable) -> DataFrame:
        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in coalesce_batches(
                batches, _COUNT_BATCH_BYTES, lambda b: b.nbytes
            ):
                yield from split_batch(pa.record_batch(count_fn([batch])))

        partial_counts = map_batches(
            texts, count_partition, f"{key_col} {key_type}, n long"
        )
        return materialize(partial_counts.groupBy(key_col).agg(F.sum("n").alias("n")))

    gram_counts = aggregate_counts(
        "gram", "long", lambda batches: _count_grams(batches, depth)
    )
    word_counts = aggregate_counts("word", "binary", _count_words)
    n_distinct, n_words = word_counts.agg(count("*"), F.sum("n")).first()
    n_texts = texts.count()
    return CorpusModel(
        depth=depth,
        gram_counts=gram_counts,
        crown=_build_top_levels(gram_counts, depth),
        word_counts=word_counts,
        n_texts=n_texts,
        n_tokens=(n_words or 0) + n_texts,
        n_distinct_tokens=n_distinct + (n_texts > 0),
    )


def score_documents(
    docs: DataFrame, model: CorpusModel, *, block_bytes: int = 2**24
) -> DataFrame:
    """Score each document's full text, tokenized as in :func:`fit_corpus_model`.

    ``score`` is the log10 probability of its ``n_bytes`` under the context trees, which scoring
    does not update, and ``bits_per_byte`` is the code length. ``base_score`` is the log10
    probability of its ``n_tokens`` under a unigram model with add-one smoothing; ``n_known`` of
    those tokens occurred in training. Null or blank text has only the end-of-text token, and
    empty input gives empty output. IDs are handled as in :mod:`loanloom.llm.documents`. The
    result does not depend on ``block_bytes``.
    """
    spark = docs.sparkSession
    texts = select_document_texts(docs)
    prepare_workers(spark)
    n_bytes = texts.agg(F.sum(octet_length(TEXT) + 64)).first()[0] or 1
    n_blocks = math.ceil(n_bytes / block_bytes)
    # Spread even a small corpus across the available cores.
    n_blocks = max(
        n_blocks, min(spark.sparkContext.defaultParallelism, n_bytes // 2**20)
    )
    n_partitions = max(n_blocks, int(spark.conf.get("spark.sql.shuffle.partitions")))
    texts_with_block = texts.withColumn("block", pmod(xxhash64(DOC_ID), lit(n_blocks)))
    # Lookup key extraction and scoring reuse this single shuffle of the texts.
    blocks = texts_with_block.repartition(n_partitions, "block").groupBy("block")
    depth = model.depth

    def get_lookup_keys(key_col: str, key_type: str, count_fn: Callable) -> DataFrame:
        def extract_keys(block: pa.Table) -> pa.Table:
            keys = count_fn(block.to_batches())[key_col]
            return pa.table(
                {"block": pa.repeat(block["block"][0], len(keys)), key_col: keys}
            )

        return blocks.applyInArrow(extract_keys, f"block long, {key_col} {key_type}")

    query_grams = get_lookup_keys(
        "gram", "long", lambda batches: _count_grams(batches, depth)
    )
    # Both sides of the join reuse this shuffle, so the n-grams are extracted only once.
    query_grams = query_grams.where("gram IS NOT NULL").repartition(
        n_partitions, "gram"
    )
    gram_lookup = query_grams.join(_compute_gram_log_probs(query_grams, model), "gram")
    word_lookup = get_lookup_keys("word", "binary", _count_words).join(
        model.word_counts, "word"
    )
    lookup = gram_lookup.unionByName(word_lookup, allowMissingColumns=True)
    n_end_tokens = model.n_texts
    denominator = model.n_tokens + model.n_distinct_tokens + 1

    def score(block: pa.Table, block_lookup: pa.Table) -> pa.Table:
        return _score_block(block, block_lookup, depth, n_end_tokens, denominator)

    scores = blocks.cogroup(lookup.groupBy("block")).applyInArrow(score, _SCORE_SCHEMA)
    return scores.withColumn(
        "bits_per_byte", -col("score") / math.log10(2) / col("n_bytes")
    )


def _words_to_grams(words: Words, depth: int) -> RaggedArray:
    lines = arrays.encode_utf8_lines(words.joined())
    return RaggedArray(context_tree.extract_grams(lines, depth), lines.offsets)


def _count_grams(batches: list[pa.RecordBatch], depth: int) -> dict:
    gram_chunks = (
        _words_to_grams(Words(chunk[TEXT], lower=True), depth)
        for chunk in iter_chunks(batches)
    )
    chunk_counts = (
        np.unique(grams.values, return_counts=True) for grams in gram_chunks
    )
    partial_counts = pa.concat_tables(
        pa.table(list(columns), ["gram", "n"]) for columns in chunk_counts
    )
    totals = partial_counts.group_by("gram", use_threads=False).aggregate(
        [("n", "sum")]
    )
    return {
        "gram": totals["gram"].combine_chunks(),
        "n": totals["n_sum"].combine_chunks(),
    }


def _count_words(batches: list[pa.RecordBatch]) -> dict:
    word_chunks = [
        Words(chunk[TEXT], lower=True).to_arrow() for chunk in iter_chunks(batches)
    ]
    words, counts = pa.chunked_array(word_chunks, pa.binary()).value_counts().flatten()
    return {"word": words, "n": counts}


def _group_by_subtree(grams: DataFrame, depth: int) -> GroupedData:
    last_two_bytes = shiftright("gram", 8 * (depth - _ROOT_DEPTH)).bitwiseAND(0xFFFF)
    return grams.withColumn("subtree", last_two_bytes).groupBy("subtree")


def _compute_weights(subtree: pa.Table, depth: int) -> Iterator[tuple]:
    grams = subtree["gram"].to_numpy()
    counts = subtree["n"].to_numpy()
    return context_tree.compute_subtree_weights(grams, counts, depth, _ROOT_DEPTH)


def _build_top_levels(gram_counts: DataFrame, depth: int) -> context_tree.TopLevels:
    def compute_root_stats(subtree: pa.Table) -> pa.Table:
        return pa.concat_tables(
            pa.table(
                [
                    context_tree.get_parent_nodes(level.nodes),
                    *level.counts,
                    level.log_weighted,
                ],
                ["node", "zeros", "ones", "log_below"],
            )
            for level, *_ in _compute_weights(subtree, depth)
        )

    schema = "node long, zeros double, ones double, log_below double"
    root_stats = _group_by_subtree(gram_counts, depth).applyInArrow(
        compute_root_stats, schema
    )
    sums = root_stats.groupBy("node").sum("zeros", "ones", "log_below").toArrow()
    nodes, zeros, ones, child_log_probs = (column.to_numpy() for column in sums.columns)
    return context_tree.TopLevels(nodes, np.stack([zeros, ones]), child_log_probs)


def _compute_gram_log_probs(query_grams: DataFrame, model: CorpusModel) -> DataFrame:
    """Return the log10 probability of each queried n-gram's byte given its context."""
    depth = model.depth
    top_levels = query_grams.sparkSession.sparkContext.broadcast(model.crown)

    def predict(subtree: pa.Table) -> pa.Table:
        probs = (
            top_levels.value.mixed(*root_args)
            for _, *root_args in _compute_weights(subtree, depth)
        )
        log_probs = pa.table(
            {"gram": subtree["gram"], "log10_p": sum(map(np.log10, probs))}
        )
        return log_probs.filter(subtree["asked"])

    train_grams = model.gram_counts.selectExpr("gram", "n", "false AS asked")
    grams = train_grams.union(
        query_grams.selectExpr("gram", "0L", "block IS NOT NULL")
    ).groupBy("gram")
    grams = grams.agg(F.sum("n").alias("n"), bool_or("asked").alias("asked"))
    return _group_by_subtree(grams, depth).applyInArrow(
        predict, "gram long, log10_p double"
    )


def _score_block(
    block: pa.Table, lookup: pa.Table, depth: int, n_end_tokens: int, denominator: int
) -> pa.Table:
    known_grams, log10_p = lookup.select(["gram", "log10_p"]).drop_null().columns
    known_words, word_counts = lookup.select(["word", "n"]).drop_null().columns
    gram_index = pd.Index(known_grams.to_numpy())
    log10_p = log10_p.to_numpy()

    scores = []
    n_bytes = []
    n_words = []
    all_words = []
    for chunk in iter_chunks(block.to_batches()):
        words = Words(chunk[TEXT], lower=True)
        grams = _words_to_grams(words, depth)
        log_probs = log10_p[gram_index.get_indexer(grams.values)]
        scores.append(np.add.reduceat(log_probs, grams.offsets[:-1]))
        n_bytes.append(grams.lengths)
        n_words.append(words.counts)
        all_words.append(words.to_arrow())

    n_words = np.concatenate(n_words)
    word_indices = pc.index_in(
        pa.chunked_array(all_words), value_set=known_words.combine_chunks()
    )
    counts = word_counts.take(word_indices).fill_null(0).to_numpy()
    counts = np.insert(counts, np.cumsum(n_words), n_end_tokens)
    doc_offsets = arrays.lengths_to_offsets(n_words + 1)[:-1]
    return pa.table(
        {
            DOC_ID: block[DOC_ID],
            "n_tokens": n_words + 1,
            "n_known": np.add.reduceat(counts > 0, doc_offsets, dtype=np.int64),
            "base_score": np.add.reduceat(
                np.log10((counts + 1) / denominator), doc_offsets
            ),
            "score": np.concatenate(scores),
            "n_bytes": np.concatenate(n_bytes),
        }
    )
