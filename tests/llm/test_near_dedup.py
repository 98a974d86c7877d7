import itertools
from random import Random

import numpy as np
import pytest

from loanloom.llm import queries
from loanloom.llm.kernels.arrays import RaggedArray, mix64, lengths_to_offsets
from loanloom.llm.kernels.superminhash import compute_signatures
from loanloom.llm.near_dedup import SimilarityConfig, find_near_duplicates
from tests.llm import corpus
from tests.llm.corpus import (
    collect_by_id,
    make_documents,
    apply_random_edits,
    random_words,
    tokenize,
)
from tests.support import assert_same_rows


def brute_force_near_duplicates(texts, shingle_size=5):
    shingles = {}
    for doc_id, text in texts.items():
        words = tokenize(text, lower=True)
        starts = range(max(len(words) - shingle_size + 1, 1)) if words else []
        shingles[doc_id] = {" ".join(words[i : i + shingle_size]) for i in starts}
    component = {doc_id: doc_id for doc_id in texts}
    for left, right in itertools.combinations(texts, 2):
        if (
            0
            < 80 * len(shingles[left] | shingles[right])
            <= 100 * len(shingles[left] & shingles[right])
        ):
            low, high = sorted([component[left], component[right]])
            component = {
                key: low if label == high else label for key, label in component.items()
            }
    return {doc_id: (len(shingles[doc_id]), component[doc_id]) for doc_id in texts}


def collect_near_duplicates(docs, **options):
    return collect_by_id(
        find_near_duplicates(docs, **options), "n_shingles", "component_id"
    )


def to_ragged(rows):
    return RaggedArray(
        np.concatenate(rows), lengths_to_offsets(np.array([len(row) for row in rows]))
    )


def reference_signature(elements, size):
    minima = [2**64 - 1] * size
    for element in elements.tolist():
        permutation = list(range(size))
        for rank in range(size):
            seed = (element + (rank + 1) * 0x9E3779B97F4A7C15) % 2**64
            draw = int(mix64(np.array([seed], np.uint64))[0])
            swap_index = rank + ((draw >> 40) * (size - rank) >> 24)
            permutation[rank], permutation[swap_index] = (
                permutation[swap_index],
                permutation[rank],
            )
            minima[permutation[rank]] = min(
                minima[permutation[rank]], rank * 2**40 + draw % 2**40
            )
    return minima


def test_early_stopping_does_not_change_signatures():
    rng = np.random.default_rng(1)
    rows = [rng.integers(0, 2**64, n, np.uint64) for n in (1, 0, 2, 7, 40, 300, 3)]
    expected = [reference_signature(row, 24) for row in rows]
    assert compute_signatures(to_ragged(rows), 24).tolist() == expected


def test_signatures_estimate_jaccard_with_lower_variance_than_minhash():
    unions = np.random.default_rng(2).integers(0, 2**64, (2000, 40), np.uint64)
    left, right = (
        compute_signatures(to_ragged(list(part)), 128)
        for part in (unions[:, :30], unions[:, 10:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.65 * 0.5 * 0.5 / 128


def test_lsh_band_count_is_sufficient_for_threshold():
    assert (1 - 0.8**4) ** SimilarityConfig().n_bands <= 1e-7
    assert SimilarityConfig(threshold=1).n_bands == 1
    with pytest.raises(ValueError):
        SimilarityConfig(threshold=0)


@pytest.mark.parametrize("block_bytes", [2**13, 2**20])
def test_matches_brute_force_on_borderline_clusters_chains_and_shared_passages(
    spark, block_bytes
):
    rng = Random(4)
    base, passage, chain_doc = (random_words(rng, 150) for _ in range(3))
    word_lists = [apply_random_edits(rng, base, rng.randint(1, 4)) for _ in range(150)]
    word_lists += [passage + random_words(rng, rng.randint(10, 90)) for _ in range(80)]
    word_lists += [
        chain_doc := apply_random_edits(rng, chain_doc, 2) for _ in range(40)
    ]
    word_lists += [word_lists[0]] * 60 + [random_words(rng, n) for n in range(8)]
    texts = dict(
        zip(rng.sample(range(10_000), len(word_lists)), map(" ".join, word_lists))
    )
    assert collect_near_duplicates(
        make_documents(spark, texts), block_bytes=block_bytes
    ) == brute_force_near_duplicates(texts)


def test_threshold_is_inclusive_and_case_folding_is_ascii_only(spark):
    texts = ["a b c d e", "A  b\tc d", "f g h i", "f g h", "É", "é"]
    result = collect_near_duplicates(
        make_documents(spark, texts), similarity=SimilarityConfig(shingle_words=1)
    )
    assert [result[doc_id][1] for doc_id in range(6)] == [0, 0, 2, 3, 4, 5]


def test_handles_edge_case_rows(spark):
    edge_case_df = corpus.make_edge_case_documents(spark)
    assert collect_near_duplicates(edge_case_df) == brute_force_near_duplicates(
        corpus.EDGE_CASE_TEXTS
    )
    assert collect_near_duplicates(edge_case_df.filter("false")) == {}


def test_query_matches_reference_sql(spark, small_dir):
    result = queries.near_duplicates(spark, small_dir)
    assert_same_rows(
        result, corpus.run_corpus_reference_query(small_dir, "near_duplicates")
    )
