from random import Random

import pytest

from loanloom.llm import queries
from loanloom.llm.substring_dedup import DIFFERENCE_COVERS, remove_repeated_passages
from tests.llm import corpus
from tests.llm.corpus import collect_by_id, make_documents, random_words, tokenize
from tests.support import assert_same_rows


def brute_force_substring_dedup(texts, width):
    seen, expected = set(), {}
    for doc_id in sorted(texts):
        words = tokenize(texts[doc_id])
        windows = [
            " ".join(words[i : i + width]) for i in range(len(words) - width + 1)
        ]
        removed_mask = [False] * len(words)
        for i, window in enumerate(windows):
            if window in seen:
                removed_mask[i : i + width] = [True] * width
        seen.update(windows)
        deduped_text = " ".join(
            word for word, is_removed in zip(words, removed_mask) if not is_removed
        )
        expected[doc_id] = len(words), sum(removed_mask), deduped_text
    return expected


def run_substring_dedup(docs, width=50):
    return collect_by_id(
        remove_repeated_passages(docs, width), "n_words", "n_removed", "text"
    )


@pytest.mark.parametrize("period, cover", DIFFERENCE_COVERS.items())
def test_difference_cover_generates_every_residue(period, cover):
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_min_match_length_is_fifty_words_at_every_alignment(spark):
    rng, texts, expected = Random(1), [], {}
    for first_offset in range(31):
        for second_offset in range(31):
            for length in (49, 50):
                passage = random_words(rng, length)
                texts.append(
                    " ".join(["a"] * first_offset + passage + ["a"] * rng.randrange(3))
                )
                texts.append(
                    " ".join(["b"] * second_offset + passage + ["b"] * rng.randrange(3))
                )
            expected[len(texts) - 1] = [(second_offset, second_offset + 50)]
    result = remove_repeated_passages(make_documents(spark, texts))
    assert collect_by_id(result.filter("n_removed > 0"), "removed") == expected


@pytest.mark.parametrize("width", [1, 12, 50])
def test_matches_brute_force_on_spliced_documents(spark, like_a_cluster, width):
    rng = Random(width)
    word_lists = [
        random_words(rng, 300, 400),
        ["again"] * 130,
        ["tick", "tock", "tack"] * 60,
    ]
    for _ in range(250):
        words = []
        for source in rng.choices(word_lists, k=rng.randint(1, 3)):
            start = rng.randrange(len(source))
            words += source[start : start + rng.randint(20, 200)] + random_words(
                rng, 1, 3
            )
        word_lists.append(words)
    texts = dict(
        zip(rng.sample(range(10_000), len(word_lists)), map(" ".join, word_lists))
    )
    assert run_substring_dedup(
        make_documents(spark, texts), width
    ) == brute_force_substring_dedup(texts, width)


def test_finds_later_duplicates_when_first_document_matches_only_partially(spark):
    passage = random_words(Random(2), 50)
    texts = [passage[:-1] + ["x"] + passage[1:], passage, ["lead"] + passage]
    result = run_substring_dedup(make_documents(spark, map(" ".join, texts)))
    assert [result[doc_id][1] for doc_id in range(3)] == [0, 0, 50]


def test_deduplicates_long_run_of_one_repeated_word(spark):
    texts = ["echo " * 50, "echo " * 300_000 + "silence"]
    expected = {0: (50, 0, texts[0].strip()), 1: (300_001, 300_000, "silence")}
    assert run_substring_dedup(make_documents(spark, texts)) == expected


def test_handles_edge_case_rows(spark):
    edge_case_df = corpus.make_edge_case_documents(spark)
    assert run_substring_dedup(edge_case_df) == brute_force_substring_dedup(
        corpus.EDGE_CASE_TEXTS, 50
    )
    assert run_substring_dedup(edge_case_df.filter("false")) == {}


def test_query_matches_reference_sql(spark, small_dir):
    result = queries.repeated_passages(spark, small_dir)
    assert_same_rows(
        result, corpus.run_corpus_reference_query(small_dir, "repeated_passages")
    )
