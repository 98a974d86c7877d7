import math
from collections import defaultdict
from fractions import Fraction
from random import Random

import pytest

from loanloom.llm import queries
from loanloom.llm.lm_scoring import fit_corpus_model, score_documents
from loanloom.storage.tables import materialize
from tests.llm import corpus
from tests.llm.corpus import collect_by_id, make_documents, tokenize
from tests.support import assert_same_rows


class ReferenceContextTreeWeighting:
    """Textbook context-tree weighting (CTW), computed bit by bit with exact fractions."""

    def __init__(self, texts, depth):
        self.depth = depth
        self.counts = defaultdict(lambda: [0, 0])
        self.estimated, self.below, self.weighted = (
            defaultdict(lambda: 1) for _ in range(3)
        )
        for text in texts:
            for event in self.events(text):
                self.observe(*event, learn=True)

    def events(self, text):
        data = (
            b"\n" * self.depth + " ".join(tokenize(text, lower=True)).encode() + b"\n"
        )
        for i in range(self.depth, len(data)):
            bits = f"{data[i]:08b}"
            for bit_index in range(8):
                yield data[i - self.depth : i], bits[:bit_index], int(bits[bit_index])

    def observe(self, context, bit_prefix, bit, learn):
        """Return the factor by which the bit changes the root's weighted probability."""
        factor = 1
        for suffix_start in range(self.depth + 1):
            node = context[suffix_start:], bit_prefix
            counts = self.counts[node]
            estimated = self.estimated[node] * Fraction(
                2 * counts[bit] + 1, 2 * sum(counts) + 2
            )
            child_product = self.below[node] * factor
            weighted = (estimated + child_product) / 2 if suffix_start else estimated
            factor = weighted / self.weighted[node]
            if learn:
                counts[bit] += 1
                self.estimated[node], self.below[node] = estimated, child_product
                self.weighted[node] = weighted
        return factor

    def score(self, text):
        return sum(
            math.log10(self.observe(*event, learn=False)) for event in self.events(text)
        )


@pytest.mark.parametrize("depth, block_bytes", [(2, 2**24), (4, 150)])
def test_scores_match_sequential_ctw_reference(spark, depth, block_bytes):
    training = [
        "the cat sat on the mat",
        "The  rat ate the hat\n",
        "été ok",
        None,
        "the cat",
    ]
    texts = [*training, "the bat sat", "zebra 東", "t", ""]
    model = fit_corpus_model(make_documents(spark, training), depth)
    scored_df = score_documents(
        make_documents(spark, texts), model, block_bytes=block_bytes
    )
    scores = collect_by_id(scored_df, "score")
    reference = ReferenceContextTreeWeighting(training, depth)
    assert scores == pytest.approx(
        dict(enumerate(map(reference.score, texts))), rel=1e-9
    )


def test_model_fitted_on_empty_corpus_scores_edge_case_rows(spark):
    edge_case_df = corpus.make_edge_case_documents(spark)
    model = fit_corpus_model(edge_case_df.filter("false"))
    assert collect_by_id(
        score_documents(edge_case_df, model), "n_tokens", "n_known", "bits_per_byte"
    ) == {
        doc_id: (len(tokenize(text)) + 1, 0, pytest.approx(8))
        for doc_id, text in corpus.EDGE_CASE_TEXTS.items()
    }
    assert score_documents(edge_case_df.filter("false"), model).isEmpty()


def test_held_out_text_has_fewer_bits_per_byte_than_scrambled_text(spark, tiny_dir):
    texts = list(dict.fromkeys(corpus.read_texts(tiny_dir).values()))
    held_out = [text for text in texts[150:] if len(text) > 500]
    # These texts are scrambled on purpose.
    scrambled = ["".join(Random(1).sample(text, len(text))) for text in held_out]
    model = fit_corpus_model(make_documents(spark, texts[:150]))
    bits_per_byte = collect_by_id(
        score_documents(make_documents(spark, held_out + scrambled), model),
        "bits_per_byte",
    )
    assert all(
        bits_per_byte[i] < 4 < 6 < bits_per_byte[i + len(held_out)]
        for i in range(len(held_out))
    )


def test_unigram_baseline_matches_reference_sql(spark, small_dir):
    result = materialize(queries.language_model_scores(spark, small_dir))
    expected = corpus.run_corpus_reference_query(small_dir, "unigram_scores")
    assert_same_rows(result.select(expected.column_names), expected)
    assert result.filter("NOT score < 0").isEmpty()
