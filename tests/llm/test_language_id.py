import math
import re
import zlib
from collections import Counter

import pytest

from loanloom.llm import language_id, queries
from loanloom.llm.language_id import NGramHasher, fit_language_model, identify_languages
from tests.llm import corpus
from tests.llm.corpus import collect_by_id, make_documents
from tests.support import physical_plan, read_pandas, make_df, values

TRAINING_ROWS = [
    ("the cat sat on the mat", "en"),
    ("The weather is fine, isn't it?", "en"),
    ("die Katze saß auf der Matte", "de"),
    ("кошка сидела на ковре", "ru"),
    ("unlabelled words teach nothing", None),
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        make_df(spark, "text string, lang string", TRAINING_ROWS), NGramHasher(3, 22)
    )


def extract_ngrams(text):
    letters = re.sub(r"[\W\d_]+", " ", f" {text.lower()} ")
    return [letters[i : i + n] for n in (1, 2, 3) for i in range(len(letters) - n + 1)]


def reference_language_prediction(text):
    labelled = [row for row in TRAINING_ROWS if row[1]]
    joint_probs = {}
    for language in {language for _, language in labelled}:
        language_texts = [text for text, label in labelled if label == language]
        counts = Counter(
            ngram for text in language_texts for ngram in extract_ngrams(text)
        )
        total = counts.total() + 0.5 * 2**22
        likelihood = math.prod(
            (counts[ngram] + 0.5) / total for ngram in extract_ngrams(text)
        )
        joint_probs[language] = len(language_texts) / len(labelled) * likelihood
    predicted = max(joint_probs, key=joint_probs.get)
    return predicted, pytest.approx(
        joint_probs[predicted] / sum(joint_probs.values()), rel=1e-4
    )


def test_posteriors_match_naive_bayes_on_unhashed_ngrams(spark, model):
    texts = ["that", "DER Satz!", "ковер", "a", "q", "at 5 e"]
    predicted = collect_by_id(
        identify_languages(make_documents(spark, texts), model), "lang_pred", "score"
    )
    assert predicted == {
        doc_id: reference_language_prediction(text) for doc_id, text in enumerate(texts)
    }


def test_prediction_uses_full_text(spark, model):
    text = "the cat sat " * 20_000 + "кошка сидела " * 60_000
    assert values(
        identify_languages(make_documents(spark, [text]), model), "lang_pred"
    ) == ["ru"]


def test_filters_low_confidence_and_letterless_texts_in_one_pass(spark, model):
    docs = make_df(
        spark, "doc_id long, text string", enumerate(["the mat", "q", "12 + 3", None])
    )
    filtered_df = language_id.filter_by_language_score(docs, model, least_score=0.99)
    assert values(filtered_df, "doc_id") == [0]
    assert physical_plan(filtered_df).count("predict(") == 1
    assert physical_plan(identify_languages(docs, model)).count("predict(") == 1


def test_rejects_unseen_scripts_without_false_positives(spark, small_dir):
    docs = queries.read_table(spark, small_dir)
    model = fit_language_model(docs.where("doc_id % 2 = 0"))
    texts = [
        "кошка сидела на ковре " * 50,
        "η γάτα κάθισε στο χαλί",
        "猫はマットの上に座った",
    ]
    unseen_script_df = identify_languages(make_documents(spark, texts), model)
    assert values(unseen_script_df, "score") == [0.0] * 3
    assert set(values(unseen_script_df, "lang_pred")) <= set(model.languages)
    assert language_id.filter_by_language_score(
        make_documents(spark, texts), model
    ).isEmpty()
    assert (
        identify_languages(docs, model)
        .where("score = 0 AND lang_pred != 'und'")
        .isEmpty()
    )


def test_handles_edge_case_rows(spark):
    edge_case_df = corpus.make_edge_case_documents(spark)
    model = fit_language_model(edge_case_df)
    rows = (
        identify_languages(edge_case_df, model)
        .select("doc_id", "lang_pred", "score")
        .collect()
    )
    assert [row.doc_id for row in rows] == [row[0] for row in corpus.EDGE_CASE_ROWS]
    assert [tuple(row[1:]) for row in rows[:3]] == [("und", 0.0)] * 3
    assert all(
        row.lang_pred in ("de", "en") and 0.5 <= row.score <= 1 for row in rows[3:]
    )
    assert identify_languages(edge_case_df.where("false"), model).isEmpty()


def test_model_without_labels_predicts_und_and_drops_only_letterless_texts(spark):
    edge_case_df = corpus.make_edge_case_documents(spark)
    model = fit_language_model(edge_case_df.where("lang IS NULL"))
    assert set(values(identify_languages(edge_case_df, model), "lang_pred")) == {"und"}
    assert (
        language_id.filter_by_language_score(edge_case_df, model).count()
        == len(corpus.EDGE_CASE_ROWS) - 3
    )


def test_rejects_model_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="more than 2 languages"):
        fit_language_model(
            make_df(spark, "text string, lang string", TRAINING_ROWS),
            NGramHasher(3, 24),
        )


def test_held_out_accuracy(spark, small_dir):
    pdf = queries.document_languages(spark, small_dir).toPandas()
    pdf = pdf.merge(read_pandas(small_dir, "documents"), on="doc_id", validate="1:1")
    assert list(pdf.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in pdf.doc_id
    ]
    assert (pdf.lang_pred == pdf.lang)[pdf.held_out].mean() > 0.97
