from random import Random

import pandas as pd
import pytest

import corpus_pipeline
from loanloom.llm.queries import TOKENIZER_NAME
from tests.llm import corpus
from tests.support import make_df, values

FILTER_STAGES = corpus_pipeline.STAGES[:-1]


def test_each_filter_stage_drops_expected_document(spark, tmp_path):
    rng = Random(1)

    def make_text(n_words):
        return " ".join("".join(rng.choices("aeinrst", k=6)) for _ in range(n_words))

    clean_texts = [make_text(200) for _ in range(20)]
    question = make_text(20)
    contaminated = f"{make_text(90)} {question}"
    bad_texts = [
        "12 34 !",
        clean_texts[0].replace(" ", "\n"),
        f"{clean_texts[1]} more",
        contaminated,
    ]
    rows = [
        (doc_id, text, "en", "web")
        for doc_id, text in enumerate(clean_texts + bad_texts)
    ]
    docs = make_df(spark, "doc_id long, text string, lang string, source string", rows)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    benchmark = make_df(spark, "item_id long, text string", [(1, question)])
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")

    layout = corpus_pipeline.run(spark, tmp_path, tmp_path / "out")
    assert sorted(values(layout, "doc_id")) == list(range(20))
    for n_dropped, (name, _) in enumerate(FILTER_STAGES, start=1):
        output = pd.read_parquet(tmp_path / "out" / name / "run-1/rows").sort_values(
            "doc_id"
        )
        assert (
            list(output.itertuples(index=False)) == rows[:20] + rows[20 + n_dropped :]
        )


def test_rerun_executes_only_incomplete_or_stale_stages(spark, tmp_path, monkeypatch):
    names = [name for name, _ in corpus_pipeline.STAGES]
    executed, failing = [], {"near_dedup"}

    def make_stub_stage(name):
        def stage(spark, docs, folder):
            executed.append(name)
            return (
                docs.where("raise_error('stopped') IS NULL")
                if name in failing
                else docs
            )

        return name, stage

    def add_file(table_name, doc_id):
        (folder := tmp_path / f"{table_name}.parquet").mkdir(exist_ok=True)
        pd.DataFrame({"doc_id": [doc_id]}).to_parquet(folder / f"{doc_id}.parquet")

    def run_pipeline():
        executed.clear()
        corpus_pipeline.main(["run", str(tmp_path), str(tmp_path / "out")])
        return executed

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_stub_stage(name) for name in names]
    )
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))
    (tmp_path / TOKENIZER_NAME).write_text("first")
    add_file("documents", 1)
    add_file("benchmark", 1)
    with pytest.raises(Exception, match="stopped"):
        run_pipeline()
    failing.clear()
    assert run_pipeline() == names[2:]
    add_file("benchmark", 2)
    assert run_pipeline() == names[3:]
    (tmp_path / TOKENIZER_NAME).write_text("second")
    assert run_pipeline() == names[4:]
    add_file("documents", 2)
    assert run_pipeline() == names
    executed.clear()
    result = corpus_pipeline.run(spark, tmp_path, tmp_path / "out")
    assert (executed, sorted(values(result, "doc_id"))) == ([], [1, 2])


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, tiny_dir, name, stage):
    docs = corpus.make_edge_case_documents(spark)
    max_id = 2**63 - 1
    expected = {
        "language_id": [row[0] for row in corpus.EDGE_CASE_ROWS[3:]],
        "exact_dedup": corpus.EDGE_CASE_TEXTS.keys() - {2, max_id},
        "near_dedup": corpus.EDGE_CASE_TEXTS.keys() - {max_id},
    }.get(name, corpus.EDGE_CASE_TEXTS)
    result = stage(spark, docs, tiny_dir)
    if (name, stage) in FILTER_STAGES:
        assert result.dtypes == docs.dtypes
    else:
        result = result.where("piece = 0")
    assert sorted(values(result, "doc_id"), key=repr) == sorted(expected, key=repr)
    assert stage(spark, docs.where("false"), tiny_dir).isEmpty()
