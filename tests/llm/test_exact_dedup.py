import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import substring

from loanloom.llm import queries
from loanloom.llm.exact_dedup import ExactDeduplicator
from tests.llm import corpus
from tests.llm.corpus import collect_by_id
from tests.support import (
    assert_same_rows,
    stop_before_publishing,
    collect_sorted_tuples,
)


@pytest.fixture
def inbox(tmp_path):
    (folder := tmp_path / "in box 100%").mkdir()
    return folder


def write_input_batch(input_dir, name, texts):
    columns = {"doc_id": list(texts), "text": pa.array(texts.values(), pa.string())}
    pq.write_table(pa.table(columns), input_dir / f"{name}.parquet")


def run_ingestion(spark, input_dir, **options):
    deduplicator = ExactDeduplicator(
        spark, str(input_dir), input_dir.parent / "state", **options
    )
    deduplicator.ingest()
    return deduplicator


def test_state_and_owners_persist_across_runs_and_smallest_id_is_kept(spark, inbox):
    write_input_batch(inbox, "first", {5: "a  b", 6: "a\n\tb", 7: " a b", 8: "A b"})
    write_input_batch(inbox, "unrelated", {20: "never seen again"})
    run_ingestion(spark, inbox)
    # Corrupt the file to verify that it is not reread when no new document matches it.
    (inbox / "unrelated.parquet").write_text("no longer Parquet")
    write_input_batch(inbox, "second", {1: "a b", 6: "a b", 9: "\r\na b"})
    deduplicator = run_ingestion(spark, inbox)
    expected = {
        1: (1, 3),
        5: (1, 3),
        6: (1, 3),
        7: (7, 2),
        8: (8, 1),
        9: (7, 2),
        20: (20, 1),
    }
    assert collect_by_id(deduplicator.groups(), "keep_id", "group_size") == expected
    assert collect_by_id(deduplicator.decisions().distinct(), "owner_id")[1] == 5
    assert list((inbox.parent / "state").glob("checkpoint/state/0/*/*.zip"))


def test_hash_collisions_do_not_merge_different_texts(spark, inbox):
    def weak_digest(text):
        return substring(text, 1, 1).cast("binary")

    write_input_batch(inbox, "first", {1: "apple", 2: "apricot", 3: "apple"})
    run_ingestion(spark, inbox, digest=weak_digest)
    write_input_batch(inbox, "second", {4: "apricot", 5: "almond", 6: "apple"})
    groups = run_ingestion(spark, inbox, digest=weak_digest).groups()
    assert collect_by_id(groups, "keep_id") == {1: 1, 2: 2, 3: 1, 4: 2, 5: 5, 6: 1}


def test_interrupted_batch_is_applied_exactly_once(spark, inbox):
    write_input_batch(
        inbox,
        "first",
        dict.fromkeys(range(3000), "a very common text") | {3000: "rare"},
    )
    with stop_before_publishing("decisions/commits"), pytest.raises(
        StreamingQueryException
    ):
        run_ingestion(spark, inbox)
    deduplicator = run_ingestion(spark, inbox)
    assert deduplicator.decisions().count() == 3001
    deduplicated = deduplicator.groups().filter("kept")
    assert collect_by_id(deduplicated, "group_size") == {0: 3000, 3000: 1}


def test_handles_edge_cases_and_empty_input(spark, inbox):
    assert run_ingestion(spark, inbox).groups().isEmpty()
    corpus.make_edge_case_documents(spark).write.mode("append").parquet(str(inbox))
    groups = (
        run_ingestion(spark, inbox).groups().select("doc_id", "keep_id", "group_size")
    )
    min_id, max_id = -(2**63), 2**63 - 1
    assert collect_sorted_tuples(groups) == [
        (min_id, min_id, 1),
        *[(1, 1, 2), (2, 1, 2), (3, 3, 1), (4, 4, 1), (5, 5, 1), (5, 5, 1)],
        *[(6, 6, 2), (max_id, 6, 2)],
    ]


def test_query_matches_reference_sql(spark, small_dir):
    result = queries.exact_duplicates(spark, small_dir)
    assert_same_rows(
        result, corpus.run_corpus_reference_query(small_dir, "exact_duplicates")
    )
