"""Test that operators leave an executor's off-heap memory available to its Python workers."""

import pytest

from loanloom.llm import exact_dedup
from loanloom.llm.tasks import prepare_workers
from tests.support import make_df, values

VECTORED_READ = "parquet.hadoop.vectored.io.enabled"
UNLOAD_STATE_STORES = "spark.sql.streaming.stateStore.unloadOnCommit"


def test_vectored_reads_are_disabled_by_default(spark):
    spark.conf.unset(VECTORED_READ)
    prepare_workers(spark)
    assert spark.conf.get(VECTORED_READ, None) == "false"


@pytest.mark.parametrize("setting", [VECTORED_READ, f"spark.hadoop.{VECTORED_READ}"])
def test_explicit_vectored_read_setting_is_preserved(spark, configure, setting):
    spark.conf.unset(VECTORED_READ)
    configure(setting, "true")
    prepare_workers(spark)
    assert spark.conf.get(VECTORED_READ, "true") == "true"


def test_one_off_deduplication_unloads_state_stores(spark, monkeypatch):
    unload_settings = []
    original_decide = exact_dedup.ExactDeduplicator._decide

    def spy_decide(deduplicator, updates, label):
        unload_settings.append(updates.sparkSession.conf.get(UNLOAD_STATE_STORES))
        original_decide(deduplicator, updates, label)

    monkeypatch.setattr(exact_dedup.ExactDeduplicator, "_decide", spy_decide)
    docs = make_df(
        spark, "doc_id long, text string", [(1, "a b"), (2, "a  b"), (3, "c")]
    )
    assert sorted(values(exact_dedup.drop_exact_duplicates(docs), "doc_id")) == [1, 3]
    assert (
        unload_settings == ["true"] and spark.conf.get(UNLOAD_STATE_STORES) == "false"
    )
