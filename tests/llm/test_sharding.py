import zlib
from random import Random

import numpy as np
import pandas as pd
import pytest

from loanloom.llm import queries, sharding
from loanloom.llm.sharding import assign_shards, write_shards
from tests.llm import corpus
from tests.llm.corpus import make_documents


def optimal_max_shard_size(sizes, n_shards):
    """Minimize the largest shard size by dynamic programming over all contiguous splits."""
    prefix_sums = np.concatenate([[0], np.cumsum(sizes)])
    best = prefix_sums
    for _ in range(n_shards - 1):
        ends = range(1, len(prefix_sums) + 1)
        best = np.array(
            [
                np.maximum(best[:end], prefix_sums[end - 1] - prefix_sums[:end]).min()
                for end in ends
            ]
        )
    return best[-1]


def check_shard_assignment(assignment_df, texts, n_shards):
    """Assert all shard assignment invariants and return the shard sizes."""
    pdf = assignment_df.toPandas().sort_values(["shard", "slot"])
    assert sorted(pdf.doc_id) == sorted(texts)
    pdf["text"] = [texts[doc_id].encode() for doc_id in pdf.doc_id]
    assert list(pdf["size"]) == [len(text) + 8 for text in pdf.text]
    assert list(pdf.text_crc32) == list(map(zlib.crc32, pdf.text))
    assert (pdf.slot == pdf.groupby("shard").cumcount()).all()
    pdf["leader"] = pdf.groupby("text").doc_id.transform("min")
    assert pdf.set_index(["leader", "doc_id"]).index.is_monotonic_increasing
    assert (pdf.groupby("leader").shard.nunique() == 1).all()
    shard_sizes = pdf.groupby("shard")["size"].sum()
    group_sizes = pdf.groupby("leader")["size"].sum()
    assert (
        list(shard_sizes.index) == list(range(len(shard_sizes)))
        and len(shard_sizes) <= n_shards
    )
    assert shard_sizes.max() == optimal_max_shard_size(group_sizes, n_shards)
    return shard_sizes


@pytest.mark.parametrize("n_shards, page_rows", [(1, 256), (7, 1), (24, 4), (24, 256)])
def test_minimizes_max_shard_size(
    spark, like_a_cluster, monkeypatch, n_shards, page_rows
):
    monkeypatch.setattr(sharding, "_PAGE_ROWS", page_rows)
    rng = Random(n_shards)
    texts = {
        doc_id: rng.choice("aé") * int(rng.lognormvariate(5, 1))
        for doc_id in range(900)
    }
    assert (
        len(
            check_shard_assignment(
                assign_shards(make_documents(spark, texts), n_shards), texts, n_shards
            )
        )
        == n_shards
    )


def test_skewed_group_is_not_split_and_no_shard_is_empty(spark):
    texts = {
        doc_id: "hot text" if doc_id % 3 == 1 else f"text {doc_id:3}"
        for doc_id in range(900)
    }
    sizes = check_shard_assignment(
        assign_shards(make_documents(spark, texts), 8), texts, 8
    )
    assert len(sizes) == 8 and sizes.max() == 300 * 16


def test_edge_case_rows_are_written_in_slot_order(spark, tmp_path):
    edge_case_df = corpus.make_edge_case_documents(spark)
    check_shard_assignment(assign_shards(edge_case_df, 24), corpus.EDGE_CASE_TEXTS, 24)
    write_shards(edge_case_df, assign_shards(edge_case_df, 2), f"{tmp_path}/shards")
    stored = pd.read_parquet(tmp_path / "shards")
    assert dict(zip(stored.doc_id, stored.text.fillna(""))) == corpus.EDGE_CASE_TEXTS
    assert list(stored.slot) == [0, 1, 2, 3, 4, 5, 0, 1]
    assert assign_shards(edge_case_df.where("false"), 24).isEmpty()


def test_query_produces_balanced_shards(spark, small_dir):
    sizes = check_shard_assignment(
        queries.document_shards(spark, small_dir), corpus.read_texts(small_dir), 24
    )
    assert len(sizes) == 24 and sizes.min() > 0.8 * sizes.max()
