import pandas as pd

from loanloom.llm.__main__ import main


def test_job_accepts_options_and_writes_output(spark, tiny_dir, tmp_path):
    main(["document_shards", tiny_dir, str(tmp_path), "--n-shards", "3"])
    assert set(pd.read_parquet(tmp_path / "document_shards").shard) == {0, 1, 2}
