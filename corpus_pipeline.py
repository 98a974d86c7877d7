"""Transform raw documents into packed training sequences in five checkpointed stages.

Each stage takes the Spark session, the previous stage's output, and the source table directory.
The first four filter documents, preserve all columns, and return empty output for empty input.
From the second stage on, rows with a null id are dropped and the rest are deduplicated by id;
see :mod:`loanloom.llm.documents`.
"""

import argparse
import hashlib
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from loanloom.command_line import add_job_commands, run_job
from loanloom.functions.names import digest
from loanloom.llm.decontamination import drop_contaminated
from loanloom.llm.exact_dedup import drop_exact_duplicates
from loanloom.llm.language_id import fit_language_model, filter_by_language_score
from loanloom.llm.near_dedup import SimilarityConfig, drop_near_duplicates
from loanloom.llm.queries import default_tokenizer_file, read_table, sequence_layout
from loanloom.sources.folder import Sources
from loanloom.storage.runs import get_or_create_run
from loanloom.storage.scratch import resolve_output_folder

_log = logging.getLogger("loanloom.corpus_pipeline")


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language ID model on labelled documents and drop documents matching no language.

    Rows whose text is null or has no letters are dropped. A null label only excludes a row from
    training.
    """
    return filter_by_language_score(docs, fit_language_model(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the smallest id.

    Null text is treated as empty.
    """
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id per cluster. Texts with no words are kept."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item. Texts with no words are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence. Empty text counts as one token."""
    return sequence_layout(docs)


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result to ``<stage>/run-<n>/rows``.

    A rerun with the same ``output_dir`` reuses completed stages whose input files are unchanged.
    A new benchmark therefore reruns the last two stages, and a new tokenizer only the last.
    """
    output_root = resolve_output_folder(spark, output_dir)
    sources = Sources(spark, sf_dir)
    extra_inputs = {
        "decontamination": sources.identity(["benchmark"]),
        "packing": hashlib.sha256(default_tokenizer_file().read_bytes()).hexdigest(),
    }
    fingerprint, docs = sources.identity(["documents"]), read_table(spark, sf_dir)
    for name, stage in STAGES:

        def write_stage(attempt_dir: str) -> None:
            stage(spark, docs, sf_dir).write.parquet(f"{attempt_dir}/rows")

        inputs = {"documents": fingerprint, "further_input": extra_inputs.get(name)}
        run_dir = get_or_create_run(spark, f"{output_root}/{name}", inputs, write_stage)
        fingerprint, docs = digest(name, inputs), spark.read.parquet(f"{run_dir}/rows")
        _log.info("%s is in %s", name, run_dir)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    jobs = {"run": run}
    add_job_commands(parser, jobs)
    run_job(jobs, vars(parser.parse_args(argv)))


if __name__ == "__main__":
    main()
