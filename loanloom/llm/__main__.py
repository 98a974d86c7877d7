"""Run a corpus job: ``python -m loanloom.llm JOB INPUT [OUTPUT] [options]``."""

import argparse
from collections.abc import Sequence

from loanloom.command_line import add_job_commands, run_job
from loanloom.llm import queries

JOBS = {
    job.__name__: job
    for job in (
        queries.page_verdicts,
        queries.document_languages,
        queries.exact_duplicates,
        queries.near_duplicates,
        queries.repeated_passages,
        queries.benchmark_contamination,
        queries.document_secrets,
        queries.language_model_scores,
        queries.packed_sequences,
        queries.document_shards,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="loanloom.llm", description="Text corpus jobs on Spark."
    )
    add_job_commands(parser, JOBS)
    run_job(JOBS, vars(parser.parse_args(argv)))


if __name__ == "__main__":
    main()
