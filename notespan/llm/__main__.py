"""Command-line interface for running a job on a data directory."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from notespan.llm import jobs
from notespan.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        jobs.formatted_conversations,
        jobs.conversation_audit,
        jobs.benchmark_decontamination,
        jobs.jaccard_join,
        jobs.toxicity_scores,
        jobs.warc_captures,
        jobs.substring_dedup,
        jobs.source_mixing,
        jobs.token_output,
        jobs.embedding_neighbours,
        jobs.language_id,
        jobs.embedding_whitening,
        jobs.lexical_search,
        jobs.line_dedup,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(prog="notespan.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument(
        "data_dir", help="folder that holds documents.parquet and the other tables"
    )
    parser.add_argument(
        "--output", help="new Parquet folder for the result, instead of a preview"
    )
    parser.add_argument(
        "--store", help="new folder for the archives or the token files"
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    args = parser.parse_args(argv)

    job = JOBS[args.job]
    if args.store and job not in (jobs.warc_captures, jobs.token_output):
        parser.error(f"{args.job} writes no files, so --store does not apply")
    store_args = [args.store] if args.store else []
    result = job(build_session(args.master), args.data_dir, *store_args)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


if __name__ == "__main__":
    main()
