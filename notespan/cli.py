"""The command line: list the jobs, run one, or extract findings from any table of reports."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from notespan.operators.extraction import Mode, extract_findings
from notespan.plans import (
    extraction,
    followup,
    learning,
    loading,
    nodules,
    rads,
    streams,
    tuning,
)
from notespan.session import build_session

JOBS = {
    name: job
    for module in (
        extraction,
        loading,
        rads,
        nodules,
        followup,
        tuning,
        streams,
        learning,
    )
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "jobs":
        width = max(map(len, JOBS))
        for name, job in JOBS.items():
            print(f"{name:{width}}  {inspect.getdoc(job).splitlines()[0]}")
        return

    if args.command == "run":
        job = JOBS[args.job]
        job_kwargs = {"output_dir": args.store} if args.store else {}
        if job_kwargs and "output_dir" not in inspect.signature(job).parameters:
            parser.error(f"{args.job} keeps no table, so --store does not apply")
        result = job(build_session(args.master), args.data_dir, **job_kwargs)
    else:
        reports = build_session(args.master).read.format(args.format).load(args.reports)
        result = extract_findings(reports, mode=args.mode)

    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--output", help="new Parquet folder for the result, instead of a preview"
    )
    common_parser.add_argument(
        "--master", help="Spark master, unless spark-submit sets it"
    )

    parser = argparse.ArgumentParser(prog="notespan", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="list the jobs")

    run_parser = subparsers.add_parser(
        "run", parents=[common_parser], help="run a job on a folder of tables"
    )
    run_parser.add_argument("job", choices=JOBS, metavar="job")
    run_parser.add_argument(
        "data_dir", help="folder that holds rad_reports.parquet and the other tables"
    )
    run_parser.add_argument(
        "--store", help="folder of the table that the job builds or carries on"
    )

    extract_parser = subparsers.add_parser(
        "extract", parents=[common_parser], help="extract from one table"
    )
    extract_parser.add_argument("reports", help="file or folder of reports")
    extract_parser.add_argument(
        "--format", default="parquet", help="any format that Spark reads"
    )
    extract_parser.add_argument(
        "--mode", choices=[mode.value for mode in Mode], default="documented"
    )
    return parser
