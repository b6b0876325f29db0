"""Command-line interface for the corpus jobs: ``python -m marginloom.llm JOB DATA_DIR OUT_DIR``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from marginloom.llm import jobs
from marginloom.session import build_session

JOBS = (
    jobs.archived_pages,
    jobs.url_verdicts,
    jobs.document_languages,
    jobs.quality_verdicts,
    jobs.quality_scores,
    jobs.toxicity_grades,
    jobs.document_fingerprints,
    jobs.simhash_groups,
    jobs.source_audit,
    jobs.spelling_groups,
    jobs.contamination_report,
    jobs.decontaminated_documents,
    jobs.leaked_items,
    jobs.token_round_trip,
    jobs.packing_plan,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and write its result as Parquet. Fails if the output directory already exists."""
    parser = argparse.ArgumentParser(
        "python -m marginloom.llm", description="Run one job over the corpus tables."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "data_dir",
            help="the folder with the tables documents, labels, pages and benchmark",
        )
        subparser.add_argument(
            "out_dir", help="a new folder that all executors can reach"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(build_session(), args.data_dir).write.parquet(args.out_dir)
