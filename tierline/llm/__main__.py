"""Run one operator over a corpus folder and store its result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from tierline.llm import queries
from tierline.session import build_session

JOBS = (
    queries.page_texts,
    queries.url_verdicts,
    queries.languages,
    queries.quality_verdicts,
    queries.toxicity_scores,
    queries.near_duplicate_groups,
    queries.benchmark_leaks,
    queries.token_length_histogram,
    queries.piece_round_trip,
    queries.stored_tokens,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(prog="tierline.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__
        )
        subparser.add_argument(
            "--corpus", required=True, help="folder of the Parquet datasets"
        )
        subparser.add_argument("--out", required=True, help="new folder for the result")
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(build_session(), args.corpus).write.parquet(args.out)


if __name__ == "__main__":
    main()
