"""Write one of the corpus reports as a new Parquet table."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from crewbook.llm import queries
from crewbook.session import build_session

REPORTS = (
    queries.quality_scores,
    queries.language_model_scores,
    queries.near_duplicate_groups,
    queries.near_copy_groups,
    queries.without_near_copies,
    queries.repeated_passages,
    queries.repeat_groups,
    queries.benchmark_contamination,
    queries.personal_data_spans,
    queries.source_mix,
    queries.shard_quotas,
    queries.reading_plan,
    queries.token_checksums,
    queries.token_alignment,
    queries.token_dictionary,
    queries.embedding_clusters,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected report."""
    parser = argparse.ArgumentParser(prog="python -m crewbook.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="REPORT")
    for report in REPORTS:
        subparser = subparsers.add_parser(
            report.__name__, help=report.__doc__.replace("%", "%%")
        )
        subparser.set_defaults(report=report)
        subparser.add_argument(
            "--data", required=True, help="folder of the <table>.parquet"
        )
        subparser.add_argument("--out", required=True, help="path of the new table")
        subparser.add_argument(
            "--master", help="Spark master; leave out under spark-submit"
        )
    args = parser.parse_args(argv)
    args.report(build_session(args.master), args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
