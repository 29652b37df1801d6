"""Run one corpus operator, with its usual settings, on the tables in a folder."""

import argparse

from feedmetrics.llm.embedding_dedup import embedding_dedup
from feedmetrics.llm.exact_dedup import exact_dedup
from feedmetrics.llm.html_extraction import html_extraction
from feedmetrics.llm.language_id import language_id
from feedmetrics.llm.line_dedup import line_dedup
from feedmetrics.llm.near_dedup import near_dedup
from feedmetrics.llm.packing import packing
from feedmetrics.llm.secret_scan import secret_scan
from feedmetrics.llm.sentence_pieces import sentence_pieces
from feedmetrics.llm.token_counts import token_trees
from feedmetrics.session import build_session

JOBS = (
    html_extraction,
    language_id,
    exact_dedup,
    line_dedup,
    near_dedup,
    embedding_dedup,
    secret_scan,
    sentence_pieces,
    token_trees,
    packing,
)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m feedmetrics.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument("data_dir", help="the folder of the input tables")
        subparser.add_argument("output", help="a new folder for the result, as Parquet")
        subparser.set_defaults(job=job)
    arguments = parser.parse_args(argv)
    spark = build_session(arguments.job.__name__)
    arguments.job(spark, arguments.data_dir).write.parquet(arguments.output)


if __name__ == "__main__":
    main()
