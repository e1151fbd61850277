"""Run a job or query with an input and an output directory, e.g. phrasemill features joined/ features/ --preview"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from phrasemill.operators.vocabulary import MAX_SIZE, MIN_DOCUMENTS
from phrasemill.plans import (
    catalog,
    cleaning,
    deliveries,
    features,
    ingest,
    refresh,
    scoring,
    stores,
    streams,
)
from phrasemill.session import build_session
from phrasemill.sources.delivery import KINDS


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    rows_to_show = options.pop("show")
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    result = job(build_session(), **options)
    if rows_to_show:
        result.show(rows_to_show)


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser with one subcommand per job. Argument names match the job's parameter names."""
    parser = argparse.ArgumentParser(prog="phrasemill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")

    def add_command(
        name: str, job: Callable[..., DataFrame]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=_docstring_summary(job),
            description=inspect.getdoc(job).replace("``", ""),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("source", help="the folder to read")
        subparser.add_argument("output", help="the folder to write to")
        subparser.add_argument(
            "--show",
            type=int,
            default=0,
            metavar="ROWS",
            help="print this many rows of the result",
        )
        return subparser

    add_command("load", deliveries.run_load).add_argument(
        "--kind", choices=KINDS, required=True
    )
    add_command("check-fields", deliveries.run_field_check)
    add_command("ingest", ingest.run_ingest).add_argument(
        "--same-id", action="store_true"
    )
    features_parser = add_command("features", features.run_features)
    features_parser.add_argument(
        "--min-documents",
        type=int,
        default=MIN_DOCUMENTS,
        help="a token's fewest documents",
    )
    features_parser.add_argument(
        "--max-size",
        type=int,
        default=MAX_SIZE,
        help="the most tokens in the vocabulary",
    )
    features_parser.add_argument("--preview", action="store_true")
    add_command("dumps-to-features", features.run_dumps_to_features)
    add_command("featurize", features.run_featurize).add_argument(
        "--vocabulary", required=True, metavar="FOLDER"
    )
    add_command("sanitize-comments", cleaning.run_sanitize_comments)
    add_command("sanitize-submissions", cleaning.run_sanitize_submissions)
    add_command("export", ingest.run_export)
    add_command("backfill", stores.run_backfill).add_argument(
        "--redo", nargs="+", default=(), metavar="MONTH"
    )
    add_command("merge", stores.run_merge).add_argument(
        "--archive", required=True, metavar="FOLDER"
    )
    add_command("score", scoring.run_scoring)
    add_command("refresh", refresh.run_refresh).add_argument(
        "--archive", required=True, metavar="FOLDER"
    )
    add_command("score-dump", refresh.run_dump_scoring).add_argument(
        "--models", required=True, metavar="FOLDER"
    )
    add_command("stream-sanitize", streams.run_stream_sanitize).add_argument(
        "--follow", action="store_true"
    )
    stream_score_parser = add_command("stream-score", streams.run_stream_scoring)
    stream_score_parser.add_argument("--models", required=True, metavar="FOLDER")
    stream_score_parser.add_argument("--follow", action="store_true")

    queries = catalog.all_queries()
    query_parser = add_command("query", catalog.run_query)
    query_parser.add_argument("--name", choices=queries, required=True, metavar="QUERY")
    query_help = "\n".join(
        f"  {name}\n      {_docstring_summary(function)}"
        for name, function in queries.items()
    )
    query_parser.epilog = f"queries:\n{query_help}"
    return parser


def _docstring_summary(function: Callable[..., DataFrame]) -> str:
    return inspect.getdoc(function).partition("\n")[0].replace("``", "")
