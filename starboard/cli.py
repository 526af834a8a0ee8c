"""The command line: preprocess, train, rank, refresh, take in new reviews, or run a named query."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starboard.jobs.folders import Folders
from starboard.jobs.ingest import IncompleteExport, line_accounts, preprocess
from starboard.jobs.ranking import rank, train_and_rank
from starboard.jobs.refreshing import RankedStore
from starboard.jobs.training import train
from starboard.models.score import DEFAULT_BOOSTING, Boosting
from starboard.operators.cleaning import MissingColumnsError
from starboard.operators.ranking import TOP_COUNT
from starboard.plans.catalog import named_queries
from starboard.session import build_session
from starboard.sources.json_strict import MalformedFileError
from starboard.sources.processed import FORMATS
from starboard.storage import write_parquet
from starboard.streaming.raw_reviews import DeduplicatedReviews, read_line_stream

_SHOWN_ROWS = 30

Results = dict[str, DataFrame]


def _folders_from_args(args: argparse.Namespace) -> Folders:
    return Folders(args.raw, args.processed, args.models, args.format)


def _preprocess(spark: SparkSession, args: argparse.Namespace) -> Results:
    folders = _folders_from_args(args)
    return {
        "line_accounts": line_accounts(preprocess(spark, folders), folders.store(spark))
    }


def _train(spark: SparkSession, args: argparse.Namespace) -> Results:
    train(
        spark,
        _folders_from_args(args),
        args.skip_preprocessing,
        Boosting(trees=args.trees),
    )
    return {}


def _rank(spark: SparkSession, args: argparse.Namespace) -> Results:
    return rank(
        spark,
        _folders_from_args(args),
        args.category,
        args.top,
        not args.skip_bad_lines,
    )._asdict()


def _run(spark: SparkSession, args: argparse.Namespace) -> Results:
    boosting = Boosting(trees=args.trees)
    return train_and_rank(
        spark, _folders_from_args(args), args.category, args.top, boosting
    )._asdict()


def _refresh(spark: SparkSession, args: argparse.Namespace) -> Results:
    store = RankedStore(spark, args.store, Boosting(trees=args.trees))
    rank_changes = store.refresh(args.export, args.category)
    return {"moves": rank_changes.orderBy(rank_changes.new_rank.asc_nulls_last())}


def _intake(spark: SparkSession, args: argparse.Namespace) -> Results:
    table = DeduplicatedReviews(spark, args.table)
    line_stream = read_line_stream(spark, args.inbox)
    if args.every:
        table.follow(line_stream, interval=args.every).awaitTermination()
    else:
        table.catch_up(line_stream)
    return {}


def _query(spark: SparkSession, args: argparse.Namespace) -> Results:
    return {args.name: named_queries()[args.name](spark, args.data, **dict(args.set))}


def _parse_parameter(text: str) -> tuple[str, object]:
    """Parse ``name=value``, decoding the value as JSON and falling back to a plain string."""
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    folder_opts, train_opts, rank_opts, output_opts = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    folder_opts.add_argument(
        "--raw", default="data/raw", help="folder of the JSON Lines export"
    )
    folder_opts.add_argument(
        "--processed", default="data/processed", help="folder of the clean tables"
    )
    folder_opts.add_argument(
        "--models", default="models", help="folder of the saved models"
    )
    folder_opts.add_argument(
        "--format", choices=FORMATS, default="csv", help="of the clean tables"
    )
    train_opts.add_argument("--trees", type=int, default=DEFAULT_BOOSTING.trees)
    rank_opts.add_argument(
        "category", help="a label, a piece of one or a regular expression"
    )
    rank_opts.add_argument(
        "--top", type=int, default=TOP_COUNT, help="length of the list"
    )
    output_opts.add_argument(
        "--output", help="new folder in which to store the results as Parquet"
    )

    parser = argparse.ArgumentParser(prog="starboard", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name, action, parents, help_text) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=help_text, description=help_text
        )
        subparser.set_defaults(action=action)
        return subparser

    add_command(
        "preprocess",
        _preprocess,
        [folder_opts, output_opts],
        "clean a raw export and store it",
    )
    train_cmd = add_command(
        "train", _train, [folder_opts, train_opts], "fit and save the score model"
    )
    train_cmd.add_argument(
        "--skip-preprocessing", action="store_true", help="use the stored tables"
    )
    rank_cmd = add_command(
        "rank",
        _rank,
        [folder_opts, rank_opts, output_opts],
        "rank with the saved model",
    )
    rank_cmd.add_argument(
        "--skip-bad-lines", action="store_true", help="in the raw business file"
    )
    add_command(
        "run",
        _run,
        [folder_opts, train_opts, rank_opts, output_opts],
        "all three, resuming after a stop",
    )
    refresh_cmd = add_command(
        "refresh", _refresh, [train_opts, output_opts], "merge an export and rank again"
    )
    refresh_cmd.add_argument(
        "category", help="a label, a piece of one or a regular expression"
    )
    refresh_cmd.add_argument(
        "--store", required=True, help="folder of the tables, model and ranking"
    )
    refresh_cmd.add_argument(
        "--export", required=True, help="folder of the later JSON Lines export"
    )
    intake_cmd = add_command(
        "intake", _intake, [], "clean arriving review files into a growing table"
    )
    intake_cmd.add_argument(
        "--inbox", required=True, help="folder in which the files arrive"
    )
    intake_cmd.add_argument(
        "--table", required=True, help="folder of the table and its progress"
    )
    intake_cmd.add_argument(
        "--every", help="keep running, with a batch every '5 minutes', say"
    )
    query_cmd = add_command(
        "query", _query, [output_opts], "run a named query on a warehouse"
    )
    query_cmd.add_argument("name", choices=named_queries(), metavar="name")
    query_cmd.add_argument("--data", required=True, help="folder of the warehouse")
    query_cmd.add_argument(
        "--set",
        type=_parse_parameter,
        action="append",
        default=[],
        metavar="NAME=VALUE",
    )
    add_command("queries", None, [], "list the named queries")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its results."""
    args = _build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query in named_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("starboard").setLevel(logging.INFO)
    try:
        results = args.action(build_session(), args)
    except (
        FileNotFoundError,
        IncompleteExport,
        MalformedFileError,
        MissingColumnsError,
    ) as exc:
        raise SystemExit(f"starboard: {exc}") from exc
    for name, df in results.items():
        output_df = write_parquet(df, f"{args.output}/{name}") if args.output else df
        output_df.show(_SHOWN_ROWS, truncate=60)
