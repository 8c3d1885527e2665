"""Command-line interface for ingestion, pipeline runs, scoring, streaming and queries."""

import argparse
import logging
import sys
from collections.abc import Sequence
from dataclasses import fields

from pyspark.sql import SparkSession

from ordersentry.catalog import QUERIES
from ordersentry.orders.features import build_scoreable_orders
from ordersentry.orders.labels import IS_OPEN
from ordersentry.plans import chain, data
from ordersentry.serving import scoring
from ordersentry.serving.model import RiskModel
from ordersentry.session import build_session
from ordersentry.settings import CHOICES, Settings
from ordersentry.sources.csv_files import write_csv
from ordersentry.sources.shop import MissingColumnsError, Shop
from ordersentry.sources.storage import join_path, read_table, write_parquet
from ordersentry.sources.workspace import Workspace
from ordersentry.streaming import jobs

_OUTPUT_WRITERS = {"parquet": write_parquet, "csv": write_csv}
_SCORED_EXPORTS = ("requests", "reasons", "open-orders")
_STREAMING_JOBS = {
    "requests": jobs.score_requests,
    "predictions": jobs.track_daily_figures,
    "reviews": jobs.track_latest_reviews,
}


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    shop = Shop.from_csv(spark, args.data, line_breaks=not args.no_line_breaks)
    data.ingest(shop, Workspace(spark, args.output))


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    shop = Shop.from_parquet(spark, args.data)
    workspace = Workspace(spark, args.output)
    chain.run_stages(shop, workspace, args.settings, args.first, args.last)


def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    workspace = Workspace(spark, args.output)
    model = RiskModel.load(workspace)
    if args.what == "requests":
        scoring.serve_requests(
            read_table(spark, args.data, "score_requests"), model, workspace
        )
    elif args.what == "featured":
        scoring.score_orders(workspace.table("featured"), model, workspace)
    elif args.what == "contributions":
        scoring.explain_scores(workspace.table("featured"), model, workspace)
    elif args.what == "reasons":
        requests = read_table(spark, args.data, "score_requests")
        workspace.write_table(
            "request_reasons", scoring.explain_requests(requests, model)
        )
    elif args.what == "ranking":
        scoring.rank_features(workspace.table("featured"), model, workspace)
    else:
        shop = Shop.from_parquet(spark, args.data)
        orders = build_scoreable_orders(
            shop, include_open=True, policy=model.label_policy
        )
        scoring.review_queue(orders, model, workspace)
        scoring.serve_orders(orders.filter(IS_OPEN), model, workspace)


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    source = jobs.FileStreamSource(args.feed, args.files_per_batch, args.every)
    workspace = Workspace(spark, args.output)
    if args.what == "orders":
        query = jobs.track_history_totals(
            source, Shop.from_parquet(spark, args.data), workspace
        )
    else:
        query = _STREAMING_JOBS[args.what](source, workspace)
    query.awaitTermination()


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    result = QUERIES[args.name](spark, args.data)
    if args.output:
        _OUTPUT_WRITERS[args.format](
            result, join_path(args.output, f"{args.name}.{args.format}")
        )
    else:
        result.show(args.rows, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ordersentry", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name and describe the queries")

    def add_command(
        name: str, handler, help_text: str, *required: str
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(name, help=help_text, description=help_text)
        sub.add_argument(
            "--data", required="data" in required, help="the folder of the exports"
        )
        sub.add_argument(
            "--output", required="output" in required, help="the folder for results"
        )
        sub.set_defaults(action=handler)
        return sub

    ingest = add_command(
        "ingest", _run_ingest, "store CSV exports as typed tables", "data", "output"
    )
    ingest.add_argument(
        "--no-line-breaks",
        action="store_true",
        help="no value spans lines, so files may be split",
    )

    run = add_command(
        "run", _run, "run the stages on Parquet exports", "data", "output"
    )
    run.add_argument("--first", choices=chain.STAGES, default=chain.STAGES[0])
    run.add_argument("--last", choices=chain.STAGES, default=chain.STAGES[-1])
    for setting in fields(Settings):
        run.add_argument(
            "--" + setting.name.replace("_", "-"),
            type=type(setting.default),
            choices=CHOICES.get(setting.name),
            default=setting.default,
            help="default: %(default)s",
        )

    score = add_command(
        "score", _score, "apply the model saved in the output folder", "output"
    )
    score.add_argument(
        "what", choices=(*_SCORED_EXPORTS, "featured", "contributions", "ranking")
    )

    stream = add_command(
        "stream", _run_stream, "keep a table current from arriving files", "output"
    )
    stream.add_argument("what", choices=(*_STREAMING_JOBS, "orders"))
    stream.add_argument(
        "--feed", required=True, help="the folder into which Parquet files arrive"
    )
    stream.add_argument(
        "--every", help='keep running at this interval, such as "1 minute"'
    )
    stream.add_argument("--files-per-batch", type=int)

    query = add_command(
        "query", _run_query, "show or store the result of one query", "data"
    )
    query.add_argument("name", choices=QUERIES, metavar="name")
    query.add_argument("--format", choices=_OUTPUT_WRITERS, default="parquet")
    query.add_argument("--rows", type=int, default=50, help="how many rows to show")
    return parser


def _parse_and_validate_args(argv: Sequence[str] | None) -> argparse.Namespace:
    """Parse and validate the arguments so that invalid input fails before Spark starts."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    commands_requiring_data = {
        ("stream", "orders"),
        *(("score", mode) for mode in _SCORED_EXPORTS),
    }
    if (
        args.command,
        getattr(args, "what", None),
    ) in commands_requiring_data and not args.data:
        parser.error(f"{args.command} {args.what} needs --data")
    if args.command == "run":
        try:
            chain.stages_between(args.first, args.last)
            kwargs = {
                setting.name: getattr(args, setting.name)
                for setting in fields(Settings)
            }
            args.settings = Settings(**kwargs)
        except ValueError as error:
            parser.error(str(error))
    return args


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _parse_and_validate_args(argv)
    if args.command == "list":
        print(
            "\n".join(
                f"{name:28}{query.__doc__.splitlines()[0]}"
                for name, query in QUERIES.items()
            )
        )
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ordersentry").setLevel(logging.INFO)
    try:
        args.action(build_session(), args)
    except (FileNotFoundError, MissingColumnsError) as error:
        print(f"ordersentry: {error}", file=sys.stderr)
        return 1
    return 0
