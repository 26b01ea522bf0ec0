"""Command-line interface. If a job fails, the process exits with its error and a non-zero status."""

import argparse
import inspect
import logging
import tomllib
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from leafline.feed import Feed, FeedSettings
from leafline.plans import (
    audits,
    documents,
    ingestion,
    monitoring,
    profiling,
    promotion,
    publishing,
)
from leafline.sources.tables import read_table_stream
from leafline.streaming.monitors import MONITORS
from leafline.streaming.runner import await_with_logging


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("leafline").setLevel(logging.INFO)
    _handle_result(args.run(args), getattr(args, "output", None))


def get_plans_by_name() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of ``leafline.plans``, keyed by name."""
    return {
        name: plan
        for module in (
            publishing,
            ingestion,
            promotion,
            documents,
            profiling,
            audits,
            monitoring,
        )
        for name, plan in vars(module).items()
        if inspect.isfunction(plan)
        and plan.__module__ == module.__name__
        and not name.startswith("_")
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="leafline", description="Run the jobs of an XML feed."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_job(
        name: str, doc_source: Callable, handler: Callable, streaming: bool = False
    ) -> argparse.ArgumentParser:
        job_parser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(doc_source),
            description=_get_docstring_summary(doc_source),
        )
        job_parser.set_defaults(
            run=lambda args: handler(
                Feed(_get_spark_session(args), args.settings), args
            )
        )
        job_parser.add_argument("settings", type=_settings, help="the feed's TOML file")
        if streaming:
            job_parser.add_argument(
                "--drain",
                action="store_true",
                help="stop once the waiting input is handled",
            )
        return job_parser

    publish_parser = add_job("publish", Feed.publish, _publish, streaming=True)
    publish_parser.add_argument("table", help="a Parquet table")
    publish_parser.add_argument(
        "--stream", action="store_true", help="also publish files that are added later"
    )
    add_job(
        "ingest",
        Feed.ingest,
        lambda feed, args: feed.ingest(args.drain),
        streaming=True,
    )
    promote_parser = add_job(
        "promote", Feed.promote, lambda feed, args: feed.promote(args.date)
    )
    promote_parser.add_argument(
        "--date", type=date.fromisoformat, help="the UTC date, as YYYY-MM-DD"
    )
    add_job("load", _load, _load).add_argument("table", help="a Parquet table")
    add_job("backfill", Feed.backfill, lambda feed, args: feed.backfill())
    add_job("catch-up", Feed.catch_up, lambda feed, args: feed.catch_up())
    add_job(
        "follow",
        Feed.follow,
        lambda feed, args: feed.follow(args.drain),
        streaming=True,
    )
    add_job("compact", Feed.compact, lambda feed, args: feed.compact())
    deduplicate_parser = add_job(
        "deduplicate", Feed.deduplicate, lambda feed, args: feed.deduplicate(args.date)
    )
    deduplicate_parser.add_argument(
        "--date",
        type=date.fromisoformat,
        action="append",
        help="only this date; can be repeated",
    )
    retention_parser = add_job(
        "retention", Feed.retention, lambda feed, args: feed.retention(args.cut_off)
    )
    retention_parser.add_argument(
        "cut_off", type=date.fromisoformat, help="the first date to keep, as YYYY-MM-DD"
    )
    add_job(
        "replay",
        Feed.replay,
        lambda feed, args: feed.replay(args.drain),
        streaming=True,
    )
    rebuild_parser = add_job(
        "rebuild",
        Feed.rebuild,
        lambda feed, args: feed.rebuild(feed.spark.read.parquet(args.table)),
    )
    rebuild_parser.add_argument(
        "table", help="a Parquet table of messages with their processing_time"
    )
    monitor_parser = add_job(
        "monitor",
        Feed.monitor,
        lambda feed, args: feed.monitor(args.name, args.drain),
        streaming=True,
    )
    monitor_parser.add_argument("name", choices=MONITORS)
    add_job(
        "show", Feed.monitored, lambda feed, args: feed.monitored(args.name)
    ).add_argument("name", choices=MONITORS)

    subparsers.add_parser(
        "plans", help=_get_docstring_summary(_list_plans)
    ).set_defaults(run=_list_plans)
    plan_parser = subparsers.add_parser("plan", help=_get_docstring_summary(_run_plan))
    plan_parser.set_defaults(run=_run_plan)
    plan_parser.add_argument("name", choices=get_plans_by_name(), metavar="name")
    plan_parser.add_argument("data_dir")
    plan_parser.add_argument(
        "parameters",
        nargs="*",
        help="further arguments of the plan in TOML, such as fraction=0.5",
    )
    plan_parser.add_argument(
        "--output",
        help="write the result to this new Parquet table instead of showing it",
    )
    return parser


def _publish(feed: Feed, args: argparse.Namespace) -> StreamingQuery | None:
    df = (
        read_table_stream(feed.spark, args.table)
        if args.stream
        else feed.spark.read.parquet(args.table)
    )
    return feed.publish(df, args.drain)


def _load(feed: Feed, args: argparse.Namespace) -> DataFrame:
    """Publish a table, ingest the topic, then promote the stale date partitions."""
    feed.publish(feed.spark.read.parquet(args.table))
    await_with_logging(feed.ingest(drain=True))
    return feed.catch_up()


def _list_plans(args: argparse.Namespace) -> None:
    """List the built-in plans."""
    for name, plan in get_plans_by_name().items():
        print(f"{name:27} {_get_docstring_summary(plan)}")


def _run_plan(args: argparse.Namespace) -> DataFrame:
    """Run a plan on a directory of exported tables."""
    parameters = tomllib.loads("\n".join(args.parameters))
    return get_plans_by_name()[args.name](
        _get_spark_session(args), args.data_dir, **parameters
    )


def _handle_result(result: object, output_path: str | None) -> None:
    if isinstance(result, StreamingQuery):
        await_with_logging(result)
    elif isinstance(result, DataFrame) and output_path:
        result.write.parquet(output_path)
    elif isinstance(result, DataFrame):
        result.show(50, truncate=60)


def _settings(path: str) -> FeedSettings:
    try:
        return FeedSettings.load(path)
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _get_spark_session(args: argparse.Namespace) -> SparkSession:
    return SparkSession.builder.appName(f"leafline {args.command}").getOrCreate()


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")
