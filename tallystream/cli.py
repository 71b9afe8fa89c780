"""CLI for running the word count jobs, restarting or resuming from an offset folder, and running named queries."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallystream.jobs.file_word_count import run_file_word_count
from tallystream.jobs.handover import read_offsets, read_store
from tallystream.operators.keyed_store import FILE_PREFIX
from tallystream.plans import Query, get_queries
from tallystream.session import get_spark
from tallystream.sources.records import DEFAULT_TOPIC, Subscription
from tallystream.streaming.job import LIVE, CatchUpTimeoutError, Schedule
from tallystream.streaming.resume import (
    RestartResult,
    restart_word_count,
    resume_word_count,
)
from tallystream.streaming.word_count import run_stream_word_count

_OUTPUT_HELP = "folder for the job's tables; give the same one again to carry on"


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallystream").setLevel(logging.INFO)
    try:
        return args.run(get_spark(args.app_name), args)
    except CatchUpTimeoutError as exc:
        logging.getLogger(__name__).error("%s", exc)
        return 1


def _handle_stream_word_count(spark: SparkSession, args: argparse.Namespace) -> int:
    job = run_stream_word_count(
        spark,
        args.output,
        topic=args.topic,
        source=args.source,
        endpoint=args.endpoint,
        kafka_options=dict(args.kafka_option),
        schedule=_build_schedule(args),
        old_json=args.old_json,
    )
    job.markers.read().show(truncate=False)
    return 0


def _handle_file_word_count(spark: SparkSession, args: argparse.Namespace) -> int:
    store = run_file_word_count(
        spark, args.input, args.output, args.prefix, old_json=args.old_json
    )
    print(f"The store holds {store.count()} keys.")
    return 0


def _handle_restart(spark: SparkSession, args: argparse.Namespace) -> int:
    return _report_restart(
        restart_word_count(
            *_load_restart_inputs(spark, args), args.output, old_json=args.old_json
        )
    )


def _handle_resume(spark: SparkSession, args: argparse.Namespace) -> int:
    return _report_restart(
        resume_word_count(
            *_load_restart_inputs(spark, args),
            args.output,
            _build_schedule(args),
            old_json=args.old_json,
        )
    )


def _load_restart_inputs(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[Subscription, DataFrame, DataFrame]:
    subscription = Subscription(
        args.topic, args.source, args.endpoint, dict(args.kafka_option), args.partitions
    )
    return (
        subscription,
        read_offsets(spark, args.offsets),
        read_store(spark, args.store, args.topic),
    )


def _build_schedule(args: argparse.Namespace) -> Schedule:
    if args.catch_up:
        return Schedule(run_limit_s=args.run_limit)
    return Schedule(
        args.interval, LIVE.run_limit_s if args.run_limit is None else args.run_limit
    )


def _report_restart(result: RestartResult) -> int:
    outcome = (
        "nothing was read"
        if result.batch_time_ms is None
        else f"committed batch {result.batch_time_ms}"
    )
    print(f"Checkpoint status {result.status}; {outcome}.")
    return 1 if result.status == "corrupt" else 0


def _handle_query(spark: SparkSession, args: argparse.Namespace) -> int:
    options = {
        parameter.name: getattr(args, parameter.name)
        for parameter in _get_query_options(args.query)
    }
    result = args.query(spark, args.tables, **options)
    if args.save is None:
        result.show(truncate=60)
    else:
        result.write.parquet(args.save)
    return 0


def _get_query_options(query: Query) -> list[inspect.Parameter]:
    return list(inspect.signature(query).parameters.values())[2:]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallystream", description="Word counts and their offsets, on Spark."
    )
    parser.add_argument(
        "--app-name", default="tallystream", help="name of the Spark application"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    subparser = subparsers.add_parser(
        "stream-word-count", help="count a topic's words per minute into a keyed store"
    )
    _add_stream_arguments(subparser)
    _add_schedule_arguments(subparser)
    subparser.set_defaults(run=_handle_stream_word_count)

    subparser = subparsers.add_parser(
        "file-word-count", help="count the words of text files into a keyed store"
    )
    subparser.add_argument(
        "--input",
        required=True,
        help="text file, folder of text files, or text_files table",
    )
    _add_store_arguments(subparser)
    subparser.add_argument(
        "--prefix", default=FILE_PREFIX, help="what the keys start with"
    )
    subparser.set_defaults(run=_handle_file_word_count)

    subparser = subparsers.add_parser(
        "restart", help="count a topic's backlog from where an offset folder points"
    )
    _add_restart_arguments(subparser)
    subparser.set_defaults(run=_handle_restart)

    subparser = subparsers.add_parser(
        "resume", help="carry on from an offset folder and a store, minute by minute"
    )
    _add_restart_arguments(subparser)
    _add_schedule_arguments(subparser)
    subparser.set_defaults(run=_handle_resume)

    query_parsers = subparsers.add_parser(
        "query", help="run a named query"
    ).add_subparsers(required=True, metavar="name")
    for name, query in get_queries().items():
        summary = query.__doc__.splitlines()[0].replace("%", "%%")
        subparser = query_parsers.add_parser(
            name, help=summary, description=query.__doc__
        )
        subparser.add_argument(
            "--tables", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--save",
            help="new folder for the result as Parquet; else its first rows are shown",
        )
        for option in _get_query_options(query):
            subparser.add_argument(
                f"--{option.name.replace('_', '-')}",
                type=int if option.annotation in (int, int | None) else str,
                default=option.default,
                help=(
                    _OUTPUT_HELP if option.name == "output" else "default: %(default)s"
                ),
            )
        subparser.set_defaults(run=_handle_query, query=query)
    return parser


def _add_schedule_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--interval",
        type=float,
        default=LIVE.interval_s,
        help="seconds between deliveries",
    )
    parser.add_argument(
        "--run-limit",
        type=float,
        help="seconds after which to stop; an hour, or none to catch up",
    )
    parser.add_argument(
        "--catch-up", action="store_true", help="stop as soon as no records are waiting"
    )


def _add_restart_arguments(parser: argparse.ArgumentParser) -> None:
    _add_stream_arguments(parser)
    parser.add_argument(
        "--offsets",
        required=True,
        help="offset folder, offset_files table, or a job's output",
    )
    parser.add_argument(
        "--store",
        required=True,
        help="folder of store files, store_files table, or a job's output",
    )
    parser.add_argument(
        "--partitions",
        type=int,
        default=0,
        help="of the Kafka topic, if the checkpoint lacks some",
    )


def _add_stream_arguments(parser: argparse.ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--source", help="Parquet file or folder of topic_records"
    )
    source_group.add_argument("--endpoint", help="Kafka bootstrap servers")
    parser.add_argument(
        "--kafka-option",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
    )
    parser.add_argument("--topic", default=DEFAULT_TOPIC)
    _add_store_arguments(parser)


def _add_store_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--output", required=True, help=_OUTPUT_HELP)
    parser.add_argument(
        "--old-json", action="store_true", help="write JSON values in the old layout"
    )
