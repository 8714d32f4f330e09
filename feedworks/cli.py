"""Command-line interface: ``feedworks job NAME ...`` runs a job and ``feedworks plan NAME SNAPSHOT`` runs a plan.

Each command's arguments are derived from its function signature. Pass lists as ``a,b``, mappings as ``a=x,b=y``,
timestamps in ISO format and durations as ``90s``, ``15m``, ``24h`` or ``7d``.
"""

import argparse
import inspect
import re
import signal
import sys
import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import replace
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedworks import scratch
from feedworks.catalog import all_jobs, all_plans
from feedworks.jobs.audits import DataLoss
from feedworks.jobs.keyed_loads import CopyMismatch
from feedworks.session import build_session, tuned_for_small_files
from feedworks.sinks.archives import ArchiveConflict
from feedworks.sources.security import SecurityProfile
from feedworks.sources.topics import Brokers, KafkaBrokers, parse_brokers
from feedworks.streaming.runner import run_stream
from feedworks.tables import Store

_DURATION_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}

# Help text, keyed by argument name suffix.
_HELP = {
    "brokers": "Kafka servers as host:port,... or folder:PATH",
    "starting_offsets": 'earliest, latest or {"PARTITION": OFFSET, ...}; used at the first start only',
    "checkpoint": "a folder that belongs to this stream alone",
    "table": "a folder, jdbc:URL#TABLE, phoenix:ZOOKEEPER#TABLE or store:PROFILE#TABLE",
    "tables": "NAME=KEY+KEY,...",
    "_store": "a folder, jdbc:URL, phoenix:ZOOKEEPER or store:PROFILE",
    "topics": "NAME=TOPIC,...",
    "trigger": "an interval such as '20 seconds', or available-now",
    "sample": "one JSON record to derive the schema from",
    "schema": "columns and types as DDL",
    "journal": "a folder for the routes and outcomes of all runs",
    "security": "a JSON file with a login profile",
}


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    try:
        run_command(build_session(f"feedworks {args.function.__name__}"), args)
    except (
        ArchiveConflict,
        CopyMismatch,
        DataLoss,
        FileExistsError,
        ValueError,
    ) as exc:
        sys.exit(f"feedworks: {exc}")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="feedworks", description=__doc__.replace("``", "")
    )
    subparsers = parser.add_subparsers(required=True)
    for command_group, functions in (("job", all_jobs()), ("plan", all_plans())):
        commands = subparsers.add_parser(command_group).add_subparsers(
            required=True, metavar="NAME"
        )
        for name, function in functions.items():
            description = inspect.getdoc(function).replace("``", "")
            summary = description.partition("\n")[0].replace("%", "%%")
            _add_arguments(
                commands.add_parser(name, help=summary, description=description),
                function,
            )
    return parser


def run_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a parsed command, then await its streaming query or display or write its result."""
    kwargs = {
        parameter.name: getattr(args, parameter.name)
        for parameter in _parameters(args.function)
    }
    if "brokers" in kwargs:
        kwargs["brokers"] = _brokers(args)
    with scratch.scope(), tuned_for_small_files(spark):
        result = args.function(spark, **kwargs)
        if isinstance(result, StreamingQuery):
            with _stop_on_signals(result):
                run_stream(result)
        elif isinstance(result, DataFrame) and args.output:
            result.write.parquet(args.output)
        elif isinstance(result, DataFrame):
            result.show(truncate=60)
        elif isinstance(result, str):
            print(result)


def duration(text: str) -> timedelta:
    match = re.fullmatch(r"(\d+)([smhd])", text)
    if match is None:
        raise ValueError(text)
    return timedelta(**{_DURATION_UNITS[match[2]]: int(match[1])})


def name_list(text: str) -> list[str]:
    return text.split(",")


def name_mapping(text: str) -> dict[str, str]:
    return dict(pair.split("=", 1) for pair in text.split(","))


def keys_by_name(text: str) -> dict[str, list[str]]:
    return {name: keys.split("+") for name, keys in name_mapping(text).items()}


_ARGUMENT_PARSERS = {
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    datetime | None: datetime.fromisoformat,
    timedelta: duration,
    Sequence[str]: name_list,
    Mapping[str, str]: name_mapping,
    Mapping[str, Sequence[str]]: keys_by_name,
    SecurityProfile: SecurityProfile.from_file,
    Store: Store.parse,
    Store | None: Store.parse,
}


def _parameters(function: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(function).parameters.values())[1:]


def _add_arguments(parser: argparse.ArgumentParser, function: Callable) -> None:
    parser.set_defaults(function=function)
    for parameter in _parameters(function):
        flag = "--" + parameter.name.replace("_", "-")
        arg_type = _ARGUMENT_PARSERS.get(parameter.annotation, str)
        hint = next(
            (text for suffix, text in _HELP.items() if parameter.name.endswith(suffix)),
            "",
        )
        if parameter.default is parameter.empty:
            parser.add_argument(parameter.name, type=arg_type, help=hint)
        elif parameter.annotation is bool:
            parser.add_argument(
                flag, action=argparse.BooleanOptionalAction, default=parameter.default
            )
        else:
            parser.add_argument(
                flag,
                type=arg_type,
                default=parameter.default,
                help=f"{hint} (default: %(default)s)",
            )

    signature = inspect.signature(function)
    if "brokers" in signature.parameters:
        if "security" not in signature.parameters:
            parser.add_argument(
                "--security", type=SecurityProfile.from_file, help=_HELP["security"]
            )
        parser.add_argument(
            "--kafka-options",
            type=name_mapping,
            default={},
            help="further connector options",
        )
        parser.add_argument(
            "--fail-on-data-loss", action="store_true", help="stop at expired messages"
        )
    if signature.return_annotation is DataFrame:
        parser.add_argument(
            "--output",
            help="write all rows to this new Parquet folder instead of showing some",
        )


def _brokers(args: argparse.Namespace) -> Brokers:
    brokers = replace(
        parse_brokers(args.brokers), fail_on_data_loss=args.fail_on_data_loss
    )
    if isinstance(brokers, KafkaBrokers):
        return replace(brokers, security=args.security, options=args.kafka_options)
    return brokers


@contextmanager
def _stop_on_signals(query: StreamingQuery) -> Iterator[None]:
    """Stop the streaming query gracefully on SIGINT (Ctrl-C) or a scheduler's SIGTERM."""

    def stop_query(*_: object) -> None:
        # Use a new thread because this thread's JVM connection is blocked awaiting the query.
        threading.Thread(target=query.stop).start()

    previous_handlers = {
        signum: signal.signal(signum, stop_query)
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)
