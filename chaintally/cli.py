"""Run any job from the command line: `python -m chaintally JOB DATA_DIR [OUT_DIR] [options]`."""

from __future__ import annotations

import argparse
import inspect
import os
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields
from typing import get_args, get_type_hints

from pyspark.sql import SparkSession

from chaintally import plans
from chaintally.operators import reporting
from chaintally.operators.decode import InvalidRecordError
from chaintally.runtime import SESSION_OPTIONS
from chaintally.settings import BlockRange, Settings
from chaintally.sources.node import LiveNode
from chaintally.sources.replies import FailedCallError
from chaintally.sources.rpc import HttpTransport, RpcClient
from chaintally.sources.store import Store

# The endpoint URL usually contains an API key, so read it from the environment to keep it out of process listings.
NODE_URL_ENV_VAR = "CHAINTALLY_NODE_URL"

_SETTING_FLAGS = [field for field in fields(Settings) if field.name != "blocks"]


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        param
        for param in parameters
        if param.kind is param.KEYWORD_ONLY and param.name not in ("settings", "node")
    ]


def _add_flag(add_argument: Callable, name: str, hint: type, default: object) -> None:
    value_type = (get_args(hint) or (hint,))[0]
    kwargs = (
        {"action": argparse.BooleanOptionalAction}
        if value_type is bool
        else {"type": value_type}
    )
    add_argument(
        "--" + name.replace("_", "-"),
        default=default,
        help="default: %(default)s",
        **kwargs,
    )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and a flag for each job keyword argument and setting."""
    parser = argparse.ArgumentParser(
        prog="chaintally", description="Ledger analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name in plans.__all__:
        job = getattr(plans, name)
        description = inspect.getdoc(job)
        hints = get_type_hints(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument("data_dir", help="folder of the raw tables")
        if "out_dir" in hints:
            subparser.add_argument(
                "out_dir",
                nargs="?",
                help="folder to store tables in; temporary if left out",
            )
        if "node" in hints:
            subparser.add_argument(
                "--live",
                action="store_true",
                help=f"call the node at ${NODE_URL_ENV_VAR}",
            )
            _add_flag(subparser.add_argument, "connections", int, LiveNode.connections)
        for option in _get_job_parameters(job):
            _add_flag(
                subparser.add_argument, option.name, hints[option.name], option.default
            )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows to print; default: 20",
        )
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the returned rows to a new Parquet folder",
        )

        settings_group = subparser.add_argument_group("settings")
        for bound in ("first_block", "last_block"):
            _add_flag(settings_group.add_argument, bound, int, None)
        for field in _SETTING_FLAGS:
            _add_flag(
                settings_group.add_argument,
                field.name,
                type(field.default),
                field.default,
            )
    return parser


def _build_settings(arguments: dict) -> Settings:
    blocks = BlockRange(arguments["first_block"], arguments["last_block"])
    return Settings(
        blocks, **{field.name: arguments[field.name] for field in _SETTING_FLAGS}
    )


def run(spark: SparkSession, arguments: dict, settings: Settings) -> None:
    """Run the job specified by the parsed `arguments` and print or save its result."""
    job = getattr(plans, arguments["job"])
    options = {"settings": settings} | {
        option.name: arguments[option.name] for option in _get_job_parameters(job)
    }
    if arguments.get("live"):
        client = RpcClient(HttpTransport(os.environ[NODE_URL_ENV_VAR]))
        options["node"] = LiveNode(spark, client, arguments["connections"])
    if "out_dir" in arguments:
        options["out_dir"] = Store(spark, arguments["out_dir"]).root

    result = job(spark, arguments["data_dir"], **options)
    if arguments["save"]:
        result.write.parquet(arguments["save"])
    elif job in (plans.full_report, plans.node_report, plans.stream_latest_report):
        store = Store(spark, options["out_dir"])
        for name in reporting.ANALYSES:
            print(name)
            reporting.sort_result(name, store.read(name)).show(
                arguments["show"], truncate=False
            )
        if "unanswered_calls" in store and (
            n_calls := store.read("unanswered_calls").count()
        ):
            print(
                f"incomplete: {n_calls} calls never succeeded; see unanswered_calls",
                file=sys.stderr,
            )
    else:
        result.show(arguments["show"], truncate=False)


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI. Return 0 on success and 1 if strict mode aborted the job."""
    parser = build_parser()
    arguments = vars(parser.parse_args(argv))
    if arguments.get("live") and NODE_URL_ENV_VAR not in os.environ:
        parser.error(f"--live needs the node's URL in ${NODE_URL_ENV_VAR}")
    try:
        settings = _build_settings(arguments)
    except ValueError as error:
        parser.error(str(error))
    spark = (
        SparkSession.builder.appName(f"chaintally {arguments['job']}")
        .config(map=SESSION_OPTIONS)
        .getOrCreate()
    )
    try:
        run(spark, arguments, settings)
    except (InvalidRecordError, FailedCallError) as error:
        print(f"stopped: {error}", file=sys.stderr)
        return 1
    return 0
