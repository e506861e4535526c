"""Command-line interface: ``heedwise <command> --config <file>``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import SparkSession

import heedwise
from heedwise.commands import COMMANDS, SAVED_RUN_JOBS
from heedwise.config import Config, Period, Source, load_config
from heedwise.errors import ConfigError, HeedwiseError
from heedwise.queries.catalog import QUERIES, Queries
from heedwise.session import build_session
from heedwise.sinks.output import Output
from heedwise.sources.inputs import Inputs
from heedwise.streaming.watch import Watch
from heedwise.workspace import clean_up_temp_folders, get_checkpoint_dir

LOG_FORMAT = "%(asctime)s %(levelname)s %(name)s: %(message)s"


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable] = COMMANDS,
    queries: Queries = QUERIES,
) -> int:
    """Run a command and return its exit code. A ``HeedwiseError`` is reported as a single line on stderr."""
    arguments = _build_parser(jobs, queries).parse_args(argv)
    try:
        arguments.run(arguments)
    except HeedwiseError as error:
        print(f"heedwise: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser(
    jobs: Mapping[str, Callable], queries: Queries
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="heedwise", description=heedwise.__doc__)
    parser.set_defaults(queries=queries)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in jobs.items():
        _add_job_options(
            subparsers.add_parser(name, help=job.__doc__, description=job.__doc__), job
        )

    subparsers.add_parser("list", help="List the ready-made queries.").set_defaults(
        run=_list_queries
    )
    query_parser = subparsers.add_parser(
        "query", help="Run a ready-made query on a folder of input tables."
    )
    query_parser.add_argument(
        "name", choices=queries, metavar="name", help="a name shown by the list command"
    )
    query_parser.add_argument(
        "--data-dir", required=True, help="the folder of <table>.parquet inputs"
    )
    query_parser.add_argument(
        "--output",
        help="save the result in this folder, rather than show its first rows",
    )
    query_parser.set_defaults(run=_run_query)
    return parser


def _get_job_options(job: Callable) -> list[str]:
    return inspect.getfullargspec(job).kwonlyargs


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    parser.set_defaults(run=_run_job, source=None, start=None, end=None)
    parser.add_argument(
        "--config", required=True, help="a YAML or JSON configuration file"
    )
    parser.add_argument("--output", help="the output folder, instead of paths.output")
    options = _get_job_options(job)
    if "watch" in options:
        parser.add_argument(
            "--watch", required=True, help="the folder in which files arrive"
        )
        parser.add_argument(
            "--files-per-batch", type=int, default=Watch.files_per_batch
        )
        parser.add_argument(
            "--interval", help="keep running, with a batch this often, e.g. '5 minutes'"
        )
        parser.add_argument(
            "--fixed-types",
            action="store_true",
            help="all snapshots have the declared types; faster",
        )
    elif job not in SAVED_RUN_JOBS:
        parser.add_argument(
            "--source", action="append", help="a configured source to read; repeatable"
        )
        parser.add_argument(
            "--start",
            type=date.fromisoformat,
            help="the first export day, as yyyy-mm-dd",
        )
        parser.add_argument(
            "--end", type=date.fromisoformat, help="the last export day, as yyyy-mm-dd"
        )
    if "country" in options:
        default = "that of the latest run" if job in SAVED_RUN_JOBS else "all"
        parser.add_argument(
            "--country",
            help=f"a country code in any case, or 'all'; by default {default}",
        )
    if "pattern" in options:
        parser.add_argument(
            "--pattern", default=Source.pattern, help="the names of the files to load"
        )
    if "append_to_log" in options:
        parser.add_argument(
            "--append-to-log",
            action="store_true",
            help="add the texts to paths.replies",
        )


def _resolve_config(arguments: argparse.Namespace) -> Config:
    """Load the configuration file and apply command-line overrides."""
    config = load_config(arguments.config)
    bounds = {
        name: day for name in ("start", "end") if (day := getattr(arguments, name))
    }
    if config.period is None and len(bounds) == 1:
        raise ConfigError(
            "Give both --start and --end, since the configuration has no period"
        )
    return replace(
        config,
        use=tuple(arguments.source or config.use),
        period=(
            replace(config.period or Period(), **bounds) if bounds else config.period
        ),
        paths=replace(config.paths, output=arguments.output or config.paths.output),
    )


def _run_job(arguments: argparse.Namespace) -> None:
    config = _resolve_config(arguments)
    job = COMMANDS[arguments.command]
    output_dir = config.paths.required("output")
    options = {name: getattr(arguments, name) for name in _get_job_options(job)}
    if "watch" in options:
        options["watch"] = Watch(
            arguments.watch,
            arguments.files_per_batch,
            arguments.interval,
            arguments.fixed_types,
        )

    def execute(spark: SparkSession) -> None:
        job(Inputs(spark, config), Output(spark, output_dir), **options)

    _run_with_session(arguments.command, config.log_level, execute)


def _run_query(arguments: argparse.Namespace) -> None:
    query = arguments.queries[arguments.name]
    writes_files = "output_dir" in inspect.signature(query).parameters

    def execute(spark: SparkSession) -> None:
        result_df = query(
            spark,
            arguments.data_dir,
            **({"output_dir": arguments.output} if writes_files else {}),
        )
        if arguments.output:
            Output(spark, arguments.output).parquet(
                f"results/{arguments.name}", result_df
            )
        else:
            result_df.show(truncate=40)

    _run_with_session(arguments.name, Config.log_level, execute)


def _list_queries(arguments: argparse.Namespace) -> None:
    for name, query in arguments.queries.items():
        print(f"{name}: {query.__doc__}")


def _run_with_session(
    name: str, log_level: str, func: Callable[[SparkSession], None]
) -> None:
    """Call ``func`` with the active SparkSession or, if there is none, a new one that is cleaned up afterwards."""
    logging.basicConfig(format=LOG_FORMAT)
    logging.getLogger(heedwise.__name__).setLevel(log_level)
    if active_session := SparkSession.getActiveSession():
        func(active_session)
        return
    with build_session(f"heedwise {name}") as spark:
        get_checkpoint_dir(spark)
        try:
            func(spark)
        finally:
            clean_up_temp_folders(spark)
