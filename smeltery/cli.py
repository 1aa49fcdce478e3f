"""Command-line interface for listing and running jobs and inspecting a warehouse."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from smeltery.catalog import publish_views, register_views, get_stored_tables
from smeltery.jobs import JOBS, JOBS_BY_AREA
from smeltery.session import build_session
from smeltery.sources.feeds import ALL_FEEDS, Feed
from smeltery.sources.stage import ALL_KINDS, FileKind
from smeltery.storage.warehouse import Warehouse

# Parsers for job options, keyed by type annotation. Options of any other type remain strings.
_OPTION_PARSERS = {
    int: int,
    bool: {"true": True, "false": False}.__getitem__,
    Feed: {feed.name: feed for feed in ALL_FEEDS}.__getitem__,
    FileKind: {kind.name: kind for kind in ALL_KINDS}.__getitem__,
    Sequence[str] | None: lambda text: text.split(","),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("smeltery").setLevel(logging.INFO)
    try:
        options.command(options)
    except argparse.ArgumentError as error:
        parser.error(str(error))


def _build_parser() -> argparse.ArgumentParser:
    spark_args = argparse.ArgumentParser(add_help=False)
    spark_args.add_argument(
        "--master", help="the Spark master, if not started by spark-submit"
    )
    output_args = argparse.ArgumentParser(add_help=False, parents=[spark_args])
    output_args.add_argument(
        "--save",
        help="write the result to this new Parquet folder instead of showing its start",
    )

    parser = argparse.ArgumentParser(
        prog="smeltery", description="Refine sales feeds into a star schema."
    )
    commands = parser.add_subparsers(required=True)
    commands.add_parser("list", help="describe every job").set_defaults(
        command=_list_jobs
    )

    run = commands.add_parser("run", parents=[output_args], help="run one job")
    run.add_argument("job", choices=JOBS, metavar="JOB")
    run.add_argument(
        "folder", help="the input: a stage, a folder of raw tables or a warehouse"
    )
    run.add_argument(
        "--output-root",
        help="the warehouse to store tables in (default: a new scratch folder)",
    )
    run.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="OPTION=VALUE",
        help="another option of the job",
    )
    run.set_defaults(command=_run_job)

    tables = commands.add_parser(
        "tables",
        parents=[spark_args],
        help="list a warehouse's tables and their versions",
    )
    tables.add_argument("warehouse")
    tables.add_argument(
        "--unused",
        action="store_true",
        help="list the folders that no table needs any more instead",
    )
    tables.set_defaults(command=_list_tables)

    sql = commands.add_parser(
        "sql",
        parents=[output_args],
        help="query a warehouse's tables, as in gold_fact_sales",
    )
    sql.add_argument("warehouse")
    sql.add_argument("query")
    sql.set_defaults(command=_run_sql)

    views = commands.add_parser(
        "publish",
        parents=[spark_args],
        help="create catalog views, such as gold.fact_sales",
    )
    views.add_argument("warehouse")
    views.add_argument(
        "--prefix", default="", help="put this before the name of each layer's schema"
    )
    views.set_defaults(command=_publish)
    return parser


def _list_jobs(_: argparse.Namespace) -> None:
    for area, jobs in JOBS_BY_AREA.items():
        print(area)
        for job in jobs:
            option_hints = "".join(f" [{name}]" for name in _get_job_parameters(job))
            print(
                f"  {job.__name__:32}{inspect.getdoc(job).splitlines()[0]}{option_hints}"
            )


def _run_job(options: argparse.Namespace) -> None:
    job = JOBS[options.job]
    assignments = options.set + (
        [f"output_root={options.output_root}"] if options.output_root else []
    )
    job_kwargs = dict(_parse_option(job, assignment) for assignment in assignments)
    _write_or_show(
        job(build_session(options.master), options.folder, **job_kwargs), options.save
    )


def _list_tables(options: argparse.Namespace) -> None:
    for name, table in get_stored_tables(
        Warehouse(build_session(options.master), options.warehouse)
    ).items():
        for line in (
            table.unused_folders()
            if options.unused
            else [f"{name:40}version {table.version()}"]
        ):
            print(line)


def _run_sql(options: argparse.Namespace) -> None:
    spark = build_session(options.master)
    register_views(Warehouse(spark, options.warehouse))
    _write_or_show(spark.sql(options.query), options.save)


def _publish(options: argparse.Namespace) -> None:
    for view in publish_views(
        Warehouse(build_session(options.master), options.warehouse), options.prefix
    ):
        print(view)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show()


def _get_job_parameters(job: Callable) -> dict[str, inspect.Parameter]:
    """Return the job's parameters, excluding the leading Spark session and input folder."""
    return dict(list(inspect.signature(job).parameters.items())[2:])


def _parse_option(job: Callable, assignment: str) -> tuple[str, object]:
    name, _, raw_value = assignment.partition("=")
    params = _get_job_parameters(job)
    if name not in params:
        hint = (
            "use --save to keep its result"
            if name == "output_root"
            else f"it has: {', '.join(params) or 'none'}"
        )
        raise argparse.ArgumentError(
            None, f"{job.__name__} has no option {name}; {hint}"
        )
    try:
        return name, _OPTION_PARSERS.get(params[name].annotation, str)(raw_value)
    except (KeyError, ValueError):
        raise argparse.ArgumentError(
            None, f"{raw_value!r} is no value for {name}"
        ) from None
