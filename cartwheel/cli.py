"""Command-line interface for running jobs, managing a lakehouse, running SQL queries and tailing a topic."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from cartwheel import jobs
from cartwheel.forecasting import recurrent, shared_models, stored_networks
from cartwheel.plans.medallion import Lakehouse
from cartwheel.quality.catalog import publish_catalog, read_catalog_files
from cartwheel.quality.compaction import compact_orders
from cartwheel.reports import recent_orders, sql_access
from cartwheel.schemas import KEYED_TOPIC_SCHEMA
from cartwheel.session import build_session
from cartwheel.sources.batch_tables import BatchTable, KeyedTable
from cartwheel.sources.folders import Folder
from cartwheel.sources.topics import kafka_writer, stream_topic
from cartwheel.streaming import landing, runner

OPTION_HELP = {
    "data_dir": "the data folder with the input tables; for jobs that read only a topic, also kafka://host:port/topic",
    "out_dir": "where the job keeps its tables and progress; without it, every run starts in a new shared folder",
    "live": "keep running and take new rows every two seconds",
    "root": "the folder of the lakehouse",
    "source": "a data folder with order_messages, or kafka://host:port/topic",
    "keys": "the table's key columns, separated by commas",
    "day": "a UTC day, as 2025-03-01",
    "first_day": "a UTC day, as 2025-03-01",
    "last_day": "a UTC day, as 2025-03-01",
    "as_of": "the present moment as ISO 8601, by default the latest arrival; without an offset it is UTC",
    "sql_table": "keep silver current in the catalog under this name",
    "most": "print at most this many rows of each batch",
    "run_time": "an ISO 8601 time; without an offset it is UTC",
    "since": "skip the messages that arrived up to this ISO 8601 time; without an offset it is UTC",
}

_CONVERTERS = {
    str: str,
    int: int,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def ingest(
    spark: SparkSession,
    root: str,
    source: str,
    live: bool = False,
    sql_table: str | None = None,
) -> None:
    """Stream order messages into bronze and then silver, resuming from the last checkpoint."""
    Lakehouse(Folder(spark, root), sql_table=sql_table).ingest(
        stream_topic(spark, source, "order_messages"), live
    )


def catalog(spark: SparkSession, root: str, files: str) -> DataFrame:
    """Publish the latest readable catalog file, a JSON array of items, as the item dimension."""
    return publish_catalog(
        read_catalog_files(spark, files), Lakehouse(Folder(spark, root)).catalog_folder
    )


def gold(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the gold tables from silver and the published catalog."""
    lakehouse = Lakehouse(Folder(spark, root))
    return lakehouse.publish_gold(lakehouse.catalog())


def forecast(spark: SparkSession, root: str, lstm: bool = False) -> DataFrame:
    """Forecast the next 15 minutes from the gold series with a linear model or an LSTM."""
    series = Lakehouse(Folder(spark, root)).series()
    return (
        recurrent.report(recurrent.train_shared_network(series))
        if lstm
        else shared_models.build_forecast_report(series)
    )


def report(spark: SparkSession, root: str, run_time: datetime | None = None) -> None:
    """Export orders per city for the two hours before the run time (default: now). Schedule every five minutes."""
    folder = Folder(spark, root)
    run_time = run_time or datetime.now(UTC)
    orders = Lakehouse(folder).silver(
        since=recent_orders.get_lookback_start(run_time).date()
    )
    print(
        recent_orders.export_recent_orders(
            orders, run_time, folder / "recent_city_orders"
        )
    )


def compact(
    spark: SparkSession,
    root: str,
    day: date | None = None,
    sql_table: str | None = None,
) -> DataFrame:
    """Compact small files in one or all silver date partitions. Safe to run while streams are active."""
    return compact_orders(
        Lakehouse(Folder(spark, root), sql_table=sql_table).silver_table, day and [day]
    )


def status(spark: SparkSession, root: str) -> None:
    """Show the lakehouse's data folder, usable as input to any orders job, and the row count of each layer."""
    lakehouse = Lakehouse(Folder(spark, root))
    for name, value in {
        "data folder": lakehouse.generation,
        **lakehouse.row_counts(),
    }.items():
        print(f"{name}: {value}")


def reset(spark: SparkSession, root: str) -> None:
    """Reset all layers so that the next ingest replays from the earliest message. Stop live streams first."""
    print(
        f"The old layers stay in {Lakehouse(Folder(spark, root)).reset()} until you remove them."
    )


def sql(spark: SparkSession, data_dir: str, statement: str) -> DataFrame:
    """Run a SQL statement against the tables in a data folder."""
    sql_access.register_views(spark, data_dir)
    return spark.sql(statement)


def current(spark: SparkSession, table: str, keys: str) -> DataFrame:
    """Read the current rows of a table that a job upserts by key, even while the job is running."""
    return KeyedTable.open(Folder(spark, table), keys.split(",")).read()


def tail(
    spark: SparkSession,
    source: str,
    since: datetime | None = None,
    live: bool = False,
    most: int | None = None,
) -> None:
    """Print the decoded order messages that arrive after a given time (default: now)."""
    orders = landing.decode_orders_with_ingest_time(
        stream_topic(spark, source, "order_messages", since or datetime.now(UTC))
    )
    landing.start_console_sink(orders, live, most).awaitTermination()


def forward(spark: SparkSession, queue: str, target: str, live: bool = False) -> None:
    """Forward messages from a job's output queue folder to kafka://host:port/topic."""
    folder = Folder(spark, queue)
    writer = kafka_writer(
        BatchTable(folder, KEYED_TOPIC_SCHEMA).read_stream(),
        target,
        folder.name.removesuffix(".parquet"),
    )
    runner.start(writer, folder / "_forwarded", live).awaitTermination()


LAKEHOUSE_COMMANDS = (ingest, catalog, gold, forecast, report, compact, status, reset)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cartwheel", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser(
        "jobs", help="List the jobs and what each is for."
    ).set_defaults(function=None)
    groups = {
        "run": (
            "Run a job by name.",
            [job for area_jobs in jobs.AREAS.values() for job in area_jobs],
        ),
        "lakehouse": (
            "Operate the bronze, silver and gold layers under one root.",
            LAKEHOUSE_COMMANDS,
        ),
    }
    for name, (summary, functions) in groups.items():
        group_subparsers = subparsers.add_parser(name, help=summary).add_subparsers(
            required=True, metavar="NAME"
        )
        for function in functions:
            _add_command(group_subparsers, function)
    for function in (sql, current, tail, forward, stored_networks.score):
        _add_command(subparsers, function)
    return parser


def _add_command(subparsers, function: Callable) -> None:
    """Register a function as a subcommand.

    Parameters after the session become positional arguments, or options if they have a default.
    """
    command_parser = subparsers.add_parser(
        function.__name__,
        help=jobs.get_job_summary(function).replace("%", "%%"),
        description=inspect.getdoc(function),
    )
    command_parser.set_defaults(function=function)
    signature = inspect.signature(function)
    for name, parameter in list(signature.parameters.items())[1:]:
        param_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
        kwargs = (
            {"action": "store_true"}
            if param_type is bool
            else {"type": _CONVERTERS[param_type]}
        )
        if parameter.default is parameter.empty:
            command_parser.add_argument(name, help=OPTION_HELP.get(name), **kwargs)
        else:
            option = f"--{name.replace('_', '-')}"
            command_parser.add_argument(
                option, default=parameter.default, help=OPTION_HELP.get(name), **kwargs
            )
    if signature.return_annotation is DataFrame:
        command_parser.add_argument(
            "--rows", type=int, default=20, help="how many rows of the result to print"
        )
        command_parser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the whole result to a new Parquet folder instead",
        )


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    function, num_rows, output_path = (
        options.pop(name, None) for name in ("function", "rows", "save")
    )
    if function is None:
        for area, area_jobs in jobs.AREAS.items():
            print(
                area,
                *[
                    f"  {job.__name__:<30} {jobs.get_job_summary(job)}"
                    for job in area_jobs
                ],
                sep="\n",
            )
        return
    result = function(spark or build_session(), **options)
    if output_path:
        result.write.parquet(output_path)
    elif result is not None:
        result.show(num_rows, truncate=False)
