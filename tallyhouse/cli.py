"""Run a job against a warehouse. The job's parameters are exposed as command-line options."""

from __future__ import annotations

import inspect
import logging
import re
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs import BUILDS, QUERIES, STREAMS, Stream
from tallyhouse.schemas import SOURCE_SCHEMAS
from tallyhouse.session import build_session
from tallyhouse.sources.warehouse import (
    CatalogWarehouse,
    ConnectorWarehouse,
    FileWarehouse,
    Layer,
    Warehouse,
    open_file_target,
)
from tallyhouse.streaming.runner import (
    FILES_PER_BATCH,
    StreamRunner,
    read_parquet_stream,
)

type Job = Callable[..., DataFrame | None]

_DURATION_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


def duration(text: str) -> timedelta:
    """Parse a duration such as ``90s``, ``30m``, ``12h`` or ``7d``."""
    match = re.fullmatch(r"(\d+)([smhd])", text)
    if not match:
        raise ArgumentTypeError(f"{text!r} is not a duration such as 30m or 7d")
    return timedelta(**{_DURATION_UNITS[match[2]]: int(match[1])})


def setting(text: str) -> tuple[str, str]:
    """Parse a ``KEY=VALUE`` pair."""
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"{text!r} is not of the form KEY=VALUE")
    return key, value


_OPTION_TYPES = {int: int, float: float, str: str, timedelta: duration}


def build_parser() -> ArgumentParser:
    """Build a parser with one subcommand per job. Each sets a `run(warehouse, arguments)` handler on the namespace."""
    parser = ArgumentParser(prog="tallyhouse", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)

    def add_command(
        name: str, job: Callable, handler: Callable[[Warehouse, Namespace], None]
    ) -> ArgumentParser:
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(run=handler)
        _add_warehouse_options(subparser)
        _add_job_options(subparser, job)
        return subparser

    layer_by_job = {job: layer for layer, jobs in QUERIES.items() for job in jobs}
    for job in (*BUILDS, *layer_by_job):
        _add_batch_options(
            add_command(
                job.__name__, job, partial(_run_batch, job, layer_by_job.get(job))
            ),
            job,
        )
    for name, stream in STREAMS.items():
        _add_stream_options(
            add_command(name, stream.start, partial(_run_stream, stream)), stream
        )
    return parser


def _add_warehouse_options(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("where the tables are")
    backend_group = group.add_mutually_exclusive_group(required=True)
    backend_group.add_argument(
        "--warehouse", metavar="ROOT", help="in the folders ROOT/<layer>/<table>"
    )
    backend_group.add_argument(
        "--catalog",
        metavar="PREFIX",
        help="in Spark's catalog, as PREFIX<layer>.<table>",
    )
    backend_group.add_argument(
        "--connector",
        metavar="NAME",
        help="in an outside service, through this Spark data source",
    )
    group.add_argument(
        "--storage-format",
        default="parquet",
        help="of folders and catalog tables (default: parquet)",
    )
    group.add_argument(
        "--connector-option",
        type=setting,
        action="append",
        default=[],
        metavar="KEY=VALUE",
    )
    group.add_argument(
        "--table-option",
        default="table",
        help="the connector's option that names the table",
    )
    group.add_argument(
        "--table-pattern",
        default="{layer}.{table}",
        help="its value (default: %(default)s)",
    )


def _add_job_options(parser: ArgumentParser, job: Callable) -> None:
    for parameter in _get_job_parameters(job):
        is_required = parameter.default is parameter.empty
        parser.add_argument(
            "--" + parameter.name.replace("_", "-"),
            type=_OPTION_TYPES[parameter.annotation],
            required=is_required,
            default=None if is_required else parameter.default,
            help=None if is_required else "default: %(default)s",
        )


def _add_batch_options(parser: ArgumentParser, job: Job) -> None:
    source_parameter = inspect.signature(job, eval_str=True).parameters.get("source")
    if source_parameter and source_parameter.annotation is str:
        parser.add_argument(
            "--input", metavar="FOLDER", required=True, help="the folder to read"
        )
    elif source_parameter:
        parser.add_argument(
            "--input",
            metavar="FOLDER",
            help="a snapshot folder to read in place of the warehouse",
        )
    parser.add_argument(
        "--show", type=int, metavar="ROWS", help="print this many rows of the result"
    )


def _add_stream_options(parser: ArgumentParser, stream: Stream) -> None:
    feed_paths = " and ".join(f"FOLDER/{feed}" for feed in stream.feeds)
    parser.add_argument(
        "--input",
        metavar="FOLDER",
        required=True,
        help=f"Parquet files arrive in {feed_paths}",
    )
    parser.add_argument(
        "--interval",
        help="keep running with a batch every '1 minute', say, instead of catching up",
    )
    parser.add_argument(
        "--files-per-batch",
        type=int,
        default=FILES_PER_BATCH,
        help="default: %(default)s",
    )
    parser.add_argument(
        "--state-partitions",
        type=int,
        help="fixed at the first start (default: shuffle partitions)",
    )


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return [
        parameter
        for name, parameter in inspect.signature(job, eval_str=True).parameters.items()
        if parameter.annotation in _OPTION_TYPES
        and name not in ("source", "storage_format")
    ]


def _get_job_arguments(job: Callable, arguments: Namespace) -> dict[str, object]:
    return {
        parameter.name: getattr(arguments, parameter.name)
        for parameter in _get_job_parameters(job)
    }


def _open_warehouse(spark: SparkSession, arguments: Namespace) -> Warehouse:
    if arguments.connector is not None:
        options = dict(arguments.connector_option)
        return ConnectorWarehouse(
            spark,
            arguments.connector,
            options,
            arguments.table_option,
            arguments.table_pattern,
        )
    if arguments.catalog is not None:
        return CatalogWarehouse(spark, arguments.catalog, arguments.storage_format)
    return FileWarehouse(spark, arguments.warehouse, arguments.storage_format)


def _run_batch(
    job: Job, stored_in: Layer | None, warehouse: Warehouse, arguments: Namespace
) -> None:
    locations = {
        "source": getattr(arguments, "input", None) or warehouse,
        "target": warehouse,
    }
    location_kwargs = {
        name: locations[name]
        for name in inspect.signature(job).parameters
        if name in locations
    }
    result_df = job(
        warehouse.spark, **location_kwargs, **_get_job_arguments(job, arguments)
    )
    if stored_in:
        result_df = warehouse.replace(stored_in, job.__name__, result_df)
    if arguments.show and result_df is not None:
        result_df.show(arguments.show, truncate=40)


def _run_stream(stream: Stream, warehouse: Warehouse, arguments: Namespace) -> None:
    spark = warehouse.spark
    runner = StreamRunner(
        open_file_target(spark, warehouse),
        arguments.interval,
        arguments.state_partitions,
    )
    feed_dfs = [
        read_parquet_stream(
            spark,
            f"{arguments.input}/{feed}",
            SOURCE_SCHEMAS[feed],
            arguments.files_per_batch,
        )
        for feed in stream.feeds
    ]
    lookup_dfs = [warehouse.read(Layer.STAGING, table.name) for table in stream.lookups]
    stream.start(
        runner, *feed_dfs, *lookup_dfs, **_get_job_arguments(stream.start, arguments)
    ).awaitTermination()


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job given on the command line. The master and cluster size come from the Spark configuration."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    spark = build_session(f"tallyhouse {arguments.job}")
    arguments.run(_open_warehouse(spark, arguments), arguments)
