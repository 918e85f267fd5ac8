"""The ``rowtide`` command-line interface."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import time
from collections.abc import Callable, Container, Sequence
from datetime import timedelta
from pathlib import Path

from pyspark.sql import SparkSession

from rowtide.config import ConfigError, ReplicationConfig
from rowtide.execution import map_concurrently
from rowtide.jobs import all_jobs
from rowtide.plans.tables import TableId
from rowtide.session import build_session
from rowtide.streaming.control import Control

_CONTROL_POLL_SECONDS = 5
_CONTROL_CHECKS_PER_RESTART = 12

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    try:
        arguments.command(arguments)
    except ConfigError as error:
        parser.error(str(error))


def list_jobs(arguments: argparse.Namespace) -> None:
    """List the built-in jobs and their parameters."""
    for name, job in all_jobs().items():
        _, _, *optional_params = inspect.signature(job).parameters.values()
        print(name, *(f"[{param.name}={param.default}]" for param in optional_params))
        print("   ", inspect.getdoc(job).splitlines()[0])


def run(arguments: argparse.Namespace) -> None:
    """Run a built-in job on a folder of input tables."""
    job = all_jobs()[arguments.job]
    parameters = dict(arguments.parameters)
    if unknown := set(parameters) - set(inspect.signature(job).parameters):
        raise ConfigError(f"{arguments.job} does not take {', '.join(sorted(unknown))}")
    result = job(_get_or_create_session(arguments), arguments.data_dir, **parameters)
    if arguments.save:
        result.write.parquet(arguments.save)
    else:
        result.show(arguments.rows)


def replicate(arguments: argparse.Namespace) -> None:
    """Land and merge the configured tables until interrupted, restarting jobs that fail."""
    config = ReplicationConfig.load(arguments.config)
    replication = config.replication(_get_or_create_session(arguments))
    for name in arguments.replay:
        replication.merges[
            _resolve_table_id(name, config, replication.targets)
        ].reset_positions()
    if arguments.once:
        replication.catch_up()
        return
    try:
        while True:
            for _ in range(_CONTROL_CHECKS_PER_RESTART):
                replication.resume()
                time.sleep(_CONTROL_POLL_SECONDS)
            for failed in replication.restart_failed():
                log.error("restarted %s after: %s", failed.job, failed.failure)
    finally:
        replication.stop()


def status(arguments: argparse.Namespace) -> None:
    """Show each table's stored state, progress and last failure, even while it runs elsewhere."""
    _, control = _load_config_and_control(arguments)
    for table, table_status in sorted(control.status().items()):
        print(
            f"{table}: {table_status.state}, {table_status.merged_flush} of {table_status.landed_flush} flushes merged"
        )
        if table_status.last_failure:
            print("    last failure:", table_status.last_failure)


def counts(arguments: argparse.Namespace) -> None:
    """Count each configured table's landed, quarantined and live rows."""
    replication = ReplicationConfig.load(arguments.config).replication(
        _get_or_create_session(arguments)
    )
    replication.progress().orderBy("table_id").show(
        len(replication.targets), truncate=False
    )


def add(arguments: argparse.Namespace) -> None:
    """Add newly configured tables to a running replication."""
    config, control = _load_config_and_control(arguments)
    control.add(*config.specs(_get_or_create_session(arguments)))


def pause(arguments: argparse.Namespace) -> None:
    """Pause a table's merge. Its records continue to land, and its target stays readable."""
    _run_control_action(arguments, Control.pause)


def resume(arguments: argparse.Namespace) -> None:
    """Resume a paused table's merge."""
    _run_control_action(arguments, Control.resume)


def remove(arguments: argparse.Namespace) -> None:
    """Remove a table from the stored table list. Its landing table and target are kept."""
    _run_control_action(arguments, Control.remove)


def bootstrap(arguments: argparse.Namespace) -> None:
    """Load a stopped table's landed snapshot rows, without reading its changes."""
    config = ReplicationConfig.load(arguments.config)
    replication = config.replication(_get_or_create_session(arguments))
    replication.bootstrap(
        _resolve_table_id(arguments.table, config, replication.targets)
    )


def erase(arguments: argparse.Namespace) -> None:
    """Erase a stopped table's deleted keys, and list the old folders that must be removed too."""
    config = ReplicationConfig.load(arguments.config)
    replication = config.replication(_get_or_create_session(arguments))
    erasure = replication.erase_deleted(
        _resolve_table_id(arguments.table, config, replication.targets)
    )
    for folder in erasure.folders_to_remove:
        print(folder)


def resync(arguments: argparse.Namespace) -> None:
    """Rebuild a stopped target from its landing table, with the configured columns and order."""
    config = ReplicationConfig.load(arguments.config)
    replication = config.replication(_get_or_create_session(arguments))
    replication.resync(_resolve_table_id(arguments.table, config, replication.targets))


def compact(arguments: argparse.Namespace) -> None:
    """Compact each stopped target into one segment, and list the folders no longer in use."""
    spark = _get_or_create_session(arguments)
    replication = ReplicationConfig.load(arguments.config).replication(spark)

    def compact_table(table: TableId) -> list[str]:
        target = replication.targets[table].deciding
        target.compact()
        replication.targets[table].on_commit()
        if arguments.keep_hours is not None:
            replication.compact_landing(table, timedelta(hours=arguments.keep_hours))
        return (
            target.table.unused_folders()
            + replication.landing.log(table).table.unused_folders()
        )

    for folders in map_concurrently(spark, replication.targets, compact_table):
        for folder in folders:
            print(folder)


def export(arguments: argparse.Namespace) -> None:
    """Write a target's live rows to a new folder of plain Parquet files."""
    config = ReplicationConfig.load(arguments.config)
    replication = config.replication(_get_or_create_session(arguments))
    target = replication.targets[
        _resolve_table_id(arguments.table, config, replication.targets)
    ]
    target.read().write.parquet(arguments.path)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "rowtide", description="Change-data-capture on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one given to spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    parsers = {}
    table_commands = (pause, resume, remove, bootstrap, resync, erase, export)
    config_commands = (replicate, status, counts, add, compact, *table_commands)
    for command in (list_jobs, run, *config_commands):
        name = command.__name__.removeprefix("list_")
        summary = command.__doc__
        parsers[name] = subparsers.add_parser(name, help=summary, description=summary)
        parsers[name].set_defaults(command=command)
        if command in config_commands:
            parsers[name].add_argument(
                "config", type=Path, help="TOML file of the replication"
            )
        if command in table_commands:
            parsers[name].add_argument("table")

    parsers["run"].add_argument("job", choices=all_jobs(), metavar="job")
    parsers["run"].add_argument("data_dir")
    parsers["run"].add_argument(
        "parameters", nargs="*", type=_parameter, metavar="name=value"
    )
    parsers["run"].add_argument(
        "--save", metavar="PATH", help="write the result to a new folder"
    )
    parsers["run"].add_argument(
        "--rows", type=int, default=20, help="rows to show otherwise"
    )
    parsers["replicate"].add_argument(
        "--once", action="store_true", help="catch up and exit"
    )
    parsers["replicate"].add_argument(
        "--replay",
        action="append",
        default=[],
        metavar="TABLE",
        help="merge it from the start",
    )
    parsers["compact"].add_argument(
        "--keep-hours", type=int, help="also shrink the landing tables to so many hours"
    )
    parsers["export"].add_argument("path")
    return parser


def _parameter(text: str) -> tuple[str, object]:
    """Parse ``name=value``, decoding the value as JSON and falling back to a plain string."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected name=value, not {text!r}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _get_or_create_session(arguments: argparse.Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(arguments.master)


def _load_config_and_control(
    arguments: argparse.Namespace,
) -> tuple[ReplicationConfig, Control]:
    config = ReplicationConfig.load(arguments.config)
    return config, Control(_get_or_create_session(arguments), config.folder)


def _run_control_action(
    arguments: argparse.Namespace, action: Callable[[Control, TableId], None]
) -> None:
    config, control = _load_config_and_control(arguments)
    action(control, _resolve_table_id(arguments.table, config, control.listed()))


def _resolve_table_id(
    name: str, config: ReplicationConfig, known_tables: Container[TableId]
) -> TableId:
    table = TableId.parse(name, config.server, config.default_db)
    if table not in known_tables:
        raise ConfigError(f"{table} is not replicated")
    return table
