"""The command line: each step of running the warehouse as a command of its own."""

from __future__ import annotations

import inspect
import math
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from contextlib import ExitStack

from pyspark.sql import SparkSession

from playledger.files import read_text
from playledger.plans import lifecycle
from playledger.plans.incremental import apply_delivery
from playledger.plans.loader import Loader, Sources
from playledger.plans.upkeep import erase_accounts
from playledger.queries import named_queries
from playledger.session import build_session
from playledger.sources.folders import (
    read_log_folder,
    read_song_folder,
    warning_of_hidden_names,
)
from playledger.sources.manifest import EVENT_MANIFEST, Manifest, ManifestError
from playledger.warehouse import MissingTableError, RefusedWriteError, Warehouse
from playledger.warehouse.store import SMALL_FILE_BYTES

Command = Callable[[SparkSession, Namespace], None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in named_queries().items():
            print(f"{name}: {_get_docstring_summary(query)}")
        return 0
    try:
        args.run(build_session(args.master), args)
    except (
        RefusedWriteError,
        MissingTableError,
        ManifestError,
        FileNotFoundError,
    ) as error:
        print(f"playledger: {error}", file=sys.stderr)
        return 1
    return 0


def reset(spark: SparkSession, args: Namespace) -> None:
    """Drop the staging and star tables, and create them empty."""
    lifecycle.reset(_build_warehouse(spark, args))


def load(spark: SparkSession, args: Namespace) -> None:
    """Load the log and song folders through staging into the star schema."""
    loader = Loader(
        _build_warehouse(spark, args),
        args.mode,
        strict=args.strict,
        load_id=args.load_id,
    )
    for report in loader.run(_build_sources(spark, args)):
        print(
            f"{report.table}: {report.stored_rows} stored, {report.rejected_rows} rejected"
        )


def counts(spark: SparkSession, args: Namespace) -> None:
    """Count the rows of the five star tables."""
    lifecycle.row_counts(_build_warehouse(spark, args)).show(truncate=False)


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Reset, load and count in one go."""
    warehouse = _build_warehouse(spark, args)
    sources = _build_sources(spark, args)
    lifecycle.full_refresh(warehouse, sources, strict=args.strict).show(truncate=False)


def deliver(spark: SparkSession, args: Namespace) -> None:
    """Add what is new in further log and song folders to staging and the star."""
    with ExitStack() as reading:
        raw = []
        for root, read in (
            (args.logs, read_log_folder),
            (args.songs, read_song_folder),
        ):
            raw.append(read(spark, root) if root else None)
            if root:
                reading.enter_context(warning_of_hidden_names(spark, root))
        manifest = Manifest.from_json(_load_manifest(spark, args))
        facts = apply_delivery(
            _build_warehouse(spark, args), *raw, manifest=manifest, strict=args.strict
        )
    print(f"facts appended: {facts.count()}")


def erase(spark: SparkSession, args: Namespace) -> None:
    """Erase closed accounts from every table, and list the old folders that still hold them."""
    for folder in erase_accounts(_build_warehouse(spark, args)):
        print(f"delete to complete the erasure: {folder}")


def compact(spark: SparkSession, args: Namespace) -> None:
    """Rewrite a table's many small files as few large ones."""
    warehouse = _build_warehouse(spark, args)
    warehouse.compact(args.table, math.inf if args.all else SMALL_FILE_BYTES)


def retired(spark: SparkSession, args: Namespace) -> None:
    """List the data folders that a table no longer uses."""
    for folder in _build_warehouse(spark, args).retired_folders(args.table):
        print(folder)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query, and preview its result or write all of it as Parquet."""
    result = named_queries()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def _build_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.buckets)


def _build_sources(spark: SparkSession, args: Namespace) -> Sources:
    return Sources(args.logs, args.songs, _load_manifest(spark, args))


def _load_manifest(spark: SparkSession, args: Namespace) -> str:
    return (
        read_text(spark, args.manifest) if args.manifest else EVENT_MANIFEST.to_json()
    )


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _build_parser() -> ArgumentParser:
    target = ArgumentParser(add_help=False)
    target.add_argument("--warehouse", required=True, help="root folder of the tables")
    target.add_argument(
        "--buckets", type=int, help="by default it follows the size of the data"
    )

    def files(required: bool) -> ArgumentParser:
        group = ArgumentParser(add_help=False)
        group.add_argument(
            "--logs", required=required, help="root folder of the JSON log files"
        )
        group.add_argument(
            "--songs", required=required, help="root folder of the JSON song files"
        )
        group.add_argument(
            "--manifest", help='a {"jsonpaths": [...]} file for the log records'
        )
        group.add_argument(
            "--strict", action="store_true", help="refuse tables with faulty rows"
        )
        return group

    parser = ArgumentParser(prog="playledger")
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    commands = parser.add_subparsers(dest="command", required=True)

    def add(run: Command, *parents: ArgumentParser) -> ArgumentParser:
        command = commands.add_parser(
            run.__name__, parents=parents, help=_get_docstring_summary(run)
        )
        command.set_defaults(run=run)
        return command

    add(reset, target)
    loading = add(load, target, files(required=True))
    loading.add_argument("--mode", choices=["replace", "append"], default="replace")
    loading.add_argument(
        "--load-id", help="name under which a stopped load can be resumed"
    )
    add(counts, target)
    add(refresh, target, files(required=True))
    add(deliver, target, files(required=False))
    add(erase, target)
    compacting = add(compact, target)
    compacting.add_argument("table")
    compacting.add_argument(
        "--all", action="store_true", help="merge large appends too"
    )
    add(retired, target).add_argument("table")
    querying = add(query)
    querying.add_argument("name", choices=named_queries(), metavar="name")
    querying.add_argument(
        "--data", required=True, help="a warehouse or a folder of Parquet tables"
    )
    querying.add_argument("--output", help="a new folder for the whole result")
    commands.add_parser("list", help="List the named queries.")
    return parser
