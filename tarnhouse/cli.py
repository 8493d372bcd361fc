"""The command line: one subcommand per job, for a scheduler or for spark-submit.

A command exits with status 1, after saying why, if a check fails or its input is refused.
"""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tarnhouse.catalog import Namespace, Table, staging
from tarnhouse.catalog.namespace import DEFAULT_NAMESPACE
from tarnhouse.errors import TarnhouseError
from tarnhouse.jobs import ingest, replication, scripts, table_loads, validation
from tarnhouse.jobs.incremental import IncrementalLoad
from tarnhouse.jobs.publication import AuditedTable
from tarnhouse.operators import clustering, reads, repairs, updates, upkeep
from tarnhouse.plans.bags import missing_copies
from tarnhouse.queries.index import all_queries
from tarnhouse.session import build_session, object_store_settings
from tarnhouse.sources import datasets
from tarnhouse.sources.inbox import Inbox
from tarnhouse.streaming import loads as stream_loads

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], DataFrame | None]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command, on `spark` or on a session of its own, and return the exit status."""
    args = _build_parser().parse_args(argv)
    settings = object_store_settings(args.s3_endpoint) if args.s3_endpoint else {}
    session = spark or build_session(f"tarnhouse {args.command}", args.master, settings)
    try:
        result = args.run(session, args)
        if result is not None and args.output:
            result.write.parquet(args.output)
        elif result is not None:
            result.show(args.show, truncate=80)
    except (TarnhouseError, AnalysisException) as error:
        print(f"{args.command}: {error}", file=sys.stderr)
        return 1
    finally:
        if spark is None:
            session.stop()
    return 0


def round_trip(spark: SparkSession, args: Arguments) -> DataFrame:
    """Rebuild the table `demo` and verify its row count."""
    rows = _read_source(spark, args, datasets.RECORD_SCHEMA)
    table = table_loads.round_trip(
        _ensure_namespace(spark, args), rows, args.expected_rows
    )
    return reads.count_rows(table.read())


def partitioned_load(spark: SparkSession, args: Arguments) -> DataFrame:
    """Rebuild the table `partitioned_demo` and verify every partition's row count."""
    rows = _read_source(spark, args, datasets.DATED_RECORD_SCHEMA)
    table = table_loads.partitioned_load(_ensure_namespace(spark, args), rows)
    return reads.partition_counts(table).orderBy("dt")


def schema_evolution(spark: SparkSession, args: Arguments) -> DataFrame:
    """Rebuild the table `schema_evolution`, add `note`, append wider rows and verify them all."""
    old = _read_source(spark, args, datasets.RECORD_SCHEMA)
    new = datasets.read_files(
        spark, args.later_source, datasets.NOTED_RECORD_SCHEMA, args.format
    )
    return (
        table_loads.schema_evolution(_ensure_namespace(spark, args), old, new)
        .read()
        .orderBy("id")
    )


def load_and_verify(spark: SparkSession, args: Arguments) -> DataFrame:
    """Rebuild the table `demo`, then have an independent reader count it again."""
    rows = _read_source(spark, args, datasets.RECORD_SCHEMA)
    return table_loads.load_and_verify(
        _ensure_namespace(spark, args), rows, args.expected_rows
    )


def load_new_rows(spark: SparkSession, args: Arguments) -> None:
    """Append the rows of the feed that have landed since the last run."""
    run = IncrementalLoad(_get_table(spark, args)).run(
        _read_feed(spark, args), args.cutoff
    )
    print(f"run {run.run_no} has loaded everything that landed up to {run.through}")


def validate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load the sound rows of the feed and quarantine the others."""
    judged = validation.validate_and_load(
        _get_table(spark, args), _read_feed(spark, args)
    )
    return reads.count_rows(judged, ["reject_reason"])


def publish(spark: SparkSession, args: Arguments) -> DataFrame:
    """Publish the batches of the feed that match their manifest, and list the held ones."""
    table = AuditedTable(_get_table(spark, args))
    manifests = datasets.read_files(
        spark, args.manifests, datasets.SCHEMAS["deliveries"]
    )
    table.offer(_read_feed(spark, args), manifests)
    return table.held.read().select("batch_id", "expected", "actual").distinct()


def ingest_landed(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load the new CSV or JSON-lines files of a landing folder and quarantine their bad lines."""
    ingestion = ingest.Ingestion(_get_table(spark, args), args.format, args.schema)
    ingestion.load_folder(args.landing)
    return ingestion.files.read().groupBy().sum("loaded_lines", "rejected_lines")


def stream(spark: SparkSession, args: Arguments) -> None:
    """Keep loading the Parquet files that arrive in an inbox folder."""
    start, schema = {
        "append": (stream_loads.start_append, datasets.DATED_RECORD_SCHEMA),
        "deduplicate": (stream_loads.start_deduplication, datasets.DATED_RECORD_SCHEMA),
        "merge": (stream_loads.start_merge, datasets.SCHEMAS["row_changes"]),
    }[args.mode]
    arriving = Inbox(spark, args.inbox, schema, args.portion_bytes).stream()
    start(arriving, _get_table(spark, args), every=args.every).awaitTermination()


def merge(spark: SparkSession, args: Arguments) -> DataFrame:
    """Apply a log of changes to a table, and keep the unusable ones in `<table>_unusable`."""
    changes = _read_source(spark, args, datasets.SCHEMAS["row_changes"])
    table = _get_existing_table(spark, args)
    refused = updates.merge_changes(table, changes)
    unusable = staging.prepare_for_append(table.sibling("unusable"), refused.schema)
    unusable.append(missing_copies(refused, unusable.read()))
    return refused


def erase(spark: SparkSession, args: Arguments) -> None:
    """Remove every row whose id is listed in the source files."""
    touched = updates.delete_keys(
        _get_existing_table(spark, args), _read_source(spark, args, "id BIGINT")
    )
    print(f"erased rows from {len(touched)} partitions")


def compact(spark: SparkSession, args: Arguments) -> None:
    """Merge a table's small files."""
    rewritten = upkeep.compact(_get_existing_table(spark, args), args.target_bytes)
    print(f"compacted {len(rewritten)} partitions")


def cluster(spark: SparkSession, args: Arguments) -> None:
    """Rearrange a table's files so that filters on the given columns skip most of them."""
    clustering.cluster(_get_existing_table(spark, args), args.by, args.target_bytes)


def repair(spark: SparkSession, args: Arguments) -> DataFrame:
    """Mend a table's miswritten days, and its labels after the source's; list the changes."""
    return repairs.repair_values(
        _get_existing_table(spark, args), _read_source(spark, args, "label STRING")
    )


def expire(spark: SparkSession, args: Arguments) -> None:
    """Drop the days of a table that are past the retention period."""
    expired = upkeep.drop_expired_partitions(
        _get_existing_table(spark, args), args.today, args.keep_days
    )
    print(f"dropped {len(expired)} partitions")


def export(spark: SparkSession, args: Arguments) -> None:
    """Export a table as CSV and JSON lines, and verify that both read back without loss."""
    replication.export_table(_get_existing_table(spark, args), args.folder)


def copy(spark: SparkSession, args: Arguments) -> DataFrame:
    """Copy a table to another storage root and verify the copy."""
    target = Namespace(spark, args.to_warehouse, args.to_namespace)
    return replication.copy_table(_get_existing_table(spark, args), target)


def recover(spark: SparkSession, args: Arguments) -> DataFrame:
    """Finish an interrupted change to a table, or register it again; then count its partitions."""
    table = _get_existing_table(spark, args)
    table.sync_partitions()
    return reads.partition_counts(table)


def sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a Spark SQL query with named parameters over the namespace's tables."""
    namespace = _ensure_namespace(spark, args).open()
    for table in map(namespace.table, args.attach):
        if not table.exists():
            table.attach(table.folder, evolved=True)
    return namespace.sql(args.statement, **dict(args.param))


def script(spark: SparkSession, args: Arguments) -> None:
    """Run a file of DROP, CREATE, INSERT and ADD COLUMN statements."""
    scripts.run_script(
        _ensure_namespace(spark, args).open(), args.file.read_text(encoding="utf-8")
    )


def tables(spark: SparkSession, args: Arguments) -> DataFrame:
    """Open a namespace from its stored definitions, and list its tables and their columns."""
    return _ensure_namespace(spark, args).open().inventory()


def query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run one of the ready-made queries over a folder of input tables."""
    run = all_queries()[args.name]
    if not args.strict:
        return run(spark, args.data)
    if "strict" not in inspect.signature(run).parameters:
        raise TarnhouseError(f"{args.name} is not a check, so --strict does not apply")
    return run(spark, args.data, strict=True)


def _ensure_namespace(spark: SparkSession, args: Arguments) -> Namespace:
    return Namespace(spark, args.warehouse, args.namespace).create()


def _get_table(spark: SparkSession, args: Arguments) -> Table:
    return _ensure_namespace(spark, args).table(args.table)


def _get_existing_table(spark: SparkSession, args: Arguments) -> Table:
    """A table that must exist. With --schema, files that have no definition are registered."""
    table = _get_table(spark, args)
    staging.recover_staged_change(table)
    if table.reopen():
        return table
    if not args.schema:
        raise TarnhouseError(
            f"there is no {table}; give --schema to register its files"
        )
    return table.recover(args.schema, args.partition_by)


def _read_source(spark: SparkSession, args: Arguments, schema: str) -> DataFrame:
    return datasets.read_files(spark, args.source, schema, args.format)


def _read_feed(spark: SparkSession, args: Arguments) -> DataFrame:
    return _read_source(spark, args, datasets.SCHEMAS["dated_rows"])


def _name_and_value(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _format_query_list() -> str:
    entries = (
        f"  {name}\n      {run.__doc__}" for name, run in sorted(all_queries().items())
    )
    return "\n".join(["queries:", *entries])


def _build_parser() -> argparse.ArgumentParser:
    def options(*parents: argparse.ArgumentParser) -> argparse.ArgumentParser:
        return argparse.ArgumentParser(add_help=False, parents=parents)

    common = options()
    common.add_argument(
        "--master", help="Spark master; by default the one spark-submit sets"
    )
    common.add_argument(
        "--s3-endpoint", help="URL of an S3-compatible store for s3a:// URIs"
    )
    common.add_argument("--output", help="write the result to this new Parquet folder")
    common.add_argument(
        "--show", type=int, default=20, help="else print this many of its rows"
    )
    warehouse = options(common)
    warehouse.add_argument(
        "--warehouse", required=True, help="URI of the warehouse root"
    )
    warehouse.add_argument("--namespace", default=DEFAULT_NAMESPACE)
    table = options(warehouse)
    table.add_argument("--table", required=True)
    stored = options(table)
    stored.add_argument(
        "--schema", help="the table's columns, if it has no stored definition"
    )
    stored.add_argument(
        "--partition-by", nargs="+", default=[], help="goes with --schema"
    )
    source = options()
    source.add_argument(
        "--source", required=True, help="URI of the input file or folder"
    )
    source.add_argument("--format", choices=datasets.FILE_FORMATS, default="parquet")

    parser = argparse.ArgumentParser("tarnhouse", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="command")

    def command(
        run: Command, *parents: argparse.ArgumentParser, epilog: str = ""
    ) -> Callable:
        added = commands.add_parser(
            run.__name__.replace("_", "-"),
            parents=parents,
            help=run.__doc__,
            description=run.__doc__,
            epilog=epilog,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        added.set_defaults(run=run)
        return added.add_argument

    option = command(round_trip, warehouse, source)
    option("--expected-rows", type=int, help="by default the number of input rows")
    command(partitioned_load, warehouse, source)
    option = command(schema_evolution, warehouse, source)
    option("--later-source", required=True, help="URI of the rows that have a note")
    option = command(load_and_verify, warehouse, source)
    option("--expected-rows", type=int, required=True)
    option = command(load_new_rows, table, source)
    option(
        "--cutoff",
        type=datetime.fromisoformat,
        help="load only what landed before this",
    )
    command(validate, table, source)
    option = command(publish, table, source)
    option(
        "--manifests", required=True, help="URI of the senders' manifests, in Parquet"
    )
    option = command(ingest_landed, table)
    option("--landing", required=True, help="URI of the landing folder")
    option("--format", choices=list(ingest.PARSERS), required=True)
    option(
        "--schema", default=datasets.LANDED_RECORD_SCHEMA, help="the declared columns"
    )
    option = command(stream, table)
    option("mode", choices=["append", "deduplicate", "merge"])
    option("--inbox", required=True, help="URI of the folder to watch")
    option("--every", help="such as '1 minute'; without it, stop when caught up")
    option("--portion-bytes", type=int, help="the most input that one portion takes on")

    command(merge, stored, source)
    command(erase, stored, source)
    option = command(compact, stored)
    option("--target-bytes", type=int, default=upkeep.DEFAULT_FILE_BYTES)
    option = command(cluster, stored)
    option("--by", nargs="+", required=True, help="the columns to cluster on")
    option("--target-bytes", type=int, default=upkeep.DEFAULT_FILE_BYTES)
    command(repair, stored, source)
    option = command(expire, stored)
    option("--keep-days", type=int, required=True)
    option("--today", type=date.fromisoformat, default=date.today())
    option = command(export, stored)
    option(
        "--folder", required=True, help="URI of a new folder or of an earlier export"
    )
    option = command(copy, stored)
    option("--to-warehouse", required=True)
    option("--to-namespace", required=True)
    command(recover, stored)

    command(tables, warehouse)
    option = command(script, warehouse)
    option("file", type=Path)
    option = command(sql, warehouse)
    option("statement")
    option(
        "--param",
        type=_name_and_value,
        action="append",
        default=[],
        metavar="NAME=VALUE",
    )
    option(
        "--attach",
        nargs="+",
        default=[],
        help="tables to read from their folders if unlisted",
    )
    option = command(query, common, epilog=_format_query_list())
    option(
        "name",
        choices=sorted(all_queries()),
        metavar="name",
        help="one of the queries below",
    )
    option("--data", required=True, help="URI of the folder that holds <input>.parquet")
    option(
        "--strict",
        action="store_true",
        help="for check_ queries: fail if any row fails",
    )
    return parser
