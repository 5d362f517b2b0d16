"""The command line."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

import wardlake
from wardlake import clinical, learning, plans, reports
from wardlake.operators.frames import union_all
from wardlake.operators.report import UnusableSetting
from wardlake.plans.cascade import run_concept_gold
from wardlake.plans.database import run_gold_in_database
from wardlake.plans.gold_wide import run_gold
from wardlake.plans.intake import import_csv
from wardlake.plans.layers import LAYERS, run_layers
from wardlake.plans.lookups import vocabulary_in_force
from wardlake.plans.readings import MEASUREMENT_TABLES
from wardlake.plans.settings import ConceptSettings, load_settings, read_config
from wardlake.session import create_session
from wardlake.sources.csv_files import export_csv
from wardlake.sources.database import Database
from wardlake.sources.hospital import (
    SCHEMAS,
    DatabaseSources,
    Sources,
    SourceSchemaError,
)
from wardlake.sources.lake import Lake
from wardlake.sources.selection import Selection
from wardlake.sources.table import (
    SAVE_MODES,
    NoSuchTableError,
    RefusedRowsError,
    TableExistsError,
)
from wardlake.streaming import boards, detectors, landing
from wardlake.streaming.feeds import (
    FILES_PER_BATCH,
    read_event_stream,
    read_line_stream,
)

# The streams that take events and the vocabulary, with the event tables that they read.
_READING_STREAMS = {
    "silver_ingest": (landing.start_silver_ingest, ["chartevents"]),
    "hourly_vitals": (boards.start_hourly_vitals, ["chartevents"]),
    "latest_values": (boards.start_latest_values, MEASUREMENT_TABLES),
    "sofa_hourly": (boards.start_sofa_hourly, MEASUREMENT_TABLES),
    "shock_alerts": (detectors.start_shock_alerts, ["chartevents"]),
    "ventilation_episodes": (detectors.start_ventilation_episodes, ["chartevents"]),
}

# Errors whose message says all that a user needs, so they end the command without a traceback.
_USER_ERRORS = (
    NoSuchTableError,
    RefusedRowsError,
    SourceSchemaError,
    TableExistsError,
    UnusableSetting,
)


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Every public function of the job packages that starts with ``(spark, source_dir)``."""
    modules = [
        module
        for package in (clinical, learning, plans, reports)
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    ]
    return {
        name: function
        for module in (importlib.import_module(each.name) for each in modules)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source_dir"]
    }


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("wardlake").setLevel(logging.INFO)
    try:
        options.command(options)
    except _USER_ERRORS as error:
        raise SystemExit(str(error)) from error


def _open_lake(options: argparse.Namespace) -> Lake:
    return Lake.at(create_session(), options.lake)


def _import_csv(options: argparse.Namespace) -> None:
    """Load a folder of CSV files as the table source.TABLE."""
    header = options.header.split(",") if options.header else None
    table = import_csv(
        _open_lake(options),
        options.files,
        options.table,
        header=header,
        strict=options.strict,
    )
    print(
        f"{table.read().count()} rows loaded, {table.quarantined().count()} lines set aside"
    )


def _layers(options: argparse.Namespace) -> None:
    """Bring bronze, silver and gold up to date with the source tables."""
    lake = _open_lake(options)
    selection = options.selection and Selection.from_entries(
        read_config(options.selection)
    )
    if options.database:
        entries = read_config(options.database)
        tables = entries.pop("tables")
        folder = options.source or ""
        sources = DatabaseSources(
            lake.spark, Database(**entries), tables, folder, selection
        )
    elif options.source:
        sources = Sources(lake.spark, options.source, selection)
    else:
        raise SystemExit("Give --source or --database")
    run_layers(sources, lake, delivery=options.delivery, until=options.until)


def _gold(options: argparse.Namespace) -> None:
    """Build and save a wide gold table from a YAML or JSON settings file."""
    if bool(options.lake) == bool(options.database):
        raise SystemExit("Give either --lake or --database")
    settings = load_settings(options.settings)
    if isinstance(settings, ConceptSettings):
        if options.database:
            raise SystemExit("Settings with rules per concept need --lake")
        run_concept_gold(_open_lake(options), settings, save_mode=options.mode)
    elif options.database:
        database = Database(**read_config(options.database))
        run_gold_in_database(create_session(), database, settings, options.mode)
    else:
        run_gold(_open_lake(options), settings, save_mode=options.mode)


def _jobs(options: argparse.Namespace) -> None:
    """List the jobs that the job command can run."""
    for name, job in sorted(find_jobs().items()):
        print(f"{name:28} {inspect.getdoc(job).splitlines()[0]}")


def _job(options: argparse.Namespace) -> None:
    """Run one job on the source tables."""
    job = find_jobs().get(options.name)
    if job is None:
        raise SystemExit(
            f"There is no job {options.name!r}; the jobs command lists them"
        )
    lake = _open_lake(options)
    stores = (
        {"lake_dir": lake.root}
        if "lake_dir" in inspect.signature(job).parameters
        else {}
    )
    _write_output(job(lake.spark, options.source, **stores), lake, options)


def _sql(options: argparse.Namespace) -> None:
    """Query the lake's tables, which go by their names without the layer."""
    lake = _open_lake(options)
    _write_output(lake.sql(options.query), lake, options)


def _stream(options: argparse.Namespace) -> None:
    """Consume the files that arrive in FEED/chartevents and, if needed, FEED/labevents."""
    lake = _open_lake(options)
    spark = lake.spark
    sources = Sources(lake.spark, options.source)
    size = options.files_per_batch

    def events(*tables: str) -> DataFrame:
        return union_all(
            read_event_stream(spark, f"{options.feed}/{t}", t, size) for t in tables
        )

    if options.name == "csv_to_bronze":
        lines = read_line_stream(spark, f"{options.feed}/chartevents", size)
        query = landing.start_csv_to_bronze(
            lines, sources.dictionary("d_items"), lake, options.every
        )
    elif options.name == "drop_resent":
        query = landing.start_event_deduplication(
            events("chartevents"), lake, options.every
        )
    else:
        start, tables = _READING_STREAMS[options.name]
        concepts = vocabulary_in_force(sources, lake)
        query = start(events(*tables), concepts, lake, options.every)
    query.awaitTermination()


def _tables(options: argparse.Namespace) -> None:
    """List the lake's tables with their columns."""
    lake = _open_lake(options)
    for name in lake.table_names():
        print(f"{name}: {', '.join(lake.table(name).read().columns)}")


def _compact(options: argparse.Namespace) -> None:
    """Rewrite a table that has taken many small writes."""
    _open_lake(options).table(options.table).compact()


def _write_output(rows: DataFrame, lake: Lake, options: argparse.Namespace) -> None:
    if options.save:
        lake.table(options.save).save(rows, options.mode)
    elif options.csv:
        print(export_csv(rows, options.csv))
    else:
        rows.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wardlake", description=wardlake.__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, *, lake: bool = True, source: bool = False):
        name = run.__name__.strip("_").replace("_", "-")
        sub = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        sub.set_defaults(command=run)
        sub.add_argument(
            "--lake", required=lake, help="the folder of the stored tables"
        )
        if source:
            sub.add_argument(
                "--source", required=True, help="the folder of the source tables"
            )
        return sub

    sub = command(_import_csv)
    sub.add_argument("table", choices=SCHEMAS)
    sub.add_argument("files", help="a folder of plain or gzipped CSV files")
    sub.add_argument("--header", help="the files' columns, if they lack some")
    sub.add_argument("--strict", action="store_true", help="stop at the first bad line")

    sub = command(_layers)
    sub.add_argument("--source", help="the folder of the source tables")
    sub.add_argument(
        "--database", metavar="FILE", help="a JDBC url, properties and table names"
    )
    sub.add_argument(
        "--selection", metavar="FILE", help="the allow-list, concepts and limits"
    )
    sub.add_argument(
        "--delivery", help="a name under which these sources are loaded only once"
    )
    sub.add_argument("--until", choices=LAYERS, default="gold")

    gold = command(_gold, lake=False)
    gold.add_argument("settings")
    gold.add_argument(
        "--database", metavar="FILE", help="a JDBC url and its properties"
    )

    command(_jobs, lake=False)
    job = command(_job, lake=False, source=True)
    sql = command(_sql)
    job.add_argument("name")
    sql.add_argument("query")
    for sub in (job, sql):
        target = sub.add_mutually_exclusive_group()
        target.add_argument(
            "--save", metavar="LAYER.TABLE", help="store the result in the lake"
        )
        target.add_argument("--csv", metavar="FOLDER", help="export the result")
    for sub in (gold, job, sql):
        sub.add_argument("--mode", choices=SAVE_MODES, default="replace")

    sub = command(_stream, source=True)
    sub.add_argument(
        "name", choices=["csv_to_bronze", "drop_resent", *_READING_STREAMS]
    )
    sub.add_argument("feed")
    sub.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    sub.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)

    command(_tables)
    command(_compact).add_argument("table", metavar="LAYER.TABLE")
    return parser
