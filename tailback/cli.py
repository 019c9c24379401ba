"""Load and maintain the bottleneck warehouse, or run a report."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tailback.jobs import archives, etl, imports, maintenance
from tailback.jobs.dashboard import Dashboard, LegacyTables
from tailback.models.duplicates import score_delivery
from tailback.operators.labels import Box, corridor_duplicates
from tailback.operators.scoping import Corridor, DateWindow, ScopeError
from tailback.plans.catalog import all_plans
from tailback.plans.learning import learn_duplicate_labels
from tailback.schemas import WIDE
from tailback.session import build_session
from tailback.sources.database import URL_SETTING, Database
from tailback.sources.dataset import Dataset
from tailback.sources.deliveries import read_labels
from tailback.sources.files import list_files
from tailback.storage.table import Table
from tailback.storage.warehouse import GRAIN_PREFIX_LENGTHS, Warehouse

Arguments = argparse.Namespace

_OPTIONS = {
    "--warehouse": dict(help="folder of the fact table and its summaries"),
    "--grain": dict(
        choices=GRAIN_PREFIX_LENGTHS,
        default="month",
        help="partition size for new facts",
    ),
    "--data": dict(help="folder of the input tables"),
    "--facts": dict(help="Parquet file or folder of wide rows"),
    "--run-date": dict(
        type=date.fromisoformat, help="the date whose map version applies"
    ),
    "--first-day": dict(help="first local day, yyyy-MM-dd"),
    "--last-day": dict(help="last local day, yyyy-MM-dd"),
    "--route": dict(help="the corridor's nlfid"),
    "--station-direction": dict(help="Upstation or Downstation"),
    "--mileposts": dict(type=float, nargs=2, metavar=("LOW", "HIGH")),
    "--load-id": dict(
        default=None, help="a name under which the load happens only once"
    ),
    "--landing": dict(help="folder of ZIP archives"),
    "--labels": dict(help="folder of label files"),
    "--staging": dict(help="folder for staged CSV"),
    "--files": dict(help="folder of the files to load"),
    "--direction": dict(help="compass direction, such as Northbound"),
    "--box": dict(type=float, nargs=4, metavar=("WEST", "EAST", "SOUTH", "NORTH")),
    "--model": dict(help="folder of the duplicate model"),
    "--plan": dict(metavar="NAME", help="a name from the 'plans' command"),
    "--output": dict(
        default=None, help="new Parquet folder; without it the first rows are shown"
    ),
}
_WAREHOUSE_OPTIONS = ("--warehouse", "--grain")
_WINDOW_OPTIONS = ("--first-day", "--last-day")
_CORRIDOR_OPTIONS = ("--route", "--station-direction", "--mileposts")


def adopt(spark: SparkSession, args: Arguments) -> None:
    """Initialize a warehouse from existing wide rows, which are read in place."""
    warehouse = _get_warehouse(spark, args)
    warehouse.facts.adopt(args.facts, WIDE)
    warehouse.rebuild_summaries()


def weekly(spark: SparkSession, args: Arguments) -> None:
    """Load last week's data for every corridor."""
    dataset = Dataset(spark, args.data)
    etl.run_weekly_etl(
        dataset.occurrences,
        dataset.occurrence_labels,
        dataset.segment_map,
        dataset.corridors,
        _get_warehouse(spark, args),
        args.run_date,
    )


def manual(spark: SparkSession, args: Arguments) -> None:
    """Load a date range for one corridor."""
    dataset = Dataset(spark, args.data)
    etl.run_manual_etl(
        dataset.occurrences,
        dataset.occurrence_labels,
        dataset.segment_map,
        _get_warehouse(spark, args),
        Corridor(args.route, args.station_direction, *args.mileposts),
        args.run_date,
        DateWindow.manual(args.first_day, args.last_day),
        args.load_id,
    )


def load_archives(spark: SparkSession, args: Arguments) -> None:
    """Stage and load pending archives from the landing folder."""
    staging = archives.Staging(spark, args.staging)
    archives.run_archive_etl(
        spark, args.landing, args.labels, staging, _get_warehouse(spark, args)
    )


def load_staged(spark: SparkSession, args: Arguments) -> None:
    """Load pending staged CSV files from a folder."""
    warehouse = _get_warehouse(spark, args)
    archives.load_staged_files(
        list_files(spark, args.files), warehouse.facts, warehouse.loaded
    )
    warehouse.rebuild_summaries()


def merge(spark: SparkSession, args: Arguments) -> None:
    """Upsert the latest delivered record for each id into the fact table."""
    dataset = Dataset(spark, args.data)
    warehouse = _get_warehouse(spark, args)
    quarantine = Table(spark, f"{args.warehouse}/without_id")
    maintenance.upsert_facts(
        dataset.occurrences, dataset.occurrence_labels, warehouse.facts, quarantine
    )
    warehouse.rebuild_summaries()


def reload(spark: SparkSession, args: Arguments) -> None:
    """Overwrite a date range with the current feed data."""
    dataset = Dataset(spark, args.data)
    warehouse = _get_warehouse(spark, args)
    window = DateWindow.manual(args.first_day, args.last_day)
    maintenance.reload_window(
        dataset.occurrences, dataset.occurrence_labels, warehouse.facts, window
    )
    warehouse.update_summaries(window.days)


def purge(spark: SparkSession, args: Arguments) -> None:
    """Delete facts that were flagged after loading."""
    maintenance.purge_flagged(
        Dataset(spark, args.data).occurrence_labels, _get_warehouse(spark, args)
    )


def compact(spark: SparkSession, args: Arguments) -> None:
    """Deduplicate the fact table by id."""
    warehouse = _get_warehouse(spark, args)
    maintenance.compact_facts(warehouse.facts)
    warehouse.rebuild_summaries()


def publish(spark: SparkSession, args: Arguments) -> None:
    """Sync the warehouse to the database configured in spark.tailback.jdbc.url."""
    Dashboard(_get_database(spark)).mirror(
        Warehouse(spark, args.warehouse).facts.read()
    )


def weekly_database(spark: SparkSession, args: Arguments) -> None:
    """Append last week's data to the database using its segment map, and rebuild its summaries."""
    dataset = Dataset(spark, args.data)
    Dashboard(_get_database(spark)).run_weekly_etl(
        dataset.occurrences, dataset.occurrence_labels, dataset.corridors, args.run_date
    )


def migrate_workbooks(spark: SparkSession, args: Arguments) -> None:
    """Overwrite the database's legacy tables from a folder of workbooks."""
    LegacyTables(_get_database(spark)).migrate(spark, args.files)


def load_workbooks(spark: SparkSession, args: Arguments) -> None:
    """Overwrite the warehouse's legacy tables from a folder of workbooks."""
    tables = imports.WorkbookTables(spark, f"{args.warehouse}/legacy")
    imports.load_workbooks(spark, args.files, tables)


def duplicates(spark: SparkSession, args: Arguments) -> None:
    """List the ids flagged in label files for one direction within a bounding box."""
    labels = read_labels(list_files(spark, args.labels)).rows()
    flagged = corridor_duplicates(labels, args.direction, Box(*args.box))
    _write_or_show(flagged.select("file_name", "id"), args)


def learn_duplicates(spark: SparkSession, args: Arguments) -> None:
    """Train a duplicate detection model on labelled occurrences and save it."""
    learn_duplicate_labels(spark, args.data, args.model)


def score_duplicates(spark: SparkSession, args: Arguments) -> None:
    """Score the occurrences in a new delivery with a saved model."""
    _write_or_show(
        score_delivery(Dataset(spark, args.data).occurrences, args.model), args
    )


def run(spark: SparkSession, args: Arguments) -> None:
    """Run a predefined plan on a dataset."""
    _write_or_show(all_plans()[args.plan](spark, args.data), args)


_COMMANDS: dict[Callable[[SparkSession, Arguments], None], tuple[str, ...]] = {
    adopt: (*_WAREHOUSE_OPTIONS, "--facts"),
    weekly: (*_WAREHOUSE_OPTIONS, "--data", "--run-date"),
    manual: (
        *_WAREHOUSE_OPTIONS,
        "--data",
        "--run-date",
        *_WINDOW_OPTIONS,
        *_CORRIDOR_OPTIONS,
        "--load-id",
    ),
    load_archives: (*_WAREHOUSE_OPTIONS, "--landing", "--labels", "--staging"),
    load_staged: (*_WAREHOUSE_OPTIONS, "--files"),
    merge: (*_WAREHOUSE_OPTIONS, "--data"),
    reload: (*_WAREHOUSE_OPTIONS, "--data", *_WINDOW_OPTIONS),
    purge: (*_WAREHOUSE_OPTIONS, "--data"),
    compact: _WAREHOUSE_OPTIONS,
    publish: ("--warehouse",),
    weekly_database: ("--data", "--run-date"),
    migrate_workbooks: ("--files",),
    load_workbooks: ("--warehouse", "--files"),
    duplicates: ("--labels", "--direction", "--box", "--output"),
    learn_duplicates: ("--data", "--model"),
    score_duplicates: ("--data", "--model", "--output"),
    run: ("--plan", "--data", "--output"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command, reusing the active Spark session if there is one."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "plans":
        for name, plan in all_plans().items():
            print(f"{name:30}{inspect.getdoc(plan)}")
        return
    if args.command == "run" and args.plan not in all_plans():
        parser.error(f"there is no plan named {args.plan}")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        args.action(SparkSession.getActiveSession() or build_session(), args)
    except ScopeError as error:
        parser.error(str(error))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tailback", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("plans", help="List the ready-made plans.")
    for action, options in _COMMANDS.items():
        subparser = subparsers.add_parser(
            action.__name__.replace("_", "-"), help=action.__doc__
        )
        subparser.set_defaults(action=action)
        for option in options:
            option_kwargs = _OPTIONS[option]
            subparser.add_argument(
                option, required="default" not in option_kwargs, **option_kwargs
            )
    return parser


def _get_warehouse(spark: SparkSession, args: Arguments) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.grain)


def _get_database(spark: SparkSession) -> Database:
    return Database(spark.conf.get(URL_SETTING))


def _write_or_show(df: DataFrame, args: Arguments) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(truncate=60)
