"""The command line. It exits with 1 if a table or a check fails, so any scheduler can drive it."""

import argparse
import logging
from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import SparkSession

from tidestar.jobs import all_jobs
from tidestar.plans.control_loads import sync_by_control_table
from tidestar.plans.full_loads import load_bulk_append, load_full_replace
from tidestar.plans.marts import refresh_marts
from tidestar.plans.results import (
    LoadError,
    LoadResult,
    results_to_dataframe,
    all_succeeded,
)
from tidestar.plans.watermark_loads import sync_by_target_watermark
from tidestar.quality.checks import PASS, with_status
from tidestar.session import build_session
from tidestar.settings import Settings, SettingsError
from tidestar.sources.csv_files import export_csv
from tidestar.star import FCT_SALES, MARTS
from tidestar.streaming.warehouse import WarehouseStreams
from tidestar.tables import Layer

_LOADERS = {
    "watermark": sync_by_target_watermark,
    "replace": load_full_replace,
    "append": load_bulk_append,
}


def main(argv: Sequence[str] | None = None) -> int:
    parser = _build_parser()
    given = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tidestar").setLevel(logging.INFO)
    try:
        if "settings" not in given:
            return 0 if given.command(given) else 1
        settings = Settings.from_file(given.settings)
        return (
            0
            if given.command(build_session(settings=settings.spark), settings, given)
            else 1
        )
    except SettingsError as error:
        parser.error(str(error))


def refresh(spark: SparkSession, settings: Settings, given: argparse.Namespace) -> bool:
    """Do the daily run: load the raw tables by watermark, then refresh all models."""
    return _report_results(spark, settings.refresh(spark))


def load(spark: SparkSession, settings: Settings, given: argparse.Namespace) -> bool:
    """Load the raw tables only."""
    source = settings.source(spark)
    raw = settings.warehouse(spark).raw
    if given.method == "control":
        control = raw.table("etl_batch_control")
        results = sync_by_control_table(
            source, raw, control, settings.tables, settle=given.settle
        )
        return _report_results(spark, results)
    try:
        return _report_results(
            spark, _LOADERS[given.method](source, raw, settings.tables)
        )
    except LoadError as stopped:
        return _report_results(spark, stopped.results)


def marts(spark: SparkSession, settings: Settings, given: argparse.Namespace) -> bool:
    """Refresh the staging views and marts from the raw tables."""
    warehouse = settings.warehouse(spark)
    layers = (warehouse.raw, warehouse.staging, warehouse.marts)
    models = [settings.marts[name] for name in given.only or settings.marts]
    return _report_results(
        spark, refresh_marts(*layers, models, full_refresh=given.full_refresh)
    )


def check(spark: SparkSession, settings: Settings, given: argparse.Namespace) -> bool:
    """Run the declared checks on raw tables, staging views and marts."""
    outcomes = with_status(settings.check(spark, reload=given.reload)).collect()
    for model, column, name, status, failures in outcomes:
        detail = (
            "no such model or column" if failures is None else f"{failures} failures"
        )
        print(f"{status.upper()} {name} {model}.{column} ({detail})")
    return all(outcome.status == PASS for outcome in outcomes)


def export(spark: SparkSession, settings: Settings, given: argparse.Namespace) -> bool:
    """Export a source table to CSV files."""
    print(
        export_csv(
            settings.source(spark).read(settings.table(given.table)), given.folder
        )
    )
    return True


def stream(spark: SparkSession, settings: Settings, given: argparse.Namespace) -> bool:
    """Apply the changes that have arrived in the feeds since the last run, then stop."""
    streams = _build_streams(spark, settings, settings.required("feeds"))
    print(getattr(streams, given.table)().path)
    return True


def erase(spark: SparkSession, settings: Settings, given: argparse.Namespace) -> bool:
    """Erase customers from the loaded and the streamed tables, and keep them out from now on."""
    _build_streams(spark, settings, feeds={}).erase(spark.read.parquet(given.customers))
    return True


def jobs(given: argparse.Namespace) -> bool:
    """List the ready-made jobs."""
    purposes = {
        name: function.__doc__.splitlines()[0] for name, function in all_jobs().items()
    }
    print(
        "\n".join(f"{name:<28}{purpose}" for name, purpose in sorted(purposes.items()))
    )
    return True


def job(given: argparse.Namespace) -> bool:
    """Run a ready-made job over a folder of extracts."""
    if given.name not in all_jobs():
        raise SettingsError(
            f"there is no job {given.name}; the command 'jobs' lists them"
        )
    result = all_jobs()[given.name](build_session(), given.data_dir)
    if given.output:
        result.write.parquet(given.output)
    else:
        result.show()
    return True


def _build_streams(
    spark: SparkSession, settings: Settings, feeds: Mapping[str, str]
) -> WarehouseStreams:
    state = Layer(spark, f"{settings.required('warehouse', 'root')}/streams")
    warehouse = settings.warehouse(spark)
    fact = settings.marts[FCT_SALES.name]
    return WarehouseStreams(feeds, warehouse.raw, warehouse.marts, state, fact)


def _report_results(spark: SparkSession, results: Sequence[LoadResult]) -> bool:
    results_to_dataframe(spark, results).show(len(results), truncate=False)
    return all_succeeded(results)


def _minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tidestar", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command, *, needs_settings: bool = True) -> argparse.ArgumentParser:
        added = commands.add_parser(command.__name__, help=command.__doc__)
        added.set_defaults(command=command)
        if needs_settings:
            added.add_argument(
                "settings", help="a TOML file like examples/warehouse.toml"
            )
        return added

    add(refresh)
    loading = add(load)
    loading.add_argument("method", choices=[*_LOADERS, "control"])
    loading.add_argument(
        "--settle", type=_minutes, help="minutes to hold control watermarks back"
    )
    modelling = add(marts)
    modelling.add_argument(
        "--full-refresh", action="store_true", help="rebuild from scratch"
    )
    modelling.add_argument("--only", nargs="+", choices=[model.name for model in MARTS])
    add(check).add_argument(
        "--reload", action="store_true", help="first load all tables whole"
    )
    exporting = add(export)
    exporting.add_argument("table")
    exporting.add_argument("folder")
    add(stream).add_argument("table", choices=WarehouseStreams.NAMES)
    add(erase).add_argument("customers", help="Parquet files with a customerid column")
    add(jobs, needs_settings=False)
    running = add(job, needs_settings=False)
    running.add_argument("name")
    running.add_argument("data_dir")
    running.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    return parser
