"""Configuration-driven jobs, each defined entirely by a file in ``settings/``."""

import logging
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidestar.operators.stack import union_with_labels
from tidestar.plans.results import require_success
from tidestar.plans.warehouse import LAYERS
from tidestar.quality.checks import PASS, with_status
from tidestar.quality.profiles import compute_table_totals
from tidestar.settings import Settings
from tidestar.tables.scratch import create_scratch_folder, write_copy

log = logging.getLogger(__name__)


def build_from_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse from qualified source names and summarize the tables in each layer."""
    settings = _load_job_settings(spark, data_dir, "build_from_settings")
    require_success(settings.refresh(spark))
    warehouse = settings.warehouse(spark)
    models = settings.marts.values()

    def summarize_table(df: DataFrame, source_name: str | None = None) -> DataFrame:
        loaded_columns = source_name and ",".join(df.columns)
        lineage = {"source_name": source_name, "loaded_columns": loaded_columns}
        lineage_cols = (
            F.lit(value).cast("string").alias(name) for name, value in lineage.items()
        )
        return compute_table_totals(df).select(*lineage_cols, "*")

    layer_sources = {
        "raw": (
            warehouse.raw,
            {table.name: table.source_name for table in settings.tables},
        ),
        "staging": (warehouse.staging, {model.staging.name: None for model in models}),
        "mart": (warehouse.marts, {model.name: None for model in models}),
    }
    summaries = {
        label: {
            name: summarize_table(layer.read(name), source)
            for name, source in tables.items()
        }
        for label, (layer, tables) in layer_sources.items()
    }
    return union_with_labels(
        {
            label: union_with_labels(dfs, "table_name")
            for label, dfs in summaries.items()
        },
        "layer",
    )


def check_from_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the configured tables and run all checks, even if a model or column is missing."""
    results_df = _load_job_settings(spark, data_dir, "check_from_settings").check(
        spark, reload=True
    )
    report = write_copy(
        with_status(results_df), unmet=F.count_if(F.col("status") != PASS)
    )
    if failed_count := report.metrics["unmet"]:
        log.warning(
            "the run failed: %d of %d checks did not pass",
            failed_count,
            report.row_count,
        )
    return report.rows


def _load_job_settings(spark: SparkSession, data_dir: str, job_name: str) -> Settings:
    """Load the job's settings file, using a new scratch directory and database for each layer."""
    variables = {"EXTRACTS": data_dir}
    for layer in LAYERS:
        folder = create_scratch_folder(spark, layer)
        variables[f"{layer.upper()}_PATH"] = folder.path
        variables[f"{layer.upper()}_DATABASE"] = folder.name.replace("-", "_")
    return Settings.from_file(
        files(__package__) / "settings" / f"{job_name}.toml", variables
    )
