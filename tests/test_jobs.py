"""Tests comparing each job against its reference SQL on supplied, edge-case and empty tables."""

import re
from importlib.resources import files

import pytest

from tests.support import (
    assert_matches_sql,
    get_physical_plan,
    plans_written,
    run_cases_concurrently,
)
from tidestar.jobs import all_jobs

FORBIDDEN_PLAN_PATTERN = re.compile(
    "Python|InPandas|InArrow|CartesianProduct|NestedLoop"
)
JOBS = all_jobs()
SQL = {
    file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
    for file in files("tidestar.jobs").joinpath("sql").iterdir()
}


@pytest.fixture(scope="module")
def outcomes(request, spark, extract_folders):
    def run_job(name, folder):
        result_df = JOBS[name](spark, extract_folders[folder])
        return result_df.toArrow(), get_physical_plan(result_df)

    return run_cases_concurrently(request, run_job)


@pytest.mark.parametrize(
    "name",
    [
        "customer_value",
        "duplicate_customer_groups",
        "duplicate_sales",
        "product_abc_classes",
        "sale_amount_outliers",
        "sync_by_control_table",
        "sync_by_target_watermark",
    ],
)
def test_large_input_plan_matches_reference_sql(
    spark, extract_folders, as_if_large, monkeypatch, name
):
    folder = extract_folders["odd"]
    with plans_written(monkeypatch) as plans:
        assert_matches_sql(JOBS[name](spark, folder).toArrow(), SQL[name], folder)
    assert not FORBIDDEN_PLAN_PATTERN.findall("".join(plans))


@pytest.mark.parametrize("folder", ["odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_returns_rows_without_python_workers_or_cross_joins(outcomes, name, folder):
    result, plan = outcomes[name, folder].result()
    assert result.num_rows > 0
    assert not FORBIDDEN_PLAN_PATTERN.findall(plan)
