from importlib.resources import files
from statistics import median

import pytest

from tests.support import assert_matches_sql
from tidestar.llm import jobs
from tidestar.llm.__main__ import main

SQL = {
    file.stem: file.read_text()
    for file in files("tidestar.llm").joinpath("sql").iterdir()
}


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, data_root, name):
    data_dir = str(data_root / "sf0.01")
    assert_matches_sql(
        getattr(jobs, name)(spark, data_dir).toArrow(), SQL[name], data_dir
    )


def test_cli_writes_mixture_with_configured_source_weights(spark, data_root, tmp_path):
    output_path = str(tmp_path / "mixture")
    main(["source_mixture", str(data_root / "sf0.1"), output_path])
    counts = dict(spark.read.parquet(output_path).groupBy("source").count().collect())
    median_count = median(counts.values())
    relative_weights = {
        source: counts[source] / median_count for source in jobs.SOURCE_EMPHASIS
    }
    assert relative_weights == pytest.approx(jobs.SOURCE_EMPHASIS, rel=0.2)
