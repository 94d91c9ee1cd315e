"""Contract tests: every operator must handle extra columns, all-null rows and empty input."""

import re
from collections import Counter
from importlib.resources import files

import pytest
from pyspark.sql import functions as F

from tests.llm.texts import replace_random_words, random_text
from tidestar.functions.names import quoted
from tidestar.llm.jobs import URL_RULES, default_tokenizer, default_weights
from tidestar.llm.licences import scan_licences
from tidestar.llm.line_dedup import dedup_lines
from tidestar.llm.mixing import repetition_rates, replicate
from tidestar.llm.near_dedup import drop_near_duplicates
from tidestar.llm.neighbours import nearest_neighbours
from tidestar.llm.passage_dedup import dedup_passages
from tidestar.llm.quality_rules import apply_quality_rules, learn_quality_rules
from tidestar.llm.sharding import assign_shards
from tidestar.llm.url_filter import apply_url_rules
from tidestar.session import run_concurrently, create_small_dataframe
from tidestar.tables.scratch import materialize

INPUT_SCHEMA = (
    "doc_id long, text string, source string, url string, quality int, "
    "vec_id long, embedding array<double>"
)
OPERATORS = {
    "byte_bpe": lambda df: default_tokenizer(df.sparkSession).encode(df, decoded=True),
    "licences": scan_licences,
    "line_dedup": dedup_lines,
    "mixing": lambda df: replicate(
        df, repetition_rates(df, default_weights(), epochs=3)
    ),
    "near_dedup": drop_near_duplicates,
    "neighbours": lambda df: nearest_neighbours(df, df),
    "passage_dedup": dedup_passages,
    "quality_rules": lambda df: apply_quality_rules(df, learn_quality_rules(df, df)),
    "sharding": lambda df: assign_shards(
        df, 3, size=F.length("text"), group=F.md5("text"), order=["doc_id"]
    ),
    "url_filter": lambda df: apply_url_rules(df, URL_RULES),
}
OPERATORS_DROPPING_NULL_ROWS = {"mixing", "neighbours"}
OPERATORS_WITH_FIXED_SCHEMA = {"licences", "neighbours"}


@pytest.fixture(scope="module")
def plain(spark):
    footer = random_text(12, "footer")
    texts = [f"{random_text(150, n)}\n{footer}" for n in range(6)]
    texts += [texts[0], replace_random_words(texts[1], 1, 0), "", None]
    rows = [
        (n, text, f"src{n % 2}", f"http://example.org/en/{n}", n % 2, n, [1.0, n / 2])
        for n, text in enumerate(texts)
    ]
    return materialize(
        create_small_dataframe(spark, [*rows, rows[2], (None,) * 7], INPUT_SCHEMA)
    )


@pytest.fixture(scope="module")
def cluttered(plain):
    """Extend ``plain`` with a column per name in the operator code, plus names needing quoting."""
    modules = [*files("tidestar.llm").iterdir(), *files("tidestar.operators").iterdir()]
    source_code = "".join(
        module.read_text() for module in modules if module.name.endswith(".py")
    )
    col_names = {
        *re.findall(r'"([a-z_]+)"', source_code),
        "dotted.name",
        "back`tick",
        "two words",
    }
    extra_cols = {
        name: F.lit("other") for name in sorted(col_names - set(plain.columns))
    }
    return materialize(
        plain.withColumns(extra_cols | {"headers": F.create_map(F.lit(1), F.lit(2))})
    )


def collect_row_counts(df, col_names):
    return Counter(map(repr, df.select(*map(quoted, col_names)).collect()))


@pytest.mark.parametrize("name", OPERATORS)
def test_extra_columns_pass_through_without_affecting_results(
    spark, plain, cluttered, name
):
    expected, actual = run_concurrently(spark, OPERATORS[name], [plain, cluttered])
    assert collect_row_counts(actual, expected.columns) == collect_row_counts(
        expected, expected.columns
    )

    extra_cols = [
        column
        for column in cluttered.columns
        if column not in plain.columns + expected.columns
    ]
    if name in OPERATORS_WITH_FIXED_SCHEMA:
        assert actual.columns == expected.columns
    else:
        assert sorted(actual.columns) == sorted(expected.columns + extra_cols)
        assert (
            collect_row_counts(actual, extra_cols).keys()
            == collect_row_counts(cluttered, extra_cols).keys()
        )


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_all_null_and_empty_input(spark, plain, name):
    inputs = [plain.filter("doc_id IS NULL"), plain.filter("doc_id < 0")]
    counts = run_concurrently(
        spark, lambda df: len(OPERATORS[name](df).collect()), inputs
    )
    assert counts == [0 if name in OPERATORS_DROPPING_NULL_ROWS else 1, 0]
