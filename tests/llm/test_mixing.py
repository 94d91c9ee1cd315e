import math
from collections import Counter
from itertools import accumulate, count

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal
from tidestar.llm.mixing import (
    named_weights,
    poisson_quantile,
    repetition_rates,
    replicate,
    tempered_weights,
)

DOCS_WITH_SOURCE_SCHEMA = "doc_id long, text string, source string"


@pytest.fixture
def corpus(spark):
    """Build a corpus of 18,000 short web pages, 1,998 longer books and two poems."""
    source = (
        F.when(F.col("id") < 2, "poems")
        .when(F.col("id") < 2000, "books")
        .otherwise("web")
    )
    text = F.when(F.col("id") < 2000, "é" * 15).otherwise("x" * 10)
    return (
        spark.range(20_000).select("id", text, source).toDF("doc_id", "text", "source")
    )


def test_poisson_quantile_inverts_cdf_including_large_means(frame):
    def reference_quantile(probability, mean):
        pmf = (
            math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in count()
        )
        return next(k for k, cdf in enumerate(accumulate(pmf)) if cdf > probability)

    cases = [
        (p, m)
        for p in (1e-9, 0.3, 0.5, 0.9, 0.999999)
        for m in (1e-6, 0.4, 1.0, 7.5, 3000.0)
    ]
    quantile_col = poisson_quantile(F.col("p"), F.col("mean"))
    expected = [(*case, reference_quantile(*case)) for case in cases]
    assert_rows_equal(
        frame("p double, mean double", *cases).select("*", quantile_col), expected
    )


def test_mixture_matches_target_proportions_and_size(corpus, as_if_large):
    weights = named_weights({"books": 5, "poems": 3}, others=2)
    mixture = replicate(corpus, repetition_rates(corpus, weights, epochs=2)).toPandas()
    bytes_by_source = (
        mixture.text.str.encode("utf-8").str.len().groupby(mixture.source).sum()
    )
    expected = {"books": 240_000, "poems": 144_000, "web": 96_000}
    assert bytes_by_source.to_dict() == pytest.approx(expected, rel=0.05)

    copies = mixture.groupby("doc_id")["copy"]
    assert (copies.nunique() == copies.size()).all() and (
        copies.max() + 1 == copies.size()
    ).all()
    assert mixture.source[:300].nunique() == 3
    assert abs(mixture.doc_id.corr(mixture.index.to_series())) < 0.05


def test_mixture_depends_on_seed_but_not_partitioning(corpus):
    rates_df = repetition_rates(
        corpus, tempered_weights(0.5), epochs=0.05, size=F.lit(1)
    )
    mixture = replicate(corpus, rates_df).collect()
    assert_rows_equal(replicate(corpus.repartition(5), rates_df), mixture)
    assert set(replicate(corpus, rates_df, seed=1).collect()).isdisjoint(mixture)


def test_handles_null_empty_long_and_duplicate_rows(frame):
    rows = [
        (1, "x" * 100_000, None),
        (None, None, None),
        *[(2, "a", "b")] * 2,
        (3, "", "c"),
    ]
    docs_df = frame(DOCS_WITH_SOURCE_SCHEMA, *rows).withColumns(
        {name: F.lit(-1) for name in ("rate", "row", "Copy")}
    )
    rates_df = repetition_rates(docs_df, tempered_weights(1), epochs=20)
    assert {row.source: round(row.rate) for row in rates_df.collect()} == {
        None: 20,
        "b": 20,
        "c": 0,
    }

    mixture_df = replicate(docs_df, rates_df)
    assert mixture_df.columns == [
        "doc_id",
        "text",
        "source",
        "rate",
        "row",
        "copy",
        "shuffle_key",
    ]
    first_copies = mixture_df.where("copy = 0 AND rate = -1 AND row = -1").collect()
    assert Counter(row[:3] for row in first_copies) == Counter(rows[:4])


def test_handles_empty_input_and_rejects_negative_weights(frame):
    empty_df = frame(DOCS_WITH_SOURCE_SCHEMA)
    assert_rows_equal(
        replicate(empty_df, repetition_rates(empty_df, tempered_weights(0.5))), []
    )
    with pytest.raises(ValueError, match="not negative"):
        repetition_rates(
            frame(DOCS_WITH_SOURCE_SCHEMA, (1, "x", "a")), named_weights({"a": -1})
        )
