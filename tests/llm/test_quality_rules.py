import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.texts import DOCS_SCHEMA, random_text, words_of
from tests.support import assert_rows_equal, get_physical_plan
from tidestar.llm import jobs
from tidestar.llm.decision_lists import Condition, DecisionList, learn_decision_list
from tidestar.llm.quality_rules import (
    evaluate_quality_rules,
    apply_quality_rules,
    learn_quality_rules,
)
from tidestar.llm.text_statistics import COUNT_COLUMNS
from tidestar.sources.files import read_parquet

LABELS_SCHEMA = "doc_id long, quality int"

thresholds = st.floats(allow_nan=False, allow_infinity=False)
conditions = st.builds(
    Condition, st.sampled_from(COUNT_COLUMNS), st.sampled_from([">", "<="]), thresholds
)


def brute_force_text_counts(text):
    words = words_of(text)
    lines = list(filter(words_of, (text or "").split("\n")))
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        n + i
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    n_duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_duplicate_lines,
        len(repeated_positions),
        base_failed,
    )


def test_counts_and_base_rules_match_brute_force(frame):
    rng = random.Random(0)
    five_gram = random_text(5, "five")
    fragments = ["a ", "b ", "A\t", "🙂#", "\n", " \n", "\xa0|\v", "\r"]
    texts = [
        *(
            None,
            None,
            "",
            "\n \n ",
            "x " * 5,
            "x " * 6,
            random_text(9, 1),
            random_text(10, 1),
        ),
        *(f"{five_gram} {random_text(gap, 2)} {five_gram}" for gap in (39, 40)),
        *(random_text(60_000, 3), f"{random_text(20_000, 4)}\n" * 2),
        *("".join(rng.choices(fragments, k=rng.randrange(150))) for _ in range(300)),
    ]
    conflicting_columns = {
        name: F.lit("other") for name in ("n_words", "KEPT", "_counts")
    }
    docs = frame(DOCS_SCHEMA, *enumerate(texts)).withColumns(conflicting_columns)
    result_df = apply_quality_rules(docs, DecisionList()).where(
        "kept != base_failed AND _counts = 'other'"
    )
    expected = [
        (doc_id, *brute_force_text_counts(text)) for doc_id, text in enumerate(texts)
    ]
    assert_rows_equal(
        result_df.select("doc_id", *COUNT_COLUMNS, "base_failed"), expected
    )


def test_learner_recovers_conjunctions_from_noisy_labels(frame):
    rng = np.random.default_rng(0)
    a, b, c, noise = rng.random((4, 4000))
    true_labels = (a > 0.85) | ((b <= 0.3) & (c > 0.6))
    train_features = {
        "a": a[:3000],
        "b": b[:3000],
        "c": c[:3000],
        "constant": np.zeros(3000),
    }
    rules = learn_decision_list(train_features, (true_labels ^ (noise < 0.02))[:3000])
    assert 2 <= len(rules.rules) <= 5 and str(rules).endswith("otherwise keep")

    held_out_df = frame(
        "a double, b double, c double", *np.column_stack([a, b, c])[3000:].tolist()
    )
    matches = held_out_df.select(
        rules.first_match({name: F.col(name) for name in "abc"})
    ).collect()
    assert (
        np.mean([rule is not None for (rule,) in matches] == true_labels[3000:]) > 0.98
    )


def test_learner_returns_no_rules_for_random_or_constant_labels():
    values, noise = np.random.default_rng(1).random((2, 600))
    for labels in (noise < 0.1, noise < 0, noise < 1):
        assert learn_decision_list({"x": values}, labels) == DecisionList()


def test_reports_first_matching_rule(frame):
    too_long = Condition("n_words", ">", 11)
    too_many_symbols = Condition("symbols_per_word", ">", 0.1)
    rules = DecisionList(((too_long, too_many_symbols), (too_long,)))
    docs = frame(
        DOCS_SCHEMA,
        *enumerate(
            [
                random_text(11, 1),
                random_text(12, 2),
                f"##{random_text(12, 3)}",
                "a " * 20,
            ]
        ),
    )
    expected = [
        (True, None),
        (False, "n_words > 11"),
        (False, "n_words > 11 AND symbols_per_word > 0.1"),
        (False, None),
    ]
    assert_rows_equal(apply_quality_rules(docs, rules).select("kept", "rule"), expected)


def test_learned_rules_generalize_to_held_out_documents(spark, data_root):
    folder = str(data_root / "sf0.1")
    docs, labels = (
        read_parquet(spark, folder, name) for name in ("documents", "labels")
    )
    rules = learn_quality_rules(docs, labels.where("doc_id % 2 = 0"), max_examples=1000)
    held_out_df = apply_quality_rules(
        docs.join(labels.where("doc_id % 2 = 1"), "doc_id"), rules
    )
    keep_rates_df = (
        held_out_df.where("NOT base_failed")
        .groupBy("quality")
        .agg(F.expr("avg(int(kept))"))
    )
    keep_rates = dict(keep_rates_df.collect())
    assert keep_rates[0] < 0.05 and keep_rates[1] > 0.99


@given(st.lists(st.lists(conditions, min_size=1).map(tuple)).map(tuple))
def test_decision_list_round_trips_through_text(rules):
    assert DecisionList.parse(f"\n {DecisionList(rules)}\n") == DecisionList(rules)


@pytest.mark.parametrize(
    "text", ["", "reject if a > 1", "reject if a = 1\notherwise keep"]
)
def test_parse_rejects_truncated_or_malformed_decision_list(text):
    with pytest.raises(ValueError):
        DecisionList.parse(text)


def test_evaluation_counts_labels_per_outcome(frame):
    rules = DecisionList.parse("reject if n_words > 15\notherwise keep")
    docs = frame(
        DOCS_SCHEMA,
        *enumerate([None, *(random_text(size, size) for size in (12, 13, 20, 21, 22))]),
    )
    labels = frame(
        LABELS_SCHEMA,
        (0, 0),
        (1, 1),
        (2, None),
        (3, 0),
        (3, 1),
        (4, 0),
        (5, 1),
        (None, 1),
    )
    assert_rows_equal(
        evaluate_quality_rules(docs, labels, rules),
        [
            (True, None, False, 0, 1),
            (False, None, True, 1, 0),
            (False, "n_words > 15.0", False, 1, 2),
        ],
    )


def test_handles_dirty_labels_and_empty_tables(frame):
    docs = [(n, random_text(20, n) + "#" * 20 * (n < 10)) for n in range(30)]
    labels = [(n, int(n >= 10)) for n in range(30)]
    labels += [(0, 1), (20, None), (None, 0), (99, 0), (40, 0)]
    docs = frame(DOCS_SCHEMA, *docs, *docs[:3], (None, "x"), (40, None)).withColumn(
        "bad", F.lit(1)
    )
    rules = learn_quality_rules(docs, frame(LABELS_SCHEMA, *labels))
    assert str(rules) == "reject if symbols_per_word > 0.5\notherwise keep"
    assert (
        learn_quality_rules(frame(DOCS_SCHEMA), frame(LABELS_SCHEMA)) == DecisionList()
    )
    assert_rows_equal(apply_quality_rules(frame(DOCS_SCHEMA), rules), [])


def test_job_runs_in_single_pass_without_udfs_or_shuffles(spark, data_root):
    plan = get_physical_plan(
        jobs.quality_verdicts(spark, str(data_root / "sf0.01")).where("kept")
    )
    assert not re.search("Python|Pandas|Arrow|Exchange|Join", plan)
    assert plan.count("xxhash64") == 1
