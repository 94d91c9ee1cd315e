"""Quality filtering with two fixed base rules and a decision list learned from labelled documents.

Applying the rules to a corpus is a single projection of built-in expressions. Only the features
referenced by the learned rules are computed.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidestar.llm.decision_lists import DecisionList, learn_decision_list
from tidestar.llm.text_statistics import quality_features, with_text_counts

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, *, max_examples: int = 10_000, seed: int = 0
) -> DecisionList:
    """Learn rejection rules from ``labels``, which has a ``doc_id`` and a ``quality`` of 0 or 1.

    At most ``max_examples`` labelled documents are sampled by id hash, and only their features are
    collected to the driver. Documents that fail the base rules are uninformative and are excluded.
    Null ids and labels are ignored, a document with conflicting labels counts as bad, and rows are
    deduplicated by id. Unless both classes are present, the list is empty and rejects nothing.
    """
    shuffled_labels = _deduplicate_labels(labels).orderBy(
        F.xxhash64(F.lit(seed), "doc_id"), "doc_id"
    )
    sampled_labels = shuffled_labels.limit(max_examples)
    counts_df = with_text_counts(
        docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    )
    features = quality_features()
    feature_vector = F.array(*(column.cast("double") for column in features.values()))
    examples = (
        counts_df.filter(~_fails_base_rules())
        .groupBy("doc_id", "bad")
        .agg(F.min(feature_vector))
    )
    rows = sorted(examples.collect())

    feature_matrix = np.array([values for _, _, values in rows]).reshape(
        len(rows), len(features)
    )
    is_bad = np.array([label for _, label, _ in rows], bool)
    return learn_decision_list(dict(zip(features, feature_matrix.T)), is_bad, seed=seed)


def apply_quality_rules(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Add the ``with_text_counts`` columns, ``base_failed``, ``kept`` and the rejecting ``rule``.

    A document fails the base rules if it has fewer than ten words (including null and empty texts)
    or if over 20% of its words are repeated. For all other documents, ``rule`` is the first
    matching learned rule, or null if none matches. Each row, including duplicates, is evaluated
    independently on its full text. Empty input gives empty output, and added columns overwrite
    existing ones of the same name.
    """
    rule = F.when(~_fails_base_rules(), rules.first_match(quality_features()))
    return with_text_counts(docs).withColumns(
        {
            "base_failed": _fails_base_rules(),
            "kept": ~_fails_base_rules() & rule.isNull(),
            "rule": rule,
        }
    )


def evaluate_quality_rules(
    docs: DataFrame, labels: DataFrame, rules: DecisionList
) -> DataFrame:
    """Evaluate the rules on all labelled documents, not just the training sample.

    Returns one row per ``apply_quality_rules`` outcome (``base_failed``, ``rule`` and ``kept``),
    with its row counts ``n_good`` and ``n_bad``. Labels are handled as in ``learn_quality_rules``.
    """
    outcome_columns = ["base_failed", "rule", "kept"]
    labelled_df = docs.select("doc_id", "text").join(
        _deduplicate_labels(labels), "doc_id"
    )
    counts = F.count_if(~F.col("bad")).alias("n_good"), F.count_if("bad").alias("n_bad")
    return (
        apply_quality_rules(labelled_df, rules).groupBy(*outcome_columns).agg(*counts)
    )


def _deduplicate_labels(labels: DataFrame) -> DataFrame:
    by_id = labels.dropna(subset=["doc_id", "quality"]).groupBy("doc_id")
    return by_id.agg((F.min("quality").cast("int") == 0).alias("bad"))


def _fails_base_rules() -> Column:
    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    return (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words
    )
