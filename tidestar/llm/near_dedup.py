"""Detect near-duplicate documents as connected components of similar word shingle sets.

Identical shingle sets are deduplicated first. ``chosen_path`` then generates candidate groups from
MinHash signatures, and ``exact_links`` verifies them against the full sets. Texts are read twice,
and full sets are materialised only for candidates. Pairs of exact duplicates are never enumerated.
"""

from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tidestar.llm.batches import rebatch_by_text_size
from tidestar.llm.chosen_path import SIGNATURE_SIZE, Forest, candidate_groups
from tidestar.llm.columns import filter_by_doc_ids, text_or_empty
from tidestar.llm.exact_links import verified_components
from tidestar.llm.shingles import MinHasher, shingle_set
from tidestar.operators.lookup import join_lookup_tables
from tidestar.tables.scratch import Store, materialize, temporary_copies, write_copy

_SET_SUMMARY_SCHEMA = "doc_id long, n_shingles long, digest binary"


def near_duplicates(
    docs: DataFrame, width: int = 5, forest: Forest = Forest()
) -> DataFrame:
    """Cluster near-duplicate documents into connected components.

    Returns one row per document: ``doc_id``, ``n_rows``, ``n_shingles``, ``component_id`` and
    ``kept``.

    Shingles are distinct n-grams of ``width`` words, with A-Z lower-cased; a shorter text is one
    shingle. Documents are linked if their Jaccard similarity meets the ``forest`` threshold.
    ``component_id`` is the smallest id in the component, and that document is marked as ``kept``.

    Texts that are null or have no words are never linked. The ``n_rows`` rows that share an id form
    one document, represented by the text with the most shingles. Rows with a null id are never
    linked and are reported once per distinct set, with a null component. Texts are never truncated,
    empty input produces empty output, and other columns are ignored.
    """
    if width < 1:
        raise ValueError("a shingle needs at least one word")
    with temporary_copies() as store:
        sketches = store(_compute_sketches(docs, width, forest.seed)).rows
        components = store(
            _components_by_digest(docs, sketches, width, forest, store)
        ).rows
        labelled = join_lookup_tables(
            sketches.drop("signature"), {"digest": components}, spread_by="doc_id"
        )
        component = F.when(
            F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")
        )
        output_columns = {
            "component_id": component,
            "kept": component.eqNullSafe(F.col("doc_id")),
        }
        return materialize(labelled.withColumns(output_columns).drop("digest"))


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, forest: Forest = Forest()
) -> DataFrame:
    """Return the rows of documents kept by ``near_duplicates``, preserving all columns.

    Rows with the same id and text are deduplicated. Rows with a null id are always kept.
    """
    dedup_results = near_duplicates(docs, width, forest).dropna(subset="doc_id")
    duplicate_ids = dedup_results.filter(~F.col("kept") | (F.col("n_rows") > 1)).select(
        "doc_id", "kept"
    )
    duplicate_ids = write_copy(duplicate_ids, repeated=F.count_if("kept"))
    unique_docs = filter_by_doc_ids(docs, duplicate_ids, "anti")
    if not duplicate_ids.metrics["repeated"]:
        return unique_docs
    multi_row_docs = filter_by_doc_ids(
        docs, write_copy(duplicate_ids.rows.filter("kept")), "semi"
    )
    return unique_docs.union(multi_row_docs.dropDuplicates(["doc_id", "text"]))


def _components_by_digest(
    docs: DataFrame, sketches: DataFrame, width: int, forest: Forest, store: Store
) -> DataFrame:
    """Return the ``component_id`` of each shingle set that has an exact or near duplicate."""
    distinct_sketches = store(
        sketches.filter(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0))
        .groupBy("digest", "n_shingles", "signature")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    )
    candidates = store(candidate_groups(distinct_sketches, forest, store))
    shingle_sets = store(
        _compute_shingle_sets(filter_by_doc_ids(docs, candidates, "semi"), width)
    ).rows
    roots = verified_components(
        candidates.rows, shingle_sets, forest.percent, store
    ).toDF("doc_id", "root")
    return (
        distinct_sketches.rows.join(roots, "doc_id", "left")
        .filter((F.col("copies") > 1) | F.col("root").isNotNull())
        .select("digest", F.coalesce("root", "doc_id").alias("component_id"))
    )


def _compute_sketches(docs: DataFrame, width: int, seed: int) -> DataFrame:
    summarize = partial(
        _summarize_shingle_sets,
        width,
        MinHasher(SIGNATURE_SIZE, seed).signature,
        pa.binary(),
    )
    summaries = _texts(docs).mapInArrow(
        summarize, f"{_SET_SUMMARY_SCHEMA}, content binary"
    )
    by_document = summaries.groupBy(
        "doc_id", F.when(F.col("doc_id").isNull(), F.col("digest"))
    )
    representatives = by_document.agg(
        _representative_set(), F.count("*").alias("n_rows")
    )
    return representatives.select("doc_id", "n_rows", "set.*").withColumnRenamed(
        "content", "signature"
    )


def _compute_shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    summarize = partial(
        _summarize_shingle_sets,
        width,
        lambda shingles: shingles.view("int64"),
        pa.list_(pa.int64()),
    )
    summaries = _texts(docs).mapInArrow(
        summarize, f"{_SET_SUMMARY_SCHEMA}, content array<long>"
    )
    representatives = summaries.groupBy("doc_id").agg(_representative_set())
    return representatives.select("doc_id", F.col("set.content").alias("shingles"))


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )


def _representative_set() -> Column:
    return F.max(F.struct("n_shingles", "digest", "content")).alias("set")


def _summarize_shingle_sets(
    width: int,
    content: Callable,
    content_type: pa.DataType,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute the size and digest of each text's shingle set, and apply ``content`` to the set."""
    for batch in rebatch_by_text_size(batches):
        shingle_sets = [shingle_set(text, width) for text in batch["text"].to_pylist()]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
                "digest": pa.array(map(xxh3_128_digest, shingle_sets), pa.binary()),
                "content": pa.array(map(content, shingle_sets), content_type),
            }
        )
