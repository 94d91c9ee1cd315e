import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.texts import DOCS_SCHEMA, ascii_lower, random_text
from tests.support import assert_rows_equal
from tidestar.llm import line_dedup
from tidestar.llm.cuckoo import CuckooFilter
from tidestar.llm.line_dedup import LineIndex, dedup_lines


def brute_force_line_dedup(docs, indexed_docs, min_length=40, min_documents=5):
    def normalise(line):
        return ascii_lower(line).strip(" \t\n\v\f\r")

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in indexed_docs:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(normalise(line)) >= min_length:
                doc_ids_by_line[normalise(line)].add(doc_id)
    owner_by_line = {
        line: max(ids)
        for line, ids in doc_ids_by_line.items()
        if len(ids) >= min_documents
    }
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if owner_by_line.get(normalise(line), doc_id) == doc_id
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def random_docs(doc_ids):
    """Sample 8 of 150 lines per document, so many lines fall near the frequency threshold."""
    lines = [random_text(7, seed) for seed in range(150)]
    return [
        (doc_id, "\n".join(random.Random(doc_id).choices(lines, k=8)))
        for doc_id in doc_ids
    ]


def test_cuckoo_filter_has_no_false_negatives_and_few_false_positives():
    hashes = np.random.default_rng(0).integers(-(2**63), 2**63, 230_000)
    first_batch, second_batch, non_members = np.split(hashes, [20_000, 30_000])
    cuckoo = CuckooFilter.of(first_batch)
    assert cuckoo.insert(second_batch)
    cuckoo = CuckooFilter(cuckoo.to_bytes())
    assert (
        cuckoo.contains(hashes[:30_000]).all()
        and cuckoo.contains(non_members).mean() < 3e-4
    )

    cuckoo.delete(first_batch)
    assert (
        cuckoo.contains(second_batch).all()
        and cuckoo.contains(first_batch).mean() < 1e-3
    )
    cuckoo.delete(second_batch)
    assert not any(cuckoo.to_bytes())
    assert not CuckooFilter.of(first_batch[:10]).insert(second_batch[:100])


def test_edge_case_documents_match_brute_force(frame, as_if_large, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    common = "é" * 39 + "x"
    short = "é" * 39
    rare = random_text(9, "rare")
    docs = [
        *((doc_id, f"{short}\n{common}\r\nown {doc_id}") for doc_id in range(100, 300)),
        *((doc_id, f"{rare}\n{rare}") for doc_id in (1, 2, 3, 4, 4, None)),
        (300, f"{common}\n\n\t{common[:-1]}X \n{common.upper()}\n"),
        (300, f"another text under this id\n{common}"),
        (5, f"{common}\nkept\n" * 5000),
        *((None, common), (6, common), (6, common), (7, None), (8, ""), (None, None)),
        *random_docs(range(10, 90)),
    ]
    assert_rows_equal(
        dedup_lines(frame(DOCS_SCHEMA, *docs)), brute_force_line_dedup(docs, docs)
    )


def test_incremental_inserts_and_deletes_match_full_rebuild(spark, frame, tmp_path):
    first_batch = random_docs(range(40))
    second_batch = random_docs(range(30, 120))
    all_docs = first_batch + second_batch[10:]
    deleted_docs = second_batch[50:] + [(999, "never inserted")]
    docs_df = frame(DOCS_SCHEMA, *all_docs)

    index = (
        LineIndex.empty(spark)
        .insert(frame(DOCS_SCHEMA, *first_batch))
        .insert(frame(DOCS_SCHEMA, *second_batch))
    )
    assert_rows_equal(index.dedup(docs_df), brute_force_line_dedup(all_docs, all_docs))

    index.delete(frame(DOCS_SCHEMA, *deleted_docs).select("doc_id")).save(
        str(tmp_path / "index")
    )
    pruned_index = LineIndex.load(spark, str(tmp_path / "index"))
    assert_rows_equal(
        pruned_index.dedup(docs_df), brute_force_line_dedup(all_docs, all_docs[:80])
    )
    fingerprints = b"".join(row.slots for row in pruned_index.filters.collect())
    assert (
        np.count_nonzero(np.frombuffer(fingerprints, "<u2"))
        == pruned_index.n_common
        < index.n_common
    )

    assert_rows_equal(
        pruned_index.insert(frame(DOCS_SCHEMA, *deleted_docs)).counts,
        index.counts.collect(),
    )


def test_changed_since_returns_exactly_the_affected_documents(
    spark, frame, as_if_large
):
    docs = random_docs(range(63))
    initial = LineIndex.empty(spark).insert(frame(DOCS_SCHEMA, *docs[:60]))
    after_insert = initial.insert(frame(DOCS_SCHEMA, *docs[60:]))
    after_delete = after_insert.delete(frame(DOCS_SCHEMA, *docs[58:]))

    for old_index, n_old, new_index, n_new in (
        (initial, 60, after_insert, 63),
        (after_insert, 63, after_delete, 58),
    ):
        before, after = (
            brute_force_line_dedup(docs[:n_new], docs[:n]) for n in (n_old, n_new)
        )
        changed_ids = [row[:1] for row in set(after) - set(before)]
        assert 0 < len(changed_ids) < n_new
        assert_rows_equal(new_index.changed_since(old_index), changed_ids)


def test_index_reshards_when_capacity_is_exceeded(spark, frame, monkeypatch):
    monkeypatch.setattr(line_dedup, "KEYS_PER_SHARD", 2)
    docs = random_docs(range(120))
    initial_index = LineIndex.empty(spark).insert(frame(DOCS_SCHEMA, *docs[:40]))
    resharded_index, deduped_df = initial_index.absorb(frame(DOCS_SCHEMA, *docs[40:]))
    assert resharded_index.n_shards > initial_index.n_shards
    assert_rows_equal(deduped_df, brute_force_line_dedup(docs[40:], docs))


@pytest.mark.parametrize("docs", [[], [(1, "a\nb"), (2, "b")]])
def test_preserves_extra_columns_and_handles_empty_input(frame, docs):
    conflicting_cols = {
        name: F.lit(9)
        for name in ("n_lines", "key", "text_hash", "_dropped", "_row_key")
    }
    deduped_df = dedup_lines(
        frame(DOCS_SCHEMA, *docs).withColumns(conflicting_cols),
        min_length=1,
        min_documents=2,
    )
    assert_rows_equal(
        deduped_df,
        [
            (*row[:3], 9, 9, 9, 9, row[3])
            for row in brute_force_line_dedup(docs, docs, 1, 2)
        ],
    )
