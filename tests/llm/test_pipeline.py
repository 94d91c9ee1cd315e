from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.texts import replace_random_words, random_text
from tests.support import assert_rows_equal
from tidestar.tables.scratch import materialize

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
FOOTER = random_text(12, "footer")


def make_document(doc_id, text):
    return doc_id, text, "en", f"source {(doc_id or 0) % 2}", text and len(text) or 0


@pytest.fixture
def corpus(frame, tmp_path):
    def write_corpus(docs, labels):
        frame(DOCUMENTS_SCHEMA, *docs).write.parquet(
            str(tmp_path / "documents.parquet")
        )
        frame("doc_id long, quality int", *labels).write.parquet(
            str(tmp_path / "labels.parquet")
        )
        return str(tmp_path)

    return write_corpus


def test_each_stage_processes_previous_stage_output(spark, frame, corpus):
    clean = [make_document(n, random_text(200, n)) for n in range(40)]
    clean += [
        make_document(40, random_text(50_000, 40)),
        (None, random_text(30, "no id"), None, None, None),
    ]
    with_footer = [
        make_document(n, f"{random_text(30, n)}\n{FOOTER}") for n in range(50, 55)
    ]
    footer_deduped = [
        *(make_document(n, random_text(30, n)) for n in range(50, 54)),
        with_footer[-1],
    ]
    footer_only = [make_document(49, FOOTER)]
    duplicates = [
        clean[0],
        make_document(60, clean[1][1]),
        make_document(61, replace_random_words(clean[2][1], 1, 0)),
    ]
    low_quality = [
        make_document(n, random_text(30, n).replace(" ", "### ")) for n in range(70, 80)
    ]
    low_quality += [
        make_document(80, None),
        make_document(81, ""),
        make_document(82, "again and " * 20),
    ]
    rows = clean + with_footer + footer_only + duplicates + low_quality
    data_dir = corpus(
        rows, [*((n, 1) for n in range(20)), *((n, 0) for n in range(70, 77))]
    )

    docs_df = frame(DOCUMENTS_SCHEMA, *rows)
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == frame(DOCUMENTS_SCHEMA).dtypes
        conflicting_cols = {
            column: F.lit(0) for column in ("kept", "n_dropped", "copy", "text_sha256")
        }
        docs_df = materialize(
            stage(spark, docs_df.withColumns(conflicting_cols), data_dir)
        )
        results[name] = docs_df.collect()

    assert Counter(results["quality_rules"]) == Counter(
        clean + with_footer + footer_only + duplicates
    )
    assert Counter(results["line_dedup"]) == Counter(
        clean + footer_deduped + duplicates
    )
    assert Counter(results["near_dedup"]) == Counter(clean + footer_deduped)
    mixture = Counter(results["mix_sources"])
    assert mixture.keys() < set(clean + footer_deduped) and max(mixture.values()) > 1
    encoded_rows = results["byte_bpe"]
    assert Counter(row.doc_id for row in encoded_rows) == Counter(
        row[0] for row in mixture.elements()
    )
    assert all(
        row.round_trip and row.n_tokens == len(row.token_ids) > 0
        for row in encoded_rows
    )


def test_restart_resumes_after_last_completed_stage(
    spark, corpus, tmp_path, monkeypatch
):
    data_dir = corpus([make_document(n, "text") for n in range(5)], [])
    work_dir = str(tmp_path / "work")
    stage_calls = []

    def make_drop_stage(doc_id):
        def stage(spark, docs, sf_dir):
            stage_calls.append(doc_id)
            error_expr = F.raise_error(F.lit("stopped for the test")).isNull()
            return docs.filter(
                error_expr if stage_calls == [0, 1] else F.col("doc_id") != doc_id
            )

        return f"without_{doc_id}", stage

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_drop_stage(n) for n in range(3)]
    )
    with pytest.raises(Exception, match="stopped for the test"):
        corpus_pipeline.run_with_checkpoints(spark, data_dir, work_dir)
    assert_rows_equal(
        corpus_pipeline.run_with_checkpoints(spark, data_dir, work_dir).select(
            "doc_id"
        ),
        [(3,), (4,)],
    )
    assert stage_calls == [0, 1, 1, 2]

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_drop_stage(0), make_drop_stage(2)]
    )
    with pytest.raises(ValueError, match="was made from"):
        corpus_pipeline.run_with_checkpoints(spark, data_dir, work_dir)


def test_empty_corpus_produces_no_tokens(spark, corpus):
    encoded_df = corpus_pipeline.run(spark, corpus([], []))
    assert "token_ids" in encoded_df.columns and encoded_df.count() == 0
