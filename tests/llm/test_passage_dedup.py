import random
import re

import pytest
from pyspark.sql import functions as F

from tests.llm.texts import DOCS_SCHEMA, random_text, words_of
from tidestar.llm import jobs
from tidestar.llm.passage_dedup import DedupUnitConfig, dedup_passages


def collect_dedup_results(deduped_df):
    rows = deduped_df.select(
        "doc_id", "text", "removed_spans", "n_removed_chars"
    ).collect()
    return sorted(
        ((*row[:2], list(map(tuple, row[2])), row[3]) for row in rows), key=repr
    )


def remove_spans(text, spans):
    removed_offsets = {offset for start, stop in spans for offset in range(start, stop)}
    return "".join(
        char for offset, char in enumerate(text) if offset not in removed_offsets
    )


def brute_force_passage_dedup(docs):
    """Deduplicate lines of 3+ words, keeping the first. ``docs`` must be in priority order."""
    seen = set()
    for doc_id, text in docs:
        spans = []
        for line in re.finditer(r"\S(?:.*\S)?", text):
            words = tuple(words_of(line[0].lower()))
            if len(words) >= 3 and words in seen:
                is_adjacent = spans and not text[spans[-1][1] : line.start()].strip()
                spans.append(
                    (spans.pop()[0] if is_adjacent else line.start(), line.end())
                )
            seen.add(words)
        yield doc_id, remove_spans(text, spans), spans, sum(
            stop - start for start, stop in spans
        )


@pytest.mark.parametrize("batch_rows", ["7", "10000"])
def test_line_dedup_with_custom_rank_matches_brute_force(frame, configure, batch_rows):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows})
    rng = random.Random(0)
    lines = ["", "🙂 the hot line"] * 20 + [
        random_text(1 + seed % 5, seed) for seed in range(200)
    ]
    formatters = [str, str.upper, lambda line: f" {line.replace(' ', '  ')}\t"]

    def make_text():
        return "\n".join(
            rng.choice(formatters)(line) for line in rng.choices(lines, k=6)
        )

    docs = [(doc_id, make_text()) for doc_id in range(100)]
    unit_config = DedupUnitConfig(min_words=3, passage_words=None)
    deduped_df = dedup_passages(
        frame(DOCS_SCHEMA, *docs), unit_config, rank=F.col("doc_id") % 3
    )
    ranked_docs = sorted(docs, key=lambda doc: doc[0] % 3)
    assert collect_dedup_results(deduped_df) == sorted(
        brute_force_passage_dedup(ranked_docs), key=repr
    )


def test_removes_inline_passages_from_all_but_first_document(frame):
    passages = [random_text(50, f"passage {i}") for i in range(40)]
    docs = [
        (
            doc_id,
            f"{random_text(1 + doc_id, doc_id)} {passages[doc_id % 40]} {random_text(30, -doc_id - 999)}",
        )
        for doc_id in range(120)
    ]
    docs += [
        (doc_id, f"{random_text(40, doc_id)} {random_text(35, 'short')}")
        for doc_id in (200, 201)
    ]
    for doc_id, text, spans, _ in collect_dedup_results(
        dedup_passages(frame(DOCS_SCHEMA, *docs))
    ):
        original = dict(docs)[doc_id]
        assert text == remove_spans(original, spans) and len(spans) == (
            40 <= doc_id < 120
        )
        for start, stop in spans:
            assert original[start:stop] in passages[doc_id % 40]
            assert len(words_of(original[start:stop])) >= 36


def test_job_leaves_no_long_duplicate_passages_across_supplied_documents(
    spark, data_root
):
    seen = set()
    deduped_rows = jobs.repeated_passages(spark, str(data_root / "sf0.01")).collect()
    for words in (words_of(row.text) for row in deduped_rows):
        passage_hashes = {
            hash(tuple(words[start : start + 50])) for start in range(len(words) - 49)
        }
        assert seen.isdisjoint(passage_hashes)
        seen |= passage_hashes
    assert (
        0.05
        < sum(row.n_removed_chars > 0 for row in deduped_rows) / len(deduped_rows)
        < 0.3
    )


def test_paragraph_dedup_handles_edge_cases_and_column_name_conflicts(frame):
    repeated_text = "a b c\n\n" * 20_000
    docs = [
        (1, "a b\nc"),
        (1, "a b\nc"),
        (2, "x\n \nA\nb c"),
        (3, repeated_text),
        (4, None),
        (5, ""),
    ]
    docs_df = frame(DOCS_SCHEMA, *docs, (None, "a b c")).withColumns(
        {name: F.lit(7) for name in ("removed_spans", "start", "rank", "_row_key")}
    )
    unit_config = DedupUnitConfig("paragraph", min_words=3, passage_words=None)
    deduped_df = dedup_passages(docs_df, unit_config).filter(
        "start = 7 AND rank = 7 AND _row_key = 7"
    )
    assert collect_dedup_results(deduped_df) == [
        (1, "a b\nc", [], 0),
        (1, "a b\nc", [], 0),
        (2, "x\n \n", [(4, 9)], 5),
        (3, "\n\n", [(0, len(repeated_text) - 2)], len(repeated_text) - 2),
        (4, None, [], 0),
        (5, "", [], 0),
        (None, "", [(0, 5)], 5),
    ]
    assert collect_dedup_results(dedup_passages(frame(DOCS_SCHEMA))) == []


def test_lowest_rank_keeps_text_when_rows_differ_only_by_rank(frame):
    text = random_text(60, 0)
    docs_df = frame(
        f"{DOCS_SCHEMA}, age int", (1, text, 2), (1, text, 1), (1, text, None)
    )
    deduped_df = dedup_passages(docs_df, rank=F.col("age"))
    assert dict(deduped_df.select("age", "text").collect()) == {
        1: text,
        2: "",
        None: "",
    }
