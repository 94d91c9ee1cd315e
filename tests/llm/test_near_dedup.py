from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.texts import (
    DOCS_SCHEMA,
    ascii_lower,
    replace_random_words,
    random_text,
    words_of,
)
from tests.support import assert_rows_equal
from tidestar.llm import columns, exact_links
from tidestar.llm.batches import rebatch_by_key
from tidestar.llm.chosen_path import Forest
from tidestar.llm.near_dedup import drop_near_duplicates, near_duplicates
from tidestar.tables.scratch import write_copy


def brute_force_near_duplicates(docs, width):
    shingle_sets = {}
    for doc_id, text in docs:
        words = words_of(ascii_lower(text))
        starts = range(max(len(words) - width + 1, bool(words)))
        shingle_sets[doc_id] = {tuple(words[start : start + width]) for start in starts}
    clusters = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (id_a, a), (id_b, b) in combinations(shingle_sets.items(), 2):
        if a and id_b not in clusters[id_a] and 100 * len(a & b) >= 80 * len(a | b):
            merged = clusters[id_a] | clusters[id_b]
            clusters.update(dict.fromkeys(merged, merged))
    return [
        (i, 1, len(shingle_sets[i]), min(clusters[i]), i == min(clusters[i]))
        for i in shingle_sets
    ]


@given(st.lists(st.lists(st.integers(0, 2), max_size=5), max_size=6))
def test_rebatch_preserves_rows_and_never_splits_a_key(batch_steps):
    key, batches = 0, []
    for steps in batch_steps:
        keys = [key := key + (step == 2) for step in steps]
        batches.append(pa.record_batch({"key": pa.array(keys, pa.int64())}))
    rebatched = [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")]
    assert sum(rebatched, []) == [
        key for batch in batches for key in batch["key"].to_pylist()
    ]
    assert all(rebatched) and all(
        prev[-1] < curr[0] for prev, curr in zip(rebatched, rebatched[1:])
    )


def test_links_pairs_at_similarity_threshold_but_not_below(frame):
    texts = [
        None,
        None,
        "",
        " \n",
        "One",
        "one\t",
        "Été",
        "été",
        "two words",
        "words two",
    ]
    for seed in range(150):
        words = random_text(101, seed).split()
        texts += [" ".join(words), " ".join(words[: 81 - seed % 2])]
    chain = random_text(400, "chain").split()
    texts += [" ".join(chain[start : start + 100]) for start in range(300, -1, -10)]
    texts += [
        random_text(3000, "long"),
        replace_random_words(random_text(3000, "long"), 30, 0),
    ]
    docs = list(enumerate(texts))
    expected = brute_force_near_duplicates(docs, 2)
    assert sum(not row[-1] for row in expected) == 1 + 75 + 30 + 1
    assert_rows_equal(near_duplicates(frame(DOCS_SCHEMA, *docs), 2), expected)


def test_splitting_and_tiling_large_buckets_preserves_links(
    frame, monkeypatch, configure
):
    """Cover near duplicates, variants just below the threshold and pairs sharing one passage."""
    monkeypatch.setattr(exact_links, "SETS_PER_BLOCK", 20)
    monkeypatch.setattr(columns, "MOST_BROADCAST_IDS", 0)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "64"})
    base = random_text(200, "base")
    passage = random_text(130, "passage")
    borderline_texts = [
        replace_random_words(base, 4 + seed % 3, seed) for seed in range(70)
    ]
    shared_passage_texts = [f"{passage} {random_text(70, seed)}" for seed in range(80)]
    texts = [
        *borderline_texts,
        *shared_passage_texts,
        *(f"{text} more" for text in borderline_texts[::4] + shared_passage_texts[::4]),
        *(replace_random_words(base, 1, f"close {seed}") for seed in range(90)),
        *[base] * 40,
    ]
    docs = list(enumerate(texts))
    result_df = near_duplicates(frame(DOCS_SCHEMA, *docs), 5, Forest(leaf_size=12))
    assert_rows_equal(result_df, brute_force_near_duplicates(docs, 5))


def test_templated_page_verification_scales_linearly_and_preserves_links(
    frame, monkeypatch
):
    """Pages have 90 shared and 20 unique shingles. Some have a near duplicate in another block."""
    monkeypatch.setattr(exact_links, "SETS_PER_BLOCK", 20)
    template = list(range(90))
    shingle_sets = {
        n: template + list(range(100 * n, 100 * n + 20)) for n in range(1, 1001)
    }
    shingle_sets |= {2000 + n: shingle_sets[n][:-1] for n in range(1, 6)}
    # A page with 9 unique shingles matches one with 13, but falls just below the threshold with 14.
    shingle_sets |= {
        3000 + n_unique: template + [-100 * n_unique - n for n in range(n_unique)]
        for n_unique in (9, 13, 14)
    }
    shingles_df = frame("doc_id long, shingles array<long>", *shingle_sets.items())
    members_df = shingles_df.selectExpr(
        "1L anchor", "doc_id", "size(shingles) n_shingles", "-doc_id votes"
    )

    original_remaining_tiles = exact_links._remaining_tiles
    tile_row_counts = []

    def spy_remaining_tiles(*args):
        tiles_df = original_remaining_tiles(*args)
        tile_row_counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(exact_links, "_remaining_tiles", spy_remaining_tiles)
    components_df = exact_links.verified_components(
        members_df, shingles_df, 80, write_copy
    )
    assert_rows_equal(
        components_df, [*((2000 + n, n) for n in range(1, 6)), (3013, 3009)]
    )
    assert tile_row_counts[0] < 3 * len(shingle_sets)


def test_drop_near_duplicates_keeps_one_row_per_cluster_with_all_columns(frame):
    text = random_text(60, 1)
    other_text = random_text(60, 2)
    long_text = random_text(150_000, 3)
    retained_rows = [
        (1, text),
        (1, "less"),
        (5, other_text),
        (None, text),
        (None, text),
        (7, None),
        (8, long_text),
    ]
    duplicate_rows = [
        (1, text),
        (2, text),
        (2, text),
        (3, f"{text} more"),
        (9, replace_random_words(long_text, 50, 0)),
    ]
    conflicting_cols = {
        name: F.lit(0) for name in ("kept", "digest", "component_id", "_listed")
    }
    deduped_df = drop_near_duplicates(
        frame(DOCS_SCHEMA, *retained_rows, *duplicate_rows).withColumns(
            conflicting_cols
        )
    )
    assert_rows_equal(deduped_df, [(*row, 0, 0, 0, 0) for row in retained_rows])


def test_empty_input_returns_no_rows(frame):
    assert_rows_equal(drop_near_duplicates(frame(DOCS_SCHEMA)), [])


def test_higher_recall_requires_more_trees():
    assert Forest(recall=0.9).trees < Forest().trees < Forest(recall=0.99999).trees
    assert Forest(percent=100).trees == 1
    with pytest.raises(ValueError, match="not a valid search"):
        Forest(recall=1)
