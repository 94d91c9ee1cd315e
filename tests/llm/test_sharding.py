import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.texts import DOCS_SCHEMA
from tests.support import assert_rows_equal
from tidestar.llm import jobs, sharding
from tidestar.llm.sharding import assign_shards, write_shards

ITEMS = "id long, size long, group string"


def size_and_group_kwargs():
    return {"size": F.col("size"), "group": F.col("group")}


def greedy_shard_loads(rows, n_shards):
    group_sizes, loads = Counter(), [0] * n_shards
    for _, size, group in rows:
        group_sizes[group] += max(size or 0, 0)
    for size in sorted(group_sizes.values(), reverse=True):
        loads[loads.index(min(loads))] += size
    return loads


@pytest.fixture
def items():
    """Return many equal-sized groups, one hot group with a third of the rows, and edge cases."""
    rng = random.Random(0)
    sizes = [int(rng.paretovariate(1.2)) * 5 for _ in range(2000)]
    rows = [(n, size, str(rng.randrange(1500))) for n, size in enumerate(sizes)]
    return [
        *rows,
        *[(7, 1, "hot")] * 1000,
        (None, 9, None),
        (1, None, None),
        (2, -4, "negative"),
    ]


def test_shard_loads_match_greedy_assignment(frame, items, as_if_large, monkeypatch):
    monkeypatch.setattr(sharding, "_MOST_GROUPS_PER_RANGE", 20)
    df = frame(ITEMS, *items).withColumns(
        {name: F.lit(-1) for name in ("Shard", "row", "place")}
    )
    assigned = assign_shards(df, 7, **size_and_group_kwargs(), order=["id"]).collect()
    assert Counter((*row[:3], row.row, row.place) for row in assigned) == Counter(
        (*item, -1, -1) for item in items
    )
    assert len({(row.group, row.shard) for row in assigned}) == len(
        {row.group for row in assigned}
    )

    for shard, load in enumerate(greedy_shard_loads(items, 7)):
        shard_rows = sorted(
            (row for row in assigned if row.shard == shard), key=lambda row: row.slot
        )
        assert sum(max(row.size or 0, 0) for row in shard_rows) == load
        assert [row.slot for row in shard_rows] == list(range(len(shard_rows)))
        assert [row.id or 0 for row in shard_rows] == sorted(
            row.id or 0 for row in shard_rows
        )


def test_written_shard_loads_match_greedy_assignment(spark, frame, items, tmp_path):
    write_shards(
        frame(ITEMS, *items), str(tmp_path / "shards"), 3, **size_and_group_kwargs()
    )
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    loads_df = written_df.filter("size > 0").groupBy("shard").sum("size")
    assert_rows_equal(loads_df, enumerate(greedy_shard_loads(items, 3)))
    assert written_df.count() == len(items)


def test_job_assigns_duplicate_texts_to_same_shard(spark, frame, tmp_path):
    docs = [(1, "é" * 300_000), (3, "same"), (2, "same"), (4, None), (5, "")]
    frame(DOCS_SCHEMA, *docs).write.parquet(str(tmp_path / "documents.parquet"))
    assignments = [(0, 0), (1, 1), (1, 0), (2, 0), (2, 1)]
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "bytes", *assignment, None)
        for (doc_id, text), assignment in zip(encoded, assignments)
    ]
    assert_rows_equal(jobs.balanced_shards(spark, str(tmp_path)), expected)


def test_accepts_empty_input_and_rejects_zero_shards(frame):
    assert_rows_equal(
        assign_shards(frame(ITEMS), 3, **size_and_group_kwargs(), order=["id"]), []
    )
    with pytest.raises(ValueError, match="at least one shard"):
        assign_shards(frame(ITEMS), 0, **size_and_group_kwargs(), order=["id"])
