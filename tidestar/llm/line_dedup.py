"""Incremental, reversible line-level deduplication across documents.

A line's key is its hash after trimming whitespace and lower-casing A-Z. A key is *common* once it
occurs in enough documents. Its lines are then kept only in its *owner*, the document with the
largest ``doc_id`` among them.

A ``LineIndex`` has three tables, none of which has to fit on one machine:

* ``references`` maps keys to documents, as an append-only log of insertions and deletions.
* ``counts`` stores the exact document count and the owner of each common key.
* ``filters`` stores a cuckoo filter of the common keys for each shard. Only lines that pass this
  prefilter are looked up in ``counts``.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass, fields, replace
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tidestar.functions.names import unique_column_name
from tidestar.llm.batches import repeat_rows, group_slices, rebatch_by_text_size
from tidestar.llm.columns import (
    attach_findings,
    let,
    row_key,
    get_shuffle_partitions,
    text_or_empty,
)
from tidestar.llm.cuckoo import CuckooFilter
from tidestar.operators.lookup import join_lookup_tables
from tidestar.session import create_small_dataframe
from tidestar.tables.folders import Folder
from tidestar.tables.scratch import Copy, materialize, write_copy

KEYS_PER_SHARD = 250_000
"""The shard count doubles above this many keys per shard, keeping each filter near one megabyte."""

_TABLE_SCHEMAS = {
    "references": "key binary, doc_id long, step int, held boolean",
    "counts": "key binary, n_documents long, owner long",
    "filters": "shard long, slots binary",
}
_LINES_SCHEMA = "doc_id long, text_hash long, line_no int, key binary"


@dataclass(frozen=True)
class LineIndex:
    """Immutable index of the inserted documents' common lines. Updates return a new index."""

    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    min_length: int
    min_documents: int
    step: int = 0
    n_common: int = 0
    n_shards: int = 16

    @classmethod
    def empty(
        cls, spark: SparkSession, min_length: int = 40, min_documents: int = 5
    ) -> Self:
        """Create an empty index for trimmed lines of at least ``min_length`` code points."""
        tables = {
            name: create_small_dataframe(spark, [], schema).limit(0)
            for name, schema in _TABLE_SCHEMAS.items()
        }
        return cls(**tables, min_length=min_length, min_documents=min_documents)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        settings = json.loads(Folder(spark, folder).read_text("index.json"))
        tables = {
            name: spark.read.schema(schema).parquet(f"{folder}/{name}")
            for name, schema in _TABLE_SCHEMAS.items()
        }
        return cls(**tables, **settings)

    def save(self, folder: str) -> None:
        """Write the index to a new folder, compacting the log to drop deleted documents."""
        state = {field.name: getattr(self, field.name) for field in fields(self)}
        state["references"] = _build_reference_entries(
            _active_references(self.references), self.step, held=True
        )
        for name in _TABLE_SCHEMAS:
            state.pop(name).write.parquet(f"{folder}/{name}")
        Folder(self.counts.sparkSession, folder).create_text(
            "index.json", json.dumps(state)
        )

    def insert(self, docs: DataFrame) -> Self:
        """Return an index with the documents' lines added. Insertion is idempotent.

        Rows that share an id count as one document, and rows with a null id are ignored.
        """
        return self._updated(
            _materialize_line_hashes(docs, self.min_length).rows, held=True
        )

    def delete(self, docs: DataFrame) -> Self:
        """Return an index with these documents removed. Only ``doc_id`` is required."""
        deleted_refs = self.references.join(docs.select("doc_id"), "doc_id", "semi")
        return self._updated(materialize(deleted_refs), held=False)

    def dedup(self, docs: DataFrame) -> DataFrame:
        """Remove common lines from ``text``, adding ``n_lines`` (original count) and ``n_dropped``.

        All rows are returned, including duplicates. A null text counts as one empty line and stays
        null. Rows with a null id never own a line. Texts are never truncated, and empty input
        produces empty output. Existing ``n_lines`` and ``n_dropped`` columns are overwritten, and
        other columns are preserved.
        """
        return self._without_common(
            docs, _materialize_line_hashes(docs, self.min_length)
        )

    def absorb(self, docs: DataFrame) -> tuple[Self, DataFrame]:
        """Run ``insert`` followed by ``dedup``, hashing the lines only once."""
        lines = _materialize_line_hashes(docs, self.min_length)
        index = self._updated(lines.rows, held=True)
        return index, index._without_common(docs, lines)

    def changed_since(self, earlier: Self) -> DataFrame:
        """Return each indexed ``doc_id`` that ``earlier`` would deduplicate differently.

        An insertion can change a line's owner, and a deletion can restore dropped lines. Only these
        documents need ``dedup`` rerun on their original texts. This method reads no text.
        """
        previous_owners = earlier.counts.select(
            "key", F.col("owner").alias("former_owner")
        )
        owners = self.counts.select("key", "owner").join(previous_owners, "key", "full")
        owner_changes = materialize(
            owners.filter(~F.col("owner").eqNullSafe(F.col("former_owner")))
        )

        def is_dropped(owner_col: str) -> Column:
            return F.coalesce(F.col(owner_col) != F.col("doc_id"), F.lit(False))

        entries = join_lookup_tables(
            self.references, {"key": owner_changes}, spread_by="doc_id"
        )
        affected = entries.filter(is_dropped("owner") != is_dropped("former_owner"))
        return _active_references(affected).select("doc_id").distinct()

    def _updated(self, changes: DataFrame, *, held: bool) -> Self:
        """Append insertions or deletions to the reference log and recount the affected keys."""
        entries = _build_reference_entries(
            changes.filter(F.col("doc_id").isNotNull()), self.step + 1, held=held
        )
        affected_keys = entries.select("key", F.lit(True).alias("touched")).distinct()
        existing_entries = join_lookup_tables(
            self.references, {"key": affected_keys}, spread_by="doc_id"
        ).filter("touched")
        updated_counts = (
            _active_references(entries.unionByName(existing_entries.drop("touched")))
            .groupBy("key")
            .agg(F.count("*").alias("n_documents"), F.max("doc_id").alias("owner"))
            .filter(F.col("n_documents") >= self.min_documents)
        )
        counts = write_copy(
            self.counts.join(affected_keys, "key", "anti").unionByName(updated_counts)
        )
        n_shards = max(
            self.n_shards, 1 << (counts.row_count // KEYS_PER_SHARD).bit_length()
        )
        return replace(
            self,
            references=self.references.unionByName(entries),
            counts=counts.rows,
            filters=self._filters_for(counts.rows, n_shards),
            step=self.step + 1,
            n_common=counts.row_count,
            n_shards=n_shards,
        )

    def _filters_for(self, counts: DataFrame, n_shards: int) -> DataFrame:
        def hash_keys(keys: DataFrame, is_current: bool) -> DataFrame:
            return keys.select(
                _shard_id(n_shards), _filter_hash(), F.lit(is_current).alias("current")
            )

        by_shard = (
            hash_keys(self.counts, False)
            .union(hash_keys(counts, True))
            .groupBy("shard")
        )
        reusable_filters = (
            self.filters if n_shards == self.n_shards else self.filters.limit(0)
        )
        shards = by_shard.cogroup(reusable_filters.groupBy("shard"))
        return materialize(
            shards.applyInArrow(_update_filter, _TABLE_SCHEMAS["filters"])
        )

    def _admitted(self, lines: Copy) -> DataFrame:
        """Return the candidate common lines that pass their shard's cuckoo filter.

        Lines are salted to spread hot keys across tasks, and filters are replicated per salt. The
        salt count is capped so that the replicated filters are no larger than the line data.
        """
        n_salts = max(
            1,
            min(
                get_shuffle_partitions(lines.rows),
                lines.row_count // (self.n_common + 1),
            ),
        )
        salt = F.pmod(F.hash("doc_id", "text_hash", "line_no"), F.lit(n_salts)).alias(
            "salt"
        )
        salted_lines = lines.rows.select(
            "*", _shard_id(self.n_shards), _filter_hash(), salt
        )
        salted_filters = self.filters.withColumn(
            "salt", F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
        )
        return (
            salted_lines.unionByName(salted_filters, allowMissingColumns=True)
            .repartition("shard", "salt")
            .sortWithinPartitions("shard", F.col("slots").isNull())
            .mapInArrow(_probe_filters, _LINES_SCHEMA)
        )

    def _without_common(self, docs: DataFrame, lines: Copy) -> DataFrame:
        candidates = materialize(self._admitted(lines))
        common_lines = join_lookup_tables(
            candidates, {"key": self.counts}, spread_by="doc_id"
        ).dropna(subset="owner")
        duplicates = common_lines.filter(~F.col("owner").eqNullSafe(F.col("doc_id")))
        dropped_col = unique_column_name(docs, "_dropped")
        dropped_indices = F.col(dropped_col)

        def rebuild_text(all_lines: Column) -> Column:
            retained_indices = F.array_except(
                F.sequence(F.lit(0), F.size(all_lines) - 1), dropped_indices
            )
            return F.array_join(
                F.transform(retained_indices, lambda i: all_lines[i]), "\n"
            )

        text_lines = F.split(text_or_empty(), "\n")
        output_columns = {
            "text": F.when(
                F.size(dropped_indices) > 0, let(text_lines, rebuild_text)
            ).otherwise(F.col("text")),
            "n_lines": F.size(text_lines).cast("long"),
            "n_dropped": F.size(dropped_indices).cast("long"),
        }
        annotated_docs = attach_findings(
            docs, duplicates, F.col("line_no"), dropped_col
        )
        return annotated_docs.withColumns(output_columns).drop(dropped_col)


def dedup_lines(
    docs: DataFrame, *, min_length: int = 40, min_documents: int = 5
) -> DataFrame:
    """Deduplicate common lines within a single corpus. See ``LineIndex.dedup`` for the output."""
    empty_index = LineIndex.empty(docs.sparkSession, min_length, min_documents)
    lines = _materialize_line_hashes(docs, min_length)
    with lines.folder:
        return empty_index._updated(lines.rows, held=True)._without_common(docs, lines)


def _materialize_line_hashes(docs: DataFrame, min_length: int) -> Copy:
    texts = docs.select(*row_key(), text_or_empty().cast("binary").alias("text"))
    return write_copy(texts.mapInArrow(partial(_hash_lines, min_length), _LINES_SCHEMA))


def _build_reference_entries(pairs: DataFrame, step: int, *, held: bool) -> DataFrame:
    return pairs.select(
        "key", "doc_id", F.lit(step).alias("step"), F.lit(held).alias("held")
    )


def _active_references(references: DataFrame) -> DataFrame:
    """Return the (key, document) pairs whose latest log entry is an insertion."""
    latest = references.groupBy("key", "doc_id").agg(
        F.max_by("held", "step").alias("held")
    )
    return latest.filter("held")


def _shard_id(n_shards: int) -> Column:
    return F.pmod(F.xxhash64("key"), F.lit(n_shards)).alias("shard")


def _filter_hash() -> Column:
    return F.xxhash64(F.lit("filter"), "key").alias("hash")


def _hash_lines(
    min_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        counts, line_numbers, keys = [], [], []
        for text in batch["text"].to_pylist():
            start_offset = len(keys)
            for line_no, line in enumerate(map(bytes.strip, text.lower().split(b"\n"))):
                if len(line.decode(errors="replace")) >= min_length:
                    line_numbers.append(line_no)
                    keys.append(xxh3_128_digest(line))
            counts.append(len(keys) - start_offset)
        line_columns = {
            "line_no": pa.array(line_numbers, pa.int32()),
            "key": pa.array(keys, pa.binary()),
        }
        yield pa.record_batch(repeat_rows(batch, counts) | line_columns)


def _update_filter(members: pa.Table, stored: pa.Table) -> pa.Table:
    """Update a shard's cuckoo filter to its current keys, rebuilding it if missing or full."""
    hashes = members["hash"].to_numpy()
    is_current = members["current"].to_numpy()
    previous = hashes[~is_current]
    current = hashes[is_current]
    if not len(current):
        return stored[:0]

    update_succeeded = False
    if len(stored):
        cuckoo = CuckooFilter(stored["slots"][0].as_py())
        cuckoo.delete(np.setdiff1d(previous, current))
        update_succeeded = cuckoo.insert(np.setdiff1d(current, previous))
    if not update_succeeded:
        cuckoo = CuckooFilter.of(np.unique(current))
    return pa.table({"shard": members["shard"][:1], "slots": [cuckoo.to_bytes()]})


def _probe_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the lines that pass their shard's filter. Each filter row must precede its lines."""
    loaded_shard, cuckoo = None, None
    for batch in batches:
        for shard_slice in group_slices(batch["shard"].to_numpy()):
            rows = batch[shard_slice]
            shard = rows["shard"][0].as_py()
            lines = rows[rows["key"].null_count :]
            if rows["slots"][0].is_valid:
                loaded_shard = shard
                cuckoo = CuckooFilter(rows["slots"][0].as_py())
            if shard == loaded_shard:
                candidates = lines.filter(cuckoo.contains(lines["hash"].to_numpy()))
                yield candidates.select(["doc_id", "text_hash", "line_no", "key"])
