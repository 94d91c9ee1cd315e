"""Passage deduplication: hash units of text and keep the earliest occurrence of each digest.

The units are a text's lines or paragraphs, normalised to their lower-cased words. A passage
embedded in the middle of a line matches no such unit, so overlapping word *windows* can be added
as extra units. Their start positions are content-defined (winnowing; Schleimer et al., SIGMOD
2003), which guarantees that any two occurrences of a long passage share a window, at an eighth of
the cost of hashing all windows.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tidestar.llm.batches import repeat_rows, rebatch_by_text_size
from tidestar.llm.columns import attach_findings, map_batches, row_key, text_or_empty
from tidestar.llm.shingles import ngram_hashes, word_hashes

_SEPARATOR_NEWLINES = {"line": 1, "paragraph": 2}
_ANCHOR_WORDS = 3
_ROW_PRECEDENCE = ("rank", "doc_id", "text_hash")
_OCCURRENCES_SCHEMA = (
    "doc_id long, text_hash long, rank double, "
    "start int, stop int, digest_high long, digest_low long, beaten boolean"
)


@dataclass(frozen=True)
class DedupUnitConfig:
    """Configuration for the units of text to deduplicate.

    ``kind`` is ``line`` or ``paragraph`` (delimited by a blank line). Those with fewer than
    ``min_words`` words are skipped. Passages of at least ``passage_words`` words are detected at
    any offset using windows of ``window_words`` words; up to ``passage_words - window_words`` words
    may remain at either end. Set ``passage_words=None`` to disable windows.
    """

    kind: str = "line"
    min_words: int = 25
    passage_words: int | None = 50
    window_words: int = 36

    def __post_init__(self):
        valid_window = (
            _ANCHOR_WORDS
            <= self.window_words
            <= (self.passage_words or self.window_words)
        )
        if (
            self.kind not in _SEPARATOR_NEWLINES
            or self.min_words < 1
            or not valid_window
        ):
            raise ValueError(f"not valid units: {self}")


def dedup_passages(
    docs: DataFrame,
    units: DedupUnitConfig = DedupUnitConfig(),
    rank: Column | None = None,
) -> DataFrame:
    """Remove duplicate units from ``text``, and add ``removed_spans`` and ``n_removed_chars``.

    The earliest occurrence of each unit is kept, ordered by numeric ``rank``, then ``doc_id`` (both
    nulls last), then position. Spans are disjoint, ascending ``(start, stop)`` code point offsets
    into the original text, zero-based with ``stop`` exclusive. They start and end on word
    boundaries and include the whitespace between adjacent removals.

    All rows are returned. Null text stays null. Rows with the same id, rank and text count as one
    occurrence and get the same result. Texts are processed in full regardless of length, an empty
    text or table stays empty, and the two added columns overwrite existing ones of the same name.
    """
    rank = F.nanvl(
        (F.lit(0) if rank is None else rank).cast("double"), F.lit(None)
    ).alias("rank")
    texts = docs.select(
        *row_key(rank), rank, text_or_empty().cast("binary").alias("text")
    )
    occurrences = texts.mapInArrow(
        partial(_find_occurrences, units), _OCCURRENCES_SCHEMA
    )

    # Duplicates flagged within a batch need no ranking and are salted to avoid skew, so a digest's
    # window partition has one row per batch even if the passage is in every document.
    salt = F.when(F.col("beaten"), F.hash("doc_id", "text_hash")).otherwise(0)
    digest_window = Window.partitionBy("digest_high", "digest_low", salt)
    occurrence_rank = F.rank().over(
        digest_window.orderBy(*map(F.asc_nulls_last, _ROW_PRECEDENCE), "start")
    )
    duplicates = occurrences.withColumn("place", occurrence_rank).filter(
        F.col("beaten") | (F.col("place") > 1)
    )

    base_df = docs.drop("removed_spans", "n_removed_chars")
    spans_df = attach_findings(
        base_df, duplicates, F.struct("start", "stop"), "removed_spans", rank
    )
    spans_df = spans_df.withColumn("text", F.col("text").cast("binary"))
    deduped_df = map_batches(spans_df, _remove_duplicates_in_batches, spans_df.schema)
    lengths = F.transform("removed_spans", lambda span: span["stop"] - span["start"])
    removed_chars = F.aggregate(
        lengths, F.lit(0).cast("long"), lambda total, length: total + length
    )
    return deduped_df.withColumns(
        {"text": F.col("text").cast("string"), "n_removed_chars": removed_chars}
    )


def _find_occurrences(
    units: DedupUnitConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each unit with its digest, setting ``beaten`` if its batch has an earlier occurrence."""
    for batch in filter(len, batches):
        starts, stops, digests = zip(
            *(_hash_units(text.as_py(), units) for text in batch["text"])
        )
        counts = [len(doc_starts) for doc_starts in starts]
        high, low = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
        columns = repeat_rows(batch, counts)
        columns |= {"start": np.concatenate(starts), "stop": np.concatenate(stops)}
        columns |= {"digest_high": high, "digest_low": low}

        precedence = (
            np.repeat(_rank_by_precedence(batch), counts) << 32 | columns["start"]
        )
        order = np.lexsort((precedence, high))
        first_indices = order[np.searchsorted(high[order], high)]
        is_duplicate = (low == low[first_indices]) & (
            precedence > precedence[first_indices]
        )
        yield pa.record_batch(columns | {"beaten": is_duplicate})


def _rank_by_precedence(batch: pa.RecordBatch) -> np.ndarray:
    """Return each row's dense rank by precedence. Tied rows share a rank."""
    columns = (batch[name].to_pylist() for name in _ROW_PRECEDENCE)
    keys = [
        tuple((value is None, value or 0) for value in row) for row in zip(*columns)
    ]
    rank_by_key = {key: rank for rank, key in enumerate(sorted(set(keys)))}
    return np.array([rank_by_key[key] for key in keys], np.int64)


def _hash_units(
    encoded: bytes, units: DedupUnitConfig
) -> tuple[np.ndarray, np.ndarray, bytes]:
    """Return the start offsets, stop offsets and concatenated 16-byte digests of a text's units."""
    text = encoded.decode(errors="replace")
    code_points = np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32)
    is_space = (code_points == 0x20) | ((code_points >= 0x09) & (code_points <= 0x0D))
    starts, stops = (
        np.flatnonzero(is_space[1:] != is_space[:-1]).astype(np.int32).reshape(-1, 2).T
    )
    words = word_hashes(text.lower().encode())

    line_numbers = np.searchsorted(
        np.flatnonzero(code_points == 0x0A), starts, side="right"
    )
    breaks = (
        np.flatnonzero(np.diff(line_numbers) >= _SEPARATOR_NEWLINES[units.kind]) + 1
    )
    bounds = zip([0, *breaks.tolist()], [*breaks.tolist(), len(words)])
    ranges = {(start, end) for start, end in bounds if end - start >= units.min_words}
    ranges.update(
        (start, start + units.window_words) for start in _window_starts(words, units)
    )

    hashes = words.tobytes()
    digests = b"".join(
        [xxh3_128_digest(hashes[8 * start : 8 * end]) for start, end in ranges]
    )
    range_starts, range_ends = np.array(list(ranges), np.intp).reshape(-1, 2).T
    return starts[range_starts], stops[range_ends - 1], digests


def _window_starts(words: np.ndarray, units: DedupUnitConfig) -> list[int]:
    """Select window starts: each passage's minimum-hash anchor, plus the first and last windows."""
    if units.passage_words is None or len(words) < units.passage_words:
        return []
    last_start = len(words) - units.window_words
    anchors = ngram_hashes(words, _ANCHOR_WORDS)[: last_start + 1]
    candidates = sliding_window_view(
        anchors, units.passage_words - units.window_words + 1
    )
    starts = candidates.argmin(axis=1) + np.arange(len(candidates))
    return [0, *starts[np.append(True, starts[1:] != starts[:-1])].tolist(), last_start]


def _remove_duplicates_in_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        results = map(
            _remove_duplicate_spans,
            batch["text"].to_pylist(),
            batch["removed_spans"].to_pylist(),
        )
        for name, values in zip(("text", "removed_spans"), zip(*results)):
            field_index = batch.schema.get_field_index(name)
            batch = batch.set_column(
                field_index, name, pa.array(values, batch[name].type)
            )
        yield batch


def _remove_duplicate_spans(
    encoded: bytes | None, repeats: list[dict]
) -> tuple[bytes | None, list[dict]]:
    """Return the text with duplicate units removed, and those units merged into spans."""
    if not repeats:
        return encoded, repeats
    text = encoded.decode(errors="replace")
    spans = repeats[:1]
    for unit in repeats[1:]:
        if text[spans[-1]["stop"] : unit["start"]].encode().strip():
            spans.append(unit)
        else:
            spans[-1]["stop"] = max(spans[-1]["stop"], unit["stop"])
    retained_ranges = zip(
        [0, *(span["stop"] for span in spans)],
        [*(span["start"] for span in spans), None],
    )
    return "".join(text[start:stop] for start, stop in retained_ranges).encode(), spans
