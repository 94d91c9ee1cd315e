"""Detect licences by the digest of their normalised text.

Normalisation loosely follows the SPDX matching guidelines: case, punctuation, whitespace, list
numbers, copyright lines and spelling variants are ignored. All other words must match, so a
modified licence is not mistaken for the original. Digests are hash-joined to those of known texts.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidestar.llm.columns import optimization_barrier, row_key, text_or_empty
from tidestar.llm.licence_texts import ALL_RIGHTS_RESERVED, built_in_texts
from tidestar.session import create_small_dataframe
from tidestar.tables.scratch import write_copy

MAX_KNOWN_TEXTS = 1_000_000
"""Row limit for the broadcast lookup table, which has a digest and a name per known text."""

SCOPES = ("text", "paragraph", "line")

# Maps spelling variants to their canonical form, after whitespace and punctuation are removed.
_EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

# Matches a whole copyright line or a leading list number, after any comment markers.
_COPYRIGHT_OR_NUMBER_PATTERN = (
    r"\n[^\p{L}\p{N}\n©(]*+(?:"
    r"(?:copyright[ \t:]*+(?:\(c\)|©|\d{4}|[\[<{])|©|\(c\) *+\d{4})[^\n]*+"
    r"|\(?\d{1,2}[.)](?=\s))"
)


def read_licence_texts(spark: SparkSession, path: str) -> DataFrame:
    """Known texts from files that are named after their licence, such as ``GPL-3.0-only.txt``."""
    licence_name = F.regexp_replace("_metadata.file_name", r"\.(txt|md)$", "")
    files = spark.read.text(path, wholetext=True)
    return files.select(licence_name.alias("licence"), F.col("value").alias("text"))


def built_in_licences(spark: SparkSession) -> DataFrame:
    return create_small_dataframe(
        spark, built_in_texts(), "licence string, text string"
    )


def scan_licences(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Detect the licences in each document.

    Returns ``doc_id``, ``canonical_sha256``, ``licence``, ``scope`` and all matched ``licences``.

    ``known`` has ``licence`` and ``text`` columns and defaults to the built-in licences. Matching
    runs on the full text and on each whole paragraph and line, since notices are usually embedded
    in other content. ``licence`` is the match with the widest ``scope``, with ties broken by name.
    Any licence takes precedence over a bare "All rights reserved" notice.

    ``licence`` and ``scope`` are null when nothing matches, including for null and empty texts.
    Rows are deduplicated by id and text, and a null id is treated like any other. Texts are never
    shuffled or truncated. Empty input produces empty output, and other columns are ignored.
    """
    known = built_in_licences(docs.sparkSession) if known is None else known
    canonical = known.select(
        "licence",
        optimization_barrier(_remove_newlines(_normalize_lines())).alias("unit"),
    )
    digests = (
        canonical.dropna()
        .filter(F.col("unit") != "")
        .select("licence", _digest("unit"))
    )
    digests = write_copy(digests.distinct())
    if digests.row_count > MAX_KNOWN_TEXTS:
        raise ValueError(f"more than {MAX_KNOWN_TEXTS} known texts cannot be broadcast")

    unit_digests = (
        docs.select(*row_key(), optimization_barrier(_normalize_lines()).alias("lines"))
        .select(
            "doc_id",
            "text_hash",
            F.posexplode(_units_by_scope()).alias("scope", "units"),
        )
        .select("doc_id", "text_hash", "scope", F.explode("units").alias("unit"))
        .select("doc_id", "text_hash", "scope", _digest("unit"))
    )
    is_full_text = F.col("scope") == 0
    is_match = F.col("licence").isNotNull()
    precedence = F.struct(F.col("licence") == ALL_RIGHTS_RESERVED, "scope", "licence")
    doc_matches = (
        unit_digests.join(F.broadcast(digests.rows), "digest", "left")
        .filter(is_full_text | is_match)
        .groupBy("doc_id", "text_hash")
        .agg(
            F.max(F.when(is_full_text, F.col("digest"))).alias("canonical_sha256"),
            F.min(F.when(is_match, precedence)).alias("best"),
            F.sort_array(F.collect_set("licence")).alias("licences"),
        )
    )
    scope = F.get(F.lit(list(SCOPES)), F.col("best.scope")).alias("scope")
    return doc_matches.select(
        "doc_id", "canonical_sha256", "best.licence", scope, "licences"
    )


def _normalize_lines() -> Column:
    """Normalise the case and spelling of ``text``, keeping only letters, digits and newlines."""
    text = F.concat(F.lit("\n"), F.lower(text_or_empty()))
    text = F.regexp_replace(text, _COPYRIGHT_OR_NUMBER_PATTERN, "\n")
    text = F.regexp_replace(
        F.replace(text, F.lit("&"), F.lit("and")), r"[^\p{L}\p{N}\n]+", ""
    )
    for spelling, preferred in _EQUIVALENT_SPELLINGS.items():
        text = F.replace(text, F.lit(spelling), F.lit(preferred))
    return text


def _units_by_scope() -> Column:
    lines = F.col("lines")
    paragraphs = F.transform(F.split(lines, "\n\n"), _remove_newlines)
    return F.array(F.array(_remove_newlines(lines)), paragraphs, F.split(lines, "\n"))


def _remove_newlines(lines: Column) -> Column:
    return F.replace(lines, F.lit("\n"))


def _digest(col_name: str) -> Column:
    return F.sha2(col_name, 256).alias("digest")
