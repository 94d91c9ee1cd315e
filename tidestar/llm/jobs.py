"""Job entry points that run each corpus operator with production settings.

Each job takes ``(spark, data_dir)``. The directory contains the Parquet tables ``documents``
(doc_id, text, source), ``labels`` (doc_id, quality), ``pages`` (page_id, url) and ``embeddings``
(vec_id, embedding). If a job has a plain SQL equivalent, it is in ``sql/`` under the job's name.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidestar.llm.byte_bpe import ByteBpe
from tidestar.llm.columns import text_or_empty
from tidestar.llm.licences import scan_licences
from tidestar.llm.line_dedup import dedup_lines
from tidestar.llm.mixing import (
    named_weights,
    repetition_rates,
    replicate,
    tempered_weights,
)
from tidestar.llm.near_dedup import near_duplicates
from tidestar.llm.neighbours import nearest_neighbours
from tidestar.llm.passage_dedup import dedup_passages
from tidestar.llm.quality_rules import apply_quality_rules, learn_quality_rules
from tidestar.llm.sharding import assign_shards
from tidestar.llm.text_statistics import COUNT_COLUMNS
from tidestar.llm.url_filter import ALLOW, BLOCK, UrlRule, apply_url_rules
from tidestar.sources.files import read_parquet
from tidestar.tables.scratch import temporary_copy

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
SOURCE_EMPHASIS = {"src1": 3.0, "src2": 2.0, "src3": 0.5}
N_SHARDS = 40
ROW_OVERHEAD_BYTES = 16


def default_tokenizer(spark: SparkSession, folder: str | None = None) -> ByteBpe:
    """Load the multilingual BPE tokenizer from ``folder``, defaulting to ``$TOKENIZER_DIR``."""
    return ByteBpe.from_file(
        spark, Path(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def default_weights() -> Column:
    """Weight each source by sqrt(size), which upsamples small ones, times ``SOURCE_EMPHASIS``."""
    return tempered_weights(0.5) * named_weights(SOURCE_EMPHASIS, others=1.0)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page according to the longest rule that matches its URL."""
    classified = apply_url_rules(read_parquet(spark, data_dir, "pages"), URL_RULES)
    return classified.select("page_id", "host", "path", "rule", "verdict")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample and shuffle the corpus to the target source proportions, preserving its size."""
    docs = read_parquet(spark, data_dir, "documents")
    return replicate(docs, repetition_rates(docs, default_weights()))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded bytes."""
    docs = read_parquet(spark, data_dir, "documents").select("doc_id", "text")
    encoded = default_tokenizer(spark).encode(docs, packed=True, decoded=True)
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate long lines found in five or more documents, keeping them only in the last."""
    deduped = dedup_lines(read_parquet(spark, data_dir, "documents"))
    kept_sha256 = F.sha2(text_or_empty(), 256).alias("kept_sha256")
    return deduped.select("doc_id", "n_lines", "n_dropped", kept_sha256)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 20th vector, find its top 20 neighbours by inner product among all vectors."""
    vectors = read_parquet(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 20 == 0), k=20)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose word bigrams have a Jaccard similarity of at least 80%."""
    components = near_duplicates(read_parquet(spark, data_dir, "documents"), width=2)
    return components.select("doc_id", "n_shingles", "component_id", "kept")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate long lines and passages, keeping each only in the first document containing it."""
    return dedup_passages(
        read_parquet(spark, data_dir, "documents").select("doc_id", "text")
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards balanced by byte size, co-locating identical texts."""
    text = text_or_empty()
    doc_metadata = read_parquet(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.unhex(F.md5(text)).alias("digest"),
    )
    size = F.col("size")
    digest = F.col("digest")
    order = ["doc_id", "digest"]
    with temporary_copy(doc_metadata) as docs:
        sharded = assign_shards(
            docs.rows, N_SHARDS, size=size, group=digest, order=order
        )
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licence from its full licence text or an embedded notice."""
    return scan_licences(read_parquet(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn quality rules from the labelled documents and apply them to all documents."""
    docs = read_parquet(spark, data_dir, "documents")
    rules = learn_quality_rules(docs, read_parquet(spark, data_dir, "labels"))
    return apply_quality_rules(docs, rules).select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "rule"
    )
