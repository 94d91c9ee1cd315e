"""Corpus preprocessing pipeline: filter, deduplicate, mix and tokenize raw documents.

Each stage is a function of ``(spark, docs, sf_dir)``. Its output is written to shared storage and
read back by the next stage, so an executor failure recomputes at most one stage. Every stage except
the last returns the ``documents`` schema and drops any extra columns. Empty input produces empty
output. See each stage's operator for how it handles nulls, ties and duplicate rows.
"""

import argparse
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidestar.llm.columns import WHITESPACE_CHARS, text_or_empty
from tidestar.llm.jobs import default_tokenizer, default_weights
from tidestar.llm.line_dedup import dedup_lines
from tidestar.llm.mixing import repetition_rates, replicate
from tidestar.llm.near_dedup import drop_near_duplicates
from tidestar.llm.quality_rules import apply_quality_rules, learn_quality_rules
from tidestar.session import build_session
from tidestar.sources.files import read_parquet
from tidestar.tables.folders import Folder, OwnedFolder
from tidestar.tables.scratch import write_copy

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed or learned quality rules, including null or empty ones."""
    rules = learn_quality_rules(docs, read_parquet(spark, sf_dir, "labels"))
    return apply_quality_rules(docs, rules).filter("kept").select(*DOCUMENT_COLUMNS)


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many documents. Drop a document only if this makes it blank."""
    deduped_df = dedup_lines(docs.select(*DOCUMENT_COLUMNS))
    is_changed = F.col("n_dropped") > 0
    return (
        deduped_df.filter(~is_changed | F.col("text").rlike(f"[^{WHITESPACE_CHARS}]"))
        .withColumn(
            "n_chars", F.when(is_changed, F.length("text")).otherwise(F.col("n_chars"))
        )
        .select(*DOCUMENT_COLUMNS)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster (5-word shingles, Jaccard >= 0.8)."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS), width=5)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target proportion and shuffle. Replicated rows share an ID."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    return replicate(docs, repetition_rates(docs, default_weights())).select(
        *DOCUMENT_COLUMNS
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``. ``round_trip`` is true if they decode to the input."""
    docs = docs.select(
        *DOCUMENT_COLUMNS, F.sha2(text_or_empty(), 256).alias("text_sha256")
    )
    encoded_df = default_tokenizer(spark).encode(docs, decoded=True)
    round_trip = F.sha2("decoded", 256) == F.col("text_sha256")
    return encoded_df.withColumn("round_trip", round_trip).drop("decoded")


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_common_lines),
    ("near_dedup", remove_near_duplicates),
    ("mix_sources", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, deleting each stage's output once the next is written."""
    docs = read_parquet(spark, sf_dir, "documents")
    previous_output = None
    for _, stage in STAGES:
        stage_output = write_copy(stage(spark, docs, sf_dir))
        if previous_output:
            previous_output.folder.remove()
        docs = stage_output.rows
        previous_output = stage_output
    return docs


def run_with_checkpoints(spark: SparkSession, sf_dir: str, work_dir: str) -> DataFrame:
    """Like ``run``, but checkpoint each stage in ``work_dir`` and skip completed stages on restart.

    A stage is complete once its manifest ``<stage>.json`` exists. The manifest records the input
    path, output path and output row count. Raises ``ValueError`` if it records a different input.
    """
    work_folder = Folder(spark, work_dir)
    input_path = Folder(spark, sf_dir).path
    docs = read_parquet(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not work_folder.has(f"{name}.json"):
            output_path = OwnedFolder(spark, work_folder.path, name).path
            stage(spark, docs, sf_dir).write.parquet(output_path)
            new_manifest = {
                "input": input_path,
                "output": output_path,
                "rows": spark.read.parquet(output_path).count(),
            }
            work_folder.create_text(f"{name}.json", json.dumps(new_manifest))
        manifest = json.loads(work_folder.read_text(f"{name}.json"))
        if manifest["input"] != input_path:
            raise ValueError(
                f"{name} in {work_folder.path} was made from {manifest['input']}"
            )
        input_path = manifest["output"]
        docs = spark.read.parquet(input_path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir", help="holds documents.parquet and labels.parquet")
    parser.add_argument("output", help="a new folder for the token ids, as Parquet")
    parser.add_argument(
        "--work-dir", help="keeps each stage's result, so that a rerun resumes"
    )
    given = parser.parse_args()
    if given.work_dir:
        tokens = run_with_checkpoints(build_session(), given.data_dir, given.work_dir)
    else:
        tokens = run(build_session(), given.data_dir)
    tokens.write.parquet(given.output)
