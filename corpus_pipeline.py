"""Corpus pipeline: quality filtering, line and near-duplicate deduplication, decontamination and tokenization.

Every stage takes the session, the previous stage's output and the corpus directory. All but the last
preserve the input columns. Null and empty texts are dropped in the first stage; a document whose lines are
all removed later is retained with an empty text. Every stage accepts an empty DataFrame and treats duplicate
rows identically. Each text is processed by a single task, regardless of its length.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.decontamination import drop_contaminated, split_question_and_answer
from riskloom.llm.line_dedup import dedup_lines
from riskloom.llm.near_dedup import drop_near_duplicates
from riskloom.llm.piece_model import PieceModel
from riskloom.llm.quality_rules import apply_quality_rules, learn_quality_rules
from riskloom.llm.queries import encode_and_decode, read_table
from riskloom.sources.folders import join_path, generate_folder_path
from riskloom.sources.outputs import Outputs
from riskloom.sources.stages import digest, compute_fingerprint, load_or_compute_table

log = logging.getLogger(__name__)

REPORT = "report.json"

# An encoded document always includes the BOS and EOS tokens.
_HAS_TEXT_FILTER = "n_tokens > 2"


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass both the fixed quality rules and those learned from the labels table."""
    rules = learn_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    return (
        apply_quality_rules(_pack_row_as_struct(docs), rules)
        .where("kept")
        .select("document.*")
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines across documents, keeping each in its first document, and recompute ``n_chars``."""
    document = F.col("document").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        document = document.withField("n_chars", F.length("text").cast("long"))
    return (
        dedup_lines(_pack_row_as_struct(docs))
        .select(document.alias("document"))
        .select("document.*")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (similarity threshold 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that contain an item from the benchmark table."""
    return drop_contaminated(
        docs, split_question_and_answer(read_table(spark, sf_dir, "benchmark"))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids and byte offsets, with SHA-256 hashes of the ids and the decoded text."""
    encoded = encode_and_decode(docs, PieceModel.load())
    return encoded.select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "ids", "starts", "ends"
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("piece_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each result to Parquet.

    Results go to ``output_dir``, by default a new shared directory. A rerun on the same directory skips completed
    stages unless an input file has changed. ``REPORT`` counts the documents removed per stage and those left empty.
    """
    outputs = Outputs(spark, output_dir or generate_folder_path(spark, "corpus"))
    docs = read_table(spark, sf_dir, "documents")
    cache_key = compute_fingerprint(
        spark,
        (
            join_path(sf_dir, f"{table}.parquet")
            for table in ("documents", "labels", "benchmark")
        ),
    )
    removed_counts, n_remaining = {}, docs.count()
    for name, stage in STAGES:
        cache_key = digest(cache_key, name)
        docs = load_or_compute_table(
            outputs.subfolder(name), cache_key, partial(stage, spark, docs, sf_dir)
        )
        removed_counts[name] = n_remaining - docs.count()
        n_remaining -= removed_counts[name]
    report = {
        "removed": removed_counts,
        "encoded": n_remaining,
        "emptied": n_remaining - filter_trainable_documents(docs).count(),
    }
    log.info("corpus: %s", report)
    outputs.write_document(REPORT, report)
    return docs


def filter_trainable_documents(encoded: DataFrame) -> DataFrame:
    """Drop the documents with no remaining text from the output of ``run``."""
    return encoded.where(_HAS_TEXT_FILTER)


def _pack_row_as_struct(docs: DataFrame) -> DataFrame:
    """Select the id, the text and the full row as a struct, so stage outputs cannot overwrite input columns."""
    return docs.select("doc_id", "text", F.struct("*").alias("document"))
