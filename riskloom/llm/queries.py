"""Predefined report queries that run the text operators on a corpus directory.

The directory contains the Parquet tables ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality), ``benchmark`` (item_id, text) and ``pages`` (page_id, url, html). Texts and token ids are reported
as SHA-256 digests to make runs easy to compare; the operators themselves return the full values.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.decontamination import flag_contaminated, split_question_and_answer
from riskloom.llm.html_extraction import (
    extract_main_text,
    build_layout_examples,
    train_extractor,
)
from riskloom.llm.licenses import scan_licenses, train_license_classifier
from riskloom.llm.line_dedup import dedup_lines
from riskloom.llm.near_dedup import SimilarityConfig, near_duplicate_groups
from riskloom.llm.piece_encoding import OUTPUT_TYPES, encode_pieces
from riskloom.llm.piece_model import PieceModel
from riskloom.llm.quality_classifier import score_quality, train_quality_classifier
from riskloom.llm.quality_rules import apply_quality_rules, learn_quality_rules
from riskloom.llm.substring_dedup import remove_repeated_passages
from riskloom.llm.token_counts import count_tokens
from riskloom.llm.token_files import write_texts
from riskloom.sources.folders import join_path, generate_folder_path

HOLDOUT_FILTER = "crc32(cast(doc_id AS string)) % 5 = 0"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's confirmed license families and the supporting notices."""
    docs = read_table(spark, data_dir, "documents")
    return scan_licenses(docs, train_license_classifier(docs)).select(
        "doc_id", "license", "licenses", "notices"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines against earlier documents, and return line counts and a digest of each remaining text."""
    deduplicated = dedup_lines(read_table(spark, data_dir, "documents"))
    return deduplicated.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(text, 256) AS kept_sha256"
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and the results of the fixed and learned quality rules."""
    docs = read_table(spark, data_dir, "documents")
    evaluated = apply_quality_rules(
        docs, learn_quality_rules(docs, read_table(spark, data_dir, "labels"))
    )
    stat_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluated.select("doc_id", *stat_cols, "base_failed", "kept", "rejected_by")


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score from a model trained without the 20% holdout set."""
    docs = read_table(spark, data_dir, "documents")
    model = train_quality_classifier(
        docs, read_table(spark, data_dir, "labels").where(f"NOT ({HOLDOUT_FILTER})")
    )
    scored = score_quality(docs, model, threshold=0.3)
    return scored.selectExpr(
        "doc_id", f"{HOLDOUT_FILTER} AS held_out", "score", "predicted"
    )


def token_counts(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's token count under the unigram model."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"),
        PieceModel.load(model_path).as_unigram(),
    )
    return counts.select("doc_id", "n_tokens")


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each HTML page."""
    extracted = extract_main_text(
        read_table(spark, data_dir, "pages"),
        train_extractor(build_layout_examples(spark)),
    )
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents, and return word counts and a digest of each remaining text."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(kept_text, 256) AS kept_sha256"
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using a 0.85 similarity threshold on three-word shingles."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=3, similarity=0.85),
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents contaminated with benchmark data, and report the matching items."""
    items = split_question_and_answer(read_table(spark, data_dir, "benchmark"))
    return flag_contaminated(read_table(spark, data_dir, "documents"), items)


def piece_encoding(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of the token ids and the decoded text."""
    encoded = encode_and_decode(
        read_table(spark, data_dir, "documents"), PieceModel.load(model_path)
    )
    return encoded.selectExpr(
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
        "array_max(ends) AS n_source_bytes",
    )


def token_export(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Write the corpus as token files to the shared directory, and return each document's offset and checksum."""
    token_files = write_texts(
        read_table(spark, data_dir, "documents"),
        generate_folder_path(spark, "tokens"),
        tokenizer_path,
    )
    return token_files.documents(packed=True).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def encode_and_decode(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add all encoder output columns, plus ``n_tokens`` and digests of the packed ids and the decoded text."""
    return encode_pieces(docs, model, outputs=list(OUTPUT_TYPES)).withColumns(
        {
            "n_tokens": F.size("ids").cast("long"),
            "ids_sha256": F.sha2("packed_ids", 256),
            "decoded_sha256": F.sha2("decoded", 256),
        }
    )
