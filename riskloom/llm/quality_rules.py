"""Interpretable quality filters: two fixed rules, followed by a decision list learned from labelled text statistics."""

import logging
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import (
    SortedHashes,
    span_coverage_mask,
    distinct,
    segment_unique,
    get_list_offsets,
    offsets_to_parent_indices,
    segment_sums,
)
from riskloom.llm.batches import (
    Columns,
    sample_labelled_documents,
    sanitize_text,
    with_kernel_columns,
)
from riskloom.llm.decision_list import DecisionList
from riskloom.llm.words import WHITE_SPACE, Words, hash_spans, to_utf8_buffers

log = logging.getLogger(__name__)

MAX_EXAMPLES = 20_000
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

# Byte values counted for each column. Every UTF-8 code point has exactly one byte outside 0x80 to 0xBF.
_BYTE_COUNTS = {
    "word_chars": bytes(
        byte for byte in range(256) if byte >> 6 != 2 and chr(byte) not in WHITE_SPACE
    ),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_punctuation": string.punctuation.encode(),
}
_BYTE_CLASSES = np.array(
    [
        [byte in byte_class for byte_class in _BYTE_COUNTS.values()]
        for byte in range(256)
    ],
    float,
)

COUNT_COLUMNS = ("n_words", *_BYTE_COUNTS, "n_lines", "n_dup_lines", "n_repeat_words")

# Features available to learned rules in addition to ``n_words``, as (numerator, denominator) columns.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "words_per_line": ("n_words", "n_lines"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
}


def text_statistics(docs: DataFrame) -> DataFrame:
    """Add the ``COUNT_COLUMNS`` for each full text. Words are delimited by ASCII whitespace.

    ``word_chars`` counts code points in words, ``n_lines`` counts non-blank lines, and ``n_dup_lines`` counts those
    that duplicate an earlier line. ``n_repeat_words`` counts words covered by an 8-gram that occurs more than once.
    """
    return with_kernel_columns(
        docs,
        _compute_text_counts,
        ", ".join(f"{name} long" for name in COUNT_COLUMNS),
        sanitize_text(),
    )


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = MAX_EXAMPLES,
) -> DecisionList:
    """Learn rules that reject label 0 from up to ``max_examples`` labelled documents, sampled by hash.

    Examples that fail the fixed rules are excluded, since the decision list is never applied to them. Null labels
    are ignored. Unless both classes are present, the list is empty and rejects nothing.
    """
    examples = text_statistics(
        sample_labelled_documents(docs, labels, label_col, max_examples)
    ).where(~_fails_fixed_rules())
    feature_cols = (column.alias(name) for name, column in _feature_columns().items())
    sample = (
        examples.select("doc_id", "label", *feature_cols).toArrow().sort_by("doc_id")
    )
    rules = DecisionList.learn(
        {name: sample[name].to_numpy() for name in _feature_columns()},
        sample["label"].to_numpy() == 0,
    )
    for rule in rules.rules:
        log.info("reject if %s (%d right, %d wrong)", rule, rule.hits, rule.errors)
    return rules


def apply_quality_rules(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Add the text statistics, ``base_failed``, ``rejected_by`` (the first matching learned rule) and ``kept``.

    The fixed rules reject texts with fewer than 20 words, or with more than 30% of their words in repeated n-grams.

    A null or empty text has no words and is rejected. Rows are evaluated independently, so document ids may be null
    or duplicated. A very long text is evaluated in full by one task, which sorts one hash per word in memory.
    Existing output columns are overwritten and other columns are preserved. Empty input returns an empty DataFrame.
    """
    result_cols = {
        "base_failed": _fails_fixed_rules(),
        "rejected_by": F.when(
            ~_fails_fixed_rules(), rules.first_match(_feature_columns())
        ),
    }
    evaluated = text_statistics(docs).withColumns(result_cols)
    return evaluated.withColumn(
        "kept", F.expr("NOT base_failed AND rejected_by IS NULL")
    )


def _fails_fixed_rules() -> Column:
    return F.expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )


def _feature_columns() -> dict[str, Column]:
    ratios = {
        name: F.expr(f"{numerator} / greatest({denominator}, 1)")
        for name, (numerator, denominator) in RATIOS.items()
    }
    return {**ratios, "n_words": F.col("n_words")}


def _compute_text_counts(batch: pa.RecordBatch) -> Columns:
    words = Words.split(batch["text"])
    frequencies = [
        np.bincount(text, minlength=256)
        for text in np.split(words.data, words.byte_bounds[1:-1])
    ]
    byte_counts = dict(
        zip(
            _BYTE_COUNTS,
            (np.array(frequencies) @ _BYTE_CLASSES).astype(np.int64).T,
            strict=True,
        )
    )
    return {
        "n_words": words.counts,
        **byte_counts,
        **_count_lines(batch["text"]),
        "n_repeat_words": _count_repeats(words),
    }


def _count_lines(texts: pa.Array) -> Columns:
    lines = pc.split_pattern(texts, "\n")
    data, byte_offsets = to_utf8_buffers(lines.flatten())
    non_blank = np.flatnonzero(
        pc.binary_length(pc.ascii_ltrim(lines.flatten(), WHITE_SPACE))
    )
    offsets = np.searchsorted(non_blank, get_list_offsets(lines))
    _, distinct_offsets = segment_unique(
        hash_spans(data, byte_offsets[non_blank], byte_offsets[non_blank + 1]), offsets
    )
    return {
        "n_lines": np.diff(offsets),
        "n_dup_lines": np.diff(offsets - distinct_offsets),
    }


def _count_repeats(words: Words) -> np.ndarray:
    starts = words.ngram_starts(REPEAT_WINDOW)
    ngram_hashes = (
        words.ngrams(REPEAT_WINDOW)
        + offsets_to_parent_indices(words.bounds).view(np.uint64)
    )[starts]
    sorted_hashes = np.sort(ngram_hashes)
    repeated, _ = SortedHashes(
        distinct(sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]])
    ).find(ngram_hashes)
    return segment_sums(
        span_coverage_mask(
            len(words), starts[repeated], starts[repeated] + REPEAT_WINDOW
        ),
        words.bounds,
    )
