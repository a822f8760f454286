"""Detect benchmark contamination in training documents with BM25 retrieval and question/answer overlap checks.

Benchmark items are indexed by word n-grams, ignoring case and punctuation. Each document passage is used as a
query, and block-max WAND retrieves all items that score above their threshold. The initial upper-bound check,
which tests whether the query's terms can reach the threshold at all, is vectorized over a batch of passages
and prunes almost all queries.

Documents are never shuffled, and the corpus is scanned once. The index is sent to the executors in shards of
bounded size. With multiple shards, the corpus scan acts as a prefilter: it runs the upper-bound check against a
fixed-size table of term impact bounds across all shards, and each shard processes only the documents that pass.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    span_coverage_mask,
    distinct,
    get_list_offsets,
    find_run_offsets,
    segment_sums,
)
from riskloom.llm.batches import (
    Columns,
    flat_map_batches,
    id_and_text_columns,
    sanitize_text,
    with_kernel_columns,
)
from riskloom.llm.block_max import InvertedIndex
from riskloom.llm.tables import without
from riskloom.llm.words import Words
from riskloom.operators.tables import union_all
from riskloom.sources.checkpoints import checkpoint, checkpoint_with_metrics

TERMS_PER_SHARD = 1_000_000

# The prefilter stores one byte per slot: a term's impact in units of threshold / _PREFILTER_STEPS, rounded up.
PREFILTER_SLOTS = 1 << 24
_PREFILTER_STEPS = 127

# Standard BM25 parameters for term frequency saturation and length normalization.
K1, B = 1.2, 0.75

_EVIDENCE_COLUMNS = (
    "item_id",
    "bm25",
    "question_overlap",
    "answer_overlap",
    "longest_run",
)
_MATCH_SCHEMA = "doc_id long, item_id long, bm25 double, question_overlap double, answer_overlap double, longest_run int"


@dataclass(frozen=True)
class MatchConfig:
    """Settings that determine whether a passage leaks a benchmark item.

    Terms are n-grams of ``term_words`` words. Passages are windows of ``passage_words`` words with 50% overlap.
    An item is retrieved when a passage reaches ``min_score_share`` of the score for ``long_run`` of its words.

    The overlap of a question or answer is the fraction of its words covered by terms found in or near the passage.
    A leak is confirmed if both parts reach ``min_overlap``, if one does with at least ``min_words`` matched words,
    or if ``long_run`` consecutive words of the item match. A part with no words never counts as evidence.
    An answer shorter than one term also matches if it follows the question within ``answer_gap`` words.
    """

    term_words: int = 3
    passage_words: int = 128
    min_score_share: float = 0.4
    min_overlap: float = 0.7
    min_words: int = 10
    long_run: int = 13
    answer_gap: int = 8


def split_question_and_answer(items_df: DataFrame) -> DataFrame:
    """Split each item's ``text`` into ``question`` and ``answer`` columns.

    The answer is the text after the last question mark, falling back to the last third of the words.
    """
    return items_df.select(
        "item_id",
        F.regexp_extract_all(sanitize_text(), F.lit(r"\S+"), 0).alias("words"),
    ).selectExpr(
        "item_id",
        "array_position(reverse(transform(words, word -> endswith(word, '?'))), true) AS mark",
        "int(if(mark > 0, size(words) - mark + 1, ceil(size(words) * 2 / 3))) AS asked",
        "array_join(slice(words, 1, asked), ' ') AS question",
        "array_join(slice(words, asked + 1, size(words)), ' ') AS answer",
    )[
        ["item_id", "question", "answer"]
    ]


def find_leaks(
    docs_df: DataFrame,
    items_df: DataFrame,
    config: MatchConfig = MatchConfig(),
    terms_per_shard: int = TERMS_PER_SHARD,
) -> DataFrame:
    """Return one row of match evidence per document and leaked item ``(item_id, question, answer)``.

    The evidence describes the best confirmed passage: its ``bm25`` score, ``question_overlap`` and
    ``answer_overlap`` (null for a part with no words), and the ``longest_run`` of matched item words.

    Null texts, questions and answers are treated as empty. Texts or items shorter than one term never match, nor
    do rows with a null ``doc_id``. Items are deduplicated; duplicate documents produce duplicate rows. Extra
    columns are ignored, and the result is empty if either input is empty. Each text is scanned in full by a
    single task, using time and memory linear in its length.
    """
    terms_df, metrics = checkpoint_with_metrics(
        _item_terms(items_df, config.term_words), n_terms="sum(size(terms))"
    )
    n_terms = metrics["n_terms"] or 1
    postings_df = checkpoint(
        _build_postings(terms_df, metrics["n"], n_terms / max(metrics["n"], 1), config)
    )
    texts_df = docs_df.select(*id_and_text_columns()).where("doc_id IS NOT NULL")
    n_shards = math.ceil(n_terms / terms_per_shard)
    leak_dfs = []
    if n_shards > 1:
        texts_df = checkpoint(
            _prefilter_texts(
                texts_df, postings_df, min(64 * n_terms, PREFILTER_SLOTS), config
            )
        )
    for shard in range(n_shards):
        in_shard = F.pmod(F.xxhash64("item"), F.lit(n_shards)) == shard
        scanner = _LeakScanner(
            terms_df.where(in_shard).toArrow().sort_by("item"),
            postings_df.where(in_shard).toArrow(),
            config,
        )
        leak_dfs.append(checkpoint(flat_map_batches(texts_df, scanner, _MATCH_SCHEMA)))
    return union_all(leak_dfs)


def flag_contaminated(
    docs_df: DataFrame, items_df: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the sorted ``leaks`` from ``find_leaks`` for each row."""
    evidence = F.sort_array(F.collect_set(F.struct(*_EVIDENCE_COLUMNS))).alias("leaks")
    leaks_df = find_leaks(docs_df, items_df, config).groupBy("doc_id").agg(evidence)
    return (
        docs_df.select("doc_id")
        .join(leaks_df, "doc_id", "left")
        .selectExpr("doc_id", "coalesce(leaks, array()) AS leaks")
        .selectExpr(
            "doc_id",
            "size(leaks) > 0 AS contaminated",
            "size(leaks) AS n_items",
            "leaks",
        )
    )


def drop_contaminated(
    docs_df: DataFrame, items_df: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop documents that leak any benchmark item, preserving all columns."""
    return without(docs_df, find_leaks(docs_df, items_df, config))


def _item_terms(items_df: DataFrame, term_words: int) -> DataFrame:
    """Return each distinct item's ``item`` key, ordered ``terms``, ``question_words`` and any ``short_answer``."""

    def extract_terms(batch: pa.RecordBatch) -> Columns:
        words = Words.folded(batch["text"])
        hashes = words.ngrams(term_words)[words.ngram_starts(term_words)].view(np.int64)
        term_lists = to_list_array(
            hashes, sizes_to_offsets(words.ngram_counts(term_words))
        )
        word_lists = to_list_array(words.hashes.view(np.int64), words.bounds)
        return {
            "terms": term_lists,
            "words": word_lists,
            "question_words": Words.folded(batch["question"]).counts,
        }

    text_cols = (sanitize_text(name).alias(name) for name in ("question", "answer"))
    distinct_df = items_df.select(F.col("item_id").cast("long"), *text_cols).distinct()
    full_text = F.concat_ws(" ", "question", "answer").alias("text")
    answer_expr = "slice(words, question_words + 1, size(words))"
    short_answer_expr = f"if(size(words) - question_words < {term_words}, {answer_expr}, array()) AS short_answer"
    return (
        with_kernel_columns(
            distinct_df,
            extract_terms,
            "terms array<long>, words array<long>, question_words int",
            full_text,
            "question",
        )
        .where("size(terms) > 0")
        .selectExpr(
            "xxhash64(item_id, question, answer) AS item",
            "item_id",
            "terms",
            "question_words",
            short_answer_expr,
        )
    )


def _build_postings(
    terms_df: DataFrame, n_items: int, mean_length: float, config: MatchConfig
) -> DataFrame:
    """Build ``(term, item, bm25, threshold)`` postings with the term's score and the item's retrieval threshold."""
    term_freq_df = terms_df.selectExpr(
        "item", "size(terms) AS length", "explode(terms) AS term"
    )
    term_freq_df = term_freq_df.groupBy("term", "item", "length").agg(
        F.count("*").alias("tf")
    )
    doc_freq_df = term_freq_df.groupBy("term").agg(F.count("*").alias("df"))
    idf = F.log1p((n_items - F.col("df") + 0.5) / (F.col("df") + 0.5))
    bm25 = (
        idf
        * F.col("tf")
        * (K1 + 1)
        / (F.col("tf") + K1 * (1 - B + B * F.col("length") / mean_length))
    )
    run_fraction = F.least(
        F.lit(1.0), (config.long_run - config.term_words + 1) / F.col("length")
    )
    threshold = (
        config.min_score_share
        * run_fraction
        * F.sum("bm25").over(Window.partitionBy("item"))
    )
    scored_df = term_freq_df.join(doc_freq_df, "term").withColumn("bm25", bm25)
    return scored_df.select("term", "item", "bm25", threshold.alias("threshold"))


def _prefilter_texts(
    texts_df: DataFrame, postings_df: DataFrame, n_slots: int, config: MatchConfig
) -> DataFrame:
    """Keep texts with a passage that could retrieve an item. Hash collisions can only cause false positives."""
    quantized_impact = F.least(
        F.ceil(F.max(F.col("bm25") / F.col("threshold")) * _PREFILTER_STEPS),
        F.lit(_PREFILTER_STEPS),
    )
    slots_df = postings_df.groupBy(F.pmod("term", n_slots).cast("int")).agg(
        quantized_impact.cast("byte")
    )
    slots, max_impacts = (column.to_numpy() for column in slots_df.toArrow().columns)
    upper_bounds = np.zeros(n_slots, np.int8)
    upper_bounds[slots] = max_impacts

    def filter_batch(batch: pa.RecordBatch) -> Columns:
        words = Words.folded(batch["text"])
        impacts = upper_bounds[words.ngrams(config.term_words).view(np.int64) % n_slots]
        positions = np.flatnonzero(impacts)
        passages, term_positions = _distinct_passage_values(
            words, positions, positions, config.passage_words // 2
        )
        query_offsets = find_run_offsets(passages)
        candidates = passages[query_offsets[:-1]][
            segment_sums(impacts[term_positions], query_offsets) >= _PREFILTER_STEPS
        ]
        return batch.take(distinct(words.text_of(candidates)))

    return flat_map_batches(texts_df, filter_batch, "doc_id long, text string")


def _distinct_passage_values(
    words: Words, positions: np.ndarray, values: np.ndarray, stride: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign values to passages by position and return the sorted, distinct ``(passage, value)`` pairs.

    A passage is identified by the offset of its first word. Passages overlap, so each position belongs to both
    the most recently started passage and the previous one.
    """
    text_starts = words.bounds[words.text_of(positions)]
    latest_starts = positions - (positions - text_starts) % stride
    passage_starts = np.concatenate(
        [latest_starts, np.maximum(latest_starts - stride, text_starts)]
    )
    return np.divmod(distinct((passage_starts << 32) + np.tile(values, 2)), 1 << 32)


class _LeakScanner:
    """Batch kernel that matches documents against one index shard and returns confirmed leaks."""

    def __init__(self, items: pa.Table, postings: pa.Table, config: MatchConfig):
        item_indices = np.searchsorted(
            items["item"].to_numpy(), postings["item"].to_numpy()
        )
        self._thresholds = np.zeros(items.num_rows)
        self._thresholds[item_indices] = postings["threshold"].to_numpy()
        # Normalize impacts by each item's threshold so that a single search threshold applies to all items.
        impacts = postings["bm25"].to_numpy() / self._thresholds[item_indices]
        self._index = InvertedIndex(
            postings["term"].to_numpy().view(np.uint64), item_indices, impacts
        )
        terms = items["terms"].combine_chunks()
        _, self._item_terms = self._index.terms.find(
            terms.flatten().to_numpy().view(np.uint64)
        )
        self._item_bounds = get_list_offsets(terms)
        self._item_ids = items["item_id"].to_pylist()
        self._question_words = items["question_words"].to_numpy()
        self._matching = config
        self._short_answers = items["short_answer"].to_pylist()

    def __call__(self, batch: pa.RecordBatch) -> Columns:
        words = Words.folded(batch["text"])
        stride = self._matching.passage_words // 2
        positions, term_ids = self._index.terms.find(
            words.ngrams(self._matching.term_words)
        )
        in_bounds = (
            positions + self._matching.term_words
            <= words.bounds[words.text_of(positions) + 1]
        )
        positions = positions[in_bounds]
        term_ids = term_ids[in_bounds]

        passages, terms = _distinct_passage_values(words, positions, term_ids, stride)
        query_offsets = find_run_offsets(passages)
        candidates = np.flatnonzero(
            segment_sums(self._index.ceilings[terms], query_offsets, np.float64) >= 1
        )

        best_leaks: dict[tuple[int, int], tuple] = {}
        for query in candidates:
            start = passages[query_offsets[query]]
            row = words.text_of(start)
            for item, score in self._index.search(
                terms[query_offsets[query] : query_offsets[query + 1]].tolist(), 1.0
            ):
                item_terms = self._item_terms[
                    self._item_bounds[item] : self._item_bounds[item + 1]
                ]
                context_bounds = np.clip(
                    [start - len(item_terms), start + 2 * stride + len(item_terms)],
                    *words.bounds[row : row + 2],
                )
                context = slice(*np.searchsorted(positions, context_bounds))
                term_starts = positions[context][np.isin(term_ids[context], item_terms)]
                short_answer_found = self._is_answered(
                    item, words, term_starts, words.bounds[row + 1]
                )
                if evidence := self._confirm(
                    np.isin(item_terms, term_ids[context]),
                    self._question_words[item],
                    short_answer_found,
                ):
                    leak = (
                        self._item_ids[item],
                        score * self._thresholds[item],
                        *evidence,
                    )
                    best_leaks[row, item] = max(best_leaks.get((row, item), leak), leak)
        columns = {
            name: [leak[i] for leak in best_leaks.values()]
            for i, name in enumerate(_EVIDENCE_COLUMNS)
        }
        return {
            "doc_id": batch["doc_id"].to_numpy()[[row for row, _ in best_leaks]],
            **columns,
        }

    def _is_answered(
        self, item: int, words: Words, term_starts: np.ndarray, text_end: int
    ) -> bool:
        """Check whether the item's short answer occurs within ``answer_gap`` words after a run of its terms."""
        config = self._matching
        answer = self._short_answers[item]
        if not answer:
            return False
        for end in np.setdiff1d(term_starts, term_starts - 1) + config.term_words:
            window = (
                words.hashes[end : min(end + config.answer_gap + len(answer), text_end)]
                .view(np.int64)
                .tolist()
            )
            if any(
                window[gap : gap + len(answer)] == answer for gap in range(len(window))
            ):
                return True
        return False

    def _confirm(
        self, term_mask: np.ndarray, question_words: int, short_answer_found: bool
    ) -> tuple[float | None, float | None, int] | None:
        """Return question overlap, answer overlap and longest run if the matched terms confirm a leak, else None."""
        config = self._matching
        term_starts = np.flatnonzero(term_mask)
        word_mask = span_coverage_mask(
            len(term_mask) + config.term_words - 1,
            term_starts,
            term_starts + config.term_words,
        )
        word_mask[question_words:] |= short_answer_found
        parts = np.split(word_mask, [question_words])
        longest_run = (
            max(
                end - start
                for start, end in pairwise(find_run_offsets(term_mask))
                if term_mask[start]
            )
            + config.term_words
            - 1
        )
        leaked = [
            part for part in parts if len(part) and part.mean() >= config.min_overlap
        ]
        if (
            len(leaked) == 2
            or any(part.sum() >= config.min_words for part in leaked)
            or longest_run >= config.long_run
        ):
            return *(float(part.mean()) if len(part) else None for part in parts), int(
                longest_run
            )
        return None
