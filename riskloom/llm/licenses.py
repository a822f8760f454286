"""Licence detection: a paragraph classifier predicts the family, and template matching confirms it.

The classifier is a multinomial logistic regression on binary word n-gram features, with an ``unknown``
class for text that grants no known licence. Its probabilities are calibrated by fitting a temperature and
a bias for that class on held-out examples.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import pairwise, product
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.sql import literal
from riskloom.llm.arrays import (
    SortedHashes,
    to_list_array,
    distinct,
    offsets_to_parent_indices,
    segment_sums,
)
from riskloom.llm.batches import (
    Columns,
    sample_by_hash,
    sanitize_text,
    with_kernel_columns,
)
from riskloom.llm.learning import minimize_with_adam, softmax
from riskloom.llm.license_notices import (
    LICENSE_NAMES,
    NEGATIONS,
    RIGHTS_RESERVED_FAMILIES,
    UNKNOWN,
    generate_seed_paragraphs,
    build_notice_templates,
)
from riskloom.llm.words import Words, from_utf8_buffers, to_utf8_buffers

FAMILIES = (UNKNOWN, *LICENSE_NAMES)

BACKGROUND_DOCUMENTS = 400
BACKGROUND_PARAGRAPHS = 2_000
BACKGROUND_CHARS = 2_000

_NGRAMS = (1, 2)
_REGULARIZATION = 2e-5
_PARAGRAPH_BATCH_SIZE = 4096

# Number of following words a negation applies to, and the weight of a title relative to other notices.
_NEGATION_WINDOW = 4
_TITLE_WEIGHT = 3


def _tokenize(paragraphs: pa.Array | Sequence[str]) -> Words:
    return Words.folded(
        pc.replace_substring(pa.array(paragraphs, pa.string()), "icence", "icense")
    )


def _extract_ngrams(words: Words) -> np.ndarray:
    return np.concatenate([words.ngrams(n)[words.ngram_starts(n)] for n in _NGRAMS])


def _build_design_matrix(
    words: Words, vocabulary: SortedHashes
) -> tuple[np.ndarray, np.ndarray]:
    """Return the CSR design matrix: vocabulary indices of each paragraph's distinct n-grams, and row offsets."""
    entries = []
    for n in _NGRAMS:
        positions, feature_indices = vocabulary.find(words.ngrams(n))
        rows = words.text_of(positions)
        entries.append(
            ((rows << 32) + feature_indices)[positions + n <= words.bounds[rows + 1]]
        )
    entries = distinct(np.concatenate(entries))
    return entries & 0xFFFFFFFF, np.searchsorted(
        entries >> 32, np.arange(len(words.bounds))
    )


def _to_hash_sequences(paragraphs: pa.Array | Sequence[str]) -> list[list[int]]:
    words = _tokenize(paragraphs)
    hashes = words.hashes.tolist()
    return [hashes[start:end] for start, end in pairwise(words.bounds.tolist())]


def alignment_costs(pattern: Sequence[int], words: Sequence[int]) -> np.ndarray:
    """Return the minimum word edit distance from ``pattern`` to a span ending at each offset, 0 to ``len(words)``."""
    positions = np.arange(len(words) + 1)
    tokens = np.array(words, np.uint64)
    costs = np.zeros_like(positions)
    for pattern_token in pattern:
        costs = np.minimum(
            costs + 1, np.append(costs[0] + 1, costs[:-1] + (tokens != pattern_token))
        )
        costs = np.minimum.accumulate(costs - positions) + positions
    return costs


class TemplateMatcher:
    """Matches paragraphs against a family's notice templates using word-level alignment.

    The licence name must match exactly, while the preceding grant phrase is scored by edit distance.
    """

    def __init__(self) -> None:
        self._wordings = [[]] + [
            list(
                zip(
                    *(
                        _to_hash_sequences(part)
                        for part in zip(*templates, strict=True)
                    ),
                    strict=True,
                )
            )
            for templates in build_notice_templates().values()
        ]
        self._cues = {
            (() if name else tuple(grant), tuple(name))
            for templates in self._wordings
            for grant, name in templates
        }
        self._negations = set(*_to_hash_sequences([" ".join(NEGATIONS)]))
        self._trimmings = set(
            *_to_hash_sequences(
                ["the version v v2 v3 international or later only 0 1 2 3 4 5"]
            )
        )

    def might_match(self, words: list[int]) -> bool:
        """Return whether a paragraph contains all the words of a licence name, or over half the words of a clause."""
        word_set = set(words)
        return any(
            (
                word_set >= set(name)
                if name
                else 2 * len(word_set & set(grant)) > len(grant)
            )
            for grant, name in self._cues
        )

    def compare(self, words: list[int], family_index: int) -> tuple[float, bool]:
        """Return the highest similarity to any of the family's templates, and whether that template is a title."""
        best, word_set = (0.0, False), set(words)
        for grant, name in self._wordings[family_index]:
            if not name:
                best = max(best, (self._grant_share(grant, words, None), False))
            elif word_set.issuperset(name):
                starts = [
                    i
                    for i, word in enumerate(words)
                    if word == name[0] and words[i : i + len(name)] == name
                ]
                if grant:
                    prefixes = {
                        tuple(words[max(i - 2 * len(grant) - _NEGATION_WINDOW, 0) : i])
                        for i in starts
                    }
                    best = max(
                        [
                            best,
                            *(
                                (self._grant_share(grant, prefix, len(prefix)), False)
                                for prefix in prefixes
                            ),
                        ]
                    )
                elif starts:
                    n_extra_words = sum(
                        word not in self._trimmings and word not in name
                        for word in words
                    )
                    best = max(
                        best, (len(name) / (len(name) + 2 * n_extra_words), True)
                    )
        return best

    def _grant_share(
        self, grant: list[int], words: Sequence[int], end: int | None
    ) -> float:
        """Return the grant's similarity to the span ending at ``end`` (the best span if None), or 0 if negated."""
        # A licence name after the grant counts as one extra word.
        costs = alignment_costs(grant, words)
        n_words = len(grant) + (end is not None)
        end = int(costs.argmin()) if end is None else end
        window = words[max(end - len(grant) - _NEGATION_WINDOW, 0) : end]
        return (
            0.0
            if self._negations.intersection(window).difference(grant)
            else 1 - int(costs[end]) / n_words
        )


@dataclass(frozen=True)
class LicenseClassifier:
    """Paragraph classifier. ``weights`` has a column per ``FAMILIES`` entry, a row per n-gram and a final bias row."""

    vocabulary: SortedHashes
    weights: np.ndarray

    @classmethod
    def fit(cls, examples: Sequence[tuple[str, str]]) -> Self:
        """Fit on 80% of the ``(paragraph, family)`` examples and calibrate on the remaining 20%.

        Features are limited to n-grams from the built-in notices and hard negatives, so surrounding text cannot
        outweigh a notice, regardless of paragraph length.
        """
        vocabulary = SortedHashes(
            distinct(
                _extract_ngrams(
                    _tokenize([text for text, _ in generate_seed_paragraphs(())])
                )
            )
        )
        texts = pa.array([text for text, _ in examples], pa.string())
        labels = np.eye(len(FAMILIES))[
            [FAMILIES.index(family) for _, family in examples]
        ]
        held_out = np.arange(len(examples)) % 5 == 0
        model = cls(
            vocabulary,
            _fit_logistic_regression(
                _tokenize(texts.filter(~held_out)), labels[~held_out], vocabulary
            ),
        )
        return model._calibrated(texts.filter(held_out), labels[held_out])

    def scores(self, paragraphs: pa.Array | Sequence[str]) -> np.ndarray:
        """Return the family logits for each paragraph."""
        feature_indices, row_offsets = _build_design_matrix(
            _tokenize(paragraphs), self.vocabulary
        )
        return (
            segment_sums(
                self.weights.take(feature_indices, axis=0), row_offsets, np.float32
            )
            + self.weights[-1]
        )

    def _calibrated(self, paragraphs: pa.Array, labels: np.ndarray) -> Self:
        """Scale the logits and shift ``unknown`` to minimize log loss, with targets smoothed as in Platt scaling."""
        logits = self.scores(paragraphs)
        unknown_mask = np.eye(len(FAMILIES))[0]
        smoothing = labels @ (1 / (labels.sum(axis=0) + 2))
        targets = labels * (1 - smoothing[:, None]) + smoothing[:, None] / len(FAMILIES)

        def log_loss(params: tuple[float, float]) -> float:
            return -(
                targets
                * np.log(
                    softmax(params[0] * logits + params[1] * unknown_mask) + 1e-300
                )
            ).sum()

        scale, shift = min(
            product(np.geomspace(0.5, 3, 12), np.linspace(-3, 3, 13)), key=log_loss
        )
        weights = scale * self.weights
        weights[-1] += shift * unknown_mask
        return replace(self, weights=weights.astype(np.float32))


def _fit_logistic_regression(
    words: Words, labels: np.ndarray, vocabulary: SortedHashes
) -> np.ndarray:
    feature_indices, row_offsets = _build_design_matrix(words, vocabulary)
    order = np.argsort(feature_indices, kind="stable")
    rows = offsets_to_parent_indices(row_offsets)[order]
    column_offsets = np.searchsorted(
        feature_indices[order], np.arange(len(vocabulary.hashes) + 1)
    )

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        errors = (
            softmax(
                segment_sums(
                    weights.take(feature_indices, axis=0), row_offsets, np.float64
                )
                + weights[-1]
            )
            - labels
        ) / len(labels)
        weight_grads = (
            segment_sums(errors.take(rows, axis=0), column_offsets, np.float64)
            + _REGULARIZATION * weights[:-1]
        )
        return np.vstack([weight_grads, errors.sum(axis=0)])

    return minimize_with_adam(
        compute_gradient, (len(column_offsets), len(FAMILIES)), steps=80, rate=0.5
    )


def train_license_classifier(
    docs: DataFrame,
    labelled: Sequence[tuple[str, str]] = (),
    max_documents: int = BACKGROUND_DOCUMENTS,
    max_paragraphs: int = BACKGROUND_PARAGRAPHS,
    max_chars: int = BACKGROUND_CHARS,
) -> LicenseClassifier:
    """Train on the built-in notices, optional ``labelled`` paragraphs, and background text from ``docs``.

    The background text provides examples of the unknown class. It is sampled by hash: at most ``max_paragraphs``
    lines of up to ``max_chars`` characters from at most ``max_documents`` documents. Sampled lines that resemble a
    notice are excluded.
    """
    sampled_docs = sample_by_hash(
        docs.select("doc_id", "text"), max_documents, "doc_id"
    )
    lines = sampled_docs.select(F.explode(F.split(sanitize_text(), "\n")).alias("line"))
    lines = (
        lines.where(F.length("line").between(1, max_chars))
        .distinct()
        .orderBy(F.xxhash64("line"), "line")
    )
    background = [row.line for row in lines.limit(max_paragraphs).collect()]
    matcher = TemplateMatcher()
    background = [
        line
        for line, words in zip(background, _to_hash_sequences(background), strict=True)
        if not matcher.might_match(words)
    ]
    return LicenseClassifier.fit(
        [
            *generate_seed_paragraphs(background),
            *labelled,
            *((line, UNKNOWN) for line in ["", *background]),
        ]
    )


def scan_licenses(
    docs: DataFrame,
    classifier: LicenseClassifier,
    min_probability: float = 0.5,
    min_similarity: float = 0.7,
) -> DataFrame:
    """Classify each document's paragraphs and add the ``notices``, ``licenses`` and ``license`` columns.

    ``notices`` lists the paragraphs assigned to a family with at least ``min_probability``, including their byte span,
    probability, template similarity, and ``confirmed`` and ``is_title`` flags. ``licenses`` lists the confirmed
    families alphabetically. ``license`` is the family with the highest total notice weight (ties are broken
    alphabetically), or ``unknown`` if there is none. Any granted licence takes precedence over ``proprietary``.
    Paragraphs are split on newlines, except for mid-sentence line wraps.

    Null or empty text has no notices. Rows are processed independently, so IDs may be null or duplicated.
    Existing output columns are overwritten, other columns are preserved, and empty input gives empty output. Each
    document is scanned by a single task, with time and memory linear in its length.
    """
    matcher = TemplateMatcher()

    def detect_notices(paragraphs: pa.Array, start_index: int) -> pa.RecordBatch:
        probabilities = softmax(classifier.scores(paragraphs).astype(np.float64))
        families = probabilities.argmax(axis=1)
        notice_indices = np.flatnonzero(
            (families > 0) & (probabilities.max(axis=1) >= min_probability)
        )
        matches = list(
            map(
                matcher.compare,
                _to_hash_sequences(paragraphs.take(notice_indices)),
                families[notice_indices],
            )
        )
        similarity, is_title = np.array(matches, float).reshape(-1, 2).T
        notices = {
            "paragraph": start_index + notice_indices,
            "family": pa.array(FAMILIES).take(families[notice_indices]),
            "probability": probabilities[notice_indices, families[notice_indices]],
            "similarity": similarity,
            "confirmed": similarity >= min_similarity,
            "is_title": is_title > 0,
        }
        return pa.record_batch(notices)

    def scan_batch(batch: pa.RecordBatch) -> Columns:
        data, text_offsets = to_utf8_buffers(batch["text"])
        boundaries = _find_paragraph_boundaries(data, text_offsets)
        paragraphs = from_utf8_buffers(data, boundaries)
        batch_starts = range(0, len(boundaries), _PARAGRAPH_BATCH_SIZE)
        notices = pa.concat_batches(
            [
                detect_notices(paragraphs.slice(start, _PARAGRAPH_BATCH_SIZE), start)
                for start in batch_starts
            ]
        )
        notice_indices = notices["paragraph"].to_numpy()
        notice_offsets = np.searchsorted(boundaries[notice_indices], text_offsets)
        for name, byte_offsets in (
            ("byte_start", boundaries[notice_indices]),
            ("byte_end", boundaries[notice_indices + 1]),
        ):
            notices = notices.append_column(
                name,
                pa.array(
                    byte_offsets
                    - text_offsets[offsets_to_parent_indices(notice_offsets)]
                ),
            )
        return {
            "notices": to_list_array(
                notices.drop_columns("paragraph").to_struct_array(), notice_offsets
            )
        }

    fields = "family string, probability double, similarity double, confirmed boolean, is_title boolean"
    with_notices = with_kernel_columns(
        docs,
        scan_batch,
        f"notices array<struct<{fields}, byte_start int, byte_end int>>",
        sanitize_text(),
    )
    families_sql = (
        "array_sort(array_distinct(filter(notices, notice -> notice.confirmed).family))"
    )
    excluded_family_sql = f"if(arrays_overlap({families_sql}, array({', '.join(map(literal, RIGHTS_RESERVED_FAMILIES))})), 'proprietary', '')"
    family_notices_sql = (
        "filter(notices, notice -> notice.confirmed AND notice.family = name)"
    )
    weight_sql = f"notice.probability * notice.similarity * if(notice.is_title, {_TITLE_WEIGHT}, 1)"
    sort_key_sql = f"struct(name = 'proprietary', -aggregate({family_notices_sql}, 0D, (total, notice) -> total + {weight_sql}), name AS family)"
    license_sql = f"coalesce(array_min(transform(licenses, name -> {sort_key_sql})).family, {literal(UNKNOWN)})"
    with_licenses = with_notices.withColumn(
        "licenses", F.expr(f"array_remove({families_sql}, {excluded_family_sql})")
    )
    return with_licenses.withColumn("license", F.expr(license_sql))


def _find_paragraph_boundaries(
    data: np.ndarray, text_offsets: np.ndarray
) -> np.ndarray:
    """Return paragraph byte offsets, ignoring newlines that follow a letter or comma and precede a lowercase letter."""
    newlines = np.flatnonzero(data[1:-1] == ord("\n")) + 1
    prev_bytes = data[newlines - 1]
    next_bytes = data[newlines + 1]
    is_line_wrap = (
        ((prev_bytes | 0x20) - ord("a") < 26) | (prev_bytes == ord(","))
    ) & (next_bytes - ord("a") < 26)
    return distinct(
        np.concatenate(
            [
                text_offsets,
                newlines[~is_line_wrap | np.isin(newlines, text_offsets)] + 1,
            ]
        )
    )
