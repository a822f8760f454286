"""A fastText-style quality classifier based on supervised subword embeddings (Joulin et al., 2017).

A document is represented by the mean embedding of its hashed words, word bigrams and character n-grams, and a
softmax layer turns that mean into class probabilities. Training uses stochastic gradient descent in NumPy:
in every epoch, one task trains on each shard of the examples, and the resulting models are averaged.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import sizes_to_offsets, mix64, segment_sums
from riskloom.llm.batches import (
    Columns,
    sample_labelled_documents,
    sanitize_text,
    with_kernel_columns,
)
from riskloom.llm.learning import softmax
from riskloom.llm.words import Words, to_utf8_buffers
from riskloom.sources.checkpoints import checkpoint

CHAR_NGRAMS = (3, 4, 5)

# Number of zero vectors added to every mean as smoothing, so very short texts score near the class prior.
PRIOR_FEATURES = 200

_EXAMPLE_BATCH_SIZE = 64


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    Up to ``max_examples`` labelled documents are sampled by hash, read in full and split into ``shards`` partitions.
    Each shard runs ``steps`` SGD steps per epoch regardless of its size, cycling through its examples.
    """

    max_examples: int = 12_000
    shards: int = 6
    epochs: int = 3
    steps: int = 2_500
    learning_rate: float = 0.3
    bucket_bits: int = 17
    dimensions: int = 8
    seed: int = 42


@dataclass(frozen=True)
class SubwordModel:
    """Model weights: ``embeddings`` has one row per hash bucket, ``output`` one column per class and a final bias row."""

    embeddings: np.ndarray
    output: np.ndarray

    @classmethod
    def untrained(cls, training: TrainingConfig) -> Self:
        """Initialize a model that scores every text 0.5.

        All shards start from the same output layer, so their embeddings can be averaged.
        """
        output = np.zeros((training.dimensions + 1, 2), np.float32)
        output[:-1] = np.random.default_rng(training.seed).normal(
            0, training.dimensions**-0.5, output[:-1].shape
        )
        return cls(
            np.zeros((1 << training.bucket_bits, training.dimensions), np.float32),
            output,
        )

    def features(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each feature type, yield the hash bucket of every occurrence and the per-text offsets."""
        bucket_bits = len(self.embeddings).bit_length() - 1
        words = Words.split(texts)
        yield (words.hashes >> 64 - bucket_bits).view(np.int64), words.bounds
        # A bigram is hashed from the difference of its word hashes, so all doubled words share one feature.
        bigrams = mix64(np.diff(words.hashes))[words.ngram_starts(2)]
        yield (bigrams >> 64 - bucket_bits).view(np.int64), sizes_to_offsets(
            words.ngram_counts(2)
        )

        padded = pc.binary_join_element_wise("", texts.cast(pa.string()), "", " ")
        chars = np.maximum(
            np.frombuffer(
                to_utf8_buffers(padded)[0].tobytes().decode().encode("utf-32-le"), "<u4"
            ),
            ord(" "),
        )
        offsets = sizes_to_offsets(pc.utf8_length(padded).to_numpy())
        in_word = chars != ord(" ")
        hashes = chars * 0x9E3779B1
        within_word = np.ones(len(chars) - 1, bool)
        for n in range(2, max(CHAR_NGRAMS) + 1):
            hashes = (hashes[:-1] ^ hashes[:-1] >> 15 ^ chars[n - 1 :]) * 0x85EBCA6B
            if n in CHAR_NGRAMS:
                starts = np.flatnonzero(within_word)
                yield hashes[starts] >> 32 - bucket_bits, np.searchsorted(
                    starts, offsets
                )
            within_word = within_word[:-1] & in_word[n - 1 : -1]

    def bags(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's bag of features: its distinct buckets and their weights in the mean embedding."""
        buckets_by_type = [
            np.split(buckets.astype(np.int32), offsets[1:-1])
            for buckets, offsets in self.features(texts)
        ]
        for text_buckets in zip(*buckets_by_type, strict=True):
            buckets, counts = np.unique(
                np.concatenate(text_buckets), return_counts=True
            )
            yield buckets, (counts / (counts.sum() + PRIOR_FEATURES)).astype(np.float32)

    def step(
        self, buckets: np.ndarray, weights: np.ndarray, label: int, learning_rate: float
    ) -> None:
        """Run an SGD step on one example, scaled so the mean embedding moves equally far for short and long texts."""
        vectors = self.embeddings.take(buckets, axis=0)
        hidden = np.append(weights @ vectors, np.float32(1))
        error = softmax(hidden @ self.output)
        error[label] -= 1
        step_size = learning_rate / max(weights @ weights, 1e-3)
        self.embeddings[buckets] = vectors - np.outer(
            step_size * weights, self.output[:-1] @ error
        )
        self.output[:] -= (
            learning_rate / 10 * np.outer(hidden, error) / (hidden @ hidden)
        )


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    training: TrainingConfig = TrainingConfig(),
) -> SubwordModel:
    """Train a binary classifier on the text alone. Null labels and labels other than 0 or 1 are ignored.

    Training is deterministic regardless of input partitioning. With no training examples, every score is 0.5.
    """
    sample = sample_labelled_documents(
        docs,
        labels.where(F.col(label_col).isin(0, 1)),
        label_col,
        training.max_examples,
    )
    sharded_sample = sample.withColumn(
        "shard", F.pmod(F.xxhash64("doc_id"), F.lit(training.shards)).cast("int")
    )
    shards = checkpoint(
        sharded_sample.repartitionById(training.shards, "shard").sortWithinPartitions(
            "doc_id", "label"
        )
    )
    model = SubwordModel.untrained(training)
    for epoch in range(training.epochs):
        shard_models = shards.mapInArrow(
            _EpochTrainer(model, training, epoch), "embeddings binary, output binary"
        ).collect()
        if shard_models:
            model = SubwordModel(
                *(
                    np.mean(
                        [np.frombuffer(row[name], np.float32) for row in shard_models],
                        axis=0,
                    ).reshape(weights.shape)
                    for name, weights in vars(model).items()
                )
            )
    return model


def score_quality(
    docs: DataFrame, model: SubwordModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``score``, the probability of label 1 for the full text, and ``predicted``, 1 if ``score >= threshold``.

    A null or empty text gets the model's prior. Rows are scored independently, so document ids may be null or
    duplicated. A very long text is scored in full by one task, using time and memory proportional to its length.
    Existing output columns are overwritten and other columns are preserved. Empty input returns an empty DataFrame.
    """
    # The output layer is linear, so it can be applied to each embedding before averaging.
    logit_weights = (model.output[:, 1] - model.output[:, 0]).astype(np.float64)
    bucket_logits = model.embeddings @ logit_weights[:-1]

    def score_batch(batch: pa.RecordBatch) -> Columns:
        total, count = 0.0, PRIOR_FEATURES
        for buckets, offsets in model.features(batch["text"]):
            total = total + segment_sums(
                bucket_logits.take(buckets), offsets, np.float64
            )
            count = count + np.diff(offsets)
        return {"score": np.exp(-np.logaddexp(0, -(total / count + logit_weights[-1])))}

    scored = with_kernel_columns(docs, score_batch, "score double", sanitize_text())
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


@dataclass(frozen=True)
class _EpochTrainer:
    """Train on one shard for one epoch. The examples are reshuffled every epoch."""

    start: SubwordModel
    training: TrainingConfig
    number: int

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, examples = (
            SubwordModel(self.start.embeddings.copy(), self.start.output.copy()),
            [],
        )
        for batch in batches:
            for offset in range(0, batch.num_rows, _EXAMPLE_BATCH_SIZE):
                chunk = batch.slice(offset, _EXAMPLE_BATCH_SIZE)
                examples += zip(
                    model.bags(chunk["text"]), chunk["label"].to_pylist(), strict=True
                )
        if not examples:
            return
        n_steps = self.training.steps
        order = np.resize(
            np.random.default_rng([self.training.seed, self.number]).permutation(
                len(examples)
            ),
            n_steps,
        )
        for step, (bag, label) in enumerate(examples[index] for index in order):
            decay_factor = 1 - (self.number + step / n_steps) / self.training.epochs
            model.step(*bag, label, self.training.learning_rate * decay_factor)
        yield pa.record_batch(
            {name: [values.tobytes()] for name, values in vars(model).items()}
        )
