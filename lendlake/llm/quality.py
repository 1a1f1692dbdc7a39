"""A quality classifier based on subword embeddings (Joulin et al., "Bag of tricks", 2017).

A text is represented by the mean embedding of its hashed words, bigrams and character n-grams. A
softmax layer classifies that embedding as good or bad. Case and punctuation are preserved because
they help identify low-quality text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    lit,
    octet_length,
    xxhash64,
    zeroifnull,
)

from lendlake.llm.arrays import lengths_to_offsets, concat_ranges, sum_runs, split_runs
from lendlake.llm.frames import document_key
from lendlake.llm.words import (
    WordBatch,
    hash_character_ngrams,
    iter_chunk_slices,
    split_batches,
)

# The distinct features of a text and their relative frequencies.
FeatureBag = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class QualityTrainingSettings:
    """Training hyperparameters for the quality classifier.

    Training runs in a single task on a hash-based sample of the labelled documents. The sample is
    capped at `max_documents` rows and `max_bytes` of text to bound the task's runtime and memory.
    Texts larger than a quarter of `max_bytes` are excluded.
    """

    max_documents: int = 5000
    max_bytes: int = 16 << 20
    buckets: int = 1 << 18
    dimensions: int = 8
    ngram_sizes: range = range(2, 5)
    epochs: int = 8
    learning_rate: float = 0.1
    # Each embedding is averaged with thousands of others, so it needs a much higher learning rate.
    embedding_rate: float = 60.0
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """A linear model of the log odds that a text is good: a weight per hash bucket and a `bias`."""

    log_odds: np.ndarray
    bias: float
    ngram_sizes: range

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is good. Texts without words use only the bias."""
        feature_log_odds = self.log_odds.astype(np.float64)
        words = WordBatch.of(texts)
        word_totals = sum(
            np.stack([sum_runs(feature_log_odds[features], counts), counts], axis=1)
            for features, counts in _extract_word_features(
                words, self.ngram_sizes, len(self.log_odds)
            )
        )
        total_log_odds, feature_counts = sum_runs(
            word_totals[words.codes], words.lengths
        ).T
        bigrams, bigram_counts = _hash_bigrams(words, len(self.log_odds))
        total_log_odds += sum_runs(feature_log_odds[bigrams], bigram_counts)
        mean_log_odds = total_log_odds / np.maximum(feature_counts + bigram_counts, 1)
        return np.exp(-np.logaddexp(0, -(mean_log_odds + self.bias)))

    def score(self, text: Column) -> Column:
        """Apply `probabilities` as an Arrow UDF. The fixed-size model is shipped to each task."""

        @arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            scores = [
                self.probabilities(texts[chunk_slice])
                for chunk_slice in iter_chunk_slices(texts)
            ]
            return pa.array(np.concatenate([np.empty(0), *scores]))

        return quality(text)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    settings: QualityTrainingSettings = QualityTrainingSettings(),
) -> QualityModel:
    """Train the classifier on `labels` with columns `doc_id` and `quality` (1 = good, 0 = bad).

    Nulls and other label values are ignored. Duplicate labels count once, and a document with both
    labels counts once per label. With no labelled documents, the model scores every text 0.5.
    """

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bags, targets = [], []
        for batch in split_batches(batches):
            bags.extend(_build_feature_bags(WordBatch.of(batch["text"]), settings))
            targets.extend(batch["quality"].to_pylist())
        embeddings, output_layer = _fit_sgd(bags, targets, settings)
        # The output layer is linear, so apply it once per embedding instead of once per text.
        *weights, bias = output_layer[:, 1] - output_layer[:, 0]
        yield pa.record_batch(
            {"log_odds": [(embeddings @ weights).tobytes()], "bias": [bias]}
        )

    sample = (
        _sample_training_documents(docs, labels, settings)
        .repartition(1)
        .sortWithinPartitions("key", "quality")
    )
    model_row = sample.mapInArrow(fit_partition, "log_odds binary, bias float").first()
    if model_row is None:
        return QualityModel(
            np.zeros(settings.buckets, np.float32), 0.0, settings.ngram_sizes
        )
    log_odds = np.frombuffer(model_row.log_odds, np.float32)
    return QualityModel(log_odds, model_row.bias, settings.ngram_sizes)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's `doc_id` and a `score` from 0 to 1 for its full text, without a shuffle."""
    return docs.select("doc_id", model.score(col("text")).alias("score"))


def filter_by_quality_score(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score at least `threshold`, preserving all columns."""
    return docs.filter(model.score(col("text")) >= threshold)


def _sample_training_documents(
    docs: DataFrame, labels: DataFrame, settings: QualityTrainingSettings
) -> DataFrame:
    """Sample labelled documents using only keys and sizes, so only sampled texts are shuffled."""
    texts = docs.select(document_key().alias("key"), "doc_id", "text")
    sample_order = [xxhash64("key", lit(settings.seed)), "key", "quality"]
    sampled_labels = (
        texts.select("key", "doc_id", zeroifnull(octet_length("text")).alias("bytes"))
        .join(
            labels.filter(col("quality").isin(0, 1)).select("doc_id", "quality"),
            "doc_id",
        )
        .filter(col("bytes") <= settings.max_bytes // 4)
        .distinct()
        .orderBy(*sample_order)
        .limit(settings.max_documents)
        .withColumn("bytes", F.sum("bytes").over(Window.orderBy(*sample_order)))
        .filter(col("bytes") <= settings.max_bytes)
        .select("key", col("quality").cast("int"))
    )
    return (
        texts.join(broadcast(sampled_labels), "key")
        .select("key", "quality", "text")
        .distinct()
    )


def _extract_word_features(
    words: WordBatch, ngram_sizes: range, num_buckets: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the vocabulary's hash buckets and per-word feature counts for each feature type."""
    unigrams = (words.vocabulary_hashes % num_buckets).astype(np.int32)
    char_ngrams = hash_character_ngrams(words.vocabulary, ngram_sizes, num_buckets)
    return [(unigrams, np.ones(len(unigrams), np.int64)), *char_ngrams]


def _hash_bigrams(words: WordBatch, num_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of each word bigram and the bigram count per text.

    A bigram's hash is the difference of its word hashes. All bigrams that repeat a word therefore
    share one embedding, so keyword stuffing is detected regardless of the keyword.
    """
    counts = np.maximum(words.lengths - 1, 0)
    bigram_hashes = np.diff(words.hashes())[
        concat_ranges(lengths_to_offsets(words.lengths)[:-1], counts)
    ]
    return (bigram_hashes % num_buckets).astype(np.int32), counts


def _build_feature_bags(
    words: WordBatch, settings: QualityTrainingSettings
) -> Iterator[FeatureBag]:
    feature_groups = [
        (features, lengths_to_offsets(counts), counts)
        for features, counts in _extract_word_features(
            words, settings.ngram_sizes, settings.buckets
        )
    ]
    bigrams_per_text = split_runs(*_hash_bigrams(words, settings.buckets))
    for codes, bigrams in zip(split_runs(words.codes, words.lengths), bigrams_per_text):
        word_features = [
            features[concat_ranges(offsets[codes], counts[codes])]
            for features, offsets, counts in feature_groups
        ]
        feature_ids, frequencies = np.unique(
            np.concatenate([bigrams, *word_features]), return_counts=True
        )
        yield feature_ids, (frequencies / max(frequencies.sum(), 1)).astype(np.float32)


def _fit_sgd(
    bags: list[FeatureBag], targets: list[int], settings: QualityTrainingSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the trained embeddings and the softmax layer, whose last row is the bias.

    Minimizes cross-entropy by stochastic gradient descent, with linear learning rate decay to 0.
    """
    rng = np.random.default_rng(settings.seed)
    embeddings = np.zeros((settings.buckets, settings.dimensions), np.float32)
    output_layer = np.zeros((settings.dimensions + 1, 2), np.float32)
    weights = output_layer[:-1]
    bias = output_layer[-1]
    weights[:] = rng.normal(scale=settings.dimensions**-0.5, size=weights.shape)

    example_order = np.concatenate(
        [rng.permutation(len(bags)) for _ in range(settings.epochs)]
    )
    for step, example_index in enumerate(example_order):
        features, frequencies = bags[example_index]
        vectors = embeddings.take(features, axis=0)
        mean_embedding = frequencies @ vectors
        logits = mean_embedding @ weights + bias
        error = np.exp(logits - np.logaddexp(*logits))
        error[targets[example_index]] -= 1
        error *= 1 - step / len(example_order)
        vectors -= np.outer(frequencies, settings.embedding_rate * (weights @ error))
        embeddings[features] = vectors
        weights -= settings.learning_rate * np.outer(mean_embedding, error)
        bias -= settings.learning_rate * error
    return embeddings, output_layer
