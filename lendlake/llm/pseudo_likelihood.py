"""Score documents by masked pseudo-likelihood (Salazar et al., 2020) under a model of the corpus.

Each word is masked in turn and predicted from its left and right context. The network predicts the
word's class, and the word's corpus count gives its probability within that class. Every distinct
word therefore has its own probability, while the network size stays fixed.

Frequent words are encoded by their hash, and rare words by the hash of their suffix. The network is
trained on every word: shards train independently, and parameters are averaged after each epoch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp, try_divide

from lendlake.llm.arrays import to_blobs, from_blobs, concat_ranges, sum_runs
from lendlake.llm.counts import (
    TokenBatch,
    choose_block_count,
    estimate_corpus_bytes,
    lower_case_words,
    map_with_counts,
)
from lendlake.llm.frames import (
    select_keyed_texts,
    store,
    stored_briefly,
    sum_over_tasks,
    build_keyed_schema,
)
from lendlake.llm.window_network import NetworkShape, WindowNetwork
from lendlake.llm.words import WordBatch, split_batches, hash_strings

_SYMBOL_DTYPE = np.uint16
_SUFFIX_LENGTH = 3
_SCORING_BATCH_SIZE = 1024


@dataclass(frozen=True)
class MaskedTrainingSettings:
    """Training hyperparameters for the masked language model.

    A word is frequent if it occurs at least twice, and at least once per `frequent_bytes` of the
    corpus. Token positions are split round-robin across `epochs`, so each is masked exactly once.
    """

    shape: NetworkShape = NetworkShape()
    frequent_bytes: int = 50_000
    epochs: int = 3
    shard_words: int = 4_000_000
    batch: int = 256
    learning_rate: float = 0.003
    seed: int = 0


def score_pseudo_likelihood(
    docs: DataFrame, settings: MaskedTrainingSettings = MaskedTrainingSettings()
) -> DataFrame:
    """Return `doc_id`, `n_tokens`, total `log_likelihood` and `pseudo_perplexity` for each row.

    Tokens are the lowercased words of the full text. A text without words has a log-likelihood
    of 0 and a null perplexity. High perplexity indicates text unlike the rest of the corpus.
    """
    texts = select_keyed_texts(docs)
    shape = settings.shape
    with stored_briefly(_encode_texts(texts, settings), "symbols") as encoded:
        symbol_counts = _count_symbols(encoded, shape)
        symbol_to_class = assign_frequency_classes(symbol_counts, shape.classes)
        class_counts = np.bincount(symbol_to_class, symbol_counts, shape.classes)
        parameters = _train(encoded, symbol_to_class, class_counts, settings)
        log_class_counts = np.log(np.maximum(class_counts, 1))

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            network = WindowNetwork(shape, parameters)
            for batch in split_batches(batches, "symbols"):
                symbols, lengths = from_blobs(batch["symbols"], _SYMBOL_DTYPE)
                windows = shape.windows(
                    symbols, lengths, np.arange(len(symbols)), _SCORING_BATCH_SIZE
                )
                word_scores = [
                    network.log_probabilities(contexts, symbol_to_class[targets])
                    - log_class_counts[symbol_to_class[targets]]
                    for contexts, targets in windows
                ]
                total = sum_runs(np.concatenate([np.empty(0), *word_scores]), lengths)
                total += batch["log_counts"].to_numpy()
                yield pa.record_batch(
                    {"key": batch["key"], "n_tokens": lengths, "total": total}
                )

        schema = build_keyed_schema(texts, "n_tokens long, total double")
        scores = store(encoded.mapInArrow(score_partition, schema), "likelihoods")
    return texts.join(scores, "key").select(
        "key.doc_id",
        "n_tokens",
        col("total").alias("log_likelihood"),
        exp(-try_divide("total", "n_tokens")).alias("pseudo_perplexity"),
    )


def assign_frequency_classes(counts: np.ndarray, classes: int) -> np.ndarray:
    """Give the most frequent symbols their own classes, and bin the rest by equal total count."""
    order = np.argsort(-counts, kind="stable")
    num_singletons = classes // 2
    tail_counts = counts[order[num_singletons:]]
    cumulative_share = (np.cumsum(tail_counts) - tail_counts) / (tail_counts.sum() + 1)
    symbol_to_class = np.empty(len(counts), np.int64)
    symbol_to_class[order[:num_singletons]] = np.arange(num_singletons)
    symbol_to_class[order[num_singletons:]] = num_singletons + cumulative_share * (
        classes - num_singletons
    )
    return symbol_to_class


def _encode_texts(texts: DataFrame, settings: MaskedTrainingSettings) -> DataFrame:
    """Encode each document's words as `symbols` and sum the logs of their corpus counts."""
    if settings.shape.symbols > np.iinfo(_SYMBOL_DTYPE).max + 1:
        raise ValueError("a network can have 65,536 symbols at most")
    corpus_bytes = estimate_corpus_bytes(texts)
    min_count = max(2, corpus_bytes / settings.frequent_bytes)
    num_buckets = settings.shape.symbols // 2

    def encode_block(
        block: pa.Table, words: TokenBatch, counts: np.ndarray
    ) -> pa.Table:
        lowercase_words = WordBatch.of(pc.utf8_lower(block["text"].combine_chunks()))
        suffix_hashes = hash_strings(
            pc.utf8_slice_codeunits(lowercase_words.vocabulary, -_SUFFIX_LENGTH)
        )
        symbols = np.where(
            (counts >= min_count)[words.codes],
            (words.hashes % num_buckets).astype(_SYMBOL_DTYPE)[words.codes],
            (num_buckets + suffix_hashes % num_buckets).astype(_SYMBOL_DTYPE)[
                lowercase_words.codes
            ],
        )
        symbols = to_blobs(symbols, words.lengths)
        log_counts = sum_runs(
            np.log(counts, dtype=np.float64)[words.codes], words.lengths
        )
        return pa.table(
            {"key": block["key"], "symbols": symbols, "log_counts": log_counts}
        )

    schema = build_keyed_schema(texts, "symbols binary, log_counts double")
    return map_with_counts(
        texts,
        choose_block_count(texts, corpus_bytes),
        lower_case_words,
        encode_block,
        schema,
    )


def _count_symbols(encoded: DataFrame, shape: NetworkShape) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(shape.symbols)
        for batch in split_batches(batches, "symbols"):
            counts += np.bincount(
                from_blobs(batch["symbols"], _SYMBOL_DTYPE)[0], minlength=shape.symbols
            )
        return counts

    return sum_over_tasks(encoded.select("symbols"), count_partition, shape.symbols)


def _select_mask_positions(lengths: np.ndarray, epoch: int, epochs: int) -> np.ndarray:
    """Return the positions to mask in an epoch. The choice per text is independent of batching."""
    # Offset positions by the text length so that first words are spread across all epochs.
    return np.flatnonzero(concat_ranges(lengths, lengths) % epochs == epoch)


def _train(
    encoded: DataFrame,
    symbol_to_class: np.ndarray,
    class_counts: np.ndarray,
    settings: MaskedTrainingSettings,
) -> np.ndarray:
    """Return the trained parameters. Each epoch is one Spark job, so failed shards are retried."""
    shape = settings.shape
    total_words = max(class_counts.sum(), 1)
    shards = encoded.select("symbols").coalesce(
        int(total_words // settings.shard_words) + 1
    )

    def train_epoch(initial_params: np.ndarray, epoch: int) -> np.ndarray:
        learning_rate = settings.learning_rate * (1 - epoch / settings.epochs)

        def compute_weighted_update(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            network = WindowNetwork(shape, initial_params)
            words_seen = 0
            rng = np.random.default_rng([settings.seed, epoch])
            for batch in split_batches(batches, "symbols"):
                symbols, lengths = from_blobs(batch["symbols"], _SYMBOL_DTYPE)
                mask_positions = rng.permutation(
                    _select_mask_positions(lengths, epoch, settings.epochs)
                )
                for contexts, targets in shape.windows(
                    symbols, lengths, mask_positions, settings.batch
                ):
                    network.learn(contexts, symbol_to_class[targets], learning_rate)
                words_seen += len(symbols)
            return (network.parameters - initial_params) * (words_seen / total_words)

        return initial_params + sum_over_tasks(
            shards, compute_weighted_update, len(initial_params)
        ).astype(np.float32)

    parameters = WindowNetwork.untrained(shape, class_counts, settings.seed).parameters
    for epoch in range(settings.epochs):
        parameters = train_epoch(parameters, epoch)
    return parameters
