import math
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.accumulators import AddingAccumulatorParam

from lendlake.llm import pseudo_likelihood, window_network
from lendlake.llm.pseudo_likelihood import (
    MaskedTrainingSettings,
    score_pseudo_likelihood,
)
from lendlake.llm.window_network import NetworkShape, WindowNetwork
from tests.llm.corpus import TextGenerator, documents, make_edge_case_rows

SHAPE = NetworkShape(symbols=6, classes=6, radius=1, embedding=4, hidden=16)


def test_context_windows_are_bidirectional_and_exclude_target_and_other_documents():
    [(contexts, targets)] = SHAPE.windows(
        np.arange(4), np.array([3, 0, 1]), np.arange(4), 9
    )
    assert contexts.tolist() == [[6, 1], [0, 2], [1, 6], [6, 6]]
    assert targets.tolist() == [0, 1, 2, 3]


def test_training_step_matches_numerical_gradient(monkeypatch):
    monkeypatch.setattr(window_network, "_EMBEDDING_STEP", 1)
    rng = np.random.default_rng(0)
    initial_params = rng.normal(0, 0.5, sum(map(math.prod, SHAPE.layers())))
    contexts = rng.integers(0, 7, (5, 2))
    classes = rng.integers(0, 6, 5)

    def log_likelihood(parameters):
        return (
            WindowNetwork(SHAPE, parameters).log_probabilities(contexts, classes).sum()
        )

    deltas = 0.01 * np.eye(len(initial_params))
    gradient = [
        (
            log_likelihood(initial_params + delta)
            - log_likelihood(initial_params - delta)
        )
        / 0.02
        for delta in deltas
    ]
    network = WindowNetwork(SHAPE, initial_params)
    network.learn(contexts, classes, rate=1.0)
    assert network.parameters - initial_params == pytest.approx(gradient, abs=0.01)


def test_predicts_held_out_targets_that_depend_on_left_and_right_context():
    rng = np.random.default_rng(0)
    contexts = rng.integers(0, 6, (400, 64, 2))
    classes = contexts[..., 0] % 2 * 3 + contexts[..., 1] % 3
    network = WindowNetwork.untrained(SHAPE, np.ones(6), seed=0)
    for batch in zip(contexts[1:], classes[1:]):
        network.learn(*batch, rate=0.003)
    assert np.exp(network.log_probabilities(contexts[0], classes[0])).min() > 0.9


def test_untrained_scores_match_unigram_log_likelihood(spark):
    generator = TextGenerator()
    rows = [(n, generator.text(n)) for n in range(80)]
    counts = Counter(word for _, text in rows for word in text.split())
    scores_df = score_pseudo_likelihood(
        documents(spark, rows), replace(MaskedTrainingSettings(), epochs=0)
    )
    assert {
        row.doc_id: row.log_likelihood for row in scores_df.collect()
    } == pytest.approx(
        {
            n: sum(math.log(counts[w] / counts.total()) for w in text.split())
            for n, text in rows
        },
        rel=1e-3,
    )


def test_shuffled_text_has_higher_perplexity_than_ordered_text(spark):
    generator = TextGenerator()
    phrases = [generator.random.sample(generator.vocabulary, 4) for _ in range(12)]
    ordered = [sum(generator.random.choices(phrases, k=40), []) for _ in range(600)]
    shuffled = [generator.random.sample(words, len(words)) for words in ordered[:10]]
    rows = list(enumerate(map(" ".join, shuffled + ordered))) + make_edge_case_rows(
        generator
    )

    scores = score_pseudo_likelihood(documents(spark, rows)).collect()
    assert Counter(row.doc_id for row in scores) == Counter(
        doc_id for doc_id, _ in rows
    )
    perplexities = {row.doc_id: row.pseudo_perplexity for row in scores}
    assert min(perplexities[n] for n in range(10)) > 3 * max(
        perplexities[n] for n in range(10, 610)
    )
    for _, num_tokens, log_likelihood, perplexity in scores:
        assert (
            -math.inf < log_likelihood < 0
            if num_tokens
            else (log_likelihood, perplexity) == (0, None)
        )


def test_sharded_training_targets_each_token_position_exactly_once(spark, monkeypatch):
    seen_contexts = spark.sparkContext.accumulator([], AddingAccumulatorParam([]))

    class RecordingNetwork(WindowNetwork):
        def learn(self, contexts, classes, rate):
            seen_contexts.add(contexts.tolist())

    monkeypatch.setattr(pseudo_likelihood, "WindowNetwork", RecordingNetwork)
    shape, lengths = NetworkShape(), np.arange(900)
    symbols = np.random.default_rng(0).integers(0, shape.symbols, lengths.sum())
    texts = np.split(
        symbols.astype(pseudo_likelihood._SYMBOL_DTYPE), np.cumsum(lengths)
    )
    encoded_df = spark.createDataFrame(
        [(text.tobytes(),) for text in texts], "symbols binary"
    )
    symbol_to_class = np.arange(shape.symbols) % shape.classes
    settings = MaskedTrainingSettings(shard_words=150_000)
    pseudo_likelihood._train(
        encoded_df, symbol_to_class, np.bincount(symbol_to_class[symbols]), settings
    )

    [(contexts, _)] = shape.windows(
        symbols, lengths, np.arange(len(symbols)), len(symbols)
    )
    assert np.array_equal(sorted(seen_contexts.value), sorted(contexts.tolist()))


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_corpus_without_tokens(spark, rows):
    scores = score_pseudo_likelihood(documents(spark, rows)).collect()
    assert [tuple(row) for row in scores] == [(1, 0, 0.0, None)] * len(rows)
