from dataclasses import replace

import numpy as np
import pytest

from lendlake.llm import quality
from lendlake.llm.quality import (
    QualityTrainingSettings,
    filter_by_quality_score,
    score_quality,
    train_quality_model,
)
from tests.build import make_df
from tests.llm.corpus import TextGenerator, documents, make_edge_case_rows

TRAINING = QualityTrainingSettings(buckets=1 << 14)
# Deliberately corrupt synthetic text to produce low-quality examples.
JUNK_GENERATORS = [
    lambda words: " | ".join(words),
    lambda words: "!! ".join(words).upper(),
    lambda words: " ".join(word for word in words[:4] for _ in range(20)),
]


def labels(spark, rows):
    return make_df(spark, "doc_id bigint, quality int", rows)


def is_good(doc_id):
    return doc_id % 4 > 0


@pytest.fixture(scope="module")
def rows():
    generator = TextGenerator()
    formatters = [
        " ".join if is_good(n) else JUNK_GENERATORS[n % 3] for n in range(600)
    ]
    return [
        (n, formatters[n](generator.words(80))) for n in range(600)
    ] + make_edge_case_rows(generator)


@pytest.fixture(scope="module")
def model(spark, rows):
    clean_labels = [(n, int(is_good(n))) for n in range(300)]
    edge_case_labels = [
        (0, 0),
        (1, None),
        (2, 7),
        (None, 1),
        (10_000, 1),
        (10_001, 0),
        (10_001, 1),
        (777, 1),
    ]
    return train_quality_model(
        documents(spark, rows), labels(spark, clean_labels + edge_case_labels), TRAINING
    )


def test_classifies_held_out_documents_and_scores_edge_cases(spark, rows, model):
    scores = score_quality(documents(spark, rows), model).collect()
    assert len(scores) == len(rows)
    assert all(0 <= score <= 1 for _, score in scores)
    is_correct = [
        (score >= 0.5) == is_good(n) for n, score in scores if n in range(300, 600)
    ]
    assert sum(is_correct) >= 297


def test_long_text_is_scored_without_truncation(spark, model):
    generator = TextGenerator(1)
    prefix = generator.text(2000)
    docs_df = documents(
        spark, [(1, prefix), (2, prefix + JUNK_GENERATORS[1](generator.words(20_000)))]
    )
    [retained_row] = filter_by_quality_score(docs_df, model).collect()
    assert retained_row == docs_df.filter("doc_id = 1").first()


def test_sampling_respects_document_and_byte_limits_and_ignores_partitioning(
    spark, rows
):
    docs_df = documents(spark, rows)
    labels_df = labels(spark, [(n, n % 2) for n in range(600)])
    capped_settings = replace(TRAINING, max_documents=25)
    assert (
        quality._sample_training_documents(docs_df, labels_df, capped_settings).count()
        == 25
    )
    sampled_rows = quality._sample_training_documents(
        docs_df, labels_df, replace(TRAINING, max_bytes=5000)
    ).collect()
    assert 4000 < sum(len(row.text) for row in sampled_rows) <= 5000
    model_a, model_b = (
        train_quality_model(docs_df.repartition(n), labels_df, capped_settings)
        for n in (1, 5)
    )
    assert np.array_equal(model_a.log_odds, model_b.log_odds)


def test_scores_default_to_one_half_without_labels(spark):
    model = train_quality_model(documents(spark, []), labels(spark, []), TRAINING)
    assert score_quality(documents(spark, []), model).collect() == []
    scores = score_quality(documents(spark, [(1, "a b"), (2, None)]), model).collect()
    assert [row.score for row in scores] == [0.5, 0.5]
