"""Per-language text likelihoods from a naive Bayes model over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, length, lower

from lendlake.llm.arrays import to_list_array, sum_runs
from lendlake.llm.frames import sum_over_tasks
from lendlake.llm.words import (
    WordBatch,
    hash_character_ngrams,
    iter_chunk_slices,
    split_batches,
)

# These limits on buckets and languages keep a model under 70 MB.
_NUM_BUCKETS = 1 << 15
_MAX_LANGUAGES = 256
_NGRAM_SIZES = range(1, 4)
_PSEUDO_COUNT = 0.1


@dataclass(frozen=True)
class TextModel:
    """Naive Bayes model with one row of n-gram bucket log-probabilities per language."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    def log_likelihoods(self, text: Column) -> Column:
        """Return an array of log-likelihoods by language; all zeros for a text without letters."""

        @arrow_udf("array<double>")
        def text_likelihoods(texts: pa.Array) -> pa.Array:
            chunk_scores = [
                self._of_chunk(texts[chunk]).ravel()
                for chunk in iter_chunk_slices(texts)
            ]
            lengths = np.full(len(texts), len(self.languages))
            return to_list_array(np.concatenate([np.empty(0), *chunk_scores]), lengths)

        return text_likelihoods(text)

    def _of_chunk(self, texts: pa.Array) -> np.ndarray:
        words = _extract_alphabetic_words(texts)
        ngrams = list(
            hash_character_ngrams(words.vocabulary, _NGRAM_SIZES, _NUM_BUCKETS)
        )
        language_scores = []
        for log_probs in self.log_probabilities:
            word_scores = sum(
                sum_runs(log_probs[buckets], counts) for buckets, counts in ngrams
            )
            language_scores.append(sum_runs(word_scores[words.codes], words.lengths))
        # N-grams overlap, so divide by the number of times each letter was counted.
        return np.stack(language_scores, axis=1) / sum(_NGRAM_SIZES)


def train_text_model(docs: DataFrame) -> TextModel:
    """Train on every `text` that has a `lang` label. With no labels, the only language is `und`."""
    labelled_docs = docs.select(lower("lang").alias("lang"), "text").filter(
        length("lang") > 0
    )
    language_rows = labelled_docs.select("lang").distinct().take(_MAX_LANGUAGES + 1)
    if len(language_rows) > _MAX_LANGUAGES:
        raise ValueError(f"a model can have {_MAX_LANGUAGES} languages at most")
    languages = tuple(sorted(row.lang for row in language_rows)) or ("und",)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        totals = np.zeros((len(languages), _NUM_BUCKETS))
        for batch in split_batches(batches):
            for language in batch["lang"].unique():
                words = _extract_alphabetic_words(
                    batch["text"].filter(pc.equal(batch["lang"], language))
                )
                word_counts = np.bincount(words.codes, minlength=len(words.vocabulary))
                language_totals = totals[languages.index(language.as_py())]
                for buckets, counts in hash_character_ngrams(
                    words.vocabulary, _NGRAM_SIZES, _NUM_BUCKETS
                ):
                    language_totals += np.bincount(
                        buckets, np.repeat(word_counts, counts), _NUM_BUCKETS
                    )
        return totals.ravel()

    counts = sum_over_tasks(
        labelled_docs, count_ngrams, len(languages) * _NUM_BUCKETS
    ).reshape(-1, _NUM_BUCKETS)
    counts += _PSEUDO_COUNT
    return TextModel(languages, np.log(counts / counts.sum(axis=1, keepdims=True)))


def _extract_alphabetic_words(texts: pa.Array) -> WordBatch:
    return WordBatch.of(texts).respelled(
        lambda words: pc.replace_substring_regex(
            pc.utf8_lower(words), r"[^\pL\pM]+", ""
        )
    )
