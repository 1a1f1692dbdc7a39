"""Encode text as token ids using the vocabulary file of a public tokenizer."""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from lendlake.llm.arrays import (
    to_blobs,
    to_list_array,
    from_blobs,
    lengths_to_offsets,
    sum_runs,
)
from lendlake.llm.words import WordBatch

# Maximum number of words in an encoder's token id cache. With the hash slots, it takes 60 MB.
_REMEMBERED_WORDS = 1_500_000
_SLOTS = 1 << 22
_STRINGS_PER_CALL = 500
_IS_PUNCTUATION = np.isin(np.arange(256), list(b"!,.:;?"))

# The flattened token ids of a batch of strings, and the token count per string.
EncodedBatch = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON `definition` and its end-of-document token id.

    Set `by_word` for a tokenizer that drops whitespace and splits punctuation from letters. Each
    distinct word is then tokenized only once, which gives the same ids several times faster.
    """

    definition: str
    end_id: int
    by_word: bool = False

    @classmethod
    def load(
        cls, name: str, end_id: int, by_word: bool = False, folder: str | None = None
    ) -> Vocabulary:
        """Load a `tokenizers` file from a local folder, which defaults to `TOKENIZER_DIR`."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], name)
        return cls(path.read_text(encoding="utf-8"), end_id, by_word)


class Encoder:
    """Tokenizes batches into the smallest dtype that fits all ids, caching the ids of each word."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._vocabulary = vocabulary
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

        token_to_id = self._tokenizer.get_vocab()
        self._id_type = np.min_scalar_type(
            max(vocabulary.end_id, *token_to_id.values())
        )
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None) or ()
        self._ends_word = np.zeros(max(token_to_id.values()) + 1, bool)
        self._ends_word[
            [id_ for token, id_ in token_to_id.items() if token.endswith(suffix)]
        ] = True

        self._slots = np.zeros(_SLOTS, np.int32)
        self._known_words = pa.array([""])
        self._known_ids = to_list_array(*self._separately([""]))

    def encode(self, texts: pa.Array, words: WordBatch) -> EncodedBatch:
        """Encode the texts as token ids, appending the end-of-document id to each.

        `words` must be the result of `split_words_and_punctuation(texts)`.
        """
        if self._vocabulary.by_word:
            ids_per_word = self._ids_of(words).take(words.codes)
            ids = ids_per_word.flatten().to_numpy()
            counts = sum_runs(
                pc.list_value_length(ids_per_word).to_numpy(), words.lengths
            )
        else:
            ids, counts = self._in_calls(texts.fill_null(""), self._separately)
        return np.insert(ids, np.cumsum(counts), self._vocabulary.end_id), counts + 1

    def _ids_of(self, words: WordBatch) -> pa.Array:
        """Return the token ids of each distinct word, tokenizing only the cache misses."""
        distinct_words = words.vocabulary.cast(pa.string())
        slots = words.vocabulary_hashes % _SLOTS
        cache_indices = self._slots[slots]
        misses = np.flatnonzero(
            pc.not_equal(self._known_words.take(cache_indices), distinct_words)
        )
        is_alpha = np.asarray(pc.utf8_is_alpha(distinct_words.take(misses)))
        alpha_misses = misses[is_alpha]
        non_alpha_misses = misses[~is_alpha]
        ids = pa.concat_arrays(
            [
                self._known_ids,
                to_list_array(
                    *self._in_calls(distinct_words.take(alpha_misses), self._together)
                ),
                to_list_array(
                    *self._in_calls(
                        distinct_words.take(non_alpha_misses), self._separately
                    )
                ),
            ]
        )
        new_codes = np.concatenate([alpha_misses, non_alpha_misses])
        cache_indices[new_codes] = np.arange(len(self._known_ids), len(ids))
        if len(ids) <= _REMEMBERED_WORDS:
            # On a slot collision, keep the earlier word, which is more likely to be frequent.
            insertable_codes = new_codes[self._slots[slots[new_codes]] == 0]
            self._slots[slots[insertable_codes]] = cache_indices[insertable_codes]
            self._known_words = pa.concat_arrays(
                [self._known_words, distinct_words.take(new_codes)]
            )
            self._known_ids = ids
        return ids.take(cache_indices)

    def _in_calls(
        self, strings: pa.Array, encode_fn: Callable[[Sequence[str]], EncodedBatch]
    ) -> EncodedBatch:
        values = strings.to_numpy(zero_copy_only=False)
        chunks = np.array_split(values, len(values) // _STRINGS_PER_CALL + 1)
        ids, counts = zip(*map(encode_fn, chunks))
        return np.concatenate(ids), np.concatenate(counts)

    def _together(self, words: Sequence[str]) -> EncodedBatch:
        """Tokenize the words as one joined string, which is twice as fast.

        Falls back to tokenizing them separately if the ids do not mark every word boundary.
        """
        ids, _ = self._separately([" ".join(words)])
        word_ends = np.flatnonzero(self._ends_word[ids])
        if len(word_ends) != len(words):
            return self._separately(words)
        return ids, np.diff(word_ends, prepend=-1)

    def _separately(self, texts: Sequence[str]) -> EncodedBatch:
        encodings = self._tokenizer.encode_batch_fast(
            list(texts), add_special_tokens=False
        )
        ids_per_text = [encoding.ids for encoding in encodings]
        ids = np.fromiter(chain.from_iterable(ids_per_text), self._id_type)
        return ids, np.fromiter(map(len, ids_per_text), np.int64)


def split_words_and_punctuation(texts: pa.Array) -> WordBatch:
    """Split on whitespace, and before punctuation that follows a lowercase ASCII letter."""
    data, lengths = from_blobs(texts.fill_null("").cast(pa.binary()), np.uint8)
    punct_offsets = np.flatnonzero(
        np.frombuffer(data.tobytes().translate(_IS_PUNCTUATION), bool)
    )
    punct_offsets = punct_offsets[
        (data[punct_offsets - 1] >= ord("a")) & (data[punct_offsets - 1] <= ord("z"))
    ]
    added_spaces = np.diff(np.searchsorted(punct_offsets, lengths_to_offsets(lengths)))
    return WordBatch.of(
        to_blobs(np.insert(data, punct_offsets, ord(" ")), lengths + added_spaces).view(
            pa.string()
        )
    )
