"""Tokenise and dictionary-encode texts so that each distinct word is processed once per batch."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from lendlake.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    concat_ranges,
    reuse_freed_memory,
    sum_runs,
    mix64,
)

# Bytes of text a task processes at a time. Its arrays take about 25 times as much memory.
CHUNK_BYTES = 4 << 20


def iter_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive slices of about `CHUNK_BYTES` each. A single text is never split."""
    chunk_ids = (
        np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy()) // CHUNK_BYTES
    )
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(texts)]))


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about `CHUNK_BYTES` of `column`."""
    return (
        batch[bounds]
        for batch in batches
        for bounds in iter_chunk_slices(batch[column])
    )


def coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate small record batches until they reach `CHUNK_BYTES`."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(buffered.nbytes for buffered in buffer) >= CHUNK_BYTES:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def letters_and_digits(words: pa.Array) -> pa.Array:
    """Lowercase the words and strip punctuation and symbols."""
    return pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL\pM\pN]+", "")


@dataclass(frozen=True)
class WordBatch:
    """Dictionary-encoded texts: text `i` has `lengths[i]` words; `codes` index the `vocabulary`."""

    lengths: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> WordBatch:
        """Tokenise texts on ASCII whitespace (space, and tab through carriage return)."""
        word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        encoded = word_lists.flatten().dictionary_encode()
        lengths = pc.list_value_length(word_lists).to_numpy().astype(np.int64)
        return cls(
            lengths, encoded.indices.to_numpy(), encoded.dictionary
        )._without_empty()

    def respelled(self, transform: Callable[[pa.Array], pa.Array]) -> WordBatch:
        """Apply `transform` to the vocabulary, merging duplicates and dropping empty words."""
        encoded = transform(self.vocabulary).dictionary_encode()
        codes = encoded.indices.to_numpy()[self.codes]
        return WordBatch(self.lengths, codes, encoded.dictionary)._without_empty()

    @cached_property
    def vocabulary_hashes(self) -> np.ndarray:
        """The hash of each distinct word."""
        return hash_strings(self.vocabulary)

    def hashes(self) -> np.ndarray:
        """Return the hash of each word in each text."""
        return self.vocabulary_hashes[self.codes]

    def _without_empty(self) -> WordBatch:
        empty_code = pc.index(self.vocabulary, "").as_py()
        if empty_code < 0:
            return self
        is_non_empty = self.codes != empty_code
        lengths = sum_runs(is_non_empty.astype(np.int64), self.lengths)
        return WordBatch(lengths, self.codes[is_non_empty], self.vocabulary)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each word, split as in `WordBatch.of`, and the word count per text.

    Reads the texts eight bytes at a time, which is faster when the word strings are not needed.
    """
    reuse_freed_memory()
    padded = pc.binary_join_element_wise(texts.fill_null(""), "", " ")
    data = np.frombuffer(
        b"".join([*padded.cast(pa.binary()).to_numpy(False), b" " * 8]), np.uint8
    )
    in_word = (data != ord(" ")) & (data - np.uint8(ord("\t")) > ord("\r") - ord("\t"))
    starts, ends = (
        np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
    )
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)

    def read_block(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return uint64_view[start] << (8 * np.maximum(start + 8 - end, 0)).view(
            np.uint64
        )

    sizes = ends - starts
    hashes = mix64(read_block(starts, ends) + sizes.view(np.uint64) * GOLDEN_GAMMA)
    long_idx = np.flatnonzero(sizes > 8)
    tail_counts = (sizes[long_idx] - 1) // 8
    word_idx = np.repeat(long_idx, tail_counts)
    offsets = 8 * concat_ranges(np.ones_like(tail_counts), tail_counts)
    tail_hashes = mix64(
        mix64(read_block(starts[word_idx] + offsets, ends[word_idx]))
        + offsets.view(np.uint64)
    )
    hashes[long_idx] = mix64(hashes[long_idx] + sum_runs(tail_hashes, tail_counts))
    return hashes, np.diff(
        np.searchsorted(starts, lengths_to_offsets(pc.binary_length(padded).to_numpy()))
    )


def hash_word_ngrams(
    hashes: np.ndarray, lengths: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word n-gram within a text, in order, and the count per text."""
    counts = np.maximum(lengths - n + 1, 0)
    ngram_hashes = hashes
    for shift in range(1, n):
        ngram_hashes = mix64(ngram_hashes[:-1] * GOLDEN_GAMMA + hashes[shift:])
    return ngram_hashes[concat_ranges(lengths_to_offsets(lengths)[:-1], counts)], counts


def hash_character_ngrams(
    vocabulary: pa.Array, sizes: range, num_buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each size, yield the hash bucket of every character n-gram and the count per word.

    Words are padded with a space on each side, so prefixes and suffixes get distinct n-grams.
    """
    padded_text = f" {'  '.join(vocabulary.to_numpy(zero_copy_only=False))} "
    code_points = np.frombuffer(padded_text.encode("utf-32-le"), "<u4")
    lengths = pc.utf8_length(vocabulary).to_numpy() + 2
    starts = lengths_to_offsets(lengths)[:-1]
    ngram_hashes = np.ones(len(code_points) + 1, np.uint64)
    for size in range(1, sizes.stop):
        ngram_hashes = (ngram_hashes[:-1] ^ code_points[size - 1 :]) * GOLDEN_GAMMA
        if size in sizes:
            counts = np.maximum(lengths - size + 1, 0)
            high_bits = ngram_hashes[concat_ranges(starts, counts)] >> 32
            yield (high_bits * np.uint64(num_buckets) >> 32).astype(np.int32), counts
