"""A bounded-size Bloom filter, built with Spark and queried with NumPy inside tasks."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    call_function,
    lit,
    shiftright,
    shiftrightunsigned,
)

# A hash's high bits index one of up to 2**21 words (16 MB); five low 6-bit fields select its bits.
_MAX_WORD_INDEX_BITS = 21
_BIT_SHIFTS = (0, 6, 12, 18, 24)


@dataclass(frozen=True)
class BloomFilter:
    """A filter with no false negatives, and 1% false positives at maximum size with 10M members."""

    words: np.ndarray
    shift: int

    @classmethod
    def of(
        cls, df: DataFrame, hashes: Column | str, bits_per_row: int = 512
    ) -> BloomFilter:
        """Build a filter from a column of 64-bit hashes."""
        shift = 64 - min(
            (bits_per_row * df.count() // 64 + 1).bit_length(), _MAX_WORD_INDEX_BITS
        )
        one = lit(1).cast("long")
        positions = (
            shiftright(hashes, n).bitwiseAND(63).cast("int") for n in _BIT_SHIFTS
        )
        mask = reduce(
            Column.bitwiseOR, (call_function("shiftleft", one, i) for i in positions)
        )
        word_index = shiftrightunsigned(hashes, shift).alias("word")
        word_masks = df.groupBy(word_index).agg(bit_or(mask).alias("bits")).toArrow()
        words = np.zeros(1 << (64 - shift), np.int64)
        words[word_masks["word"].to_numpy()] = word_masks["bits"].to_numpy()
        return cls(words.view(np.uint64), shift)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the unsigned hashes that the filter might contain."""
        words = self.words[hashes >> self.shift]
        bits = (words >> (hashes >> n & 63) for n in _BIT_SHIFTS)
        return reduce(np.bitwise_and, bits) & 1 == 1

    def passes(self, hashes: Column) -> Column:
        """Apply `may_hold` to a Spark column, which must not contain nulls."""

        @arrow_udf("boolean")
        def in_bloom_filter(values: pa.Array) -> pa.Array:
            return pa.array(self.may_hold(values.to_numpy().view(np.uint64)))

        return in_bloom_filter(hashes)
