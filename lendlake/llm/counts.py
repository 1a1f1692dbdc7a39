"""Look up corpus-wide token counts for each text without exploding to one row per token.

Texts are hash-partitioned into blocks of a few megabytes. Each block pre-aggregates its token
counts and shuffles them to buckets by token hash. Each bucket sums the partial counts and returns
the totals to the blocks. Both shuffles use packed arrays. A token is sent once per block regardless
of its frequency, and the full count table is never collected or broadcast.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64, zeroifnull
from pyspark.sql.types import StructType

from lendlake.llm.arrays import to_blobs, from_blobs, sorted_distinct
from lendlake.llm.words import CHUNK_BYTES, hash_words

_BYTES_PER_ROW = 32

# Maps texts to a flat array of 64-bit token hashes and the number of tokens in each text.
Tokenizer = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class TokenBatch:
    """Dictionary-encoded tokens: `codes` index into `hashes`; text `i` has `lengths[i]` tokens."""

    hashes: np.ndarray
    codes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, tokenize: Tokenizer) -> TokenBatch:
        """Tokenize texts into a batch whose distinct hashes are in ascending order."""
        hashes, lengths = tokenize(texts)
        return cls(*np.unique(hashes, return_inverse=True), lengths)

    def as_sets(self, order: np.ndarray | None = None) -> TokenBatch:
        """Deduplicate each text's tokens and sort them by their code's position in `order`."""
        order = np.arange(len(self.hashes)) if order is None else order
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        text_prefixes = np.arange(len(self.lengths) + 1) << 32
        keys = sorted_distinct(
            np.repeat(text_prefixes[:-1], self.lengths) | rank[self.codes]
        )
        lengths = np.diff(np.searchsorted(keys, text_prefixes))
        return TokenBatch(self.hashes[order], keys & 0xFFFFFFFF, lengths)


def lower_case_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize texts into hashed lowercase words."""
    return hash_words(pc.utf8_lower(texts))


def estimate_corpus_bytes(texts: DataFrame) -> int:
    """Estimate the corpus size in bytes as uncompressed `text` plus per-row overhead."""
    size = F.sum(zeroifnull(octet_length("text")) + _BYTES_PER_ROW)
    return texts.select(zeroifnull(size)).first()[0]


def choose_block_count(texts: DataFrame, total_bytes: int) -> int:
    """Return a block count that keeps blocks small and is at least the shuffle partition count."""
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(num_partitions, total_bytes // CHUNK_BYTES + 1)


def map_with_counts(
    texts: DataFrame,
    num_blocks: int,
    tokenize: Tokenizer,
    map_block: Callable[[pa.Table, TokenBatch, np.ndarray], pa.Table],
    schema: StructType,
    hash_type: type = np.uint64,
) -> DataFrame:
    """Apply `map_block` to each block of texts, deduplicated by `key`.

    The callback also receives the block's tokens and the corpus count of each of their `hashes`.
    A 32-bit `hash_type` halves shuffle traffic, but about one token in 5,000 then collides with
    another and shares its count.
    """

    def count_block_tokens(block: pa.Table) -> pa.Table:
        hashes, counts = np.unique(
            tokenize(block["text"].combine_chunks())[0], return_counts=True
        )
        buckets, lengths = np.unique(
            (hashes >> 32) * np.uint64(num_blocks) >> 32, return_counts=True
        )
        return pa.table(
            {
                "bucket": buckets.astype(np.int64),
                "sender": np.full(len(buckets), block["block"][0].as_py()),
                "hashes": to_blobs(hashes.astype(hash_type), lengths),
                "counts": to_blobs(counts.astype(np.float32), lengths),
            }
        )

    def sum_bucket_counts(bucket: pa.Table) -> pa.Table:
        hashes, lengths = from_blobs(bucket["hashes"], hash_type)
        _, codes = np.unique(hashes, return_inverse=True)
        totals = np.bincount(codes, from_blobs(bucket["counts"], np.float32)[0])
        packed_totals = to_blobs(totals.astype(np.float32)[codes], lengths)
        return bucket.select(["bucket", "sender"]).append_column(
            "counts", packed_totals
        )

    def apply_with_counts(block: pa.Table, totals: pa.Table) -> pa.Table:
        counts, _ = from_blobs(totals.sort_by("bucket")["counts"], np.float32)
        return map_block(
            block, TokenBatch.of(block["text"].combine_chunks(), tokenize), counts
        )

    blocks = (
        texts.select(
            "key", "text", pmod(xxhash64("key"), lit(num_blocks)).alias("block")
        )
        .repartition("block")
        .dropDuplicates(["block", "key"])
        .groupBy("block")
    )
    totals_df = (
        blocks.applyInArrow(
            count_block_tokens, "bucket long, sender long, hashes binary, counts binary"
        )
        .groupBy("bucket")
        .applyInArrow(sum_bucket_counts, "bucket long, sender long, counts binary")
    )
    return blocks.cogroup(totals_df.groupBy("sender")).applyInArrow(
        apply_with_counts, schema
    )
