"""Pack documents into training sequences so that similar documents share a context window.

Each document's hashed word counts are randomly projected to a few dimensions. Documents are
range-sorted by their Hilbert curve index in that space, concatenated, and split at every multiple
of the sequence length, so only the final sequence needs padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    repeat,
    sort_array,
    spark_partition_id,
    struct,
    unhex,
    when,
)

from lendlake.llm.arrays import to_blobs, from_blobs, lengths_to_run_ids, concat_ranges
from lendlake.llm.frames import (
    select_keyed_texts,
    cache_per_worker,
    store,
    build_keyed_schema,
)
from lendlake.llm.hilbert import hilbert_keys
from lendlake.llm.tokens import Encoder, Vocabulary, split_words_and_punctuation
from lendlake.llm.words import WordBatch, split_batches
from lendlake.operators.ordered import ordered_scan

_MAX_HASHED_WORDS = 512
_TOKEN_ID_DTYPE = np.dtype("<u4")
_PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "curve_key long, ids binary"
)


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    sequence_length: int = 2048,
    dimensions: int = 6,
    seed: int = 0,
) -> DataFrame:
    """Return one row per document piece, with its token `ids` encoded as little-endian uint32.

    A piece holds `length` of its document's `doc_tokens` tokens, beginning at `start`, and is
    placed at `offset` in sequence `sequence_id`. Every input row is packed, including duplicates.
    An empty or null text yields only the end token, and a long text spans consecutive sequences.
    Documents with the same `curve_key` are ordered by id. Empty input produces no pieces.
    """
    tokenized = store(_tokenize_documents(docs, vocabulary, dimensions, seed), "tokens")

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _split_into_pieces(batch, sequence_length)
            for batch in split_batches(batches, "ids")
        )

    return (
        tokenized.join(_compute_token_offsets(tokenized), "row")
        .selectExpr(
            "bigint(key.doc_id) AS doc_id", "curve_key", "position", "doc_tokens", "ids"
        )
        .mapInArrow(split_documents, _PIECES_SCHEMA)
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its `ids`, unpadded `length`, `doc_ids` and `offsets`.

    A short sequence is padded to the full length, unless its length is a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    length = col("length")
    pad_length = when(bit_count(length) == 1, 0).otherwise(sequence_length - length)
    padding = unhex(
        repeat(lit(np.array(pad_id, _TOKEN_ID_DTYPE).tobytes().hex()), pad_length)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"), F.sum("length").alias("length"))
        .select(
            "sequence_id",
            "length",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
            concat(
                aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)),
                padding,
            ).alias("ids"),
        )
    )


def compute_curve_keys(words: WordBatch, dimensions: int, seed: int) -> np.ndarray:
    """Compute the Hilbert curve key of each text. Texts with similar words get nearby keys."""
    num_texts = len(words.lengths)
    buckets = (words.hashes() % _MAX_HASHED_WORDS).astype(np.int64)
    flat_indices = (
        lengths_to_run_ids(words.lengths).astype(np.int64) * _MAX_HASHED_WORDS + buckets
    )
    counts = np.bincount(flat_indices, minlength=num_texts * _MAX_HASHED_WORDS).reshape(
        num_texts, _MAX_HASHED_WORDS
    )
    vectors = counts - counts.mean(axis=1, keepdims=True)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    projected = vectors @ np.random.default_rng(seed).normal(
        size=(_MAX_HASHED_WORDS, dimensions)
    )
    # A projected unit vector is standard normal; this sigmoid makes it roughly uniform on [0, 1].
    uniform_coords = 1 / (1 + np.exp(-1.7 * projected))
    bits = min(63 // dimensions, 16)
    return hilbert_keys((uniform_coords * ((1 << bits) - 1)).round(), bits)


def _tokenize_documents(
    docs: DataFrame, vocabulary: Vocabulary, dimensions: int, seed: int
) -> DataFrame:
    get_encoder = cache_per_worker(docs.sparkSession, lambda: Encoder(vocabulary))

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = split_words_and_punctuation(batch["text"])
            token_ids, token_counts = get_encoder().encode(batch["text"], words)
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "curve_key": compute_curve_keys(words, dimensions, seed),
                    "doc_tokens": token_counts.astype(np.int64),
                    "ids": to_blobs(token_ids, token_counts),
                }
            )

    texts = select_keyed_texts(docs)
    schema = build_keyed_schema(texts, "curve_key long, doc_tokens long, ids binary")
    return texts.mapInArrow(tokenize, schema).withColumn(
        "row", monotonically_increasing_id()
    )


def _compute_token_offsets(tokenized: DataFrame) -> DataFrame:
    """Compute each document's global token offset in curve order, without shuffling token ids.

    The range partitions are materialized because Spark resamples their bounds on every sort. The
    partition key includes the id to avoid skew when many duplicates share one curve key.
    """
    sort_keys = ["curve_key", "key", "row"]
    partitioned = tokenized.drop("ids").repartitionByRange(*sort_keys)
    partitioned = store(
        partitioned.withColumn("range", spark_partition_id()), "curve-ranges"
    )
    end_offsets = ordered_scan(
        partitioned, [], sort_keys, col("range"), running={"end": col("doc_tokens")}
    )
    return end_offsets.select("row", (col("end") - col("doc_tokens")).alias("position"))


def _split_into_pieces(batch: pa.RecordBatch, sequence_length: int) -> pa.RecordBatch:
    token_bytes = from_blobs(batch["ids"], np.uint8)[0]
    doc_tokens = batch["doc_tokens"].to_numpy()
    token_ids = token_bytes.view(f"u{len(token_bytes) // doc_tokens.sum()}")
    doc_starts = batch["position"].to_numpy()
    doc_ends = doc_starts + doc_tokens
    first_sequence_ids = doc_starts // sequence_length
    piece_counts = (doc_ends - 1) // sequence_length - first_sequence_ids + 1
    doc_indices = lengths_to_run_ids(piece_counts)
    sequence_ids = concat_ranges(first_sequence_ids, piece_counts)
    piece_starts = np.maximum(doc_starts[doc_indices], sequence_ids * sequence_length)
    piece_lengths = (
        np.minimum(doc_ends[doc_indices], (sequence_ids + 1) * sequence_length)
        - piece_starts
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_indices),
            "start": piece_starts - doc_starts[doc_indices],
            "length": piece_lengths,
            "doc_tokens": doc_tokens[doc_indices],
            "sequence_id": sequence_ids,
            "offset": piece_starts % sequence_length,
            "curve_key": batch["curve_key"].take(doc_indices),
            "ids": to_blobs(token_ids.astype(_TOKEN_ID_DTYPE), piece_lengths),
        }
    )
