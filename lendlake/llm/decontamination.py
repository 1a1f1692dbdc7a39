"""Detect benchmark items in training documents, including edited or truncated copies.

Each item's rare word n-grams serve as seeds. Documents are joined to items on these seeds, and the
passage around each hit is aligned with the item, ignoring case, punctuation and whitespace. A
bounded-size Bloom filter drops nearly all n-grams before the join, so the benchmark can be any size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    get,
    greatest,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    log,
    monotonically_increasing_id,
    percent_rank,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from lendlake.llm.alignment import MATCH, Alignment, align
from lendlake.llm.arrays import to_blobs, to_list_array, concat_ranges, sum_runs
from lendlake.llm.bloom import BloomFilter
from lendlake.llm.frames import (
    select_keyed_rows,
    select_keyed_texts,
    store,
    stored_briefly,
    build_keyed_schema,
)
from lendlake.llm.words import (
    WordBatch,
    split_batches,
    letters_and_digits,
    hash_word_ngrams,
)

# Words are only compared within a single passage, so 32 of the 64 hash bits are enough.
_ALIGNMENT_WORD_DTYPE = np.uint32
_MATCH_COLUMNS = ("item_id", "score", "best_score", "start_word", "end_word")


@dataclass(frozen=True)
class MatchingSettings:
    """Thresholds for seed selection and match detection.

    An n-gram of `seed_words` words is a seed if the product of its words' corpus frequencies is at
    most `seed_rate`, regardless of how many items contain it. The rarest `seed_share` of each
    item's n-grams are always seeds, with n-grams in more than `seed_items` items ranked last. The
    rarest n-gram in every window long enough to match is also a seed, so no exact copy is missed.

    A match must score at least as high as an exact run of `similarity` times the item's word
    count. That run length is clamped between `least_words` and `enough_words`, so an item with
    fewer than `least_words` words, or no text, never matches.
    """

    seed_words: int = 3
    seed_rate: float = 1e-8
    seed_items: int = 20
    seed_share: float = 1 / 3
    similarity: float = 0.5
    least_words: int = 5
    enough_words: int = 13

    def required_score(self, item_length: int) -> float:
        """Return the minimum alignment score needed to match an item of `item_length` words."""
        return MATCH * min(
            max(self.similarity * item_length, self.least_words), self.enough_words
        )


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: MatchingSettings = MatchingSettings(),
) -> DataFrame:
    """Return the best match for each matching pair of document and benchmark item.

    `benchmark` must have `item_id` and `text` columns. Each result row has the document's `key`,
    the `item_id`, the alignment `score`, its ratio to a perfect score as `similarity`, and the
    matched word range `[start_word, end_word)`.
    """
    texts = select_keyed_texts(docs)
    items = store(_prepare_benchmark_items(benchmark, settings.seed_words), "items")
    seeds = store(_select_seeds(items, texts, settings), "seeds")
    with stored_briefly(
        _find_candidate_documents(texts, seeds, settings.seed_words), "hits"
    ) as candidate_docs:
        origins = sort_array(collect_set(col("hit.position") - col("item_position")))
        candidate_items = (
            candidate_docs.select("key", explode("hits").alias("hit"))
            .join(seeds, col("hit.ngram") == col("ngram"))
            .groupBy("key", "item")
            .agg(origins.alias("origins"))
            .join(items, "item")
            .groupBy("key")
            .agg(collect_list(struct("item_id", "words", "origins")).alias("leads"))
        )
        matches = (
            candidate_docs.select("key", "words")
            .join(candidate_items, "key")
            .mapInArrow(
                lambda batches: (
                    _find_batch_matches(batch, settings)
                    for batch in split_batches(batches, "words")
                ),
                build_keyed_schema(
                    texts, ", ".join(f"{name} long" for name in _MATCH_COLUMNS)
                ),
            )
        )
        similarity = col("score") / col("best_score")
        return store(
            matches.withColumn("similarity", similarity).drop("best_score"), "copies"
        )


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: MatchingSettings = MatchingSettings(),
) -> DataFrame:
    """Return each row's `contaminated` flag, number of matched items and best match."""
    best_match = F.max(struct("similarity", "item_id", "start_word", "end_word")).alias(
        "closest"
    )
    matches_by_doc = find_benchmark_matches(docs, benchmark, settings).groupBy("key")
    return (
        select_keyed_texts(docs)
        .join(matches_by_doc.agg(count("*").alias("items"), best_match), "key", "left")
        .select(
            "key.doc_id",
            isnotnull("items").alias("contaminated"),
            zeroifnull("items").alias("matched_items"),
            zeroifnull("closest.similarity").alias("similarity"),
            "closest.item_id",
            "closest.start_word",
            "closest.end_word",
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: MatchingSettings = MatchingSettings(),
) -> DataFrame:
    """Drop rows that match any benchmark item, preserving all input columns."""
    matches = find_benchmark_matches(docs, benchmark, settings)
    return select_keyed_rows(docs).join(matches, "key", "left_anti").select("row.*")


def _extract_normalized_words(texts: pa.Array) -> WordBatch:
    return WordBatch.of(texts).respelled(letters_and_digits)


def _prepare_benchmark_items(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    """Return distinct items with a surrogate key, `words` for alignment, `hashes` and `ngrams`."""

    def tokenize_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = _extract_normalized_words(batch["text"])
            hashes = words.hashes()
            ngrams, counts = hash_word_ngrams(hashes, words.lengths, ngram_size)
            yield pa.record_batch(
                {
                    "item_id": batch["item_id"],
                    "words": to_blobs(
                        hashes.astype(_ALIGNMENT_WORD_DTYPE), words.lengths
                    ),
                    "hashes": to_list_array(hashes.view(np.int64), words.lengths),
                    "ngrams": to_list_array(ngrams.view(np.int64), counts),
                }
            )

    return (
        benchmark.select(col("item_id").cast("long"), "text")
        .distinct()
        .mapInArrow(
            tokenize_items,
            "item_id long, words binary, hashes array<long>, ngrams array<long>",
        )
        .withColumn("item", monotonically_increasing_id())
    )


def _select_seeds(
    items: DataFrame, texts: DataFrame, settings: MatchingSettings
) -> DataFrame:
    """Return the `ngram`, `item` and `item_position` of every seed."""
    length = size("hashes").alias("item_words")
    words = posexplode("hashes")
    positions = items.select(
        "item", "ngrams", length, words.alias("item_position", "word")
    )
    positions = positions.withColumn("ngram", get("ngrams", "item_position")).drop(
        "ngrams"
    )
    word_counts = store(
        _count_words(texts, BloomFilter.of(positions, "word")), "word-counts"
    )
    total_words = word_counts.select(zeroifnull(F.sum("count"))).first()[0]
    item_counts = (
        positions.dropna().groupBy("ngram").agg(count_distinct("item").alias("items"))
    )

    item_window = Window.partitionBy("item")
    ngram_window = item_window.orderBy("item_position").rowsBetween(
        0, settings.seed_words - 1
    )
    log_frequency = log((zeroifnull("count") + 1) / (total_words + 1))
    is_boilerplate = col("items") > settings.seed_items
    rank = percent_rank().over(item_window.orderBy(is_boilerplate, "log_rate"))
    is_rare = col("log_rate") <= math.log(settings.seed_rate)
    return (
        positions.join(word_counts, "word", "left")
        .withColumn("log_rate", F.sum(log_frequency).over(ngram_window))
        .join(item_counts, "ngram")
        .withColumn(
            "chosen",
            is_rare | (rank <= settings.seed_share) | _is_rarest_in_window(settings),
        )
        .filter("chosen")
        .select("ngram", "item", "item_position")
    )


def _is_rarest_in_window(settings: MatchingSettings) -> Column:
    """Check whether an n-gram is the leftmost rarest in any item window long enough to match."""
    scaled_length = ceil(settings.similarity * col("item_words"))
    min_length = least(
        greatest(scaled_length, lit(settings.least_words)), lit(settings.enough_words)
    )
    window = Window.partitionBy("item").orderBy("item_position")
    log_rate = col("log_rate")
    offsets = range(1, settings.enough_words + 1)

    def count_leading_true(conditions: list[Column]) -> Column:
        stop_indices = [
            when(~cond.eqNullSafe(True), i) for i, cond in enumerate(conditions)
        ]
        return coalesce(*stop_indices, lit(len(conditions)))

    num_before = count_leading_true(
        [lag(log_rate, n).over(window) > log_rate for n in offsets]
    )
    num_after = count_leading_true(
        [lead(log_rate, n).over(window) >= log_rate for n in offsets]
    )
    return num_before + settings.seed_words + num_after >= min_length


def _count_words(texts: DataFrame, word_filter: BloomFilter) -> DataFrame:
    """Count each corpus word that passes the filter, grouping all others under a null `word`."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = _extract_normalized_words(batch["text"])
            in_filter = word_filter.may_hold(words.vocabulary_hashes)
            counts = np.bincount(words.codes, minlength=len(in_filter))[in_filter]
            hashes = pa.array(words.vocabulary_hashes[in_filter].view(np.int64))
            yield pa.record_batch(
                {
                    "word": pa.concat_arrays([hashes, pa.nulls(1, pa.int64())]),
                    "count": np.append(counts, len(words.codes) - counts.sum()),
                }
            )

    partial_counts = texts.select("text").mapInArrow(
        count_batches, "word long, count long"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _find_candidate_documents(
    texts: DataFrame, seeds: DataFrame, ngram_size: int
) -> DataFrame:
    """Return documents that might contain a seed, with their `words` and Bloom filter `hits`."""
    seed_filter = BloomFilter.of(seeds, "ngram")

    def find_seed_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = _extract_normalized_words(batch["text"])
            hashes = words.hashes()
            ngrams, counts = hash_word_ngrams(hashes, words.lengths, ngram_size)
            is_hit = seed_filter.may_hold(ngrams)
            positions = concat_ranges(np.zeros_like(counts), counts)
            hits = pa.StructArray.from_arrays(
                [ngrams[is_hit].view(np.int64), positions[is_hit]],
                ["ngram", "position"],
            )
            hit_counts = sum_runs(is_hit.astype(np.int64), counts)
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "words": to_blobs(
                        hashes.astype(_ALIGNMENT_WORD_DTYPE), words.lengths
                    ),
                    "hits": to_list_array(hits, hit_counts),
                }
            ).filter(hit_counts > 0)

    columns_ddl = "words binary, hits array<struct<ngram: long, position: long>>"
    return texts.mapInArrow(find_seed_hits, build_keyed_schema(texts, columns_ddl))


def _find_batch_matches(
    batch: pa.RecordBatch, settings: MatchingSettings
) -> pa.RecordBatch:
    matches = []
    for index, doc in enumerate(batch.select(["words", "leads"]).to_pylist()):
        words = np.frombuffer(doc["words"], _ALIGNMENT_WORD_DTYPE)
        for candidate in doc["leads"]:
            item = np.frombuffer(candidate["words"], _ALIGNMENT_WORD_DTYPE)
            best = max(
                _align_around_seeds(item, words, np.array(candidate["origins"])),
                key=lambda a: a.score,
            )
            if best.score >= settings.required_score(len(item)):
                matches.append(
                    (
                        index,
                        candidate["item_id"],
                        best.score,
                        MATCH * len(item),
                        *best[1:],
                    )
                )
    fields = range(1 + len(_MATCH_COLUMNS))
    row_indices, *columns = (
        pa.array([match[i] for match in matches], pa.int64()) for i in fields
    )
    return pa.record_batch(
        [batch["key"].take(row_indices), *columns], ["key", *_MATCH_COLUMNS]
    )


def _align_around_seeds(
    item: np.ndarray, words: np.ndarray, origins: np.ndarray
) -> Iterator[Alignment]:
    """Align the item at each cluster of seed-implied starts, padding both sides by its length."""
    for cluster in np.split(
        origins, np.flatnonzero(np.diff(origins) > 3 * len(item)) + 1
    ):
        offset = max(int(cluster[0]) - len(item), 0)
        score, start, end = align(item, words[offset : cluster[-1] + 2 * len(item)])
        yield Alignment(score, offset + start, offset + end)
