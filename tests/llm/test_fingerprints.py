from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lendlake.llm.fingerprints import (
    Syncmers,
    format_fingerprint,
    fingerprint_documents,
    likeness,
)
from tests.build import make_df, collect_sorted_rows
from tests.llm.corpus import TextGenerator, documents, make_edge_case_rows

SYNCMERS = Syncmers(k=12, s=4)


def compare_text_pairs(spark, pairs, compare, preprocess):
    pairs_df = make_df(
        spark, "n int, one string, other string", [(n, *p) for n, p in enumerate(pairs)]
    )
    result_col = compare(preprocess(col("one")), preprocess(col("other")))
    return [row[1] for row in pairs_df.select("n", result_col).orderBy("n").collect()]


def test_anchors_match_reference_closed_syncmers(spark):
    rows = list(enumerate(text for _, text in make_edge_case_rows(TextGenerator())))
    bytes_by_id = {n: (text or "").encode() for n, text in rows}
    smers = {
        (text[i : i + 4],) for text in bytes_by_id.values() for i in range(len(text))
    }
    smer_hashes = dict(
        make_df(spark, "part binary", smers).select("part", F.hash("part")).collect()
    )

    result_df = fingerprint_documents(documents(spark, rows), SYNCMERS)
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()
    kmer_by_hash = {}
    for doc_id, anchors in result_df.collect():
        text = bytes_by_id[doc_id]
        hashes = [smer_hashes[text[i : i + 4]] for i in range(len(text) - 3)]
        windows = {i: hashes[i : i + 9] for i in range(len(text) - 11)}
        expected = [
            i for i, window in windows.items() if min(window) in (window[0], window[-1])
        ]
        assert [anchor.position for anchor in anchors] == (expected or [0] * bool(text))
        assert all(next_pos - pos <= 12 - 4 for pos, next_pos in pairwise(expected))
        for pos, kmer_hash in anchors:
            assert (
                kmer_by_hash.setdefault(kmer_hash, text[pos : pos + 12])
                == text[pos : pos + 12]
            )


def test_similarity_reflects_text_overlap(spark):
    text = TextGenerator(1).text(600)
    other_text = TextGenerator(2).text(600)
    pairs = [(text, text), (None, ""), ("a", "a"), ("a", ""), (text, other_text)]
    pairs.append((text, text[: len(text) // 2] + other_text[: len(text) // 2]))
    similarities = compare_text_pairs(spark, pairs, likeness, Syncmers().fingerprint)
    assert similarities == pytest.approx([1, 1, 1, 0, 0, 1 / 3], abs=0.04)


def test_text_without_syncmers_falls_back_to_full_text_hash(spark):
    texts = [TextGenerator(seed).text(20)[: 24 + seed % 14] for seed in range(140)]
    smers = {
        (f"{text}{suffix}"[i : i + 8],)
        for text in texts
        for suffix in "!?"
        for i in range(31)
    }
    smer_hashes = dict(
        make_df(spark, "part string", smers).select("part", F.hash("part")).collect()
    )

    def has_syncmer(text):
        hashes = [smer_hashes[text[i : i + 8]] for i in range(len(text) - 7)]
        windows = [hashes[i : i + 17] for i in range(len(text) - 23)]
        return any(min(window) in (window[0], window[-1]) for window in windows)

    pairs = [(f"{text}!", f"{text}?") for text in texts]
    pairs = [pair for pair in pairs if not any(map(has_syncmer, pair))]
    assert len(pairs) > 20
    identical_pairs = [(left, left) for left, _ in pairs]
    similarities = compare_text_pairs(
        spark, pairs + identical_pairs, likeness, Syncmers().fingerprint
    )
    assert similarities == [0] * len(pairs) + [1] * len(identical_pairs)


def test_shared_spans_locate_moved_passages(spark):
    first = TextGenerator(1).text(100)
    second = TextGenerator(2, "ab ec id of ug ha je").text(100)
    pairs = [
        (f"{first}#{second}", f"{second}%%%%{first}"),
        (first, second),
        (None, first),
    ]
    moved, unrelated, empty = compare_text_pairs(
        spark, pairs, Syncmers().shared_spans, Syncmers().anchors
    )
    assert unrelated == empty == []
    for (left_start, right_start, length), passage in zip(
        moved, (first, second), strict=True
    ):
        assert pairs[0][0][left_start:][:length] == pairs[0][1][right_start:][:length]
        assert len(passage) - 32 <= length <= len(passage)


def test_empty_input_returns_no_rows_and_missing_text_has_empty_fingerprint(spark):
    assert fingerprint_documents(documents(spark, [])).collect() == []
    docs_df = documents(spark, [(1, None), (2, "")])
    hex_df = docs_df.select(
        format_fingerprint(SYNCMERS.fingerprint(docs_df.text)).alias("hex")
    )
    assert collect_sorted_rows(hex_df) == [("",), ("",)]
