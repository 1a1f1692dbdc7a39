import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lendlake.llm.alignment import GAP, MATCH, MISMATCH, align
from lendlake.llm.decontamination import (
    MatchingSettings,
    drop_contaminated,
    flag_contamination,
)
from tests.build import make_df, collect_sorted_rows
from tests.llm.corpus import TextGenerator, documents, make_edge_case_rows

SEQUENCES = st.lists(st.integers(0, 3), max_size=14)


def benchmark(spark, rows):
    return make_df(spark, "item_id bigint, text string", rows)


def reference_smith_waterman_score(item, passage):
    """Compute the Smith-Waterman score with the textbook cell-by-cell algorithm."""
    scores = [[0] * (len(passage) + 1) for _ in range(len(item) + 1)]
    for i, item_token in enumerate(item):
        for j, passage_token in enumerate(passage):
            diagonal = scores[i][j] + (
                MATCH if item_token == passage_token else MISMATCH
            )
            scores[i + 1][j + 1] = max(
                0, diagonal, scores[i][j + 1] + GAP, scores[i + 1][j] + GAP
            )
    return max(map(max, scores))


@settings(deadline=None, database=None)
@given(SEQUENCES, SEQUENCES)
def test_alignment_score_and_span_match_reference(item, passage):
    score, start, end = align(np.array(item), np.array(passage))
    assert (
        score
        == reference_smith_waterman_score(item, passage)
        == reference_smith_waterman_score(item, passage[start:end])
    )


def test_flags_match_brute_force_alignment(spark):
    generator = TextGenerator()
    items = [generator.text(size) for size in (14, 20, 30, 45, 60)]
    # Embed deliberately edited or truncated copies in synthetic filler text.
    copies = [
        generator.edited(item, len(item.split()) * n // 10)
        for item in items
        for n in range(4)
    ]
    copies += [
        " ".join(items[4].split()[pos : pos + size]) for pos, size in ((9, 15), (30, 6))
    ]
    texts = [f"{generator.text(25)} {copy} {generator.text(25)}" for copy in copies]
    rows = list(enumerate(texts + [generator.text(90) for _ in range(30)]))

    def is_match(item, text):
        return reference_smith_waterman_score(
            item, text.split()
        ) >= MatchingSettings().required_score(len(item))

    expected = [
        (n, any(is_match(item.split(), text) for item in items)) for n, text in rows
    ]
    flags_df = flag_contamination(
        documents(spark, rows), benchmark(spark, list(enumerate(items)))
    )
    assert collect_sorted_rows(flags_df, "doc_id", "contaminated") == expected
    assert sum(contaminated for _, contaminated in expected) == 21


def test_detects_copies_regardless_of_case_and_position_among_edge_case_rows(spark):
    generator = TextGenerator()
    item = " ".join(f"fact{n}" for n in range(16))
    uppercase_item = ",\n".join(item.upper().split())
    rows = [(n, item) for n in range(300)] + [
        (400, f"{generator.text(30_000)} - {uppercase_item}!")
    ]
    rows += make_edge_case_rows(generator)
    items_df = benchmark(
        spark, [(7, item), (7, item), (8, None), (9, ""), (None, "Two words")]
    )

    flags = flag_contamination(documents(spark, rows), items_df).collect()
    assert len(flags) == len(rows)
    actual = {row.doc_id: tuple(row[2:]) for row in flags if row.contaminated}
    assert actual == {n: (1, 1.0, 7, 0, 16) for n in range(300)} | {
        400: (1, 1.0, 7, 30_000, 30_016)
    }


@pytest.mark.parametrize("shared_words, own_words", [(13, 30), (7, 7)])
def test_common_word_passage_matches_all_items_sharing_it(
    spark, shared_words, own_words
):
    passage = " ".join(f"shared{n}" for n in range(shared_words))
    items = [
        (n, passage + "".join(f" own{n}x{i}" for i in range(own_words)))
        for n in range(25)
    ]
    rows = [(1, f"ka lo {passage} mi"), (2, passage.rpartition(" ")[0])]
    flags_df = flag_contamination(documents(spark, rows), benchmark(spark, items))
    assert collect_sorted_rows(flags_df, "doc_id", "matched_items") == [(1, 25), (2, 0)]


def test_edited_rare_word_passage_matches_all_items_sharing_it(spark):
    passage = [f"shared{n}" for n in range(16)]
    items = [
        (n, " ".join(passage + [f"own{n}x{i}" for i in range(30)])) for n in range(25)
    ]
    # Synthetic copies, each with a different word deliberately replaced.
    rows = [(i, " ".join([*passage[:i], "typo", *passage[i + 1 :]])) for i in range(16)]
    docs_df = documents(spark, [*rows, (16, TextGenerator().text(20_000))])
    flags_df = flag_contamination(docs_df, benchmark(spark, items))
    assert collect_sorted_rows(flags_df, "doc_id", "matched_items") == [
        (i, 25) for i in range(16)
    ] + [(16, 0)]


def test_empty_inputs_drop_no_rows(spark):
    docs_df = documents(spark, [(1, "a b c d e f")])
    items_df = benchmark(spark, [(1, "a b c d e f")])
    assert (
        drop_contaminated(docs_df, benchmark(spark, [])).collect() == docs_df.collect()
    )
    assert drop_contaminated(documents(spark, []), items_df).collect() == []
