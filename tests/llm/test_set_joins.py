"""Test the set similarity join, near-duplicate detection and line dedup against brute force."""

import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from lendlake.llm.counts import lower_case_words
from lendlake.llm.frames import select_keyed_texts
from lendlake.llm.line_dedup import drop_duplicate_lines, remove_repeated_lines
from lendlake.llm.near_duplicates import (
    drop_near_duplicates,
    near_duplicate_groups,
    find_similar_pairs,
)
from lendlake.llm.prefix_filter import SkewThresholds
from lendlake.llm.set_join import SetSimilarityJoin, SetTokenizer
from tests.build import collect_sorted_rows
from tests.llm.corpus import TextGenerator, documents, make_edge_case_rows


def split_words(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def make_shingles(text):
    words = split_words((text or "").encode().lower().decode())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def is_jaccard_similar(left, right, threshold=Fraction(4, 5)):
    return bool(left) and len(left & right) >= threshold * len(left | right)


def make_numbered_words(count, start=0):
    return " ".join(f"w{n}" for n in range(start, start + count))


@pytest.fixture
def verified(monkeypatch):
    """Capture the candidate pairs that pass the filters, one list per verification step."""
    candidate_batches = []
    original_verify = SetSimilarityJoin._verified

    def verify_spy(join, pairs_df):
        candidate_batches.append(collect_sorted_rows(pairs_df))
        return original_verify(join, pairs_df)

    monkeypatch.setattr(SetSimilarityJoin, "_verified", verify_spy)
    return candidate_batches


@pytest.mark.parametrize(
    ("threshold", "crowding"),
    [
        (Fraction(1, 2), SkewThresholds(count=10**9, pairs=1e9)),
        (Fraction(4, 5), SkewThresholds(count=0)),
        (Fraction(9, 10), SkewThresholds(count=10, pairs=0.5)),
    ],
)
def test_filters_prune_candidates_without_false_negatives(
    spark, verified, threshold, crowding
):
    generator = TextGenerator()
    originals = [generator.text(size) for size in range(1, 120, 2)]
    texts = [
        generator.edited(text, edits)
        for text in originals
        for edits in (0, 1, 2, 5, 12)
    ]
    token_sets = list({frozenset(text.split()) for text in texts})
    docs_df = documents(
        spark, [(n, " ".join(words)) for n, words in enumerate(token_sets)]
    )

    with SetSimilarityJoin(
        select_keyed_texts(docs_df),
        SetTokenizer(lower_case_words),
        float(threshold),
        crowding,
    ) as join:
        actual = collect_sorted_rows(
            join.all_links(), "src_place.key.doc_id", "dst_place.key.doc_id"
        )
    pairs = combinations(range(len(token_sets)), 2)
    expected = [
        [a, b]
        for a, b in pairs
        if is_jaccard_similar(token_sets[a], token_sets[b], threshold)
    ]
    assert sorted(map(sorted, actual)) == expected
    candidates = sum(verified, [])
    assert len(set(candidates)) == len(candidates) < 3 * len(expected)


def test_near_duplicate_groups_match_brute_force(spark):
    generator = TextGenerator()
    texts = [
        generator.edited(original, edits)
        for original in map(generator.text, (3, 6, 20, 60, 60, 150, 400))
        for edits in (0, 0, 1, 1, 2, 3, 5, 9)
    ]
    chain = [make_numbered_words(100, start) for start in range(1000, 1200, 10)]
    at_threshold = [make_numbered_words(14), make_numbered_words(12)]
    below_threshold = [make_numbered_words(104, 200), make_numbered_words(83, 200)]
    # Swapping passages between identical three-word separators preserves every 4-gram.
    orders = (4, 5, 6, 7), (4, 6, 5, 7)
    swapped = [
        " x y z ".join(make_numbered_words(60, 100 * n) for n in order)
        for order in orders
    ]
    texts += chain + at_threshold + below_threshold + swapped + ["É a", "é a"]
    generator.random.shuffle(texts)
    rows = list(enumerate(texts)) + make_edge_case_rows(generator)

    shingle_sets = [make_shingles(text) for _, text in rows]
    groups = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if is_jaccard_similar(shingle_sets[a], shingle_sets[b]):
            merged = groups[a] | groups[b]
            groups = [
                merged if i in merged else group for i, group in enumerate(groups)
            ]
    expected = [
        (doc_id, len(shingles), min(rows[i][0] for i in group))
        for (doc_id, _), shingles, group in zip(rows, shingle_sets, groups)
    ]
    assert Counter(
        collect_sorted_rows(near_duplicate_groups(documents(spark, rows)))
    ) == Counter(expected)


def test_equivalence_classes_and_links_cover_all_similar_pairs(spark):
    generator = TextGenerator()
    originals = make_numbered_words(120), generator.text(80)
    rows = [
        (n, generator.edited(originals[n % 2], n % 5)) for n in range(120)
    ] + make_edge_case_rows(generator)

    classes, members = {}, []
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is not None, row[0])):
        if shingles := frozenset(make_shingles(text)):
            members.append((doc_id, classes.setdefault(shingles, doc_id)))
    links = [
        (classes[a], classes[b])
        for a, b in combinations(classes, 2)
        if is_jaccard_similar(a, b)
    ]

    actual = find_similar_pairs(documents(spark, rows))
    assert Counter(collect_sorted_rows(actual.members)) == Counter(members)
    assert collect_sorted_rows(actual.links) == sorted(links)
    assert len(links) > len(rows) and len(classes) < len(members)


def test_deduplicates_large_near_duplicate_group_with_few_comparisons(spark, verified):
    generator = TextGenerator()
    original = make_numbered_words(200)
    duplicates = [(n, generator.edited(original, n % 3)) for n in range(10, 1510)]
    docs_df = documents(
        spark, [*duplicates, (1, ""), (2, ""), (3, None), (4, "alone"), (4, "alone")]
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_rows(deduped_df, "doc_id", "key") == [
        (n, "kept") for n in (1, 2, 3, 4, 10)
    ]
    assert sum(map(len, verified)) < 10 * len(duplicates)


def test_removes_lines_similar_to_any_earlier_line(spark):
    generator = TextGenerator()
    base_lines = [generator.text(size) for size in (1, 2, 4, 9, 10, 15, 30, 80)]
    banner = make_numbered_words(20)
    rows = [
        (
            n,
            "\n".join(
                [
                    generator.edited(base_lines[n % 8], n % 3),
                    "",
                    generator.edited(banner, n % 5),
                    " ",
                ]
            ),
        )
        for n in range(400)
    ]
    rows += [
        (500, "a b c d\nD C B A a\r\na b c d e\nb c d e\na b c x"),
        *make_edge_case_rows(generator),
    ]

    expected, seen_token_sets = {}, []
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is not None, row[0])):
        kept_lines, removed_line_nos = [], []
        for line_no, line in enumerate((text or "").split("\n")):
            tokens = set(split_words(line.lower()))
            is_duplicate = any(
                is_jaccard_similar(tokens, other) for other in seen_token_sets
            )
            (
                removed_line_nos.append(line_no)
                if is_duplicate
                else kept_lines.append(line)
            )
            seen_token_sets.append(tokens)
        expected[doc_id, text] = (
            doc_id,
            text and "\n".join(kept_lines),
            tuple(removed_line_nos),
        )
    assert expected[rows[400]] == (500, "a b c d\na b c x", (1, 2, 3))

    actual = remove_repeated_lines(documents(spark, rows)).collect()
    assert Counter((*row[:2], tuple(row[2])) for row in actual) == Counter(
        map(expected.get, rows)
    )


def test_drops_only_documents_emptied_by_line_dedup(spark):
    docs_df = documents(
        spark, [(1, "a b\nc"), (2, "c\n \nB A"), (3, "c\nd"), (4, ""), (5, None)]
    )
    deduped_df = drop_duplicate_lines(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == [
        (1, "a b\nc"),
        (3, "d"),
        (4, ""),
        (5, None),
    ]
    assert set(collect_sorted_rows(deduped_df, "row", "removed_lines")) == {
        ("kept", "kept")
    }


@pytest.mark.parametrize("operator", [near_duplicate_groups, remove_repeated_lines])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(documents(spark, [])).collect() == []


def test_empty_input_returns_no_classes_or_links(spark):
    assert all(df.isEmpty() for df in find_similar_pairs(documents(spark, [])))
