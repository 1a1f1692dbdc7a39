import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from lendlake.llm.words import WordBatch, hash_words
from tests.llm.corpus import EDGE_CASE_TEXTS

TEXTS = st.lists(
    st.text() | st.text("ab\x00 \t\r\x08\x0e") | st.sampled_from(EDGE_CASE_TEXTS)
)
# Words that differ only in length, in a trailing byte, or in the order of their 8-byte chunks.
SHARED_PREFIX_WORDS = "{a} {a}a {a}b {a}{a} {a}{b} {b}{a} {a}{a}{b} {a}{b}{a}".format(
    a="a" * 8, b="b" * 8
)


@settings(deadline=None, database=None, max_examples=300)
@given(TEXTS)
def test_tokenizers_agree_and_hash_words_without_collisions(texts):
    texts = [*texts, SHARED_PREFIX_WORDS][1:]
    expected = [re.findall(r"[^ \t-\r]+", text or "") for text in texts]
    batch = pa.array(["cut off", *texts], pa.string())[1:]
    expected_flat = sum(expected, [])
    words, (hashes, lengths) = WordBatch.of(batch), hash_words(batch)
    assert words.vocabulary.take(words.codes).to_pylist() == expected_flat
    assert words.lengths.tolist() == lengths.tolist() == list(map(len, expected))
    assert (
        len(set(zip(expected_flat, hashes)))
        == len(set(expected_flat))
        == len(set(hashes))
    )
