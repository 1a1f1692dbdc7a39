import os
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lendlake.llm import tokens
from lendlake.llm.arrays import split_runs
from lendlake.llm.hilbert import hilbert_keys
from lendlake.llm.packing import assemble_sequences, pack_documents
from lendlake.llm.tokens import Encoder, Vocabulary, split_words_and_punctuation
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    make_edge_case_rows,
)

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="needs TOKENIZER_DIR"
)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load("word_bpe_49k.json", end_id=1, by_word=True)


@pytest.fixture(scope="module")
def tokenizer(vocabulary):
    return Tokenizer.from_str(vocabulary.definition)


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return Encoder(vocabulary)


def reference_token_ids(tokenizer, text, eos_id=1):
    return (*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id)


def encode_texts(encoder, texts):
    batch = pa.array(texts, pa.string())
    return [
        tuple(ids)
        for ids in split_runs(
            *encoder.encode(batch, split_words_and_punctuation(batch))
        )
    ]


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert set(np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1)) == {1}


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.text()
        | st.text("ab'sT.,! \n\u0301\u00a01")
        | st.sampled_from(EDGE_CASE_TEXTS)
    )
)
def test_per_word_tokenization_matches_full_text_tokenization(
    encoder, tokenizer, texts
):
    assert encode_texts(encoder, texts) == [
        reference_token_ids(tokenizer, text) for text in texts
    ]


def test_cache_overflow_and_slot_collisions_preserve_token_ids(
    vocabulary, tokenizer, monkeypatch
):
    monkeypatch.setattr(tokens, "_SLOTS", 8)
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 50)
    encoder = Encoder(vocabulary)
    generator = TextGenerator()
    for text in (generator.text(30) for _ in range(9)):
        assert encode_texts(encoder, [text]) == [reference_token_ids(tokenizer, text)]


def test_whitespace_preserving_tokenizer_encodes_full_texts():
    vocabulary = Vocabulary.load("byte_bpe_50k.json", end_id=70_000)
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    expected = [
        reference_token_ids(tokenizer, text, 70_000) for text in EDGE_CASE_TEXTS
    ]
    assert encode_texts(Encoder(vocabulary), EDGE_CASE_TEXTS) == expected


def test_packing_fills_sequences_and_round_trips_documents(
    spark, vocabulary, tokenizer
):
    generator = TextGenerator()
    rows = [(n, generator.text(n * 3)) for n in range(40)] + [
        (n, "a copy") for n in range(100, 160)
    ]
    rows += make_edge_case_rows(generator)
    packed_df = pack_documents(documents(spark, rows), vocabulary, sequence_length=100)
    chunks = sorted(
        packed_df.collect(), key=lambda chunk: (chunk.sequence_id, chunk.offset)
    )

    position, reconstructed = 0, []
    for chunk in chunks:
        ids = tuple(np.frombuffer(chunk.ids, "<u4"))
        assert (chunk.sequence_id, chunk.offset) == divmod(position, 100)
        assert 0 < chunk.length == len(ids) <= 100 - chunk.offset
        prefix_ids = reconstructed.pop()[1] if chunk.start else ()
        assert chunk.start == len(prefix_ids)
        reconstructed.append((chunk.doc_id, prefix_ids + ids, chunk.doc_tokens))
        position += chunk.length
    expected = [(doc_id, reference_token_ids(tokenizer, text)) for doc_id, text in rows]
    assert Counter(reconstructed) == Counter((*row, len(row[1])) for row in expected)

    sequences = (
        assemble_sequences(packed_df, 100, pad_id=7).orderBy("sequence_id").collect()
    )
    last_length = sequences[-1].length
    padding = np.full(
        0 if last_length.bit_count() == 1 else 100 - last_length, 7, "<u4"
    ).tobytes()
    assert (
        b"".join(row.ids for row in sequences)
        == b"".join(c.ids for c in chunks) + padding
    )


def test_hilbert_ordering_clusters_documents_by_topic(spark, vocabulary):
    topic_generators = [
        TextGenerator(n, " ".join(c + vowel for c in "bdfgk"))
        for n, vowel in enumerate("aeio")
    ]
    rows = [(n, topic_generators[n % 4].text(300)) for n in range(200)]
    packed_df = pack_documents(documents(spark, rows), vocabulary).filter("start = 0")
    topic_ids = [
        chunk.doc_id % 4
        for chunk in packed_df.orderBy("sequence_id", "offset").collect()
    ]
    assert sum(previous != current for previous, current in pairwise(topic_ids)) < 20


def test_empty_input_returns_no_sequences(spark, vocabulary):
    assert (
        assemble_sequences(pack_documents(documents(spark, []), vocabulary)).collect()
        == []
    )
