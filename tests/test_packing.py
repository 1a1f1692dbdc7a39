"""Test packing addresses and hashes into bytes."""

from pyspark.sql.functions import col, length

from lendlake.functions.packing import pack_text, unpack_text
from tests.build import ANN, make_df, make_tx_hash


def test_packing_round_trips_any_text_and_halves_address_size(spark):
    texts = [
        ANN,
        make_tx_hash(7),
        None,
        "",
        "0x",
        "0xabc",
        "0xAB",
        "0Xab",
        "0xab",
        "0xzz",
        "\x00a",
        "größe",
    ]
    packed_col = pack_text(col("text"))
    texts_df = make_df(spark, "text string", [(text,) for text in texts])
    actual = texts_df.select(
        "text", unpack_text(packed_col), length(packed_col)
    ).collect()
    assert {text: unpacked for text, unpacked, _ in actual} == {
        text: text for text in texts
    }
    assert [size for text, _, size in actual if text == ANN] == [21]
