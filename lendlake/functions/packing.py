"""Compact binary encoding of addresses and hashes, since the shuffle codec cannot compress hex."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    lower,
    substr,
    substring,
    unhex,
    when,
)

_HEX, _TEXT = b"\x00", b"\x01"


def pack_text(text: Column) -> Column:
    """Losslessly encode any text for `unpack_text`, halving the size of lowercase `0x` hex."""
    raw = unhex(substr(text, lit(3)))
    text_fallback = concat(lit(_TEXT), text.cast("binary"))
    return when(_to_hex(raw) == text, concat(lit(_HEX), raw)).otherwise(text_fallback)


def unpack_text(data: Column) -> Column:
    """Decode the output of `pack_text` back to the original text."""
    payload = substring(data, lit(2), length(data))
    return when(substring(data, 1, 1) == _HEX, _to_hex(payload)).otherwise(
        payload.cast("string")
    )


def _to_hex(raw: Column) -> Column:
    return concat(lit("0x"), lower(F.hex(raw)))
