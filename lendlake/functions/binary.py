"""Decoding of addresses and 256-bit integers from binary log data."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    conv,
    lit,
    lower,
    substr,
    substring,
    unhex,
    when,
)

from lendlake.functions.amounts import RAW_AMOUNT_TYPE

WORD_BYTES = 32
_ADDRESS_BYTES = 20
_LIMB_BYTES = 8
_LIMB_TYPE = "decimal(20,0)"
_MIN_OVERFLOW_WORD = (10**38).to_bytes(WORD_BYTES, "big")


def to_hex(value: Column) -> Column:
    """Encode bytes as lowercase `0x`-prefixed hex, the format used for all addresses and hashes."""
    return concat(lit("0x"), lower(F.hex(value)))


def from_hex(hex_string: Column) -> Column:
    """Decode a case-insensitive `0x`-prefixed hex string to bytes."""
    return unhex(substr(hex_string, lit(3)))


def word_at(payload: Column, index: int) -> Column:
    """Extract the 32-byte word at a zero-based index of the payload."""
    return substring(payload, index * WORD_BYTES + 1, WORD_BYTES)


def word_to_address(word: Column) -> Column:
    """Decode the address stored in the low 20 bytes of a word."""
    return to_hex(substring(word, WORD_BYTES - _ADDRESS_BYTES + 1, _ADDRESS_BYTES))


def fits_decimal(word: Column) -> Column:
    """Return whether a big-endian word is below 10^38, relying on unsigned byte comparison."""
    return word < lit(_MIN_OVERFLOW_WORD)


def word_to_decimal(word: Column) -> Column:
    """Decode an unsigned big-endian word to an exact decimal, or null if it is 10^38 or greater."""
    high, low = (_extract_limb(word, index).cast(_LIMB_TYPE) for index in (2, 3))
    base = lit(str(2**64)).cast(_LIMB_TYPE)
    return when(fits_decimal(word), (high * base + low).cast(RAW_AMOUNT_TYPE))


def word_to_double(word: Column) -> Column:
    """Decode an unsigned big-endian word of any magnitude to an approximate double."""
    limbs = [
        _extract_limb(word, index).cast("double")
        for index in range(WORD_BYTES // _LIMB_BYTES)
    ]
    return reduce(lambda value, limb: value * 2.0**64 + limb, limbs)


def _extract_limb(word: Column, index: int) -> Column:
    """Extract an 8-byte limb of a word as a decimal string; `conv` is limited to 64 bits."""
    return conv(F.hex(substring(word, index * _LIMB_BYTES + 1, _LIMB_BYTES)), 16, 10)
