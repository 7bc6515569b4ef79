"""Pseudonyms for personal values.

A pseudonym depends on a secret, the column and the value alone, so tables masked at
different times still fit together, and nobody without the secret can compute it.
Equal values get equal pseudonyms, different values different ones, and no value
stays as it is.

Text becomes a keyed digest (HMAC-SHA-256).  Passport numbers and birth dates stay
numbers and dates: they change places within short ranges, so a number keeps its
length and a client about their age.  The digests are worked out a batch of values at
a time in Python workers; typing and checks are built-in functions.
"""

from __future__ import annotations

import hashlib
import hmac
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.functions.conform import parse_integer, parse_timestamp, trimmed
from ledgerlake.schemas import TEXT_BYTE_LIMIT

ROUNDS = 8
DIGEST = 31               # hexadecimal digits of a text's pseudonym
# Numbers change places within ranges of (a * b) values: passports by their last
# ten digits, birth dates within 5,411 days, a part of the 10,000 years a cell can name.
PASSPORTS = (100_000, 100_000)
DAYS = (773, 7)
# The last passports that fit a bigint are fewer.
LAST_PASSPORTS, LAST_RANGE = 9_223_372_030_000_000_000, (1024, 6_694_117)


# Ranges whose parts are at most this long have their digests kept in tables.
LONGEST_TABLE = 100_000


def _shift(key: bytes, column: str, k: int, half: int) -> int:
    digest = hmac.digest(key, f"{column}:{k}:{half}".encode(), "sha256")
    return int.from_bytes(digest[:8], "big") >> 4


@lru_cache(maxsize=64)
def _shift_table(key: bytes, column: str, k: int, length: int) -> np.ndarray:
    return np.fromiter((_shift(key, column, k, half) for half in range(length)), np.int64, length)


def _shifts(key: bytes, column: str, k: int, halves: np.ndarray, length: int) -> np.ndarray:
    """A secret number for each half, all below ``length``, in round ``k``."""
    if length <= LONGEST_TABLE:
        return _shift_table(key, column, k, length)[halves]
    return np.array([_shift(key, column, k, half) for half in halves.tolist()], np.int64)


def change_places(key: bytes, column: str, values: np.ndarray, size: tuple[int, int]) -> np.ndarray:
    """Another number below a * b for each number below it.

    A Feistel network puts the numbers in a secret order; each moves to the
    place of the one after it, so none stays.
    """
    a, b = size
    x, y = values // b, values % b
    for k in range(ROUNDS):
        into, of = (b, a) if k % 2 else (a, b)
        x, y = y, (x + _shifts(key, column, k, y, of)) % into
    following = (x * b + y + 1) % (a * b)
    x, y = following // b, following % b
    for k in reversed(range(ROUNDS)):
        into, of = (b, a) if k % 2 else (a, b)
        x, y = (y - _shifts(key, column, k, x, of)) % into, x
    return x * b + y


def _with_nulls(of: pa.Array, change) -> pa.Array:
    """The array with its numbers changed; missing ones stay."""
    missing = of.is_null().to_numpy(zero_copy_only=False)
    return pa.array(change(of.fill_null(0).to_numpy(zero_copy_only=False)), pa.int64(), mask=missing)


class Pseudonyms:
    """Expressions for the pseudonyms that belong to a secret."""

    def __init__(self, secret: str):
        if not secret:
            raise ValueError("pseudonyms need a secret")
        self._key = hashlib.sha256(secret.encode()).digest()

    def _name(self, column: str, value: Column) -> Column:
        """Pseudonym of a text that is not blank; it is over the byte limit if the text is."""
        key, prefix = self._key, f"{column}:".encode()

        def name(text: bytes) -> str:
            short = "x" + hmac.digest(key, prefix + text, "sha256").hex()[:DIGEST]
            return short * (TEXT_BYTE_LIMIT // DIGEST + 1) if len(text) > TEXT_BYTE_LIMIT else short

        @F.arrow_udf("string")
        def names(texts: pa.Array) -> pa.Array:
            distinct = texts.dictionary_encode()
            return pa.array(map(name, distinct.dictionary.to_pylist()), pa.string()).take(distinct.indices)

        return names(value.cast("binary"))

    def text(self, column: str, value: Column) -> Column:
        """Pseudonym of a text.  Missing and blank texts stay."""
        return F.when(trimmed(value).isNull(), value).otherwise(self._name(column, value))

    def _moved(self, column: str, value: Column, size: tuple[int, int]) -> Column:
        """``change_places`` for a column of numbers."""
        key = self._key

        @F.arrow_udf("bigint")
        def moved(numbers: pa.Array) -> pa.Array:
            return _with_nulls(numbers, lambda v: change_places(key, column, v, size))

        return moved(value.cast("bigint"))

    def number(self, column: str, value: Column) -> Column:
        """Pseudonym of a number from 0 on that fits a bigint."""
        key, size = self._key, PASSPORTS[0] * PASSPORTS[1]

        def change(v: np.ndarray) -> np.ndarray:
            within, last = v % size, v >= LAST_PASSPORTS
            out = v - within + change_places(key, column, np.where(last, 0, within), PASSPORTS)
            out[last] = LAST_PASSPORTS + change_places(key, column, v[last] - LAST_PASSPORTS, LAST_RANGE)
            return out

        @F.arrow_udf("bigint")
        def moved(numbers: pa.Array) -> pa.Array:
            return _with_nulls(numbers, change)

        return moved(value)

    def moment(self, column: str, value: Column) -> Column:
        """Pseudonym of a zone-less timestamp: another day, at the same time."""
        day = F.date_diff(value.cast("date"), F.lit("0000-01-01").cast("date"))
        within = F.pmod(day, F.lit(DAYS[0] * DAYS[1]))
        days = self._moved(column, within, DAYS) - within
        return value + F.make_dt_interval(days.cast("int"))

    def number_text(self, column: str, value: Column) -> Column:
        """Pseudonym of a number stored as text; zeros in front stay, as they make it
        another text.  Texts that are no number are masked as texts."""
        number = F.when(value.rlike("^[0-9]+$"), value.try_cast("bigint"))
        zeros = F.regexp_extract(value, "^(0*)[0-9]", 1)
        return F.coalesce(F.concat(zeros, self.number(column, number).cast("string")), self.text(column, F.when(number.isNull(), value)))

    def number_cell(self, column: str, cell: Column) -> Column:
        """Pseudonym of a landed cell that should hold a number."""
        text = trimmed(cell)
        number = parse_integer(text)
        return F.coalesce(self.number(column, number).cast("string"), self._name(column, F.when(number.isNull(), text)), cell)

    def moment_cell(self, column: str, cell: Column) -> Column:
        """Pseudonym of a landed cell that should hold a date."""
        text = trimmed(cell)
        moment = parse_timestamp(text)
        return F.coalesce(self.moment(column, moment).cast("string"), self._name(column, F.when(moment.isNull(), text)), cell)

    def text_cell(self, column: str, cell: Column) -> Column:
        """Pseudonym of a landed cell of text."""
        return F.coalesce(self._name(column, trimmed(cell)), cell)
