"""Column expressions that give landed text cells their declared types.

Every expression here is a built-in Spark SQL function, so conforming stays
inside whole-stage code generation and runs wherever the rows are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.schemas import (
    AMOUNT, DATE_COLUMNS, DECIMAL_COLUMNS, EXTRACT_COLUMNS, INTEGER_COLUMNS,
)

# Every white space character of Unicode.
WHITE_SPACE = ("\t\n\x0b\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
               "\u2028\u2029\u202f\u205f\u3000")
# Cell patterns accepted by the typed columns.
INTEGER_PATTERN = r"^[0-9]+(\.0)?$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$"
AMOUNT_PATTERN = r"^-?[0-9]+(\.[0-9]{1,2})?$"
# Typed columns, in extract order: the cells that can fail a cast.
CHECKED_COLUMNS = [c for c in EXTRACT_COLUMNS
                   if c in INTEGER_COLUMNS + DATE_COLUMNS + DECIMAL_COLUMNS]


def trimmed(c: Column) -> Column:
    """The cell without surrounding white space; NULL when nothing is left."""
    return F.nullif(F.trim(c, F.lit(WHITE_SPACE)), F.lit(""))


def labels(*cases: tuple[Column, str]) -> Column:
    """The texts whose condition holds, as an array, in the order given.

    Texts have no comma.  They are joined and split again, as functions over arrays
    with a lambda would keep the whole step out of code generation.
    """
    joined = F.concat_ws(",", *[F.when(holds, F.lit(text)) for holds, text in cases])
    return F.when(joined == "", F.array().cast("array<string>")).otherwise(F.split(joined, ","))


def parse_integer(t: Column) -> Column:
    """Digits with an optional '.0' as bigint; NULL when the text does not fit."""
    return F.when(t.rlike(INTEGER_PATTERN), F.substring_index(t, ".", 1).try_cast("bigint"))


def parse_timestamp(t: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS' or 'YYYY-MM-DD' naming a real instant, zone-less."""
    return F.when(t.rlike(DATE_PATTERN), t.try_cast("timestamp_ntz"))


def parse_amount(t: Column) -> Column:
    """Optional '-', digits, optional '.' and one or two digits as decimal(18,2)."""
    return F.when(t.rlike(AMOUNT_PATTERN), t.try_cast(AMOUNT))


def conform(raw: DataFrame, passthrough: tuple[str, ...] = ("source_file", "sheet_row")) -> DataFrame:
    """Type the 20 landed text cells of each extract row.

    Cells are trimmed; NULL or an empty result is NULL.  A non-NULL cell that
    fails its pattern becomes NULL and its column name enters ``cast_errors``
    (extract column order; empty when every cell casts).  Passthrough columns
    are kept in front.

    The work is split into projections (trim, type, flag) so
    that each expression is computed once per cell and later steps refer to
    plain columns instead of repeating the text processing.  Spark compiles them into
    one method, which Java only speeds up while it is short: keep the expressions small.
    """
    keep = [F.col(p) for p in passthrough]
    step1 = raw.select(*keep, *[trimmed(F.col(c)).alias(f"_t_{c}") for c in EXTRACT_COLUMNS])

    def typed(c):
        t = F.col(f"_t_{c}")
        if c in INTEGER_COLUMNS:
            return parse_integer(t)
        if c in DATE_COLUMNS:
            return parse_timestamp(t)
        if c in DECIMAL_COLUMNS:
            return parse_amount(t)
        return t

    step2 = step1.select(*keep, *[typed(c).alias(c) for c in EXTRACT_COLUMNS],
                         *[F.col(f"_t_{c}") for c in CHECKED_COLUMNS])
    failed = [(F.col(f"_t_{c}").isNotNull() & F.col(c).isNull(), c) for c in CHECKED_COLUMNS]
    return step2.select(*keep, *EXTRACT_COLUMNS, labels(*failed).alias("cast_errors"))


def decimal_text(c: Column) -> Column:
    """A bigint id as its decimal text (the fact stores ids as text)."""
    return c.cast("string")
