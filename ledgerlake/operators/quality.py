"""Data-quality checks for the constraints the warehouse declares.

Parquet enforces no key, NOT NULL or reference, so each declared constraint
is a check that returns the offending values.  Each check is a single scan
plus, for keys and references, one aggregation or anti-join; NULL child
values pass a reference check, as in SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.schemas import EXTRACT_COLUMNS, REQUIRED_COLUMNS, TEXT_BYTE_LIMIT, TEXT_COLUMNS


def null_cells(typed: DataFrame, cols: list[str] = REQUIRED_COLUMNS,
               ids: tuple[str, ...] = ("source_file", "sheet_row")) -> DataFrame:
    """One row per (row, column) whose value is NULL among ``cols``."""
    names = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols]))
    return typed.select(*ids, F.explode(names).alias("column_name"))


def long_texts(typed: DataFrame, cols: list[str] = TEXT_COLUMNS,
               limit: int = TEXT_BYTE_LIMIT,
               ids: tuple[str, ...] = ("source_file", "sheet_row")) -> DataFrame:
    """One row per (row, column) whose text exceeds ``limit`` UTF-8 bytes."""
    items = F.array_compact(F.array(*[
        F.when(F.octet_length(c) > limit,
               F.struct(F.lit(c).alias("column_name"),
                        F.octet_length(c).cast("int").alias("byte_length"),
                        F.char_length(c).cast("int").alias("char_length")))
        for c in cols]))
    return typed.select(*ids, F.explode(items).alias("_v")).select(*ids, "_v.*")


def duplicate_keys(df: DataFrame, key: str, variant_cols: list[str]) -> DataFrame:
    """Keys on more than one row: ``row_count`` and ``variant_count``
    (distinct combinations of ``variant_cols``, NULL equal to NULL).

    Counting variants is an exact distinct count per key; rows are first
    reduced to distinct (key, variant) pairs, which collapses copies of a
    hot key map-side.
    """
    pairs = (df.where(F.col(key).isNotNull())
             .groupBy(key, F.struct(*variant_cols).alias("_v"))
             .agg(F.count(F.lit(1)).alias("_n")))
    return (pairs.groupBy(key)
            .agg(F.sum("_n").cast("long").alias("row_count"),
                 F.count(F.lit(1)).cast("long").alias("variant_count"))
            .where(F.col("row_count") > 1))


def orphans(child: DataFrame, col: str, parent: DataFrame, key: str) -> DataFrame:
    """Distinct non-NULL child values without a parent key, with row counts.

    Child values are counted first (a partial aggregation), so the
    anti-join sees each value once however many rows hold it.
    """
    counts = (child.where(F.col(col).isNotNull())
              .groupBy(F.col(col).alias("child_value"))
              .agg(F.count(F.lit(1)).cast("long").alias("row_count")))
    keys = parent.select(F.col(key).alias("child_value")).where(F.col("child_value").isNotNull())
    return counts.join(keys, "child_value", "left_anti")


# The warehouse's declared references: (child table, column, parent table, key).
WAREHOUSE_REFERENCES = [
    ("fact_transactions", "card_num", "dim_cards", "card_num"),
    ("fact_transactions", "terminal", "dim_terminals", "terminal_id"),
    ("dim_accounts", "client", "dim_clients", "client_id"),
    ("dim_cards", "account_num", "dim_accounts", "account_num"),
    ("dim_clients_history", "client_id", "dim_clients", "client_id"),
    ("dim_accounts_history", "account_num", "dim_accounts", "account_num"),
    ("dim_cards_history", "card_num", "dim_cards", "card_num"),
    ("dim_terminals_history", "terminal_id", "dim_terminals", "terminal_id"),
]
# Declared primary keys of the dimension tables.
WAREHOUSE_KEYS = [
    ("dim_clients", "client_id"),
    ("dim_accounts", "account_num"),
    ("dim_cards", "card_num"),
    ("dim_terminals", "terminal_id"),
]
# Declared NOT NULL columns checked by the audit.
WAREHOUSE_NOT_NULL = WAREHOUSE_KEYS + [
    ("dim_clients_history", "client_id"),
    ("dim_accounts_history", "account_num"),
    ("dim_cards_history", "card_num"),
    ("dim_terminals_history", "terminal_id"),
    ("fact_transactions", "card_num"),
]


def integrity_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Violations per declared key, NOT NULL and reference; one row each.

    Each constraint yields exactly one row (a global aggregate), so the
    result always lists all of them.
    """
    parts = []
    for t, k in WAREHOUSE_KEYS:
        dup = (tables[t].where(F.col(k).isNotNull()).groupBy(k).count()
               .where(F.col("count") > 1))
        parts.append(dup.agg(F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("v"))
                     .select(F.lit(f"pk:{t}").alias("constraint_name"), "v"))
    for t, c in WAREHOUSE_NOT_NULL:
        parts.append(tables[t].agg(F.count(F.when(F.col(c).isNull(), 1)).cast("long").alias("v"))
                     .select(F.lit(f"nn:{t}.{c}").alias("constraint_name"), "v"))
    for t, c, p, k in WAREHOUSE_REFERENCES:
        o = orphans(tables[t], c, tables[p], k)
        parts.append(o.agg(F.coalesce(F.sum("row_count"), F.lit(0)).cast("long").alias("v"))
                     .select(F.lit(f"fk:{t}.{c}").alias("constraint_name"), "v"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("constraint_name", F.col("v").alias("violating_rows"),
                      (F.col("v") == 0).alias("ok"))


def feed_variant_cols() -> list[str]:
    return list(EXTRACT_COLUMNS)
