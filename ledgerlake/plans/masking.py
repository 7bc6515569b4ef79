"""A copy of the extracts and the warehouse for trials outside the bank.

Names, numbers and birth dates of clients are replaced by pseudonyms
(``functions.pseudonyms``), the same in every table, so references hold, changes stay
changes, and loads and fraud rules behave as on the real tables.  Each table is
rewritten in one pass without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.functions.pseudonyms import Pseudonyms
from ledgerlake.schemas import STATE_TABLES
from ledgerlake.session import ship_package
from ledgerlake.sources.tables import persist_table, read_table, table_path

# Personal columns of an extract, and those of the warehouse that are called otherwise.
PERSONAL = ["card", "account", "client", "last_name", "first_name", "patronymic", "date_of_birth", "passport", "phone"]
STORED_AS = {"card_num": "card", "account_num": "account", "client_id": "client", "passport_num": "passport"}


def mask_extracts(rows: DataFrame, names: Pseudonyms) -> DataFrame:
    """Landed extract rows with pseudonyms in their personal cells.  Cells that fail
    their type or are too long still do; missing and blank ones stay."""
    ship_package(rows.sparkSession)
    kinds = {"passport": names.number_cell, "date_of_birth": names.moment_cell}
    return rows.withColumns({c: kinds.get(c, names.text_cell)(c, rows[c]) for c in PERSONAL})


def mask_table(table: DataFrame, names: Pseudonyms) -> DataFrame:
    """A warehouse table with pseudonyms in its personal columns."""
    ship_package(table.sparkSession)
    kinds = {"passport": names.number_text, "date_of_birth": names.moment}
    personal = {c: STORED_AS.get(c, c) for c in table.columns if STORED_AS.get(c, c) in PERSONAL}
    return table.withColumns({c: kinds.get(p, names.text)(p, table[c]) for c, p in personal.items()})


def masked_copy(spark: SparkSession, folder: str, target: str, secret: str) -> DataFrame:
    """Write masked copies of the extracts and the warehouse in ``folder`` to the new
    folder ``target``, which then works like ``folder``; returns the extract rows."""
    names = Pseudonyms(secret)
    for name in STATE_TABLES:
        persist_table(mask_table(read_table(spark, folder, name), names), table_path(target, name))
    return persist_table(mask_extracts(read_table(spark, folder, "feed_rows"), names), table_path(target, "feed_rows"))
