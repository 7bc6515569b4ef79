"""Attach card, account, client and terminal attributes to fact transactions.

The fact has no client column: a client is reached through card -> account ->
client.  Both enrichments first build that chain at dimension size, then join
the fact to it once, on ``card_num``; the terminal lookup is a second join on
``terminal``, whose side Spark broadcasts if its measured size allows.  The
fact is therefore shuffled at most once, whatever the depth of the chain, and
a hot card is handled by adaptive skew-join splitting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.dimensions import intersect, resolve, timeline
from ledgerlake.schemas import ACCOUNTS, CARDS, CLIENTS, TERMINALS

FACT_COLUMNS = ["trans_id", "trans_date", "card_num", "oper_type", "amt", "oper_result", "terminal"]
ENRICHED_COLUMNS = FACT_COLUMNS + [
    "account_num", "account_valid_to", "client_id", "last_name", "first_name", "patronymic",
    "passport_num", "passport_valid_to", "phone", "terminal_type", "terminal_city",
    "terminal_address",
]
CLIENT_ATTRS = ["last_name", "first_name", "patronymic", "passport_num", "passport_valid_to", "phone"]


def enrich_current(fact: DataFrame, cards: DataFrame, accounts: DataFrame,
                   clients: DataFrame, terminals: DataFrame,
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per fact row with the current attributes along the references.

    A missing or NULL link leaves that attribute and those after it NULL.
    Internal column ``_client_found`` tells whether a client row was found.
    """
    chain = (cards.select("card_num", "account_num")
             .join(accounts.select("account_num", F.col("valid_to").alias("account_valid_to"),
                                   F.col("client").alias("client_id")), "account_num", "left")
             .join(clients.select(F.col("client_id"), *CLIENT_ATTRS,
                                  F.lit(True).alias("_client_found")), "client_id", "left"))
    term = terminals.select(F.col("terminal_id").alias("terminal"), "terminal_type",
                            "terminal_city", "terminal_address")
    out = (fact.join(chain, "card_num", "left").join(term, "terminal", "left"))
    return out.select(*ENRICHED_COLUMNS, *keep,
                      F.coalesce("_client_found", F.lit(False)).alias("_client_found"))


def client_chain_as_of(cards: DataFrame, accounts: DataFrame, clients: DataFrame) -> DataFrame:
    """Per card, disjoint time segments with the account and client versions
    in force, from the segments of the three dimensions (dimension-sized work)."""
    chain = intersect(cards.drop("_found"), accounts.drop("_found"), "account_num", "account_num", "a_")
    chain = chain.select("card_num", "seg_start", "seg_end", "account_num",
                         F.col("a_valid_to").alias("account_valid_to"),
                         F.col("a_client").alias("client_id"))
    chain = intersect(chain, clients, "client_id", "client_id", "c_")
    return chain.select("card_num", "seg_start", "seg_end", "account_num", "account_valid_to",
                        "client_id", *[F.col("c_" + a).alias(a) for a in CLIENT_ATTRS],
                        F.coalesce("c__found", F.lit(False)).alias("_client_found"))


def _covers(seg_start: Column, seg_end: Column, t: Column) -> Column:
    return (seg_start.isNull() | (seg_start <= t)) & (seg_end.isNull() | (t < seg_end))


def enrich_segments(fact: DataFrame, segments: dict[str, DataFrame],
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per fact row with the versions in force at its ``trans_date``.

    ``segments`` holds each dimension's resolved timeline by its name.  Each lookup takes, among versions in force (start <= t < end, end NULL =
    open), the one with the greatest start, then the current row.  The
    account comes from the card version in force and the client from the
    account version in force.  Segments are disjoint, so each fact row
    matches at most one segment per join and the row count is preserved.
    """
    chain = client_chain_as_of(segments["cards"], segments["accounts"], segments["clients"])
    t = F.col("trans_date")
    f = fact.alias("f")
    c = chain.withColumnRenamed("card_num", "_card")
    out = f.join(c, (F.col("f.card_num") == F.col("_card"))
                 & _covers(F.col("seg_start"), F.col("seg_end"), t), "left")
    out = out.drop("_card", "seg_start", "seg_end")
    term = segments["terminals"].select(F.col("terminal_id").alias("_term"), F.col("seg_start").alias("_ts"),
                       F.col("seg_end").alias("_te"), "terminal_type", "terminal_city",
                       "terminal_address")
    out = out.join(term, (F.col("terminal") == F.col("_term"))
                   & _covers(F.col("_ts"), F.col("_te"), t), "left")
    return out.select(*ENRICHED_COLUMNS, *keep,
                      F.coalesce("_client_found", F.lit(False)).alias("_client_found"))


def enrich_as_of(fact: DataFrame, cards: DataFrame, accounts: DataFrame, clients: DataFrame,
                 terminals: DataFrame, cards_h: DataFrame, accounts_h: DataFrame,
                 clients_h: DataFrame, terminals_h: DataFrame,
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """``enrich_segments`` over current rows plus history of each dimension."""
    tables = ((CARDS, cards, cards_h), (ACCOUNTS, accounts, accounts_h),
              (CLIENTS, clients, clients_h), (TERMINALS, terminals, terminals_h))
    return enrich_segments(
        fact, {d.name: resolve(timeline(current, history, d), d) for d, current, history in tables}, keep)


def public(enriched: DataFrame) -> DataFrame:
    """Drop internal columns."""
    return enriched.select(*ENRICHED_COLUMNS)
