"""From single findings to what an investigator follows up: people and places."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.fraud import RULES, with_amount_probing


def compromised_terminals(fact: DataFrame, days: int = 30) -> DataFrame:
    """Terminals where cards that were probed later had been used before.

    A card's onset is the start of its first probing.  It was exposed wherever it was
    used in the ``days`` before.  Returns (terminal, exposed_cards, card_count, share,
    lift): ``lift`` compares the terminal's share of exposed cards with the share of
    probed cards among all.  A card counts once at a terminal: rows are reduced to
    pairs of both in the tasks, so a terminal with very many rows is no burden.
    """
    onsets = (with_amount_probing(fact).where("hit_amount_probing")
              .groupBy("card_num").agg(F.min("first_trans_date").alias("onset")))
    t, onset = F.col("trans_date"), F.col("onset")
    exposed = (t < onset) & (t >= onset - F.expr(f"INTERVAL {int(days)} DAYS"))
    pairs = (fact.where("terminal is not null").join(onsets, "card_num", "left")
             .groupBy("terminal", "card_num").agg(F.max(F.coalesce(exposed, F.lit(False))).alias("exposed")))
    overall = onsets.agg(F.count("*").alias("probed")).crossJoin(fact.agg(F.countDistinct("card_num").alias("cards")))
    share = F.col("exposed_cards") / F.col("card_count")
    return (pairs.groupBy("terminal").agg(F.count_if("exposed").alias("exposed_cards"), F.count("*").alias("card_count"))
            .where("exposed_cards > 0").crossJoin(F.broadcast(overall))
            .select("terminal", "exposed_cards", "card_count", share.alias("share"),
                    (share / (F.col("probed") / F.col("cards"))).alias("lift")))


def fraud_cases(flagged: DataFrame, components: DataFrame) -> DataFrame:
    """One case for each client or ring of linked clients with findings.

    ``flagged`` is the output of ``fraud.apply_rules``, ``components`` that of
    ``graph.link_components``.  ``findings`` counts every rule that a transaction
    breaks, ``amount`` adds each transaction once.
    """
    hits = F.array_compact(F.array(*(F.when(F.col(f"hit_{r}"), F.lit(r)) for r in RULES)))
    found = (flagged.where("_client_found").select("client_id", "trans_date", "amt", hits.alias("hits"))
             .where(F.size("hits") > 0))
    # A client's findings are added up before the clients of a case meet.
    clients = found.groupBy("client_id").agg(
        F.sum(F.size("hits")).alias("findings"), F.flatten(F.collect_set("hits")).alias("types"),
        F.min("trans_date").alias("first"), F.max("trans_date").alias("last"), F.sum("amt").alias("amount"))
    return (clients.join(components, "client_id", "left")
            .groupBy(F.coalesce("component_id", "client_id").alias("case_id"))
            .agg(F.max(F.coalesce("component_size", F.lit(1))).cast("long").alias("client_count"),
                 F.count("*").alias("flagged_clients"), F.sum("findings").alias("findings"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_set("types")))).alias("fraud_types"),
                 F.min("first").alias("first_fraud_dt"), F.max("last").alias("last_fraud_dt"),
                 F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)").alias("amount")))


# The same in SQL (DuckDB), for the default parameters.
COMPROMISED_TERMINALS_SQL = """
WITH ordered AS (
    SELECT *, lag(trans_date, 2) OVER w AS first_date,
           oper_result = 'approved' AND lag(oper_result, 1) OVER w = 'declined' AND lag(oper_result, 2) OVER w = 'declined'
           AND lag(amt, 2) OVER w > lag(amt, 1) OVER w AND lag(amt, 1) OVER w > amt AS probing
    FROM fact_transactions
    WINDOW w AS (PARTITION BY card_num ORDER BY trans_date, TRY_CAST(trans_id AS BIGINT))),
onsets AS (
    SELECT card_num, min(first_date) AS onset FROM ordered
    WHERE probing AND trans_date <= first_date + INTERVAL 30 MINUTES GROUP BY card_num),
counted AS (
    SELECT terminal, count(DISTINCT card_num) AS card_count,
           count(DISTINCT CASE WHEN trans_date < onset AND trans_date >= onset - INTERVAL 30 DAYS THEN card_num END) AS exposed_cards
    FROM fact_transactions LEFT JOIN onsets USING (card_num) WHERE terminal IS NOT NULL GROUP BY terminal)
SELECT terminal, exposed_cards, card_count, exposed_cards / card_count AS share,
       exposed_cards / card_count / ((SELECT count(*) FROM onsets) / (SELECT count(DISTINCT card_num) FROM fact_transactions)) AS lift
FROM counted WHERE exposed_cards > 0
"""
