import random
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from helpers import ts
from ledgerlake.operators import dimensions as dims
from ledgerlake.operators import fraud
from ledgerlake.operators.enrich import enrich_as_of
from ledgerlake.operators.sequence import with_previous
from ledgerlake.schemas import ACCOUNTS, CARDS, CLIENTS, FACT_SCHEMA, TERMINALS


def _df(spark, spec, rows, hist=False):
    return spark.createDataFrame(rows, spec.history_schema() if hist else spec.current_schema())


def _state(spark):
    d0, d1 = ts("2024-01-01 00:00:00"), ts("2024-01-10 00:00:00")
    cards = _df(spark, CARDS, [("C1", "A2", d0, d1)])
    cards_h = _df(spark, CARDS, [("C1", "A1", d0, d1)], hist=True)
    accounts = _df(spark, ACCOUNTS, [("A1", ts("2024-01-05 00:00:00"), "U1", d0, None),
                                     ("A2", ts("2030-01-01 00:00:00"), "U2", d0, None)])
    clients = _df(spark, CLIENTS, [
        ("U1", "Иванов", "Иван", "Иванович", d0, "4000000099", ts("2034-01-01 00:00:00"),
         "+79000000099", d0, d1),
        ("U2", "Петрова", "Анна", None, d0, "4000000002", ts("2030-01-01 00:00:00"),
         "+79000000002", d0, None)])
    clients_h = _df(spark, CLIENTS, [
        ("U1", "Иванов", "Иван", "Иванович", d0, "4000000001", ts("2024-01-02 00:00:00"),
         "+79000000001", d0, d1)], hist=True)
    terminals = _df(spark, TERMINALS, [("T1", "POS", "Москва", "Первая 1", d0, None),
                                       ("T2", "ATM", "Казань", "Вторая 2", d0, None)])
    empty = {s.name: _df(spark, s, [], hist=True) for s in (ACCOUNTS, TERMINALS)}
    return cards, accounts, clients, terminals, cards_h, empty["accounts"], clients_h, \
        empty["terminals"]


def test_as_of_boundary_and_chain(spark):
    fact = spark.createDataFrame([
        ("1", ts("2024-01-03 10:00:00"), "C1", "payment", Decimal("5"), "approved", "T1"),
        ("2", ts("2024-01-10 00:00:00"), "C1", "payment", Decimal("5"), "approved", "T2"),
        ("2", ts("2024-01-10 00:00:00"), "C1", "payment", Decimal("5"), "approved", "T2"),
        ("3", ts("2023-12-31 00:00:00"), "C9", "payment", None, "approved", "T9")], FACT_SCHEMA)
    e = enrich_as_of(fact, *_state(spark))
    rows = sorted(e.collect(), key=lambda r: r["trans_id"])
    assert len(rows) == 4
    # Before the boundary: old card link, old account, old passport.
    assert (rows[0]["account_num"], rows[0]["client_id"], rows[0]["passport_num"]) == \
        ("A1", "U1", "4000000001")
    # Exactly at the boundary: the new versions.
    assert (rows[1]["account_num"], rows[1]["client_id"], rows[1]["patronymic"]) == \
        ("A2", "U2", None)
    assert rows[3]["account_num"] is None and rows[3]["terminal_city"] is None
    exp = {r["trans_id"] for r in fraud.expired_passport(e).collect()}
    acc = {r["trans_id"] for r in fraud.expired_account(e).collect()}
    assert exp == {"1"} and acc == set()
    rep = fraud.report_rows(fraud.apply_rules(e), ts("2024-01-11 00:00:00")).collect()
    assert [(r["fio"], r["passport"], r["fraud_type"]) for r in rep] == \
        [("Иванов Иван Иванович", 4000000001, "expired_passport")]


def _fact_rows(spark, rows):
    return spark.createDataFrame(
        [(str(i), t, card, "payment", Decimal(a), res, "T") for i, t, card, a, res in rows],
        FACT_SCHEMA)


def test_probing_and_city_hop_rules(spark):
    t = ts("2024-01-01 23:50:00")
    rows = [(1, t, "C1", "900", "declined"), (2, t + timedelta(minutes=15), "C1", "800", "declined"),
            (3, t + timedelta(minutes=20), "C1", "700", "approved"),
            (4, t + timedelta(minutes=21), "C1", "600", "declined"),
            (5, t + timedelta(minutes=22), "C1", "500", "declined"),
            (6, t + timedelta(minutes=60), "C1", "400", "approved")]
    f = _fact_rows(spark, rows).withColumn("client_id", F.lit("U")).withColumn(
        "terminal_city", F.when(F.col("trans_id").isin("1", "3"), "A").otherwise("B"))
    hits = {r["trans_id"]: r["first_trans_id"] for r in fraud.amount_probing(f, 2, 30).collect()}
    assert hits == {"3": "1"}
    hops = {r["trans_id"] for r in fraud.city_hop(f, 60).collect()}
    assert hops == {"2", "3", "4"}
    # Exactly 60 minutes counts.
    g = f.where(F.col("trans_id").isin("1", "6"))
    assert {r["trans_id"] for r in fraud.city_hop(g, 60).collect()} == {"6"}


def test_look_back_matches_plain_window(spark):
    rnd = random.Random(7)
    base = ts("2024-01-01 00:00:00")
    rows = [(i, base + timedelta(minutes=rnd.randint(0, 4 * 1440)), rnd.choice(["K1", "K2"]))
            for i in range(300)]
    df = spark.createDataFrame(rows, "id long, t timestamp_ntz, k string")
    got = with_previous(df, "k", "t", [F.col("id")], ["id", "t"], 2, 45)
    from pyspark.sql import Window
    w = Window.partitionBy("k").orderBy("t", "id")
    ref = df.select("*", F.lag(F.struct("id", "t"), 1).over(w).alias("p1"),
                    F.lag(F.struct("id", "t"), 2).over(w).alias("p2"))
    horizon = timedelta(minutes=45)
    g = {r["id"]: r for r in got.collect()}
    for r in ref.collect():
        for i, name in ((1, "p1"), (2, "p2")):
            p = r[name]
            if p is not None and r["t"] - p["t"] <= horizon:
                assert g[r["id"]][f"_prev{i}"] == p
