"""Jobs over the small tables, held against SQL over what they start from."""

import duckdb
import pytest
from pyspark.sql import functions as F

from helpers import ts
from ledgerlake import queries as q
from ledgerlake.operators import fraud
from ledgerlake.operators.cases import fraud_cases
from ledgerlake.schemas import ACCOUNTS, CARDS, CLIENTS, DIMENSIONS, EXTRACT_COLUMNS, TERMINALS


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


def rows_of(df):
    return sorted(map(repr, map(tuple, df.collect())))


def sql(query, **tables):
    con = duckdb.connect()
    for name, table in tables.items():
        con.register(name, table.toArrow() if hasattr(table, "toArrow") else table)
    return sorted(map(repr, con.execute(query).fetchall()))


@pytest.fixture(scope="module")
def staged(spark, folder):
    return q.stage_increment(spark, folder)


@pytest.mark.parametrize("spec", [CLIENTS, ACCOUNTS, CARDS, TERMINALS], ids=lambda s: s.name)
def test_extracts_hold_the_latest_row_of_each_key(spark, folder, staged, spec):
    columns = ", ".join(f"{spec.feed[c]} AS {c}" for c in (spec.key, *spec.attrs))
    expected = sql(f"SELECT {columns}, date AS as_of FROM staged QUALIFY row_number() OVER "
                   f"(PARTITION BY {spec.feed[spec.key]} ORDER BY date DESC, trans_id DESC) = 1", staged=staged)
    assert expected and rows_of(getattr(q, f"extract_{spec.name}")(spark, folder)) == expected


def test_repeated_ids_are_counted(spark, folder):
    feed = q.typed_feed(spark, folder).select(*EXTRACT_COLUMNS)
    fact = q.read_table(spark, folder, "fact_transactions")
    part = """SELECT '{0}' AS t, CAST(trans_id AS VARCHAR), count(*), count(DISTINCT CAST({0} AS VARCHAR)) FROM {0}
              WHERE trans_id IS NOT NULL GROUP BY trans_id HAVING count(*) > 1"""
    expected = sql(f"{part.format('feed_rows')} UNION ALL {part.format('fact_transactions')}", feed_rows=feed, fact_transactions=fact)
    assert expected and rows_of(q.check_primary_key(spark, folder)) == expected


def test_values_without_a_parent_are_found(spark, folder):
    tables = {n: q.read_table(spark, folder, n) for n in
              ["fact_transactions", *(d.current_table for d in DIMENSIONS), *(d.history_table for d in DIMENSIONS)]}
    tables["feed_rows"] = q.typed_feed(spark, folder).select("terminal")
    references = [("fact_transactions", "card_num", CARDS), ("fact_transactions", "terminal", TERMINALS), ("dim_accounts", "client", CLIENTS),
                  ("dim_cards", "account_num", ACCOUNTS), ("feed_rows", "terminal", TERMINALS), *((d.history_table, d.key, d) for d in DIMENSIONS)]
    expected = sql(" UNION ALL ".join(
        f"SELECT '{t}.{c}', {c}, count(*) FROM {t} WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {d.key} FROM {d.current_table}) GROUP BY {c}"
        for t, c, d in references), **tables)
    assert expected and rows_of(q.check_foreign_key(spark, folder)) == expected


def test_findings_of_all_cases_add_up(spark, folder):
    cases = q.fraud_cases(spark, folder)
    total = cases.agg(F.sum("findings"), F.count("*"), F.countDistinct("case_id")).first()
    assert total[0] == q.fraud_report_backfill(spark, folder).count() > 0 and total[1] == total[2]


def test_linked_clients_share_a_case(spark):
    # Made-up findings: one row breaks two rules, one is repeated, one has no amount.
    flags = [f"hit_{r}" for r in fraud.RULES]
    rows = [("B", "2024-01-02 00:00:00", 10, True, True, False, False), ("C", "2024-01-01 00:00:00", 5, False, False, True, False),
            ("C", "2024-01-01 00:00:00", 5, False, False, True, False), ("D", "2024-01-05 00:00:00", None, False, False, False, True),
            ("D", "2024-01-06 00:00:00", 9, False, False, False, False)]
    flagged = spark.createDataFrame([(c, ts(t), a, True, *hits) for c, t, a, *hits in rows],
                                    "client_id string, trans_date timestamp_ntz, amt int, _client_found boolean, "
                                    + ", ".join(f"{f} boolean" for f in flags)).withColumn("amt", F.col("amt").cast("decimal(18,2)"))
    components = spark.createDataFrame([(c, "A", 3) for c in "ABC"], "client_id string, component_id string, component_size long")
    got = {r["case_id"]: r for r in fraud_cases(flagged, components).collect()}
    assert [tuple(got["A"])[1:4], got["A"]["fraud_types"], got["A"]["amount"]] == [
        (3, 2, 4), ["city_hop", "expired_account", "expired_passport"], 20]
    assert [tuple(got["D"])[1:4], got["D"]["amount"], len(got)] == [(1, 1, 1), 0, 2]
