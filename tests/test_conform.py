from decimal import Decimal

from pyspark.sql import functions as F

from helpers import feed, ts
from ledgerlake.functions.conform import WHITE_SPACE, conform, trimmed
from ledgerlake.operators.increment import base_reasons
from ledgerlake.operators.quality import long_texts, null_cells


def test_casts_blanks_and_errors(spark):
    rows = feed(spark, [
        {},
        {"trans_id": "  123.0 ", "amount": "-5.5", "account_valid_to": "2024-03-31 00:00:00"},
        {"amount": "abc", "date": "2024-03-32 10:00:00", "passport": "б/н"},
        {"amount": "12,50", "date": "31.03.2024 10:15", "trans_id": ""},
        {"amount": "1 200.00", "date": "n/a", "patronymic": "   "},
        {"amount": "NaN", "date": "2024-02-29 23:59:60", "oper_type": None},
        {"date": "2024-02-29 24:00:00", "date_of_birth": "2023-02-29"},
    ])
    out = {r["sheet_row"]: r for r in conform(rows).collect()}
    assert out[2]["trans_id"] == 1 and out[2]["amount"] == Decimal("100.00")
    assert out[2]["date"] == ts("2024-03-01 10:00:00") and out[2]["cast_errors"] == []
    assert out[3]["trans_id"] == 123 and out[3]["amount"] == Decimal("-5.50")
    assert out[3]["account_valid_to"] == ts("2024-03-31 00:00:00")
    assert out[4]["cast_errors"] == ["date", "passport", "amount"]
    assert out[5]["trans_id"] is None and out[5]["cast_errors"] == ["date", "amount"]
    assert out[6]["patronymic"] is None and out[6]["cast_errors"] == ["date", "amount"]
    assert out[7]["oper_type"] is None and out[7]["cast_errors"] == ["date", "amount"]
    assert out[8]["cast_errors"] == ["date", "date_of_birth"]


def test_reasons_nulls_and_byte_length(spark):
    # 130 Cyrillic letters: 260 bytes, fewer than 255 characters.
    long_address = "ж" * 130
    rows = feed(spark, [{"address": long_address, "card": " ", "amount": "x"}, {}])
    typed = conform(rows)
    r = {x["sheet_row"]: x for x in base_reasons(typed).collect()}
    assert sorted(r[2]["reasons"]) == ["cast:amount", "length:address", "null:card"]
    assert r[3]["reasons"] == []
    lt = long_texts(typed).collect()
    assert [(x["column_name"], x["byte_length"], x["char_length"]) for x in lt] == [
        ("address", 260, 130)]
    nn = {(x["sheet_row"], x["column_name"]) for x in null_cells(typed).collect()}
    assert nn == {(2, "card"), (2, "amount")}


def test_text_kept_as_stored(spark):
    rows = feed(spark, [{"last_name": "  ОБРАЗЕЦ «Тест» & <x> ", "city": "\tКазань\n"}])
    r = conform(rows).select("last_name", "city").first()
    assert r["last_name"] == "ОБРАЗЕЦ «Тест» & <x>" and r["city"] == "Казань"
    assert conform(rows).where(F.size("cast_errors") > 0).count() == 0


def test_cells_are_trimmed_without_patterns(spark):
    edge = [chr(i) for i in range(0x10000) if chr(i).isspace() and not 0x1C <= i <= 0x1F]
    assert sorted(WHITE_SPACE) == edge
    cells = spark.createDataFrame([(f"{c}a{c}b{c}",) for c in edge], "cell string")
    out = cells.select("cell", trimmed(F.col("cell")).alias("text"))
    assert all(r["text"] == r["cell"][1:-1] for r in out.collect())
    # A pattern for each cell took most of the time of a load's typing.
    assert "regexp_replace" not in conform(feed(spark, [{}]))._jdf.queryExecution().optimizedPlan().toString()
