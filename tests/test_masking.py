"""Masked copies: pseudonyms, and loads that behave as before."""

from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import BASE_ROW, feed, ts
from ledgerlake import queries as q
from ledgerlake.functions import pseudonyms
from ledgerlake.functions.conform import conform
from ledgerlake.functions.pseudonyms import DAYS, LAST_PASSPORTS, Pseudonyms
from ledgerlake.operators.increment import base_reasons
from ledgerlake.plans.masking import PERSONAL, mask_extracts, mask_table
from ledgerlake.schemas import CLIENTS, EXTRACT_COLUMNS
from ledgerlake.session import new_work_dir

NAMES = Pseudonyms("made up for the test")


def test_numbers_and_days_change_places(spark):
    days = DAYS[0] * DAYS[1]
    moved = spark.range(days).select(NAMES._moved("x", F.col("id"), DAYS).alias("to"), "id").collect()
    assert sorted(r["to"] for r in moved) == list(range(days)) and all(r["to"] != r["id"] for r in moved)
    numbers = [*range(2000), *range(9_999_999_000, 10_000_001_000), *range(LAST_PASSPORTS - 9, LAST_PASSPORTS + 9), 2**63 - 1]
    rows = spark.createDataFrame([(n,) for n in numbers], "n long").select("n", NAMES.number("passport", F.col("n")).alias("to"))
    got = {r["n"]: r["to"] for r in rows.collect()}
    assert len(set(got.values())) == len(numbers) and all(0 <= v != n and v // 10**10 == n // 10**10 for n, v in got.items())


# Made-up cells, some damaged: those in one group have the same value.
GROUPS = {
    "passport": [["4000000001", " 4000000001.0 ", "04000000001"], ["4000000002"], ["none"], ["None"], ["9" * 25]],
    "date_of_birth": [["1980-01-01", "1980-01-01 00:00:00 "], ["1980-01-01 00:00:01"], ["0000-01-01"], ["9999-12-31"],
                      ["2024-02-30"], ["01.01.1980"]],
    "last_name": [["Иванов", " Иванов "], ["иванов"], ["Я" * 127], ["Я" * 128], ["Я" * 129]],
}


@pytest.mark.parametrize("column", GROUPS)
def test_equal_cells_get_equal_pseudonyms(spark, column):
    cells = [(i, x) for i, group in enumerate(GROUPS[column]) for x in group]
    rows = feed(spark, [{column: x} for _, x in cells] + [{column: None}, {column: " "}])
    masked = mask_extracts(rows, NAMES)
    got = [r[column] for r in masked.orderBy("sheet_row").collect()]
    assert got[-2:] == [None, " "]
    found = {}
    for (i, cell), pseudonym in zip(cells, got):
        assert pseudonym != cell and found.setdefault(i, pseudonym) == pseudonym
    assert len(set(found.values())) == len(GROUPS[column])

    def reasons(df):
        return [tuple(r) for r in base_reasons(conform(df)).orderBy("sheet_row").select("cast_errors", "reasons").collect()]
    assert reasons(masked) == reasons(rows)


def test_only_the_secret_gives_the_pseudonyms(spark):
    rows = feed(spark, [{}, {"phone": BASE_ROW["card"]}])
    first, again, other = (mask_extracts(rows, Pseudonyms(s)).collect() for s in ("one", "one", "two"))
    assert first == again and first[1]["phone"] != first[1]["card"]
    for a, b, row in zip(first, other, rows.collect()):
        assert all(len({a[c], b[c], row[c]}) == 3 for c in PERSONAL)
        assert all(a[c] == b[c] == row[c] for c in EXTRACT_COLUMNS if c not in PERSONAL)
    with pytest.raises(ValueError):
        Pseudonyms("")


def test_warehouse_and_extracts_get_the_same_pseudonyms(spark):
    client = ("C000000001", "Иванов", "Иван", None, ts("1980-01-01 00:00:00"), "4000000001", None, "+79000000001", None, None)
    stored = spark.createDataFrame([client, ("C2", *client[1:5], "04000000001", *client[6:]), ("C3", *client[1:5], "lost", *client[6:])],
                                   CLIENTS.current_schema())
    one, zero, lost = mask_table(stored, NAMES).collect()
    landed = conform(mask_extracts(feed(spark, [{}]), NAMES)).first()
    assert (one["client_id"], one["last_name"], one["phone"]) == (landed["client"], landed["last_name"], landed["phone"])
    assert one["passport_num"] == str(landed["passport"]) and one["patronymic"] is None
    assert isinstance(one["date_of_birth"], datetime) and one["date_of_birth"] == landed["date_of_birth"]
    assert zero["passport_num"] == "0" + one["passport_num"] and not lost["passport_num"].isdigit()


def test_loads_of_the_copy_find_the_same_fraud(spark, data_dir):
    folder, target = f"{data_dir}/sf0.001", new_work_dir(spark, "masked")
    copy = q.masked_copy(spark, folder, "made up for the test", target)
    assert copy.count() == spark.read.parquet(f"{folder}/feed_rows.parquet").count()

    def behaviour(where):
        found = q.fraud_report(spark, where).groupBy("fraud_dt", "fraud_type").count()
        return [sorted(map(repr, df.collect())) for df in (found, q.feed_quarantine(spark, where))]
    before = behaviour(folder)
    assert before[0] and behaviour(target) == before


def test_pseudonyms_stay_the_same_from_copy_to_copy(spark):
    # Copies made earlier with this secret have these pseudonyms.
    row = mask_extracts(feed(spark, [{}]), NAMES).first()
    assert {c: row[c] for c in ("passport", "date_of_birth", "last_name")} == {
        "passport": "8445223268", "date_of_birth": "1982-04-01 00:00:00", "last_name": "x2a03b85845a9362a73ef22322f9c7f3"}


def test_a_repeated_digest_is_worked_out_once(spark, monkeypatch):
    calls = []
    digest = pseudonyms.hmac.digest
    monkeypatch.setattr(pseudonyms.hmac, "digest", lambda *a: calls.append(a) or digest(*a))
    for _ in range(3):
        pseudonyms.change_places(b"made up for the test", "x", np.arange(5000), DAYS)
    assert len(calls) == pseudonyms.ROUNDS // 2 * sum(DAYS)
