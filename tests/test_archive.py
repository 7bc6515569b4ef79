"""Old transactions move to the archive once, whatever fails on the way."""

from datetime import date
from decimal import Decimal

import pytest

from helpers import feed, ts
from ledgerlake import queries as q
from ledgerlake.functions.conform import conform
from ledgerlake.operators import increment as inc
from ledgerlake.plans import archive
from ledgerlake.schemas import FACT_SCHEMA, META_SCHEMA
from ledgerlake.session import new_work_dir

# Made-up rows: one repeated, one without a time, one on the last day that stays.
ROWS = [("1", "2024-01-01 23:59:59", 5), ("1", "2024-01-01 23:59:59", 5), ("2", "2024-01-02 00:00:00", 7), ("3", None, 1),
        ("4", "2024-01-31 10:00:00", None), ("5", "2023-12-01 10:00:00", None)]


def rows_of(df):
    return sorted(map(repr, map(tuple, df.select(*FACT_SCHEMA.names).collect())))


@pytest.fixture
def fact(spark):
    rows = [(i, t and ts(t), "K", None, a and Decimal(a), "approved", "P1") for i, t, a in ROWS]
    return spark.createDataFrame(rows, FACT_SCHEMA)


def test_old_days_move_once_and_a_failed_run_is_repeated(spark, fact, monkeypatch):
    store = archive.ArchivedFact(spark, new_work_dir(spark, "archived"), fact)
    before, mark = rows_of(fact), date(2024, 2, 1)
    store.archive(None)
    assert store.archived().count() == 0 and rows_of(store.recent()) == before

    def fails(*_):
        raise OSError("no space left")
    with monkeypatch.context() as m:
        m.setattr(archive, "replace_table", fails)
        with pytest.raises(OSError):
            store.archive(mark)
    assert store.archived().count() == 0 and rows_of(store.everything()) == before
    for _ in range(2):
        store.archive(mark)
        assert rows_of(store.everything()) == before
        assert sorted(map(tuple, archive.days_archived(store.archived()).collect())) == [
            (date(2023, 12, 1), 1, 0), (date(2024, 1, 1), 2, 10)]
    # Later, more days are old.
    store.archive(date(2024, 3, 15))
    assert rows_of(store.everything()) == before and [r["trans_id"] for r in store.recent().collect()] == ["3"]
    one_day = store.archived(date(2024, 1, 1))
    assert one_day.count() == 2 and "day" in one_day._jdf.queryExecution().toString().split("PartitionFilters: [")[1].split("]")[0]


def test_archived_ids_still_count_as_loaded(spark, fact):
    store = archive.ArchivedFact(spark, new_work_dir(spark, "archived"), fact)
    store.archive(date(2024, 2, 1))
    typed, meta = conform(feed(spark, [{"trans_id": "1"}, {"trans_id": "8"}])), spark.createDataFrame([], META_SCHEMA)
    status = {r["trans_id"]: r["status"] for r in inc.classify(typed, store.everything(), meta).collect()}
    assert status == {1: "repeat", 8: "staged"}


def test_archive_of_the_small_tables(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    days = q.fact_archive(spark, folder).collect()
    mark = q.read_table(spark, folder, "meta_increment").first()[0].date()
    old = [r for r in q.read_table(spark, folder, "fact_transactions").collect() if r["trans_date"] and (mark - r["trans_date"].date()).days > 30]
    assert sum(r["row_count"] for r in days) == len(old) > 0 and sum(r["amount"] for r in days) == sum(r["amt"] or 0 for r in old)
