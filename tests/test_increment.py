import re

from pyspark.sql import functions as F

from helpers import feed, ts
from ledgerlake.functions.conform import conform
from ledgerlake.operators import increment as inc
from ledgerlake.schemas import FACT_SCHEMA, META_SCHEMA


def _fact(spark, ids):
    rows = [(str(i), ts("2024-02-01 10:00:00"), "1111 2222 3333 4444", "payment", None,
             "approved", "P00001") for i in ids]
    return spark.createDataFrame(rows, FACT_SCHEMA)


def _meta(spark, mark):
    return spark.createDataFrame([(mark,)], META_SCHEMA)


def test_classification(spark):
    rows = feed(spark, [
        {"trans_id": "1"},                                        # already loaded
        {"trans_id": "2", "date": "2024-03-01 11:00:00"},         # staged
        {"trans_id": "2", "date": "2024-03-01 11:00:00"},         # identical copy
        {"trans_id": "3", "amount": "1.00"},                      # conflicting pair
        {"trans_id": "3", "amount": "2.00"},
        {"trans_id": "4", "date": "2024-03-01 00:00:00"},         # exactly at the mark
        {"trans_id": "5", "card": ""},                            # NULL card
        {"trans_id": "6", "date": "2024-02-29 23:00:00"},         # before the mark
    ])
    c = inc.classify(conform(rows), _fact(spark, [1]), _meta(spark, ts("2024-03-01 00:00:00")))
    got = {r["sheet_row"]: (r["status"], r["reasons"]) for r in c.collect()}
    assert got[2] == ("repeat", [])
    assert got[3] == ("staged", []) and got[4] == ("staged", [])
    assert got[5] == ("quarantined", ["duplicate"]) and got[6] == ("quarantined", ["duplicate"])
    assert got[7] == ("quarantined", ["late"])
    assert got[8] == ("quarantined", ["null:card"])
    assert got[9] == ("quarantined", ["late"])
    staged = inc.stage(c)
    assert [r["trans_id"] for r in staged.collect()] == [2]
    assert inc.fact_rows(staged).first()["trans_id"] == "2"
    assert inc.advance_mark(_meta(spark, ts("2024-03-01 00:00:00")), staged).collect()[0][0] \
        == ts("2024-03-01 11:00:00")


def test_no_mark_takes_every_dated_row(spark):
    rows = feed(spark, [{"trans_id": "7", "date": "2000-01-01 00:00:00"}, {"date": "bad"}])
    empty_meta = spark.createDataFrame([], META_SCHEMA)
    out = inc.increment_filter(conform(rows), empty_meta)
    assert [r["trans_id"] for r in out.collect()] == [7]
    c = inc.classify(conform(rows), _fact(spark, []), empty_meta)
    assert {r["trans_id"]: r["status"] for r in c.collect()} == {7: "staged", 1: "quarantined"}
    mark = inc.advance_mark(empty_meta, inc.stage(c).where(F.lit(False)))
    assert mark.collect()[0][0] is None


def test_repeat_rows_tells_reuse(spark):
    rows = feed(spark, [{"trans_id": "1", "date": "2024-02-01 10:00:00", "amount": ""},
                        {"trans_id": "1", "date": "2024-02-01 10:00:00"},
                        {"trans_id": "9"}])
    fact = _fact(spark, [1])
    out = {r["sheet_row"]: r["same_values"] for r in inc.repeat_rows(conform(rows), fact).collect()}
    # Row 2 has a NULL amount (not clean); row 3 differs from the fact's NULL amount.
    assert out == {3: False}


def test_only_known_and_conflicting_ids_are_joined_to_the_rows(spark):
    stored = []
    rows = feed(spark, [
        {"trans_id": "1"},                                          # already loaded
        {"trans_id": "2"}, {"trans_id": "2"},                       # identical copies
        {"trans_id": "3", "patronymic": "", "oper_type": "x"},      # the same text in another column
        {"trans_id": "3", "patronymic": "x", "oper_type": ""},
        {"trans_id": "4"},
    ])
    c = inc.classify(conform(rows), _fact(spark, [1]), spark.createDataFrame([], META_SCHEMA),
                     store=lambda ids: stored.append(ids) or ids)
    assert sorted(r["trans_id"] for r in stored[0].collect()) == [1, 3]
    assert {r["trans_id"]: r["status"] for r in c.collect()} == {1: "repeat", 2: "staged", 3: "quarantined", 4: "staged"}


def test_only_copies_are_compared_to_stage_one_of_each(spark):
    rows = feed(spark, [{"trans_id": "1"}, {"trans_id": "2"}, {"trans_id": "2"}, {"trans_id": "2", "card": ""}, {"trans_id": "3"}])
    typed, stored = inc.base_reasons(conform(rows)), []
    c = inc.classify(typed, _fact(spark, []), spark.createDataFrame([], META_SCHEMA))
    marked = inc.mark_copies(c, typed, lambda ids: stored.append(ids) or ids, "trans_id")
    assert [r["trans_id"] for r in stored[0].collect()] == [2]
    assert sorted(r["trans_id"] for r in marked.where("not copied").collect()) == [1, 3]
    assert sorted(inc.stage(marked).collect()) == sorted(inc.stage(c).collect())


def test_typing_compiles_to_short_methods(spark, tmp_path, capsys):
    """Java never speeds up a method of more than 8,000 bytes."""
    feed(spark, [{}]).write.parquet(f"{tmp_path}/feed")
    inc.base_reasons(conform(spark.read.parquet(f"{tmp_path}/feed"))).explain(mode="codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:\s*(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000
