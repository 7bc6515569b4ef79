"""The load cycle: a backlog in one pass, replay, recovery and what loads write."""

import pytest

from helpers import feed, ts
from ledgerlake.functions.conform import conform
from ledgerlake.plans import cycle
from ledgerlake.schemas import CLIENTS, FACT_SCHEMA
from ledgerlake.session import new_work_dir

DAYS = [f"incoming/extract_2024030{d}_000.xlsx" for d in (1, 2, 3)]
ROWS = [
    {"trans_id": "1", "passport_valid_to": "2024-02-01"},
    {"trans_id": "2", "date": "2024-03-01 10:30:00", "terminal": "P00002", "city": "Казань"},
    {"trans_id": "2", "date": "2024-03-01 10:30:00", "terminal": "P00002", "city": "Казань"},
    {"trans_id": "3", "amount": "many"},
    {"trans_id": "1", "passport_valid_to": "2024-02-01", "_file": DAYS[1]},
    {"trans_id": "4", "date": "2024-03-01 09:00:00", "_file": DAYS[1]},
    {"trans_id": "5", "date": "2024-03-02 10:00:00", "phone": "+79000000002", "_file": DAYS[1]},
    # An id used again, at a time that must not move the mark.
    {"trans_id": "2", "date": "2024-03-09 10:00:00", "_file": DAYS[1]},
    {"trans_id": "6", "date": "2024-03-03 10:00:00", "_file": DAYS[2]},
    {"trans_id": "7", "date": "2024-03-03 11:00:00", "city": "Казань", "_file": DAYS[2]},
    {"trans_id": "7", "date": "2024-03-03 11:00:00", "_file": DAYS[2]},
    # Late on the day before, and again now.
    {"trans_id": "4", "date": "2024-03-01 09:00:00", "_file": DAYS[2]},
]
RUN = ts("2024-04-01 00:00:00")


def _stored(wh):
    tables = {"fact": wh.appended("fact_transactions", FACT_SCHEMA),
              "clients": wh.snapshot(CLIENTS.current_table, CLIENTS.current_schema()),
              "history": wh.appended(CLIENTS.history_table, CLIENTS.history_schema()),
              "quarantine": wh.quarantine(), "report": wh.report(), "audit": wh.reconciliation()}
    return {name: sorted(map(repr, table.collect())) for name, table in tables.items()}


def test_a_backlog_in_one_pass_equals_one_load_a_day(spark):
    daily = cycle.Warehouse(spark, new_work_dir(spark, "daily"))
    for day in DAYS:
        label = day.split("_")[1]
        rows = [r for r in ROWS if r.get("_file", DAYS[0]) == day]
        cycle.run_load(daily, int(label), conform(feed(spark, rows)), RUN, label=label)
    wh = cycle.Warehouse(spark, new_work_dir(spark, "backlog"))
    assert cycle.run_cycle(wh, conform(feed(spark, ROWS)), run_ts=lambda: RUN) == ["20240301", "20240302", "20240303"]

    # Sheet rows are numbered by the helper, differently for each call.
    def unnumbered(stored):
        return {**stored, "quarantine": len(stored["quarantine"])}

    assert unnumbered(_stored(wh)) == unnumbered(_stored(daily))
    assert sorted(r["trans_id"] for r in wh.appended("fact_transactions", FACT_SCHEMA).collect()) == ["1", "2", "5", "6"]
    assert [tuple(r)[1:5] for r in wh.reconciliation().orderBy("load_label").collect()] == [
        (4, 2, 1, 1), (4, 1, 2, 1), (4, 1, 0, 3)]
    assert sorted((r["trans_id"], *r["reasons"]) for r in wh.quarantine().collect()) == [
        (3, "cast:amount"), (4, "late"), (4, "late"), (7, "duplicate"), (7, "duplicate")]
    assert {(r["fraud_dt"], r["fraud_type"]) for r in wh.report().collect()} == {
        (ts("2024-03-01 10:00:00"), "expired_passport"), (ts("2024-03-01 10:30:00"), "city_hop")}


def _failing_from(number):
    """An exporter that notes each report's size and fails from one export on."""
    sizes = {}

    def export(report, run_ts, load):
        sizes[load] = report.count()
        if sorted(sizes).index(load) + 1 >= number and len(sizes) >= number:
            raise OSError("no space left")
    return export, sizes


def test_each_extract_is_exported_and_committed_on_its_own(spark, monkeypatch):
    monkeypatch.setattr(cycle, "EXPORTS_AT_ONCE", 1)
    wh = cycle.Warehouse(spark, new_work_dir(spark, "ordered"))
    exporter, sizes = _failing_from(3)
    with pytest.raises(OSError):
        cycle.run_cycle(wh, conform(feed(spark, ROWS)), run_ts=lambda: RUN, exporter=exporter)
    assert [r["load_label"] for r in wh.reconciliation().orderBy("load_label").collect()] == ["20240301", "20240302"]
    assert len(wh.committed()) == 2 and len(sizes) == 3
    exporter, sizes = _failing_from(9)
    assert cycle.run_cycle(wh, conform(feed(spark, ROWS)), run_ts=lambda: RUN, exporter=exporter) == ["20240303"]
    assert len(sizes) == 1
    clean = cycle.Warehouse(spark, new_work_dir(spark, "clean"))
    cycle.run_cycle(clean, conform(feed(spark, ROWS)), run_ts=lambda: RUN)
    assert _stored(wh) == _stored(clean)


def test_a_look_back_reads_recent_days_only(spark):
    wh = cycle.Warehouse(spark, new_work_dir(spark, "by_day"))
    cycle.run_cycle(wh, conform(feed(spark, ROWS)), run_ts=lambda: RUN, only=())
    recent = wh.appended("fact_transactions", FACT_SCHEMA, since=ts("2024-03-02 09:00:00"), with_base=False)
    assert [r["trans_id"] for r in recent.orderBy("trans_id").collect()] == ["5", "6"]
    plan = recent._jdf.queryExecution().toString()
    assert "day" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_recovery_replay_and_a_later_extract(spark):
    undated = {"trans_id": "8", "_file": "incoming/copy.xlsx"}
    typed = conform(feed(spark, [*ROWS[:7], undated]))
    wh = cycle.Warehouse(spark, new_work_dir(spark, "recovered"))
    with pytest.raises(OSError):
        cycle.run_cycle(wh, typed, run_ts=lambda: RUN, exporter=_failing_from(1)[0])
    assert wh.committed() == [] and wh.report().count() == 0
    assert cycle.run_cycle(wh, typed, run_ts=lambda: RUN) == ["20240301", "20240302"]
    stored = _stored(wh)
    assert any("no_extract_date" in r for r in stored["quarantine"])
    assert cycle.run_cycle(wh, typed, run_ts=lambda: RUN) == [] and _stored(wh) == stored
    assert cycle.run_cycle(wh, conform(feed(spark, ROWS)), run_ts=lambda: RUN) == ["20240303"]
    assert sorted(r["trans_id"] for r in wh.appended("fact_transactions", FACT_SCHEMA).collect()) == ["1", "2", "5", "6"]
