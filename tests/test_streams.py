"""Streams over extract rows: late rows, conflicting copies and a restart."""

import time

import pytest

from helpers import feed, ts
from ledgerlake import queries as q
from ledgerlake.session import new_work_dir
from ledgerlake.streaming import feed as streams

# Made-up rows: 3 arrives late, between 1 and 2; a second copy of 4 disagrees.
FIRST = [
    {"trans_id": "1"},
    {"trans_id": "2", "date": "2024-03-01 10:40:00", "city": "Казань"},
    {"trans_id": "4", "date": "2024-03-01 10:50:00", "city": "Тверь"},
    {"trans_id": "5", "amount": "many"},
]
SECOND = [
    {"trans_id": "3", "date": "2024-03-01 10:05:00", "card": "5555"},
    {"trans_id": "4", "date": "2024-03-01 10:50:00"},
    {"trans_id": "1"},
]


def _in_two_runs(spark, job, *tables):
    folder, work = new_work_dir(spark, "arriving"), new_work_dir(spark, "stream")
    for rows in (FIRST, SECOND):
        feed(spark, rows).coalesce(1).write.mode("append").parquet(folder)
        result = job(streams.feed_stream(spark, folder, "*.parquet"), *(f"{work}/{t}" for t in tables))
        yield sorted(map(tuple, result.collect()))


def test_city_hops_follow_late_and_conflicting_rows(spark):
    before, after = _in_two_runs(spark, streams.city_hop_alerts, "out", "checkpoint")
    assert [(r[0], r[3], r[5]) for r in before] == [(2, 1, "Казань"), (4, 2, "Тверь")]
    assert [(r[0], r[3], r[5]) for r in after] == [(2, 3, "Казань")]


def test_alerts_leave_while_rows_still_arrive(spark):
    folder, work = new_work_dir(spark, "arriving"), new_work_dir(spark, "stream")
    for rows in (FIRST, SECOND):
        feed(spark, rows).coalesce(1).write.mode("append").parquet(folder)
        time.sleep(1)       # the stream takes files in order of their times
    final = streams.city_hop_alerts(streams.feed_stream(spark, folder, "*.parquet"), f"{work}/out", f"{work}/checkpoint")
    assert [(r["trans_id"], r["prev_trans_id"]) for r in final.collect()] == [(2, 3)]
    emitted = spark.read.parquet(f"{work}/out").select("batch", "trans_id", "prev_trans_id", "active").collect()
    assert sorted(map(tuple, emitted)) == [(0, 2, 1, True), (0, 4, 2, True), (1, 2, 3, True), (1, 4, 2, False)]


def test_terminal_windows_follow_late_and_conflicting_rows(spark):
    *_, after = _in_two_runs(spark, streams.terminal_windows, "out", "checkpoint")
    assert after == [("P00001", ts("2024-03-01 10:00:00"), ts("2024-03-01 10:10:00"), 2, 2),
                     ("P00001", ts("2024-03-01 10:40:00"), ts("2024-03-01 10:50:00"), 1, 1)]


def test_rejected_cells_are_counted_over_runs(spark):
    *_, after = _in_two_runs(spark, streams.quarantine_monitor, "out", "checkpoint")
    assert after == [("incoming/extract_20240301_000.xlsx", "cast:amount", 1)]


@pytest.mark.parametrize("job, rows", [
    (q.stream_city_hop_alerts, 2), (q.stream_terminal_windows, 3), (q.stream_quarantine_monitor, 1), (q.stream_dedup_trans, 3)])
def test_streams_read_a_table_of_many_files(spark, job, rows):
    folder = new_work_dir(spark, "arriving")
    feed(spark, FIRST).repartition(2).write.parquet(f"{folder}/feed_rows.parquet")
    assert job(spark, folder).count() == rows
