import random
from datetime import timedelta

from hypothesis import given, settings, strategies as st

from helpers import ts
from ledgerlake.operators import dimensions as dims
from ledgerlake.schemas import CARDS, EXTRACT_SCHEMA

T0 = ts("2024-03-01 00:00:00")


def _staged(spark, rows):
    """rows: (trans_id, seconds after T0, card, account)."""
    data = []
    for tid, sec, card, acct in rows:
        r = {f.name: None for f in EXTRACT_SCHEMA.fields}
        r.update(trans_id=tid, date=T0 + timedelta(seconds=sec), card=card, account=acct)
        data.append(tuple(r[f.name] for f in EXTRACT_SCHEMA.fields))
    return spark.createDataFrame(data, EXTRACT_SCHEMA)


def _current(spark, rows):
    return spark.createDataFrame(rows, CARDS.current_schema())


def model(current, staged):
    """Row-at-a-time model of one load onto a cards dimension."""
    out, hist = {}, []
    cur = {r[0]: r for r in current}
    keys = set(cur) | {s[2] for s in staged}
    for k in sorted(keys):
        per_sec = {}
        for tid, sec, card, acct in staged:
            if card == k and (sec not in per_sec or tid > per_sec[sec][0]):
                per_sec[sec] = (tid, acct)
        versions = []
        if k in cur:
            c = cur[k]
            versions.append((c[1], c[3] or c[2]))
        for sec in sorted(per_sec):
            a = per_sec[sec][1]
            if not versions or versions[-1][0] != a:
                versions.append((a, T0 + timedelta(seconds=sec)))
        for (a, s), (_, e) in zip(versions, versions[1:]):
            if s != e:
                hist.append((k, a, s, e))
        first_staged = len(versions) - (1 if k in cur else 0)
        if k in cur:
            c = cur[k]
            upd = versions[-1][1] if len(versions) > 1 else c[3]
            out[k] = (k, versions[-1][0], c[2], upd)
        else:
            upd = versions[-1][1] if first_staged > 1 else None
            out[k] = (k, versions[-1][0], versions[0][1], upd)
    return sorted(out.values()), sorted(hist, key=lambda r: (r[0], r[2]))


def test_edge_cases(spark):
    current = [("K1", "A", ts("2024-01-01 00:00:00"), None),
               ("K2", None, ts("2024-01-01 00:00:00"), ts("2024-02-01 00:00:00")),
               ("K3", "A", ts("2024-01-01 00:00:00"), None)]
    staged = [
        (1, 10, "K1", "B"), (2, 20, "K1", "A"),             # A -> B -> A: three versions
        (3, 10, "K2", "X"), (4, 20, "K2", None),            # NULL -> value -> NULL
        (5, 30, "K3", "A"),                                 # no change
        (7, 40, "K4", "P"), (6, 40, "K4", "Q"),             # same second: highest id wins
        (8, 50, "K4", "Q"),
    ]
    of_load = dims.versions(_current(spark, current), _staged(spark, staged), CARDS)
    up, hi = dims.current_rows(of_load, CARDS), dims.superseded_rows(of_load, CARDS)
    exp_up, exp_hist = model(current, staged)
    assert sorted(tuple(r) for r in up.collect()) == exp_up
    assert sorted((tuple(r) for r in hi.collect()), key=lambda r: (r[0], r[2])) == exp_hist
    assert [r for r in exp_up if r[0] == "K4"] == [
        ("K4", "Q", T0 + timedelta(seconds=40), T0 + timedelta(seconds=50))]


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 40), st.integers(0, 30), st.sampled_from(["K1", "K2", "K3"]),
                          st.sampled_from(["A", "B", None])), max_size=25))
def test_matches_model(spark, staged):
    seen, rows = set(), []
    for tid, sec, k, a in staged:
        if tid not in seen:
            seen.add(tid)
            rows.append((tid, sec, k, a))
    current = [("K1", "A", ts("2024-01-01 00:00:00"), None)]
    if random.random() < 0.5:
        current.append(("K2", "B", ts("2024-01-01 00:00:00"), ts("2024-02-01 00:00:00")))
    of_load = dims.versions(_current(spark, current), _staged(spark, rows), CARDS)
    up, hi = dims.current_rows(of_load, CARDS), dims.superseded_rows(of_load, CARDS)
    exp_up, exp_hist = model(current, rows)
    assert sorted(tuple(r) for r in up.collect()) == exp_up
    assert sorted((tuple(r) for r in hi.collect()), key=lambda r: (r[0], r[2])) == exp_hist


def test_timeline_and_as_of(spark):
    current = [("K1", "C", ts("2024-01-01 00:00:00"), ts("2024-02-01 00:00:00"))]
    hist = spark.createDataFrame([
        ("K1", "A", ts("2024-01-01 00:00:00"), ts("2024-01-15 00:00:00")),
        ("K1", "B", ts("2024-01-10 00:00:00"), ts("2024-02-01 00:00:00")),
        ("K9", "Z", ts("2024-01-01 00:00:00"), None)], CARDS.history_schema())
    tl = dims.timeline(_current(spark, current), hist, CARDS)
    assert tl.count() == 4
    a = {r["card_num"]: r for r in dims.as_of(tl, CARDS, ts("2024-01-12 00:00:00")).collect()}
    assert a["K1"]["account_num"] == "B" and a["K1"]["versions_in_force"] == 2
    assert a["K9"]["account_num"] == "Z"
    b = {r["card_num"]: r for r in dims.as_of(tl, CARDS, ts("2024-02-01 00:00:00")).collect()}
    assert b["K1"]["account_num"] == "C" and b["K1"]["versions_in_force"] == 1
    problems = {(r["key_value"], r["problem"]) for r in
                dims.interval_problems(_current(spark, current), hist, CARDS).collect()}
    assert problems == {("K1", "overlap"), ("K9", "null_end")}


def test_resolved_timeline_holds_the_preferred_version_at_any_time(spark):
    rng = random.Random(5)
    rows = []
    for k in range(60):
        for v in range(rng.randint(1, 6)):
            start, length = rng.randint(0, 20), rng.choice([0, 1, 3, 10, None])
            end = None if length is None else T0 + timedelta(seconds=start + length)
            rows.append((f"K{k}", f"A{v}", T0 + timedelta(seconds=start), end, length is None and rng.random() < 0.5))
    rows.append((None, "A", T0, None, True))
    tl = spark.createDataFrame(rows, "card_num string, account_num string, start_date timestamp_ntz, "
                                     "end_date timestamp_ntz, is_current boolean")
    found = {}
    for r in dims.resolve(tl, CARDS).collect():
        for sec in range(-1, 40):
            t = T0 + timedelta(seconds=sec)
            if (r["seg_start"] is None or r["seg_start"] <= t) and (r["seg_end"] is None or t < r["seg_end"]):
                assert (r["card_num"], sec) not in found
                found[r["card_num"], sec] = r["account_num"]
                assert r["_found"] == (r["account_num"] is not None)
    expected = {}
    for key in {r[0] for r in rows if r[0] and r[2] != r[3]}:
        for sec in range(-1, 40):
            t = T0 + timedelta(seconds=sec)
            live = [r for r in rows if r[0] == key and r[2] <= t and (r[3] is None or t < r[3])]
            best = max(live, key=lambda r: (r[2], r[4], r[3] is None, r[3] or T0, r[1]), default=None)
            expected[key, sec] = best and best[1]
    assert found == expected
