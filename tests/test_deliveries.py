"""Archived workbooks: deliveries, their differences, the register and a rebuild."""

from collections import defaultdict
from datetime import date
from decimal import Decimal

import pytest

from helpers import cells
from ledgerlake import queries as q
from ledgerlake.operators import deliveries
from ledgerlake.schemas import EXTRACT_COLUMNS
from ledgerlake.session import new_work_dir
from ledgerlake.sources.tables import current_table, replace_table

FILES = "path string, modification_time timestamp_ntz, length long, content binary"


ONE, TWO = cells(trans_id="1"), cells(trans_id="2", date="2024-03-01 10:20:00", city="Казань", terminal="P00002")
DELIVERED = [
    ("a/extract_20240301_000.xlsx", "2024-03-02 06:00:00", [ONE, TWO, TWO, cells(trans_id="3"), cells(trans_id=None)]),
    # Sent again: 2 corrected, 3 gone, 4 new; two different rows of 5.
    ("b/extract_20240301_000.xlsx", "2024-03-04 06:00:00",
     [ONE, {**TWO, "amount": Decimal("7.50"), "patronymic": None}, cells(trans_id="4"), cells(trans_id=None),
      cells(trans_id="5"), cells(trans_id="5", amount="2.00")]),
    ("c/extract_20240301_000.xlsx", "2024-03-04 06:00:00", [cells(trans_id="5"), ONE, {**TWO, "amount": Decimal("7.50"), "patronymic": None},
                                                            cells(trans_id="4"), cells(trans_id=None)]),
    ("a/extract_20240303_000.xlsx", "2024-03-03 23:00:00", [cells(trans_id="9", date="2024-03-03 10:00:00", passport_valid_to="2024-01-01")]),
    ("a/extract_20240305_000.xlsx", "2024-03-06 06:00:00", b"cut off on purpose"),
    ("a/extract_20240306_000.xlsx", "2024-03-07 06:00:00", []),
    ("a/extract_20240399_000.xlsx", "2024-03-07 06:00:00", [ONE]),
    ("a/~$extract_20240307_000.xlsx", "2024-03-07 06:00:00", b"a lock"),
    ("a/note.txt", "2024-03-07 06:00:00", b"a note"),
]


def model_changes(files):
    """Each delivery compared with the one before, id by id."""
    by_name, out = defaultdict(list), set()
    for path, when, rows in sorted((x for x in files if isinstance(x[2], list)), key=lambda x: (x[1], x[0])):
        by_name[path.split("/")[1]].append((path, rows))
    for sent in by_name.values():
        for (_, old), (path, new) in zip(sent, sent[1:]):
            for i in {r["trans_id"] for r in old + new}:
                a, b = ({tuple(r.values()) for r in rows if r["trans_id"] == i} for rows in (old, new))
                if a == b:
                    continue
                change = "added" if not a else "removed" if not b else "changed" if len(a) == len(b) == 1 else "ambiguous"
                columns = tuple(c for c, x, y in zip(EXTRACT_COLUMNS, *a, *b) if x != y) if change == "changed" else ()
                at = EXTRACT_COLUMNS.index("amount")
                out.add((path, i, change, columns, *(next(iter(s))[at] if len(s) == 1 else None for s in (a, b))))
    return out


def test_a_table_is_replaced_in_one_step(spark):
    path = new_work_dir(spark, "replaced")
    first = replace_table(spark.range(3).toDF("n"), path)
    assert first.count() == 3
    # A version without a pointer, as a failed write leaves it, is never read.
    spark.range(9).toDF("n").write.parquet(f"{path}/version=9999999999999999999")
    assert replace_table(spark.range(10, 12).toDF("n"), path).count() == 2
    assert sorted(r["n"] for r in current_table(spark, path, first.schema).collect()) == [10, 11]


def test_landing_holds_one_extract(spark, data_dir):
    landing = new_work_dir(spark, "landing")
    for day in ("20240301", "20240302"):
        rows = q.landing_overwrite(spark, f"{data_dir}/sf0.001", day, landing)
    assert {r[0].split("_")[-2] for r in rows.select("source_file").distinct().collect()} == {"20240302"}
    assert "cast_errors" not in rows.columns
