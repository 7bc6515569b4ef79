import os
from decimal import Decimal

import duckdb
import pytest

from ledgerlake import queries as q
from ledgerlake.oracle import ORACLE_SQL
from ledgerlake.schemas import TABLE_SCHEMAS


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, Decimal):
        return Decimal(v).quantize(Decimal("0.01"))
    if isinstance(v, list):
        return tuple(v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_sql(spark, data_dir, name):
    folder = os.path.join(data_dir, "sf0.001")
    con = duckdb.connect()
    for t in TABLE_SCHEMAS:
        p = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    expected = con.execute(ORACLE_SQL[name]).fetchall()
    cols = [d[0] for d in con.description]
    got = getattr(q, name)(spark, folder).select(*cols).collect()
    assert _rows(got) == _rows(expected)
