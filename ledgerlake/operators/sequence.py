"""Looking back at the previous rows of a key, split by time for hot keys.

Rules such as "another city than the client's previous transaction within 60
minutes" need each row's predecessors in (key, time) order.  A plain window
partitioned by the key sends all rows of a key to one task, and one client or
card may hold a large share of all rows.  Because such a rule only matters
when the predecessors lie within a horizon, rows are partitioned by (key,
time bucket) instead, and every row within ``horizon`` of the next bucket's
start is also copied into that bucket as context.  A row's predecessors are
then exact whenever they lie within the horizon; further back they come out
NULL, which no horizon-bounded rule can tell apart from the truth.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_DAYS = 1


def _minutes(m: int) -> Column:
    return F.expr(f"INTERVAL {int(m)} MINUTES")


def with_previous(df: DataFrame, key: str | list[Column], ts: str, tiebreak: list[Column],
                  carry: list[str], n: int, horizon_minutes: int,
                  bucket_days: int = BUCKET_DAYS) -> DataFrame:
    """Add ``_prev1`` .. ``_prev{n}``: structs of ``carry`` columns of the 1st
    .. n-th preceding row of the same key, ordered by ``ts`` then
    ``tiebreak``.  Exact for predecessors within ``horizon_minutes`` of the
    row (and NULL for rows with a NULL key or time)."""
    days = max(int(bucket_days), -(-int(horizon_minutes) // 1440))
    epoch = F.lit("1970-01-01").cast("date")
    bucket = F.floor(F.datediff(F.to_date(F.col(ts)), epoch) / days).cast("long")
    base = df.withColumn("_own", bucket)
    next_start = F.date_add(epoch, ((F.col("_own") + 1) * days).cast("int")).cast("timestamp_ntz")
    # Each row goes to one or two buckets, so the input is read once.
    both = (base.withColumn("_bucket", F.explode(
                F.when(F.col(ts) >= next_start - _minutes(horizon_minutes), F.array("_own", F.col("_own") + 1))
                .otherwise(F.array("_own"))))
            .withColumn("_ghost", ~F.col("_bucket").eqNullSafe(F.col("_own"))).drop("_own"))
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys, "_bucket").orderBy(F.col(ts), *tiebreak)
    packed = F.struct(*[F.col(c) for c in carry])
    out = both
    for i in range(1, n + 1):
        out = out.withColumn(f"_prev{i}", F.lag(packed, i).over(w))
    return out.where(~F.col("_ghost")).drop("_bucket", "_ghost")
