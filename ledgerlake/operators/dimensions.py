"""Slowly changing dimensions: extraction, versioning, history and timelines.

The warehouse keeps, per dimension, the current row of every key (with
``create_dt`` and ``update_dt``) and the superseded versions in a history
table with half-open validity ``[start_date, end_date)``.  One generic
implementation serves clients, accounts, cards and terminals; a ``DimSpec``
says which columns are the key and the attributes.

Scale notes.  A load's staged rows are first reduced to one row per (key,
second) with a partial aggregation.  However many rows one key has (one terminal
carries a tenth of the feed), they are compared day by day in many tasks; only
rows that may start a version meet in the window over the whole key.  Timelines are resolved into disjoint
segments per key so that later joins against the fact find at most one match
per transaction and need no per-transaction selection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.schemas import TS, DimSpec


# --------------------------------------------------------------------------
# extraction from staged rows
# --------------------------------------------------------------------------

def staged_versions(staged: DataFrame, spec: DimSpec) -> DataFrame:
    """Staged rows as (key, attrs..., date, trans_id) in the dimension's terms."""
    return staged.select(
        spec.feed_col(spec.key).alias(spec.key),
        *[spec.feed_col(a).alias(a) for a in spec.attrs],
        "date", "trans_id")


def latest_per_key(staged: DataFrame, spec: DimSpec) -> DataFrame:
    """One row per key with the attributes of its latest (date, trans_id) row.

    ``max_by`` is a partial aggregate, so a hot key collapses map-side.
    """
    rows = staged_versions(staged, spec).where(F.col(spec.key).isNotNull())
    best = F.max_by(F.struct(*spec.attrs, F.col("date").alias("as_of")),
                    F.struct("date", "trans_id"))
    return (rows.groupBy(spec.key).agg(best.alias("_b"))
            .select(spec.key, *[F.col(f"_b.{a}").alias(a) for a in spec.attrs],
                    F.col("_b.as_of").alias("as_of")))


# --------------------------------------------------------------------------
# versioning one load onto the current rows
# --------------------------------------------------------------------------

def _changes(staged: DataFrame, spec: DimSpec) -> DataFrame:
    """(key, _a, _start, _load): staged rows that may start a version.

    Per key and second the row with the highest id counts.  Within a day, rows
    with the attributes of the row before are dropped, so that a key with very
    many rows is spread over as many tasks as it has days.  The first row of
    each day is left for a comparison with the day before.
    """
    key, day = spec.key, F.to_date("_start")
    load = F.col("load") if "load" in staged.columns else F.lit(1).cast("long")
    w = Window.partitionBy(key, day).orderBy("_start")
    return (staged.select(spec.feed_col(key).alias(key), F.struct(*(spec.feed_col(a).alias(a) for a in spec.attrs)).alias("_a"),
                          F.col("date").alias("_start"), "trans_id", load.alias("_load"))
            .where(F.col(key).isNotNull())
            .groupBy(key, "_start")
            .agg(F.max_by(F.struct("_a", "_load"), "trans_id").alias("_r"))
            .select(key, "_r._a", "_start", "_r._load",
                    ((F.row_number().over(w) == 1) | ~F.col("_r._a").eqNullSafe(F.lag("_r._a").over(w))).alias("_new"))
            .where("_new").drop("_new"))


def versions(current: DataFrame, staged: DataFrame, spec: DimSpec) -> DataFrame:
    """Every version a key passes through in this load, in order.

    Versions come from the current row (starting at coalesce(update_dt,
    create_dt)) and, per key and distinct second, the staged row with the
    highest id.  A staged row starts a version when it is the key's first row
    or its attributes differ NULL-safely from the row before.  Each row has the
    version's attributes, ``start_date`` and ``end_date`` (the next version's
    start), whether it ``is_last``, and the ``create_dt`` and ``update_dt`` that
    the key has once this version is its last.

    Rows of several loads may be staged together, told apart by a ``load``
    column; ``load`` and ``next_load`` then say which load starts the version
    (NULL for the current row) and which one starts the next.
    """
    key = spec.key
    stg = _changes(staged, spec).select(
        "*", F.lit(1).alias("_src"), F.lit(None).cast(TS).alias("_create"), F.lit(None).cast(TS).alias("_update"))
    cur = current.select(
        key, F.struct(*spec.attrs).alias("_a"),
        F.coalesce("update_dt", "create_dt").alias("_start"), F.lit(None).cast("long").alias("_load"),
        F.lit(0).alias("_src"), F.col("create_dt").alias("_create"), F.col("update_dt").alias("_update"))
    whole = Window.partitionBy(key)
    w = whole.orderBy("_src", "_start")
    known = F.min("_src").over(whole) == 0
    return (cur.unionByName(stg)
            .withColumn("_new", (F.row_number().over(w) == 1) | ~F.col("_a").eqNullSafe(F.lag("_a").over(w)))
            .where("_new")
            .select(key, *[F.col(f"_a.{a}").alias(a) for a in spec.attrs],
                    F.col("_start").alias("start_date"),
                    F.lead("_start").over(w).alias("end_date"),
                    F.lead(F.lit(False), 1, True).over(w).alias("is_last"),
                    F.when(known, F.max("_create").over(whole))
                    .otherwise(F.first("_start").over(w)).alias("create_dt"),
                    F.when(F.row_number().over(w) > 1, F.col("_start"))
                    .when(known, F.max("_update").over(whole)).alias("update_dt"),
                    F.col("_load").alias("load"), F.lead("_load").over(w).alias("next_load")))


def current_rows(of_load: DataFrame, spec: DimSpec) -> DataFrame:
    """The dimension after a load, from the ``versions`` of the load.

    New keys are inserted (``create_dt`` = first version's start), changed
    keys take their last version's attributes with ``update_dt`` = its start,
    keys without staged rows are kept as they were.
    """
    return of_load.where("is_last").select(spec.key, *spec.attrs, "create_dt", "update_dt")


def current_rows_by_load(of_loads: DataFrame, spec: DimSpec, loads: list[int]) -> DataFrame:
    """``current_rows`` after each of several loads, with the ``load``: a version
    stands from the load that starts it until the one that starts the next."""
    stands = F.filter(F.lit(loads).cast("array<bigint>"), lambda n: (F.col("load").isNull() | (F.col("load") <= n))
                      & (F.col("next_load").isNull() | (n < F.col("next_load"))))
    return of_loads.select(spec.key, *spec.attrs, "create_dt", "update_dt", F.explode(stands).alias("load"))


def superseded_rows(of_load: DataFrame, spec: DimSpec, *keep: Column) -> DataFrame:
    """History rows a load appends, from the ``versions`` of the load.

    That is the current row of a key the load changes, and every version both
    started and superseded within the load, each with ``[start_date,
    end_date)``; ``end_date`` is the start of the version replacing it.  Columns
    to ``keep`` follow.
    """
    return (of_load.where(F.col("end_date").isNotNull() & ~F.col("start_date").eqNullSafe(F.col("end_date")))
            .select(spec.key, *spec.attrs, "start_date", "end_date", *keep))


# --------------------------------------------------------------------------
# timelines
# --------------------------------------------------------------------------

def timeline(current: DataFrame, hist: DataFrame, spec: DimSpec) -> DataFrame:
    """History rows as stored plus each current row as the open version."""
    cols = [spec.key, *spec.attrs]
    h = hist.select(*cols, "start_date", "end_date", F.lit(False).alias("is_current"))
    c = current.select(*cols, F.coalesce("update_dt", "create_dt").alias("start_date"),
                       F.lit(None).cast(TS).alias("end_date"), F.lit(True).alias("is_current"))
    return h.unionByName(c)


def in_force(start: Column, end: Column, t: Column) -> Column:
    """A half-open version ``[start, end)`` (end NULL = open) is in force at t."""
    return (start <= t) & (end.isNull() | (t < end))


def _preference(prefix: str = "") -> Column:
    """Order among versions in force at one instant: greatest start, then the
    current row, then the greatest end (NULL greatest)."""
    p = prefix
    return F.struct(F.col(f"{p}start_date"), F.col(f"{p}is_current"),
                    F.col(f"{p}end_date").isNull(), F.col(f"{p}end_date"))


def as_of(tl: DataFrame, spec: DimSpec, t) -> DataFrame:
    """The dimension as it stood at instant ``t`` (a literal or Column).

    One row per key with a version in force at t: the preferred one, with
    ``versions_in_force`` counting how many were.
    """
    tcol = t if isinstance(t, Column) else F.lit(t).cast(TS)
    live = tl.where(in_force(F.col("start_date"), F.col("end_date"), tcol))
    best = F.max_by(F.struct(*spec.attrs, "start_date", "end_date"),
                    F.struct(_preference(), F.struct(*spec.attrs)))
    return (live.groupBy(spec.key)
            .agg(best.alias("_b"), F.count(F.lit(1)).cast("int").alias("versions_in_force"))
            .select(spec.key, *[F.col(f"_b.{a}").alias(a) for a in spec.attrs],
                    F.col("_b.start_date").alias("start_date"),
                    F.col("_b.end_date").alias("end_date"), "versions_in_force"))


# Later than any date; stands for the end of an open version.
_OPEN = "9999-12-31 23:59:59.999999"


def _span(start: Column, end: Column, kind: str | Column) -> Column:
    return F.struct(start.alias("seg_start"), end.alias("seg_end"),
                    (F.lit(kind) if isinstance(kind, str) else kind).alias("_kind"))


def resolve(tl: DataFrame, spec: DimSpec) -> DataFrame:
    """Cut each key's timeline into disjoint segments covering all time.

    Each segment ``[seg_start, seg_end)`` (NULL start = since ever, NULL end =
    open) carries the attributes of the version preferred there (greatest
    start, then the current row) and ``_found`` = true, or NULL attributes when
    no version is in force.

    One pass in order of the starts gives each version the time until the next
    one starts.  Only where a version ends before the next starts while an older
    one is still in force are the older ones looked up.
    """
    key, attrs = spec.key, spec.attrs
    start, until, never = F.col("start_date"), F.col("_until"), F.lit(_OPEN).cast(TS)
    rows = (tl.select(key, *attrs, "start_date", F.coalesce("end_date", never).alias("_until"),
                      F.struct(_preference(), *attrs).alias("_rank"))
            .where(F.col(key).isNotNull() & (start < until)))
    w = Window.partitionBy(key).orderBy("_rank")
    upcoming = F.least(until, F.col("_next"))
    older = F.when(F.col("_reach") > until, F.lit("older")).otherwise(F.lit("none"))
    spans = (rows.select("*", F.coalesce(F.lead("start_date").over(w), never).alias("_next"),
                         F.max("_until").over(w).alias("_reach"), F.row_number().over(w).alias("_nr"))
             .select(key, *attrs, F.explode(F.array_compact(F.array(
                 F.when(F.col("_nr") == 1, _span(F.lit(None).cast(TS), start, "none")),
                 F.when(start < upcoming, _span(start, upcoming, "own")),
                 F.when(until < F.col("_next"), _span(until, F.col("_next"), older))))).alias("_s"))
             .select(key, *attrs, "_s.*"))

    # Older versions in force when a span begins, the preferred one first: each
    # holds from where those before it have ended.
    wz = Window.partitionBy(key, "seg_start").orderBy(F.desc("_rank"))
    begin = F.coalesce(F.max("_until").over(wz.rowsBetween(Window.unboundedPreceding, -1)), F.col("seg_start"))
    own_end, all_end = F.least(until, F.col("seg_end")), F.greatest(until, F.col("_begin"))
    looked_up = (spans.where("_kind = 'older'").select(key, "seg_start", "seg_end").join(rows, key)
                 .where((start <= F.col("seg_start")) & (F.col("seg_start") < until))
                 .select("*", begin.alias("_begin"), F.lead(F.lit(False), 1, True).over(wz).alias("_last"))
                 .select(key, *attrs, F.explode(F.array_compact(F.array(
                     F.when(F.col("_begin") < own_end, _span(F.col("_begin"), own_end, "own")),
                     F.when(F.col("_last") & (all_end < F.col("seg_end")),
                            _span(all_end, F.col("seg_end"), "none"))))).alias("_s"))
                 .select(key, *attrs, "_s.*"))
    found = F.col("_kind") == "own"
    return (spans.where("_kind <> 'older'").unionByName(looked_up)
            .select(key, "seg_start", F.nullif(F.col("seg_end"), never).alias("seg_end"),
                    *[F.when(found, F.col(a)).alias(a) for a in attrs], found.alias("_found")))


def overlaps(s1: Column, e1: Column, s2: Column, e2: Column) -> Column:
    """Half-open intervals (NULL start = -inf, NULL end = +inf) intersect."""
    return ((s1.isNull() | e2.isNull() | (s1 < e2))
            & (s2.isNull() | e1.isNull() | (s2 < e1)))


def intersect(left: DataFrame, right: DataFrame, left_ref: str, right_key: str,
              prefix: str) -> DataFrame:
    """Refine ``left``'s segments by the segments of the ``right`` timeline its
    ``left_ref`` column points to (a left join on overlapping intervals).

    ``left`` has seg_start/seg_end; ``right`` is a resolved timeline.  Right
    columns are prefixed.  Where the reference is NULL or unknown, the left
    segment is kept with NULL right attributes; where it is known, the
    right timeline covers all time, so the pieces partition the left segment.
    """
    r = right.select(*[F.col(c).alias(prefix + c) for c in right.columns])
    cond = ((F.col(left_ref) == F.col(prefix + right_key))
            & overlaps(F.col("seg_start"), F.col("seg_end"),
                       F.col(prefix + "seg_start"), F.col(prefix + "seg_end")))
    j = left.join(r, cond, "left")
    return (j.withColumn("seg_start", F.greatest("seg_start", prefix + "seg_start"))
            .withColumn("seg_end", F.least("seg_end", prefix + "seg_end"))
            .drop(prefix + "seg_start", prefix + "seg_end", prefix + right_key))


# --------------------------------------------------------------------------
# audits over stored timelines
# --------------------------------------------------------------------------

def _render(c: Column, dtype: str) -> Column:
    if dtype.startswith("timestamp"):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    return c.cast("string")


def change_log(tl: DataFrame, spec: DimSpec) -> DataFrame:
    """Attribute changes between consecutive versions of every key.

    Versions are ordered by start, then end (NULL last), then the current row
    last.  One row per changed attribute: key_value, changed_at (the later
    version's start), column_name, old_value, new_value as text.
    """
    dtypes = dict(tl.dtypes)
    w = Window.partitionBy(spec.key).orderBy(
        F.col("start_date").asc_nulls_first(), F.col("end_date").asc_nulls_last(), "is_current")
    prev = tl.select(spec.key, "start_date", *spec.attrs,
                     F.lag(F.struct(*spec.attrs)).over(w).alias("_p"),
                     F.row_number().over(w).alias("_rn"))
    changes = F.array(*[
        F.struct(F.lit(a).alias("column_name"),
                 _render(F.col(f"_p.{a}"), dtypes[a]).alias("old_value"),
                 _render(F.col(a), dtypes[a]).alias("new_value"),
                 (~F.col(f"_p.{a}").eqNullSafe(F.col(a))).alias("_diff"))
        for a in spec.attrs])
    return (prev.where(F.col("_rn") > 1)
            .select(F.lit(spec.name).alias("dimension"),
                    F.col(spec.key).alias("key_value"),
                    F.col("start_date").alias("changed_at"),
                    F.explode(changes).alias("_c"))
            .where("_c._diff")
            .select("dimension", "key_value", "changed_at", "_c.column_name",
                    "_c.old_value", "_c.new_value"))


def interval_problems(current: DataFrame, hist: DataFrame, spec: DimSpec) -> DataFrame:
    """Breaks in each key's timeline: history rows with a NULL end, an empty
    interval, or an end after ('overlap') or before ('gap') the next
    version's start.  The first applicable problem is reported."""
    tl = timeline(current, hist, spec).select(
        F.col(spec.key).alias("key_value"), "start_date", "end_date", "is_current")
    w = Window.partitionBy("key_value").orderBy(
        F.col("start_date").asc_nulls_first(), F.col("end_date").asc_nulls_last(), "is_current")
    nxt = F.lead("start_date").over(w)
    has_next = F.lead(F.lit(1)).over(w).isNotNull()
    t = tl.select("*", nxt.alias("_next"), has_next.alias("_has_next"))
    problem = (F.when(F.col("end_date").isNull(), F.lit("null_end"))
               .when(F.col("end_date") <= F.col("start_date"), F.lit("empty"))
               .when(F.col("_has_next") & (F.col("end_date") > F.col("_next")), F.lit("overlap"))
               .when(F.col("_has_next") & (F.col("end_date") < F.col("_next")), F.lit("gap")))
    return (t.where(~F.col("is_current"))
            .select(F.lit(spec.name).alias("dimension"), "key_value", "start_date", "end_date",
                    problem.alias("problem"))
            .where(F.col("problem").isNotNull()))


# Reference SQL (DuckDB) for the stored timelines and the as-of view.
def timeline_sql(spec: DimSpec) -> str:
    """The timeline of one dimension: history rows plus open current rows."""
    cols = ", ".join([spec.key, *spec.attrs])
    return f"""
SELECT {cols}, start_date, end_date, FALSE AS is_current FROM {spec.history_table}
UNION ALL
SELECT {cols}, COALESCE(update_dt, create_dt) AS start_date, CAST(NULL AS TIMESTAMP) AS end_date,
       TRUE AS is_current FROM {spec.current_table}
"""


def as_of_sql(spec: DimSpec, t: str) -> str:
    """The dimension as it stood at instant ``t`` ('YYYY-MM-DD HH:MM:SS')."""
    attrs = ", ".join(spec.attrs)
    return f"""
WITH tl AS ({timeline_sql(spec)}),
live AS (SELECT * FROM tl WHERE start_date <= TIMESTAMP '{t}'
         AND (end_date IS NULL OR TIMESTAMP '{t}' < end_date))
SELECT {spec.key}, {attrs}, start_date, end_date,
       CAST(COUNT(*) OVER (PARTITION BY {spec.key}) AS INTEGER) AS versions_in_force
FROM live
QUALIFY ROW_NUMBER() OVER (PARTITION BY {spec.key}
        ORDER BY start_date DESC, is_current DESC, end_date IS NULL DESC, end_date DESC) = 1
"""
