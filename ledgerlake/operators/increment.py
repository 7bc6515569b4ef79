"""The incremental load: which landed rows a load stages, drops or rejects.

A load takes conformed extract rows (see ``functions.conform``), the current
fact and the load mark, and sorts every row into exactly one bucket:

* ``quarantined`` - it has a reason: a cell that failed its cast, a required
  cell that is NULL, text over the byte limit, a transaction id whose clean
  rows disagree (``duplicate``), or an event time not after the mark (``late``);
* ``repeat`` - a clean row whose id is already in the fact (dropped silently);
* ``staged`` - the rest; identical copies of one id collapse into one staged
  transaction.

Everything is per transaction id, so the classification is one aggregation
by id (partial, map-side), of which only the ids that are loaded already or
disagree are joined back to the rows.  Those are few as a rule, and once they are
stored Spark knows their size and leaves the rows where they are.  Only the
``trans_id`` column of the fact is read, and only ids of this load are looked up there.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.conform import CHECKED_COLUMNS
from ledgerlake.schemas import (
    EXTRACT_COLUMNS, NULLABLE_COLUMNS, REQUIRED_COLUMNS, TEXT_BYTE_LIMIT, TEXT_COLUMNS,
)
from ledgerlake.sources.tables import load_mark


def base_reasons(typed: DataFrame) -> DataFrame:
    """Add ``reasons``: cast, NULL and length problems of each conformed row.

    'cast:<col>' per cast error; 'null:<col>' per required column that is
    NULL without a cast error; 'length:<col>' per text value over 255 UTF-8
    bytes.  Rows that have their reasons already keep them.

    ``array_compact`` keeps this step apart from the typing before it; compiled
    together, they make a method that is too long for Java to speed up.
    """
    if "reasons" in typed.columns:
        return typed
    failed = {c: F.col(c).isNull() & F.array_contains("cast_errors", c) for c in CHECKED_COLUMNS}
    return typed.withColumn("reasons", F.array_compact(F.array(
        *[F.when(cond, f"cast:{c}") for c, cond in failed.items()],
        *[F.when(F.col(c).isNull() & ~failed[c] if c in failed else F.col(c).isNull(), f"null:{c}") for c in REQUIRED_COLUMNS],
        *[F.when(F.octet_length(c) > TEXT_BYTE_LIMIT, f"length:{c}") for c in TEXT_COLUMNS])))


def _disagree() -> Column:
    """Whether the clean rows of a group differ in any extract column.

    Compares two 64-bit hashes of each row, so that no text is shuffled.  A hash skips
    NULLs, hence the flags for the columns that may be NULL in a clean row.
    """
    values = [*EXTRACT_COLUMNS, *[F.col(c).isNull() for c in NULLABLE_COLUMNS]]
    hashes = [F.xxhash64(F.lit(seed), *values) for seed in (1, 2)]
    return (F.min(hashes[0]) != F.max(hashes[0])) | (F.min(hashes[1]) != F.max(hashes[1]))


def clean_rows(typed: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of the conformed rows without cast, NULL and length problems.

    For rows that are typed in the same plan.  A filter would move in front of the
    typing and repeat it for every cell it looks at; ``inline`` stays behind it.
    """
    kept = F.when(F.size("reasons") == 0, F.array(F.struct(*columns)))
    return base_reasons(typed).select(F.inline(kept))


def loaded_ids(clean: DataFrame, fact: DataFrame) -> DataFrame:
    """(trans_id, _repeat = true) of the clean rows' ids that the fact has."""
    ids = clean.select(F.col("trans_id").cast("string").alias("_tid")).distinct()
    return (fact.select(F.col("trans_id").alias("_tid"))
            .join(ids, "_tid", "left_semi")
            .distinct()
            .select(F.col("_tid").cast("bigint").alias("trans_id"), F.lit(True).alias("_repeat")))


def _judged(rows: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` with ``reasons`` and ``status``, from rows that know whether
    their id is a ``_repeat`` or in ``_conflict`` (NULL: no), and the ``mark``."""
    late = F.col("mark").isNotNull() & ~(F.col("date") > F.col("mark"))
    status = (F.when(~F.col("_clean"), F.lit("quarantined"))
              .when(F.col("_repeat"), F.lit("repeat"))
              .when(F.col("_conflict") | late, F.lit("quarantined"))
              .otherwise(F.lit("staged")))
    reasons = (F.when(~F.col("_clean"), F.col("reasons"))
               .when(F.col("_repeat"), F.array().cast("array<string>"))
               .when(F.col("_conflict"), F.array(F.lit("duplicate")))
               .when(late, F.array(F.lit("late")))
               .otherwise(F.array().cast("array<string>")))
    return rows.select(*[c for c in columns if c != "reasons"],
                       F.array_sort(reasons).alias("reasons"), status.alias("status"))


def classify(typed: DataFrame, fact: DataFrame, meta: DataFrame,
             store: Callable[[DataFrame], DataFrame] = lambda ids: ids) -> DataFrame:
    """Sort conformed rows of one load into quarantined / repeat / staged.

    Returns the input rows with ``reasons`` (sorted; empty unless
    quarantined) and ``status`` in ('quarantined', 'repeat', 'staged').
    Several identical rows of one id may all be 'staged'; ``stage`` collapses
    them.  ``store`` may write the table of ids that are loaded already or disagree.
    """
    rows = base_reasons(typed).withColumn("_clean", F.size("reasons") == 0)
    clean = rows.where("_clean")

    # Ids that are already loaded, or whose clean rows disagree.
    per_id = clean.groupBy("trans_id").agg(_disagree().alias("_conflict"))
    known = store(per_id.join(loaded_ids(clean, fact), "trans_id", "left").where("_repeat or _conflict"))

    mark = F.broadcast(load_mark(meta))
    return _judged(rows.join(known, "trans_id", "left").crossJoin(mark), typed.columns)


def _marks_before(extracts: list[str], mark: datetime | None, latest: dict[str, datetime]) -> list[tuple]:
    """(extract, mark before it), from each extract's latest staged time."""
    out = []
    for extract in extracts:
        out.append((extract, mark))
        mark = max((t for t in (mark, latest.get(extract)) if t is not None), default=None)
    return out


def classify_extracts(typed: DataFrame, fact: DataFrame, mark: datetime | None, extracts: list[str],
                      store: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """``classify`` for many extracts at once, as if loaded one after another.

    ``typed`` has an ``extract_date``, one of ``extracts`` (in order of
    loading).  An id is staged by the first extract that can stage it and a
    repeat from then on.  What an extract can stage depends on the mark before
    it, which the extracts before have moved.  The marks are therefore guessed
    from all ids and corrected until they agree with what gets staged: each
    pass settles at least one more extract, and data in order needs one.  Only
    one time per extract reaches the driver; ``store`` keeps tables of ids by name.
    """
    rows = base_reasons(typed).withColumn("_clean", F.size("reasons") == 0)
    clean = rows.where("_clean")
    per_id = (clean.groupBy("extract_date", "trans_id")
              .agg(F.max("date").alias("_date"), _disagree().alias("_conflict")))
    per_id = store(per_id.join(loaded_ids(clean, fact), "trans_id", "left")
                   .withColumn("_repeat", F.coalesce("_repeat", F.lit(False))), "extract_ids")
    fresh = per_id.where(~F.col("_repeat") & ~F.col("_conflict"))

    def latest(staged: DataFrame) -> dict[str, datetime]:
        return dict(staged.groupBy("extract_date").agg(F.max("_date")).collect())

    marks = _marks_before(extracts, mark, latest(fresh))
    while True:
        before = F.broadcast(typed.sparkSession.createDataFrame(marks, "extract_date string, mark timestamp_ntz"))
        first = (fresh.join(before, "extract_date").where(F.col("mark").isNull() | (F.col("_date") > F.col("mark")))
                 .groupBy("trans_id").agg(F.min(F.struct("extract_date", "_date")).alias("_first")))
        corrected = _marks_before(extracts, mark, latest(first.select("_first.*")))
        if corrected == marks:
            break
        marks = corrected
    known = store(per_id.join(first, "trans_id", "left").select(
        "extract_date", "trans_id", "_conflict",
        (F.col("_repeat") | F.coalesce(F.col("extract_date") > F.col("_first.extract_date"), F.lit(False)))
        .alias("_repeat")).where("_repeat or _conflict"), "known_ids")
    return _judged(rows.join(known, ["extract_date", "trans_id"], "left").join(before, "extract_date"), typed.columns)


def mark_copies(classified: DataFrame, typed: DataFrame, store: Callable[[DataFrame], DataFrame], *key: str) -> DataFrame:
    """Add ``copied``: whether several clean rows of ``typed``, which has ``reasons``,
    share the row's ``key``.  ``stage`` then leaves all others where they are.  ``store``
    writes the few keys concerned, so that Spark knows how few they are."""
    several = (typed.where(F.size("reasons") == 0).groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
               .where("_n > 1").select(*key, F.lit(True).alias("copied")))
    return (classified.join(store(several), list(key), "left")
            .withColumn("copied", F.coalesce("copied", F.lit(False))))


def quarantine(classified: DataFrame) -> DataFrame:
    """Rows a load rejects, with all their reasons."""
    return (classified.where(F.col("status") == "quarantined")
            .select("source_file", "sheet_row", "trans_id", "reasons"))


def stage(classified: DataFrame, *keep: str) -> DataFrame:
    """One row per staged transaction id with its 20 typed columns (and those to ``keep``).

    Staged rows of one id are identical, so any of them represents it; the
    de-duplication is a partial aggregation, so copies collapse map-side.  After
    ``mark_copies`` only rows that have copies go through it.
    """
    columns = [*EXTRACT_COLUMNS, *keep]
    staged = classified.where(F.col("status") == "staged")
    if "copied" not in classified.columns:
        return staged.select(*columns).dropDuplicates(["trans_id"])
    return (staged.where(~F.col("copied")).select(*columns)
            .unionByName(staged.where("copied").select(*columns).dropDuplicates(["trans_id"])))


def increment_filter(typed: DataFrame, meta: DataFrame) -> DataFrame:
    """Conformed rows strictly after the mark; with no mark, every dated row."""
    mark = F.broadcast(load_mark(meta))
    cols = [c for c in typed.columns if c != "cast_errors"]
    return (typed.crossJoin(mark)
            .where(F.col("date").isNotNull()
                   & (F.col("mark").isNull() | (F.col("date") > F.col("mark"))))
            .select(*cols))


def fact_rows(staged: DataFrame, *keep: str) -> DataFrame:
    """Staged transactions in the fact's schema (and the columns to ``keep``)."""
    return staged.select(
        F.col("trans_id").cast("string").alias("trans_id"),
        F.col("date").alias("trans_date"),
        F.col("card").alias("card_num"),
        "oper_type",
        F.col("amount").alias("amt"),
        "oper_result",
        "terminal", *keep)


def advance_mark(meta: DataFrame, staged: DataFrame) -> DataFrame:
    """The mark after a load: the later of the old mark and the latest staged
    event time.  NULL only when both are absent; exactly one row."""
    old = meta.select(F.col("max_date").alias("d"))
    new = staged.select(F.col("date").alias("d"))
    return old.unionByName(new).agg(F.max("d").alias("max_date"))


def repeat_rows(typed: DataFrame, fact: DataFrame) -> DataFrame:
    """Clean rows whose id is already in the fact, told apart as true repeats
    (``same_values``: some fact row with that id carries the same
    transaction) or reused ids.

    Only fact rows whose id occurs in the feed are touched: the feed's ids are
    matched against the fact first, then compared field by field.
    """
    clean = base_reasons(typed).where(F.size("reasons") == 0)
    cand = clean.select(
        "source_file", "sheet_row", "trans_id",
        F.col("trans_id").cast("string").alias("_tid"),
        F.struct(F.col("date").alias("d"), F.col("card").alias("c"), F.col("amount").alias("a"),
                 F.col("oper_type").alias("ot"), F.col("oper_result").alias("r"),
                 F.col("terminal").alias("t")).alias("_v"))
    ids = cand.select("_tid").distinct()
    fact_v = (fact.join(ids.withColumnRenamed("_tid", "trans_id"), "trans_id", "left_semi")
              .select(F.col("trans_id").alias("_tid"),
                      F.struct(F.col("trans_date").alias("d"), F.col("card_num").alias("c"),
                               F.col("amt").alias("a"), F.col("oper_type").alias("ot"),
                               F.col("oper_result").alias("r"),
                               F.col("terminal").alias("t")).alias("_fv"))
              .distinct())
    matched = cand.join(fact_v, "_tid", "inner")
    return (matched.groupBy("source_file", "sheet_row", "trans_id")
            .agg(F.max(F.col("_v").eqNullSafe(F.col("_fv"))).alias("same_values")))
