"""Deliveries of daily extracts: which files came, which are sound, what changed.

An extract is a file name; the same name may arrive several times, in other folders,
as a correction or after a damaged copy.  Sound files of one name are its deliveries,
in order of their arrival, and the last one is what the extract finally says.

Everything about a file fits into one row, so only ``changes`` handles sheet rows, and
it compares them by grouping: no two deliveries are ever joined row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.schemas import EXTRACT_COLUMNS
from ledgerlake.sources.xlsx import eligible_col


def file_facts(files: DataFrame, decoded: DataFrame) -> DataFrame:
    """(path, name, modification_time, reject_reason, row_count) of each eligible file.

    ``decoded`` holds the files' rows and rejections (``xlsx.decode``); a sheet
    with nothing but its header is sound and has no rows.
    """
    counts = decoded.groupBy("path").agg(F.max("reject_reason").alias("reject_reason"),
                                         F.count("sheet_row").alias("row_count"))
    return (files.where(eligible_col(F.col("path")))
            .select("path", F.regexp_extract("path", "([^/]*)$", 1).alias("name"),
                    F.col("modification_time").cast("timestamp_ntz").alias("modification_time"))
            .join(counts, "path", "left").fillna(0, ["row_count"]))


def damaged_files(facts: DataFrame) -> DataFrame:
    """(path, reject_reason) of the files that are rejected whole."""
    return facts.where("reject_reason is not null").select("path", "reject_reason")


def deliveries(facts: DataFrame) -> DataFrame:
    """The sound files with their place among those of the same name: ``number``
    from 1, whether it ``is_last`` and the path of the ``next`` one."""
    w = Window.partitionBy("name").orderBy("modification_time", "path")
    return facts.where("reject_reason is null").select(
        "*", F.row_number().over(w).alias("number"), F.lead("path").over(w).alias("next")
    ).withColumn("is_last", F.col("next").isNull())


def last_rows(facts: DataFrame, rows: DataFrame) -> DataFrame:
    """The rows of each extract's last delivery."""
    return rows.join(deliveries(facts).where("is_last").select("path"), "path", "left_semi")


def changes(facts: DataFrame, rows: DataFrame) -> DataFrame:
    """What each later delivery of an extract adds, removes and changes.

    Returns (path, trans_id, change, changed_columns, amount_before, amount_after),
    a row for each id whose rows differ from the delivery before.  Equal rows of a
    delivery count once, and NULL equals NULL, also as an id.  An id with several
    different rows on a side that the other side has too is ``ambiguous``.
    """
    files = deliveries(facts)
    # Each row stands on the later side of one comparison and on the earlier of another.
    sides = (files.where("number > 1").select("path", F.col("path").alias("later"), F.lit(True).alias("is_after"))
             .unionByName(files.where("next is not null").select("path", F.col("next").alias("later"),
                                                                 F.lit(False).alias("is_after"))))
    values = (rows.join(sides, "path").groupBy("later", *EXTRACT_COLUMNS)
              .agg(F.max("is_after").alias("after"), F.max(~F.col("is_after")).alias("before")))
    row = F.struct(*EXTRACT_COLUMNS)
    ids = (values.groupBy("later", "trans_id")
           .agg(F.count_if("before").alias("n_before"), F.count_if("after").alias("n_after"),
                F.count_if(F.col("before") != F.col("after")).alias("n_differ"),
                F.max(F.when(F.col("before"), row)).alias("old"), F.max(F.when(F.col("after"), row)).alias("new"))
           .where("n_differ > 0"))
    differing = F.array_compact(F.array(*(
        F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in EXTRACT_COLUMNS)))
    change = (F.when(F.col("n_before") == 0, "added").when(F.col("n_after") == 0, "removed")
              .when((F.col("n_before") == 1) & (F.col("n_after") == 1), "changed").otherwise("ambiguous"))
    return ids.select(
        F.col("later").alias("path"), "trans_id", change.alias("change"),
        F.when(change == "changed", differing).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
        F.when(F.col("n_before") == 1, F.col("old.amount")).alias("amount_before"),
        F.when(F.col("n_after") == 1, F.col("new.amount")).alias("amount_after"))


def with_extract_date(facts: DataFrame) -> DataFrame:
    """Add the calendar day that a file's name carries; NULL if there is none."""
    digits = F.regexp_extract("name", "extract_([0-9]{8})", 1)
    return facts.withColumn("extract_date", F.try_to_timestamp(F.nullif(digits, F.lit("")), F.lit("yyyyMMdd")).cast("date"))


def undated_files(facts: DataFrame) -> DataFrame:
    """Eligible files whose name has no real date."""
    return with_extract_date(facts).where("extract_date is null").select("path")


def register(facts: DataFrame) -> DataFrame:
    """One row for each calendar day from the first to the last extract: whether it
    was received, came damaged or is missing, and in which order.

    A day is ``out_of_order`` if some later day's extract arrived first.  The
    calendar has few rows, so one task orders it.
    """
    dated = with_extract_date(facts).where("extract_date is not null")
    received = (deliveries(dated).groupBy("extract_date")
                .agg(F.count_if(F.col("number") > 1).alias("redelivered_count"),
                     F.sum(F.when(F.col("is_last"), F.col("row_count"))).alias("row_count"),
                     F.min("modification_time").alias("first_arrival")))
    counts = dated.groupBy("extract_date").agg(F.count("*").alias("file_count"), F.count("reject_reason").alias("damaged_count"))
    days = (dated.agg(F.min("extract_date").alias("first"), F.max("extract_date").alias("last")).where("first is not null")
            .select(F.explode(F.sequence("first", "last")).alias("extract_date")))
    numbers = ["file_count", "damaged_count", "redelivered_count", "row_count"]
    later = Window.orderBy(F.desc("extract_date")).rowsBetween(Window.unboundedPreceding, -1)
    status = F.when(F.col("first_arrival").isNotNull(), "received").when(F.col("file_count") > 0, "damaged").otherwise("missing")
    return (days.join(counts, "extract_date", "left").join(received, "extract_date", "left").fillna(0, numbers)
            .select("extract_date", status.alias("status"), *numbers, "first_arrival",
                    F.coalesce(F.min("first_arrival").over(later) < F.col("first_arrival"), F.lit(False)).alias("out_of_order")))
