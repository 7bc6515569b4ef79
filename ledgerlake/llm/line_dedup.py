"""Removal of lines that many sites share, with built-in functions only.

A menu, a licence note or a cookie notice is the same line on many sites.  Each
line hash gets a HyperLogLog sketch of the sites it occurs on; tasks fill
sketches and Spark merges them, so a very common line costs one sketch a task.
Where an estimate is near the threshold, the sites of those lines are counted
exactly.  Lines on enough sites are boilerplate and are taken out of every text
that has a line of its own, however short they are and however much of it they make
up.  A text without one is a copy of a whole page, which is a matter for removing
near-duplicates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.common import store, whole_text

MIN_SITES = 5
SKETCH_BITS = 8          # 2^8 registers: a standard error of 6.5 %
MARGIN = 0.3             # share of the threshold within which sites are counted
BLANKS = " \t\r\n"


def _bare(text) -> Column:
    """The text without blanks at its ends."""
    return F.trim(text, F.lit(BLANKS))


def _line_keys(docs: DataFrame, *columns: str | Column) -> DataFrame:
    """The columns, and place and hash of each line that isn't blank."""
    lines = docs.select(*columns, F.posexplode(F.split(whole_text(), "\n")).alias("at", "line"))
    return lines.where(_bare("line") != "").withColumn("line_key", F.xxhash64(_bare("line"))).drop("line")


def widespread_lines(docs: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """(line_key, n_sites) of the lines that occur in at least ``min_sites``
    different values of ``source``; missing sources don't count.  ``n_sites``
    is exact near the threshold, else an estimate."""
    lines = _line_keys(docs.where(F.col("source").isNotNull()), "source").select("source", "line_key")
    margin = -(-min_sites * MARGIN // 1)
    spread = store(
        lines.groupBy("line_key")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("source", F.lit(SKETCH_BITS))).alias("n_sites"))
        .where(F.col("n_sites") >= min_sites - margin), "line-sites")
    near = F.col("n_sites") <= min_sites + margin
    counted = (lines.join(spread.where(near), "line_key", "left_semi").distinct()
               .groupBy("line_key").agg(F.count("*").alias("n_sites")))
    return spread.where(~near).unionByName(counted).where(F.col("n_sites") >= min_sites)


def remove_widespread_lines(docs: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """``docs`` with boilerplate lines taken out of ``text``.

    Returns all rows and columns, and ``n_lines_removed`` (int), in place of a column
    of that name.  A text stays as it is if nothing else is left of it, and so do
    missing and empty ones.  Rows that share a ``doc_id`` are cleaned each by its own text.
    """
    text_key = F.xxhash64(whole_text()).alias("text_key")
    gone = (_line_keys(docs, "doc_id", text_key).join(widespread_lines(docs, min_sites), "line_key")
            .groupBy("doc_id", "text_key").agg(F.collect_set("at").alias("gone")))
    # The text is split once, then its other lines are picked by their place.
    split = F.array(F.split("text", "\n"))
    kept = F.transform(split, lambda x: F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(x) - 1), F.col("gone")), lambda i: x[i]))[0]
    cleaned = (docs.select(F.struct(*docs.columns).alias("row"), "doc_id", F.col("text"), text_key)
               .join(gone, ["doc_id", "text_key"], "left")
               .select("row", "gone", F.when(F.col("gone").isNotNull(), F.array_join(kept, "\n")).alias("kept")))
    own = _bare("kept") != ""
    return cleaned.select(
        *(F.when(own, F.col("kept")).otherwise(F.col("row.text")).alias("text") if c == "text" else F.col("row")[c].alias(c)
          for c in docs.columns if c != "n_lines_removed"),
        F.when(own, F.size("gone")).otherwise(0).alias("n_lines_removed"))
