"""Keeping the fact small: old transactions move to an archive by calendar day.

The archive is written first, under the version of the fact that its rows come from.
Then the fact is replaced by what remains, in one step, and only from then on do the
archived rows count as archived.  A run that fails before can therefore be repeated:
it writes the same rows to the same place, and nobody has seen them twice.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from ledgerlake.schemas import FACT_SCHEMA, TOTAL
from ledgerlake.sources.tables import current_table, current_version, replace_table

ARCHIVE_SCHEMA = StructType([*FACT_SCHEMA.fields, StructField("taken_from", LongType()), StructField("day", DateType())])


@dataclass
class ArchivedFact:
    """A fact table and its archive in the folder ``root``; ``first`` is the fact as
    it was before anything moved."""

    spark: SparkSession
    root: str
    first: DataFrame

    def recent(self) -> DataFrame:
        """The fact rows that have not moved."""
        if current_version(self.spark, f"{self.root}/fact") == 0:
            return self.first
        return current_table(self.spark, f"{self.root}/fact", FACT_SCHEMA)

    def archived(self, day: date | None = None) -> DataFrame:
        """The rows that have moved, with their ``day``; of one day alone, only that
        day's files are read."""
        try:
            rows = self.spark.read.schema(ARCHIVE_SCHEMA).parquet(f"{self.root}/archive")
        except AnalysisException:      # nothing has ever moved
            return self.spark.createDataFrame([], ARCHIVE_SCHEMA).drop("taken_from")
        if day is not None:
            rows = rows.where(F.col("day") == F.lit(day))
        return rows.where(F.col("taken_from") < current_version(self.spark, f"{self.root}/fact")).drop("taken_from")

    def everything(self) -> DataFrame:
        """All rows, wherever they are: what a load checks its ids against."""
        return self.recent().unionByName(self.archived().drop("day"))

    def archive(self, mark: date | None, days: int = 30) -> None:
        """Move the rows of calendar days more than ``days`` before the load mark's
        day.  Rows without a time stay, and without a mark all do."""
        if mark is None:
            return
        fact, day = self.recent(), F.to_date("trans_date")
        is_old = F.coalesce(day < F.lit(mark - timedelta(days)), F.lit(False))
        if fact.where(is_old).isEmpty():
            return
        version = current_version(self.spark, f"{self.root}/fact")
        (fact.where(is_old).withColumn("day", day).repartition("day", F.pmod(F.xxhash64("trans_id"), F.lit(8)))
         .write.mode("overwrite").partitionBy("day").option("partitionOverwriteMode", "static")
         .parquet(f"{self.root}/archive/taken_from={version}"))
        replace_table(fact.where(~is_old), f"{self.root}/fact")


def days_archived(archived: DataFrame) -> DataFrame:
    """(day, row_count, amount) of an archive."""
    return archived.groupBy("day").agg(F.count("*").alias("row_count"),
                                       F.coalesce(F.sum("amt"), F.lit(0)).cast(TOTAL).alias("amount"))
