"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.session import new_work_dir, ship_package
from ledgerlake.sources.tables import persist_table, table_path

# Rows handled at once inside a task: bounds the memory of a Python worker
# however many rows Spark puts into one Arrow batch.
SLICE_ROWS = 1000

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_corpus(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def whole_text(column: str = "text") -> Column:
    """The text, a missing one as the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def map_slices(df: DataFrame, make: Callable[[], Callable[[pa.RecordBatch], pa.RecordBatch]],
               schema: str) -> DataFrame:
    """Apply a function to slices of ``df``'s rows inside the tasks.

    ``make`` is called once per task and returns the function that turns one
    Arrow slice into one Arrow batch of ``schema``.
    """
    ship_package(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = make()
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                yield step(batch.slice(at, SLICE_ROWS))

    return df.mapInArrow(run, schema)


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder all executors share and read it back, so
    that it is computed once and survives lost executors."""
    return persist_table(df, new_work_dir(df.sparkSession, name))
