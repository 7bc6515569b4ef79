"""Reading warehouse and feed tables stored as Parquet."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from ledgerlake.schemas import TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` and conform it to the declared schema.

    Columns are selected by name and cast to the declared types, so scans
    read only the columns a plan uses and extra columns are ignored.
    """
    df = spark.read.parquet(table_path(folder, name))
    schema = TABLE_SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_tables(spark: SparkSession, folder: str, *names: str) -> dict[str, DataFrame]:
    return {n: read_table(spark, folder, n) for n in names}


def empty_like(df: DataFrame) -> DataFrame:
    """A DataFrame with ``df``'s schema and no rows (``where 1=0``)."""
    return df.where(F.lit(False))


def load_mark(meta: DataFrame) -> DataFrame:
    """The load mark as a one-row DataFrame: greatest non-NULL ``max_date``.

    An aggregate without grouping always yields exactly one row, so the result
    is safe to broadcast; the mark is NULL for an empty or all-NULL table.
    """
    return meta.agg(F.max("max_date").alias("mark"))


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet at ``path``."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def persist_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and return the written table.

    Reading the written files back cuts the lineage, so later steps (and a
    recomputation after a lost executor) start from the stored table.
    """
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` by ``df`` in one step and return it.

    Rows go to a new version next to the old ones; once they are complete, a pointer
    to the version is written.  Readers follow the newest pointer, so they see the old
    table or the new one, never a part.  Files of old versions stay until the storage's
    own rules remove them.
    """
    version = time.time_ns()
    write_table(df, f"{path}/version={version}")
    point_to(df.sparkSession, path, version)
    return current_table(df.sparkSession, path, df.schema)


def point_to(spark: SparkSession, path: str, version: int) -> None:
    """Make a complete version the one that readers of ``path`` see."""
    spark.range(0, 1, 1, 1).selectExpr(f"{version}L as version").write.mode("append").parquet(f"{path}/_current")


def current_version(spark: SparkSession, path: str) -> int:
    """The version that the table at ``path`` is at; 0 before the first one."""
    try:
        pointers = spark.read.schema("version long").parquet(f"{path}/_current")
    except AnalysisException:
        return 0
    return pointers.agg(F.max("version")).first()[0]


def current_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table that ``replace_table`` last wrote to ``path``."""
    return spark.read.schema(schema).parquet(f"{path}/version={current_version(spark, path)}")
