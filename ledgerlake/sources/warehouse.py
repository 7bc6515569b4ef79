"""Starting a warehouse afresh, and moving tables to and from a database.

``reset_warehouse`` gives a warehouse every declared table, empty, so that a first
load starts from a known state.  ``write_jdbc`` and ``read_jdbc`` are the
database sink and source of the report: Spark's own JDBC data source, with
the column types of the target table declared instead of inferred.
"""

from __future__ import annotations

import time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DecimalType, LongType, StringType, StructType, TimestampNTZType, TimestampType,
)
from pyspark.sql.utils import AnalysisException

from ledgerlake.schemas import EXTRACT_SCHEMA, TABLE_SCHEMAS
from ledgerlake.sources.tables import current_version, point_to, table_path, write_table

# Every table that a reset recreates: landed and staged increments, and all but the
# extract rows, which are input.
WAREHOUSE_TABLES = {"src_increment": EXTRACT_SCHEMA, "stg_increment": EXTRACT_SCHEMA,
                    **{n: s for n, s in TABLE_SCHEMAS.items() if n != "feed_rows"}}


def warehouse_folder(spark: SparkSession, root: str) -> str:
    """The folder with the tables that the warehouse at ``root`` has now: ``root``
    itself until the first reset."""
    version = current_version(spark, root)
    return f"{root}/version={version}" if version else root


def reset_warehouse(spark: SparkSession, root: str) -> str:
    """Start the warehouse at ``root`` afresh and return the folder of its tables.

    Every table is there with its declared columns and without rows, the load mark
    included, so the next load takes every extract.  The empty tables are written
    beside the old ones and taken into use in one step: a reset that fails changes
    nothing.  Old tables are left to the storage's own rules.
    """
    version = time.time_ns()
    folder = f"{root}/version={version}"
    for name, schema in WAREHOUSE_TABLES.items():
        write_table(spark.createDataFrame([], schema), table_path(folder, name))
    point_to(spark, root, version)
    return folder


def describe_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """(table_name, position, column_name, data_type, n_rows) of the columns of each
    warehouse table that is found in ``folder``."""
    found = []
    for name in WAREHOUSE_TABLES:
        try:
            table = spark.read.parquet(table_path(folder, name))
        except AnalysisException:       # the warehouse lacks this table
            continue
        columns = [F.struct(F.lit(i).alias("position"), F.lit(f.name).alias("column_name"),
                            F.lit(f.dataType.simpleString()).alias("data_type")) for i, f in enumerate(table.schema, 1)]
        found.append(table.agg(F.count(F.lit(1)).alias("n_rows"))
                     .select(F.lit(name).alias("table_name"), F.inline(F.array(*columns)), "n_rows"))
    if not found:
        return spark.createDataFrame([], "table_name string, position int, column_name string, data_type string, n_rows long")
    return reduce(DataFrame.unionByName, found)


def reset_report(spark: SparkSession, root: str) -> DataFrame:
    """Reset the warehouse at ``root``; returns the columns of every table as recreated,
    with the table's rows before (missing if there was no such table) and after."""
    before = describe_warehouse(spark, warehouse_folder(spark, root)).where("position = 1")
    after = describe_warehouse(spark, reset_warehouse(spark, root))
    return (after.withColumnRenamed("n_rows", "rows_after")
            .join(before.select("table_name", F.col("n_rows").alias("rows_before")), "table_name", "left")
            .select("table_name", "position", "column_name", "data_type", "rows_before", "rows_after"))


def _sql_type(dt) -> str:
    if isinstance(dt, StringType):
        return "VARCHAR(255)"
    if isinstance(dt, (TimestampType, TimestampNTZType)):
        return "TIMESTAMP"
    if isinstance(dt, DecimalType):
        return f"DECIMAL({dt.precision},{dt.scale})"
    if isinstance(dt, LongType):
        return "BIGINT"
    return dt.simpleString().upper()


def column_types(schema: StructType) -> str:
    """The ``createTableColumnTypes`` option for ``schema``: text as
    VARCHAR(255), the warehouse's column limit, and exact numeric types."""
    return ", ".join(f"{f.name} {_sql_type(f.dataType)}" for f in schema.fields)


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "overwrite",
               properties: dict[str, str] | None = None,
               num_partitions: int | None = None) -> None:
    """Write ``df`` to a database table with declared column types.

    The default mode replaces the table, so writing twice leaves one copy.
    Each Spark partition writes over its own connection; ``num_partitions``
    caps the number of concurrent connections the database sees.
    """
    w = (df.write.format("jdbc").mode(mode)
         .option("url", url).option("dbtable", table)
         .option("createTableColumnTypes", column_types(df.schema)))
    if num_partitions:
        w = w.option("numPartitions", str(num_partitions))
    for k, v in (properties or {}).items():
        w = w.option(k, v)
    w.save()


def read_jdbc(spark: SparkSession, url: str, table: str, schema: StructType | None = None,
              properties: dict[str, str] | None = None,
              partition_column: str | None = None, bounds: tuple | None = None,
              num_partitions: int | None = None) -> DataFrame:
    """Read a database table; with ``schema`` the columns are cast back to
    the declared types so a written table reads back unchanged.

    With ``partition_column``, ``bounds`` and ``num_partitions`` the table
    is read by that many parallel range queries instead of one.
    """
    r = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    if partition_column and bounds and num_partitions:
        r = (r.option("partitionColumn", partition_column)
             .option("lowerBound", str(bounds[0])).option("upperBound", str(bounds[1]))
             .option("numPartitions", str(num_partitions)))
    for k, v in (properties or {}).items():
        r = r.option(k, v)
    df = r.load()
    if schema is None:
        return df
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
