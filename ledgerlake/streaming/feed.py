"""Structured Streaming jobs over landed extract rows as they arrive.

* ``quarantine_monitor`` - running counts of rejected cells per file and
  reason: a streaming aggregation whose state lives in the checkpoint.
* ``dedup_transactions`` - each transaction id emitted once: streaming
  ``dropDuplicates`` keeps the seen ids in the checkpointed state store.
* ``terminal_windows`` / ``city_hop_alerts`` - results that a late or
  conflicting row can change after the fact (a copy of an id with other
  values removes the id; a late row changes its successor's predecessor).
  Keyed state (``streaming.state``) works out what each micro-batch changes.
  The changes are written as they happen, in a folder per batch, and the newest
  one of every key is the result, whatever order rows arrived in.

State lives in RocksDB, so it may outgrow the executors' memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.conform import conform
from ledgerlake.operators.increment import base_reasons, clean_rows
from ledgerlake.schemas import EXTRACT_COLUMNS, FEED_ROWS_SCHEMA
from ledgerlake.session import ship_package
from ledgerlake.sources.tables import persist_table
from ledgerlake.streaming.state import BLOCK_IDS, CityHops, Settled, WindowCounts

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def feed_stream(spark: SparkSession, folder: str, pattern: str = "feed_rows*.parquet",
                max_files: int = 1) -> DataFrame:
    """Landed extract rows arriving in ``folder``, as Parquet files whose names match
    ``pattern`` or as files of any name in folders that do."""
    return (spark.readStream.schema(FEED_ROWS_SCHEMA)
            .option("maxFilesPerTrigger", max_files)
            .parquet(f"{folder.rstrip('/')}/{pattern}"))


def _spread(rows: DataFrame) -> DataFrame:
    """The rows dealt to all cores, as one task may read a whole file.  For results
    that don't depend on the order of rows."""
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism)


def _run(spark: SparkSession, writer, checkpoint: str) -> None:
    """Process what has arrived.  A stream takes its settings when it starts."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        q = (writer.option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    finally:
        spark.conf.set(STATE_STORE, before)
    q.awaitTermination()


def quarantine_monitor(rows: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Count rows per (source_file, reason) while rows stream in.

    Each micro-batch is typed and stored once, and its counts go to a folder of
    their own, which a replayed batch overwrites.  So a batch's work depends on
    that batch alone, and a restart neither repeats nor loses counts.
    """
    spark = rows.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        typed = persist_table(conform(_spread(batch)), f"{out}-typed/batch={batch_id}")
        (base_reasons(typed).select("source_file", F.explode("reasons").alias("reason"))
         .groupBy("source_file", "reason").agg(F.count(F.lit(1)).alias("n"))
         .write.mode("overwrite").parquet(f"{out}/batch={batch_id}"))

    _run(spark, rows.writeStream.foreachBatch(write), checkpoint)
    return (spark.read.schema("source_file string, reason string, n long").parquet(f"{out}/batch=*")
            .groupBy("source_file", "reason").agg(F.sum("n").cast("long").alias("row_count")))


def dedup_transactions(rows: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Emit each clean transaction id once, however often it arrives."""
    first = clean_rows(conform(rows), "trans_id", "date", "card", "terminal", "amount").dropDuplicates(["trans_id"])
    _run(rows.sparkSession, first.writeStream.outputMode("append").format("parquet").option("path", out),
         checkpoint)
    return rows.sparkSession.read.schema(first.schema).parquet(out)


def settled_rows(rows: DataFrame) -> DataFrame:
    """The stream's distinct clean transactions as rows that come (``sign`` 1) and,
    when a copy with other values arrives, go again (-1)."""
    ship_package(rows.sparkSession)
    clean = clean_rows(conform(_spread(rows)), *EXTRACT_COLUMNS)
    variant = F.sha2(F.to_json(F.struct(*EXTRACT_COLUMNS)), 256)
    block = F.floor(F.col("trans_id") / BLOCK_IDS)
    return (clean.select(*Settled.columns, variant.alias("variant"), block.alias("block")).groupBy("block")
            .transformWithState(Settled(), Settled.schema, "Append", "None"))


def _newest(changes: DataFrame, schema: str, key: list[str], out: str, checkpoint: str) -> DataFrame:
    """Write changes as they happen and return the newest of each key.  A replayed
    batch overwrites its own folder."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    _run(changes.sparkSession, changes.writeStream.outputMode("append").foreachBatch(write), checkpoint)
    return newest_changes(changes.sparkSession, schema, key, out)


def newest_changes(spark: SparkSession, schema: str, key: list[str], out: str) -> DataFrame:
    """What the changes written to ``out`` so far amount to; may be read at any
    time while the stream runs."""
    written = spark.read.schema(f"{schema}, batch long").parquet(out)
    values = [c for c in written.columns if c not in (*key, "batch")]
    return (written.groupBy(*key).agg(F.max_by(F.struct(*values), "batch").alias("_v"))
            .select(*key, *(f"_v.{c}" for c in values)))


def terminal_windows(rows: DataFrame, out: str, checkpoint: str, minutes: int = 10) -> DataFrame:
    """Transactions and distinct cards per terminal in tumbling windows."""
    size = F.expr(f"INTERVAL {int(minutes)} MINUTES")
    start = F.window("date", f"{int(minutes)} minutes")["start"].cast("timestamp_ntz")
    counts = (settled_rows(rows).where("terminal is not null").withColumn("window_start", start)
              .withColumn("day", F.to_date("window_start")).groupBy("terminal", "day")
              .transformWithState(WindowCounts(), WindowCounts.schema, "Append", "None"))
    return (_newest(counts, WindowCounts.schema, ["terminal", "window_start"], out, checkpoint).where("txn_count > 0")
            .select("terminal", "window_start", (F.col("window_start") + size).alias("window_end"),
                    "txn_count", "distinct_cards"))


def city_hop_alerts(rows: DataFrame, out: str, checkpoint: str, minutes: int = 60) -> DataFrame:
    """Transactions in another city than the same client's previous one, made at
    most ``minutes`` later, by the client that the extract names."""
    alerts = (settled_rows(rows).where("client is not null").groupBy("client")
              .transformWithState(CityHops(minutes), CityHops.schema, "Append", "None"))
    return _newest(alerts, CityHops.schema, ["trans_id"], out, checkpoint).where("active").drop("active")
