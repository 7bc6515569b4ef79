"""The load cycle on plain Parquet, with a commit protocol.

A warehouse lives in one folder (``root``) on shared storage, on top of an
optional base state (the tables as they stood before the first load, read
in place and never rewritten).  Every load ``N`` writes its part of each table
to ``<root>/<table>/load=N`` and, when all parts and its export are done, its
mark to ``<root>/meta_increment/load=N``.

Readers only see loads whose mark exists, so a load that failed part way is
invisible and is simply redone; extracts of a committed load are skipped when
the cycle runs again.  Dimension tables are snapshots (the newest committed load
wins); fact, history, quarantine and report are the union of the committed
loads.  The fact is stored by day, so that a look-back reads recent days only.
One writer at a time.

Loads that wait together share the work: all their parts are worked out in one
pass, then each load is exported and committed in order.

A correction (``plans.corrections``) is a load too.  It can take findings out of the
report (``report_withdrawn``) and replace earlier loads (``replaced_loads``), which
readers then no longer see.
"""

from __future__ import annotations

import logging
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import datetime
from typing import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from ledgerlake.operators import dimensions as dims
from ledgerlake.operators import fraud
from ledgerlake.operators import increment as inc
from ledgerlake.plans import load as ld
from ledgerlake.schemas import (
    DIMENSIONS, FACT_SCHEMA, META_SCHEMA, QUARANTINE_SCHEMA, REPORT_SCHEMA, TS, TYPED_FEED_SCHEMA, DimSpec,
)
from ledgerlake.sources.tables import persist_table, read_table, write_table

AUDIT_SCHEMA = ("load_label string, input_rows long, loaded_rows long, repeat_rows long, quarantined_rows long, "
                "mark_after timestamp_ntz")
LOAD = StructField("load", LongType())
FINDING_SCHEMA = StructType([*REPORT_SCHEMA.fields, StructField("trans_id", StringType())])
FINDING_KEY = ["trans_id", "fraud_type"]
EXPORTS_AT_ONCE = 4


@dataclass
class Warehouse:
    """A warehouse folder on top of a base state folder (or none)."""

    spark: SparkSession
    root: str
    base: str | None = None
    _opened: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def path(self, table: str, load: int | None = None) -> str:
        p = f"{self.root.rstrip('/')}/{table}"
        return p if load is None else f"{p}/load={load}"

    def _marked(self) -> list[int]:
        """Ids of loads whose mark has been written, ascending."""
        try:
            m = self.spark.read.parquet(self.path("meta_increment"))
        except AnalysisException:
            return []
        if "load" not in m.columns:
            return []
        return sorted(r[0] for r in m.select("load").distinct().collect())

    def committed(self) -> list[int]:
        """Ids of the loads that make up the warehouse, ascending: those whose mark
        has been written and that no correction has replaced."""
        marked = self._marked()
        replaced = self._parts("replaced_loads", StructType([StructField("replaced", LongType())]), marked)
        gone = {r[0] for r in replaced.collect()} if replaced is not None else set()
        return [n for n in marked if n not in gone]

    def withdrawn_extracts(self) -> set[str]:
        """Dates of the extracts that were taken out and must not be loaded again."""
        labels = self._parts("withdrawn_extracts", StructType([StructField("load_label", StringType())]), self._marked())
        return {r[0] for r in labels.collect()} if labels is not None else set()

    def _parts(self, table: str, schema: StructType, loads: list[int], since: datetime | None = None,
               keep: tuple[str, ...] = ()) -> DataFrame | None:
        """The rows that ``loads`` wrote; fact rows may be limited to recent days."""
        if not loads:
            return None
        try:
            parts = self.spark.read.schema(StructType([*schema.fields, LOAD])).parquet(self.path(table))
        except AnalysisException:       # no load has written this table
            return None
        if since is not None and "day" in parts.columns:
            parts = parts.where(F.col("day") >= F.lit(since.date()))
        return parts.where(F.col("load").isin(loads)).select(*schema.names, *keep)

    def _base(self, table: str, schema) -> DataFrame:
        if table not in self._opened:
            self._opened[table] = (read_table(self.spark, self.base, table) if self.base
                                   else self.spark.createDataFrame([], schema))
        return self._opened[table]

    def appended(self, table: str, schema, loads: list[int] | None = None,
                 with_base: bool = True, since: datetime | None = None) -> DataFrame:
        loads = self.committed() if loads is None else loads
        parts = self._parts(table, schema, loads, since)
        base = self._base(table, schema) if with_base else None
        if base is None:
            return parts if parts is not None else self.spark.createDataFrame([], schema)
        return base if parts is None else base.unionByName(parts)

    def snapshot(self, table: str, schema, loads: list[int] | None = None) -> DataFrame:
        loads = self.committed() if loads is None else loads
        newest = self._parts(table, schema, loads[-1:])
        return self._base(table, schema) if newest is None else newest

    def state(self, loads: list[int] | None = None, dims: bool = True) -> ld.WarehouseState:
        """The committed state (or the state after ``loads``).  With
        ``dims=False`` dimensions are the base tables (for fact-only loads)."""
        loads = self.committed() if loads is None else loads
        dim_loads = loads if dims else []
        return ld.WarehouseState(
            fact=self.appended("fact_transactions", FACT_SCHEMA, loads),
            meta=self.snapshot("meta_increment", META_SCHEMA, loads),
            current={d.name: self.snapshot(d.current_table, d.current_schema(), dim_loads)
                     for d in DIMENSIONS},
            history={d.name: self.appended(d.history_table, d.history_schema(), dim_loads)
                     for d in DIMENSIONS},
        )

    def report(self, loads: list[int] | None = None) -> DataFrame:
        """Every report row of every committed load (or of ``loads``)."""
        return self.findings(loads).select(*REPORT_SCHEMA.names)

    def findings(self, loads: list[int] | None = None) -> DataFrame:
        """The report with each row's ``trans_id``, without rows that a later one of
        the loads has withdrawn."""
        loads = self.committed() if loads is None else loads
        found = self._parts("report", FINDING_SCHEMA, loads, keep=("load",))
        if found is None:
            return self.spark.createDataFrame([], FINDING_SCHEMA)
        gone = self._parts("report_withdrawn", StructType([FINDING_SCHEMA[c] for c in FINDING_KEY]), loads, keep=("load",))
        if gone is not None:
            same = [found[c] == gone[c] for c in FINDING_KEY]
            found = found.join(gone, [*same, found["load"] < gone["load"]], "left_anti")
        return found.select(*FINDING_SCHEMA.names)

    def quarantine(self) -> DataFrame:
        """Rejected rows of every committed load, and landed rows of no extract."""
        rejected = self.appended("quarantine", QUARANTINE_SCHEMA, with_base=False)
        try:
            landed = self.landed()
        except AnalysisException:
            return rejected
        return rejected.unionByName(landed.where("extract_date is null").select(
            "source_file", "sheet_row", "trans_id", F.array(F.lit("no_extract_date")).alias("reasons")))

    def landed(self) -> DataFrame:
        """The typed rows of every extract that was landed, with its date."""
        schema = StructType([*TYPED_FEED_SCHEMA.fields, QUARANTINE_SCHEMA["reasons"], StructField("extract_date", StringType())])
        return self.spark.read.schema(schema).parquet(self.path("feed_landed"))

    def loads_by_extract(self) -> dict[str, int]:
        """The committed load of each extract date."""
        audit = self._parts("load_audit", StructType.fromDDL(AUDIT_SCHEMA), self.committed(), keep=("load",))
        return dict(audit.select("load_label", "load").collect()) if audit is not None else {}

    def reconciliation(self) -> DataFrame:
        """What became of the rows of each committed load, and the mark after it."""
        return self.appended("load_audit", StructType.fromDDL(AUDIT_SCHEMA), with_base=False)

    def write_parts(self, df: DataFrame, table: str, *by: str) -> None:
        """Write each load's rows of ``df`` to its part of a table, in place of
        what an earlier attempt of the load wrote there."""
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("load", *by).parquet(self.path(table)))


Exporter = Callable[[DataFrame, datetime, int], object]
log = logging.getLogger(__name__)


class _Clock:
    """Step timings of a load, logged at debug level."""

    def __init__(self, what: str):
        self.what, self.t = what, time.perf_counter()

    def tick(self, step: str) -> None:
        now = time.perf_counter()
        log.debug("%s: %s %.2fs", self.what, step, now - self.t)
        self.t = now


def _load_dimension(wh: Warehouse, loads: list[int], spec: DimSpec, state: ld.WarehouseState, staged: DataFrame,
                    since: datetime | None, resolve: bool) -> DataFrame | None:
    """Write one dimension's new history rows and its snapshot after each load and,
    to ``resolve`` it for the report, its segments from ``since`` on, which are returned."""
    versions = persist_table(dims.versions(state.current[spec.name], staged, spec),
                             wh.path(f"versions_{spec.name}", loads[-1]))
    wh.write_parts(dims.superseded_rows(versions, spec, F.col("next_load").alias("load")), spec.history_table)
    wh.write_parts(dims.current_rows_by_load(versions, spec, loads), spec.current_table)
    if not resolve:
        return None
    timeline = dims.timeline(dims.current_rows(versions, spec),
                             state.history[spec.name].unionByName(dims.superseded_rows(versions, spec)), spec)
    if since is not None:
        timeline = timeline.where(F.col("end_date").isNull() | (F.col("end_date") > F.lit(since).cast(TS)))
    return persist_table(dims.resolve(timeline, spec), wh.path(f"segments_{spec.name}", loads[-1]))


def _audit(classified: DataFrame, labels: dict[int, str], mark: datetime | None) -> DataFrame:
    """How many rows each load got, loaded, dropped as repeats and rejected, and
    the mark after it; ``mark`` is the one before all."""
    staged = F.col("status") == "staged"
    counts = (classified.groupBy("load")
              .agg(F.count(F.lit(1)).alias("input_rows"),
                   F.countDistinct(F.when(staged, F.col("trans_id"))).alias("loaded_rows"),
                   F.count(F.when(F.col("status") == "quarantined", 1)).alias("quarantined_rows"),
                   F.max(F.when(staged, F.col("date"))).alias("_latest")))
    loads = classified.sparkSession.createDataFrame(list(labels.items()), "load long, load_label string")
    so_far = Window.orderBy("load").rowsBetween(Window.unboundedPreceding, 0)  # one row a load
    return (loads.join(counts, "load", "left").fillna(0, ["input_rows", "loaded_rows", "quarantined_rows"])
            .select("load", "load_label", "input_rows", "loaded_rows",
                    (F.col("input_rows") - F.col("quarantined_rows") - F.col("loaded_rows")).alias("repeat_rows"),
                    "quarantined_rows",
                    F.greatest(F.max("_latest").over(so_far), F.lit(mark).cast(TS)).alias("mark_after")))


def run_load(wh: Warehouse, load: int, typed: DataFrame, run_ts: datetime,
             params: fraud.RuleParams = fraud.RuleParams(), only: tuple[DimSpec, ...] | None = None,
             exporter: Exporter | None = None, label: str | None = None) -> None:
    """Apply one load of conformed rows to the warehouse and commit it.

    ``only`` names the dimensions to load beside the fact and the mark, without
    a report; by default all are loaded and reported on.  ``exporter`` receives the
    committed report and this load's after the report rows are written.
    """
    before = wh.committed()
    if load in before:
        return
    state = wh.state(before, dims=only != ())
    landed = persist_table(inc.base_reasons(typed), wh.path("landing", load))
    classified = inc.classify(landed, state.fact, state.meta,
                              store=lambda ids: persist_table(ids, wh.path("known_ids", load)))
    classified = inc.mark_copies(classified, landed, lambda ids: persist_table(ids, wh.path("copied_ids", load)), "trans_id")
    classified = classified.withColumn("load", F.lit(load).cast("long"))
    _apply(wh, {load: label or str(load)}, before, classified, state, run_ts, params, only, exporter)


def _apply(wh: Warehouse, labels: dict[int, str], before: list[int], classified: DataFrame, state: ld.WarehouseState,
           run_ts: datetime, params: fraud.RuleParams, only: tuple[DimSpec, ...] | None, exporter: Exporter | None) -> None:
    """Write the parts of all loads in ``labels`` from their classified rows, then
    export and commit one load after another."""
    loads = list(labels)
    clock = _Clock(f"loads {loads[0]} to {loads[-1]}")
    mark = state.mark_value()
    since = ld.look_back_start(mark, params)
    staged = persist_table(inc.stage(classified, "load"), wh.path("stg_increment", loads[-1]))
    clock.tick("staging")
    fact_new = inc.fact_rows(staged, "load")
    # These outputs don't depend on each other: their jobs overlap.
    with ThreadPoolExecutor(len(DIMENSIONS) + 3) as pool:
        written = [
            pool.submit(wh.write_parts, classified.where("status = 'quarantined'").select(*QUARANTINE_SCHEMA.names, "load"),
                        "quarantine"),
            pool.submit(wh.write_parts, fact_new.withColumn("day", F.to_date("trans_date")), "fact_transactions", "day")]
        audit = pool.submit(persist_table, _audit(classified, labels, mark), wh.path("audit", loads[-1]))
        segments = {d.name: pool.submit(_load_dimension, wh, loads, d, state, staged, since, only is None)
                    for d in (DIMENSIONS if only is None else only)}
    for job in written:
        job.result()
    audit = audit.result()
    segments = {k: v.result() for k, v in segments.items()}
    wh.write_parts(audit, "load_audit")
    clock.tick("quarantine, fact and dimensions")
    if only is None:
        recent = wh.appended("fact_transactions", FACT_SCHEMA, before, since=since)
        wh.write_parts(ld.report_for_load(recent, fact_new, segments, run_ts, params, since,
                                          store=lambda df: persist_table(df, wh.path("enriched", loads[-1]))), "report")
        clock.tick("report")
    marks = dict(audit.select("load", "mark_after").collect())
    _commit(wh, before, marks, run_ts, exporter if only is None else None)
    clock.tick("exports and marks")


def _commit(wh: Warehouse, before: list[int], marks: dict[int, datetime | None], run_ts: datetime,
            exporter: Exporter | None) -> None:
    """Export the report of each load and all before it, then write the load's mark.

    Exports overlap, but a mark is only written after the load's own export and the
    mark before it.  So after a failure the warehouse holds the loads up to there.
    """
    loads = sorted(marks)
    pool = ThreadPoolExecutor(EXPORTS_AT_ONCE)
    try:
        exports = {n: pool.submit(exporter, wh.report([*before, *loads[:i]]), run_ts, n)
                   for i, n in enumerate(loads, 1)} if exporter else {}
        for n in loads:
            if n in exports:
                exports[n].result()
            mark = wh.spark.range(0, 1, 1, 1).select(F.lit(marks[n]).cast(TS).alias("max_date"))
            write_table(mark, wh.path("meta_increment", n))
    finally:
        pool.shutdown(cancel_futures=True)


def extract_date(source_file) -> F.Column:
    """The YYYYMMDD date a landed extract's file name carries."""
    return F.regexp_extract(source_file, r"extract_([0-9]{8})", 1)


def run_cycle(wh: Warehouse, typed: DataFrame, run_ts: Callable[[], datetime] = ld.run_ts_now,
              params: fraud.RuleParams = fraud.RuleParams(), only: tuple[DimSpec, ...] | None = None,
              exporter: Exporter | None = None) -> list[str]:
    """Load every extract date of ``typed`` that the warehouse doesn't have, in order.

    A load's staged transactions are later than all before it, so versions,
    look-backs and lookups by time come out the same whether extracts are loaded one
    by one or together, and ``classify_extracts`` settles the marks between them.  All
    that wait are therefore worked out in one pass over their rows.  Each of them is
    still a load of its own, with its parts of the tables, export and mark; if one
    fails, the next run continues after the last mark.

    Returns the extract dates loaded.  Those committed before are skipped by their
    file names, before their rows are read.  Rows whose file name has no date belong
    to no extract; ``Warehouse.quarantine`` lists them.
    """
    before = wh.committed()
    done = {r[0] for r in wh.reconciliation().select("load_label").collect()} if before else set()
    done |= wh.withdrawn_extracts()
    dated = typed.withColumn("extract_date", F.nullif(extract_date(F.col("source_file")), F.lit("")))
    new = {r[0] for r in dated.select("extract_date").distinct().collect()} - done
    waiting = sorted(new - {None})
    if new:
        # Written once by extract, so that the passes below start from stored rows.
        (inc.base_reasons(dated).where(F.col("extract_date").isNull() | F.col("extract_date").isin(waiting))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("extract_date").parquet(wh.path("feed_landed")))
    if waiting:
        load_landed(wh, waiting, run_ts(), params, only, exporter)
    return waiting


def next_load(before: list[int]) -> int:
    """A number that no earlier attempt has used, as it may have left parts behind."""
    return max([time.time_ns() // 1000, *(n + 1 for n in before)])


def load_landed(wh: Warehouse, waiting: list[str], run_ts: datetime, params: fraud.RuleParams = fraud.RuleParams(),
                only: tuple[DimSpec, ...] | None = None, exporter: Exporter | None = None) -> None:
    """Load the extracts of the dates ``waiting`` from the landed rows."""
    before = wh.committed()
    landed = wh.landed().where(F.col("extract_date").isin(waiting))
    first = next_load(before)
    labels = dict(enumerate(waiting, first))
    state = wh.state(before, dims=only != ())
    numbers = wh.spark.createDataFrame([(v, k) for k, v in labels.items()], "extract_date string, load long")
    classified = inc.classify_extracts(landed, state.fact, state.mark_value(), waiting,
                                       store=lambda ids, name: persist_table(ids, wh.path(name, first)))
    classified = inc.mark_copies(classified, landed, lambda ids: persist_table(ids, wh.path("copied_ids", first)),
                                 "extract_date", "trans_id")
    classified = classified.join(F.broadcast(numbers), "extract_date")
    _apply(wh, labels, before, classified, state, run_ts, params, only, exporter)
