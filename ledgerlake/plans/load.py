"""One load: landed rows onto a warehouse state, as lazy DataFrames.

``plan_load`` wires the operators into the outputs of one load that come from
its rows alone - quarantine, staging set, fact rows and the new mark - without
executing anything; ``report_for_load`` does so for the report.  The batch cycle
(``plans.cycle``) and the stream (``streaming.inbox``) decide what to write and
in which order.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.conform import conform
from ledgerlake.operators import dimensions as dims
from ledgerlake.operators import fraud
from ledgerlake.operators import increment as inc
from ledgerlake.operators.enrich import enrich_segments
from ledgerlake.schemas import DIMENSIONS, TS
from ledgerlake.sources.tables import read_table


def read_mark(meta: DataFrame) -> datetime | None:
    """The load mark as a Python value (one scalar through the driver)."""
    return meta.agg(F.max("max_date")).first()[0]


@dataclass
class WarehouseState:
    """The tables a load reads: fact, mark, current rows and history."""

    fact: DataFrame
    meta: DataFrame
    current: dict[str, DataFrame]
    history: dict[str, DataFrame]

    def mark_value(self) -> datetime | None:
        return read_mark(self.meta)


def read_state(spark: SparkSession, folder: str) -> WarehouseState:
    """A warehouse state stored as ``<folder>/<table>.parquet`` files."""
    return WarehouseState(
        fact=read_table(spark, folder, "fact_transactions"),
        meta=read_table(spark, folder, "meta_increment"),
        current={d.name: read_table(spark, folder, d.current_table) for d in DIMENSIONS},
        history={d.name: read_table(spark, folder, d.history_table) for d in DIMENSIONS},
    )


def typed_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Landed extract rows of ``<folder>/feed_rows.parquet``, conformed."""
    return conform(read_table(spark, folder, "feed_rows"))


@dataclass
class LoadPlan:
    """Lazy outputs of one load."""

    classified: DataFrame
    quarantine: DataFrame
    staged: DataFrame
    fact_new: DataFrame
    mark: DataFrame


def plan_load(typed: DataFrame, state: WarehouseState,
              staged: DataFrame | None = None,
              classified: DataFrame | None = None) -> LoadPlan:
    """Plan one load of conformed rows onto ``state``.

    ``classified`` and ``staged`` may be passed in when they have already
    been written, so that every later output starts from stored tables.
    """
    if classified is None:
        classified = inc.classify(typed, state.fact, state.meta)
    if staged is None:
        staged = inc.stage(classified)
    return LoadPlan(
        classified=classified,
        quarantine=inc.quarantine(classified),
        staged=staged,
        fact_new=inc.fact_rows(staged),
        mark=inc.advance_mark(state.meta, staged),
    )


def segments(state: WarehouseState) -> dict[str, DataFrame]:
    """Each dimension's timeline (history plus the open current rows), resolved."""
    return {d.name: dims.resolve(dims.timeline(state.current[d.name], state.history[d.name], d), d)
            for d in DIMENSIONS}


def look_back_start(mark: datetime | None, params: fraud.RuleParams) -> datetime | None:
    """The earliest time that a load onto ``mark`` has to look at.

    Its transactions are all later than the mark, and the rules look back at
    most ``params.horizon_minutes``.  None without a mark.
    """
    return None if mark is None else mark - timedelta(minutes=params.horizon_minutes)


def report_for_load(old_fact: DataFrame, fact_new: DataFrame, segments: dict[str, DataFrame], run_ts,
                    params: fraud.RuleParams = fraud.RuleParams(), since: datetime | None = None,
                    store: Callable[[DataFrame], DataFrame] = lambda df: df) -> DataFrame:
    """Report rows of one load: its new transactions hit by any rule.

    ``fact_new`` has a ``load`` column, which the report rows keep beside the
    ``trans_id``.  Older fact rows than ``since`` (see ``look_back_start``) are filtered
    out at the scan.  ``segments`` are the dimensions' after the load.  ``store`` may
    write the enriched rows, so that the rules start from a stored table.
    """
    if since is not None:
        old_fact = old_fact.where(F.col("trans_date") >= F.lit(since).cast(TS))
    fact = old_fact.withColumn("load", F.lit(None).cast("long")).unionByName(fact_new)
    enriched = enrich_segments(fact, segments, keep=("load",))
    flagged = fraud.apply_rules(store(enriched), params).where(F.col("load").isNotNull())
    return fraud.report_rows(flagged, run_ts, "trans_id", "load")


def run_ts_now() -> datetime:
    """The current time at whole seconds, the report's default ``report_dt``."""
    return datetime.now().replace(microsecond=0)
