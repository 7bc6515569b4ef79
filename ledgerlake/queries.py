"""Named jobs over a folder of warehouse and feed tables.

Every function takes ``(spark, folder)``, where ``folder`` holds the tables
as ``<name>.parquet``, and returns a DataFrame.  Jobs that must store a
result (a staging table, a snapshot, a quarantine table) write it under the
session's shared folder (``session.new_work_dir``) and return what they
wrote.
"""

from __future__ import annotations

import secrets
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.conform import conform
from ledgerlake.functions.names import full_name
from ledgerlake.operators import cases, deliveries, enrich, fraud, graph, quality
from ledgerlake.operators import dimensions as dims
from ledgerlake.operators import increment as inc
from ledgerlake.plans import archive, cycle, masking
from ledgerlake.plans import load as ld
from ledgerlake.schemas import ACCOUNTS, CARDS, CLIENTS, DIMENSIONS, FACT_SCHEMA, META_SCHEMA, STATE_TABLES, TERMINALS
from ledgerlake.session import new_work_dir
from ledgerlake.sources.tables import persist_table, read_table, replace_table, table_path
from ledgerlake.sources.warehouse import reset_report

SPECS = {d.name: d for d in DIMENSIONS}
DEFAULT_AS_OF = datetime(2024, 2, 15)


# --------------------------------------------------------------------------
# conforming and loading the whole feed as one load
# --------------------------------------------------------------------------

def typed_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Landed cells of every extract row given their declared types."""
    return ld.typed_feed(spark, folder)


def _landed(spark: SparkSession, folder: str) -> DataFrame:
    """The conformed feed written as a landing table.

    Later steps filter and group on conformed values; reading them from the
    landing table keeps those plans small (the text processing is done once)
    and lets a recomputation start from stored rows.
    """
    return persist_table(ld.typed_feed(spark, folder), new_work_dir(spark, "landing"))


def _single_load(spark: SparkSession, folder: str):
    state = ld.read_state(spark, folder)
    plan = ld.plan_load(_landed(spark, folder), state)
    return state, plan


def feed_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Rows the load of the whole feed rejects, with all reasons; written as
    the quarantine table."""
    _, plan = _single_load(spark, folder)
    return persist_table(plan.quarantine, new_work_dir(spark, "quarantine"))


def stage_increment(spark: SparkSession, folder: str) -> DataFrame:
    """The staging set of the whole feed as one load, written as a table."""
    _, plan = _single_load(spark, folder)
    return persist_table(plan.staged, new_work_dir(spark, "stg_increment"))


def increment_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Conformed rows newer than the load mark."""
    return inc.increment_filter(ld.typed_feed(spark, folder),
                                read_table(spark, folder, "meta_increment"))


def _loaded(spark: SparkSession, folder: str, *only):
    """A warehouse on top of ``folder`` that committed the whole feed as one load."""
    wh = cycle.Warehouse(spark, new_work_dir(spark, "warehouse"), base=folder)
    cycle.run_load(wh, 1, ld.typed_feed(spark, folder), ld.run_ts_now(), only=only)
    return wh


def fact_load(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows the load appended."""
    return _loaded(spark, folder).appended("fact_transactions", FACT_SCHEMA, with_base=False)


def watermark_advance(spark: SparkSession, folder: str) -> DataFrame:
    """The load mark, written after everything else of the load."""
    return _loaded(spark, folder).snapshot("meta_increment", META_SCHEMA)


def repeat_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Clean feed rows already in the fact, true repeats or reused ids."""
    return inc.repeat_rows(_landed(spark, folder),
                           read_table(spark, folder, "fact_transactions"))


def fact_archive(spark: SparkSession, folder: str, days: int = 30) -> DataFrame:
    """Move transactions of days long before the load mark to an archive; returns
    the days that it holds."""
    fact = archive.ArchivedFact(spark, new_work_dir(spark, "archived_fact"), read_table(spark, folder, "fact_transactions"))
    mark = ld.read_mark(read_table(spark, folder, "meta_increment"))
    fact.archive(mark and mark.date(), days)
    return archive.days_archived(fact.archived())


def _extract(spec):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        _, plan = _single_load(spark, folder)
        return dims.latest_per_key(plan.staged, spec)
    job.__name__ = f"extract_{spec.name}"
    job.__doc__ = f"One row per staged {spec.name[:-1]} with its latest attributes."
    return job


extract_clients = _extract(CLIENTS)
extract_accounts = _extract(ACCOUNTS)
extract_cards = _extract(CARDS)
extract_terminals = _extract(TERMINALS)


def _upsert(spec):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return _loaded(spark, folder, spec).snapshot(spec.current_table, spec.current_schema())
    job.__name__ = f"upsert_{spec.name}"
    job.__doc__ = f"The {spec.name} dimension after the load, written as a snapshot."
    return job


upsert_clients = _upsert(CLIENTS)
upsert_accounts = _upsert(ACCOUNTS)
upsert_cards = _upsert(CARDS)
upsert_terminals = _upsert(TERMINALS)


def _history(spec):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return _loaded(spark, folder, spec).appended(spec.history_table, spec.history_schema(), with_base=False)
    job.__name__ = f"history_{spec.name}"
    job.__doc__ = f"The {spec.name} history rows the load appended."
    return job


history_clients = _history(CLIENTS)
history_accounts = _history(ACCOUNTS)
history_cards = _history(CARDS)
history_terminals = _history(TERMINALS)


def fraud_report(spark: SparkSession, folder: str, run_ts: datetime | None = None) -> DataFrame:
    """Report rows of the whole feed as one load onto the given state.

    The load runs as a load of the cycle (landing, staging, fact,
    dimensions, history, report, mark), so the report rows are appended to
    the warehouse's report table; that table is returned.
    """
    wh = cycle.Warehouse(spark, new_work_dir(spark, "warehouse"), base=folder)
    cycle.run_load(wh, 1, ld.typed_feed(spark, folder), run_ts or ld.run_ts_now())
    return wh.report()


# --------------------------------------------------------------------------
# timelines and enrichment over the given warehouse state
# --------------------------------------------------------------------------

def _timeline(spec):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return dims.timeline(read_table(spark, folder, spec.current_table),
                             read_table(spark, folder, spec.history_table), spec)
    job.__name__ = f"timeline_{spec.name}"
    job.__doc__ = f"Each {spec.name[:-1]}'s versions: history plus the open current row."
    return job


timeline_clients = _timeline(CLIENTS)
timeline_accounts = _timeline(ACCOUNTS)
timeline_cards = _timeline(CARDS)
timeline_terminals = _timeline(TERMINALS)


def clients_as_of(spark: SparkSession, folder: str, t: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The clients dimension as it stood at instant ``t``."""
    return dims.as_of(timeline_clients(spark, folder), CLIENTS, t)


def dimension_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every attribute change between consecutive versions of every key."""
    out = None
    for d in DIMENSIONS:
        part = dims.change_log(
            dims.timeline(read_table(spark, folder, d.current_table),
                          read_table(spark, folder, d.history_table), d), d)
        out = part if out is None else out.unionByName(part)
    return out


def history_interval_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Breaks in every key's version timeline."""
    out = None
    for d in DIMENSIONS:
        part = dims.interval_problems(read_table(spark, folder, d.current_table),
                                      read_table(spark, folder, d.history_table), d)
        out = part if out is None else out.unionByName(part)
    return out


def _enriched_current(spark, folder, keep=()):
    return enrich.enrich_current(
        read_table(spark, folder, "fact_transactions"),
        read_table(spark, folder, "dim_cards"), read_table(spark, folder, "dim_accounts"),
        read_table(spark, folder, "dim_clients"), read_table(spark, folder, "dim_terminals"),
        keep=keep)


def _enriched_as_of(spark, folder):
    state = ld.read_state(spark, folder)
    return enrich.enrich_segments(state.fact, ld.segments(state))


def enrich_current(spark: SparkSession, folder: str) -> DataFrame:
    """Every fact row with current card, account, client and terminal data."""
    return enrich.public(_enriched_current(spark, folder))


def enrich_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Every fact row with the versions in force at its transaction time."""
    return enrich.public(_enriched_as_of(spark, folder))


def fraud_expired_passport(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions on a day after the passport in force expired."""
    return fraud.expired_passport(_enriched_as_of(spark, folder))


def fraud_expired_account(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions on a day after the account version in force expired."""
    return fraud.expired_account(_enriched_as_of(spark, folder))


def fraud_city_hop(spark: SparkSession, folder: str, minutes: int = 60) -> DataFrame:
    """Transactions in another city than the client's previous one shortly before."""
    return fraud.city_hop(_enriched_as_of(spark, folder), minutes)


def fraud_amount_probing(spark: SparkSession, folder: str, n: int = 2,
                         minutes: int = 30) -> DataFrame:
    """Approvals right after n falling declines on one card."""
    return fraud.amount_probing(_enriched_as_of(spark, folder), n, minutes)


def fraud_report_backfill(spark: SparkSession, folder: str,
                          run_ts: datetime | None = None) -> DataFrame:
    """The four rules over every fact row already loaded, written as a report."""
    flagged = fraud.apply_rules(_enriched_as_of(spark, folder))
    rows = fraud.report_rows(flagged, run_ts or ld.run_ts_now())
    return persist_table(rows, new_work_dir(spark, "report_backfill"))


def fraud_cases(spark: SparkSession, folder: str) -> DataFrame:
    """The findings over the whole fact, bundled by client or ring of clients."""
    return cases.fraud_cases(fraud.apply_rules(_enriched_as_of(spark, folder)), client_link_components(spark, folder))


def compromised_terminals(spark: SparkSession, folder: str, days: int = 30) -> DataFrame:
    """Terminals where cards that were probed later had been used before."""
    return cases.compromised_terminals(read_table(spark, folder, "fact_transactions"), days)


def client_fio(spark: SparkSession, folder: str) -> DataFrame:
    """Each current client's full name as the report prints it."""
    c = read_table(spark, folder, "dim_clients")
    return c.select("client_id", full_name("last_name", "first_name", "patronymic").alias("fio"))


# --------------------------------------------------------------------------
# constraint checks
# --------------------------------------------------------------------------

def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Each NULL in a required extract column after conforming."""
    return quality.null_cells(ld.typed_feed(spark, folder))


def check_length(spark: SparkSession, folder: str) -> DataFrame:
    """Text values over the warehouse's 255-byte column limit."""
    return quality.long_texts(ld.typed_feed(spark, folder))


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction ids on more than one row of the feed or of the fact."""
    feed = quality.duplicate_keys(_landed(spark, folder), "trans_id",
                                  quality.feed_variant_cols())
    fact = read_table(spark, folder, "fact_transactions")
    f = quality.duplicate_keys(fact, "trans_id", list(fact.columns))
    return (feed.select(F.lit("feed_rows").alias("table_name"),
                        F.col("trans_id").cast("string").alias("trans_id"),
                        "row_count", "variant_count")
            .unionByName(f.select(F.lit("fact_transactions").alias("table_name"), "trans_id",
                                  "row_count", "variant_count")))


def _warehouse_tables(spark, folder):
    names = ["fact_transactions"] + [d.current_table for d in DIMENSIONS] + \
            [d.history_table for d in DIMENSIONS]
    return {n: read_table(spark, folder, n) for n in names}


def check_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    """Reference values without a parent key, per declared reference and for
    the feed's terminals."""
    t = _warehouse_tables(spark, folder)
    refs = list(quality.WAREHOUSE_REFERENCES)
    t["feed_rows"] = _landed(spark, folder)
    refs.append(("feed_rows", "terminal", "dim_terminals", "terminal_id"))
    out = None
    for child, col, parent, key in refs:
        part = quality.orphans(t[child], col, t[parent], key).select(
            F.lit(f"{child}.{col}").alias("ref_name"), "child_value", "row_count")
        out = part if out is None else out.unionByName(part)
    return out


def warehouse_integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Violations per declared key, NOT NULL and reference."""
    return quality.integrity_audit(_warehouse_tables(spark, folder))


# --------------------------------------------------------------------------
# reports
# --------------------------------------------------------------------------


def client_link_components(spark: SparkSession, folder: str) -> DataFrame:
    """Clients linked through shared passports or phones in any version."""
    return graph.link_components(timeline_clients(spark, folder))


# --------------------------------------------------------------------------
# the daily load cycle
# --------------------------------------------------------------------------


def landing_overwrite(spark: SparkSession, folder: str, extract: str = "20240301",
                      landing: str | None = None) -> DataFrame:
    """Replace the landing table at ``landing`` (by default a new one) with one
    extract date's conformed rows."""
    typed = ld.typed_feed(spark, folder).where(
        cycle.extract_date(F.col("source_file")) == F.lit(extract))
    return replace_table(typed.drop("cast_errors"), landing or new_work_dir(spark, "src_increment"))


def warehouse_reset(spark: SparkSession, folder: str) -> DataFrame:
    """Start a warehouse that holds copies of the tables in ``folder`` afresh; returns
    the tables' columns, and their rows before and after."""
    root = new_work_dir(spark, "reset_warehouse")
    for name in STATE_TABLES:
        persist_table(read_table(spark, folder, name), table_path(root, name))
    return reset_report(spark, root)


def masked_copy(spark: SparkSession, folder: str, secret: str | None = None, target: str | None = None) -> DataFrame:
    """Copy the extracts and the warehouse without real client data to ``target`` (by
    default a new folder); returns the copied extract rows.  Copies made with the same
    ``secret`` fit together; by default it is a new one that nobody knows."""
    return masking.masked_copy(spark, folder, target or new_work_dir(spark, "masked"), secret or secrets.token_hex())


# --------------------------------------------------------------------------
# workbooks
# --------------------------------------------------------------------------

def _inbox(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "inbox_files")


# --------------------------------------------------------------------------
# streams over the landed feed
# --------------------------------------------------------------------------

def _stream_dirs(spark: SparkSession, name: str) -> dict[str, str]:
    root = new_work_dir(spark, name)
    return {k: f"{root}/{k}" for k in ("out", "checkpoint")}


def stream_quarantine_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected cells per file and reason, counted while rows stream in."""
    from ledgerlake.streaming import feed
    d = _stream_dirs(spark, "quarantine_monitor")
    return feed.quarantine_monitor(feed.feed_stream(spark, folder), d["out"], d["checkpoint"])


def stream_dedup_trans(spark: SparkSession, folder: str) -> DataFrame:
    """Each clean transaction id once, as extract rows stream in."""
    from ledgerlake.streaming import feed
    d = _stream_dirs(spark, "dedup_trans")
    return feed.dedup_transactions(feed.feed_stream(spark, folder), d["out"], d["checkpoint"])


def stream_terminal_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Ten-minute windows of transactions and cards per terminal, streamed."""
    from ledgerlake.streaming import feed
    d = _stream_dirs(spark, "terminal_windows")
    return feed.terminal_windows(feed.feed_stream(spark, folder), d["out"], d["checkpoint"])


def stream_city_hop_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """City-hop alerts per extract client, streamed."""
    from ledgerlake.streaming import feed
    d = _stream_dirs(spark, "city_hop_alerts")
    return feed.city_hop_alerts(feed.feed_stream(spark, folder), d["out"], d["checkpoint"])
