"""Fraud rules over enriched transactions and the report they feed.

Four rules, each a filter or a look-back over an enriched fact
(``operators.enrich``):

* expired_passport - made on a calendar day after the passport's last valid day;
* expired_account  - made on a calendar day after the account's last valid day;
* city_hop         - in another city than the same client's previous
                     transaction, at most ``window`` later;
* amount_probing   - an approval right after ``n`` declines on one card, with
                     amounts strictly falling and all within ``window``.

Look-backs use ``operators.sequence.with_previous``, which splits each key's
rows by day, so a hot client or card does not end up in a single task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.names import full_name
from ledgerlake.operators.sequence import with_previous

RULES = ("expired_passport", "expired_account", "city_hop", "amount_probing")


@dataclass(frozen=True)
class RuleParams:
    """Parameters of the fraud rules (defaults are the report's)."""

    city_hop_minutes: int = 60
    probing_n: int = 2
    probing_minutes: int = 30
    approved: str = "approved"
    declined: str = "declined"

    @property
    def horizon_minutes(self) -> int:
        """How far back any rule looks."""
        return max(self.city_hop_minutes, self.probing_minutes)


def _num_id() -> Column:
    return F.col("trans_id").try_cast("bigint")


def _within(later: Column, earlier: Column, minutes: int) -> Column:
    return later <= earlier + F.expr(f"INTERVAL {int(minutes)} MINUTES")


def expired_passport_hit() -> Column:
    return (F.col("passport_valid_to").isNotNull()
            & (F.to_date("trans_date") > F.to_date("passport_valid_to")))


def expired_account_hit() -> Column:
    return (F.col("account_valid_to").isNotNull()
            & (F.to_date("trans_date") > F.to_date("account_valid_to")))


def with_city_hop(enriched: DataFrame, minutes: int = 60) -> DataFrame:
    """Add ``hit_city_hop``, ``prev_trans_id`` and ``prev_city`` (per client,
    ordered by trans_date then trans_id as a number)."""
    # Rows without a client never hop; they are spread by id so they do not
    # gather in one window partition.
    spread = F.when(F.col("client_id").isNull(), F.col("trans_id"))
    p = with_previous(enriched, [F.col("client_id"), spread], "trans_date", [_num_id()],
                      ["trans_id", "trans_date", "terminal_city"], 1, minutes)
    hit = (F.col("client_id").isNotNull() & F.col("_prev1").isNotNull()
           & F.col("_prev1.terminal_city").isNotNull() & F.col("terminal_city").isNotNull()
           & (F.col("_prev1.terminal_city") != F.col("terminal_city"))
           & _within(F.col("trans_date"), F.col("_prev1.trans_date"), minutes))
    hit = F.coalesce(hit, F.lit(False))
    return p.select("*", hit.alias("hit_city_hop"),
                    F.when(hit, F.col("_prev1.trans_id")).alias("prev_trans_id"),
                    F.when(hit, F.col("_prev1.terminal_city")).alias("prev_city")).drop("_prev1")


def with_amount_probing(enriched: DataFrame, n: int = 2, minutes: int = 30,
                        approved: str = "approved", declined: str = "declined") -> DataFrame:
    """Add ``hit_amount_probing``, ``first_trans_id`` and ``first_trans_date``
    (per card, ordered by trans_date then trans_id as a number)."""
    p = with_previous(enriched, "card_num", "trans_date", [_num_id()],
                      ["trans_id", "trans_date", "amt", "oper_result"], n, minutes)
    cond = F.col("oper_result") == F.lit(approved)
    later_amt = F.col("amt")
    for i in range(1, n + 1):
        prev = F.col(f"_prev{i}")
        cond = cond & prev.isNotNull() & (prev["oper_result"] == F.lit(declined))
        cond = cond & (prev["amt"] > later_amt)
        later_amt = prev["amt"]
    first = F.col(f"_prev{n}")
    cond = cond & _within(F.col("trans_date"), first["trans_date"], minutes)
    out = p.select("*", F.coalesce(cond, F.lit(False)).alias("hit_amount_probing"),
                   first["trans_id"].alias("first_trans_id"),
                   first["trans_date"].alias("first_trans_date"))
    return out.drop(*[f"_prev{i}" for i in range(1, n + 1)])


def apply_rules(enriched: DataFrame, params: RuleParams = RuleParams()) -> DataFrame:
    """All four rule flags (``hit_<rule>``) plus the look-back details."""
    out = enriched.select("*", expired_passport_hit().alias("hit_expired_passport"),
                          expired_account_hit().alias("hit_expired_account"))
    out = with_city_hop(out, params.city_hop_minutes)
    return with_amount_probing(out, params.probing_n, params.probing_minutes,
                               params.approved, params.declined)


def expired_passport(enriched: DataFrame) -> DataFrame:
    return (enriched.where(expired_passport_hit())
            .select("trans_id", "trans_date", "card_num", "client_id", "passport_num",
                    "passport_valid_to"))


def expired_account(enriched: DataFrame) -> DataFrame:
    return (enriched.where(expired_account_hit())
            .select("trans_id", "trans_date", "card_num", "account_num", "client_id",
                    "account_valid_to"))


def city_hop(enriched: DataFrame, minutes: int = 60) -> DataFrame:
    return (with_city_hop(enriched, minutes).where("hit_city_hop")
            .select("trans_id", "trans_date", "client_id", "prev_trans_id", "prev_city",
                    F.col("terminal_city").alias("city")))


def amount_probing(enriched: DataFrame, n: int = 2, minutes: int = 30,
                   approved: str = "approved", declined: str = "declined") -> DataFrame:
    return (with_amount_probing(enriched, n, minutes, approved, declined)
            .where("hit_amount_probing")
            .select("trans_id", "trans_date", "card_num", "client_id", "first_trans_id",
                    "first_trans_date"))


def report_rows(flagged: DataFrame, run_ts, *keep: str) -> DataFrame:
    """Report rows: one per (transaction, rule hit) whose client is known.

    ``flagged`` is the output of ``apply_rules`` (restricted to the
    transactions to report).  ``run_ts`` becomes ``report_dt``; columns to
    ``keep`` follow.
    """
    rts = run_ts if isinstance(run_ts, Column) else F.lit(run_ts).cast("timestamp_ntz")
    hits = F.array_compact(F.array(*[F.when(F.col(f"hit_{r}"), F.lit(r)) for r in RULES]))
    return (flagged.where(F.col("_client_found"))
            .select("trans_date", "passport_num", "last_name", "first_name", "patronymic",
                    "phone", *keep, F.explode(hits).alias("fraud_type"))
            .select(F.col("trans_date").alias("fraud_dt"),
                    F.col("passport_num").try_cast("bigint").alias("passport"),
                    full_name("last_name", "first_name", "patronymic").alias("fio"),
                    "phone", "fraud_type", rts.alias("report_dt"), *keep))
