"""Reference SQL for DuckDB, keyed by job name.

Each statement runs over the tables registered as views under their names
and states what the job of that name returns; the statements live beside the
code of their jobs and are collected here.
"""
from ledgerlake.operators.cases import COMPROMISED_TERMINALS_SQL
from ledgerlake.operators.dimensions import as_of_sql, timeline_sql
from ledgerlake.schemas import ACCOUNTS, CARDS, CLIENTS, TERMINALS

CLIENT_FIO_SQL = """
SELECT client_id, CONCAT_WS(' ', last_name, first_name, patronymic) AS fio FROM dim_clients
"""

ORACLE_SQL = {
    "client_fio": CLIENT_FIO_SQL,
    "compromised_terminals": COMPROMISED_TERMINALS_SQL,
    "timeline_clients": timeline_sql(CLIENTS),
    "timeline_accounts": timeline_sql(ACCOUNTS),
    "timeline_cards": timeline_sql(CARDS),
    "timeline_terminals": timeline_sql(TERMINALS),
    "clients_as_of": as_of_sql(CLIENTS, "2024-02-15 00:00:00"),
}
