import io
from datetime import datetime
from decimal import Decimal

from ledgerlake.schemas import DATE_COLUMNS, DECIMAL_COLUMNS, EXTRACT_COLUMNS, FEED_ROWS_SCHEMA, INTEGER_COLUMNS


def ts(s: str) -> datetime:
    return datetime.strptime(s, "%Y-%m-%d %H:%M:%S")


# A made-up clean extract row; tests override cells.
BASE_ROW = {
    "trans_id": "1", "date": "2024-03-01 10:00:00", "card": "1111 2222 3333 4444",
    "account": "40817810000000000001", "account_valid_to": "2026-01-01", "client": "C000000001",
    "last_name": "Иванов", "first_name": "Иван", "patronymic": "Иванович",
    "date_of_birth": "1980-01-01", "passport": "4000000001", "passport_valid_to": "2030-01-01",
    "phone": "+79000000001", "oper_type": "payment", "amount": "100.00",
    "oper_result": "approved", "terminal": "P00001", "terminal_type": "POS",
    "city": "Москва", "address": "ул. Первая 1",
}


def feed(spark, rows, source="incoming/extract_20240301_000.xlsx"):
    """Landed feed rows from dicts of overrides (sheet rows numbered from 2)."""
    data = []
    for i, over in enumerate(rows):
        r = dict(BASE_ROW)
        r.update(over)
        data.append((over.get("_file", source), i + 2, *[r[c] for c in EXTRACT_COLUMNS]))
    return spark.createDataFrame(data, FEED_ROWS_SCHEMA)


def cells(**over):
    """A made-up sheet row in its columns' types."""
    row = {**BASE_ROW, **over}

    def typed(c):
        if row[c] is None or not isinstance(row[c], str):
            return row[c]
        if c in DATE_COLUMNS:
            return ts(row[c] if len(row[c]) > 10 else f"{row[c]} 00:00:00")
        return int(row[c]) if c in INTEGER_COLUMNS else Decimal(row[c]) if c in DECIMAL_COLUMNS else row[c]
    return {c: typed(c) for c in EXTRACT_COLUMNS}
