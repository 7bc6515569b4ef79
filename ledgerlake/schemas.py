"""Table schemas and dimension specifications of the warehouse."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, BinaryType, BooleanType, DecimalType, IntegerType, LongType,
    StringType, StructField, StructType, TimestampNTZType, TimestampType,
)

TS = TimestampNTZType()
AMOUNT = DecimalType(18, 2)
TOTAL = DecimalType(28, 2)

# The 20 columns of a daily extract, in sheet order.
EXTRACT_COLUMNS = [
    "trans_id", "date", "card", "account", "account_valid_to", "client",
    "last_name", "first_name", "patronymic", "date_of_birth", "passport",
    "passport_valid_to", "phone", "oper_type", "amount", "oper_result",
    "terminal", "terminal_type", "city", "address",
]
INTEGER_COLUMNS = ["trans_id", "passport"]
DATE_COLUMNS = ["date", "account_valid_to", "date_of_birth", "passport_valid_to"]
DECIMAL_COLUMNS = ["amount"]
TEXT_COLUMNS = [c for c in EXTRACT_COLUMNS
                if c not in INTEGER_COLUMNS + DATE_COLUMNS + DECIMAL_COLUMNS]
# The landing table declares every extract column NOT NULL except these two.
NULLABLE_COLUMNS = ["patronymic", "oper_type"]
REQUIRED_COLUMNS = [c for c in EXTRACT_COLUMNS if c not in NULLABLE_COLUMNS]
# Warehouse text columns are varchar2(255) measured in bytes.
TEXT_BYTE_LIMIT = 255


def _extract_type(c: str):
    if c in INTEGER_COLUMNS:
        return LongType()
    if c in DATE_COLUMNS:
        return TS
    if c in DECIMAL_COLUMNS:
        return AMOUNT
    return StringType()


EXTRACT_SCHEMA = StructType([StructField(c, _extract_type(c)) for c in EXTRACT_COLUMNS])

FEED_ROWS_SCHEMA = StructType(
    [StructField("source_file", StringType()), StructField("sheet_row", IntegerType())]
    + [StructField(c, StringType()) for c in EXTRACT_COLUMNS])

TYPED_FEED_SCHEMA = StructType(
    [StructField("source_file", StringType()), StructField("sheet_row", IntegerType())]
    + list(EXTRACT_SCHEMA.fields)
    + [StructField("cast_errors", ArrayType(StringType()))])

WORKBOOK_ROWS_SCHEMA = StructType(
    [StructField("path", StringType()), StructField("sheet_row", IntegerType())]
    + list(EXTRACT_SCHEMA.fields))

BINARY_FILE_SCHEMA = StructType([
    StructField("path", StringType()),
    StructField("modificationTime", TimestampType()),
    StructField("length", LongType()),
    StructField("content", BinaryType()),
])

FACT_SCHEMA = StructType([
    StructField("trans_id", StringType()),
    StructField("trans_date", TS),
    StructField("card_num", StringType()),
    StructField("oper_type", StringType()),
    StructField("amt", AMOUNT),
    StructField("oper_result", StringType()),
    StructField("terminal", StringType()),
])

REPORT_SCHEMA = StructType([
    StructField("fraud_dt", TS),
    StructField("passport", LongType()),
    StructField("fio", StringType()),
    StructField("phone", StringType()),
    StructField("fraud_type", StringType()),
    StructField("report_dt", TS),
])

META_SCHEMA = StructType([StructField("max_date", TS)])

QUARANTINE_SCHEMA = StructType([
    StructField("source_file", StringType()),
    StructField("sheet_row", IntegerType()),
    StructField("trans_id", LongType()),
    StructField("reasons", ArrayType(StringType())),
])


@dataclass(frozen=True)
class DimSpec:
    """A dimension: its key, attributes and how a staged extract row fills them.

    ``feed`` maps the key and every attribute to a SQL expression over a
    staged (typed) extract row; ``feed_col`` turns one into a Column.
    """

    name: str
    key: str
    attrs: list[str]
    attr_types: dict[str, object]
    feed: dict[str, str] = field(compare=False, hash=False)

    def feed_col(self, name: str) -> Column:
        return F.expr(self.feed[name])

    @property
    def current_table(self) -> str:
        return f"dim_{self.name}"

    @property
    def history_table(self) -> str:
        return f"dim_{self.name}_history"

    def current_schema(self) -> StructType:
        return StructType(
            [StructField(self.key, StringType())]
            + [StructField(a, self.attr_types[a]) for a in self.attrs]
            + [StructField("create_dt", TS), StructField("update_dt", TS)])

    def history_schema(self) -> StructType:
        return StructType(
            [StructField(self.key, StringType())]
            + [StructField(a, self.attr_types[a]) for a in self.attrs]
            + [StructField("start_date", TS), StructField("end_date", TS)])


def _spec(name, key, key_src, attrs):
    feed = {key: key_src}
    types = {}
    for a, (src, t) in attrs.items():
        feed[a] = src
        types[a] = t
    return DimSpec(name, key, list(attrs), types, feed)


S = StringType()
CLIENTS = _spec("clients", "client_id", "client", {
    "last_name": ("last_name", S),
    "first_name": ("first_name", S),
    "patronymic": ("patronymic", S),
    "date_of_birth": ("date_of_birth", TS),
    "passport_num": ("CAST(passport AS STRING)", S),
    "passport_valid_to": ("passport_valid_to", TS),
    "phone": ("phone", S),
})
ACCOUNTS = _spec("accounts", "account_num", "account", {
    "valid_to": ("account_valid_to", TS),
    "client": ("client", S),
})
CARDS = _spec("cards", "card_num", "card", {
    "account_num": ("account", S),
})
TERMINALS = _spec("terminals", "terminal_id", "terminal", {
    "terminal_type": ("terminal_type", S),
    "terminal_city": ("city", S),
    "terminal_address": ("address", S),
})
DIMENSIONS = [CLIENTS, ACCOUNTS, CARDS, TERMINALS]

TABLE_SCHEMAS = {
    "fact_transactions": FACT_SCHEMA,
    "meta_increment": META_SCHEMA,
    "report": REPORT_SCHEMA,
    "feed_rows": FEED_ROWS_SCHEMA,
}
for _d in DIMENSIONS:
    TABLE_SCHEMAS[_d.current_table] = _d.current_schema()
    TABLE_SCHEMAS[_d.history_table] = _d.history_schema()
# The tables that a load starts from.
STATE_TABLES = [n for n in TABLE_SCHEMAS if n not in ("report", "feed_rows")]

BOOL = BooleanType()
