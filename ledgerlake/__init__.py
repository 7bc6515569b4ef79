"""ledgerlake: a Spark-native card-transaction warehouse and fraud report.

Daily extracts (landed cells or Excel workbooks) are conformed, validated and
loaded incrementally into a transaction fact and four slowly changing
dimensions (clients, accounts, cards, terminals) with full change history.
Fraud rules run over the history-aware enrichment of the fact and feed a
report that can be exported to Excel workbooks or a JDBC table.

Packages:
  functions   column expressions (conforming cells, full names)
  operators   DataFrame -> DataFrame building blocks (quality checks, the
              incremental load, dimension versioning, enrichment, fraud rules,
              analytics)
  sources     table readers, workbook decoding/encoding, JDBC
  plans       multi-step jobs that write tables (the daily load cycle)
  streaming   Structured Streaming jobs over arriving extracts
  queries     one function per named query, taking (spark, tables_dir)
"""

__version__ = "0.1.0"
