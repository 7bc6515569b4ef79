from helpers import feed, ts
from ledgerlake import queries as q
from ledgerlake.functions.conform import conform
from ledgerlake.plans import load as ld
from ledgerlake.schemas import STATE_TABLES, TABLE_SCHEMAS
from ledgerlake.session import new_work_dir
from ledgerlake.sources.tables import read_table, table_path
from ledgerlake.sources.warehouse import WAREHOUSE_TABLES, column_types, reset_report, reset_warehouse, warehouse_folder


def test_reset_writes_every_table_empty_and_replaces_rows(spark):
    root = new_work_dir(spark, "wh")
    # An existing table is replaced, a missing one created.
    mark = spark.createDataFrame([(ts("2024-03-02 00:00:00"),)], TABLE_SCHEMAS["meta_increment"])
    mark.write.parquet(table_path(root, "meta_increment"))
    assert warehouse_folder(spark, root) == root
    for _ in range(2):
        folder = reset_warehouse(spark, root)
        assert warehouse_folder(spark, root) == folder != root
        for name, schema in WAREHOUSE_TABLES.items():
            df = read_table(spark, folder, name)
            assert df.count() == 0 and [(f.name, f.dataType) for f in df.schema] == [(f.name, f.dataType) for f in schema]
    assert len(WAREHOUSE_TABLES) == 13 and mark.count() == read_table(spark, root, "meta_increment").count()
    # The next load finds no mark, so an old row is loaded.
    assert ld.plan_load(conform(feed(spark, [{}])), ld.read_state(spark, folder)).staged.count() == 1


def test_reset_reports_rows_before_and_after(spark, data_dir):
    folder, root = f"{data_dir}/sf0.001", new_work_dir(spark, "wh")
    rows = {n: spark.read.parquet(table_path(folder, n)).count() for n in STATE_TABLES}
    got = q.warehouse_reset(spark, folder).collect()
    assert {r["table_name"]: r["rows_before"] for r in got} == {n: rows.get(n) for n in WAREHOUSE_TABLES}
    found = {n: [(r["column_name"], r["data_type"]) for r in sorted(got, key=lambda r: r["position"]) if r["table_name"] == n]
             for n in WAREHOUSE_TABLES}
    for name in STATE_TABLES:
        given = spark.read.parquet(table_path(folder, name)).schema
        assert found[name] == [(f.name, "timestamp_ntz" if "timestamp" in (t := f.dataType.simpleString()) else t) for f in given]
    assert found["stg_increment"] == [(f.name, f.dataType.simpleString()) for f in q.stage_increment(spark, folder).schema]
    for before in (None, 0):
        got = reset_report(spark, root).collect()
        assert len(got) > 13 and all((r["rows_before"], r["rows_after"]) == (before, 0) for r in got)


def test_declared_column_types_of_report():
    ddl = column_types(TABLE_SCHEMAS["report"])
    assert "VARCHAR(255)" in ddl
    assert "report_dt TIMESTAMP" in ddl
