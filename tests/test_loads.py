"""Loads of text tables: every layer and log, repeated and stopped runs, marks, reviews, re-typing. Rows are made up."""

import datetime as dt
import shutil
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tollgate.plans import table_jobs
from tollgate.plans.files import ledger_routes
from tollgate.session import table
from tollgate.spec import ColumnSpec, TableSpec

NOW = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
LOAD_DATE = dt.date(2026, 1, 1)
SALES = TableSpec(
    "sales",
    (ColumnSpec("shop", "text", False, 1), ColumnSpec("sold_on", "date", True, 2), ColumnSpec("items", "nonneg_int", True, 3)),
    existence_column="sold_on",
)
BY_KEY = TableSpec("sales", SALES.columns, natural_key=("shop", "sold_on"))
LINES = {
    "f1": ["shop,sold_on,items", "A,2025-11-01,3", "B,2025-11-1,x", " ,2025-11-02,1", "C,2025-11-02,4", "", "C,,5"],
    "f2": ["shop;sold_on;items", "A;2025-11-01;7", "D;2025-11-03;8", "D;2025-11-03;8"],
    "f3": ["shop,when,items", "A,2025-11-01,3"],
    "f4": [],
    "f5": ["shop,sold_on,items"],
}


def inputs(spark, lines=LINES):
    files = [(f, 7, "sales", "CSV", dt.datetime(2025, 12, 1, i)) for i, f in enumerate(lines)]
    columns = [(7, "sales", c.name, c.order, None) for c in SALES.columns]
    return (
        spark.createDataFrame(files, "file_id string, source_id bigint, table_name string, file_format string, landing_timestamp timestamp"),
        spark.createDataFrame([(f, i, x) for f, ls in lines.items() for i, x in enumerate(ls, 1)], "file_id string, line_no bigint, line string"),
        spark.createDataFrame(columns, "source_id bigint, table_name string, column_name string, column_order int, effective_to date"),
        spark.createDataFrame([(7, "shops")], "source_id bigint, source_slug string"),
    )


def earlier(spark, *days):
    return spark.createDataFrame([("Z", dt.date(2025, 11, d)) for d in days], "shop string, sold_on date")


def counts(df):
    return {r.file_id: tuple(r)[1:] for r in df.collect()}


def shown(df, *columns):
    return sorted(tuple(str(x) for x in r) for r in df.select(*columns).collect())


REMOTE = "shop string, sold_on date, items int, changed timestamp"


def remote(spark, *rows):
    return spark.createDataFrame([(s, dt.date(2025, 11, d), n, dt.datetime(2025, 12, m)) for s, d, n, m in rows], REMOTE)


DECISIONS = "existence_value string, status string, resolved_by string"


AFTER = [("A", "2025-11-02", "1", "False"), ("A", "2025-11-03", "1", "False"), ("A", "2025-11-04", "1", "False"), ("N", "2025-11-01", "9", "True"),
         ("N", "2025-11-02", "9", "False"), ("N", "2025-11-05", "9", "False")]


def test_reviewed_backlog_of_the_ledger(spark, sf0001):
    held = ledger_routes(spark, sf0001).filter("route != 'quarantine'")
    status = {r.existence_value: r.status for r in table_jobs.latest_decisions(table(spark, sf0001, "wbatch_log"), "ledger_entries").collect()}
    names = ["entry_id", "account_ref", "amount", "entry_date", "status", "qty", "rate"]
    given = table(spark, sf0001, "ledger_prod").withColumn("amount", F.col("amount").cast("decimal(38,18)"))
    new = [(r.route, status.get(str(r.entry_date)), tuple(r[c] for c in names)) for r in held.collect()]
    replaced = {row[3] for route, done, row in new if route == "waiting" and done == "approved"}
    want = Counter((tuple(r[c] for c in names), r.restated) for r in given.collect() if r.entry_date not in replaced)
    want.update((row, done == "approved" and route == "waiting") for route, done, row in new if route == "production" or done in ("approved", "merged"))
    got = table_jobs.resolve_waiting_backlog(spark, sf0001).collect()
    assert Counter((tuple(r[c] for c in names), r.restated) for r in got) == want and len(want) > 0


def test_remote_sync_of_the_ledger(spark, sf001):
    days = table_jobs.remote_table_sync(spark, sf001).collect()
    source = table(spark, sf001, "ledger_prod").select("entry_date", "load_timestamp").collect()
    pulled = Counter(r.entry_date for r in source if r.load_timestamp > table_jobs.LEDGER_MARK)
    before = {r.entry_date for r in source if r.load_timestamp <= table_jobs.LEDGER_MARK}
    assert {r.entry_date: r.rows_pulled for r in days} == pulled
    assert all(r.rows_pulled == r.rows_quarantined + r.rows_to_waiting + r.rows_to_production for r in days)
    assert all((r.rows_to_production if r.entry_date in before else r.rows_to_waiting) == 0 for r in days)
