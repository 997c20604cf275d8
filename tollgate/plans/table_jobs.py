"""Jobs that load registered tables into a warehouse: landed files, a remote table, reviewed batches.

Each job works in a new warehouse in the shared work folder and returns what it did. Production that the
given tables hold is only read, unless the job changes it.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.clock import LOAD_DATE, NOW
from tollgate.functions.casting import cast_to
from tollgate.plans.files import table_specs
from tollgate.plans.loads import Run, decide, ingest_documents, ingest_files, layer, sync_table
from tollgate.session import scratch_folder, table
from tollgate.spec import ColumnSpec, TableSpec, layer_columns
from tollgate.warehouse import Warehouse

#: Mark up to which the ledger's production is loaded, and the source it comes from.
LEDGER_MARK, LEDGER_SOURCE = datetime(2025, 12, 20), 117

#: Ledger records of JSON and XML files, flattened to one row per tag.
DOCUMENTS = TableSpec(
    "ledger_documents",
    (
        ColumnSpec("entry_id", "bigint", False, 1),
        ColumnSpec("account_ref", "text", False, 2),
        ColumnSpec("account_branch", "text", True, 3),
        ColumnSpec("amount", "numeric", True, 4),
        ColumnSpec("entry_date", "date", False, 5),
        ColumnSpec("status", "text", True, 6),
        ColumnSpec("qty", "nonneg_int", True, 7),
        ColumnSpec("tag", "text", True, 8),
    ),
    existence_column="entry_date",
)


def shared_spec(spark: SparkSession, base: str, table_name: str) -> TableSpec:
    """The definition of a table whose sources agree on its columns."""
    specs = table_specs(spark, base, table_name)
    if not specs or any(s.columns != specs[0].columns for s in specs):
        raise ValueError(f"{table_name}: sources disagree on the registered columns; load them separately")
    return specs[0]


def _ingest(wh: Warehouse, base: str, spec: TableSpec, run: Run, **more) -> DataFrame:
    inputs = [table(wh.spark, base, n) for n in ("landed_files", "file_lines", "column_registry", "table_registry")]
    return ingest_files(wh, spec, *inputs, run, **more)


def ledger_file_ingest(spark: SparkSession, base: str, load_date: date = LOAD_DATE, now: datetime = NOW) -> DataFrame:
    """Load every landed ledger file; rows whose entry date is in production already are held for review."""
    wh = Warehouse(spark, scratch_folder(spark, "warehouse"))
    spec = shared_spec(spark, base, "ledger_entries")
    return _ingest(wh, base, spec, Run("ledger-files", now, load_date), outside=table(spark, base, "ledger_prod"))


def shipment_key_ingest(spark: SparkSession, base: str, load_date: date = LOAD_DATE, now: datetime = NOW) -> DataFrame:
    """Load shipment files, one run each as they landed; rows whose key an earlier file brought are held."""
    wh = Warehouse(spark, scratch_folder(spark, "warehouse"))
    files = _ingest(wh, base, shared_spec(spark, base, "shipments"), Run("shipments", now, load_date), run_per_file=True)
    return files.filter("header_ok").drop("header_ok")


def nested_file_ingest(spark: SparkSession, base: str, load_date: date = LOAD_DATE, now: datetime = NOW) -> DataFrame:
    """Load every landed JSON and XML ledger file, refusing malformed ones whole."""
    wh = Warehouse(spark, scratch_folder(spark, "warehouse"))
    files = table(spark, base, "landed_files").filter(F.col("table_name") == "ledger_entries")
    others = table(spark, base, "file_lines"), table(spark, base, "table_registry")
    return ingest_documents(wh, DOCUMENTS, files, *others, Run("ledger-documents", now, load_date), outside=table(spark, base, "ledger_prod"))


def remote_table_sync(spark: SparkSession, base: str, mark: datetime = LEDGER_MARK, now: datetime = NOW) -> DataFrame:
    """Pull what is new in the remote ledger, load it, and count by entry date where the rows went."""
    wh = Warehouse(spark, scratch_folder(spark, "warehouse"))
    spec = next(s for s in table_specs(spark, base, "ledger_entries") if LEDGER_SOURCE in s.source_ids)
    remote = table(spark, base, "ledger_prod")
    before = remote.filter(F.col("load_timestamp") <= F.lit(mark))
    rows = sync_table(wh, spec, remote, "load_timestamp", Run("ledger-sync", now, now.date()), mark, outside=before)
    return rows.groupBy(cast_to(F.col("entry_date"), "date").alias("entry_date")).agg(
        F.count(F.lit(1)).alias("rows_pulled"),
        F.count_if(F.col("route") == "quarantine").alias("rows_quarantined"),
        F.count_if(F.col("route") == "waiting").alias("rows_to_waiting"),
        F.count_if(F.col("route") == "production").alias("rows_to_production"),
    )


def latest_decisions(batch_log: DataFrame, table_name: str) -> DataFrame:
    """What reviewers decided last about each existence value of a table."""
    of = batch_log.filter(F.col("table_name") == table_name)
    last = of.groupBy("existence_value").agg(F.max(F.struct("created_at", "wbatch_id", "status", "resolved_by")).alias("last"))
    return last.select("existence_value", "last.status", "last.resolved_by")


def resolve_waiting_backlog(spark: SparkSession, base: str, load_date: date = LOAD_DATE, now: datetime = NOW) -> DataFrame:
    """Load the ledger files, carry out the reviewers' decisions on all held rows, and return production."""
    wh = Warehouse(spark, scratch_folder(spark, "warehouse"))
    spec = shared_spec(spark, base, "ledger_entries")
    columns = [F.col(c).cast(t).alias(c) for c, t in layer_columns(spec)["production"]]
    given = table(spark, base, "ledger_prod").withColumn("run_id", F.lit("initial")).select(*columns)
    wh.replace_partitions(given, ["production", "ledger_entries"], ["load_date", "run_id"])
    _ingest(wh, base, spec, Run("ledger-files", now, load_date))
    decide(wh, spec, latest_decisions(table(spark, base, "wbatch_log"), "ledger_entries"), Run("ledger-review", now, load_date))
    return layer(wh, "production", spec).select(*spec.names, "load_date", "restated")
