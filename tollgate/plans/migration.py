"""Moving a production table to a new schema while loads go on writing to it.

Production is copied partition by partition (load date and run). A partition is known by its files: Spark
never changes a file, so the names of a partition's files tell its content, and they are read without any
data column. What was copied is noted together with these names. Partitions that were written, rewritten or
emptied since then differ from the note and are copied again, until none is left; then the copy becomes
production. A migration that stopped goes on where its notes end.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.clock import LOAD_DATE, NOW
from tollgate.functions.casting import cast_to
from tollgate.plans.ledger import DEFAULT_MARK, LEDGER, as_text, retype
from tollgate.plans.loads import Run
from tollgate.plans.runs import move_production
from tollgate.session import scratch_folder, table
from tollgate.spec import layer_columns
from tollgate.warehouse import Warehouse

PART = ["load_date", "run_id"]
NOTES = "load_date date, run_id string, files bigint, rows bigint, pass int, table_name string, migration string"
#: Load dates copied by one job. A job that fails costs no more than these.
DATES_PER_JOB = 30


def partition_files(production: DataFrame) -> DataFrame:
    """Rows of each partition and a hash of its file names, read from the files' own metadata."""
    per_file = production.groupBy(*PART, F.col("_metadata.file_path").alias("path")).agg(F.count(F.lit(1)).alias("rows"))
    # an exclusive or doesn't depend on the order of the files
    return per_file.groupBy(*PART).agg(F.bit_xor(F.xxhash64("path")).alias("files"), F.sum("rows").alias("rows"))


def copied_partitions(wh: Warehouse, table_name: str, run_id: str) -> DataFrame:
    """What the migration noted last about each partition; ``first`` is the number of rows it copied at first."""
    notes = wh.read("control", "migrated_partitions", schema=NOTES, declared=True)
    notes = notes.filter((F.col("table_name") == table_name) & (F.col("migration") == run_id))
    note = F.struct("pass", "files", "rows")
    return notes.groupBy(*PART).agg(
        F.max(note).alias("last"), F.sum(F.when(F.col("pass") == 1, F.col("rows"))).alias("first")
    ).select(*PART, "last.pass", "last.files", "last.rows", "first")


def copy_changed(wh: Warehouse, table_name: str, transform: Callable[[DataFrame], DataFrame], target: str, run: Run) -> int:
    """Copy every partition that differs from what was copied before; returns how many did."""
    source = wh.read("production", table_name)
    before = copied_partitions(wh, table_name, run.run_id)
    step = (before.agg(F.max("pass")).first()[0] or 0) + 1
    now = partition_files(source)
    old = before.select(*PART, F.col("files").alias("_files"))
    changed = now.join(old, PART, "full").filter(~F.col("files").eqNullSafe(F.col("_files")))
    # taken before the copy: a partition that is written meanwhile differs again at the next pass
    changed = wh.materialize(changed.select(*PART, "files", F.coalesce("rows", F.lit(0)).alias("rows")), run.run_id, f"changed-{step}")
    dates = sorted(r.load_date for r in changed.select("load_date").distinct().collect())
    for i in range(0, len(dates), DATES_PER_JOB):
        some = changed.filter(F.col("load_date").isin(dates[i : i + DATES_PER_JOB]))
        rows = source.filter(F.col("load_date").isin(dates[i : i + DATES_PER_JOB])).join(some.filter("files IS NOT NULL").select(*PART), PART, "left_semi")
        rows = transform(rows)
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*PART).parquet(target)
        emptied = [(str(r.load_date), r.run_id) for r in some.filter("files IS NULL").collect()]
        wh.clear_folder_partitions(target, rows.schema, PART, emptied)
        wh.append(
            some.withColumns({"pass": F.lit(step), "table_name": F.lit(table_name), "migration": F.lit(run.run_id)}),
            ["control", "migrated_partitions"],
        )
    return changed.count()


def migration_folder(wh: Warehouse, table_name: str, run: Run) -> str:
    return "/".join([wh.root, "production", f"{table_name}@{run.run_id}"])


def start_migration(wh: Warehouse, table_name: str, changes: dict[str, str], run: Run) -> int:
    """Copy production with new column types, all values being tested first; loads may go on meanwhile."""
    retype(wh.read("production", table_name), changes)
    return copy_changed(wh, table_name, _with_types(changes), migration_folder(wh, table_name, run), run)


def finish_migration(wh: Warehouse, table_name: str, changes: dict[str, str], run: Run) -> DataFrame:
    """Copy what was written since, and make the copy production; returns the rows of each load date.

    Passes are repeated until production stood still during one. Call it between two loads: one that writes
    after the last pass and before the switch would be left behind.
    """
    target = migration_folder(wh, table_name, run)
    if wh.path("production", table_name) != target:
        retype(wh.read("production", table_name), changes)
        while copy_changed(wh, table_name, _with_types(changes), target, run):
            pass
        source = wh.read("production", table_name).groupBy("load_date").agg(F.count(F.lit(1)).alias("source_rows"))
        wh.materialize(source, run.run_id, "source_rows")
        move_production(wh, table_name, target, changes, run.run_id, run.now)
    source = wh.read("work", f"run_id={run.run_id}", "source_rows")
    notes = copied_partitions(wh, table_name, run.run_id).groupBy("load_date").agg(
        F.coalesce(F.sum("first"), F.lit(0)).alias("rows_copied"), F.sum("rows").alias("_noted")
    )
    moved = wh.spark.read.parquet(target).groupBy("load_date").agg(F.count(F.lit(1)).alias("_rows"))
    return source.join(notes, "load_date", "left").join(moved, "load_date", "left").select(
        "load_date", "source_rows", "rows_copied", (F.col("_noted") - F.col("rows_copied")).alias("rows_reconciled"),
        F.col("_rows").eqNullSafe(F.col("source_rows")).alias("complete"),
    )


def _with_types(changes: dict[str, str]) -> Callable[[DataFrame], DataFrame]:
    return lambda rows: rows.withColumns({c: cast_to(as_text(F.col(c)), token) for c, token in changes.items()})


def online_migration(spark: SparkSession, base: str, copy_started: datetime = DEFAULT_MARK, now: datetime = NOW) -> DataFrame:
    """Widen qty of ledger production to bigint while loads continue.

    Rows loaded after ``copy_started`` are written while the copy runs; batches may lie on both sides.
    """
    wh = Warehouse(spark, scratch_folder(spark, "warehouse"))
    columns = [F.col(c).cast(t).alias(c) for c, t in layer_columns(LEDGER)["production"]]
    early = F.col("load_timestamp") <= F.lit(copy_started)
    rows = table(spark, base, "ledger_prod").withColumn("run_id", F.when(early, "before").otherwise("during")).select(*columns)
    name, changes, run = LEDGER.table_name, {"qty": "bigint"}, Run("widen-qty", now, LOAD_DATE)
    wh.replace_partitions(rows.filter("run_id = 'before'"), ["production", name], PART)
    start_migration(wh, name, changes, run)
    wh.replace_partitions(rows.filter("run_id = 'during'"), ["production", name], PART)
    return finish_migration(wh, name, changes, run)
