"""Input that is old, added late, rewritten or has a very long header still counts."""

import os

from pyspark.sql import functions as F

from tollgate.operators.graph import components
from tollgate.session import table
from tollgate.sources.landed import check_headers, detect_delimiters


def write_events(spark, path, ids):
    rows = spark.range(1).select(F.explode(F.array(*[F.lit(i) for i in ids])).alias("event_id"))
    rows = rows.selectExpr("cast(event_id as bigint) event_id", "timestamp_ntz'2025-10-01 10:00:00' ts", "1L user_id", "'view' event_type", "1.0D value", "'{}' props")
    rows.coalesce(1).write.mode("append").parquet(path)


def test_table_sees_files_added_to_a_partition(spark, tmp_path):
    path = str(tmp_path / "t.parquet")
    spark.range(3).withColumn("day", F.lit(1)).write.partitionBy("day").parquet(path)
    assert table(spark, str(tmp_path), "t").count() == 3
    spark.range(2).withColumn("day", F.lit(1)).write.mode("append").partitionBy("day").parquet(path)
    assert table(spark, str(tmp_path), "t").count() == 5


def test_long_header_keeps_its_file(spark):
    names = [f"column_{i:05d}" for i in range(6000)]
    files = spark.createDataFrame([("f1", 1, "wide", "CSV")], "file_id string, source_id bigint, table_name string, file_format string")
    lines = spark.createDataFrame([("f1", 1, ",".join(names)), ("f1", 2, "1,2")], "file_id string, line_no bigint, line string")
    registry = spark.createDataFrame([(1, "wide", "a", 1, None)], "source_id bigint, table_name string, column_name string, column_order int, effective_to date")
    assert [r.delimiter for r in detect_delimiters(files, lines).collect()] == [","]
    assert check_headers(files, lines, registry).first().message == "check_1: column count mismatch: file has 6000, registry expects 1"


def test_components_of_a_long_chain(spark):
    names = [f"t{i:02d}" for i in range(25)]
    nodes = spark.createDataFrame([("s", n) for n in names], "schema_name string, table_name string")
    edges = spark.createDataFrame([("s", a, b) for a, b in zip(names, names[1:])], "schema_name string, child string, parent string")
    assert {r.comp for r in components(nodes, edges).collect()} == {"t00"}
