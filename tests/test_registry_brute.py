"""Catalog graph and registry rules against plain-Python versions over whole tables."""

import os

import pyarrow.parquet as pq
import pytest

from tollgate.plans import registry

FOLDERS = ["sf0.01", "odd", "sf0.1"]
TOKENS = ("text", "int", "nonneg_int", "bigint", "numeric", "unit_interval", "boolean", "date", "timestamptz")
NUMERIC = ("int", "nonneg_int", "bigint", "numeric", "unit_interval")
RESERVED = ("staging_record_id", "load_date", "load_timestamp", "source_file_id", "batch_id", "source_system", "restated", "nk")


def rows(folder, name):
    return pq.read_table(os.path.join(os.environ["TEST_DATA_DIR"], folder, f"{name}.parquet")).to_pylist()


def user_schema(name):
    return not (name.startswith("pg_") or name == "information_schema")


def catalog(folder):
    """Nodes per user schema and the in-schema foreign-key edges (one per constraint)."""
    rc = rows(folder, "remote_columns")
    nodes = {}
    for r in rc:
        if r["table_name"] is not None and user_schema(r["schema_name"]):
            nodes.setdefault(r["schema_name"], set()).add(r["table_name"])
    edges = {}
    for r in rc:
        if r["fk_name"] is not None and r["ref_schema"] == r["schema_name"] and r["ref_table"] != r["table_name"]:
            edges[(r["schema_name"], r["table_name"], r["fk_name"])] = r["ref_table"]
    return nodes, [(s, child, parent) for (s, child, _), parent in edges.items()]


def components(nodes, edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, a, b in edges:
        parent[find((s, a))] = find((s, b))
    degree = {}
    for s, a, b in edges:
        degree[(s, a)] = degree.get((s, a), 0) + 1
        degree[(s, b)] = degree.get((s, b), 0) + 1
    members = {}
    for s, names in nodes.items():
        for n in names:
            members.setdefault(find((s, n)), []).append(n)
    out = {}
    for root, ms in members.items():
        s = root[0]
        lead = sorted(ms, key=lambda n: (-degree.get((s, n), 0), n))[0]
        label = f"{lead} +{len(ms) - 1}" if len(ms) > 1 else "unlinked"
        for n in ms:
            out[(s, n)] = (len(ms), label)
    return out


def current_columns(folder):
    cols = {}
    for r in sorted(rows(folder, "column_registry"), key=lambda r: (r["column_order"], r["column_name"])):
        if r["effective_to"] is None:
            cols.setdefault((r["source_id"], r["table_name"]), []).append(r)
    return cols


def key_list(text):
    return [p.strip() for p in (text or "").split(",") if p.strip()]


@pytest.mark.parametrize("folder", FOLDERS)
def test_onboard_validation(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    cols = current_columns(folder)
    want = set()
    for t in rows(folder, "table_registry"):
        pipe = (t["source_id"], t["table_name"])
        cs = cols.get(pipe, [])
        names = [c["column_name"] for c in cs]
        tokens = {c["column_name"]: c["target_data_type"] for c in cs}

        def add(problem):
            want.add((*pipe, problem))

        if t["load_type"] not in ("INCREMENTAL", "FULL_SNAPSHOT"):
            add("bad load_type")
        if not cs:
            add("no columns")
        for n in sorted({n for n in names if names.count(n) > 1}):
            add(f"duplicate column {n}")
        for n in names:
            if n in RESERVED:
                add(f"reserved column {n}")
        for c in cs:
            if c["target_data_type"] not in TOKENS:
                add(f"unknown type {c['target_data_type']}")
        keys = key_list(t["natural_key"]) + key_list(t["existence_check_column"])
        if t["load_type"] == "INCREMENTAL" and not keys:
            add("incremental without key")
        if t["load_type"] == "FULL_SNAPSHOT" and keys:
            add("snapshot with key")
        for k in keys:
            if k not in tokens:
                add(f"key column {k} missing")
            elif tokens[k] in NUMERIC:
                add(f"numeric key column {k}")
    got = {(r.source_id, r.table_name, r.problem) for r in registry.onboard_validation(spark, base).collect()}
    assert got == want


SPARK_TYPE = {
    "text": "string", "int": "int", "nonneg_int": "int", "bigint": "bigint", "numeric": "decimal(38,18)",
    "unit_interval": "double", "boolean": "boolean", "date": "date", "timestamptz": "timestamp",
}
STAGING_META = [("staging_record_id", "string"), ("load_date", "date"), ("load_timestamp", "timestamp"),
                ("source_file_id", "string"), ("batch_id", "string"), ("source_system", "string")]
PRODUCTION_META = [("batch_id", "string"), ("load_date", "date"), ("load_timestamp", "timestamp"),
                   ("source_system", "string"), ("restated", "boolean")]


@pytest.mark.parametrize("folder", FOLDERS)
def test_onboard_layer_schemas_and_catalog(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    cols = current_columns(folder)
    want = {}
    for t in rows(folder, "table_registry"):
        pipe = (t["source_id"], t["table_name"])
        cs = cols.get(pipe, [])
        if not cs:
            continue
        staging = [(c["column_name"], "string") for c in cs] + STAGING_META
        production = [(c["column_name"], SPARK_TYPE.get(c["target_data_type"], "string")) for c in cs] + PRODUCTION_META
        if key_list(t["natural_key"]):
            production.append(("nk", "bigint"))
        layers = {
            "staging": staging, "production": production,
            "quarantine": staging + [("qbatch_id", "string")], "waiting": production + [("wbatch_id", "string")],
        }
        for layer, fields in layers.items():
            for i, (name, typ) in enumerate(fields, start=1):
                want[(*pipe, layer, i)] = (name, typ)
    got = {
        (r.source_id, r.table_name, r.layer, r.ordinal): (r.column_name, r.spark_type)
        for r in registry.onboard_layer_schemas(spark, base).collect()
    }
    assert got == want
    tree = {(r.source_id, r.table_name, r.layer): (r.name, list(r.columns)) for r in registry.catalog_tree(spark, base).collect()}
    expect_tree = {}
    for (sid, tname, layer, i), (name, _) in sorted(want.items()):
        expect_tree.setdefault((sid, tname, layer), (f"{layer}.{tname}", []))[1].append(name)
    assert tree == expect_tree


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_layer_bytes_match_the_files(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    want = {}
    for layer, name in registry.LAYER_TABLES:
        path = os.path.join(base, f"{name}.parquet")
        files = [os.path.join(path, f) for f in os.listdir(path) if f.endswith(".parquet")] if os.path.isdir(path) else [path]
        rows_ = [pq.ParquetFile(f).metadata.num_rows for f in files]
        used = [(f, n) for f, n in zip(files, rows_) if n > 0]
        want[(layer, name)] = (len(used), sum(os.path.getsize(f) for f, _ in used), sum(rows_))
    got = {(r.layer, r.table_name): (r.files, r.bytes, r.rows) for r in registry.layer_bytes(spark, base).collect()}
    assert got == want


def test_file_sizes_and_partition_bytes_on_a_partitioned_table(spark, tmp_path):
    from pyspark.sql import functions as F

    path = str(tmp_path / "prod")
    # made-up production rows over three load dates, written as several files per partition
    df = spark.range(0, 300).select(
        F.col("id"), F.expr("date_add(DATE'2026-01-01', CAST(id % 3 AS INT))").alias("load_date")
    )
    df.repartition(2).write.partitionBy("load_date").parquet(path)
    files = []
    for root, _, names in os.walk(path):
        for n in names:
            if n.endswith(".parquet"):
                f = os.path.join(root, n)
                files.append((root.split("load_date=")[1], os.path.getsize(f), pq.ParquetFile(f).metadata.num_rows))
    sizes = registry.file_sizes(spark.read.parquet(path)).collect()
    assert sorted((r.bytes, r.rows) for r in sizes) == sorted((b, n) for _, b, n in files if n > 0)
    want = {}
    for day, b, n in files:
        if n:
            k, s = want.get(day, (0, 0))
            want[day] = (k + 1, s + b)
    got = {str(r.load_date): (r.files, r.bytes) for r in registry.partition_bytes(spark, path).collect()}
    assert got == want
