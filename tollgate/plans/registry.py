"""Reports over the registry: table listing, column versions, onboarding checks, layer schemas,
catalog, removal preview, and row counts of the layers.

The registry describes each table once (``table_registry``) and its columns per schema version
(``column_registry``; the current version has no end date). Everything here is a DataFrame over
those rows, so the reports scale with the number of registered tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tollgate.functions.casting import NUMERIC_TOKENS, SPARK_TYPES, TOKENS
from tollgate.session import table
from tollgate.spec import LOAD_TYPES, PRODUCTION_META, RESERVED, STAGING_META

PIPE = ["source_id", "table_name"]
LAYERS = ("staging", "production", "quarantine", "waiting")


def current(column_registry: DataFrame) -> DataFrame:
    return column_registry.filter(F.col("effective_to").isNull())


def registry_listing(spark: SparkSession, base: str) -> DataFrame:
    """Registered tables with their source, current column count and latest schema version."""
    reg = table(spark, base, "table_registry")
    cr = table(spark, base, "column_registry")
    counts = cr.groupBy(*PIPE).agg(
        F.count_if(F.col("effective_to").isNull()).alias("columns"), F.max("schema_version").alias("version")
    )
    j = reg.join(counts, on=PIPE, how="left")
    # ranking over the registry, one row per registered table
    w = Window.orderBy("source_slug", "table_name", "source_id")
    return j.select(
        F.row_number().over(w).alias("position"),
        "source_id",
        "source_slug",
        "source_type",
        "table_name",
        "load_type",
        "status",
        F.coalesce("columns", F.lit(0)).cast("bigint").alias("columns"),
        "version",
    )


def current_columns(spark: SparkSession, base: str) -> DataFrame:
    """Current registered columns of every table in registered order."""
    return current(table(spark, base, "column_registry")).select(
        *PIPE, "column_order", "column_name", "target_data_type", "is_nullable", "is_primary_key"
    )


def schema_changes(column_registry: DataFrame) -> DataFrame:
    """Changes between consecutive schema versions: ADD, REMOVE, TYPE_CHANGE and RENAME."""
    cols = column_registry.select(
        *PIPE, "schema_version", "column_name", "column_order", "target_data_type", "effective_from"
    )
    versions = cols.groupBy(*PIPE, "schema_version").agg(F.min("effective_from").alias("changed_on"))
    steps = versions.alias("v").join(
        versions.select(*PIPE, (F.col("schema_version") + 1).alias("schema_version")),
        on=PIPE + ["schema_version"],
        how="left_semi",
    )
    new = cols.select(
        *PIPE, "schema_version", "column_name", F.col("column_order").alias("n_order"), F.col("target_data_type").alias("n_type")
    )
    old = cols.select(
        *PIPE,
        (F.col("schema_version") + 1).alias("schema_version"),
        "column_name",
        F.col("column_order").alias("o_order"),
        F.col("target_data_type").alias("o_type"),
    )
    both = new.join(old, on=PIPE + ["schema_version", "column_name"], how="full").join(
        steps.select(*PIPE, "schema_version"), on=PIPE + ["schema_version"], how="left_semi"
    )
    retyped = both.filter(F.col("n_order").isNotNull() & F.col("o_order").isNotNull() & (F.col("n_type") != F.col("o_type")))
    retyped = retyped.select(
        *PIPE,
        "schema_version",
        F.lit("TYPE_CHANGE").alias("change_type"),
        F.col("n_order").alias("column_order"),
        F.col("o_type").alias("old_value"),
        F.col("n_type").alias("new_value"),
    )
    adds = both.filter(F.col("o_order").isNull()).select(
        *PIPE, "schema_version", F.col("n_order").alias("column_order"), F.lit(None).cast("string").alias("old_name"), F.col("column_name").alias("new_name")
    )
    removes = both.filter(F.col("n_order").isNull()).select(
        *PIPE, "schema_version", F.col("o_order").alias("column_order"), F.col("column_name").alias("old_name"), F.lit(None).cast("string").alias("new_name")
    )
    paired = (
        adds.unionByName(removes)
        .groupBy(*PIPE, "schema_version", "column_order")
        .agg(F.max("old_name").alias("o"), F.max("new_name").alias("n"), F.count(F.lit(1)).alias("k"))
    )
    # a REMOVE and an ADD at the same position in one step are one RENAME
    addrem = paired.select(
        *PIPE,
        "schema_version",
        F.when(F.col("o").isNotNull() & F.col("n").isNotNull(), F.lit("RENAME"))
        .when(F.col("n").isNotNull(), F.lit("ADD"))
        .otherwise(F.lit("REMOVE"))
        .alias("change_type"),
        "column_order",
        F.col("o").alias("old_value"),
        F.col("n").alias("new_value"),
    )
    changes = retyped.unionByName(addrem)
    return changes.join(versions, on=PIPE + ["schema_version"], how="left").select(
        *PIPE, "schema_version", "change_type", "column_order", "old_value", "new_value", "changed_on"
    )


def schema_history(spark: SparkSession, base: str) -> DataFrame:
    """Each registered column's version history: what changed between versions and when."""
    return schema_changes(table(spark, base, "column_registry"))


def validation_problems(table_registry: DataFrame, column_registry: DataFrame) -> DataFrame:
    """One row per failed onboarding rule of each registered table definition."""
    reg = table_registry.select(*PIPE, "load_type", "existence_check_column", "natural_key").distinct()
    cols = current(column_registry).select(*PIPE, "column_name", "target_data_type")
    ncols = cols.groupBy(*PIPE).agg(F.count(F.lit(1)).alias("n"))

    def problem(df: DataFrame, text: F.Column) -> DataFrame:
        return df.select(*PIPE, text.alias("problem"))

    def blank(c: str) -> F.Column:
        return F.col(c).isNull() | (F.trim(F.col(c)) == "")

    out = [
        problem(reg.filter(~F.col("load_type").isin(*LOAD_TYPES)), F.lit("bad load_type")),
        problem(reg.join(ncols, PIPE, "left_anti"), F.lit("no columns")),
        problem(
            cols.groupBy(*PIPE, "column_name").count().filter(F.col("count") > 1).join(reg, PIPE, "left_semi"),
            F.concat(F.lit("duplicate column "), F.col("column_name")),
        ),
        problem(
            cols.filter(F.col("column_name").isin(*RESERVED)).join(reg, PIPE, "left_semi"),
            F.concat(F.lit("reserved column "), F.col("column_name")),
        ),
        problem(
            cols.filter(~F.col("target_data_type").isin(*TOKENS)).join(reg, PIPE, "left_semi"),
            F.concat(F.lit("unknown type "), F.col("target_data_type")),
        ),
        problem(
            reg.filter((F.col("load_type") == "INCREMENTAL") & blank("natural_key") & blank("existence_check_column")),
            F.lit("incremental without key"),
        ),
        problem(
            reg.filter((F.col("load_type") == "FULL_SNAPSHOT") & ~(blank("natural_key") & blank("existence_check_column"))),
            F.lit("snapshot with key"),
        ),
    ]
    keys = reg.select(
        *PIPE,
        F.explode(
            F.concat(
                F.coalesce(F.split("natural_key", ","), F.array().cast("array<string>")),
                F.array("existence_check_column"),
            )
        ).alias("key"),
    ).select(*PIPE, F.trim("key").alias("column_name"))
    keys = keys.filter(F.col("column_name").isNotNull() & (F.col("column_name") != "")).distinct()
    kj = keys.join(cols.groupBy(*PIPE, "column_name").agg(F.max("target_data_type").alias("t")), PIPE + ["column_name"], "left")
    out.append(problem(kj.filter(F.col("t").isNull()), F.concat(F.lit("key column "), F.col("column_name"), F.lit(" missing"))))
    out.append(
        problem(kj.filter(F.col("t").isin(*NUMERIC_TOKENS)), F.concat(F.lit("numeric key column "), F.col("column_name")))
    )
    res = out[0]
    for df in out[1:]:
        res = res.unionByName(df)
    return res.distinct()


def onboard_validation(spark: SparkSession, base: str) -> DataFrame:
    """Rules every registered table must meet before any load, as one row per failure."""
    return validation_problems(table(spark, base, "table_registry"), table(spark, base, "column_registry"))


def _meta_structs(layer: str, fields, nullable_override=None) -> list[F.Column]:
    return [
        F.struct(
            F.lit(layer).alias("layer"),
            F.lit(i + 1).alias("offset"),
            F.lit(name).alias("column_name"),
            F.lit(typ).alias("spark_type"),
            F.lit((nullable_override or {}).get(name, True)).alias("nullable"),
        )
        for i, (name, typ) in enumerate(fields)
    ]


def layer_schemas(spark: SparkSession, table_registry: DataFrame, column_registry: DataFrame) -> DataFrame:
    """Columns of the four layer tables of every registered table, one row per layer column.

    staging: every column as string plus staging metadata; production: typed columns plus
    production metadata (and the key hash ``nk`` when a natural key is set); quarantine: staging
    plus ``qbatch_id``; waiting: production plus ``wbatch_id``.
    """
    cols = current(column_registry).select(*PIPE, "column_name", "column_order", "target_data_type", "is_nullable")
    reg = table_registry.select(*PIPE, F.col("natural_key")).distinct()
    has_nk = reg.select(*PIPE, (F.col("natural_key").isNotNull() & (F.trim("natural_key") != "")).alias("has_nk"))
    pos = Window.partitionBy(*PIPE).orderBy("column_order", "column_name")
    base_cols = cols.join(reg.select(*PIPE), PIPE, "left_semi").select(
        *PIPE, F.row_number().over(pos).alias("ordinal"), "column_name", "target_data_type", "is_nullable"
    )
    width = base_cols.groupBy(*PIPE).agg(F.max("ordinal").alias("width")).join(has_nk, PIPE, "left")
    type_map = F.create_map(*[x for t in TOKENS for x in (F.lit(t), F.lit(SPARK_TYPES[t].simpleString()))])
    typed = F.coalesce(type_map[F.col("target_data_type")], F.lit("string"))
    staging_data = base_cols.select(*PIPE, F.lit("staging").alias("layer"), "ordinal", "column_name", F.lit("string").alias("spark_type"), F.lit(True).alias("nullable"))
    prod_data = base_cols.select(*PIPE, F.lit("production").alias("layer"), "ordinal", "column_name", typed.alias("spark_type"), F.col("is_nullable").alias("nullable"))
    stg_meta = list(STAGING_META)
    prod_meta = list(PRODUCTION_META)
    meta = (
        _meta_structs("staging", stg_meta)
        + _meta_structs("quarantine", stg_meta + [("qbatch_id", "string")])
        + _meta_structs("production", prod_meta, {"load_date": False})
        + _meta_structs("waiting", prod_meta, {"load_date": False})
    )
    meta_rows = width.select(*PIPE, "width", F.explode(F.array(*meta)).alias("m")).select(
        *PIPE,
        "m.layer",
        (F.col("width") + F.col("m.offset")).alias("ordinal"),
        "m.column_name",
        "m.spark_type",
        "m.nullable",
    )
    nk = width.filter("has_nk").select(
        *PIPE, F.lit("production").alias("layer"), (F.col("width") + len(prod_meta) + 1).alias("ordinal"), F.lit("nk").alias("column_name"), F.lit("bigint").alias("spark_type"), F.lit(True).alias("nullable")
    )
    nk_wait = nk.withColumn("layer", F.lit("waiting"))
    wait_extra = width.select(
        *PIPE, F.lit("waiting").alias("layer"), (F.col("width") + len(prod_meta) + 1 + F.when(F.col("has_nk"), 1).otherwise(0)).alias("ordinal"), F.lit("wbatch_id").alias("column_name"), F.lit("string").alias("spark_type"), F.lit(True).alias("nullable")
    )
    all_rows = (
        staging_data.unionByName(staging_data.withColumn("layer", F.lit("quarantine")))
        .unionByName(prod_data)
        .unionByName(prod_data.withColumn("layer", F.lit("waiting")))
        .unionByName(meta_rows)
        .unionByName(nk)
        .unionByName(nk_wait)
        .unionByName(wait_extra)
    )
    return all_rows.select(*PIPE, "layer", F.col("ordinal").cast("int"), "column_name", "spark_type", "nullable")


def onboard_layer_schemas(spark: SparkSession, base: str) -> DataFrame:
    """The four layer schemas of each registered table, derived from its current columns."""
    return layer_schemas(spark, table(spark, base, "table_registry"), table(spark, base, "column_registry"))


def catalog_tree(spark: SparkSession, base: str) -> DataFrame:
    """Every layer table of every registered pipeline with its column names in order."""
    ls = onboard_layer_schemas(spark, base)
    g = ls.groupBy(*PIPE, "layer").agg(F.sort_array(F.collect_list(F.struct("ordinal", "column_name"))).alias("c"))
    return g.select(
        *PIPE,
        "layer",
        F.concat(F.col("layer"), F.lit("."), F.col("table_name")).alias("name"),
        F.transform("c", lambda s: s["column_name"]).alias("columns"),
    )


def deregister_plan(spark: SparkSession, base: str, slugs: tuple[str, ...] = ("crm_legacy", "ledger_drop")) -> DataFrame:
    """Preview of removing pipelines: layer tables and control rows with counts; nothing changes.

    The run history is kept and therefore not listed.
    """
    reg = table(spark, base, "table_registry").filter(F.col("source_slug").isin(*slugs))
    pipes = reg.select(*PIPE).distinct()

    def counted(name: str) -> DataFrame:
        c = table(spark, base, name).join(pipes, PIPE, "left_semi").groupBy(*PIPE).agg(F.count(F.lit(1)).alias("rows"))
        return pipes.join(c, PIPE, "left").select(*PIPE, F.lit(name).alias("target"), F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))

    layers = [pipes.select(*PIPE, F.lit(layer).alias("target"), F.lit(None).cast("bigint").alias("rows")) for layer in LAYERS]
    parts = layers + [counted("landed_files"), counted("qbatch_log"), counted("wbatch_log"), counted("table_registry")]
    res = parts[0]
    for p in parts[1:]:
        res = res.unionByName(p)
    return res


def layer_row_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows of the intake and production layers of every registered pipeline."""
    reg = table(spark, base, "table_registry").select(*PIPE, "source_slug")
    intake = table(spark, base, "inbox").groupBy("source_id").agg(F.count(F.lit(1)).alias("intake_n"))
    readings = table(spark, base, "measure_prod").groupBy("source_id").agg(F.count(F.lit(1)).alias("read_n"))
    ledger = table(spark, base, "ledger_prod").groupBy("source_system").agg(F.count(F.lit(1)).alias("ledger_n"))
    j = (
        reg.join(intake, "source_id", "left")
        .join(readings, "source_id", "left")
        .join(ledger, reg["source_slug"] == ledger["source_system"], "left")
    )
    is_read = F.col("table_name") == "readings"
    return j.select(
        *PIPE,
        F.when(is_read, F.coalesce("intake_n", F.lit(0))).cast("bigint").alias("intake"),
        F.when(is_read, F.coalesce("read_n", F.lit(0)))
        .when(F.col("table_name") == "ledger_entries", F.coalesce("ledger_n", F.lit(0)))
        .cast("bigint")
        .alias("production"),
    )


def partition_sizes(spark: SparkSession, base: str) -> DataFrame:
    """Ledger production size per load-date partition, with the partition count."""
    g = table(spark, base, "ledger_prod").groupBy("load_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("batch_id").alias("batches"),
        F.count_if(F.col("restated")).alias("restated_rows"),
    )
    # one row per partition: the count over the grouped result is small
    return g.withColumn("partitions", F.count(F.lit(1)).over(Window.partitionBy()).cast("bigint"))


class SchemaMismatch(ValueError):
    """A production table's columns or types differ from its registered definition."""


def check_schema(df: DataFrame, expected: list[tuple[str, str]]) -> None:
    """Refuse to run when a table's (name, type) list differs from the one derived from the registry."""
    actual = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    if actual != list(expected):
        missing = [c for c in expected if c not in actual]
        extra = [c for c in actual if c not in expected]
        raise SchemaMismatch(f"schema differs from the registry: missing {missing}, unexpected {extra}")


def recent_drift(spark: SparkSession, base: str, now_date=None, days: int = 7, n: int = 5) -> DataFrame:
    """The latest registry column changes of the last ``days`` days, newest first (a top-k report)."""
    import datetime as _dt

    today = now_date or _dt.date(2026, 1, 1)
    changes = schema_changes(table(spark, base, "column_registry"))
    recent = changes.filter(F.col("changed_on") >= F.date_sub(F.lit(today), days))
    return recent.orderBy(F.desc("changed_on"), "source_id", "table_name", "column_order").limit(n)


def partition_bytes(spark: SparkSession, path: str, column: str = "load_date") -> DataFrame:
    """Files and bytes per partition of a partitioned Parquet table, from the files' own metadata."""
    df = spark.read.parquet(path).select(column, "_metadata.file_path", "_metadata.file_size")
    files = df.dropDuplicates(["file_path"])
    return files.groupBy(column).agg(F.count(F.lit(1)).alias("files"), F.sum("file_size").alias("bytes"))


# The input tables by the warehouse layer they stand for.
LAYER_TABLES = (
    ("intake", "inbox"),
    ("landing", "landed_files"),
    ("landing", "file_lines"),
    ("production", "measure_prod"),
    ("production", "ledger_prod"),
    ("control", "table_registry"),
    ("control", "column_registry"),
    ("control", "run_log"),
    ("control", "qbatch_log"),
    ("control", "wbatch_log"),
    ("control", "console_log"),
)


def file_sizes(df: DataFrame) -> DataFrame:
    """One row per data file of a file-source table: path, bytes and rows, from the files' own
    metadata (no data column is read; the per-file counts are combined before any shuffle)."""
    meta = df.select("_metadata.file_path", "_metadata.file_size")
    return meta.groupBy("file_path").agg(F.max("file_size").alias("bytes"), F.count(F.lit(1)).alias("rows"))


def layer_bytes(spark: SparkSession, base: str) -> DataFrame:
    """Files, bytes and rows of every intake, landing, production and control table."""
    parts = [
        file_sizes(table(spark, base, name)).select(F.lit(name).alias("table_name"), "bytes", "rows")
        for _, name in LAYER_TABLES
    ]
    per_table = reduce(DataFrame.unionByName, parts).groupBy("table_name").agg(
        F.count(F.lit(1)).alias("files"), F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows")
    )
    names = spark.createDataFrame(list(LAYER_TABLES), "layer string, table_name string")
    return names.join(per_table, "table_name", "left").select(
        "layer",
        "table_name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("files", "bytes", "rows")],
    )
