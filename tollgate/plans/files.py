"""Jobs over landed files: registration, delimiter and header checks, validation, typed projection,
business rules, and the loads that route file rows into production, waiting and quarantine.

Files of one registered table are read together: their data lines are parsed with each file's
own delimiter, mapped by position onto the table's current registered columns (short rows padded
with NULL, extra fields dropped), and validated in one pass.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.clock import LOAD_DATE, NOW, ts_literal
from tollgate.functions.casting import cast_to, valid_as
from tollgate.operators.route import route_existence
from tollgate.operators.validate import reject_reason, typed_columns
from tollgate.session import table
from tollgate.sources import landed
from tollgate.spec import TableSpec, load_specs

# Tokens tried when proposing a column type, narrowest first.
INFERENCE_ORDER = ("boolean", "nonneg_int", "int", "bigint", "unit_interval", "numeric", "date", "timestamptz")
RETENTION_DAYS = 7


def _inputs(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    return table(spark, base, "landed_files"), table(spark, base, "file_lines")


def file_path_parse(spark: SparkSession, base: str) -> DataFrame:
    """Source, table, landing date, name and format of each landed file from its path."""
    return landed.parse_paths(table(spark, base, "landed_files"))


def delimiter_detect(spark: SparkSession, base: str) -> DataFrame:
    """Field delimiter of every landed delimited file, decided from the head of its text."""
    return landed.detect_delimiters(*_inputs(spark, base))


def checked_headers(spark: SparkSession, base: str) -> DataFrame:
    lf, fl = _inputs(spark, base)
    return landed.check_headers(lf, fl, table(spark, base, "column_registry"))


def header_check(spark: SparkSession, base: str) -> DataFrame:
    """Header of each delimited file against the registered columns; a mismatch rejects the file."""
    return checked_headers(spark, base).select("file_id", "header_ok", "message")


def ragged_rows(spark: SparkSession, base: str) -> DataFrame:
    """Data rows whose field count differs from the header width."""
    return landed.ragged(*_inputs(spark, base))


def schema_drift(spark: SparkSession, base: str) -> DataFrame:
    """New, removed and renamed columns of each rejected file header."""
    return landed.schema_drift(checked_headers(spark, base))


def load_verification(spark: SparkSession, base: str) -> DataFrame:
    """Loaded files: recorded row count against the data rows actually in the file."""
    lf, fl = _inputs(spark, base)
    files = lf.filter(F.col("processing_status") == "LOADED").select("file_id", "file_format", "row_count")
    fmt = files.select("file_id", "file_format")
    lines = fl.join(fmt, "file_id")
    nonempty = F.col("line") != ""
    is_data = (
        F.when(F.col("file_format").isin("CSV", "TXT"), nonempty & (F.col("line_no") > 1))
        .when(F.col("file_format") == "JSON", nonempty)
        .when(F.col("file_format") == "XML", F.col("line").startswith("<entry>") | F.col("line").startswith("<row>"))
        .otherwise(F.lit(False))
    )
    counts = lines.groupBy("file_id").agg(F.count_if(is_data).alias("data_rows"))
    j = files.join(counts, "file_id", "left").withColumn("data_rows", F.coalesce("data_rows", F.lit(0)).cast("bigint"))
    verdict = (
        F.when(F.col("data_rows") == 0, F.lit("empty"))
        .when(F.col("row_count").isNull() | (F.col("row_count") != F.col("data_rows")), F.lit("mismatch"))
        .otherwise(F.lit("verified"))
    )
    return j.select("file_id", "file_format", "row_count", "data_rows", verdict.alias("verdict"))


def retention_candidates(spark: SparkSession, base: str, now: datetime = NOW, days: int = RETENTION_DAYS) -> DataFrame:
    """Loaded files older than the retention period; deletion stays with the caller."""
    n = F.lit(ts_literal(now)).cast("timestamp")
    lf = table(spark, base, "landed_files").filter(
        (F.col("processing_status") == "LOADED") & (F.col("processed_timestamp") < n - F.make_dt_interval(days=F.lit(days)))
    )
    secs = (F.unix_micros(n) - F.unix_micros("processed_timestamp")) / 1e6
    return lf.select("file_id", "file_path", "processed_timestamp", F.floor(secs / 86400).cast("int").alias("age_days"))


def infer_types(spark: SparkSession, base: str) -> DataFrame:
    """Narrowest type token that holds for every landed value of each file-table column."""
    lf, fl = _inputs(spark, base)
    rows = landed.data_rows(lf, fl).join(lf.select("file_id", "table_name"), "file_id")
    vals = rows.select("table_name", F.posexplode("fields").alias("pos", "v"), "width").filter(F.col("pos") < F.col("width"))
    holds = [F.bool_and(valid_as(F.col("v"), t)).alias(t) for t in INFERENCE_ORDER]
    nonblank = F.col("v").isNotNull() & (F.trim("v") != "")
    g = vals.groupBy("table_name", (F.col("pos") + 1).alias("ordinal")).agg(F.count_if(nonblank).alias("n_values"), *holds)
    token = F.when(F.coalesce("n_values", F.lit(0)) == 0, F.lit("text"))
    for t in INFERENCE_ORDER:
        token = token.when(F.col(t), F.lit(t))
    token = token.otherwise(F.lit("text"))
    h = landed.headers(lf, fl).join(lf.select("file_id", "table_name"), "file_id")
    heads = h.select("table_name", "file_id", F.posexplode("header").alias("pos", "name"))
    names = heads.groupBy("table_name", (F.col("pos") + 1).alias("ordinal")).agg(F.min_by("name", "file_id").alias("column_name"))
    # a column that no row reaches has no values, and is text
    return names.join(g, ["table_name", "ordinal"], "left").select(
        "table_name", F.col("ordinal").cast("int").alias("ordinal"), "column_name", token.alias("token"),
        F.coalesce("n_values", F.lit(0)).alias("n_values"),
    )


_SPECS: dict[tuple, tuple[tuple, list[TableSpec]]] = {}


def table_specs(spark: SparkSession, base: str, table_name: str) -> list[TableSpec]:
    """Registered definitions of one table, read from the registry once per set of registry reads."""
    reads = (table(spark, base, "table_registry"), table(spark, base, "column_registry"))
    key = (*map(id, reads), table_name)
    hit = _SPECS.get(key)
    if hit is None or any(a is not b for a, b in zip(hit[0], reads)):
        hit = (reads, load_specs(*reads, table_name))
        _SPECS[key] = hit
    return hit[1]


# Memos keyed by the identity of the input reads; each entry keeps those reads alive, so an id
# cannot be reused by another DataFrame while its entry exists.
_CHECKS: dict[tuple, tuple[tuple, tuple[DataFrame, DataFrame, DataFrame]]] = {}


def table_checks(spark: SparkSession, base: str, table_name: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Landed files of one table, the lines of all files, and the header check of its delimited files.

    Built once per set of input reads, so a job that needs the check in several branches (the
    verdict per file and the rows of the passing files) plans one header check, not two.
    """
    lf, fl = _inputs(spark, base)
    registry = table(spark, base, "column_registry")
    reads = (lf, fl, registry)
    key = (*map(id, reads), table_name)
    hit = _CHECKS.get(key)
    if hit is None or any(a is not b for a, b in zip(hit[0], reads)):
        # the header check and the rows join the lines by file, so lines of other tables drop out there
        lf = lf.filter(F.col("table_name") == table_name)
        hit = (reads, (lf, fl, landed.check_headers(lf, fl, registry)))
        _CHECKS[key] = hit
    return hit[1]


def staged_rows(spark: SparkSession, base: str, table_name: str, spec: TableSpec | None = None) -> tuple[TableSpec, DataFrame]:
    """Text rows of one table's delimited files whose header passed, one column per registered column.

    Carries ``file_id``, ``line_no``, ``source_id`` and ``source_system`` (the file's source slug).
    """
    specs = [spec] if spec else table_specs(spark, base, table_name)
    if not specs:
        raise ValueError(f"no registered columns for {table_name}")
    names = specs[0].names
    if any(s.names != names for s in specs):
        raise ValueError(f"{table_name}: sources disagree on the registered columns; load them separately")
    lf, fl, checks = table_checks(spark, base, table_name)
    ok = checks.filter(F.col("header_ok"))
    slugs = table(spark, base, "table_registry").select("source_id", F.col("source_slug").alias("source_system")).distinct()
    heads = ok.select("file_id", "source_id", "delimiter", "header").join(slugs, "source_id", "left")
    rows = landed.data_rows(lf, fl, heads)
    cols = [F.try_element_at("fields", F.lit(i + 1)).alias(n) for i, n in enumerate(names)]
    merged = TableSpec(table_name, specs[0].columns, specs[0].load_type, specs[0].existence_column, specs[0].natural_key)
    return merged, rows.select("file_id", "line_no", "source_id", "source_system", *cols)


def classified_rows(spark: SparkSession, base: str, table_name: str) -> tuple[TableSpec, DataFrame]:
    spec, rows = staged_rows(spark, base, table_name)
    return spec, rows.withColumn("reason", reject_reason(spec.columns))


def reject_reasons_ledger(spark: SparkSession, base: str) -> DataFrame:
    """Single first-match structural reject reason of every ledger data row, NULL when good."""
    _, rows = classified_rows(spark, base, "ledger_entries")
    return rows.select("file_id", "line_no", "reason")


def typed_rows(spark: SparkSession, base: str, table_name: str, load_date: date = LOAD_DATE) -> tuple[TableSpec, DataFrame]:
    """Good rows projected to their registered types with production metadata."""
    spec, rows = classified_rows(spark, base, table_name)
    good = rows.filter(F.col("reason").isNull())
    return spec, good.select(
        "file_id",
        "line_no",
        *typed_columns(spec),
        F.col("file_id").alias("batch_id"),
        F.lit(load_date).alias("load_date"),
        "source_system",
        F.lit(False).alias("restated"),
    )


def typed_ledger_rows(spark: SparkSession, base: str, load_date: date = LOAD_DATE) -> DataFrame:
    """Good ledger data rows projected to their registered types with production metadata."""
    _, rows = typed_rows(spark, base, "ledger_entries", load_date)
    return rows.select(
        "file_id", "line_no", "entry_id", "account_ref", "amount", "entry_date", "status", "qty", "rate", "load_date", "source_system", "restated"
    )


# Business rules on ledger rows: (id, severity, SQL predicate that holds for a passing row).
LEDGER_RULES = (
    ("status_allowed", "HARD", "status IS NULL OR upper(trim(status)) IN ('POSTED', 'PENDING', 'REVERSED', 'VOID')"),
    ("entry_in_span", "HARD", "entry_date BETWEEN DATE'2025-10-01' AND DATE'2025-12-31'"),
    ("amount_range", "SOFT", "amount IS NULL OR abs(amount) <= 5000"),
    ("account_format", "SOFT", "account_ref RLIKE '^AC-[0-9]{5}$'"),
)


def apply_rules(df: DataFrame, rules=LEDGER_RULES) -> DataFrame:
    """Add ``hard_reason`` (``rule:<id>`` of the first failing hard rule) and ``soft_flags``."""
    hard = None
    soft = []
    for rid, severity, predicate in rules:
        fails = ~F.coalesce(F.expr(predicate), F.lit(False))
        if severity == "HARD":
            hard = F.when(fails, F.lit(f"rule:{rid}")) if hard is None else hard.when(fails, F.lit(f"rule:{rid}"))
        else:
            soft.append(F.when(fails, F.lit(rid)))
    return df.withColumn("hard_reason", hard if hard is not None else F.lit(None).cast("string")).withColumn(
        "soft_flags", F.filter(F.array(*soft), lambda x: x.isNotNull()) if soft else F.array().cast("array<string>")
    )


def quality_rules(spark: SparkSession, base: str) -> DataFrame:
    """Hard rules divert a ledger row with reason ``rule:<id>``; soft rules only flag it."""
    rows = typed_ledger_rows(spark, base)
    return apply_rules(rows).select("file_id", "line_no", "hard_reason", "soft_flags")


def standardise_status(spark: SparkSession, base: str) -> DataFrame:
    """Standardised status and derived columns in the production projection of ledger rows."""
    rows = typed_ledger_rows(spark, base)
    return rows.select(
        "file_id",
        "line_no",
        F.upper(F.trim("status")).alias("status_std"),
        (F.col("amount") < 0).alias("is_debit"),
        F.trunc("entry_date", "month").alias("entry_month"),
    )


def ledger_routes(spark: SparkSession, base: str, load_date: date = LOAD_DATE) -> DataFrame:
    """Every ledger data row of the run with ``route``: quarantine, waiting (entry_date already in
    production) or production, decided in one pass. Typed columns are set on good rows; ``staged``
    holds the text of rejected rows as it was received."""
    spec, rows = classified_rows(spark, base, "ledger_entries")
    good_row = F.col("reason").isNull()
    typed = rows.select(
        "file_id",
        "line_no",
        "source_system",
        "reason",
        *[F.when(good_row, cast_to(F.col(c.name), c.token)).alias(c.name) for c in spec.columns],
        F.when(~good_row, F.struct(*[c.name for c in spec.columns])).alias("staged"),
    )
    prod = table(spark, base, "ledger_prod").select("entry_date")
    return route_existence(typed, prod, "entry_date", reason="reason")


def held_ledger_rows(spark: SparkSession, base: str) -> DataFrame:
    return ledger_routes(spark, base).filter(F.col("route") == "waiting")


def existence_collisions_by_value(spark: SparkSession, base: str) -> DataFrame:
    """Held ledger rows grouped into one waiting batch per colliding entry date."""
    held = held_ledger_rows(spark, base)
    return held.groupBy(F.date_format("entry_date", "yyyy-MM-dd").alias("existence_value")).agg(
        F.count(F.lit(1)).alias("row_count")
    )


def stock_snapshot_ingest(spark: SparkSession, base: str, load_date: date = LOAD_DATE) -> DataFrame:
    """Production of the stock counts table after a full-snapshot run starting from empty."""
    _, rows = typed_rows(spark, base, "stock_counts", load_date)
    return rows.select("depot_code", "sku", "on_hand", "counted_at", "load_date")


def json_flatten(spark: SparkSession, base: str) -> DataFrame:
    """Flatten landed JSON-lines ledger files."""
    return landed.json_flatten(*_inputs(spark, base))


def xml_flatten(spark: SparkSession, base: str) -> DataFrame:
    """Flatten landed XML files, entry records only."""
    return landed.xml_flatten(*_inputs(spark, base))
