"""Table definitions: registered columns, load type and keys.

A table is described once; every job derives its schemas, checks and routing from the description.
Definitions live in two registry tables (one row per registered table, one row per registered
column and schema version). They are small metadata, so they are read into ``TableSpec`` objects on
the driver; the data itself never is.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate.functions.casting import NUMERIC_TOKENS, TOKENS, type_name

# Metadata columns the engine adds to the layer tables; a source column may not use these names.
STAGING_META = (
    ("staging_record_id", "string"),
    ("load_date", "date"),
    ("load_timestamp", "timestamp"),
    ("source_file_id", "string"),
    ("batch_id", "string"),
    ("source_system", "string"),
)
PRODUCTION_META = (
    ("batch_id", "string"),
    ("load_date", "date"),
    ("load_timestamp", "timestamp"),
    ("source_system", "string"),
    ("restated", "boolean"),
)
RESERVED = (
    "staging_record_id",
    "load_date",
    "load_timestamp",
    "source_file_id",
    "batch_id",
    "source_system",
    "restated",
    "nk",
)
LOAD_TYPES = ("INCREMENTAL", "FULL_SNAPSHOT")
# Longest text a registered column may hold, in characters.
TEXT_CAP = 256


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    token: str
    nullable: bool = True
    order: int = 0


@dataclass(frozen=True)
class TableSpec:
    table_name: str
    columns: tuple[ColumnSpec, ...]
    load_type: str = "INCREMENTAL"
    existence_column: str | None = None
    natural_key: tuple[str, ...] = field(default_factory=tuple)
    source_ids: tuple[int, ...] = field(default_factory=tuple)

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> ColumnSpec:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)


class SpecError(ValueError):
    """A table definition breaks a rule that must hold before any load."""


def layer_columns(spec: TableSpec) -> dict[str, list[tuple[str, str]]]:
    """Columns (name, type) of the table's four layer tables.

    Staging and quarantine hold text as received; production and waiting hold typed values, with the key
    hash ``nk`` where the table has a natural key. ``run_id`` names the run that wrote a row.
    """
    text = [(c.name, "string") for c in spec.columns]
    typed = [(c.name, type_name(c.token)) for c in spec.columns] + list(PRODUCTION_META)
    typed += [("nk", "bigint")] if spec.natural_key else []
    run = [("run_id", "string")]
    return {
        "staging": text + list(STAGING_META) + run + [("position", "string"), ("job_id", "string")],
        "quarantine": text + list(STAGING_META) + [("reason", "string"), ("qbatch_id", "string")] + run,
        "production": typed + run,
        "waiting": typed + [("wbatch_id", "string")] + run,
    }


def split_key(text: str | None) -> tuple[str, ...]:
    """Ordered key column names from a comma list."""
    if not text:
        return ()
    return tuple(p.strip() for p in text.split(",") if p.strip())


def current_columns(column_registry: DataFrame) -> DataFrame:
    """Registered columns of the current schema version (no end date)."""
    return column_registry.filter(F.col("effective_to").isNull())


def load_specs(table_registry: DataFrame, column_registry: DataFrame, table_name: str) -> list[TableSpec]:
    """Definitions of one table name, one per distinct definition, each naming its sources."""
    regs = table_registry.filter(F.col("table_name") == table_name).select(
        "source_id", "load_type", "existence_check_column", "natural_key"
    )
    joined = (
        current_columns(column_registry)
        .filter(F.col("table_name") == table_name)
        .select("source_id", "column_name", "target_data_type", "is_nullable", "column_order")
        .join(regs, "source_id", "left")
        .distinct()
        .collect()
    )
    by_source: dict[int, list] = {}
    for r in joined:
        by_source.setdefault(r.source_id, []).append(r)
    reg = {r.source_id: r for r in joined}
    grouped: dict[tuple, list[int]] = {}
    for sid, rows in by_source.items():
        columns = tuple(
            ColumnSpec(r.column_name, r.target_data_type, bool(r.is_nullable), r.column_order)
            for r in sorted(rows, key=lambda r: r.column_order)
        )
        rr = reg.get(sid)
        sig = (
            columns,
            rr.load_type if rr else "INCREMENTAL",
            rr.existence_check_column if rr else None,
            split_key(rr.natural_key) if rr else (),
        )
        grouped.setdefault(sig, []).append(sid)
    return [
        TableSpec(table_name, sig[0], sig[1], sig[2], sig[3], tuple(sorted(sids)))
        for sig, sids in sorted(grouped.items(), key=lambda kv: min(kv[1]))
    ]


def validate(spec: TableSpec) -> list[str]:
    """Problems that stop a table definition from being onboarded (empty when it is fine)."""
    problems: list[str] = []
    if spec.load_type not in LOAD_TYPES:
        problems.append("bad load_type")
    if not spec.columns:
        problems.append("no columns")
    seen: set[str] = set()
    for c in spec.columns:
        if c.name in seen:
            problems.append(f"duplicate column {c.name}")
        seen.add(c.name)
    for c in spec.columns:
        if c.name in RESERVED:
            problems.append(f"reserved column {c.name}")
        if c.token not in TOKENS:
            problems.append(f"unknown type {c.token}")
    keys = list(spec.natural_key) or ([spec.existence_column] if spec.existence_column else [])
    if spec.load_type == "INCREMENTAL" and not keys:
        problems.append("incremental without key")
    for k in keys:
        if k not in seen:
            problems.append(f"key column {k} missing")
        elif spec.column(k).token in NUMERIC_TOKENS:
            problems.append(f"numeric key column {k}")
    if spec.load_type == "FULL_SNAPSHOT" and (spec.natural_key or spec.existence_column):
        problems.append("snapshot with key")
    return problems


def require_valid(spec: TableSpec) -> TableSpec:
    problems = validate(spec)
    if problems:
        raise SpecError(f"{spec.table_name}: " + "; ".join(problems))
    return spec


# Definition of the pushed hourly readings (the push intake's registered columns).
READINGS = TableSpec(
    table_name="readings",
    columns=(
        ColumnSpec("entity_id", "text", False, 1),
        ColumnSpec("window_start", "timestamptz", False, 2),
        ColumnSpec("window_end", "timestamptz", False, 3),
        ColumnSpec("measure", "nonneg_int", False, 4),
        ColumnSpec("unit", "text", False, 5),
        ColumnSpec("confidence", "unit_interval", True, 6),
    ),
    load_type="INCREMENTAL",
    natural_key=("source_id", "entity_id", "window_date", "window_bucket"),
)
