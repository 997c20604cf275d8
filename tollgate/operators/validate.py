"""Structural validation of staged text rows and their typed projection.

Every row gets at most one reject reason, the first that applies in a fixed order:
``over_length(>256)`` when any registered column is longer than the cap (characters), then
``empty_required:<col>`` for each NOT NULL column in column order, then ``cast:<col>`` for each
typed column in column order. The reason is one CASE column computed in a single pass, so a batch
is read once however many classes there are.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate.functions.casting import cast_to, is_blank, valid_as
from tollgate.spec import TEXT_CAP, PRODUCTION_META, ColumnSpec, TableSpec


def reason_arms(columns: Iterable[ColumnSpec], cap: int = TEXT_CAP) -> list[tuple[Column, str | Column]]:
    """Ordered (predicate, reason) pairs of the reject classes."""
    columns = list(columns)
    arms: list[tuple[Column, str | Column]] = []
    if columns:
        too_long = F.lit(False)
        for c in columns:
            too_long = too_long | F.coalesce(F.char_length(F.col(c.name)) > cap, F.lit(False))
        arms.append((too_long, f"over_length(>{cap})"))
    for c in columns:
        if not c.nullable:
            arms.append((is_blank(F.col(c.name)), f"empty_required:{c.name}"))
    for c in columns:
        if c.token != "text":
            arms.append((~valid_as(F.col(c.name), c.token), f"cast:{c.name}"))
    return arms


def reject_reason(columns: Iterable[ColumnSpec], cap: int = TEXT_CAP, extra: list | None = None) -> Column:
    """One column: the first-match reject reason, NULL for a good row."""
    arms = reason_arms(columns, cap) + list(extra or [])
    expr = None
    for pred, reason in arms:
        lit = reason if isinstance(reason, Column) else F.lit(reason)
        expr = F.when(pred, lit) if expr is None else expr.when(pred, lit)
    return expr if expr is not None else F.lit(None).cast("string")


def classify(df: DataFrame, spec: TableSpec, cap: int = TEXT_CAP) -> DataFrame:
    """Add ``reason`` to staged text rows."""
    return df.withColumn("reason", reject_reason(spec.columns, cap))


def typed_columns(spec: TableSpec) -> list[Column]:
    """Typed projection of the registered columns, in registered order."""
    return [cast_to(F.col(c.name), c.token).alias(c.name) for c in spec.columns]


def production_projection(
    df: DataFrame, spec: TableSpec, keep: Iterable[str] = (), restated: bool = False
) -> DataFrame:
    """Typed registered columns, then the production metadata in its fixed order.

    ``df`` carries the staging metadata (batch_id, load_date, load_timestamp, source_system).
    """
    meta = []
    for name, typ in PRODUCTION_META:
        if name == "restated":
            meta.append(F.lit(restated).alias("restated"))
        elif name in df.columns:
            meta.append(F.col(name).cast(typ).alias(name))
        else:
            meta.append(F.lit(None).cast(typ).alias(name))
    return df.select(*[F.col(k) for k in keep], *typed_columns(spec), *meta)
