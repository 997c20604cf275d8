"""Routing of good rows against production.

Three policies decide where a validated row goes:

* existence column (``route_existence``): the row is held when its typed key value is already in
  production; ``=`` semantics, so a NULL key never collides and is inserted.
* natural key (``route_natural_key``): the row is held when its composite key already exists,
  compared NULL-safe; collisions are judged against production before the run, so rows sharing a
  key inside one batch are all inserted.
* settled window (``route_settled``): within one batch the latest submission of a key wins and the
  rest are held; a winner goes to production when its slot is free or its day is still open
  (``today``, an upsert), otherwise it is held, even when identical.

Each policy is one hash join against the DISTINCT production keys (partial aggregation map-side,
so production is projected to its keys before it is shuffled) plus one flag column; the caller
splits on the flag instead of scanning twice for semi and anti joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, TimestampNTZType, TimestampType

HIT = "_hit"


# An (instant, 64-bit id) pair packed into one exact decimal(38,0) that orders like the pair:
# microseconds since the epoch times 10^20, plus the id shifted by 2^63 into [0, 1.85 × 10^19).
# Spark's instants lie within ±2.6 × 10^17 microseconds, so every value fits in 38 digits; a NULL
# instant takes a value below all of them, as NULL sorts first in a struct. A grouped maximum of a
# decimal runs as a hash aggregate, a maximum of a struct only as a sort aggregate.
ID_SHIFT = "9223372036854775808"
ID_SPAN = "100000000000000000000"
NULL_MICROS = "-999999999999999999"


def _exact(digits: str) -> Column:
    return F.expr(f"CAST({digits} AS DECIMAL(38,0))")


def pack_instant_id(instant: Column, row_id: Column) -> Column:
    """One decimal ordering like ``struct(instant, row_id)``; see ``unpack_id``."""
    micros = F.coalesce(F.unix_micros(instant.cast("timestamp")).cast("decimal(38,0)"), _exact(NULL_MICROS))
    return micros * _exact(ID_SPAN) + (row_id.cast("decimal(38,0)") + _exact(ID_SHIFT))


def unpack_id(packed: Column) -> Column:
    """The row id of a value made by ``pack_instant_id``."""
    return (F.pmod(packed, _exact(ID_SPAN)) - _exact(ID_SHIFT)).cast("bigint")


def production_keys(production: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct production keys with a hit flag (one row per key)."""
    return production.select(*keys).distinct().withColumn(HIT, F.lit(True))


def _split(joined: DataFrame, reason: str | None) -> DataFrame:
    route = F.when(F.col(HIT).isNotNull(), F.lit("waiting")).otherwise(F.lit("production"))
    if reason:
        route = F.when(F.col(reason).isNotNull(), F.lit("quarantine")).otherwise(route)
    return joined.withColumn("route", route).drop(HIT)


def route_existence(rows: DataFrame, production: DataFrame, column: str, reason: str | None = None) -> DataFrame:
    """Add ``route`` (waiting | production) by an existence column compared with ``=``.

    With ``reason``, rows carrying a reject reason are routed to quarantine in the same pass
    (their typed key is NULL, so they never match).
    """
    keys = production_keys(production.filter(F.col(column).isNotNull()), [column])
    return _split(rows.join(keys, on=column, how="left"), reason)


def route_natural_key(rows: DataFrame, production: DataFrame, keys: Sequence[str], reason: str | None = None) -> DataFrame:
    """Add ``route`` by a composite key compared NULL-safe (a NULL key part does collide).

    With ``reason``, rows carrying a reject reason take no part in the join and go to quarantine.
    """
    pk = production_keys(production, keys)
    pk = pk.select(*[F.col(k).alias(f"_p_{k}") for k in keys], HIT)
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_p_{k}"))
        cond = c if cond is None else cond & c
    if reason:
        cond = cond & F.col(reason).isNull()
    joined = rows.join(pk, on=cond, how="left").drop(*[f"_p_{k}" for k in keys])
    return _split(joined, reason)


def route_settled(
    good: DataFrame,
    production: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    row_id: str,
    day_column: str,
    today,
    eligible=None,
) -> DataFrame:
    """Add ``route`` (production | waiting), ``upsert`` and ``winner`` under the settled-window policy.

    The winner of a key is the row with the largest ``order`` values (then largest ``row_id``).
    Winners are found by a grouped max, combined map-side, so a key holding a large share of the
    rows never lands whole in one task; the result is joined back on the unique ``row_id``.
    Only rows matching ``eligible`` take part; the others keep a NULL route for the caller to set.
    Eligibility is folded into the aggregate (``max`` skips NULLs) rather than a filter, so the
    predicate is evaluated once per row where the rows already are, not pushed below an exchange
    and evaluated again on its other side.
    """
    packable = (
        len(order) == 1
        and isinstance(good.schema[order[0]].dataType, (TimestampType, TimestampNTZType))
        and isinstance(good.schema[row_id].dataType, (IntegerType, LongType))
    )
    if packable:
        ordering = pack_instant_id(F.col(order[0]), F.col(row_id))
    else:
        ordering = F.struct(*[F.col(c) for c in order], F.col(row_id))
    if eligible is not None:
        ordering = F.when(eligible, ordering)
    winners = good.groupBy(*keys).agg(F.max(ordering).alias("_w")).filter(F.col("_w").isNotNull())
    winner_id = unpack_id(F.col("_w")) if packable else F.col(f"_w.{row_id}")
    winners = winners.select(*keys, winner_id.alias("_win"))
    winners = winners.join(production_keys(production, keys), on=list(keys), how="left")
    open_day = F.col(day_column) == F.lit(today)
    winners = winners.select(
        F.col("_win").alias(row_id),
        F.when(F.col(HIT).isNull() | open_day, F.lit("production")).otherwise(F.lit("waiting")).alias("_wroute"),
        (F.col(HIT).isNotNull() & open_day).alias("_upsert"),
    )
    routed = good.join(winners, on=row_id, how="left")
    loser = F.lit("waiting") if eligible is None else F.when(eligible, F.lit("waiting"))
    return routed.withColumns({
        "route": F.coalesce(F.col("_wroute"), loser),
        "upsert": F.coalesce(F.col("_upsert"), F.lit(False)),
        "winner": F.col("_wroute").isNotNull(),
    }).drop("_wroute", "_upsert")


def batch_id_for(run_id, label) -> F.Column:
    """Deterministic batch id from run id and label, so a rerun gives the same ids."""
    run = run_id if isinstance(run_id, F.Column) else F.lit(run_id)
    lab = label if isinstance(label, F.Column) else F.lit(label)
    return F.substring(F.sha2(F.concat_ws("\u001f", run.cast("string"), lab.cast("string")), 256), 1, 32)


def key_hash(keys: Sequence[str]) -> F.Column:
    """64-bit hash of a composite key; NULL parts are hashed as a marker, so NULLs collide."""
    parts = [F.coalesce(F.col(k).cast("string"), F.lit("\u0001")) for k in keys]
    return F.xxhash64(F.concat_ws("\u001f", *parts))
