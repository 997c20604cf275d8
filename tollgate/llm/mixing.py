"""Mixing sources to target weights by fitting a subset of documents to each source's budget.

Documents are counted by exact length. A source first repeats as a whole as often as its target
allows. The rest of the target is a subset-sum problem over the length counts: an even share of every
length, then the longest documents that still fit, then a bounded-knapsack dynamic programme for the
last words. Which documents of a length are taken follows a seeded hash.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tollgate.llm.common import without

#: Words that the dynamic programme fits exactly; larger budgets are first brought down to it.
EXACT_WORDS = 1 << 14
#: Hash ranges that a (source, length) group is split into, so that no task ranks a whole group.
RANGES = 4096


def fit_targets(sizes: np.ndarray, weights: np.ndarray, budget: float, max_repeats: float) -> np.ndarray:
    """Share ``budget`` by weight; no target above ``max_repeats`` sizes, the excess shared anew."""
    caps, targets = sizes * float(max_repeats), np.zeros(len(sizes))
    free, left = weights > 0, float(budget)
    while free.any():
        share = left * weights / weights[free].sum()
        over = free & (share > caps)
        if not over.any():
            targets[free] = share[free]
            break
        targets[over] = caps[over]
        left -= caps[over].sum()
        free &= ~over
    return targets


def knapsack(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many items of each length bring the sum closest to ``budget`` from below."""
    taken = np.zeros(len(lengths), np.int64)
    items: list[tuple[int, int]] = []
    reached = np.full(budget + 1, -1, np.int64)  # the item that first reached a sum; -2: the start
    reached[0] = -2
    for i in np.argsort(-lengths, kind="stable"):
        n, part = min(int(counts[i]), budget // int(lengths[i])), 1
        while n > 0 and reached[budget] == -1:
            part = min(part, n)
            weight = part * int(lengths[i])
            if weight <= budget:
                new = np.flatnonzero((reached[:-weight] != -1) & (reached[weight:] == -1)) + weight
                reached[new] = len(items)
            items.append((int(i), part))
            n, part = n - part, part * 2
        if reached[budget] != -1:
            break
    total = int(np.flatnonzero(reached != -1)[-1])
    while total:
        i, part = items[reached[total]]
        taken[i] += part
        total -= part * int(lengths[i])
    return taken


def fit_counts(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """Documents to take of each length so that their words sum up to ``budget`` or just below."""
    total = int((lengths * counts).sum())
    if budget <= 0 or total == 0:
        return np.zeros(len(lengths), np.int64)
    if budget >= total:
        return counts.copy()
    # Half a dynamic programme's words are left open, so that it has room to choose.
    share = max(0.0, (budget - EXACT_WORDS / 2) / total)
    taken = np.floor(counts * share).astype(np.int64)
    left = budget - int((taken * lengths).sum())
    for i in np.argsort(-lengths, kind="stable"):
        if left <= EXACT_WORDS:
            break
        more = min(int(counts[i] - taken[i]), (left - EXACT_WORDS // 2) // int(lengths[i]))
        if more > 0:
            taken[i] += more
            left -= more * int(lengths[i])
    open_ = np.flatnonzero((counts > taken) & (lengths <= left) & (lengths > 0))
    if left and len(open_):
        taken[open_] += knapsack(lengths[open_], (counts - taken)[open_], left)
    return taken


def mix_sources(
    docs: DataFrame,
    size: str,
    source: str = "source",
    order: str = "doc_id",
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 17,
) -> DataFrame:
    """``docs`` with ``source_size``, ``target`` and ``repeats`` (how often the mix takes the row).

    ``size`` names the column of document lengths. Sources in code-point order, null last, get the
    ``weights`` in turn, and together ``share`` of all lengths. No target exceeds ``max_repeats``
    times its source. The same input and seed give the same mix. A null or negative size counts as
    0; rows of size 0 are taken as often as their whole source. Repeated rows are documents of their
    own. Columns of ``docs`` named like a result column are replaced.
    """
    names = ["source_size", "target", "repeats"]
    docs = without(docs, names)
    columns = [F.col(f"`{c}`") for c in docs.columns]
    # A leading 0 or 1 keeps nulls last and the key itself free of nulls.
    name = F.col(f"`{source}`").cast("string")
    key = F.when(name.isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), name))
    hashed = F.xxhash64(F.lit(seed), F.col(f"`{order}`"), key)
    length = F.greatest(F.coalesce(F.col(f"`{size}`").cast("long"), F.lit(0)), F.lit(0))
    rows = docs.select(
        *columns, key.alias("__source"), length.alias("__size"), hashed.alias("__hash")
    ).withColumn("__range", F.pmod("__hash", F.lit(RANGES)))

    ranges = rows.groupBy("__source", "__size", "__range").agg(F.count("*").alias("__n"))
    lengths = rows.groupBy("__source", "__size").agg(F.count("*").alias("__count"))
    sources = lengths.groupBy("__source").agg(F.sum(F.col("__size") * F.col("__count")).alias("__total"))
    cycle = np.array(weights, float)

    def aim(part: pd.DataFrame) -> pd.DataFrame:
        """One row per source: the only place that sees all sources at once."""
        part = part.sort_values("__source", key=lambda s: s.map(lambda x: x.encode())).reset_index(drop=True)
        sizes = part["__total"].to_numpy(np.int64)
        given = cycle[np.arange(len(part)) % len(cycle)]
        part["__target"] = fit_targets(sizes, given, share * float(sizes.sum()), max_repeats)
        return part

    def choose(part: pd.DataFrame) -> pd.DataFrame:
        """The length counts of one source."""
        part = part.sort_values("__size").reset_index(drop=True)
        total, target = int(part["__total"].iloc[0]), float(part["__target"].iloc[0])
        whole = min(max_repeats, int(target // total)) if total else 0
        budget = int(target + 1e-6) - whole * total if whole < max_repeats else 0
        part["__whole"] = whole
        part["__extra"] = fit_counts(part["__size"].to_numpy(), part["__count"].to_numpy(), budget)
        return part

    goals = sources.groupBy().applyInPandas(aim, "__source string, __total long, __target double")
    schema = "__source string, __size long, __count long, __total long, __target double, __whole long, __extra long"
    plan = lengths.join(goals, "__source").groupBy("__source").applyInPandas(choose, schema)
    before = Window.partitionBy("__source", "__size").orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    cut = ranges.join(plan, ["__source", "__size"]).withColumn(
        "__here", F.col("__extra") - F.coalesce(F.sum("__n").over(before), F.lit(0))
    )
    keys = ["__source", "__size", "__range"]
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy("__hash", F.col(f"`{order}`")))
    return (
        rows.join(cut.select(*keys, "__total", "__target", "__whole", "__here"), keys)
        .withColumn("__rank", rank)
        .select(
            *columns,
            F.col("__total").alias("source_size"),
            F.col("__target").alias("target"),
            (F.col("__whole") + (F.col("__rank") <= F.col("__here")).cast("long")).alias("repeats"),
        )
    )
