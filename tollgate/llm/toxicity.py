"""Toxicity classifier: character n-grams scaled by naive Bayes log-count ratios, linear on top."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate.llm.common import WORD
from tollgate.llm.labelled import first_ids, known_labels, with_texts

SIZES = (4, 5, 6)
#: Most labelled documents of each class that a model is trained on.
SAMPLE = 4_000
#: N-grams that tell the classes apart best and stay in the model.
KEPT = 1_000
#: Documents that must hold an n-gram before its ratio counts.
LEAST_DOCUMENTS = 4
#: Weight of the squared norm in the loss.
DECAY = 1e-4


def grams(text: str | None) -> np.ndarray:
    """Hashes of the distinct n-grams of a lower-cased text; a space may only begin or end one."""
    words = WORD.findall((text or "").lower())
    if not words:
        return np.zeros(0, np.int64)
    line = f" {' '.join(words)} ".encode("utf-32-le", "replace")
    chars = np.frombuffer(line, np.uint32).astype(np.uint64)
    space = chars == 32
    hashed, crossing, out = chars, np.zeros(len(chars), bool), []
    for n in range(2, SIZES[-1] + 1):
        if n > len(chars):
            break
        last = chars[n - 1 :]
        hashed = hashed[: len(last)] * np.uint64(0x9E3779B97F4A7C15) + last
        if n > 2:
            crossing = crossing[: len(last)] | space[n - 2 : n - 2 + len(last)]
        else:
            crossing = crossing[: len(last)]
        if n in SIZES:
            found = (hashed[~crossing] + np.uint64(n)) * np.uint64(0xD6E8FEB86659FD93)
            out.append(found ^ (found >> np.uint64(31)))
    return np.concatenate(out).view(np.int64) if out else np.zeros(0, np.int64)


@dataclass
class Model:
    """Weights of n-gram hashes (sorted) and the bias."""

    grams: np.ndarray
    weights: np.ndarray
    bias: float

    def __post_init__(self):
        # Most n-grams are unknown; a bit for each value of 22 hash bits finds that out cheaply.
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[self.grams & 0x3FFFFF] = True

    def known(self, text: str | None) -> np.ndarray:
        """Positions of the model's n-grams that a text holds."""
        found = grams(text)
        found = np.unique(found[self.maybe[found & 0x3FFFFF]])
        at = np.minimum(np.searchsorted(self.grams, found), max(0, len(self.grams) - 1))
        return at[self.grams[at] == found] if len(self.grams) else at[:0]

    def score(self, text: str | None) -> float:
        z = self.bias + self.weights[self.known(text)].sum()
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def train(rows: np.ndarray, columns: np.ndarray, ratios: np.ndarray, labels: np.ndarray, prior: float) -> tuple[np.ndarray, float]:
    """Logistic regression on ratio-scaled features; classes weigh as in the whole labelled table."""
    weight = np.where(labels == 1, prior / max(1, labels.sum()), (1 - prior) / max(1, (1 - labels).sum()))
    values, n = ratios[columns], len(ratios)
    w, bias = np.full(n, 0.1), np.log(prior / (1 - prior))
    m, v = np.zeros(n + 1), np.zeros(n + 1)
    for step in range(1, 301):
        z = bias + np.bincount(rows, values * w[columns], len(labels))
        slope = weight * (1 / (1 + np.exp(-np.clip(z, -30, 30))) - labels)
        g = np.append(np.bincount(columns, values * slope[rows], n) + DECAY * w, slope.sum())
        m += 0.1 * (g - m)
        v += 0.001 * (g * g - v)
        move = 0.02 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-9)
        w, bias = w - move[:n], bias - move[n]
    return w * ratios, float(bias)


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, kept: int = KEPT, seed: int = 3) -> Model:
    """Train on ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic).

    At most ``sample`` documents of each class take part. If a class has none, the model is the
    share of toxic labels alone.
    """
    spark = docs.sparkSession
    known = known_labels(labels, "toxic")
    toxic, total = known.agg(F.coalesce(F.sum("label"), F.lit(0)), F.count("*")).first()
    prior = (toxic + 1) / (total + 2)
    chosen = [first_ids(known.where(F.col("label") == k), sample, seed).withColumn("label", F.lit(k)) for k in (0, 1)]
    texts = with_texts(docs, chosen[0].union(chosen[1]))
    sizes = {r["label"]: r["n"] for r in texts.groupBy("label").agg(F.count("*").alias("n")).collect()}
    empty = Model(np.zeros(0, np.int64), np.zeros(0), float(np.log(prior / (1 - prior))))
    if len(sizes) < 2:
        return empty

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch[at : at + 500]
                found = {}
                for label in (0, 1):
                    own = [np.unique(grams(t)) for t in part["text"][part["label"] == label]]
                    names, n = np.unique(np.concatenate([*own, np.zeros(0, np.int64)]), return_counts=True)
                    found[label] = pd.Series(n, names)
                yield pd.DataFrame(found).fillna(0).astype("int64").rename_axis("gram").reset_index()[["gram", 0, 1]].set_axis(["gram", "clean", "toxic"], axis=1)

    share = F.col("toxic") / F.lit(sizes[1]) - F.col("clean") / F.lit(sizes[0])
    counted = (
        texts.mapInPandas(count, "gram long, clean long, toxic long")
        .groupBy("gram")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .where(F.col("clean") + F.col("toxic") >= LEAST_DOCUMENTS)
        .orderBy((share * share / (F.col("clean") + F.col("toxic"))).desc(), "gram")
        .limit(kept)
        .toPandas()
        .sort_values("gram")
    )
    if not len(counted):
        return empty
    ratios = np.log((counted["toxic"].to_numpy() + 1) / (sizes[1] + 2)) - np.log((counted["clean"].to_numpy() + 1) / (sizes[0] + 2))
    shared = spark.sparkContext.broadcast(Model(counted["gram"].to_numpy(np.int64), ratios, 0.0))

    def select(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shared.value.known(t).astype(np.int32).tobytes() for t in batch["text"]]
            yield batch[["doc_id", "label"]].assign(known=found)

    rows = texts.mapInPandas(select, "doc_id long, label int, known binary")
    rows = rows.dropDuplicates(["doc_id"]).toPandas().sort_values("doc_id")
    held = [np.frombuffer(x, np.int32) for x in rows["known"]]
    at = np.repeat(np.arange(len(held)), [len(x) for x in held])
    weights, bias = train(at, np.concatenate(held), ratios, rows["label"].to_numpy(float), prior)
    return Model(shared.value.grams, weights, bias)


def score(docs: DataFrame, model: Model, text: str = "text") -> Column:
    """Column of scores from 0 to 1 for the texts of ``docs``; higher is more toxic.

    Whole texts are read. Null counts as an empty text, whose score is the model's bias alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([shared.value.score(t) for t in texts], dtype=float)

    return scored(F.col(f"`{text}`"))
