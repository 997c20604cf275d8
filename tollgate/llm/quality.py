"""Quality classifier by positive-unlabelled learning.

Trusted documents are the positives; the unlabelled documents are a mixture of good and bad ones, whose
good share is the class prior. The model minimises the non-negative unbiased risk: what the positives
say about the bad class is subtracted from the unlabelled loss, and the difference may not fall below
zero, which keeps the model from fitting single unlabelled documents as bad.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate.llm.common import WORD
from tollgate.llm.labelled import first_ids, known_labels, with_texts

#: Most documents of each kind (trusted, unlabelled) that a model is trained on.
SAMPLE = 15_000
N_FEATURES = 128 + 10

_LETTER = np.array([chr(b).isalpha() or b >= 128 for b in range(256)])
_PUNCTUATION = np.array([33 <= b < 127 and not chr(b).isalnum() for b in range(256)])


def features(text: str | None) -> np.ndarray:
    """What a text looks like, whatever its language: byte shares, repetition, word shapes."""
    out = np.zeros(N_FEATURES, np.float32)
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    if not len(data):
        return out
    counts = np.bincount(data, minlength=256)
    out[:128] = np.sqrt(counts[:128] / len(data))
    words = WORD.findall(text)
    n = max(1, len(words))
    upper = counts[65:91].sum()
    doubled = (data[1:] == data[:-1]) & _PUNCTUATION[data[1:]]
    out[128:] = (
        np.sqrt(counts[128:].sum() / len(data)),
        np.sqrt(upper / max(1, counts[_LETTER].sum())),
        np.sqrt(doubled.sum() / len(data)),
        np.sqrt(counts[_PUNCTUATION].sum() / len(data)),
        np.sqrt(sum(a == b for a, b in zip(words, words[1:])) / n),
        len(set(words)) / n,
        np.log1p(n) / 10,
        min(50.0, len(data) / n) / 10,
        np.sqrt(counts[10] / n),
        float(len(words) < 5),
    )
    return out


@dataclass
class Model:
    """One hidden layer over standardised features; the output is the log-odds of a good text."""

    mean: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    bias: np.ndarray

    def inputs(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.mean) / self.scale, -6, 6)

    def scores(self, x: np.ndarray) -> np.ndarray:
        layer = np.maximum(self.inputs(x) @ self.hidden + self.hidden_bias, 0)
        return 1 / (1 + np.exp(-np.clip(layer @ self.out + self.bias[0], -30, 30)))


def softplus(z: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, z)


def train(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 1500, batch: int = 1000, seed: int = 5
) -> Model:
    """Minimise the non-negative unbiased risk with the logistic loss by Adam."""
    rng = np.random.default_rng(seed)
    mean, scale = unlabelled.mean(0), unlabelled.std(0) + 1e-3
    wide = positive.shape[1]
    model = Model(
        mean, scale, rng.normal(0, wide**-0.5, (wide, 24)), np.zeros(24), rng.normal(0, 0.2, 24), np.zeros(1)
    )
    model.bias[0] = np.log(prior / (1 - prior))
    parts = [model.hidden, model.hidden_bias, model.out, model.bias]
    first, second = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    good, mixed = model.inputs(positive), model.inputs(unlabelled)
    for step in range(1, steps + 1):
        p, u = (x[rng.integers(0, len(x), min(batch, len(x)))] for x in (good, mixed))
        x = np.vstack([p, u])
        layer = np.maximum(x @ model.hidden + model.hidden_bias, 0)
        z = layer @ model.out + model.bias[0]
        zp, zu = z[: len(p)], z[len(p) :]
        bad_risk = softplus(zu).mean() - prior * softplus(zp).mean()
        rate = 1 / (1 + np.exp(-z))
        of_bad = np.concatenate([-prior * rate[: len(p)] / len(p), rate[len(p) :] / len(u)])
        if bad_risk >= 0:
            slope = of_bad + np.concatenate([prior * (rate[: len(p)] - 1) / len(p), np.zeros(len(u))])
        else:
            slope = -of_bad  # step back until the bad class's risk is non-negative again
        back = np.outer(slope, model.out) * (layer > 0)
        slopes = [x.T @ back + 1e-4 * model.hidden, back.sum(0), layer.T @ slope, np.array([slope.sum()])]
        speed = 0.01 * (1 - step / (steps + 1)) + 1e-4
        for part, g, m, v in zip(parts, slopes, first, second):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            part -= speed * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return model


def fit(docs: DataFrame, labels: DataFrame, prior: float | None = None, sample: int = SAMPLE, seed: int = 5) -> Model | None:
    """Train on ``docs`` (doc_id, text) and ``labels`` (doc_id, quality).

    Positives: at most ``sample`` documents labelled 1. Unlabelled: at most ``sample`` of all
    documents, whatever their label. The class prior is, unless given, the share of 1 among the
    labels. Without labelled positives there is no model.
    """
    known = known_labels(labels, "quality")
    if prior is None:
        good, total = known.agg(F.coalesce(F.sum("label"), F.lit(0)), F.count("*")).first()
        prior = (good + 1) / (total + 2)
    prior = min(0.98, max(0.02, prior))
    trusted = first_ids(known.where("label = 1"), sample, seed).withColumn("trusted", F.lit(True))
    others = first_ids(docs, sample, seed + 1).withColumn("trusted", F.lit(False))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            vectors = [features(t).tobytes() for t in batch["text"]]
            yield batch[["doc_id", "trusted"]].assign(vector=vectors)

    # Both sides hold one row per id, so at most twice the sample comes back.
    texts = with_texts(docs, trusted.union(others))
    rows = texts.mapInPandas(measure, "doc_id long, trusted boolean, vector binary")
    rows = rows.dropDuplicates(["doc_id", "trusted"]).toPandas().sort_values(["doc_id", "trusted"])
    if not rows["trusted"].any():
        return None
    vectors = np.frombuffer(b"".join(rows["vector"]), np.float32).reshape(len(rows), -1).astype(float)
    is_trusted = rows["trusted"].to_numpy(bool)
    return train(vectors[is_trusted], vectors[~is_trusted], prior, seed=seed)


def score(docs: DataFrame, model: Model | None, text: str = "text") -> Column:
    """Column of scores from 0 to 1 for the texts of ``docs``; higher is better.

    Null counts as an empty text, which gets a score like any other. Without a model all get 0.5.
    """
    if model is None:
        return F.lit(0.5)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found = np.array([features(t) for t in texts], float).reshape(len(texts), N_FEATURES)
            yield pd.Series(shared.value.scores(found))

    return scored(F.col(f"`{text}`"))
