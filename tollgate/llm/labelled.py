"""Bounded samples of labelled documents for training classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_ids(ids: DataFrame, most: int, seed: int) -> DataFrame:
    """At most ``most`` of the distinct ``doc_id``, by a seeded hash."""
    ids = ids.select("doc_id").where("doc_id is not null").distinct()
    return ids.orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id").limit(most)


def known_labels(labels: DataFrame, label: str) -> DataFrame:
    """One row (doc_id, label) per document; where rows disagree, the larger label holds."""
    rows = labels.select("doc_id", F.col(f"`{label}`").cast("int").alias("label"))
    return rows.where("doc_id is not null and label in (0, 1)").groupBy("doc_id").agg(F.max("label").alias("label"))


def with_texts(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """Texts of the ``chosen`` ids, which ``first_ids`` has bounded."""
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
