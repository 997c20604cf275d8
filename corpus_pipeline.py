"""Corpus preparation from raw documents to piece ids, one stage after another.

Every stage takes (spark, docs, folder of input tables) and returns a DataFrame, which is written and
reread before the next one. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.llm import line_dedup, mixing, near_dedup, pieces, quality
from tollgate.llm.common import documents, word_count
from tollgate.llm.queries import QUALITY_THRESHOLD
from tollgate.session import bound_batches, stored


def good_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    bound_batches(spark)
    model = quality.fit(docs, documents(spark, base, "labels"))
    scored = docs.withColumn("__score", quality.score(docs, model))
    return scored.where(F.col("__score") >= (QUALITY_THRESHOLD if model else 0)).drop("__score")


def new_passages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents without the passages of lines that occur before; one that loses all its words goes."""
    cut = line_dedup.remove_repeated_chunks(docs.withColumn("__worded", word_count(F.col("text")) > 0))
    cut = cut.where(~F.col("__worded") | (word_count(F.col("text")) > 0))
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of near duplicates."""
    kept = near_dedup.distinct_rows(docs.select("doc_id", "text")).withColumnRenamed("row", "__row")
    # Rows with equal id and text are one document.
    found = docs.withColumn("__row", near_dedup.row_hash()).join(kept, "__row", "left_semi")
    return found.dropDuplicates(["__row"]).select(*docs.columns)


def mixed_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The mix of all sources to their target weights: each document as often as the mix takes it."""
    mixed = mixing.mix_sources(docs.withColumn("__words", word_count(F.col("text"))), "__words")
    times = F.explode(F.array_repeat(F.lit(1), F.col("repeats").cast("int"))).alias("__time")
    return mixed.select(*docs.columns, times).drop("__time")


def encoded_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Piece ids of every document, and whether they decode to its text."""
    coded = docs.select("doc_id", "source", pieces.Pieces(spark).encode_checked(F.col("text")).alias("coded"))
    n_ids = F.coalesce(F.size("coded.ids"), F.lit(0)).alias("n_ids")
    return coded.select("doc_id", "source", "coded.ids", n_ids, F.col("coded.exact").alias("round_trip"))


STAGES = [
    ("quality", good_documents),
    ("repeated passages", new_passages),
    ("near duplicates", distinct_documents),
    ("source mix", mixed_documents),
    ("piece ids", encoded_documents),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents of the folder ``base``."""
    docs = documents(spark, base)
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, base))
    return STAGES[-1][1](spark, docs, base)
