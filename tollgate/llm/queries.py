"""Queries that apply the text operators to the given tables, each taking (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.llm import (
    collocations,
    exact_dedup,
    line_dedup,
    mixing,
    near_dedup,
    neighbours,
    pieces,
    quality,
    suffix_dedup,
    toxicity,
    url_filter,
    whitening,
)
from tollgate.llm.common import documents, word_count
from tollgate.session import stored

#: Entries of the URL filter: (verdict, host, path).
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
#: Documents that score less are rejected.
QUALITY_THRESHOLD = 0.7
TOXIC_THRESHOLD = 0.5


def fold(folds: int):
    """Fold of a document: the checksum of its id's digits, modulo the number of folds."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Verdict of the URL filter for every page."""
    pages = documents(spark, base, "pages").select("page_id", "url")
    return url_filter.filter_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """Words that a mix of all sources to target weights takes from each document."""
    # The mix reads the sizes several times, the texts only once.
    docs = stored(documents(spark, base).select("doc_id", "source", word_count(F.col("text")).alias("size")))
    mixed = mixing.mix_sources(docs, "size")
    taken = (F.col("repeats") * F.col("size")).alias("taken")
    return mixed.select("doc_id", "size", "source_size", "target", taken, "source")


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Quality of every document; labels of one fold in four are held out."""
    docs = documents(spark, base).select("doc_id", "text")
    model = quality.fit(docs, documents(spark, base, "labels").where(fold(4) != 2))
    scored = docs.select("doc_id", (fold(4) == 2).alias("held_out"), quality.score(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int"))


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document; labels of one fold in five are held out."""
    docs = documents(spark, base).select("doc_id", "text")
    model = toxicity.fit(docs, documents(spark, base, "labels").where(fold(5) != 0))
    scored = docs.select("doc_id", (fold(5) == 0).alias("held_out"), toxicity.score(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_THRESHOLD).cast("int"))


def piece_ids(spark: SparkSession, base: str) -> DataFrame:
    """Piece ids of every document, and whether they decode to its text."""
    docs = documents(spark, base).select("doc_id", "text")
    coded = docs.select("doc_id", pieces.Pieces(spark).encode_checked(F.col("text")).alias("coded"))
    n_ids = F.coalesce(F.size("coded.ids"), F.lit(0)).alias("n_ids")
    return coded.select("doc_id", n_ids, "coded.ids", F.col("coded.exact").alias("round_trip"))


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The five nearest vectors of every 50th vector."""
    vectors = documents(spark, base, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_dedup.near_duplicates(documents(spark, base).select("doc_id", "text"), width=2)


def texts_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """Documents without the passages of lines that an earlier document or line already has."""
    return line_dedup.remove_repeated_chunks(documents(spark, base).select("doc_id", "text"))


def repeated_strings(spark: SparkSession, base: str) -> DataFrame:
    """What documents lose when strings of earlier documents are removed, and a digest of the rest."""
    cut = suffix_dedup.remove_repeated_strings(documents(spark, base).select("doc_id", "text"))
    return cut.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def best_phrases(spark: SparkSession, base: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words in every language."""
    return collocations.collocations(documents(spark, base).select("lang", "text"))


def exact_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents whose texts differ in white space at most, and a digest of every text."""
    digest = F.sha2(exact_dedup.normalised(F.col("text")), 256).alias("text_sha256")
    found = exact_dedup.exact_groups(documents(spark, base).select("doc_id", "text", digest))
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def whitened_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Every embedding on the sixteen leading principal components, whitened."""
    return whitening.whiten(documents(spark, base, "embeddings"), 16, vector="embedding")
