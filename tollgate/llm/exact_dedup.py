"""Groups of documents with equal text, found by progressive refinement.

Only texts that still share everything known about them are looked at more closely: first their lengths
are counted, then short hashes of the beginnings of texts whose length occurs again, and only what is left
is read in full. Runs of white space count as one space.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate.llm.common import without
from tollgate.session import stored

#: Characters of a text that the second round hashes.
BEGINNING = 200
#: Repeated keys up to which they are sent to the texts; more keys meet the texts in a shuffle, where
#: adaptive execution splits a key that many rows have.
KEYS_SENT = 1_000_000


def normalised(text: Column) -> Column:
    """``text`` with every run of white space as one space; a null is an empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def sent(keys: DataFrame) -> DataFrame:
    """``keys``, written once, and marked for broadcast if they are few."""
    keys = stored(keys)
    return F.broadcast(keys) if keys.count() <= KEYS_SENT else keys


def repeated(rows: DataFrame, *keys: str) -> DataFrame:
    """The keys that more than one row has, with ``again`` = true."""
    found = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return sent(found.select(*keys, F.lit(True).alias("again")))


def exact_groups(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Every row of ``docs`` without its text, with keep_id, group_size and kept.

    Of equal texts, the row with the smallest id stays (``kept``), and the others name it in ``keep_id``.
    A null id counts as the largest. Of rows that also share the smallest id, exactly one stays. Null texts
    are empty texts, and all empty texts are one group. Columns named like the results are left out.
    """
    known = F.struct(*[F.col(f"`{c}`") for c in without(docs, [text, "keep_id", "group_size", "kept"]).columns]).alias("__row")
    whole = normalised(F.col(text))
    beginning = F.xxhash64(F.left("__text", F.lit(BEGINNING)))
    sized = docs.select(known, whole.alias("__text"), F.length(whole).alias("__size"))

    lengths = repeated(sized.select("__size"), "__size")
    begun = sized.select("__size", beginning.alias("__begin")).join(lengths, "__size", "left_semi")
    beginnings = repeated(begun, "__size", "__begin")
    left = sized.withColumn("__begin", beginning).join(beginnings, ["__size", "__begin"], "left")
    # Written once, so that each row keeps its number.
    rows = stored(left.select("__row", F.when(F.col("again"), F.sha2("__text", 256)).alias("__hash"), F.monotonically_increasing_id().alias("__no")))

    ident = F.col(f"__row.`{doc_id}`")
    first = F.min(F.struct(ident.isNull(), ident.alias("id"), F.col("__no").alias("no")))
    groups = rows.where("__hash is not null").groupBy("__hash").agg(F.count(F.lit(1)).alias("n"), first.alias("first")).where("n > 1")
    # A text that no other shares has a key of its own, so that such rows spread over all tasks.
    keyed = rows.withColumn("__hash", F.coalesce("__hash", F.col("__no").cast("string")))
    return keyed.join(sent(groups), "__hash", "left").select(
        "__row.*",
        F.when(F.col("n").isNull(), ident).otherwise(F.col("first.id")).alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("first.no") == F.col("__no"), F.lit(True)).alias("kept"),
    )
