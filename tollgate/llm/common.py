"""Helpers that the text operators share: word splitting, input tables, column names."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A word is a run of characters other than the space and the controls from tab to carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WORD = re.compile(WORD_PATTERN)

#: Characters or bytes of text that a worker reads at once.
READ = 1 << 22


def in_parts(batches: Iterable[pd.DataFrame], most: int = READ) -> Iterator[pd.DataFrame]:
    """Batches with a ``text`` in parts of about ``most``, so that what a worker makes of one stays small."""
    for batch in batches:
        sizes = batch["text"].str.len().to_numpy(np.int64)
        part = (np.cumsum(sizes) - sizes) // most
        borders = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(batch)]
        yield from (batch.iloc[a:b] for a, b in zip(borders, borders[1:]) if a < b)


def word_count(text: Column) -> Column:
    """Number of words in ``text``; 0 for a null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def documents(spark: SparkSession, base: str, name: str = "documents") -> DataFrame:
    """The table ``name`` of the folder ``base``."""
    return spark.read.parquet(f"{base}/{name}.parquet")


def without(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """``df`` without the columns that results named ``names`` would clash with (in any case)."""
    taken = {n.lower() for n in names}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in taken])
