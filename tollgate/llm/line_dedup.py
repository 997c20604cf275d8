"""Removal of repeated passages: of over fifty words, or of two lines or more.

A text is cut at line ends and after sentences, so its parts don't depend on what surrounds them. From
each part on, and up to each part, the fewest parts that hold over MIN_WORDS words make a window. Any
repeated run of parts with so many words is the union of such windows, wherever it lies in a text. Runs of
lines with fewer words are the union of pairs of neighbouring lines, which are windows too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate.llm.common import in_parts, without
from tollgate.session import bound_batches, stored

#: A passage of more words than this is removed when it repeats, even if it is a single line.
MIN_WORDS = 50
#: The one character after a part: a line end, or the space after a word and a single closing mark.
BORDER = re.compile(r"[\n ](?:(?<=\n)|(?<=\w[.!?] ))")

_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 2**64)


class Parts(NamedTuple):
    """Parts of a text, where each begins, and the number of its line."""

    texts: list[str]
    begins: np.ndarray
    lines: np.ndarray


def parts(text: str) -> Parts:
    texts = BORDER.split(text)
    begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
    ends_line = [text[i - 1] == "\n" for i in begins[1:-1].tolist()]
    return Parts(texts, begins, np.cumsum([0, *ends_line]))


def powers(factor: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``factor``, modulo 2**64."""
    out = np.full(n, factor, np.uint64)
    out[:1] = 1
    return np.cumprod(out)


def windows(cut: Parts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First part, end and hash of each window. Parts without words neither begin nor end one."""
    coded = [t.encode("utf-8", "replace") for t in cut.texts]
    n_words = np.array([len(t.split()) for t in coded])
    words = np.append(0, np.cumsum(n_words))
    filled = np.flatnonzero(n_words)
    onward = np.searchsorted(words, words[filled] + MIN_WORDS, "right")
    back = np.searchsorted(words, words[filled + 1] - MIN_WORDS, "left") - 1
    # Lines with words, from the first part of each to the end of its last one.
    new = np.flatnonzero(np.append(True, cut.lines[1:] != cut.lines[:-1]))
    end = np.append(new[1:], len(coded))
    held = words[end] > words[new]
    new, end = new[held][:-1], end[held][1:]
    few = words[end] - words[new] <= MIN_WORDS
    begins = np.concatenate([filled[onward < len(words)], back[back >= 0], new[few]])
    ends = np.concatenate([onward[onward < len(words)], filled[back >= 0] + 1, end[few]])
    begins, ends = np.divmod(np.unique(begins * len(words) + ends), len(words))
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, coded), np.uint64, len(coded))
    summed = np.append(np.uint64(0), np.cumsum(hashes * powers(_FACTOR, len(coded))))
    return begins, ends, (summed[ends] - summed[begins]) * powers(_INVERSE, len(coded))[begins]


def without_spans(text: str, spans: np.ndarray) -> tuple[str, int, int]:
    """``text`` without the parts in the (begin, end) ``spans``, and how many lines and runs of parts go."""
    cut = parts(text)
    change = np.zeros(len(cut.texts) + 1, np.int64)
    np.add.at(change, spans[:, 0], 1)
    np.add.at(change, spans[:, 1], -1)
    gone = np.cumsum(change)[:-1] > 0
    out, last = [], None
    for i in np.flatnonzero(~gone).tolist():
        if last is not None:
            out.append(" " if cut.lines[i] == last else "\n")
        out.append(cut.texts[i])
        last = cut.lines[i]
    n_gone = int(cut.lines[-1]) + 1 - len(np.unique(cut.lines[~gone]))
    return "".join(out), n_gone, int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())


def remove_repeated_chunks(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text and others) with the repeated passages cut out of ``text``.

    A passage is a run of whole sentences or lines with over MIN_WORDS words, or of two lines or more;
    blank lines don't count. It goes wherever an equal one comes before, by doc_id (null last), then by
    position, whatever that one loses itself. Shorter single lines stay, however often they occur.

    Adds n_lines, n_removed (lines of which nothing is left) and n_chunks_removed (runs cut out). Rows with
    equal id and text are one document: they lose the same passages. Null texts stay null, and a text
    that goes as a whole is empty. Columns of ``docs`` named like a result column are replaced.
    """
    bound_batches(docs.sparkSession)
    docs = without(docs, ["n_lines", "n_removed", "n_chunks_removed"])
    row = F.xxhash64(F.col("doc_id"), F.col("text"))

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in in_parts(batches):
            found = [windows(parts(text))[2].view(np.int64) for text in batch["text"]]
            if found:
                sizes = [len(x) for x in found]
                number = np.concatenate([np.arange(n, dtype=np.int32) for n in sizes])
                yield pd.DataFrame({"hash": np.concatenate(found), "row": np.repeat(batch["row"].to_numpy(), sizes), "number": number})

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in in_parts(batches):
            found = []
            for doc_id, key, text, wanted in zip(batch["doc_id"], batch["row"], batch["text"], batch["wanted"]):
                cut = parts(text)
                begins, ends, _ = windows(cut)
                for a, b in zip(begins[wanted].tolist(), ends[wanted].tolist()):
                    passage = text[cut.begins[a] : cut.begins[b] - 1].encode("utf-8", "replace")
                    found.append((doc_id, key, a, b, blake2b(passage, digest_size=20).digest()))
            yield pd.DataFrame(found, columns=["doc_id", "row", "begin", "end", "digest"]).astype({"doc_id": "Int64"})

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", row.alias("row")).where("text is not null")
    every = stored(texts.select("row", "text").mapInPandas(find, "hash long, row long, number int"))
    place = F.xxhash64("row", "number")
    several = every.groupBy("hash").agg(F.min(place).alias("one"), F.max(place).alias("other")).where("one <> other")
    # Stored first, so that the join can split what belongs to a very common passage.
    wanted = every.join(stored(several.select("hash")), "hash").groupBy("row").agg(F.collect_set("number").alias("wanted"))
    # Equal hashes only name candidates; long digests of the bytes tell which are equal.
    schema = "doc_id long, row long, begin int, end int, digest binary"
    passages = stored(texts.join(wanted, "row").mapInPandas(read, schema))
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row", "begin", "end")
    firsts = stored(passages.groupBy("digest").agg(F.min(place).alias("first"), F.max(place).alias("final")).where("first <> final"))
    repeated = stored(
        passages.join(firsts, "digest").where(place != F.col("first"))
        .groupBy("doc_id", "row").agg(F.collect_set(F.array("begin", "end")).alias("repeated"))
    )

    # Marked as not deterministic, or a caller's filter on the result would cut every text once more, in further workers.
    @F.pandas_udf("text string, n_lines int, n_removed int, n_chunks_removed int")
    def cut(texts: pd.Series, repeated: pd.Series) -> pd.DataFrame:
        out = []
        for text, spans in zip(texts, repeated):
            left = (text, 0, 0) if spans is None else without_spans(text, np.stack(spans))
            out.append((left[0], 0 if text is None else text.count("\n") + 1, *left[1:]))
        return pd.DataFrame(out, columns=["text", "n_lines", "n_removed", "n_chunks_removed"])

    keyed = docs.withColumn("__row", row).alias("own")
    same = F.col("own.__row").eqNullSafe(F.col("other.row")) & F.col("own.doc_id").eqNullSafe(F.col("other.doc_id"))
    joined = keyed.join(repeated.alias("other"), same, "left").select(*[F.col(f"own.`{c}`") for c in docs.columns], "repeated")
    done = joined.withColumn("__cut", cut.asNondeterministic()("text", "repeated"))
    return done.select(
        *[F.col("__cut.text").alias(c) if c.lower() == "text" else F.col(f"`{c}`") for c in docs.columns],
        "__cut.n_lines",
        "__cut.n_removed",
        "__cut.n_chunks_removed",
    )
