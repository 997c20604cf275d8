"""Near-duplicate documents by similarity sketches, banding and exact verification.

A sketch has a fixed number of coordinates. In rounds, every shingle of a document is hashed into one
coordinate, and each coordinate keeps the smallest hash of the first round that reached it; after as many
rounds as coordinates, the open ones take the smallest hash of all shingles. Every coordinate is thus
filled, and two sketches agree in about as many of them as their shingle sets overlap. Documents that
agree in a whole band of coordinates are compared on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate.session import stored

#: Bands and coordinates in each: a pair at similarity 0.8 agrees in no band in 3 of a million cases.
BANDS, BAND_ROWS = 42, 6
SKETCH = BANDS * BAND_ROWS
#: Shingles of the documents on each side of a cell in which groups are compared.
CELL_SHINGLES = 250_000

_ODD, _ODD2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _ODD2
    x = (x ^ (x >> np.uint64(29))) * _ODD
    return x ^ (x >> np.uint64(32))


def shingles(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``width`` words; of all words, if there are fewer.

    Letters A to Z are lower-cased, and words end at the space and at the controls from tab to carriage
    return, which is what these two methods of bytes do.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    out = hashes[: len(words) - width + 1]
    for i in range(1, width):
        out = mix(out) + hashes[i : len(words) - width + 1 + i]
    return np.unique(out)


def sketch(elements: np.ndarray, size: int = SKETCH) -> np.ndarray:
    """The sketch of a non-empty set of hashes."""
    full = np.uint64(2**64 - 1)
    out = np.full(size, full)
    at, step = 0, max(1, 2 * size // len(elements))
    while at < size and (out == full).any():
        # Small sets need many rounds, so several are done at once; an earlier round always wins.
        rounds = np.arange(at, min(size, at + step), dtype=np.uint64)[:, None]
        hashed = mix(elements + (rounds + np.uint64(1)) * _ODD)
        place = ((hashed >> np.uint64(32)) * np.uint64(size)) >> np.uint64(32)
        value = (rounds << np.uint64(54)) | (mix(hashed) >> np.uint64(10))
        np.minimum.at(out, place.ravel().astype(np.int64), value.ravel())
        at += step
    for i in np.flatnonzero(out == full).astype(np.uint64):
        out[i] = mix((elements ^ (i + np.uint64(size + 1))) * _ODD).min() >> np.uint64(1)
    return out


def bands(elements: np.ndarray) -> np.ndarray:
    """One hash for each band of the sketch."""
    rows = sketch(elements).reshape(BANDS, BAND_ROWS)
    out = np.arange(BANDS, dtype=np.uint64)
    for i in range(BAND_ROWS):
        out = mix(out * _ODD + rows[:, i])
    return out.view(np.int64)


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether the sets share at least ``percent`` of their union."""
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= percent * (len(a) + len(b) - both)


def row_hash() -> Column:
    """Tells rows of (doc_id, text) apart, also those that share an id."""
    return F.xxhash64(F.col("doc_id").cast("long"), F.col("text"))


def sketched(docs: DataFrame, width: int) -> DataFrame:
    """doc_id, hash of id and text, length, n_shingles, key of the shingle set and its bands, for every row."""

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingles(t, width) for t in batch["text"]]
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"],
                    "row": batch["row"],
                    "length": [len(t or "") for t in batch["text"]],
                    "n_shingles": [len(s) for s in sets],
                    "key": [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
                    "bands": [bands(s) if len(s) else None for s in sets],
                }
            )

    schema = "doc_id long, row long, length long, n_shingles long, key binary, bands array<long>"
    texts = docs.select(F.col("doc_id").cast("long"), "text", row_hash().alias("row"))
    return texts.mapInPandas(measure, schema)


def full_sets(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """key and whole shingle set of the ``wanted`` (key, doc_id) documents."""

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shingles(t, width).tobytes() for t in batch["text"]]
            yield pd.DataFrame({"key": [xxhash.xxh3_128_digest(s) for s in found], "elements": found})

    ids = wanted.select(F.col("doc_id").alias("wanted_id")).distinct()
    texts = docs.select(F.col("doc_id").cast("long"), "text").where("text is not null")
    texts = texts.join(ids, F.col("doc_id").eqNullSafe(F.col("wanted_id")), "left_semi").select("text")
    # Documents may share an id, so the set's key decides.
    found = texts.mapInPandas(measure, "key binary, elements binary")
    return found.join(wanted.select("key"), "key", "left_semi").dropDuplicates(["key"])


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) of keys whose full sets are similar enough."""

    @F.pandas_udf("boolean")
    def check(a: pd.Series, b: pd.Series) -> pd.Series:
        read = [(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)) for x, y in zip(a, b)]
        return pd.Series([similar(x, y, percent) for x, y in read], dtype=bool)

    one = sets.select(F.col("key").alias("a"), F.col("elements").alias("of_a"))
    two = sets.select(F.col("key").alias("b"), F.col("elements").alias("of_b"))
    return pairs.join(one, "a").join(two, "b").where(check("of_a", "of_b")).select("a", "b")


def components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """key and the smallest key reachable over ``links`` (a, b), for each of the ``nodes`` (key)."""
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = stored(nodes.select("key", F.col("key").alias("component")))
    while True:
        # Each node takes the smallest label around it, then that label's own label.
        around = both.join(labels, F.col("b") == F.col("key")).select(F.col("a").alias("key"), "component")
        least = labels.union(around).groupBy("key").agg(F.min("component").alias("via"))
        of_least = labels.select(F.col("key").alias("via"), F.col("component").alias("next"))
        moved = least.join(of_least, "via").join(labels, "key")
        new = stored(moved.select("key", F.least("via", "next").alias("component"), F.col("component").alias("before")))
        labels = new.select("key", "component")
        if new.where("component <> before").isEmpty():
            return labels


def compare_cell(part: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links (a, b) between the left and the right documents of one cell, in different components."""
    left, right = part[part["left"]], part[~part["left"]]
    sets = [np.frombuffer(x, np.uint64) for x in right["elements"]]
    sizes = np.array([len(s) for s in sets], np.int64)
    if not len(left) or not len(right):
        return pd.DataFrame({"a": [], "b": []})
    elements = np.concatenate(sets)
    order = np.argsort(elements, kind="stable")
    elements, owners = elements[order], np.repeat(np.arange(len(sets)), sizes)[order]
    keys, theirs = right["key"].to_numpy(), right["component"].to_numpy()
    out = []
    for key, component, packed in zip(left["key"], left["component"], left["elements"]):
        own = np.frombuffer(packed, np.uint64)
        low, high = np.searchsorted(elements, own, "left"), np.searchsorted(elements, own, "right")
        held = high > low
        low, counts = low[held], (high - low)[held]
        at = np.arange(counts.sum()) + np.repeat(low - np.cumsum(counts) + counts, counts)
        both = np.bincount(owners[at], minlength=len(sets))
        near = np.flatnonzero(100 * both >= percent * (len(own) + sizes - both))
        # One link joins two components, however many of their documents are similar.
        joined = {theirs[i]: keys[i] for i in near if theirs[i] != component}
        out += [(key, other) for other in joined.values()]
    return pd.DataFrame(out, columns=["a", "b"])


def links_between(placed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between members (band, key, n, component) of one band but different components.

    Each band belongs to its largest component. What shares a band with a component is compared with
    it and with each other in cells of bounded size, a row per document and cell, not per pair.
    """
    counted = placed.groupBy("band", "component").agg(F.count("*").alias("n"))
    lead = counted.groupBy("band").agg(
        F.max(F.struct("n", "component")).getField("component").alias("area"), F.count("*").alias("components")
    )
    areas = stored(
        placed.join(lead.where("components > 1").select("band", "area"), "band")
        .select("area", "key", "component", "n").distinct()
        .withColumn("inner", F.col("area") == F.col("component"))
    )
    size = F.sum(F.when(F.col("inner"), F.col("n")).otherwise(0)), F.sum(F.when(F.col("inner"), 0).otherwise(F.col("n")))
    blocks = [F.ceil(x / CELL_SHINGLES).cast("int") for x in size]
    cut = areas.groupBy("area").agg(blocks[0].alias("n_inner"), blocks[1].alias("n_outer"))
    rows = areas.join(cut, "area")
    block = F.pmod(F.xxhash64("key"), F.when(F.col("inner"), F.col("n_inner")).otherwise(F.col("n_outer"))).cast("int")
    rows = rows.withColumn("block", block)
    # A cell pairs outer block i with column j: the inner blocks come first, then the outer ones.
    as_left = F.transform(
        F.sequence(F.lit(0), F.col("n_inner") + F.col("n_outer") - 1),
        lambda j: F.struct(F.col("block").alias("i"), j.alias("j"), F.lit(True).alias("left")),
    )
    as_right = F.transform(
        F.sequence(F.lit(0), F.when(F.col("inner"), F.col("n_outer") - 1).otherwise(F.col("block"))),
        lambda i: F.struct(
            i.alias("i"),
            (F.col("block") + F.when(F.col("inner"), 0).otherwise(F.col("n_inner"))).alias("j"),
            F.lit(False).alias("left"),
        ),
    )
    cells = F.when(F.col("inner"), as_right).otherwise(F.concat(as_left, as_right))
    dealt = rows.join(sets, "key").select("area", "key", "component", "elements", F.explode(cells).alias("cell"))
    return (
        dealt.select("area", "key", "component", "elements", "cell.*")
        .groupBy("area", "i", "j")
        .applyInPandas(lambda part: compare_cell(part, percent), "a binary, b binary")
    )


def linked(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Components of the ``members`` (band, key, n) by links between similar sets.

    A link matters only if it joins two components. First every member of a band is compared with the
    band's smallest key, which makes one component of most groups of copies. Then only members of
    different components in the same band are left to compare.
    """
    nodes = members.select("key").distinct()
    lead = members.groupBy("band").agg(F.min(F.struct("key", "n")).alias("lead"))
    pairs = members.join(lead, "band").select(
        F.col("lead.key").alias("a"), F.col("key").alias("b"), F.col("lead.n").alias("n_a"), F.col("n").alias("n_b")
    )
    fits = 100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")
    first = pairs.where(fits & (F.col("a") != F.col("b"))).select("a", "b").distinct()
    links = stored(confirmed(first, sets, percent))
    labels = components(nodes, links)
    more = stored(links_between(members.join(labels, "key"), sets, percent))
    return labels if more.isEmpty() else components(nodes, links.union(more))


def grouped(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The columns of ``near_duplicates``, and the row's hash, length and component (null without words)."""
    rows = stored(sketched(docs, width))
    # Equal sets are one node from here on, however many documents have them.
    sets = stored(
        rows.where("key is not null").groupBy("key").agg(
            F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands")
        )
    )
    banded = sets.select("key", "n", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("members")).where("members > 1").select("band")
    members = stored(banded.join(shared, "band").select("band", "key", "n"))
    wanted = stored(sets.join(members.select("key").distinct(), "key").select("key", "doc_id"))
    labels = linked(members, stored(full_sets(docs, wanted, width)), percent)

    smallest = labels.join(wanted, "key").groupBy("component").agg(F.min("doc_id").alias("smallest"))
    found = labels.join(smallest, "component").select("key", "component", "smallest")
    own = sets.join(found, "key", "left").select(
        "key", F.coalesce("component", "key").alias("component"), F.coalesce("smallest", "doc_id").alias("component_id")
    )
    component = F.when(F.col("key").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return (
        rows.select("doc_id", "row", "length", "n_shingles", "key").join(own, "key", "left")
        .select("doc_id", "row", "length", "n_shingles", "component", component.alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of ``docs`` (doc_id, text).

    Documents whose sets of ``width``-word shingles share at least ``percent`` of their union are
    linked; component_id is the smallest doc_id reachable over links, and the document with that id is
    kept. A document with fewer words has one shingle, all of its words. One without words or text has
    none, is linked with nothing and kept. Rows with equal ids are treated alike but judged by their own
    text. A null id is never the smallest of a component unless all are null; such a row is kept if its
    component has no other id.
    """
    return grouped(docs, width, percent).select("doc_id", "n_shingles", "component_id", "kept")


def distinct_rows(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``row``, the ``row_hash`` of one row of each group of ``near_duplicates``.

    Of the rows with the smallest id of a group, the one with the longest text stays. Rows that share
    an id, or have none, are judged by their own text. Those without words stay, once per id and text.
    """
    kept = grouped(docs, width, percent).where("kept")
    group = F.struct("component", F.when(F.col("component").isNull(), F.col("row")).alias("row"))
    first = F.min(F.struct((-F.col("length")).alias("length"), "row"))
    return kept.groupBy(group.alias("group")).agg(first.alias("first")).select("first.row")
