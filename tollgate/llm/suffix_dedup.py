"""Removal of byte strings that an earlier document already has, by sorting suffixes.

Every string of LENGTH bytes has one anchor in it, the place whose next bytes hash lowest. Equal strings
have their anchors at the same offset, so only suffixes that begin at anchors need sorting, about one in
seventeen. A first pass over the hashes leaves out anchors whose leading bytes no other document has.
The others are dealt out by ranges of their leading bytes, with splitters that Spark samples; as equal
strings share these bytes, no border separates them. Each range is sorted locally by eight-byte words,
splitting only groups that are still tied, and strings that meet there are compared in full. Leading
bytes that very many suffixes have would fill a range alone; Spark groups their strings instead.

Texts are read a few megabytes at a time and ranges hold about as much, whatever the size of the table.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate.llm.common import in_parts
from tollgate.session import stored

#: Bytes of a string that is removed when it repeats, and bytes that choose an anchor.
LENGTH, LEAD = 50, 16
_PLACES = LENGTH - LEAD + 1
#: Bytes hashed at once, few enough for a processor's cache; their positions fit into the low bits of a hash.
SLICE = 1 << 16
_LOW = np.uint64((1 << 20) - 1)
_ODD, _ODD2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
#: Width of a padded context: at most _PLACES - 1 bytes before a string, in whole words.
_WIDE = 88
_LAST_ID = 2**63 - 1
#: Bytes of text behind one range of suffixes.
RANGE = 1 << 23
#: Strings that are compared at once, unless more have the same leading bytes.
STRINGS = 1 << 18
#: Leading bytes of about so many suffixes or more are frequent; so many of them are sampled to tell.
FREQUENT, SAMPLED = 50_000, 200


def anchors(text: bytes, ends: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of all strings of a text: hash of the leading bytes, position, and the first and last
    start of the strings that have this anchor. Of joined texts, ``ends`` tells where each one ends."""
    inside = np.ones(max(len(text) - LENGTH + 1, 0), bool)
    if ends is not None:
        across = (ends[:, None] - np.arange(1, LENGTH)).ravel()
        inside[across[(across >= 0) & (across < len(inside))]] = False
    parts = []
    for begin in range(0, len(inside), SLICE):
        data = np.frombuffer(text[begin : begin + SLICE + LENGTH - 1], np.uint8)
        hashed, step = data.astype(np.uint64) + np.uint64(1), 1
        while step < LEAD:
            hashed = (hashed[:-step] ^ (hashed[:-step] >> np.uint64(31))) * _ODD + hashed[step:]
            step *= 2
        hashed = (hashed ^ (hashed >> np.uint64(32))) * _ODD2
        least = (hashed & ~_LOW) | np.arange(len(hashed), dtype=np.uint64)
        step = 1
        while step < _PLACES:
            shift = min(step, _PLACES - step)
            least = np.minimum(least[:-shift], least[shift:])
            step += shift
        start = np.flatnonzero(inside[begin : begin + SLICE])
        if not len(start):
            continue
        at = (least[start] & _LOW).astype(np.int64)
        first = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
        last = np.append(first[1:], len(at)) - 1
        parts.append((hashed[at[first]].view(np.int64), at[first] + begin, start[first] + begin, start[last] + begin))
    if not parts:
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    return tuple(np.concatenate(x) for x in zip(*parts))


def group_rows(words: np.ndarray) -> np.ndarray:
    """Number of each row's group of equal rows, by multikey sorting: a column only splits tied rows."""
    group = np.zeros(len(words), np.int64)
    tied = np.arange(len(words))
    for column in words.T:
        if not len(tied):
            break
        order = np.lexsort((column[tied], group[tied]))
        tied = tied[order]
        key, old = column[tied], group[tied]
        new = np.append(True, (key[1:] != key[:-1]) | (old[1:] != old[:-1]))
        begin = np.flatnonzero(new)
        size = np.diff(begin, append=len(tied))
        # Groups are named by their first member, so names stay distinct between columns.
        group[tied] = np.repeat(tied[begin] + 1, size)
        tied = tied[np.repeat(size > 1, size)]
    return group


def whole(batches: Iterator[pd.DataFrame]) -> pd.DataFrame | None:
    """All rows of a partition."""
    parts = [b for b in batches if len(b)]
    return pd.concat(parts, ignore_index=True) if parts else None


def joined(batches: Iterable[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, bytes, np.ndarray]]:
    """Batches with a ``text`` in small parts: the rows, their joined texts, and where each one ends."""
    for part in in_parts(batches):
        yield part, b"".join(part["text"]), np.cumsum(part["text"].str.len().to_numpy(np.int64))


def mark_leads(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Anchors of each document. state 0: ask whether other documents have the lead; 1: this part has
    it twice; 2: so the anchor is shared, whatever the others have."""
    for docs, text, ends in joined(batches):
        lead, at, _, _ = anchors(text, ends)
        if not len(lead):
            continue
        owner = np.searchsorted(ends, at, "right")
        row, at = docs["row"].to_numpy()[owner], at - np.append(0, ends)[owner]
        order = np.lexsort((row, lead))
        lead, at, row = lead[order], at[order], row[order]
        begin = np.flatnonzero(np.append(True, lead[1:] != lead[:-1]))
        size = np.diff(begin, append=len(lead))
        several = row[begin] != row[begin + size - 1]
        shared = np.repeat(several, size)
        one = begin[several]
        yield pd.DataFrame(
            {
                # Anchors known to be shared go anywhere; one of each lead tells the other parts.
                "lead": np.concatenate([np.where(shared, row ^ at, lead), lead[one]]),
                "row": np.concatenate([row, row[one]]),
                "at": np.concatenate([at, at[one]]).astype(np.int32),
                "state": np.concatenate([np.where(shared, 2, 0), np.ones(len(one), int)]).astype(np.int8),
            }
        )


def shared_leads(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Of one partition of leads, the anchors that another document shares."""
    part = whole(batches)
    if part is None:
        return
    state = part["state"].to_numpy()
    yield part.loc[state == 2, ["row", "at"]]
    part = part[state < 2]
    if not len(part):
        return
    lead, row, at, state = (part[c].to_numpy() for c in ("lead", "row", "at", "state"))
    order = np.argsort(lead, kind="stable")
    lead, row, at, state = lead[order], row[order], at[order], state[order]
    begin = np.flatnonzero(np.append(True, lead[1:] != lead[:-1]))
    several = np.minimum.reduceat(row, begin) != np.maximum.reduceat(row, begin)
    several |= np.maximum.reduceat(state, begin) == 1
    kept = np.repeat(several, np.diff(begin, append=len(lead))) & (state == 0)
    yield pd.DataFrame({"row": row[kept], "at": at[kept]})


def runs(owner: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans in text order as owner, begin and end of the runs that they make."""
    new = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (begin[1:] > end[:-1]))[: len(owner)])
    return owner[new], begin[new], end[np.append(new[1:], len(owner))[: len(new)] - 1]


def read_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bytes around each shared anchor that its strings cover. What a smaller id of the same part has
    too is removed at once, as spans without bytes."""
    for docs, text, ends in joined(b.to_pandas() for b in batches):
        _, at, first, last = anchors(text, ends)
        starts = np.append(0, ends)
        shared = np.concatenate([p.astype(np.int64) + a for p, a in zip(docs["shared"], starts)])
        kept = np.isin(at, shared)
        at, first, end = at[kept], first[kept], last[kept] + LENGTH
        owner = np.searchsorted(ends, at, "right")
        ids, rows = docs["doc_id"].to_numpy()[owner], docs["row"].to_numpy()[owner]
        filled = np.arange(_WIDE) < (end - first)[:, None]
        around = np.lib.stride_tricks.sliding_window_view(np.frombuffer(text + bytes(_WIDE), np.uint8), _WIDE)[first] * filled
        words = np.column_stack([around.view(np.uint64), (at - first).astype(np.uint64), (end - first).astype(np.uint64)])
        # Equal hashes only name candidates, which are compared with the one of the smallest id.
        hashed = np.zeros(len(words), np.uint64)
        for column in words.T:
            hashed = (hashed ^ column ^ (hashed >> np.uint64(29))) * _ODD
        order = np.lexsort((ids, hashed))
        new = np.append(True, hashed[order][1:] != hashed[order][:-1])[: len(order)]
        least = np.empty_like(order)
        least[order] = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
        known = (ids > ids[least]) & (words == words[least]).all(axis=1)
        own, begin, stop = runs(owner[known], first[known], end[known])
        new = ~known
        place, size = starts[owner[new]], (end - first)[new]
        contexts = pa.BinaryArray.from_buffers(
            pa.binary(), len(size), [None, pa.py_buffer(np.append(0, np.cumsum(size)).astype(np.int32)), pa.py_buffer(around[new][filled[new]])]
        )
        none = len(own)
        yield pa.record_batch({
            "doc_id": np.concatenate([docs["doc_id"].to_numpy()[own], ids[new]]),
            "row": np.concatenate([docs["row"].to_numpy()[own], rows[new]]),
            "begin": np.concatenate([begin - starts[own], first[new] - place]).astype(np.int32),
            "end": np.concatenate([stop - starts[own], end[new] - place]).astype(np.int32),
            "before": np.concatenate([np.zeros(none, np.int64), (at - first)[new]]).astype(np.int32),
            "context": pa.concat_arrays([pa.nulls(none, pa.binary()), contexts]),
        })


def repeated_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of one range of suffixes, the spans that a document with a smaller id has too."""
    part = pa.Table.from_batches(batches) if (batches := [b for b in batches if b.num_rows]) else None
    if part is None:
        return
    ids, rows, begins, ends, before = (part[c].to_numpy().astype(np.int64) for c in ("doc_id", "row", "begin", "end", "before"))
    padded = np.zeros((len(ids), _WIDE), np.uint8)
    padded[np.arange(_WIDE) < (ends - begins)[:, None]] = np.frombuffer(b"".join(part["context"].to_pylist()), np.uint8)
    del part, batches
    order = np.argsort(ids, kind="stable")
    ids, rows, begins, ends, before, padded = (x[order] for x in (ids, rows, begins, ends, before, padded))

    def spans(row: np.ndarray, begin: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch({"row": row, "begin": begin.astype(np.int32), "end": end.astype(np.int32)})

    # Equal contexts first: all but those of the smallest id go as a whole.
    shape = before * _WIDE + (ends - begins)
    suffixes = np.lib.stride_tricks.sliding_window_view(padded.ravel(), LEAD)[np.arange(len(ids)) * _WIDE + before]
    leads = suffixes.view(np.uint64)
    context = group_rows(np.column_stack([leads, shape.astype(np.uint64), padded.view(np.uint64)]))
    _, first, group = np.unique(context, return_index=True, return_inverse=True)
    gone = ids > ids[first][group]
    yield spans(rows[gone], begins[gone], ends[gone])
    # What is left can only repeat in part, in another context with the same leading bytes.
    lead = group_rows(leads)
    left = np.flatnonzero(~gone)
    _, back, size = np.unique(lead[left], return_inverse=True, return_counts=True)
    left, back = left[size[back] > 1], back[size[back] > 1]
    if not len(left):
        return
    order = np.argsort(back, kind="stable")
    left, back = left[order], back[order]
    # Suffixes with the same leading bytes stay together.
    new = np.append(True, back[1:] != back[:-1])
    counted = np.cumsum(ends[left] - begins[left] - LENGTH + 1) // STRINGS
    bunch = counted[np.maximum.accumulate(np.where(new, np.arange(len(left)), 0))]
    for some in np.split(left, np.flatnonzero(np.diff(bunch)) + 1):
        n = ends[some] - begins[some] - LENGTH + 1
        owner = np.repeat(some, n)
        shift = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        strings = np.zeros((len(owner), 56), np.uint8)
        strings[:, :LENGTH] = np.lib.stride_tricks.sliding_window_view(padded.ravel(), LENGTH)[owner * _WIDE + shift]
        _, group = np.unique(group_rows(strings.view(np.uint64)), return_inverse=True)
        least = np.full(group.max() + 1, _LAST_ID)
        np.minimum.at(least, group, ids[owner])
        gone = np.flatnonzero(ids[owner] > least[group])
        # Neighbouring strings of one context make one span.
        begin = begins[owner[gone]] + shift[gone]
        own, begin, end = runs(owner[gone], begin, begin + LENGTH)
        yield spans(rows[own], begin, end)


def frequent_spans(contexts: DataFrame) -> DataFrame:
    """Like ``repeated_spans``, for leading bytes that any number of suffixes have."""
    # Of equal contexts, only those of the smallest id are compared string by string.
    firsts = contexts.groupBy("context", "before").agg(F.min("doc_id").alias("first"))
    judged = contexts.join(firsts, ["context", "before"])
    shifts = F.explode(F.sequence(F.lit(0), F.col("end") - F.col("begin") - LENGTH)).alias("shift")
    strings = judged.where("doc_id = first").select("doc_id", "row", "begin", "context", shifts)
    strings = strings.select("doc_id", "row", (F.col("begin") + F.col("shift")).alias("begin"), F.substring("context", F.col("shift") + 1, F.lit(LENGTH)).alias("string"))
    least = strings.groupBy("string").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).where("least < most")
    found = strings.join(least, "string").where("doc_id > least").select("row", "begin", (F.col("begin") + LENGTH).alias("end"))
    return found.union(judged.where("doc_id > first").select("row", "begin", "end"))


def merge_spans(spans: Iterable[int]) -> list[tuple[int, int]]:
    """Maximal runs covered by spans, each given as begin * 2**32 + end."""
    out: list[tuple[int, int]] = []
    for begin, end in sorted(divmod(int(x), 1 << 32) for x in spans):
        if out and begin <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], end))
        else:
            out.append((begin, end))
    return out


def remove_repeated_strings(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, spans (begin, end) and kept (the other bytes) for every row of (doc_id, text).

    Texts are UTF-8 bytes, null an empty text. A byte goes if a string of LENGTH bytes over it also
    starts in a document with a smaller id, whatever that one loses itself. Documents with equal ids
    don't count against each other, and a null id counts as the largest. Shorter texts lose nothing.
    """
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
    ).withColumn("row", F.xxhash64("doc_id", "text"))
    long_ = texts.where(F.length("text") >= LENGTH).withColumn("doc_id", F.coalesce("doc_id", F.lit(_LAST_ID)))
    n_bytes = long_.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = max(n_bytes // RANGE + 1, docs.sparkSession.sparkContext.defaultParallelism)
    leads = long_.select("row", "text").mapInPandas(mark_leads, "lead long, row long, at int, state byte")
    shared = stored(leads.repartition(parts, "lead").mapInPandas(shared_leads, "row long, at int"))
    by_row = shared.groupBy("row").agg(F.collect_list("at").alias("shared"))
    schema = "doc_id long, row long, begin int, end int, before int, context binary"
    contexts = stored(long_.join(by_row, "row").mapInArrow(read_contexts, schema))
    unknown = contexts.where("context is not null").withColumn("lead", F.substring("context", F.col("before") + 1, F.lit(LEAD)))
    share = min(1.0, SAMPLED / FREQUENT)
    counts = unknown.sample(share, seed=1).groupBy("lead").count()
    frequent = F.broadcast(stored(counts.where(F.col("count") >= FREQUENT * share).select("lead")))
    ranges = unknown.join(frequent, "lead", "left_anti").repartitionByRange(parts, "lead")
    spans = ranges.select(*contexts.columns).mapInArrow(repeated_spans, "row long, begin int, end int")
    spans = spans.union(frequent_spans(unknown.join(frequent, "lead", "left_semi"))).union(contexts.where("context is null").select("row", "begin", "end"))
    spans = stored(spans.groupBy("row").agg(F.collect_set(F.shiftleft(F.col("begin").cast("long"), 32) + F.col("end")).alias("spans")))

    @F.pandas_udf("spans array<array<long>>, kept binary")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        out = []
        for text, found in zip(texts, spans):
            gone = merge_spans(found) if found is not None else []
            edges = [0, *(x for run in gone for x in run), len(text)]
            out.append((gone, b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))))
        return pd.DataFrame(out, columns=["spans", "kept"])

    done = texts.join(spans, "row", "left").withColumn("cut", cut("text", "spans"))
    return done.select("doc_id", F.length("text").cast("long").alias("n_bytes"), "cut.spans", "cut.kept")
