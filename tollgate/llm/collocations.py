"""Collocations: phrases of two or three words that occur more often than their parts explain.

Phrases are counted with weighted acyclic automata. Each shard of documents sorts its phrases and builds an
automaton in that order: a phrase shares the states of the beginning it has in common with the one before,
and a finished state that equals an earlier one is replaced by it. The automata are cut into ranges of
phrase beginnings. Those of one range are united, which adds their weights. What is frequent enough is then
composed with itself to look up the counts of the parts of each phrase.
"""

from __future__ import annotations

import pickle
import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollgate.session import stored

#: Words that a shard counts at once. Three numbers of its words always fit into 63 bits.
SHARD_WORDS = 2_000_000
#: Characters of text for each range of phrase beginnings, and bytes that are split into words at once.
RANGE_CHARS, SLICE = 16_000_000, 1 << 22
#: Neighbouring ranges that the phrases with one beginning are dealt over.
DEALT = 8
#: Parts in which the best phrases of a language are looked for.
SALTS = 64
#: The score of a phrase whose parts occur nowhere else.
UNIT = 1_000_000
_BREAK = b"\xff"
_PLAIN = bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz " + _BREAK * 10
)
_ODD, _ODD2, _ODD3 = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93))


def narrow(values: np.ndarray) -> np.ndarray:
    """``values`` in the smallest type that holds them."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


def begins(*columns: np.ndarray) -> np.ndarray:
    """Places where sorted rows differ from the row before."""
    new = np.ones(len(columns[0]), bool)
    if len(new):
        new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return np.flatnonzero(new)


def in_order(names: pa.Array) -> tuple[list[bytes], np.ndarray]:
    """Distinct ``names`` sorted, and the position of each given one among them, counted from 1."""
    order = pc.array_sort_indices(names).to_numpy()
    rank = np.empty(len(names), np.int64)
    rank[order] = np.arange(1, len(names) + 1)
    return names.take(pa.array(order)).to_numpy(zero_copy_only=False).tolist(), rank


def build(words: list[bytes], phrases: np.ndarray, weights: np.ndarray) -> bytes:
    """Automaton of sorted ``phrases`` (rows of three positions in ``words``, counted from 1; 0 for no word)."""
    labels, used = pd.factorize(phrases.ravel(), sort=True)
    shift = 0 if len(used) and used[0] == 0 else 1
    one, two, three = (labels.reshape(phrases.shape) + shift).T
    names = b" ".join(map(words.__getitem__, (used[used > 0] - 1).tolist()))
    # One state per beginning of one word, and one per beginning of two words.
    first, second = begins(one), begins(one, two)
    size = np.diff(second, append=len(one))
    # Endings of a two-word beginning: equal ones become one state.
    mark = (three.astype(np.uint64) * _ODD ^ weights.astype(np.uint64)) * _ODD2
    mark ^= mark >> np.uint64(29)
    sums = np.add.reduceat(mark * _ODD3, second) if len(second) else mark
    state, _ = pd.factorize(sums + size.astype(np.uint64))
    # States are numbered as they appear, so each first one has a new highest number.
    where = np.flatnonzero(np.diff(np.maximum.accumulate(state), prepend=-1))
    inside = np.arange(len(one)) - np.repeat(second, size)
    twin = np.minimum(np.repeat(second[where[state]], size) + inside, max(len(one) - 1, 0))
    differs = (three[twin] != three) | (weights[twin] != weights) | np.repeat(size[where[state]] != size, size)
    alone = np.unique(np.searchsorted(second, np.flatnonzero(differs), "right") - 1)
    where, state = np.append(where, alone), state.copy()
    state[alone] = np.arange(len(where) - len(alone), len(where))
    arcs = np.repeat(second[where] - np.cumsum(size[where]) + size[where], size[where]) + np.arange(size[where].sum())
    parts = (one[first], np.diff(np.searchsorted(second, first), append=len(second)), two[second], state, size[where], three[arcs], weights[arcs])
    plain = pickle.dumps((names, *map(narrow, parts)))
    return len(plain).to_bytes(8) + pa.compress(plain, "zstd", asbytes=True)


def read(automaton: bytes) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Words, phrases and weights of an automaton, as ``build`` takes them."""
    names, one, seconds, two, state, sizes, three, weights = pickle.loads(pa.decompress(automaton[8:], int.from_bytes(automaton[:8]), "zstd"))
    size = sizes[state].astype(np.int64)
    begin = (np.cumsum(sizes, dtype=np.int64) - sizes)[state]
    arcs = np.repeat(begin - np.cumsum(size) + size, size) + np.arange(size.sum())
    columns = (np.repeat(np.repeat(one, seconds), size), np.repeat(two, size), three[arcs])
    return names.split(b" "), np.stack(columns, axis=1).astype(np.int64), weights[arcs].astype(np.int64)


def union(automata: list[bytes]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Words, sorted phrases and summed weights of several automata."""
    parts = [read(a) for a in automata]
    names = pa.array(chain.from_iterable(p[0] for p in parts), pa.large_binary()).dictionary_encode()
    words, rank = in_order(names.dictionary)
    numbers = np.split(rank[names.indices.to_numpy()], np.cumsum([len(p[0]) for p in parts])[:-1])
    phrases = np.concatenate([np.append(0, n)[p] for n, (_, p, _) in zip(numbers, parts)])
    weights = np.concatenate([w for _, _, w in parts])
    del parts, names, numbers
    one, two, three = phrases.T
    base = len(words) + 1
    if base**3 < 2**63:
        keys = (one * base + two) * base + three
        order = np.argsort(keys)
        new = begins(keys[order])
    else:
        order = np.lexsort((three, two, one))
        new = begins(*phrases[order].T)
    return words, phrases[order[new]], np.add.reduceat(weights[order], new)


def counted(text: np.ndarray, base: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct phrases of a text in order, each as one number with its words as digits, and their occurrences."""
    one, two, three = text[:-2], text[1:-1], text[2:]
    pair = one * base + two
    found = []
    for keys in (one[one > 0] * base * base, pair[(one > 0) & (two > 0)] * base, (pair * base + three)[(one > 0) & (two > 0) & (three > 0)]):
        keys.sort()
        new = begins(keys)
        found.append((keys[new], np.diff(new, append=len(keys))))
    keys, weights = (np.concatenate(x) for x in zip(*found))
    # The three lists are sorted already, which a stable sort makes use of.
    order = np.argsort(keys, kind="stable")
    return keys[order], weights[order]


class Shard:
    """Words of some documents as numbers, in the order of the text; 0 ends a piece."""

    def __init__(self, ranges: int):
        self.ranges = ranges
        self.clear()

    def clear(self) -> None:
        self.numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
        self.numbers[_BREAK]
        self.texts: dict[str, list[np.ndarray]] = defaultdict(list)
        self.size = 0

    def add(self, lang: str, words: list[bytes]) -> None:
        # Only distinct words are looked up one by one.
        coded = pa.array(words, pa.binary()).dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False)
        numbers = np.fromiter(map(self.numbers.__getitem__, distinct), np.int64, len(distinct))
        self.texts[lang].append(numbers[coded.indices.to_numpy()])
        self.size += len(words)

    def automata(self, last: bool) -> Iterator[pd.DataFrame]:
        """Automata of all phrases. Unless it is the ``last`` call, phrases that begin with the last two
        words of a language wait for the words after them."""
        words, rank = in_order(pa.array(list(self.numbers)[1:], pa.binary()))
        rank = np.append(0, rank)
        hashes = np.array([0, *map(zlib.crc32, words)], np.uint64)
        waiting = {}
        for lang, parts in self.texts.items():
            text = rank[np.concatenate(parts)]
            if last:
                text = np.append(text, (0, 0))
            else:
                waiting[lang] = [words[i - 1] if i else _BREAK for i in text[-2:].tolist()]
            yield from self._cut(lang, words, hashes, text)
        self.clear()
        for lang, ends in waiting.items():
            self.add(lang, ends)

    def _cut(self, lang: str, words: list[bytes], hashes: np.ndarray, text: np.ndarray) -> Iterator[pd.DataFrame]:
        base = len(words) + 1
        keys, weights = counted(text, base)
        phrases = np.empty((len(keys), 3), np.int32)
        for i in (2, 1, 0):
            rest = keys // base
            phrases[:, i] = keys - rest * base
            keys = rest
        mixed = (hashes * _ODD)[phrases[:, 0]]
        mixed ^= (hashes * _ODD2)[phrases[:, 1]]
        mixed ^= (hashes % np.uint64(DEALT) * _ODD3)[phrases[:, 2]]
        mixed *= _ODD2
        ranges = narrow((mixed >> np.uint64(32)) % np.uint64(self.ranges))
        del keys, rest, mixed
        order = np.argsort(ranges, kind="stable")
        bounds = np.searchsorted(ranges[order], np.arange(self.ranges + 1))
        for i in range(self.ranges):
            rows = order[bounds[i] : bounds[i + 1]]
            if len(rows):
                yield pd.DataFrame({"lang": [lang], "range": [i], "automaton": [build(words, phrases[rows], weights[rows])]})


def sliced(texts: pd.Series) -> Iterator[list[bytes]]:
    """Words of all ``texts``, a bounded number at once, with a break after each piece."""
    text = _BREAK.join([*texts, b""]).translate(_PLAIN)
    begin = 0
    while begin < len(text):
        end = begin + SLICE
        if end < len(text):
            ends = [i for i in (text.find(b" ", end), text.find(_BREAK, end)) if i >= 0]
            end = min(ends, default=len(text))
        words = text[begin:end].replace(_BREAK, b" " + _BREAK + b" ").split()
        yield from (words[i : i + SHARD_WORDS // 4] for i in range(0, len(words), SHARD_WORDS // 4))
        begin = end


def phrase_counts(docs: DataFrame, least: int) -> DataFrame:
    """lang, words (1 to 3), phrase and a (its occurrences) for phrases that occur ``least`` times.

    Rows with words = 0 add up to all words of a language. A null language is ``und``.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    chars = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    ranges = 1 + chars // RANGE_CHARS

    def shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard = Shard(ranges)
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                for words in sliced(texts):
                    if shard.size + len(words) > SHARD_WORDS - 2 * len(shard.texts) - 2:
                        yield from shard.automata(last=False)
                    shard.add(lang, words)
        yield from shard.automata(last=True)

    def united(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        words, phrases, weights = union(list(rows["automaton"]))
        single = phrases[:, 1] == 0
        often = weights >= least
        texts = [" ".join([words[i - 1].decode(errors="replace") for i in p if i]) for p in phrases[often].tolist()]
        sizes = (phrases[often] > 0).sum(axis=1)
        return pd.DataFrame({
            "lang": key[0],
            "words": np.append(sizes, 0),
            "phrase": [*texts, ""],
            "a": np.append(weights[often], weights[single].sum()),
        })

    pieces = texts.mapInPandas(shards, "lang string, range int, automaton binary").repartition(2 * ranges, "lang", "range")
    return pieces.groupBy("lang", "range").applyInPandas(united, "lang string, words int, phrase string, a long")


def scored_cut(cut: int, l: str, r: str) -> Column:
    """A cut after ``cut`` words into parts that occur ``l`` and ``r`` times; its score is exact."""
    a, l, r = (f"cast({x} as decimal(18,0))" for x in ("a", l, r))
    value = F.expr(f"({a} * {a} * {UNIT}) div ({l} * {r})")
    return F.struct(value.alias("score"), F.lit(cut).alias("cut"), F.expr(l).cast("long").alias("l"), F.expr(r).cast("long").alias("r"))


def collocations(docs: DataFrame, least: int = 10, most: int = 2000, covered: float = 0.5) -> DataFrame:
    """The ``most`` best phrases of two or three words in each language of (lang, text).

    A phrase occurs ``least`` times or more. It is cut where its parts explain it best, and its score is
    floor(UNIT a² / (l r)), with a, l and r the occurrences of the phrase and of the parts. A phrase of two
    words goes if one of three words holds it in at least the share ``covered`` of its occurrences.
    Upper case A-Z counts as lower case. Phrases do not reach over ``. , ; : ! ?`` or line ends.
    A null text has no words; a null language is ``und``. Columns: lang, rank, phrase, a, l, r, n (words
    of the language) and score; ties go to the larger a, then to the phrase that sorts first.
    """
    counts = stored(phrase_counts(docs, least))
    single = counts.where("words = 1").select("lang", F.col("phrase").alias("part"), F.col("a").alias("f"))

    def parts(words: int, size: int) -> DataFrame:
        first, last = (F.substring_index("phrase", " ", i).alias(n) for i, n in ((size, "first"), (-size, "last")))
        return counts.where(F.col("words") == words).select("lang", "phrase", "a", first, last)

    left, right = (single.select("lang", F.col("part").alias(c), F.col("f").alias(f)) for c, f in (("first", "l"), ("last", "r")))
    pairs = stored(parts(2, 1).join(left, ["lang", "first"]).join(right, ["lang", "last"]).select("lang", "phrase", "a", "l", "r"))
    left = pairs.select("lang", F.col("phrase").alias("first"), F.col("a").alias("l2"), F.col("l").alias("l1"))
    right = pairs.select("lang", F.col("phrase").alias("last"), F.col("a").alias("r1"), F.col("r").alias("r2"))
    triples = parts(3, 2).join(left, ["lang", "first"]).join(right, ["lang", "last"])

    longer = triples.select("lang", F.explode(F.array("first", "last")).alias("phrase"), F.col("a").alias("within"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("within").alias("within"))
    free = pairs.join(longer, ["lang", "phrase"], "left").where(F.coalesce(F.col("within"), F.lit(0)) < F.col("a") * covered)
    both = free.select("lang", "phrase", "a", scored_cut(1, "l", "r").alias("cut")).union(
        triples.select("lang", "phrase", "a", F.array_min(F.array(scored_cut(1, "l1", "r1"), scored_cut(2, "l2", "r2"))))
    )
    rows = both.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score", F.pmod(F.hash("phrase"), F.lit(SALTS)).alias("salt"))
    best = [F.desc("score"), F.desc("a"), "phrase"]
    # A language may hold most phrases, so its best are first found in parts.
    for keys in (["lang", "salt"], ["lang"]):
        rows = rows.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*best))).where(F.col("rank") <= most)
    n = counts.where("words = 0").groupBy("lang").agg(F.sum("a").alias("n"))
    return rows.join(n, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
