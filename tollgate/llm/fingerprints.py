"""Document fingerprints by locally consistent parsing.

A text is cut into short phrases whose borders depend on a few neighbouring characters only, each
phrase gets a name, and the names are parsed again in the same way until one is left. Borders come from
deterministic coin tossing: a name is labelled by the lowest bit in which it differs from the name before
it, which after four rounds leaves six labels, and phrases begin at local maxima. Equal passages hence
share their inner phrases on every level, wherever they stand. The fingerprint keeps the smallest hashes
of the phrase names.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Phrase hashes that a fingerprint keeps, 8 hexadecimal digits each.
KEPT = 64
#: Levels below this one have phrases of a few characters, which unrelated texts share.
FIRST_LEVEL = 2
#: Characters parsed together, so that the arrays stay in the processor's cache.
BLOCK_CHARS = 60_000

_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD2 = np.uint64(0xD6E8FEB86659FD93)
# Multiplied by this constant, every power of two has another pattern in its top six bits.
_BRUIJN = np.uint64(0x03F79D71B4CB0A89)
_BIT = np.zeros(64, np.uint8)
for _i in range(64):
    _BIT[((0x03F79D71B4CB0A89 << _i) & (2**64 - 1)) >> 58] = _i


def _toss_table(n: int) -> np.ndarray:
    """Label of each (previous, own) pair of labels below ``n``; equal pairs don't occur."""
    own, previous = np.arange(n), np.arange(n)[:, None]
    differ = own ^ previous
    low = np.where(differ > 0, differ & -differ, 1)
    bit = np.log2(low).astype(int)
    return (2 * bit + ((own >> bit) & 1)).astype(np.uint8)


_TOSS = _toss_table(128).ravel()
_POWERS = np.ones(64, np.uint64)
for _i in range(1, 64):
    _POWERS[_i] = np.uint64((int(_POWERS[_i - 1]) * int(_ODD)) % 2**64)


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _ODD2
    return x ^ (x >> np.uint64(29))


def labels(names: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Labels 0 to 13, different for neighbours. ``first``: where texts begin."""
    differ = np.ones(len(names), np.uint64)
    differ[1:] = names[1:] ^ names[:-1]
    differ[first] = 1
    low = differ & (~differ + np.uint64(1))
    bit = np.take(_BIT, ((low * _BRUIJN) >> np.uint64(58)).view(np.int64))
    out = (2 * bit + ((names & low) != 0)).astype(np.uint16)
    pair = out.copy()
    pair[1:] += out[:-1] << 7
    pair[first] = ((out[first] ^ 1) << 7) + out[first]
    return np.take(_TOSS, pair)


def parse(names: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One level: the names of the phrases of each text. ``starts``: where the texts begin."""
    first = np.zeros(len(names), bool)
    first[starts] = True
    # A run of one name becomes a single name, so that neighbours differ.
    new = first.copy()
    new[1:] |= names[1:] != names[:-1]
    at = np.flatnonzero(new)
    runs = np.diff(at, append=len(names)).astype(np.uint64)
    names, first = mix(names[at] * _ODD + runs), first[at]
    same = np.flatnonzero((names[1:] == names[:-1]) & ~first[1:])
    names[same + 1] += _ODD  # only if two hashes collide
    label = labels(names, np.flatnonzero(first))
    begins = first.copy()
    inner = (label[1:-1] > label[:-2]) & (label[1:-1] > label[2:]) & ~first[1:-1] & ~first[2:]
    begins[1:-1] |= inner
    at = np.flatnonzero(begins)
    offset = np.arange(len(names)) - np.repeat(at, np.diff(at, append=len(names)))
    phrases = mix(np.add.reduceat(names * _POWERS[offset & 63], at))
    return phrases, np.flatnonzero(first[at])


def fingerprint_block(texts: list[str]) -> list[str]:
    """Fingerprints of non-empty texts."""
    starts = np.cumsum([0, *map(len, texts[:-1])])
    names = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    owners, hashes, left = [], [], np.arange(len(texts))
    level = 0
    while len(left):
        names, starts = parse(names, starts)
        level += 1
        counts = np.diff(starts, append=len(names))
        if level >= FIRST_LEVEL:
            owners.append(np.repeat(left, counts))
            hashes.append(mix(names + np.uint64(level)) >> np.uint64(32))
        elif (counts == 1).any():
            done = counts == 1
            owners.append(left[done])
            hashes.append(mix(names[starts[done]] + np.uint64(level)) >> np.uint64(32))
        more = counts > 1
        names, left = names[np.repeat(more, counts)], left[more]
        starts = np.cumsum(counts[more]) - counts[more]
    # Owner and hash in one number: sorting gives each text's distinct hashes in order.
    found = np.unique((np.concatenate(owners).astype(np.uint64) << np.uint64(32)) | np.concatenate(hashes))
    owner = (found >> np.uint64(32)).astype(np.int64)
    begins = np.searchsorted(owner, np.arange(len(texts) + 1))
    text = (found & np.uint64(0xFFFFFFFF)).astype(">u4").tobytes().hex()
    return [text[8 * a : 8 * min(a + KEPT, b)] for a, b in zip(begins[:-1].tolist(), begins[1:].tolist())]


def fingerprint_texts(texts: pd.Series | list[str | None]) -> list[str]:
    """Fingerprint of each text; that of a null or empty text is empty."""
    out, block, places, chars = [""] * len(texts), [], [], 0
    for i, text in enumerate(texts):
        if text:
            block.append(text)
            places.append(i)
            chars += len(text)
        if block and (chars >= BLOCK_CHARS or i == len(texts) - 1):
            for place, found in zip(places, fingerprint_block(block)):
                out[place] = found
            block, places, chars = [], [], 0
    return out


def likeness_of(a: str | None, b: str | None) -> float:
    """Estimated share of phrases that two texts have in common, from 0 to 1.

    The smallest hashes of both together are a sample of all phrases of both; of these, the shared
    ones count twice. Two empty texts are alike; a null fingerprint counts as that of an empty text.
    """
    if a == b:
        return 1.0
    one, two = ({x[i : i + 8] for i in range(0, len(x), 8)} for x in (a or "", b or ""))
    sample = sorted(one | two)[:KEPT]
    if not one or not two:
        return 1.0 if one == two else 0.0
    shared = sum(x in one and x in two for x in sample) / len(sample)
    return 2 * shared / (1 + shared)


def fingerprint(text: Column) -> Column:
    """Fingerprint of each whole text: equal texts have equal ones, an empty or null text an empty one."""

    @F.pandas_udf("string")
    def parsed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(fingerprint_texts(texts), dtype=object)

    return parsed(text)


def likeness(a: Column, b: Column) -> Column:
    """Likeness of two fingerprint columns, from 0 to 1."""

    @F.pandas_udf("double")
    def compared(one: pd.Series, two: pd.Series) -> pd.Series:
        return pd.Series([likeness_of(x, y) for x, y in zip(one, two)], dtype=float)

    return compared(a, b)
