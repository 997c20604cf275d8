"""Exact duplicates, collocations and whitening against plain versions, on small rows made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tollgate.llm import collocations, exact_dedup, queries, whitening

DOCS = "doc_id bigint, text string, kept string"


def test_exact_groups_of_odd_rows(spark):
    beginning = "the same beginning " * 20
    rows = [(3, "a b"), (1, "a \t\n b"), (2, "a  b "), (4, None), (5, ""), (6, beginning + "x"), (7, beginning + "y"),
            (8, beginning + "x"), (9, "c d"), (None, "a b"), (10, " \x0b"), (11, " "), (12, "a b"), (13, "x" * 3_000_000), (14, "x" * 3_000_000)]
    got = exact_dedup.exact_groups(spark.createDataFrame([(*r, "clash") for r in rows], DOCS)).collect()
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub("[ \t-\r]+", " ", text or "")].append(doc_id)
    want = {i: (min(x for x in ids if x is not None), len(ids)) for ids in groups.values() for i in ids}
    assert {r.doc_id: (r.keep_id, r.group_size) for r in got} == want
    assert all(r.kept == (r.doc_id == r.keep_id) for r in got)


def test_exact_groups_keep_one_of_repeated_rows(spark):
    rows = [(1, "p", "")] * 3 + [(None, "q", "")] * 2 + [(None, "r", "")]
    got = exact_dedup.exact_groups(spark.createDataFrame(rows, DOCS)).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.kept) for r in got) == {
        (1, 1, 3, True): 1, (1, 1, 3, False): 2, (None, None, 2, True): 1, (None, None, 2, False): 1, (None, None, 1, True): 1,
    }
    assert exact_dedup.exact_groups(spark.createDataFrame([], DOCS)).count() == 0


def test_exact_groups_by_shuffle(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "KEYS_SENT", 0)
    rows = [(i, f"text {i % 7}", "") for i in range(40)] + [(100, "alone", "")]
    got = exact_dedup.exact_groups(spark.createDataFrame(rows, DOCS)).collect()
    assert {r.doc_id for r in got if r.kept} == {*range(7), 100}


def plain_collocations(rows, least, most=2000):
    """(lang, rank, phrase, a, l, r, n, score) by counting every phrase in one dictionary."""
    seen, n = Counter(), Counter()
    for lang, text in rows:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            n[lang or "und"] += len(words)
            seen.update((lang or "und", g) for k in (1, 2, 3) for g in zip(*[words[i:] for i in range(k)]))
    often = {k: a for k, a in seen.items() if len(k[1]) > 1 and a >= least}
    found = defaultdict(list)
    for (lang, words), a in often.items():
        longer = [b for (other, x), b in often.items() if other == lang and len(x) > len(words) and words in (x[:2], x[1:])]
        if 2 * max(longer, default=0) < a:
            cuts = [(seen[lang, words[:k]], seen[lang, words[k:]]) for k in range(1, len(words))]
            score, _, l, r = min((10**6 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
            found[lang].append((-score, -a, " ".join(words).encode(), l, r))
    return [
        (lang, i, p.decode(), -a, l, r, n[lang], -s)
        for lang, x in found.items()
        for i, (s, a, p, l, r) in enumerate(sorted(x)[:most], 1)
    ]


@pytest.mark.parametrize("shard", [2_000_000, 60])
def test_collocations_match_plain_counts(spark, monkeypatch, shard):
    # Small shards also cut texts and pieces in the middle.
    monkeypatch.setattr(collocations, "SHARD_WORDS", shard)
    monkeypatch.setattr(collocations, "SLICE", shard * 3)
    monkeypatch.setattr(collocations, "RANGE_CHARS", 4_000)
    rnd = random.Random(5)
    words = ["Amber", "birch", "cedar", "ÉMBER", "fjord", "the", "the", "of"]
    rows = [(rnd.choice(["en", "de", None]), "".join(rnd.choice(words) + rnd.choice([" ", "  ", "\t", ". ", "\n", " "]) for _ in range(90))) for _ in range(80)]
    rows += [("en", None), ("en", ""), ("fr", " . "), ("en", "one_long_word" * 500), ("de", "again " * 700)]
    df = spark.createDataFrame(rows, "lang string, text string")
    got = [tuple(r) for r in collocations.collocations(df, least=10, most=30).collect()]
    assert sorted(got) == sorted(plain_collocations(rows, 10, 30))
    assert collocations.collocations(df.limit(0)).count() == 0


def test_automata_share_equal_endings_and_add_weights():
    words = [b"a", b"b", b"c", b"d"]
    phrases = np.array([[1, 0, 0], [1, 2, 0], [1, 2, 3], [1, 2, 4], [2, 3, 3], [2, 3, 4], [3, 3, 3], [3, 4, 4]])
    weights = np.array([9, 3, 1, 2, 1, 2, 300, 70_000])
    made = collocations.build(words, phrases, weights)
    names, read, found = collocations.read(made)
    assert names == words and (read == phrases).all() and (found == weights).all()
    other = collocations.build(words, np.array([[1, 2, 3], [4, 4, 4]]), np.array([5, 6]))
    names, read, found = collocations.union([made, other])
    assert dict(zip(map(tuple, read.tolist()), found.tolist())) == {**dict(zip(map(tuple, phrases.tolist()), weights.tolist())), (1, 2, 3): 6, (4, 4, 4): 6}


def test_repeated_words_are_looked_up_once():
    looked_up = []

    class Numbers(dict):
        def __getitem__(self, word):
            looked_up.append(word)
            return self.setdefault(word, len(self))

    shard = collocations.Shard(3)
    shard.numbers = Numbers({b"\xff": 0})
    shard.add("en", [b"to", b"be", b"or", b"to", b"be", b"\xff", b"\xc3\x89", b"\xff"])
    shard.add("en", [b"be", b"\xff"])
    assert [part.tolist() for part in shard.texts["en"]] == [[1, 2, 3, 1, 2, 0, 4, 0], [2, 0]]
    assert looked_up == [b"to", b"be", b"or", b"\xff", b"\xc3\x89", b"be", b"\xff"]


@pytest.mark.parametrize("values", [[5, 4, 3, 2, 1], [3, 3, 3, 1, 1, 0, 0], [2] * 6, [1e-9, 1e-10, 0], [1e20, 1e19, 1e12]])
def test_spectrum_of_known_eigenvalues(values):
    turn, _ = np.linalg.qr(np.random.default_rng(3).standard_normal((len(values),) * 2))
    matrix = turn @ np.diag(np.array(values, float)) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.Spectrum(matrix).leading(4)
    want = [v for v in sorted(values, reverse=True) if v > 0][:4]
    assert np.allclose(found, want, rtol=1e-10, atol=1e-14 * max(values))
    assert np.allclose(vectors.T @ vectors, np.eye(len(want)), atol=1e-13)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-13 * max(values))


def test_whitening_matches_dense_eigenvectors(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.standard_normal((300, 6)) * [9, 5, 4, 2, 1, 0.5]).round(3)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(400, vectors[0].tolist()), (401, vectors[0].tolist())]
    odd = [(500, None), (501, []), (502, [1.0] * 5), (503, [None] + [1.0] * 5), (504, [float("nan")] * 6), (505, [float("inf")] * 6), (506, [1e300] * 6)]
    df = spark.createDataFrame(rows + odd, "vec_id bigint, vector array<double>")
    got = whitening.whiten(df, 4).toPandas().sort_values(["vec_id", "component"], kind="stable")
    x = np.floor(64 * np.array([v for _, v in rows])).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    want = (x - sums / n) @ axes[:, :-5:-1] / np.sqrt(values[:-5:-1])
    assert len(got) == 4 * len(rows) and (got["n"] == n).all()
    assert np.allclose(np.abs(got["whitened"].to_numpy().reshape(-1, 4)), np.abs(want), atol=1e-9)
    assert (got["deviation"].to_numpy().astype(np.int64).reshape(-1, 4)[:, 0] == ((n * x - sums) ** 2).sum(axis=1)).all()
    assert np.allclose(got["explained"][:4], values[:-5:-1] / values.sum()) and got["identity_error"].max() < 1e-10


def test_whitening_without_variance_or_rows(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id bigint, vector array<double>")
    assert whitening.whiten(df).count() == 0
    assert whitening.whiten(df.limit(0)).count() == 0


def test_whitening_of_large_entries_stays_exact(spark):
    rows = [(1, [0.0, 1.0]), (2, [2.0**39, 0.0]), (3, [5.0, 7.0]), (4, [-(2.0**39), 3.0])]
    got = whitening.whiten(spark.createDataFrame(rows, "vec_id bigint, vector array<double>"), 1).collect()
    assert [r.deviation is None for r in sorted(got)] == [False, True, False, True]


def test_queries_over_small_tables(spark, tmp_path):
    rows = [(i, "en", f"fixed phrase {i % 3} here") for i in range(30)]
    spark.createDataFrame(rows, "doc_id bigint, lang string, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, [float(i), i * i / 7]) for i in range(9)], "vec_id bigint, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = queries.exact_duplicates(spark, str(tmp_path))
    assert found.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert found.where("kept").count() == 3 and found.select("text_sha256").distinct().count() == 3
    phrases = [tuple(r) for r in queries.best_phrases(spark, str(tmp_path)).collect()]
    assert sorted(phrases) == sorted(plain_collocations([r[1:] for r in rows], 10))
    assert queries.whitened_vectors(spark, str(tmp_path)).count() == 18
