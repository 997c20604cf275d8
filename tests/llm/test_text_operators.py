"""Text operators on small made-up rows: brute force, round trips, odd rows and empty tables."""

import os
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tollgate.llm import fingerprints, line_dedup, mixing, near_dedup, neighbours, pieces, quality, suffix_dedup, toxicity, url_filter
from tollgate.llm.common import in_parts, word_count

DOCS = "doc_id bigint, text string"
WORDS = ["amber", "birch", "cedar", "delta", "ember", "fjord", "grove", "heath", "inlet", "jetty"]


def prose(rnd, n):
    return " ".join(rnd.choice(WORDS) + str(rnd.randrange(90)) for _ in range(n))


def frame(spark, rows, schema=DOCS):
    return spark.createDataFrame(rows, schema)


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


@pytest.mark.parametrize("frequent", [suffix_dedup.FREQUENT, 3])
def test_repeated_strings_match_brute_force(spark, monkeypatch, frequent):
    monkeypatch.setattr(suffix_dedup, "FREQUENT", frequent)
    rnd = random.Random(1)
    shared = [prose(rnd, 14), prose(rnd, 8), "é" * 40, "x" * 300]
    rows = [(i, " ".join(rnd.choice([prose(rnd, 9), rnd.choice(shared)]) for _ in range(6))) for i in range(40)]
    rows += [(50, None), (51, ""), (52, "short"), (53, rows[3][1]), (54, "x" * 49), (55, "x" * 50)]
    seen, want = set(), {}
    for doc_id, text in rows:
        data = (text or "").encode()
        strings = [data[i : i + 50] for i in range(len(data) - 49)]
        gone = {j for i, s in enumerate(strings) if s in seen for j in range(i, i + 50)}
        want[doc_id] = bytes(b for i, b in enumerate(data) if i not in gone)
        seen.update(strings)
    got = by_id(suffix_dedup.remove_repeated_strings(frame(spark, rows)))
    assert {k: bytes(r.kept) for k, r in got.items()} == want
    assert all(r.n_bytes - len(r.kept) == sum(b - a for a, b in r.spans) for r in got.values())


def test_repeated_strings_of_equal_and_null_ids(spark):
    text = "made up for this test, " * 4
    got = suffix_dedup.remove_repeated_strings(frame(spark, [(1, text), (1, text), (None, text)])).collect()
    assert sorted((r.doc_id is None, len(r.kept)) for r in got) == [(False, 92), (False, 92), (True, 0)]


def test_anchors_of_a_text_longer_than_a_slice(monkeypatch):
    text = prose(random.Random(2), 900).encode()
    whole = set(zip(*(x.tolist() for x in suffix_dedup.anchors(text)[:2])))
    monkeypatch.setattr(suffix_dedup, "SLICE", 700)
    assert set(zip(*(x.tolist() for x in suffix_dedup.anchors(text)[:2]))) == whole


def test_texts_are_read_in_bounded_parts():
    rnd = random.Random(5)
    texts = [prose(rnd, 60).encode() for _ in range(100)]
    docs = pd.DataFrame({"row": range(100), "text": texts})
    parts = list(in_parts([docs], 5000))
    assert pd.concat(parts).equals(docs)
    assert max(p["text"].str.len().sum() for p in parts) < 5000 + max(map(len, texts))
    leads = pd.concat(suffix_dedup.mark_leads(iter(parts)))
    found = {(r.row, r.at) for r in leads[leads["state"] != 1].itertuples()}
    assert found == {(i, at) for i, t in enumerate(texts) for at in suffix_dedup.anchors(t)[1].tolist()}


def test_quality_model_tells_shouting_from_prose(spark):
    rnd = random.Random(3)
    good = [prose(rnd, 60) for _ in range(300)]
    bad = [prose(rnd, 60).upper().replace(" ", "!! ") for _ in range(100)]
    texts = good + bad
    docs = frame(spark, [*enumerate(texts), (900, None), (901, "")])
    labels = frame(spark, [(i, int(i < 300)) for i in range(0, 400, 2)] + [(None, 1), (0, None), (0, 1)], "doc_id bigint, quality int")
    got = by_id(docs.select("doc_id", quality.score(docs, quality.fit(docs, labels)).alias("score")))
    held_out = [(got[i].score >= 0.7) == (i < 300) for i in range(1, 400, 2)]
    assert np.mean(held_out) > 0.95
    assert got[900].score == got[901].score and 0 <= got[900].score <= 1
    none = quality.fit(docs, labels.limit(0))
    assert none is None and docs.select(quality.score(docs, none).alias("s")).first().s == 0.5


def test_toxicity_model_finds_words_it_has_learnt(spark):
    rnd = random.Random(4)
    texts = [prose(rnd, 40) + (" you Zorblat " if i % 4 == 0 else " ") + prose(rnd, 40) for i in range(400)]
    docs = frame(spark, [*enumerate(texts), (900, None), (901, "")])
    labels = frame(spark, [(i, int(i % 4 == 0)) for i in range(300)] + [(None, 1)], "doc_id bigint, toxic int")
    model = toxicity.fit(docs, labels)
    got = by_id(docs.select("doc_id", toxicity.score(docs, model).alias("score")))
    assert [got[i].score >= 0.5 for i in range(300, 400)] == [i % 4 == 0 for i in range(300, 400)]
    assert got[900].score == got[901].score < 0.5
    assert 0 < toxicity.fit(docs, labels.limit(0)).score("anything") < 1


def test_mix_meets_targets_exactly(spark):
    rnd = random.Random(5)
    rows = [(i, rnd.choice(["a", "b", "B", None]), rnd.randrange(1, 60), "kept") for i in range(900)]
    rows += [(1000, "tiny", 1, "kept"), (1001, "a", 0, "kept"), (None, "a", 5, "kept"), (1002, "a", None, "kept")]
    docs = frame(spark, rows, "doc_id bigint, source string, n int, Target string")
    mixed = mixing.mix_sources(docs, "n")
    assert mixed.columns == ["doc_id", "source", "n", "source_size", "target", "repeats"]
    got = mixed.collect()
    assert len(got) == len(rows) and sorted(map(str, got)) == sorted(map(str, mixing.mix_sources(docs, "n").collect()))
    taken, target = {}, {}
    for r in got:
        taken[r.source] = taken.get(r.source, 0) + r.repeats * (r.n or 0)
        target[r.source] = r.target
        assert r.repeats <= 3
    assert all(0 <= target[s] - taken[s] < 1 for s in taken)
    assert target["tiny"] == 3 or taken["tiny"] <= 3
    assert abs(sum(target.values()) - sum(r[2] or 0 for r in rows)) < 1e-6
    assert mixing.mix_sources(docs.limit(0), "n").count() == 0


def test_knapsack_reaches_every_possible_sum():
    lengths, counts = np.array([3, 5, 11]), np.array([4, 2, 1])
    sums = {3 * a + 5 * b + 11 * c for a in range(5) for b in range(3) for c in range(2)}
    for budget in range(34):
        taken = mixing.knapsack(lengths, counts, budget)
        assert (taken <= counts).all() and (taken * lengths).sum() == max(s for s in sums if s <= budget)


def test_word_count(spark):
    texts = frame(spark, [(1, " a\tb\u00a0c \n"), (2, ""), (3, None)])
    assert [r.n for r in texts.orderBy("doc_id").select(word_count(F.col("text")).alias("n")).collect()] == [2, 0, 0]


def test_repeated_passages(spark):
    rnd = random.Random(6)
    passage = [prose(rnd, 9) for _ in range(30)]
    own = [[prose(rnd, 9) for _ in range(7)] for _ in range(3)]
    first, second = "\n".join(own[0] + passage), "\n".join(own[1] + passage + own[2])
    docs = frame(spark, [(1, first, 9), (2, second, 9), (3, None, 9), (4, "", 9), (5, passage[0], 9), (2, second, 9)], f"{DOCS}, N_lines int")
    rows = line_dedup.remove_repeated_chunks(docs).collect()
    got = {r.doc_id: r for r in rows}
    assert len(rows) == 6 and got[1].text == first and got[3].text is None and got[4].text == "" and got[5].text == passage[0]
    left = got[2].text.split("\n")
    assert set(own[1] + own[2]) <= set(left) and got[2].n_removed >= 15 and got[2].n_lines == 44
    assert line_dedup.remove_repeated_chunks(docs.limit(0)).count() == 0


def test_short_repeated_passages_in_any_surroundings(spark):
    rnd = random.Random(21)
    rows, want = [], {}
    for n_lines, n_words in [(2, 9), (3, 9), (4, 9), (5, 9), (2, 40), (1, 51), (1, 300)] * 6:
        passage = [prose(rnd, n_words) for _ in range(n_lines)]
        for _ in range(2):
            before, after = ([prose(rnd, rnd.randrange(1, 70)) for _ in range(rnd.randrange(4))] for _ in range(2))
            rows.append((len(rows), "\n".join(before + passage + after)))
        want[len(rows) - 2], want[len(rows) - 1] = rows[-2][1], "\n".join(before + after)
    assert {i: r.text for i, r in by_id(line_dedup.remove_repeated_chunks(frame(spark, rows))).items()} == want


def test_repeated_sentences_and_lines_that_stay(spark):
    rnd = random.Random(22)
    a, b, c, d, e, f = (prose(rnd, 26) + "." for _ in range(6))
    rows = [(1, f"{a} {b} {c}\n{d}"), (2, f"{e} {b} {c} {f}"), (3, f"{f}\n{c}\n{d} {e}"), (4, f"{a}\n\n{f}"), (5, f"{a}\n\n{e}"), (6, "x\n\ny"), (None, "x\n\ny\nz")]
    want = {1: rows[0][1], 2: f"{e} {f}", 3: f"{f}\n{e}", 4: rows[3][1], 5: rows[4][1], 6: "x\n\ny", None: "z"}
    got = by_id(line_dedup.remove_repeated_chunks(frame(spark, rows)))
    assert {i: r.text for i, r in got.items()} == want
    assert [(got[i].n_lines, got[i].n_removed, got[i].n_chunks_removed) for i in (1, 2, 3, None)] == [(2, 0, 0), (1, 0, 1), (3, 1, 1), (4, 3, 1)]


def test_near_duplicates_match_brute_force(spark):
    rnd = random.Random(7)
    base = [prose(rnd, 70).split() for _ in range(12)]
    rows = []
    for i in range(120):
        words = list(rnd.choice(base))
        for _ in range(rnd.randrange(9)):
            words[rnd.randrange(len(words))] = "edit" + str(rnd.randrange(99))
        rows.append((i, " ".join(words)))
    rows += [(200, None), (201, " \n"), (202, "one"), (203, "ONE"), (204, "one two")]
    sets = {}
    for i, text in rows:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[j : j + 2]) for j in range(max(1, len(words) - 1))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[a]] == group[a] for a in group):
            break
    got = by_id(near_dedup.near_duplicates(frame(spark, rows), width=2))
    assert {i: r.component_id for i, r in got.items()} == group
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(s) for i, s in sets.items()}
    assert all(r.kept == (i == group[i]) for i, r in got.items())
    assert near_dedup.near_duplicates(frame(spark, []), width=2).count() == 0


def test_near_duplicates_that_share_an_id_or_have_none(spark):
    import corpus_pipeline

    rnd = random.Random(23)
    a, b, c, d, e = (prose(rnd, 80) for _ in range(5))
    rows = [(1, a), (2, a + " end"), (2, b), (3, c), (3, d), (3, d + " end"), (3, c), (None, a), (None, e), (None, e), (None, e + " end"), (None, b[:90]), (4, ""), (4, "")]
    got = corpus_pipeline.distinct_documents(spark, frame(spark, rows), "").collect()
    want = [(1, a), (2, b), (3, c), (3, d + " end"), (None, e + " end"), (None, b[:90]), (4, "")]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))


def test_url_verdicts(spark):
    rules = [("allow", "org", "/"), ("block", "a.org", "/x/"), ("block", "a.org", "/y/1"), ("allow", "b.a.org", "/x/ok"), ("allow", "org", "/z"), ("block", "org", "/z")]
    urls = {
        "http://A.org/x/1?q#f": ("a.org/x/", "block"), "https://s.a.org/x": ("org/", "allow"), "x://a.org/y/123": ("a.org/y/1", "block"),
        "http://b.a.org/x/okay": ("b.a.org/x/ok", "allow"), "http://ba.org/x/": ("org/", "allow"), "http://a.org": (None, "deny"),
        "http://n.org/zoo": ("org/z", "block"), "no address": (None, "deny"), None: (None, "deny"), "": (None, "deny"),
    }
    pages = frame(spark, [(u, "clash") for u in urls], "url string, Verdict string")
    got = url_filter.filter_urls(pages, rules, default="deny")
    assert got.columns == ["url", "host", "path", "rule", "verdict"]
    assert {r.url: (r.rule, r.verdict) for r in got.collect()} == urls


def test_nearest_vectors(spark):
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(1500, 24))
    vectors[100:400] = vectors[100]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(9001, None), (9002, [0.0] * 24), (9003, [float("nan")] * 24), (9004, [None] * 24), (None, rows[0][1]), rows[7]]
    table = frame(spark, rows + odd, "vec_id bigint, vector array<double>")
    got = {}
    for r in neighbours.nearest(table, table.where("vec_id % 50 = 0"), shard_rows=400).collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    found = 0
    for i in range(0, 1500, 50):
        likeness = (unit @ unit[i]).round(12)
        likeness[i] = -2
        best = np.lexsort((np.arange(1500), -likeness))[:5]
        found += len({v for v, _ in got[i].values()} & set(best.tolist()))
    assert len(got) == 30 and found >= 0.95 * 150
    assert [got[150][k][0] for k in range(1, 6)] == [100, 101, 102, 103, 104]
    assert neighbours.nearest(table.limit(0), table.limit(0)).count() == 0


def test_fingerprints_share_inner_phrases(spark):
    rnd = random.Random(9)
    a, b = prose(rnd, 400), prose(rnd, 400)
    one, moved, half, other, empty, null, same = fingerprints.fingerprint_texts([a, "some words before " + a, a[: len(a) // 2] + b[: len(b) // 2], b, "", None, a])
    near = fingerprints.likeness_of
    assert one == same and empty == null == "" and near(one, moved) > 0.9
    assert 0.3 < near(one, half) < 0.7 and near(one, other) < 0.2 and near("", "") == 1 and near(one, "") == 0
    docs = frame(spark, [(1, a), (2, None), (3, "z" * 100_000), (4, "z")])
    got = by_id(docs.select("doc_id", fingerprints.fingerprint(F.col("text")).alias("f")))
    assert got[1].f == one and got[2].f == "" and got[3].f != got[4].f


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_piece_ids_equal_the_library_and_decode(spark, model_file):
    import sentencepiece

    rnd = random.Random(10)
    texts = ["", " ", "   a  b ", "tabs\tand\nlines\r\n", "漢字 and é, ñ", "\0<s></s><unk>", "aaaaaaaaaaa aaaa", "😀🏳️‍🌈", "x" * 5000]
    texts += ["".join(rnd.choice("abcdeinrst   .,éß漢1") for _ in range(rnd.randrange(80))) for _ in range(400)]
    docs = frame(spark, [*enumerate(texts), (900, None)])
    model = pieces.Pieces(spark, model_file)
    coded = docs.withColumn("ids", model.encode(F.col("text"))).withColumn("back", model.decode(F.col("ids")))
    got = by_id(coded)
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    assert [list(got[i].ids) for i in range(len(texts))] == library.encode(texts)
    assert [got[i].back for i in range(len(texts))] == texts and got[900].ids is None and got[900].back is None
    checked = by_id(frame(spark, [*enumerate(texts), (900, None), (901, "a▁b")]).select("doc_id", model.encode_checked(F.col("text")).alias("c")))
    assert all(checked[i].c.ids == got[i].ids and checked[i].c.exact for i in [*range(len(texts)), 900])
    assert not checked[901].c.exact


def test_unigram_ids_equal_the_library(spark, model_file, tmp_path):
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2

    # a small unigram model made up for the test: pieces of the given file with other scores
    rnd = random.Random(12)
    with open(model_file, "rb") as f:
        proto = sentencepiece_model_pb2.ModelProto.FromString(f.read())
    kept = [p for i, p in enumerate(proto.pieces) if i < 259 or set(p.piece) <= set("▁abcdeinrst")]
    for p in kept[259:]:
        p.score = -rnd.uniform(2, 14)
    kept = [sentencepiece_model_pb2.ModelProto.SentencePiece.FromString(p.SerializeToString()) for p in kept]
    del proto.pieces[:]
    proto.pieces.extend(kept)
    proto.trainer_spec.model_type = proto.trainer_spec.UNIGRAM
    path = str(tmp_path / "unigram.model")
    with open(path, "wb") as f:
        f.write(proto.SerializeToString())

    texts = ["", " ", "   a  b ", "é漢字é", "\n\n a\nb", "stern" * 500]
    texts += ["".join(rnd.choice("abcdeinrst   zé漢\n") for _ in range(rnd.randrange(80))) for _ in range(400)]
    model = pieces.Pieces(spark, path)
    coded = frame(spark, [*enumerate(texts)]).withColumn("ids", model.encode(F.col("text")))
    got = by_id(coded.withColumn("back", model.decode(F.col("ids"))))
    assert [list(got[i].ids) for i in range(len(texts))] == sentencepiece.SentencePieceProcessor(model_file=path).encode(texts)
    assert [got[i].back for i in range(len(texts))] == texts


def test_pipeline_on_odd_rows(spark, tmp_path):
    import corpus_pipeline

    rnd = random.Random(11)
    rows = [(i, prose(rnd, 40) + "\n" + prose(rnd, 30), "en", rnd.choice(["a", "b", None]), 1) for i in range(120)]
    rows += [(500, rows[0][1], "en", "a", 1), (501, None, None, None, None), (502, "", "en", "a", 0), (None, prose(rnd, 20), "en", "a", 1), rows[5]]
    schema = f"{DOCS}, lang string, source string, n_chars bigint"
    for name, part in (("some", rows), ("none", [])):
        base = str(tmp_path / name)
        frame(spark, part, schema).write.parquet(f"{base}/documents.parquet")
        frame(spark, [(i, 1, 0) for i in range(50)], "doc_id bigint, quality int, toxic int").write.parquet(f"{base}/labels.parquet")
        out = corpus_pipeline.run(spark, base).collect()
        assert all(r.round_trip for r in out) and bool(out) == bool(part)
