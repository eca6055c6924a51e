"""Benchmark passages against a plain comparison of all windows, on texts made up for the test."""

import random
import re

from fleetzones.llm import benchmark_overlap as bo


def words(text):
    lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def expected(text, items, window):
    w, hit, found = words(text), set(), set()
    for item, item_text in items:
        v = words(item_text)
        n = min(window, len(v))
        passages = {tuple(v[i:i + n]) for i in range(len(v) - n + 1)} if n else set()
        at = [i for i in range(len(w) - n + 1) if tuple(w[i:i + n]) in passages]
        hit.update(j for i in at for j in range(i, i + n))
        if at:
            found.add(str(item))
    return len(w), len(hit), sorted(found)


def check(spark, texts, items, window):
    docs = spark.createDataFrame([(i, t, "clash", 3) for i, t in texts], "doc_id long, text string, fingerprint string, at int")
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = [(r.doc_id, r.n_words, r.n_hit, r["items"]) for r in bo.benchmark_overlap(docs, bench, window=window).collect()]
    want = [(i, *expected(t, items, window)) for i, t in texts]
    assert sorted(got, key=str) == sorted(want, key=str)
    return want


def test_equals_comparing_all_windows(spark, monkeypatch):
    monkeypatch.setattr(bo, "PIECE", 16)
    rng = random.Random(3)
    vocabulary = ["a", "B", "c3", "été", "漢", "É", "x"]

    def text(n, some=vocabulary):
        return "".join(rng.choice(some) + rng.choice([" ", ", ", "\n", "-"]) for _ in range(n))

    items = [(i, text(rng.randrange(12, 50), ["i%d" % j for j in range(9)] + vocabulary)) for i in range(12)]
    items += [(20, "a b c3 a"), (21, "?!"), (22, None), (23, items[0][1]), (24, "x x x x x x x x x x x x x x"), (25, "漢")]
    texts = []
    for i in range(150):
        item = words(rng.choice(items)[1]) or ["a"]
        k = rng.randrange(len(item))
        texts.append((i, text(rng.randrange(30)) + " ".join(item[k:k + rng.randrange(25)]).upper() + " " + text(rng.randrange(30))))
    texts += [(500, None), (501, ""), (502, "..."), (None, items[1][1]), (None, None), texts[0], (0, items[2][1]),
              (503, "x " * 700), (504, items[3][1] * 40)]
    for window in (10, 5, 2, 1):
        want = check(spark, texts, items, window)
    assert any(n for _, _, n, _ in want)
    monkeypatch.setattr(bo, "maybe_broadcast", lambda df: df)
    long_items = [i for i in items if len(words(i[1])) >= 10]
    want = check(spark, texts, long_items, 10)
    assert 20 < sum(n > 0 for _, _, n, _ in want) < len(texts)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert bo.benchmark_overlap(docs.limit(0), items).count() == 0
    assert [tuple(r) for r in bo.benchmark_overlap(docs, items.limit(0)).collect()] == [(1, 2, 0, [])]
