"""Collocations against a plain count of all phrases, on texts made up for the test."""

import random
import re
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from fleetzones.llm import collocations as co


def expected(rows, least, absorbed, top):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            w = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(w)
            for n in range(1, 5):
                counts[lang].update(tuple(w[i:i + n]) for i in range(len(w) - n + 1))
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        gone = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                if j - i < len(p) and 100 * a >= absorbed * f[p[i:j]]}
        rows = []
        for p, a in frequent.items():
            if p not in gone:
                score, k = min((co.PARTS * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        rows.sort()
        out += [(lang, i, p.decode(), -a, left, right, totals[lang], -s) for i, (s, a, p, left, right) in enumerate(rows[:top], 1)]
    return out


def test_equals_counting_all_phrases(spark, monkeypatch):
    rng = random.Random(5)
    words = ["New", "york", "CITY", "of", "the", "été", "漢字", "a-b", "\U0001d518", "～", "x\x00y"] + [f"w{i}" for i in range(30)]
    fixed = ["new York city hall", "of the", "the the the the the", "in  spite\tof the", "w1 w2"]

    def text():
        return "".join((rng.choice(fixed) if rng.random() < .3 else rng.choice(words)) + rng.choice([" "] * 9 + [". ", "\t ", "\n", ",", "\x0c"])
                       for _ in range(rng.randrange(60)))

    rows = [(text(), rng.choice(["en", "fr", None])) for _ in range(400)]
    rows += [(None, "en"), ("", "de"), (" ?!\n", "fr"), ("again and again " * 9000, "en"), ("ab", "und")] + [rows[0]] * 4
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], "text string, lang string, phrase string, n int")
    want = expected(rows, 6, 80, 50)
    assert len(want) > 100
    assert sorted(map(tuple, co.collocations(docs, least=6, top=50).collect())) == sorted(want)
    # small blocks, and a bitmap so small that many runs share a bit
    monkeypatch.setattr(co, "BITS", co.CHUNK)
    monkeypatch.setattr(co, "maybe_broadcast", lambda df: df)
    assert sorted(map(tuple, co.collocations(docs, least=6, top=None).collect())) == sorted(expected(rows, 6, 80, None))


def test_empty_table(spark):
    assert co.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_counts_of_runs_are_packed():
    # invented words, each of them twice
    text = " ".join(f"w{i % 200_000}" for i in range(400_000)).encode()
    everything = SimpleNamespace(value=np.full(co.BITS // 8, 255, np.uint8))
    batches = [pa.RecordBatch.from_arrays([pa.array([text]), pa.array(["en"])], names=["text", "lang"])]
    for length in (1, 2):
        packed = pa.Table.from_batches(co._count_runs(everything, length, 30)(batches))
        assert sum(map(len, packed["n"].to_pylist())) > 199_000
        assert sum(sum(map(len, packed[c].to_pylist())) for c in ("low", "high", "n")) <= 4 * 200_001
