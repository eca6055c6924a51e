"""The audit of sources against a plain Python version, on texts made up for the test."""

import random
import re
from collections import Counter, defaultdict

from fleetzones.llm.source_divergence import source_divergence


def expected(rows, least_docs, top):
    counts, docs, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        groups[lang].add(source)
        lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        counts[lang, source].update(terms)
        docs[lang].update(set(terms))
    out = set()
    for lang, sources in groups.items():
        kept = [t for t, n in docs[lang].items() if n >= least_docs]
        whole = sum((counts[lang, s] for s in sources), Counter())

        def shares(c):
            size = sum(c[t] for t in kept)
            return {t: 1 + 10**9 * (c[t] + 2) // (size + 2 * len(kept)) for t in kept}

        p, q = {s: shares(counts[lang, s]) for s in sources}, shares(whole)
        for s in sources:
            pair = [(o, sum((p[s][t] - p[o][t])**2 // (p[s][t] + p[o][t]) for t in kept)) for o in sources - {s}]
            term = [(t, (p[s][t] - q[t])**2 // (p[s][t] + q[t])) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, items, most in (("pair", pair, len(pair)), ("term", term, top)):
                items.sort(key=lambda i: (-i[1], i[0].encode()))
                out |= {(lang, s, part, item, value, rank) for rank, (item, value) in enumerate(items[:most], 1)}
    return out


def test_equals_plain_version(spark):
    rng = random.Random(7)
    words = ["Ab", "cd", "été", "漢字", "x1y", "É", "K", "zz", "don't", "\U0001d518b"] + [f"w{c}" for c in "abcdefghijklmnop"]
    rows = [(" ".join(rng.choices(words, k=rng.randrange(40))), rng.choice(["en", "fr", None, ""]),
             rng.choice(["a", "b", "é", "\U0001d518", "～", None])) for _ in range(300)]
    rows += [(None, "en", "silent"), ("", "de", "x"), ("only few", "de", "y"), ("ab " * 50_000, "en", "long")] + [rows[0]] * 3
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], "text string, lang string, source string, term string, n int")
    got = [tuple(r) for r in source_divergence(docs, least_docs=5, top=4).collect()]
    want = expected(rows, 5, 4)
    assert len(got) == len(want) and set(got) == want
    assert {r[0] for r in got} == {"", "en", "fr", "de"}


def test_empty_table(spark):
    empty = spark.createDataFrame([], "text string, lang string, source string")
    assert source_divergence(empty).count() == 0
