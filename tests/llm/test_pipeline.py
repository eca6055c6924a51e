"""The corpus pipeline on documents made up for the test, with null and repeated ids."""

import random

import corpus_pipeline


def test_stages_decide_by_row_not_by_id(spark, tmp_path):
    rng = random.Random(2)

    def text(n, extra=()):
        some = [rng.choice("abcdefgh") + str(rng.randrange(500)) for _ in range(n)]
        for i, w in zip(range(0, n, 4), extra * n):
            some[i] = w
        return " ".join(some)

    vile = ("vile1", "vile2", "vile3")
    passage = text(60)
    rows = [(i, text(120, vile if i % 4 == 0 else ())) for i in range(200)]
    labels = [(i, 1, int(i % 4 == 0)) for i in range(200)]
    copy = text(100)
    odd = {"toxic without id": (None, text(120, vile)), "clean without id": (None, text(110)),
           "toxic with a clean one's id": (1001, text(120, vile)), "clean with a toxic one's id": (1001, text(110)),
           "copy 1": (None, copy), "copy 2": (1002, copy), "other text, same id": (1002, text(90)),
           "passage 1": (None, text(50) + " " + passage), "passage 2": (None, passage + " " + text(50)), "null": (1003, None)}
    docs = spark.createDataFrame([(i, t, "en", f"s{k % 3}", len(t or "")) for k, (i, t) in enumerate(rows + list(odd.values()))],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    kept, left = docs, {}
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, str(tmp_path)).checkpoint()
        assert kept.columns == docs.columns
        left[name] = [r.text for r in kept.collect()]
    clean = left["toxicity"]
    assert not any("vile1" in (t or "") for t in clean) and len(clean) == 150 + len(odd) - 2
    once = left["near duplicates"]
    assert once.count(copy) == 1 and len(once) == len(clean) - 1
    assert {odd[k][1] for k in odd if "toxic without" not in k and "toxic with a" not in k} <= set(once)
    assert not any(passage in (t or "") for t in left["repeated passages"]) and len(left["repeated passages"]) == len(once)
    sequences = corpus_pipeline.run(spark, str(tmp_path))
    assert sequences.count() > 0
