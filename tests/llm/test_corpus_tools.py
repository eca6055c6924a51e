"""The corpus tools against brute-force versions, on small texts made up for the tests."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fleetzones.llm import fingerprints as fp
from fleetzones.llm.main_text import extract_text, fit_weights, labelled_region, main_texts, tokens
from fleetzones.llm.near_duplicates import near_duplicates
from fleetzones.llm.near_vectors import _tiles as tiles_of_windows
from fleetzones.llm.near_vectors import near_vectors
from fleetzones.llm.packing import pack_documents, sum_of_squares
from fleetzones.llm.pareto_mix import mix_sources
from fleetzones.llm.quality import ByteNetwork, score_quality
from fleetzones.llm import repeated_passages
from fleetzones.llm.repeated_passages import remove_repeats, repeated_spans
from fleetzones.llm.token_counts import at_limits, count_tokens
from fleetzones.llm.tokens import WordEncoder, read_definition
from fleetzones.llm import toxicity
from fleetzones.llm.toxicity import fit_models, score_toxicity, text_features

SCHEMA = "doc_id long, text string, source string, n_words string"


def words(rng, n):
    return [rng.choice("abcdefghij") + str(rng.randrange(400)) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, a shared passage, and odd rows."""
    rng = random.Random(4)
    out = {i: " ".join(words(rng, rng.randrange(40, 160))) for i in range(60)}
    passage = " ".join(words(rng, 45))
    for i in range(60, 90):
        base = out[i % 7].split()
        for _ in range(rng.randrange(6)):
            base[rng.randrange(len(base))] = "new"
        out[i] = " ".join(base)
    for i in range(90, 100):
        out[i] = " ".join(words(rng, 20)) + "\n" + passage + " " + " ".join(words(rng, 20))
    out |= {100: None, 101: "", 102: " \t\n", 103: "one two", 104: "ONE  two", 105: "a " * 300, 106: "é ü x 漢字"}
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, f"s{i % 3}" if i % 5 else None, "clash") for i, t in texts.items()], SCHEMA)


def test_near_duplicates_match_brute_force(spark, docs, texts):
    sets = {}
    for i, t in texts.items():
        w = (t or "").encode().lower().split()
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    least = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if a != b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    least[a] = least[b] = min(least[a], least[b])
    got = {r.doc_id: r for r in near_duplicates(docs).collect()}
    assert {i: r.component_id for i, r in got.items()} == least
    assert all(r.n_shingles == len(sets[i]) and r.kept == (least[i] == i) for i, r in got.items())
    assert near_duplicates(docs.limit(0)).count() == 0


def expected_cut(texts, window):
    split = {i: (t or "").encode().split() for i, t in texts.items()}
    seen = Counter(tuple(w[k:k + window]) for w in split.values() for k in range(len(w) - window + 1))
    out = {}
    for i, w in split.items():
        gone = {k + j for k in range(len(w) - window + 1) if seen[tuple(w[k:k + window])] > 1 for j in range(window)}
        out[i] = (len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode())
    return out


def test_repeated_passages_match_brute_force(spark, docs, texts):
    want = expected_cut(texts, 35)
    assert sum(n > 0 for n, _ in want.values()) > 20
    cut = remove_repeats(docs, window=35)
    assert cut.columns == ["doc_id", "text", "source", "n_words", "n_removed"]
    for r in cut.collect():
        assert (r.n_removed, r.text if r.n_removed else None) == (want[r.doc_id][0], want[r.doc_id][1] if r.n_removed else None)
        assert r.n_removed or r.text == texts[r.doc_id]


def test_crowded_buckets_give_the_same_spans(spark, docs, monkeypatch):
    rows = docs.selectExpr("doc_id as row", "cast(text as binary) as text")

    def covered(crowded):
        return {(r.row, k) for r in repeated_spans(rows, 35, crowded=crowded).collect()
                for k in range(r.begin, r.end)}

    plain = covered(10_000)
    assert plain and covered(1) == plain
    # many small batches and blocks
    monkeypatch.setattr(repeated_passages, "BLOCK", 300)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        assert covered(1) == plain
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_mix_reaches_targets(spark, docs):
    rows = mix_sources(docs).collect()
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, mix_sources(docs).collect()), key=str)
    total = sum(r["size"] for r in rows)
    by_source = {r.source: [x for x in rows if x.source == r.source] for r in rows}
    assert sum(x[0].target for x in by_source.values()) == pytest.approx(1.5 * total)
    for group in by_source.values():
        longest = max(r["size"] for r in group)
        assert abs(sum(r.taken for r in group) - group[0].target) <= longest
        assert all(r.taken in (0, r["size"], 2 * r["size"]) for r in group)
    assert mix_sources(docs.limit(0)).count() == 0


def test_token_ids_equal_the_tokenizers(texts):
    encode = WordEncoder(read_definition())
    odd = ["Don't stop!!! <|endoftext|> <|ENDOFTEXT|>.", "x. .x ...x. 12.5% é. É! ß? 漢字, naïve's", "á. b c d"]
    for text in [*texts.values(), *odd]:
        (ids,) = encode([text.encode() if text else None])
        assert np.frombuffer(ids, "<u4").tolist() == encode.tokenizer.encode(text or "", add_special_tokens=False).ids


def test_a_word_is_looked_up_once_for_many_texts():
    looked_up = []

    class Watched(dict):
        def get(self, word, default=None):
            looked_up.append(word)
            return super().get(word, default)

        def __getitem__(self, word):
            looked_up.append(word)
            return super().__getitem__(word)

    encode = WordEncoder(read_definition())
    encode.ids = Watched()
    texts = [b" red green ", None, b"Green red\n", b"", b" "] * 200
    plain = [encode.tokenizer.encode((t or b"").decode(), add_special_tokens=False).ids for t in texts]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encode(texts)] == plain
    looked_up.clear()
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encode(texts)] == plain
    assert looked_up.count(b"red") == looked_up.count(b"green") == 1


def test_packing_places_every_id_once(spark, docs, texts):
    encode, got = WordEncoder(read_definition()), {}
    rows = pack_documents(docs, capacity=128).collect()
    for r in rows:
        got.setdefault(r.doc_id, {})[r.piece] = r
    for i, ids in zip(texts, encode(t.encode() if t else None for t in texts.values())):
        ids += b"\0" * 4
        parts = [ids[k:k + 512] for k in range(0, len(ids), 512)]
        assert [(4 * got[i][k].start, 4 * got[i][k].length, got[i][k].ids_crc32) for k in range(len(parts))] == [
            (512 * k, len(p), zlib.crc32(p)) for k, p in enumerate(parts)]
        assert len(got[i]) == len(parts)
    sequences = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 128
    assert len(sequences) <= 1.05 * sum(sequences.values()) / 128 + 1


def test_sum_of_squares_prefers_a_common_gap_to_a_perfect_fit():
    places, offsets = sum_of_squares([6, 6, 6, 7, 4, 3], 10)
    assert places[:4] == [0, 1, 2, 3] and offsets[4:] == [6, 6]


def test_token_histogram_answers_limits(spark, docs, texts):
    lengths = [len(i) // 4 for i in WordEncoder(read_definition())(t.encode() if t else None for t in texts.values())]
    table = count_tokens(docs)
    for r in table.collect():
        assert (r.documents, r.documents_longer, r.tokens_within) == (
            lengths.count(r.length), sum(x > r.length for x in lengths), sum(min(x, r.length) for x in lengths))
    (r,) = at_limits(table, [77]).collect()
    assert (r.documents_longer, r.tokens_within) == (sum(x > 77 for x in lengths), sum(min(x, 77) for x in lengths))


def test_fingerprints(spark, docs, texts):
    got = {r.doc_id: r for r in fp.compare_with_next(docs, rows_per_part=20).collect()}
    order = sorted(texts, reverse=True)
    for i, after in zip(order, order[1:] + order[:1]):
        own, text = texts[i] or "", texts[after] or ""
        edited = own[:len(own) - len(own) // 2] + text[:len(own) // 2]
        assert got[i].edited_fingerprint == fp.pack(fp.bottom_k(edited.encode()))
        assert got[i].n_chars == len(own)
    a, b = (fp.bottom_k(" ".join(map(str, r)).encode()) for r in (range(3000), range(1000, 5000)))
    assert (fp.unpack(fp.pack(a)) == a).all()
    assert fp.resemblance(a, b) == pytest.approx(0.4, abs=0.15)
    assert fp.containment(a, b) == pytest.approx(0.67, abs=0.2)
    assert fp.distinct(fp.merge(a, b)) == pytest.approx(5000, rel=0.3)


@pytest.mark.parametrize("window", [2048, 40])
def test_near_vectors_match_brute_force(spark, window):
    rng = np.random.default_rng(2)
    v = rng.standard_normal((300, 16))
    v[100:220] = v[0] + 0.05 * rng.standard_normal((120, 16))  # a group larger than a window
    rows = [(i, [float(x) for x in row]) for i, row in enumerate(v)]
    rows += [(300, None), (301, [0.0] * 16), (302, [float("nan")] * 16), (303, [None] * 16), (304, [])]
    got = {r.vec_id: r for r in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"),
                                             window=window, missed=1e-6).collect()}
    unit = v / np.linalg.norm(v, axis=1)[:, None]
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    found = np.array([got[i].n_links for i in range(300)])
    assert (found <= links).all() and found.sum() >= 0.97 * links.sum()
    assert all(got[i].component_id == 0 for i in range(100, 220))
    assert all(got[i].n_links == 0 and got[i].kept for i in range(300, 305))


def test_main_text(spark):
    body = "<h1>Title &amp; more</h1><p>First  <b>bold</b>\n words here<p>Second &eacute;.</p>"
    page = ("<html><head><title>T</title><script>var a='<p>no</p>'</script></head><body><nav><a href=x>Home</a></nav>"
            f"<div class=ad>Buy this now please</div><article>{body}</article><footer>&copy; us and them</footer>")
    read = list(tokens(page))
    weights = fit_weights([(read, labelled_region(read))])
    want = "Title & more\nFirst bold words here\nSecond é."
    assert extract_text(page, weights) == want
    rows = [(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<nav><a>x</a></nav>"), (1, "u", page)]
    got = main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted((r.page_id, r.text, r.n_chars) for r in got) == [
        (1, want, len(want)), (1, want, len(want)), (2, "", 0), (3, "", 0), (4, "", 0)]


def test_classifiers_on_held_out_texts(spark):
    rng = random.Random(8)
    rows, labels = [], []
    for i in range(600):
        text, bad = words(rng, 60), i % 4 == 0
        if bad:  # an invented insult and invented junk
            text[5:50:9] = ["zorkling" + rng.choice("abc")] * 5
        rows.append((i, " ".join(text) + (" ### ### |" if bad else ""), None, None))
        labels.append((i, int(not bad), int(bad)))
    rows += [(900, None, None, None), (901, "", None, None)]
    docs, known = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    for score, column in ((score_toxicity, 2), (score_quality, 1)):
        got = {r.doc_id: r for r in score(docs, known).collect()}
        assert len(got) == 602 and all(0 <= r.score <= 1 for r in got.values())
        tested = [x for x in labels if got[x[0]].held_out]
        assert len(tested) > 80
        assert sum(got[x[0]].predicted == x[column] for x in tested) >= 0.95 * len(tested)
        assert {r.score for r in score(docs, known.limit(0)).collect()} == {0.0}


def test_toxic_ngrams_are_counted_apart_and_found_beyond_the_common_ones(spark):
    # 1,048,573 apart as numbers, so a table of that many slots would mix them; made up for the test
    first = int.from_bytes(b"  zorkl", "big")
    other = first + 1_048_573 * 256
    texts = spark.createDataFrame([(k.to_bytes(7, "big").strip(), label) for k, label in ((first, 1), (other, 0))
                                   for _ in range(50)], "text binary, label int")
    model = fit_models(texts)
    ratio = {r.gram: r.base + r.more for r in model.collect()}
    assert ratio[first] > 0.5 and ratio[other] < -0.5
    rows = [(i, t) for i, t in enumerate([b"zorkl", b"a zorkl b zorky", b"x", b"", None, b"zorkl zork zo"])] + [(0, b"zorkl")]
    docs = spark.createDataFrame(rows, "id long, text binary")
    whole, joined = (sorted((r.id, r.features) for r in text_features(docs, model, n).collect()) for n in (1000, 2))
    assert len(whole) == len(rows) and whole[0][1][1] > 1
    for a, b in zip(whole, joined):
        assert a[0] == b[0] and a[1] == pytest.approx(b[1])


def test_equal_vectors_are_compared_once(spark):
    rows = spark.range(30_000).selectExpr("id + 100 as vec_id", "array(1D, 2D, 3D, 4D) as embedding")
    rows = rows.union(spark.createDataFrame([(5, [1.0, 2.0, 3.0, 4.01]), (5, [-1.0, 0.0, 0.0, 0.0]), (6, [-1.0, 0.0, 0.0, 0.0])], rows.schema))
    got = near_vectors(rows).groupBy("vec_id", "n_links", "component_id", "kept").count().collect()
    found = {r.vec_id: tuple(r)[1:] for r in got}
    assert found[5] == (30_001, 5, True, 2) and found[6] == (1, 5, False, 1)
    assert len(got) == 30_002 and all(found[i] == (30_000, 5, False, 1) for i in range(100, 30_100))


def test_no_tile_holds_more_than_two_windows():
    window = np.repeat(np.arange(12), 40)
    runs = np.array([0, *[1] * 10, 11])  # ten windows of one dense group
    row, low, high = tiles_of_windows(window, runs)
    assert max(Counter(zip(low.tolist(), high.tolist())).values()) == 80
    met = {frozenset((a, b)) for a, b in zip(low.tolist(), high.tolist())}
    assert met == {frozenset((a, b)) for a in range(12) for b in range(12) if runs[a] == runs[b]}


def test_links_in_a_dense_group_of_many_windows_are_found(spark):
    rng = np.random.default_rng(1)
    v = rng.standard_normal((6000, 64))
    v[:1500] = v[0] + 0.33 * rng.standard_normal((1500, 64))  # most pairs lie close to the limit
    unit = v / np.linalg.norm(v, axis=1)[:, None]
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    rows = spark.createDataFrame([(i, x) for i, x in enumerate(v.tolist())], "vec_id long, embedding array<double>")
    found = {r.vec_id: r.n_links for r in near_vectors(rows, window=100).collect()}
    assert all(found[i] <= n for i, n in enumerate(links.tolist()))
    assert sum(found.values()) >= 0.999 * links.sum() > 100_000


def test_mean_response_teaches_all_bytes_of_long_texts():
    network, fresh = ByteNetwork(), ByteNetwork()
    network.fit([bytes(range(256)) * 40, b"ab" * 5000], [1, 0], rounds=1)
    assert (network.filters != fresh.filters).mean() > 0.5


def test_mix_goes_on_behind_a_document_that_is_too_long(spark):
    for seed in range(4):
        sizes = [400] + [10] * 40
        docs = spark.createDataFrame([(i, "w " * n, "s") for i, n in enumerate(sizes)], "doc_id long, text string, source string")
        rows = mix_sources(docs, total=0.4, seed=seed).collect()
        taken = sum(r.taken for r in rows)
        assert abs(taken - rows[0].target) <= 5 or any(r.taken == 400 for r in rows)


def test_stages_handle_rows_without_an_id_and_repeated_ids(spark):
    rng = random.Random(3)
    texts = [" ".join(words(rng, 30)) for _ in range(4)]
    rows = [(1, texts[0]), (1, texts[0]), (1, texts[0]), (None, texts[1]), (None, texts[2]), (2, texts[3])]
    docs = spark.createDataFrame([(i, t, "s") for i, t in rows], "doc_id long, text string, source string")
    once = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert Counter((r.doc_id, r.text) for r in once.collect()) == Counter(set(rows))
    # every document at least once and three of the six twice
    mixed = Counter((r.doc_id, r.text) for r in corpus_pipeline.mix(spark, docs, "").collect())
    assert sum(mixed.values()) == 9 and set(mixed) == set(rows) and 3 <= mixed[rows[0]] <= 6


def test_rare_labels_and_long_texts_are_learnt_from(spark):
    # every third text is toxic in its words, but few are labelled; all are long; all made up
    rng = random.Random(9)
    rows = []
    for i in range(240):
        some = words(rng, 4500)
        if i % 3 == 0:
            some[::5] = ["vile%d" % rng.randrange(9)] * len(some[::5])
        rows.append((i, " ".join(some), int(i % 3 == 0)))
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    assert min(len(r[1]) for r in rows) > 20_000
    usable = [r for r in rows if zlib.crc32(str(r[0]).encode()) % 3 != 1]
    toxic = [r for r in usable if r[2]][:6]
    labels = spark.createDataFrame([(r[0], r[2], r[2]) for r in toxic + [r for r in usable if not r[2]]], "doc_id long, toxic int, quality int")
    for score in (score_toxicity(docs, labels), score_quality(docs, labels)):
        got = {r.doc_id: r.score for r in score.collect()}
        assert min(got[r[0]] for r in rows if r[2]) > max(got[r[0]] for r in rows if not r[2])
    one = labels.where(F.col("toxic") == 0).union(labels.where(F.col("toxic") == 1).limit(1))
    got = {r.doc_id: r.score for r in score_toxicity(docs, one).collect()}
    assert np.mean([got[r[0]] for r in rows if r[2]]) > np.mean([got[r[0]] for r in rows if not r[2]])


def test_counting_forgets_words_within_a_batch(monkeypatch):
    texts = pa.RecordBatch.from_pydict({"text": [b"a b", b"B c", None, b"b d b"], "label": pa.array([0, 1, None, None], pa.int32())})

    def counted(remembered):
        monkeypatch.setattr(toxicity, "REMEMBERED", remembered)
        parts = list(toxicity._count_grams([texts]))
        total = pa.Table.from_batches(parts).group_by("gram").aggregate([("ordinary", "sum"), ("toxic", "sum")])
        return len(parts), total.sort_by("gram").to_pylist()

    (once, whole), (often, pieces) = counted(100), counted(1)
    assert (once, often) == (1, 3) and pieces == whole
    assert sum(r["ordinary_sum"] for r in whole) == sum(r["toxic_sum"] for r in whole) == 4
