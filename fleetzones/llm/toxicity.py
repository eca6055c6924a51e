"""Toxicity scores from class-conditional Kneser-Ney language models.

Two models, one of toxic and one of ordinary documents, tell how likely the
letters of each word are.  Both discount what they have seen and leave the rest to
the same backoff counts, gathered from all documents, so an expression too rare
for either model says nothing for or against a text.  A text is judged by its
length-normalised log-likelihood ratio, over the whole and over its worst words.

Letters are UTF-8 bytes and a word begins with a boundary, so spellings that only
share a stem with known ones are recognised in any language.

Labels come from a bounded number of texts, the backoff counts from all of them.
Counts are exact and stay in Spark tables that grow with the texts.  Workers hold
the n-grams of the commonest contexts; words with any other context are joined to
the whole table, and their ratios back to the texts.
"""

from __future__ import annotations

import uuid
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetzones.llm.labelled import fit_logistic, held_out, prior_shift, sample_by_label, usable_labels
from fleetzones.llm.remembered import forget, remembered
from fleetzones.llm.store import settled, written

#: Bytes in an n-gram: of the two models, then of the shared backoff.
ORDERS = (7, 4, 2)
#: Commonest contexts whose n-grams every worker holds.
LISTED = 1 << 19
DISCOUNT = 0.75
#: Sightings' worth of trust that every context gives the shared backoff.
TRUST = 10.0
#: Words a worker remembers or counts before it starts afresh.
REMEMBERED = 400_000
#: Bits for how often a worker has seen a word in texts of one label.
SHIFT = 31
#: Words whose n-grams are worked out together when counting.
TOGETHER = 1 << 16


def _grams(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram that ends at each byte of each word and at the boundary after
    it, and the position of its word."""
    top = ORDERS[0]
    size = np.fromiter(map(len, words), np.int64, len(words)) + 1
    data = np.frombuffer(b" " * (top - 1) + (b" " * top).join(words) + b" ", np.uint8).astype(np.int64)
    key = np.zeros(len(data) - top + 1, np.int64)
    for i in range(top):
        key = (key << 8) | data[i:len(key) + i]
    owner = np.repeat(np.arange(len(words)), size)
    # each word is followed by top - 1 further blanks that end no n-gram of it
    return key[np.arange(len(owner)) + owner * (top - 1)], owner


def _count_grams(batches):
    """N-gram counts by class of a partition's words; those of a text without a label are 0."""
    # one number for each word, as pairs would take twice the room: sightings in ordinary
    # texts, and above SHIFT bits those in toxic ones
    words: dict[bytes, int] = {}
    worth = {None: 0, 0: 1, 1: 1 << SHIFT}
    forget()

    def counted():
        # the arrays take many times the words' own room, so only some words have theirs at a time
        for some in batched(words.items(), TOGETHER):
            keys, owner = _grams([word for word, _ in some])
            times = np.array([n for _, n in some], np.int64)[owner]
            found, place = np.unique(keys, return_inverse=True)
            sums = [np.bincount(place, n, len(found)).astype(np.int64) for n in (times & ((1 << SHIFT) - 1), times >> SHIFT)]
            yield pa.RecordBatch.from_arrays([pa.array(found), *map(pa.array, sums)], names=["gram", "ordinary", "toxic"])

    for batch in batches:
        for text, label in zip(batch.column(0), batch.column(1).to_pylist()):
            more = worth[label]
            for word in (text.as_py() or b"").lower().split():
                words[word] = words.get(word, 0) + more
            # a batch may hold many times as many words, so each text is followed by a look
            if len(words) > REMEMBERED:
                yield from counted()
                words.clear()
    yield from counted()


def fit_models(texts: DataFrame) -> DataFrame:
    """Log-likelihood ratio of toxic to ordinary for every n-gram in the rows of
    ``text`` (binary), ``label``.  Rows without a label only add to the backoff counts.

    Returns ``gram``, ``context`` (all but its last byte), ``times`` (sightings
    of the context), ``base`` (ratio of a byte never seen in that context) and
    ``more`` (what the n-gram's own ratio adds to it).  An n-gram whose context
    was never seen says nothing, so its ratio is 0.
    """
    grams = written(texts.mapInArrow(_count_grams, "gram long, ordinary long, toxic long")
                    .groupBy("gram").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")))
    known = grams.where("ordinary + toxic > 0")
    contexts = known.groupBy(F.expr("shiftright(gram, 8)").alias("context")).agg(
        *(F.sum(c).alias(f"all_{c}") for c in ("ordinary", "toxic")),
        *(F.count(F.when(F.col(c) > 0, 1)).alias(f"kinds_{c}") for c in ("ordinary", "toxic")))
    types, shared = grams.select("gram"), []
    for order in ORDERS[1:]:
        # a continuation count: how many different longer n-grams end like this
        types = types.groupBy(F.col("gram").bitwiseAND((1 << 8 * order) - 1).alias("gram")).agg(F.count("*").alias("n"))
        shared.append(types)
    chance = None
    for order, types in reversed(list(zip(ORDERS[1:], shared))):
        before = types.groupBy(F.expr("shiftright(gram, 8)").alias("before")).agg(F.sum("n").alias("total"), F.count("*").alias("kinds"))
        types = types.withColumn("before", F.expr("shiftright(gram, 8)")).join(before, "before")
        lower = F.lit(1 / 256)
        if chance is not None:
            types = types.withColumn("end", F.col("gram").bitwiseAND((1 << 8 * shorter) - 1)).join(chance, "end")
            lower = F.col("chance")
        seen = F.greatest(F.col("n") - DISCOUNT, F.lit(0.0)) + DISCOUNT * F.col("kinds") * lower
        chance, shorter = types.select(F.col("gram").alias("end"), (seen / F.col("total")).alias("chance")), order
    rows = (known.withColumn("context", F.expr("shiftright(gram, 8)")).join(contexts, "context")
            .withColumn("end", F.col("gram").bitwiseAND((1 << 8 * shorter) - 1)).join(chance, "end"))

    def ratio(seen):
        return F.log(seen("toxic") / (F.col("all_toxic") + TRUST)) - F.log(seen("ordinary") / (F.col("all_ordinary") + TRUST))

    def left(c):
        return DISCOUNT * F.col(f"kinds_{c}") + TRUST

    base = ratio(left)
    own = ratio(lambda c: F.greatest(F.col(c) - DISCOUNT, F.lit(0.0)) + left(c) * F.col("chance"))
    # the chance itself is the same in both models and cancels out for bytes never seen
    return written(rows.select("gram", "context", (F.col("all_ordinary") + F.col("all_toxic")).alias("times"),
                               base.alias("base"), (own - base).alias("more")))


class WordScores:
    """Log-likelihood ratio of toxic to ordinary for each word; NaN where the
    n-grams at hand can't tell."""

    def __init__(self, grams: np.ndarray, more: np.ndarray, contexts: np.ndarray, base: np.ndarray, whole: bool) -> None:
        self.ratios: dict[bytes, float] = {}
        self.grams, self.more, self.contexts, self.base, self.whole = grams, more, contexts, base, whole

    def learn(self, words: list[bytes]) -> None:
        keys, owner = _grams(words)
        ratio = np.zeros(len(keys))
        at = np.searchsorted(self.contexts, keys >> 8)
        listed = self.contexts[at] == keys >> 8
        ratio[listed] = self.base[at[listed]]
        seen = np.flatnonzero(listed)
        at = np.searchsorted(self.grams, keys[seen])
        same = self.grams[at] == keys[seen]
        ratio[seen[same]] += self.more[at[same]]
        if not self.whole:
            ratio[~listed] = np.nan
        self.ratios.update(zip(words, np.bincount(owner, ratio, len(words)).tolist()))

    def read(self, text: bytes | None) -> tuple[float, list[float], list[bytes]]:
        """Sum and three greatest of the known words' ratios, and the other words."""
        words = (text or b"").lower().split()
        if len(self.ratios) > REMEMBERED:
            self.ratios.clear()
        if new := set(words).difference(self.ratios):
            self.learn(list(new))
        ratios = np.fromiter(map(self.ratios.__getitem__, words), np.float64, len(words))
        unknown = np.isnan(ratios)
        known = ratios[~unknown]
        return float(known.sum()), np.sort(known)[:-4:-1].tolist(), [words[i] for i in np.flatnonzero(unknown)]


def _common(model: DataFrame, listed: int) -> tuple:
    """The n-grams of the ``listed`` commonest contexts, sorted, and whether
    these are all."""
    contexts = model.groupBy("context").agg(F.first("times").alias("times"), F.first("base").alias("base"))
    chosen = settled(contexts.orderBy(F.desc("times"), "context").limit(listed))
    grams = model.join(chosen.select("context"), "context").select("gram", "more").toArrow().sort_by("gram")
    rows = chosen.select("context", "base").toArrow().sort_by("context")
    # a last key above all others, so that every search ends at a row
    columns = [np.append(t[c].to_numpy(), end) for t, c, end in (
        (grams, "gram", 1 << 62), (grams, "more", 0.0), (rows, "context", 1 << 62), (rows, "base", 0.0))]
    return *columns, contexts.count() == rows.num_rows


def _word_grams(batches):
    for batch in batches:
        if batch.num_rows:
            keys, owner = _grams(batch.column(0).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owner)), pa.array(keys), pa.array(keys >> 8)],
                                             names=["word", "gram", "context"])


def text_features(texts: DataFrame, model: DataFrame, listed: int = LISTED) -> DataFrame:
    """``id`` and ``features`` of every row of ``id``, ``text`` (binary): the
    ratio for each byte, that of the worst word and the mean of the worst three;
    all 0 for a text without words."""
    common = _common(model, listed)
    shared, key = texts.sparkSession.sparkContext.broadcast(common), uuid.uuid4().hex

    def measure(batches):
        words = scores_of(key, shared)
        for batch in batches:
            total, worst, rest = zip(*(words.read(t.as_py()) for t in batch.column(1))) if batch.num_rows else ((), (), ())
            size = [len(t.as_py() or b"") for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(size, pa.int64()), pa.array(total, pa.float64()),
                 pa.array(worst, pa.list_(pa.float64())), pa.array(rest, pa.list_(pa.binary()))],
                names=["id", "size", "total", "worst", "rest"])

    read = settled(texts.mapInArrow(measure, "id long, size long, total double, worst array<double>, rest array<binary>")
                   .withColumn("row", F.monotonically_increasing_id()))
    if not common[-1]:
        rest = read.select("row", F.explode("rest").alias("word"))
        grams = rest.select("word").distinct().mapInArrow(_word_grams, "word binary, gram long, context long")
        bases = model.groupBy("context").agg(F.first("base").alias("base"))
        ratios = (grams.join(bases, "context").join(model.select("gram", "more"), "gram", "left")
                  .groupBy("word").agg(F.sum(F.col("base") + F.coalesce("more", F.lit(0.0))).alias("ratio")))
        found = (rest.join(ratios, "word", "left").select("row", F.coalesce("ratio", F.lit(0.0)).alias("ratio"))
                 .groupBy("row").agg(F.sum("ratio").alias("more"), F.collect_list("ratio").alias("others")))
        read = (read.join(found, "row", "left")
                .withColumn("total", F.col("total") + F.coalesce("more", F.lit(0.0)))
                .withColumn("worst", F.slice(F.sort_array(F.concat("worst", F.coalesce("others", F.array().cast("array<double>"))), False), 1, 3)))
    top = F.coalesce(F.get("worst", F.lit(0)), F.lit(0.0))
    three = F.aggregate("worst", F.lit(0.0), lambda a, b: a + b) / 3
    return read.select("id", F.array(F.col("total") / (F.col("size") + 1), top, three).alias("features"))


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", parts: int = 3, part: int = 1, threshold: float = 0.7,
                   most: int = 200_000, calibrated_on: int = 4000) -> DataFrame:
    """Score every whole text for toxicity, from 0 to 1.

    The two models learn from at most ``most`` texts of either label whose id is not
    held out (``held_out``), the backoff counts they share from all texts.  Of each label
    up to half of ``calibrated_on`` texts, and a fifth at most, are set aside to turn
    likelihood ratios into probabilities.  A label's only text serves for both.

    Returns per row ``id_col``, ``held_out``, ``score`` and ``predicted``
    (score at least ``threshold``).  Texts without words get the score of
    a text that speaks neither way.  Without labels of both kinds the score is 0.
    """
    usable, there, all_labels = sample_by_label(usable_labels(labels, id_col, label_col, parts, part), most)
    usable = settled(usable)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    if len(there) < 2:
        return _scored(texts.select("id", F.lit(0.0).alias("score")), id_col, parts, part, threshold)
    aside = [sample_by_label(usable.where(F.col("label") == x), max(1, min(calibrated_on // 2, n // 5)))[0] for x, n in there.items()]
    scale = settled(aside[0].union(aside[1]))
    only = [x for x, n in there.items() if n == 1]
    learnt = usable.join(F.broadcast(scale.where(~F.col("label").isin(only)).select("id")), "id", "left_anti")
    # at most `most` rows of either label, so texts stay where they are
    model = fit_models(texts.join(F.broadcast(learnt), "id", "left").select("text", "label"))
    measured = settled(text_features(texts, model))
    known = measured.join(F.broadcast(scale), "id").select("label", "features").toArrow()
    y = known["label"].to_numpy()
    if len(set(y.tolist())) < 2:
        return _scored(measured.select("id", F.lit(0.0).alias("score")), id_col, parts, part, threshold)
    *weights, start = fit_logistic(np.array(known["features"].to_pylist()), y).tolist()
    start += prior_shift({1: int(y.sum()), 0: int(len(y) - y.sum())}, all_labels)
    score = 1 / (1 + F.exp(-sum((F.get("features", F.lit(i)) * w for i, w in enumerate(weights)), F.lit(start))))
    return _scored(measured.select("id", score.alias("score")), id_col, parts, part, threshold)


def _scored(scores: DataFrame, id_col: str, parts: int, part: int, threshold: float) -> DataFrame:
    return scores.select(F.col("id").alias(id_col), held_out("id", parts, part).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def scores_of(key: str, shared) -> WordScores:
    """The worker's word scores for the broadcast model named ``key``, made on first use."""
    return remembered(("scores", key), lambda: WordScores(*shared.value))
