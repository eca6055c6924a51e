"""Passages of benchmark items inside training documents, by winnowing.

Every run of about half a window's words has a hash, and of the runs inside a
window only the least is its fingerprint.  Equal windows have equal fingerprints, so
every shared window shows itself by one, though neighbouring windows mostly agree on
theirs and few have to be compared.  Where a fingerprint of a document is also one of
an item, the windows around it are compared whole.

All of it is Spark SQL.  A document's words never leave the task that reads them;
only what its hits say about it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetzones.llm.store import settled
from fleetzones.operators.sizing import maybe_broadcast

#: What separates words: every ASCII character but digits and letters.
BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Words of a long text that are looked at together.
PIECE = 2048
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_hashes(text: str) -> Column:
    """A hash of each word of a text, in order, A-Z taken as lower case; none for null."""
    lower = F.translate(F.coalesce(F.col(text).cast("string"), F.lit("")), _UPPER, _LOWER)
    return F.transform(F.array_remove(F.split(lower, BREAKS), ""), lambda w: F.xxhash64(w))


def _fingerprints(texts: DataFrame, window: int, shorter: list[int]) -> DataFrame:
    """The fingerprints of each text's ``words`` (hashes), beside its other columns:
    ``fingerprint``, and ``near``, the words from ``at`` on that hold every window
    it stands for.

    A fingerprint has a row where it takes over from that of the window before.  A run
    of a ``shorter`` length is a window of its own and its own fingerprint.  Every text
    has a row with ``at`` 0, whose fingerprint may be null.
    """
    run = window // 2 + 1
    reach = window - run + 1
    others = [c for c in texts.columns if c != "words"]
    # each piece begins with the word before it
    pieces = texts.withColumn("words", F.concat(F.array(F.lit(0).cast("long")), "words")).select(*others, F.explode(F.expr(
        f"transform(sequence(0, greatest(size(words) - 2, 0), {PIECE}), "
        f"s -> struct(s as start, slice(words, s + 1, {PIECE + window + reach}) as words))")).alias("piece"))
    # row i holds word i - 1, i, ... of the piece, null behind its end
    shifted = F.arrays_zip(*(F.slice("piece.words", i + 1, PIECE).alias(f"w{i}") for i in range(window + reach)))
    word = [F.col(f"w.w{i}") for i in range(window + reach)]
    runs = [F.xxhash64(*word[i:i + run]) for i in range(reach + 1)]
    stay = F.least(*runs[1:reach]) if reach > 2 else runs[1] if reach == 2 else F.lit(None).cast("long")
    rows = pieces.select(*others, F.col("piece.start").alias("start"), F.posexplode(shifted).alias("i", "w")).select(
        *others, (F.col("start") + F.col("i")).alias("at"), "w", word[window].isNotNull().alias("full"),
        runs[0].alias("gone"), stay.alias("stay"), runs[reach].alias("new"),
        *(F.when(word[n].isNotNull(), F.xxhash64(F.lit(n), F.array(*word[1:n + 1]))).alias(f"short{n}") for n in shorter))
    changes = F.coalesce((F.col("new") <= F.col("stay")) | (F.col("gone") < F.col("stay")), F.lit(True)) | (F.col("at") == 0)
    least = F.when(F.col("full") & changes, F.least("new", F.coalesce("stay", "new")))
    chosen = F.when(least.isNotNull(), F.array(least))
    if shorter:
        chosen = F.array_compact(F.array(least, *(f"short{n}" for n in shorter)))
    # exploded rather than filtered, which would work out every hash twice
    chosen = F.when(F.size(chosen) > 0, chosen).when(F.col("at") == 0, F.array(F.lit(None).cast("long")))
    return rows.select(*others, "at", "w", F.explode(chosen).alias("fingerprint")).select(
        *others, "at", "fingerprint", F.array_compact(F.array(*word[1:])).alias("near"))


def _windows(words: str, lengths: list[int]) -> Column:
    """Every run of the given lengths in ``words``: where it begins, its length and its hash."""
    return F.concat(*(F.expr(
        f"transform(if(size({words}) < {n}, array(), sequence(1, size({words}) - {n - 1})), "
        f"b -> struct(b - 1 as begin, {n} as length, xxhash64({n}, slice({words}, b, {n})) as whole))") for n in lengths))


def benchmark_overlap(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text", window: int = 10) -> DataFrame:
    """Find the words of each document that lie in a passage of a benchmark item.

    A passage is ``window`` consecutive words of an item, or the whole item if it has
    fewer; none is missed, wherever it stands in a document.

    Returns per row of ``docs`` (repeated rows and null ids included) ``id_col``,
    ``n_words``, ``n_hit`` (words in such a passage) and ``items`` (ids, as sorted
    text, of the items they come from; a null id reads as empty).  Null and empty texts
    have no words, and such items match nothing.
    """
    known = settled(items.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("item"),
                                 word_hashes(item_text_col).alias("words"))
                    .where("size(words) > 0").withColumn("length", F.least(F.size("words"), F.lit(window))))
    shorter = [n for n in range(1, window) if not known.where(F.col("length") == n).isEmpty()]
    lengths = [window, *shorter]
    passages = settled(known.select("item", "length", F.explode(_windows("words", lengths)).alias("run"))
                       .where("run.length = length").groupBy("run.whole").agg(F.sort_array(F.collect_set("item")).alias("items")))
    long = _fingerprints(known.where(F.col("length") == window).select("words"), window, [])
    marks = settled(long.select("fingerprint").where("fingerprint is not null")
                    .union(known.where(F.col("length") < window).select(F.xxhash64("length", "words")))
                    .distinct().withColumn("known", F.lit(True)))

    words = word_hashes(text_col)
    texts = (docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), words.alias("words"))
             .withColumn("n_words", F.size("words")))
    # rows with at = 0 stand for the document itself, whether or not it has hits
    near = _fingerprints(texts, window, shorter).join(maybe_broadcast(marks), "fingerprint", "left").where("known or at = 0")
    runs = near.select("row", "id", "n_words", "at", F.explode_outer(F.when(F.col("known"), _windows("near", lengths))).alias("run"))
    hits = (runs.withColumn("whole", F.col("run.whole")).join(maybe_broadcast(passages), "whole", "left")
            .where("items is not null or at = 0"))
    span = F.when(F.col("items").isNotNull(), F.struct((F.col("at") + F.col("run.begin")).alias("begin"), "run.length"))
    covered = F.expr("aggregate(array_sort(spans), struct(0L as n, 0L as end), (a, s) -> struct("
                     "a.n + greatest(s.begin + s.length - greatest(s.begin, a.end), 0L) as n, "
                     "greatest(a.end, cast(s.begin + s.length as long)) as end)).n")
    return (hits.groupBy("row").agg(F.first("id").alias(id_col), F.first("n_words").cast("long").alias("n_words"),
                                    F.collect_set(span).alias("spans"), F.collect_set("items").alias("sets"))
            .select(id_col, "n_words", covered.alias("n_hit"),
                    F.array_sort(F.array_distinct(F.flatten("sets"))).alias("items")))
