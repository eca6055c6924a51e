"""How far the sources of a corpus differ in the terms they use.

Inside each task an Arrow pipeline lower-cases, splits, dictionary-encodes and
groups the texts of a batch, so only counts leave it.  Merged, they form columnar
shards: one row for each term of a language, with its count in every source.  From
these a task computes the triangular discrimination (p - q)² / (p + q) between
whole blocks of terms at once, in whole numbers, so that results never depend on
the order of addition.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetzones.llm.batches import bounded
from fleetzones.llm.store import written

#: What separates terms: every ASCII character but the letters.
BREAKS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
#: Probabilities are whole numbers of this part.
PARTS = 1_000_000_000
#: Added to every count, so that no probability is zero.
PRIOR = 2
#: Counts in the matrix (terms by sources) that a task holds at once.
CELLS = 1 << 21

COUNTS = "lang string, source string, term string, n long, docs long"


def _term_counts(batches):
    """Occurrences and documents of every term, by language and source."""
    for batch in bounded(batches, "text"):
        lists = pc.split_pattern_regex(pc.ascii_lower(batch.column(0)), BREAKS)
        terms = lists.flatten().dictionary_encode()
        groups = pa.StructArray.from_arrays(batch.columns[1:], names=["lang", "source"])
        pairs = list(zip(*(c.to_pylist() for c in batch.columns[1:])))
        known = {pair: i for i, pair in enumerate(dict.fromkeys(pairs))}
        group = pa.array([known[p] for p in pairs], pa.int32())
        by_doc = pa.table({"doc": pc.list_parent_indices(lists), "term": terms.indices}).group_by(
            ["doc", "term"], use_threads=False).aggregate([([], "count_all")])
        found = pa.table({"group": group.take(by_doc["doc"]), "term": by_doc["term"], "n": by_doc["count_all"]}).group_by(
            ["group", "term"], use_threads=False).aggregate([("n", "sum"), ("n", "count")])
        langs, sources = (pa.array(c, pa.string()) for c in zip(*known))
        yield from pa.table({
            "lang": langs.take(found["group"]), "source": sources.take(found["group"]),
            "term": terms.dictionary.take(found["term"]), "n": found["n_sum"], "docs": found["n_count"],
        }).filter(pc.field("term") != "").combine_chunks().to_batches()


def _shares(counts: np.ndarray, totals: np.ndarray | int) -> np.ndarray:
    """1 + floor(PARTS * counts / totals), exact while totals stay below 2**53:
    long division, three digits at a time."""
    shares, rest = np.zeros(np.broadcast(counts, totals).shape, np.int64), counts
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, totals)
        shares = shares * 1000 + digits
    return shares + 1


def _discrimination(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // (p + q)


def _first_terms(terms: pa.Array, values: np.ndarray, top: int) -> list[tuple[str, int]]:
    """The terms with the ``top`` greatest values, equal ones by their bytes."""
    if len(values) > top:
        least = np.partition(values, -top)[-top]
        terms, values = terms.filter(pa.array(values >= least)), values[values >= least]
    found = zip(terms.to_pylist(), values.tolist())
    return sorted(found, key=lambda t: (-t[1], t[0].encode()))[:top]


def _compare(sources: dict[str, list[str]], sizes: dict[str, list[int]], kept: dict[str, int], top: int):
    """A task's sums over its terms for each pair of sources, and its most
    telling terms of each source."""
    def run(batches):
        sums = {}
        for batch in batches:
            for lang in batch.column(0).unique().to_pylist():
                names = sources[lang]
                place = pa.array(names)
                total = np.array(sizes[lang]) + 2 * kept[lang]
                rows = batch.filter(pc.equal(batch.column(0), lang))
                step = max(1, CELLS // len(names))
                for part in (rows.slice(i, step) for i in range(0, len(rows), step)):
                    terms, counts = part.column(1), np.zeros((len(part), len(names)), np.int64)
                    found = part.column(2).flatten()
                    counts[pc.list_parent_indices(part.column(2)).to_numpy(),
                           pc.index_in(found.field(0), place).to_numpy()] = found.field(1).to_numpy()
                    p = _shares(counts + PRIOR, total)
                    pairs = sums.setdefault(lang, np.zeros((len(names), len(names)), np.int64))
                    for i in range(len(names)):
                        pairs[i, i + 1:] += _discrimination(p[:, i, None], p[:, i + 1:]).sum(axis=0)
                    q = _shares(counts.sum(axis=1) + PRIOR, sum(sizes[lang]) + 2 * kept[lang])
                    for i, name in enumerate(names):
                        high = (counts[:, i] > 0) & (p[:, i] > q)
                        best = _first_terms(terms.filter(pa.array(high)), _discrimination(p[high, i], q[high]), top)
                        yield _rows([(lang, name, "term", *item) for item in best])
        for lang, pairs in sums.items():
            pairs += pairs.T
            for i, name in enumerate(sources[lang]):
                yield _rows([(lang, name, "pair", other, value)
                             for j, (other, value) in enumerate(zip(sources[lang], pairs[i].tolist())) if j != i])
    return run


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    schema = pa.schema([*((c, pa.string()) for c in ("lang", "source", "part", "item")), ("value", pa.int64())])
    return pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema)


def source_divergence(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
                      least_docs: int = 10, top: int = 10) -> DataFrame:
    """Compare the sources of each language by their terms.

    A term is a run of letters (A-Z in lower case) and other non-ASCII characters;
    only terms in at least ``least_docs`` documents of a language count there.  Null
    texts, languages and sources read as empty.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` (from
    1, greatest value first).  Part ``pair`` holds every other source of the
    language and how far the two differ; part ``term`` the ``top`` terms by which the
    source stands out from its language.  A source without terms is compared like
    any other; one without other sources in its language has no pairs.

    Workers get one row for each source of a language, which the result holds
    squared, and keep one sum for each pair of sources.
    """
    texts = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
                          for c, name in ((text_col, "text"), (lang_col, "lang"), (source_col, "source"))))
    # batches leave few rows of a frequent term, so its shard is no larger than others
    counts = (texts.mapInArrow(_term_counts, COUNTS).repartition("lang", "term")
              .groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    shards = written(counts.groupBy("lang", "term")
                     .agg(F.collect_list(F.struct("source", "n")).alias("counts"), F.sum("docs").alias("docs"))
                     .where(F.col("docs") >= least_docs).select("lang", "term", "counts"))
    sizes = shards.select("lang", F.explode("counts").alias("c")).groupBy("lang", "c.source").agg(F.sum("c.n").alias("size"))
    groups = written(texts.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").fillna(0, "size"))
    kept = {r.lang: r.n for r in shards.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    of_lang: dict[str, list] = {}
    for r in groups.collect():
        of_lang.setdefault(r.lang, []).append((r.source, r["size"]))
    compare = _compare({k: [s for s, _ in v] for k, v in of_lang.items()},
                       {k: [n for _, n in v] for k, v in of_lang.items()}, kept, top)
    found = shards.mapInArrow(compare, "lang string, source string, part string, item string, value long")
    others = groups.select("lang", F.col("source").alias("item"))
    pairs = (groups.select("lang", "source").join(others, "lang").where("source != item")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.lit(0).cast("long").alias("value")))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return (found.unionByName(pairs).groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
            .withColumn("rank", F.row_number().over(order)).where((F.col("part") == "pair") | (F.col("rank") <= top)))
