"""Exact token counts of a corpus for every context limit.

Documents are counted by their encoded length, and suffix sums over that
histogram say at once what any context limit keeps and cuts.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetzones.llm.running import totals_before
from fleetzones.llm.store import settled
from fleetzones.llm.tokens import read_definition, word_encoder

#: Lengths whose suffix sums one task works out.
SPAN = 1024


def token_lengths(docs: DataFrame, text_col: str = "text", tokenizer_path: str | None = None) -> DataFrame:
    """``length``, the number of token ids, of each whole text (null: 0)."""
    definition = read_definition(tokenizer_path)

    def run(batches):
        encode = word_encoder(definition)
        for batch in batches:
            lengths = [len(ids) // 4 for ids in encode(t.as_py() for t in batch.column(0))]
            yield pa.RecordBatch.from_arrays([pa.array(lengths, pa.int64())], names=["length"])

    return docs.select(F.col(text_col).cast("binary").alias("text")).mapInArrow(run, "length long")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """One row per distinct ``length``, each read as a context limit:

    ``documents`` and ``tokens`` of exactly that length; ``documents_longer``
    and ``tokens_longer`` beyond it; ``tokens_within``, what is left when every
    document is truncated to it; ``quantile``, the share of documents that fit.

    Null lengths are ignored; an empty input gives no rows.
    """
    counts = settled(lengths.where("length is not null").groupBy("length").agg(F.count("*").alias("documents"))
                     .withColumn("tokens", F.col("length") * F.col("documents")))
    # suffix sums: running totals from the longest down
    longer = totals_before(counts, [], [F.desc("length")], -F.floor(F.col("length") / SPAN), ["documents", "tokens"])
    total = counts.agg(F.sum("documents").alias("_n"), F.sum("tokens").alias("_t"))
    return longer.crossJoin(total).select(
        "length", "documents", "tokens", F.col("before_documents").alias("documents_longer"),
        F.col("before_tokens").alias("tokens_longer"),
        (F.col("_t") - F.col("before_tokens") + F.col("length") * F.col("before_documents")).alias("tokens_within"),
        (1 - F.col("before_documents") / F.col("_n")).alias("quantile"))


def at_limits(histogram: DataFrame, limits: list[int]) -> DataFrame:
    """For each context limit, the documents that exceed it and the tokens that
    are left when all are truncated to it."""
    spark = histogram.sparkSession
    wanted = spark.createDataFrame([(int(x),) for x in limits], "limit long")
    over = histogram.crossJoin(F.broadcast(wanted))
    beyond = F.col("length") > F.col("limit")
    return over.groupBy("limit").agg(
        F.sum(F.when(beyond, F.col("documents")).otherwise(0)).alias("documents_longer"),
        F.sum(F.least("length", "limit") * F.col("documents")).alias("tokens_within"))


def length_at_quantile(histogram: DataFrame, share: float) -> DataFrame:
    """``length``: the least context limit that at least ``share`` of the documents fit."""
    return histogram.where(F.col("quantile") >= share).agg(F.min("length").alias("length"))


def count_tokens(docs: DataFrame, text_col: str = "text", tokenizer_path: str | None = None) -> DataFrame:
    """The length histogram of the documents' whole texts."""
    return length_histogram(token_lengths(docs, text_col, tokenizer_path))
