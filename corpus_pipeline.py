"""From raw documents to packed training sequences, one stage at a time.

Each stage takes the documents that the one before it kept and returns those
that go on, with their columns; the last returns the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetzones.llm.labelled import held_out
from fleetzones.llm.near_duplicates import near_duplicates
from fleetzones.llm.packing import pack_documents
from fleetzones.llm.pareto_mix import mix_sources
from fleetzones.llm.repeated_passages import remove_repeats
from fleetzones.llm.store import written
from fleetzones.llm.toxicity import score_toxicity
from fleetzones.session import new_run_dir


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number ``_row`` made from id and text, since ids may be null or
    repeat.  Rows equal in both share it; no stage needs to tell them apart."""
    return docs.withColumn("_row", F.xxhash64(F.lit(1), F.col("doc_id").isNull(), "doc_id", "text"))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity score does not reject."""
    rows = _numbered(docs)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out("doc_id", 3, 1)).select("doc_id", "toxic")
    of_rows = rows.select("doc_id", "_row").join(labels, "doc_id").select("_row", "toxic")
    # labels that may not be learnt from are gone, so no remainder is held out again
    scores = score_toxicity(rows, of_rows, id_col="_row", part=-1)
    rejected = scores.where("predicted = 1").select("_row").distinct()
    return rows.join(rejected, "_row", "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, and one of rows equal in id and text."""
    rows = _numbered(docs)
    rest = near_duplicates(rows, id_col="_row").where("not kept").select("_row").distinct()
    again = rows.groupBy("_row").count().where("count > 1").select("_row")
    # the least row stands for its equals, so reruns agree
    one = rows.join(again, "_row", "left_semi").groupBy("_row").agg(F.min(F.struct(*docs.columns)).alias("row"))
    one = one.join(rest, "_row", "left_anti").select("row.*")
    return rows.join(rest.union(again), "_row", "left_anti").select(docs.columns).union(one)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of 50 words or more that occur again; those
    of which nothing is left go."""
    cut = remove_repeats(_numbered(docs), id_col="_row", window=50)
    return (cut.where("n_words > n_removed or n_removed = 0")
            .withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars")))
            .select(docs.columns))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    # ids may be null or repeat, so each row gets a number, stored with it
    docs = written(docs.withColumn("_row", F.monotonically_increasing_id()))
    copies = mix_sources(docs, carry=("_row",)).where("copies > 0").select("_row", "copies")
    return (docs.join(copies, "_row").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .select([c for c in docs.columns if c != "_row"]))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences of at most 2048 tokens."""
    return pack_documents(docs)


STAGES = [("toxicity", drop_toxic), ("near duplicates", drop_near_duplicates),
          ("repeated passages", drop_repeated_passages), ("source mix", mix), ("packing", pack)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each result is written to the
    shared folder and read again by the next stage."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    root = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(path := f"{root}/{number}")
        docs = spark.read.parquet(path)
    return docs
