"""Parsing line-oriented text tables with validation and quarantine.

Lines arrive as rows ``(line_id, [file,] line)``; parsing uses only Spark
string and array functions, so it runs in codegen on every executor.  Each
parser returns the parsed rows and the rejected lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetzones.functions.text import DECIMAL_OR_SCIENTIFIC, PLAIN_DECIMAL, strip_ctl

# Field names of the comma-separated regression text, in file order.
LR_FIELDS = ["Population", "Income", "Illiteracy", "LifeExp", "Murder", "HSGrad", "Frost", "Area"]

_CTL_EDGES = r"^[\x00-\x20]+|[\x00-\x20]+\z"


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """A text file or folder as ``(line_id, line)`` rows; line ids are unique
    and increase with file order within each input split."""
    return spark.read.text(path).select(F.monotonically_increasing_id().alias("line_id"),
                                        F.col("value").alias("line"))


def parse_lr_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Lines with exactly eight comma-separated decimal fields (control
    characters and spaces around a field allowed) -> eight named doubles."""
    fields = F.transform(F.split(F.col("line"), ",", -1), lambda x: F.regexp_replace(x, _CTL_EDGES, ""))
    ok = (F.size("_f") == len(LR_FIELDS)) & F.forall("_f", lambda x: x.rlike(PLAIN_DECIMAL))
    t = lines.withColumn("_f", fields).withColumn("_ok", F.coalesce(ok, F.lit(False)))
    keep = [c for c in ("line_id", "file") if c in lines.columns]
    good = t.where("_ok").select(*keep, *[F.col("_f")[i].try_cast("double").alias(n)
                                          for i, n in enumerate(LR_FIELDS)])
    bad = t.where(~F.col("_ok")).select(*keep, "line")
    return good, bad


def sparse_libsvm_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """LIBSVM lines -> (line_id, label, indices, values), however wide the data.

    A valid line is non-empty, starts with a numeric label, and continues with
    ``index:value`` tokens (index >= 1, strictly rising)."""
    toks = F.split(strip_ctl("line"), " +")
    t = lines.withColumn("_t", toks).withColumn("_pairs", F.slice("_t", 2, F.greatest(F.size("_t") - 1, F.lit(0))))
    pair_ok = F.forall("_pairs", lambda x: x.rlike(r"^[0-9]+:" + DECIMAL_OR_SCIENTIFIC[1:]))
    t = t.withColumn("_idx", F.transform("_pairs", lambda x: F.substring_index(x, ":", 1).try_cast("long")))
    rising = (F.size("_idx") < 2) | F.forall(
        F.sequence(F.lit(2), F.greatest(F.size("_idx"), F.lit(2))),
        lambda i: F.element_at("_idx", i) > F.element_at("_idx", i - 1))
    ok = ((strip_ctl("line") != "") & F.element_at("_t", 1).rlike(DECIMAL_OR_SCIENTIFIC)
          & pair_ok & F.forall("_idx", lambda i: i >= 1) & rising)
    t = t.withColumn("_ok", F.coalesce(ok, F.lit(False)))
    good = t.where("_ok").select(
        "line_id", F.element_at("_t", 1).try_cast("double").alias("label"), F.col("_idx").alias("indices"),
        F.transform("_pairs", lambda x: F.substring_index(x, ":", -1).try_cast("double")).alias("values"))
    return good, t.where(~F.col("_ok")).select("line_id", "line")


def parse_libsvm_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """LIBSVM lines -> (line_id, label, features as a dense array).

    The feature count d is the largest index over all valid lines, found by one
    aggregate and attached without collecting anything."""
    good, bad = sparse_libsvm_lines(lines)
    width = good.agg(F.coalesce(F.max(F.array_max("indices")), F.lit(0)).alias("_d"))
    # each value behind the zeros since the one before, then the zeros at the end
    dense = F.expr(
        "concat(flatten(transform(values, (v, i) -> concat("
        "array_repeat(0D, int(indices[i] - if(i = 0, 0L, indices[i - 1]) - 1)), array(v)))), "
        "array_repeat(0D, int(_d - coalesce(try_element_at(indices, -1), 0L))))")
    return good.crossJoin(F.broadcast(width)).select("line_id", "label", dense.alias("features")), bad
