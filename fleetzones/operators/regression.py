"""Linear models: road line fits, elastic net (MLlib) and gradient descent.

Everything that touches rows is a Spark aggregate or an MLlib estimator; the
driver only holds fitted weights and d x d moment matrices.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructField, StructType

from fleetzones import defaults
from fleetzones.operators.sizing import maybe_broadcast
from fleetzones.operators.zones import zone_profile

# Predictors of the regression text, in assembly order; Murder is the label.
PREDICTORS = ["Population", "Income", "Illiteracy", "LifeExp", "HSGrad", "Frost", "Area"]
LABEL = "Murder"


# ------------------------------------------------------------------ road fits

def _road_vertices(zones: DataFrame) -> DataFrame:
    usable = (F.col("pos_lon").isNotNull() & F.col("pos_lat").isNotNull()
              & ~F.isnan("pos_lon") & ~F.isnan("pos_lat"))
    roads = zone_profile(zones).where(F.col("kind") == "road").select("bh")
    return zones.where(usable).join(roads, "bh").select("bh", "id", "pos_lat", "pos_lon")


def road_fit_ols(zones: DataFrame) -> DataFrame:
    """Least-squares line of longitude on latitude per road (one aggregate)."""
    v = _road_vertices(zones)
    fit = v.groupBy("bh").agg(F.count(F.lit(1)).alias("n"),
                              F.var_pop("pos_lat").alias("_vx"),
                              F.regr_slope("pos_lon", "pos_lat").alias("_s"),
                              F.regr_intercept("pos_lon", "pos_lat").alias("_i"))
    ok = (F.col("n") >= 2) & (F.col("_vx") > 0)
    return (zone_profile(zones).where(F.col("kind") == "road").select("bh")
            .join(fit, "bh", "left")
            .select("bh", F.coalesce("n", F.lit(0)).cast("long").alias("n"),
                    F.when(ok, F.col("_s")).alias("slope"), F.when(ok, F.col("_i")).alias("intercept")))


def road_fit_regularized(zones: DataFrame, reg: float = defaults.ROAD_FIT_REG,
                         alpha: float = defaults.ROAD_FIT_ALPHA) -> DataFrame:
    """Elastic-net line per road in closed form from population moments:
    slope = soft(cov, reg*alpha) / (var_x + reg*(1-alpha)/sd_y)."""
    v = _road_vertices(zones)
    m = v.groupBy("bh").agg(F.count(F.lit(1)).alias("n"),
                            F.covar_pop("pos_lat", "pos_lon").alias("cov"),
                            F.var_pop("pos_lat").alias("vx"), F.stddev_pop("pos_lon").alias("sy"),
                            F.avg("pos_lat").alias("mx"), F.avg("pos_lon").alias("my"))
    k = F.lit(reg * alpha)
    soft = F.signum("cov") * F.greatest(F.abs("cov") - k, F.lit(0.0))
    slope = F.when(F.col("n").isNull() | (F.col("n") == 0), F.lit(None).cast("double")) \
        .when(F.col("sy") == 0, F.lit(0.0)) \
        .otherwise(soft / (F.col("vx") + F.lit(reg * (1 - alpha)) / F.col("sy")))
    return (zone_profile(zones).where(F.col("kind") == "road").select("bh")
            .join(m, "bh", "left")
            .select("bh", F.coalesce("n", F.lit(0)).cast("long").alias("n"), slope.alias("slope"), "my", "mx")
            .select("bh", "n", "slope", (F.col("my") - F.col("slope") * F.col("mx")).alias("intercept")))


def road_residuals(zones: DataFrame) -> DataFrame:
    """Every usable road vertex scored by both of its road's lines."""
    ols = road_fit_ols(zones).select("bh", F.col("slope").alias("s1"), F.col("intercept").alias("i1"))
    reg = road_fit_regularized(zones).select("bh", F.col("slope").alias("s2"), F.col("intercept").alias("i2"))
    p1 = F.col("i1") + F.col("s1") * F.col("pos_lat")
    p2 = F.col("i2") + F.col("s2") * F.col("pos_lat")
    return (_road_vertices(zones).join(ols, "bh").join(reg, "bh")
            .select("bh", "id", "pos_lat", "pos_lon", p1.alias("prediction_ols"),
                    (F.col("pos_lon") - p1).alias("re_ols"), p2.alias("prediction_reg"),
                    (F.col("pos_lon") - p2).alias("re_reg")))


def score_against_road(rows: DataFrame, zones: DataFrame) -> DataFrame:
    """Offset of road pings from their road's least-squares axis."""
    fit = road_fit_ols(zones).select("bh", "slope", "intercept")
    pred = F.col("intercept") + F.col("slope") * F.col("pos_lat")
    return (rows.join(maybe_broadcast(fit), "bh", "left")
            .select(*rows.columns, pred.alias("prediction"), (F.col("pos_lon") - pred).alias("re")))


# ---------------------------------------------------------------- elastic net

def assemble_features(parsed: DataFrame) -> DataFrame:
    """Seven predictors as one feature list, Murder as label."""
    return parsed.select("line_id", "file", F.col(LABEL).alias("label"),
                         F.array(*[F.col(c) for c in PREDICTORS]).alias("features"))


def elastic_net_model(train: DataFrame, reg: float = defaults.ELASTIC_NET_REG,
                      alpha: float = defaults.ELASTIC_NET_ALPHA, max_iter: int = 100,
                      tol: float = 1e-12):
    """Fit MLlib's elastic-net linear regression (standardised penalty,
    unpenalised intercept) on rows with ``features`` (array) and ``label``."""
    data = train.select(array_to_vector("features").alias("features"), "label")
    lr = LinearRegression(featuresCol="features", labelCol="label", regParam=reg,
                          elasticNetParam=alpha, maxIter=max_iter, tol=tol,
                          fitIntercept=True, standardization=True)
    return lr.fit(data)


def model_report(spark: SparkSession, model, label: str = LABEL, names=PREDICTORS) -> DataFrame:
    """One row with the parameters the model was trained with and its weights."""
    row = (float(model.getRegParam()), float(model.getElasticNetParam()), int(model.getMaxIter()),
           bool(model.getFitIntercept()), bool(model.getStandardization()), label, list(names),
           [float(w) for w in model.coefficients.toArray()], float(model.intercept))
    return spark.createDataFrame([row], (
        "reg_param double, elastic_net_param double, max_iter int, fit_intercept boolean, standardization boolean, "
        "label string, features array<string>, coefficients array<double>, intercept double"))


def coefficient_rows(spark: SparkSession, model, names=PREDICTORS) -> DataFrame:
    rows = [(0, "intercept", float(model.intercept))]
    rows += [(i + 1, n, float(w)) for i, (n, w) in enumerate(zip(names, model.coefficients.toArray()))]
    schema = StructType([StructField("position", IntegerType()), StructField("name", StringType()),
                         StructField("value", DoubleType())])
    return spark.createDataFrame(rows, schema)


def predict(model, rows: DataFrame) -> DataFrame:
    """Rows with ``features`` (array) scored by the model: adds ``prediction``."""
    data = rows.withColumn("_fv", array_to_vector("features"))
    return model.setFeaturesCol("_fv").transform(data).drop("_fv")


def error_metrics(scored: DataFrame, pred: str = "prediction", label: str = "label") -> DataFrame:
    """mse, rmse, r2, mae and explained variance (mean squared deviation of the
    prediction from the label mean) in one aggregate over the scored rows."""
    m = scored.agg(F.count(F.lit(1)).alias("n"),
                   F.avg((F.col(pred) - F.col(label)) ** 2).alias("mse"),
                   F.avg(F.abs(F.col(pred) - F.col(label))).alias("mae"),
                   F.var_pop(label).alias("_vy"), F.avg(label).alias("_my"),
                   F.avg(pred).alias("_mp"), F.var_pop(pred).alias("_vp"))
    ev = F.col("_vp") + (F.col("_mp") - F.col("_my")) ** 2
    return m.select("n", "mse", F.sqrt("mse").alias("rmse"),
                    (1 - F.try_divide("mse", "_vy")).alias("r2"), "mae", ev.alias("explained_variance"))


def training_summary_row(spark: SparkSession, model, train: DataFrame) -> DataFrame:
    """n, rmse and r2 of the model on its training rows, plus solver iterations
    and objective history."""
    metrics = error_metrics(predict(model, train)).select("n", "rmse", "r2")
    s = model.summary
    extra = spark.createDataFrame(
        [(int(s.totalIterations), [float(x) for x in s.objectiveHistory])],
        StructType([StructField("iterations", IntegerType()),
                    StructField("objective_history", ArrayType(DoubleType()))]))
    return metrics.crossJoin(extra)


# ----------------------------------------------------------- gradient descent

def feature_moments(rows: DataFrame, d: int) -> tuple[int, np.ndarray, np.ndarray]:
    """n, X'X and X'y over rows with ``features`` (array of length d) and
    ``label``, summed by one distributed vector aggregate."""
    x = F.col("features")
    outer = F.flatten(F.transform(x, lambda a: F.transform(x, lambda b: a * b)))
    xy = F.transform(x, lambda a: a * F.col("label"))
    vec = array_to_vector(F.concat(outer, xy, F.array(F.lit(1.0))))
    total = rows.select(vec.alias("v")).agg(Summarizer.sum(F.col("v")).alias("s")).first()
    if total is None or total["s"] is None:
        return 0, np.zeros((d, d)), np.zeros(d)
    s = total["s"].toArray()
    n = int(round(s[-1]))
    return n, s[: d * d].reshape(d, d), s[d * d: d * d + d]


def _descend(gradient, d: int, iterations: int, tol: float) -> tuple[np.ndarray, int]:
    """Full-batch steps of 1/sqrt(i) against ``gradient(weights)``, stopping from step 2
    once the update is below tol * max(|w|, 1).  Returns the weights and steps taken."""
    w = np.zeros(d)
    for i in range(1, iterations + 1):
        new = w - gradient(w) / math.sqrt(i)
        done = i >= 2 and np.linalg.norm(new - w) < tol * max(np.linalg.norm(new), 1.0)
        w = new
        if done:
            break
    return w, i


def gradient_descent(rows: DataFrame, d: int, iterations: int = defaults.GD_ITERATIONS,
                     tol: float = defaults.GD_TOLERANCE):
    """Full-batch gradient descent for least squares without intercept.

    The full-batch gradient is (X'X w - X'y) / n, so one aggregate of the
    moments (d x d numbers) replaces a pass over the rows for every step.
    Wide rows go to ``sparse_gradient_descent``.  Returns (weights, steps taken)."""
    n, xtx, xty = feature_moments(rows, d) if d else (0, None, None)
    if n == 0:
        return np.zeros(d), 0
    return _descend(lambda w: (xtx @ w - xty) / n, d, iterations, tol)


def _gradient_sums(shared):
    """A task's sum of x (x . w - y) over its rows, for the features they have."""
    def run(batches):
        weights = shared.value
        total = np.zeros(len(weights))
        for batch in batches:
            rows = batch.column(1)
            at, owner = rows.flatten().to_numpy() - 1, pc.list_parent_indices(rows).to_numpy()
            values = batch.column(2).flatten().to_numpy()
            error = np.bincount(owner, values * weights[at], len(rows)) - batch.column(0).to_numpy()
            total += np.bincount(at, values * error[owner], len(weights))
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["feature", "total"])
    return run


def sparse_gradient_descent(rows: DataFrame, d: int, iterations: int = defaults.GD_ITERATIONS,
                            tol: float = defaults.GD_TOLERANCE) -> tuple[np.ndarray, int]:
    """The same descent over rows of ``label``, ``indices`` (from 1) and ``values``.

    Each step is one distributed sum of the gradient, so memory grows with the number of
    features and not with its square."""
    spark = rows.sparkSession
    rows = rows.select("label", "indices", "values").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = rows.count()
        if not n or not d:
            return np.zeros(d), 0

        def gradient(w: np.ndarray) -> np.ndarray:
            shared = spark.sparkContext.broadcast(w)
            sums = rows.mapInArrow(_gradient_sums(shared), "feature long, total double").groupBy("feature").agg(
                F.sum("total").alias("total")).toArrow()
            shared.unpersist()
            g = np.zeros(d)
            g[sums["feature"].to_numpy()] = sums["total"].to_numpy()
            return g / n

        return _descend(gradient, d, iterations, tol)
    finally:
        rows.unpersist()


def predict_sparse(rows: DataFrame, weights: np.ndarray) -> DataFrame:
    """Sparse rows with ``prediction``, w . x, by one lookup for each of their values."""
    spark = rows.sparkSession
    shared = spark.sparkContext.broadcast(weights)

    def run(batches):
        for batch in batches:
            lists = batch.column(batch.schema.get_field_index("indices"))
            values = batch.column(batch.schema.get_field_index("values")).flatten().to_numpy()
            dot = np.bincount(pc.list_parent_indices(lists).to_numpy(), values * shared.value[lists.flatten().to_numpy() - 1], len(lists))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(dot, pa.float64())], names=[*batch.schema.names, "prediction"])

    return rows.mapInArrow(run, StructType(rows.schema.fields + [StructField("prediction", DoubleType())]))


def weight_rows(spark: SparkSession, weights: np.ndarray, steps: int) -> DataFrame:
    rows = [(0, float(steps))] + [(i + 1, float(v)) for i, v in enumerate(weights)]
    return spark.createDataFrame(rows, StructType([StructField("position", IntegerType()),
                                                   StructField("value", DoubleType())]))


def predict_linear(rows: DataFrame, weights: np.ndarray) -> DataFrame:
    """w . x per row as a Spark expression (no Python per row)."""
    wl = F.array(*[F.lit(float(v)) for v in weights]) if len(weights) else F.array().cast("array<double>")
    dot = F.aggregate(F.zip_with("features", wl, lambda a, b: F.coalesce(a * b, F.lit(0.0))),
                      F.lit(0.0), lambda acc, v: acc + v)
    return rows.withColumn("prediction", dot)


def feature_width(rows: DataFrame) -> int:
    r = rows.agg(F.max(F.size("features")).alias("d")).first()
    return int(r["d"] or 0)
