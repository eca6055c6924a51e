"""Ready-made regression and road-fit queries over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetzones import defaults
from fleetzones.operators import elastic_net
from fleetzones.operators import regression as rg
from fleetzones.session import new_run_dir
from fleetzones.sources.tables import LIBSVM_LINES, LR_LINES, read_table, read_zones
from fleetzones.sources.text_lines import parse_libsvm_lines, parse_lr_lines, sparse_libsvm_lines


def lr_scan(spark: SparkSession, d: str) -> DataFrame:
    return parse_lr_lines(read_table(spark, d, LR_LINES))[0]


def lr_rejects(spark: SparkSession, d: str) -> DataFrame:
    return parse_lr_lines(read_table(spark, d, LR_LINES))[1]


def libsvm_scan(spark: SparkSession, d: str) -> DataFrame:
    return parse_libsvm_lines(read_table(spark, d, LIBSVM_LINES))[0]


def feature_assembly(spark: SparkSession, d: str) -> DataFrame:
    return rg.assemble_features(lr_scan(spark, d))


def _split(spark, d):
    rows = feature_assembly(spark, d)
    return rows.where(F.col("file") == "train"), rows.where(F.col("file") == "score")


def elastic_net_coefficients(spark: SparkSession, d: str) -> DataFrame:
    train, _ = _split(spark, d)
    return rg.coefficient_rows(spark, rg.elastic_net_model(train))


def elastic_net_report(spark: SparkSession, d: str) -> DataFrame:
    """Training parameters, weights and intercept of the elastic-net model."""
    train, _ = _split(spark, d)
    return rg.model_report(spark, rg.elastic_net_model(train))


def elastic_net_training_summary(spark: SparkSession, d: str) -> DataFrame:
    train, _ = _split(spark, d)
    return rg.training_summary_row(spark, rg.elastic_net_model(train), train)


def elastic_net_predictions(spark: SparkSession, d: str) -> DataFrame:
    train, score = _split(spark, d)
    scored = rg.predict(rg.elastic_net_model(train), score)
    return scored.select("line_id", F.col("label").alias("Murder"), "prediction",
                         F.round("prediction", 1).alias("prediction_1dp"))


def elastic_net_metrics(spark: SparkSession, d: str) -> DataFrame:
    return rg.error_metrics(elastic_net_predictions(spark, d), label="Murder")


def elastic_net_tuning(spark: SparkSession, d: str, model_path: str | None = None) -> DataFrame:
    """Cross-validated error of every pair of penalties.  The model that the best pair gives on
    all training lines is saved for scoring, in the shared folder unless a path is given."""
    train, _ = _split(spark, d)
    tried = elastic_net.cross_validate(train, F.expr("pmod(line_id, 3)"), (0.03, 0.3, 3.0), (0.0, 0.5, 0.8))
    reg, alpha, error, _ = next(t for t in tried if t[-1])
    if error is not None:
        rg.elastic_net_model(train, reg, alpha).save(model_path or new_run_dir(spark, "elastic-net"))
    return spark.createDataFrame(tried, "reg_param double, elastic_net_param double, mean_rmse double, best boolean")


def _gd(spark, d):
    """Valid rows, weights and steps; narrow data is trained from its moments, wide data by
    a gradient per step, with the same weights."""
    rows = sparse_libsvm_lines(read_table(spark, d, LIBSVM_LINES))[0]
    width = rows.agg(F.coalesce(F.max(F.array_max("indices")), F.lit(0))).first()[0]
    if width > defaults.GD_MOMENT_FEATURES:
        return rows, *rg.sparse_gradient_descent(rows, width)
    return rows, *rg.gradient_descent(libsvm_scan(spark, d), width)


def gradient_descent_fit(spark: SparkSession, d: str) -> DataFrame:
    _, w, steps = _gd(spark, d)
    return rg.weight_rows(spark, w, steps)


def gradient_descent_predictions(spark: SparkSession, d: str) -> DataFrame:
    rows, w, _ = _gd(spark, d)
    return rg.predict_sparse(rows, w).select("line_id", "prediction", "label")


def regression_metrics(spark: SparkSession, d: str) -> DataFrame:
    return rg.error_metrics(gradient_descent_predictions(spark, d))


def road_fit_ols(spark: SparkSession, d: str) -> DataFrame:
    return rg.road_fit_ols(read_zones(spark, d))


def road_fit_regularized(spark: SparkSession, d: str) -> DataFrame:
    return rg.road_fit_regularized(read_zones(spark, d))


def road_residuals(spark: SparkSession, d: str) -> DataFrame:
    return rg.road_residuals(read_zones(spark, d))


def libsvm_rejects(spark: SparkSession, d: str) -> DataFrame:
    return parse_libsvm_lines(read_table(spark, d, LIBSVM_LINES))[1]
