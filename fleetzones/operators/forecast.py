"""What past windows and trips say about the next: occupancy forecasts and fare estimates."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetzones import defaults
from fleetzones.functions import as_timestamp, hour_of_day, plus_minutes
from fleetzones.operators import elastic_net


def occupancy_forecast(summary: DataFrame, as_of, minutes: int = defaults.WINDOW_MINUTES,
                       reg: float = defaults.ROAD_FIT_REG, alpha: float = defaults.ROAD_FIT_ALPHA) -> DataFrame:
    """Vehicles that each zone will hold in the window that begins at ``as_of``.

    ``summary`` has one row for every zone and window of a span of more than a day
    that ends at ``as_of``.  One linear model for all zones learns from the two windows before
    and the one a day before.  A zone's windows make up one group of its window function:
    one small row for each half hour of the span."""
    known = summary.select("window_start", "bh", F.col("aggregated_quantity").alias("quantity"))
    asked = known.select("bh").distinct().select(as_timestamp(as_of).alias("window_start"), "bh", F.lit(None).cast("int").alias("quantity"))
    order = Window.partitionBy("bh").orderBy("window_start")
    before = [F.lag("quantity", n).over(order) for n in (1, 2, 24 * 60 // minutes)]
    rows = known.union(asked).select("window_start", "bh", F.col("quantity").alias("label"), F.array(*before).alias("features"))
    sums = elastic_net.product_sums(rows.where("label is not null and features[2] is not null"))
    forecast = F.lit(None).cast("double")
    if sums:
        start, *weights = elastic_net.fit(sums[0], reg, alpha).tolist()
        forecast = sum((F.get("features", F.lit(i)) * w for i, w in enumerate(weights)), F.lit(start))
    return rows.where("label is null").select(
        "window_start", plus_minutes("window_start", minutes).alias("window_end"), "bh",
        F.get("features", F.lit(0)).alias("last_quantity"), forecast.alias("forecast"))


def fare_estimates(trips: DataFrame, cell: float = 0.01, reg: float = defaults.ELASTIC_NET_REG,
                   alpha: float = defaults.ELASTIC_NET_ALPHA) -> DataFrame:
    """Every trip with the fare that its distance, hour, pickup and drop-off cell suggest.

    The model learns from all trips with a fare; hours and cells that none of them has add
    nothing.  Without any fare the estimate is null."""
    def place(end):
        return F.concat_ws(" ", *(F.floor(F.col(f"{end}_{c}") / cell).cast("string") for c in ("lon", "lat")))

    rows = trips.select("*", (F.col("distance_m") / 1000).alias("km"), hour_of_day("pickup_time").cast("string").alias("hour"),
                        place("pickup").alias("from"), place("dropoff").alias("to"))
    kept = [F.col(c) for c in trips.columns if c != "distance_m"]
    train = rows.where("fare is not null")
    if train.isEmpty():
        return rows.select(*kept, F.lit(None).cast("double").alias("estimate"))
    kinds = ["hour", "from", "to"]
    index, flags = [f"{k}_index" for k in kinds], [f"{k}_flags" for k in kinds]
    model = Pipeline(stages=[
        # what is unknown gets the last index, which has no flag
        StringIndexer(inputCols=kinds, outputCols=index, handleInvalid="keep", stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=index, outputCols=flags, dropLast=True),
        VectorAssembler(inputCols=["km", *flags], outputCol="features"),
        LinearRegression(labelCol="fare", predictionCol="estimate", regParam=reg, elasticNetParam=alpha, maxIter=1000, tol=1e-10),
    ]).fit(train)
    return model.transform(rows).select(*kept, "estimate")
