"""Trip-duration regression: one pipeline of encoders and a regressor, fitted on training rows.

The label is the duration in seconds. Features are the pickup zone (indexed
by frequency, then one-hot), the distance, six calendar parts and the rate
code. Encoders are fitted on training rows only; zones unseen in training map
to an all-zero one-hot vector, so scoring never rejects a row. A row missing a
numeric feature gets a NULL prediction.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import and_

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUMERIC_FEATURES = ["trip_distance", "pickup_hour", "pickup_day", "pickup_day_month", "pickup_minute",
                    "pickup_week", "pickup_month", "RatecodeID"]
LABEL = "duration"
# A forest keeps every feature of a training row at hand, over 1 KB with one place for each zone.
ROWS_PER_TASK = 100_000


def linear(max_iter: int = 100, reg: float = 0.0, l1_ratio: float = 0.0) -> LinearRegression:
    """Least squares (unpenalised by default; ``reg``/``l1_ratio`` give the elastic net)."""
    return LinearRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=reg,
                            elasticNetParam=l1_ratio)


def forest(trees: int = 30, depth: int = 3, seed: int = 7) -> RandomForestRegressor:
    """Random-forest regression with a fixed seed, so refits give the same trees."""
    return RandomForestRegressor(featuresCol="features", labelCol="label", numTrees=trees, maxDepth=depth,
                                 seed=seed)


def duration_pipeline(regressor) -> Pipeline:
    """Zone indexer and one-hot encoder, feature assembler, then the regressor."""
    return Pipeline(stages=[
        StringIndexer(inputCol="PULocationID", outputCol="PUid", stringOrderType="frequencyDesc",
                      handleInvalid="keep"),
        OneHotEncoder(inputCols=["PUid"], outputCols=["PUvec"], handleInvalid="keep"),
        VectorAssembler(inputCols=["PUvec"] + NUMERIC_FEATURES, outputCol="features", handleInvalid="keep"),
        regressor,
    ])


def with_label(df: DataFrame) -> DataFrame:
    """The duration as the double ``label`` column the regressors train on."""
    return df.withColumn("label", F.col(LABEL).cast("double"))


def in_even_parts(rows: DataFrame, most: int) -> DataFrame:
    """Deal rows over partitions of about ``most`` rows; up to ``most`` rows in all stay as they are.

    Equal tables give equal partitions in equal order, whatever files they are read from.
    """
    parts = math.ceil(rows.count() / most)
    if parts <= 1:
        return rows
    parts = max(parts, rows.sparkSession.sparkContext.defaultParallelism)
    return rows.repartition(parts, *rows.columns).sortWithinPartitions(*rows.columns)


def fit(train: DataFrame, regressor) -> PipelineModel:
    """Fit the pipeline on training rows with every feature present.

    The regressors persist their own training instances for their passes over
    the rows, so the input is not cached here. A forest's instances are many times
    larger than the rows in their files, so its tasks get a limited number of rows.
    """
    needed = NUMERIC_FEATURES + ["PULocationID", "label"]
    rows = with_label(train).dropna(subset=needed)
    if isinstance(regressor, RandomForestRegressor):
        rows = in_even_parts(rows.select(needed), ROWS_PER_TASK)
    return duration_pipeline(regressor).fit(rows)


def score(model: PipelineModel, df: DataFrame, keep: list[str] = ("tripID", LABEL)) -> DataFrame:
    """Predictions of a fitted pipeline; a row missing a numeric feature gets NULL from every model."""
    out = model.transform(with_label(df))
    complete = reduce(and_, [F.col(c).isNotNull() for c in NUMERIC_FEATURES])
    pred = F.when(complete & ~F.isnan("prediction"), F.col("prediction"))
    return out.select(*keep, pred.alias("prediction"))


def save(model: PipelineModel, path: str, replace: bool = False) -> str:
    """Save a fitted pipeline; an existing folder is replaced only when ``replace`` asks for it."""
    writer = model.write()
    (writer.overwrite() if replace else writer).save(path)
    return path


def load(path: str) -> PipelineModel:
    """A fitted pipeline saved by ``save``, with its encoders."""
    return PipelineModel.load(path)


def regression_metrics(scored: DataFrame, label: str = LABEL, name: str | None = None) -> DataFrame:
    """Rows, RMSE, MSE, MAE and R² over rows with a prediction, in one pass."""
    rows = scored.filter(F.col("prediction").isNotNull())
    err = F.col("prediction") - F.col(label).cast("double")
    agg = rows.agg(F.count(F.lit(1)).alias("rows"), F.avg(err * err).alias("mse"), F.avg(F.abs(err)).alias("mae"),
                   F.sum(err * err).alias("_sse"),
                   (F.var_pop(F.col(label).cast("double")) * F.count(F.lit(1))).alias("_sst"))
    out = agg.select("rows", F.sqrt("mse").alias("rmse"), "mse", "mae",
                     (F.lit(1.0) - F.try_divide(F.col("_sse"), F.when(F.col("_sst") > 0, F.col("_sst"))))
                     .alias("r2"))
    return out if name is None else out.select(F.lit(name).alias("model"), *out.columns)


def baseline_rmse(train: DataFrame, test: DataFrame, label: str = LABEL) -> DataFrame:
    """RMSE on the test rows of predicting the training mean (the bar a model must beat)."""
    mean = train.select(F.avg(F.col(label).cast("double"))).scalar()
    err = F.col(label).cast("double") - mean
    return test.agg(F.sqrt(F.avg(err * err)).alias("baseline_rmse"))


def closest_predictions(scored: DataFrame, n: int = 15, label: str = LABEL) -> DataFrame:
    """The ``n`` distinct (actual, prediction) integer pairs with the least error (truncated toward zero)."""
    pairs = scored.select(F.col(label).cast("int").alias("actuals"),
                          F.col("prediction").cast("int").alias("prediction")).distinct()
    err = F.abs(F.col("prediction") - F.col("actuals"))
    return pairs.orderBy(err.asc_nulls_last(), F.col("actuals").asc(), F.col("prediction").asc_nulls_last()).limit(n)


def residuals(scored: DataFrame, label: str = LABEL) -> DataFrame:
    """Fitted value and observed minus fitted, for a residual plot."""
    return scored.select("tripID", F.col(label).alias("observed"), F.col("prediction").alias("fitted"),
                         (F.col(label) - F.col("prediction")).alias("residual"))
