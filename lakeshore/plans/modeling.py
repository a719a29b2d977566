"""Trip-duration modelling jobs: features, encodings, split, models, metrics, clusters, scoring.

All jobs share one feature table and one keyed split, so every model is
trained and judged on the same rows.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.ml import PipelineModel
from pyspark.ml.feature import Normalizer, OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.ml import clustering, features as feats, models
from lakeshore.plans.trips import clean_trips
from lakeshore.results import reuse, saved, write_new
from lakeshore.session import job_dir, new_work_dir, table_path
from lakeshore.sources.files import read_table_file
from lakeshore.streaming.jobs import live_result, message_job_dir, message_stream

CORRELATION_COLUMNS = ["dropoff", "trip_distance", "PULocationID", "DOLocationID", "RatecodeID", "payment_type",
                       "fare", "extra", "duration", "pickup_hour", "pickup_day", "pickup_day_month",
                       "pickup_minute", "pickup_week", "pickup_month"]
SPLIT_SEED = 42
HALF_YEAR = "2019-07-01 00:00:00"
REGRESSORS = {
    "linear": lambda: models.linear(100),
    "elastic_net": lambda: models.linear(10, 0.3, 0.8),
    "forest": lambda: models.forest(30, 3),
}


def features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-ready trips: typed columns, duration, calendar parts and the validity filter."""
    return feats.trip_features(read_table_file(spark, data_dir, "trips"))


def correlations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of each numeric feature with the duration, strongest positive first."""
    return feats.correlations(features_job(spark, data_dir), "duration", CORRELATION_COLUMNS)


def category_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency indexes of the four categorical trip columns, one row per model-ready trip."""
    return feats.index_categories(features_job(spark, data_dir))


def feature_vectors(df: DataFrame) -> DataFrame:
    """Indexed categories one-hot encoded, assembled with the numeric features, scaled to unit L2 norm.

    A trip that lacks a numeric feature has NULL for both vectors.
    """
    indexed = feats.category_indexer().fit(df).transform(df)
    cats = list(feats.CATEGORY_OUTPUTS.values())
    vecs = [f"{c}_vec" for c in cats]
    encoded = OneHotEncoder(inputCols=cats, outputCols=vecs, handleInvalid="keep").fit(indexed).transform(indexed)
    assembled = VectorAssembler(inputCols=["PUid_vec"] + models.NUMERIC_FEATURES, outputCol="features",
                                handleInvalid="keep").transform(encoded)
    scaled = Normalizer(inputCol="features", outputCol="normalized", p=2.0).transform(assembled)
    complete = reduce(and_, [F.col(c).isNotNull() for c in models.NUMERIC_FEATURES])
    return scaled.select("tripID", *[F.when(complete, vector_to_array(c)).alias(c) for c in ("features", "normalized")])


def feature_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot, assembled and unit-length feature vectors of the model-ready trips."""
    return feature_vectors(features_job(spark, data_dir))


def label_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The duration replaced by its frequency rank, one row per model-ready trip."""
    return feats.index_label(features_job(spark, data_dir), "duration", "actuals")


def split_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Label every feature row train or test by its key, and write the two sets to two folders."""
    work = out or new_work_dir(spark, "split")
    labelled = features_job(spark, data_dir).withColumn("split", feats.split_label("tripID", seed=SPLIT_SEED))
    labelled.write.partitionBy("split").parquet(work)
    return spark.read.parquet(work).select("tripID", "split")


def train_test(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Model-ready trips cut 70/30 into training and test rows by trip id."""
    return tuple(feats.split(features_job(spark, data_dir), (0.7, 0.3), SPLIT_SEED))


def trip_job_dir(spark: SparkSession, name: str, data_dir: str) -> str:
    """The lasting folder of one job's results over the trip table as it is now."""
    return job_dir(spark, name, table_path(data_dir, "trips"), grows=False)


def train(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Fit a duration model on the training rows; save it and its predictions of the test rows for later jobs."""
    train_rows, test_rows = train_test(spark, data_dir)
    model = models.fit(train_rows, REGRESSORS[name]())
    write_new(spark, trip_job_dir(spark, f"model_{name}", data_dir), lambda path: models.save(model, path))
    folder = trip_job_dir(spark, f"predictions_{name}", data_dir)
    return spark.read.parquet(write_new(spark, folder, models.score(model, test_rows).write.parquet))


def trained(spark: SparkSession, data_dir: str, name: str) -> PipelineModel:
    """The duration model saved last for these trips; trained now only if none is saved."""
    folder = trip_job_dir(spark, f"model_{name}", data_dir)
    if saved(spark, folder) is None:
        train(spark, data_dir, name)
    return models.load(saved(spark, folder))


def predictions(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Test rows as scored when the model was trained last on these trips; trained now only if it never was."""
    path = saved(spark, trip_job_dir(spark, f"predictions_{name}", data_dir))
    return spark.read.parquet(path) if path else train(spark, data_dir, name)


def linear_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit least squares of the duration on training rows, save it and score the test rows."""
    return train(spark, data_dir, "linear")


def elastic_net_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit penalised linear regression of the duration on training rows; score the test rows."""
    return train(spark, data_dir, "elastic_net")


def forest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random-forest regression of the duration on training rows; score the test rows."""
    return train(spark, data_dir, "forest")


def metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE, MSE, MAE and R² of the three duration models, as trained last, on the shared test rows."""
    return reduce(DataFrame.unionByName, [
        models.regression_metrics(predictions(spark, data_dir, name), name=name) for name in REGRESSORS])


def closest_predictions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen distinct truncated (actual, predicted) durations with the least error of the linear model."""
    return models.closest_predictions(predictions(spark, data_dir, "linear"), 15)


def residuals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted value and residual of every test row of the linear model."""
    return models.residuals(predictions(spark, data_dir, "linear"))


def _cluster_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return features_job(spark, data_dir).filter((F.col("duration") > 0) & (F.col("duration") < 50000))


def clusters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three clusters of trips by distance, duration and fare; the fitted model is saved."""
    model, assigned = clustering.cluster_trips(_cluster_rows(spark, data_dir), 3, 1)
    write_new(spark, trip_job_dir(spark, "model_kmeans", data_dir), model.write().save)
    return assigned.select("tripID", "cluster", F.col("center_trip_distance").alias("center_distance"),
                           "center_duration", "center_fare")


def silhouette_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean silhouette (squared Euclidean) of the three-cluster trip clustering."""
    _, assigned = clustering.cluster_trips(_cluster_rows(spark, data_dir), 3, 1)
    return clustering.silhouette(assigned)


def model_compare_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Models trained on first-half and second-half training rows, judged on one holdout."""
    train_rows, test = train_test(spark, data_dir)
    pickup = F.col("dropoff") - F.col("duration")
    cut = F.unix_timestamp(F.lit(HALF_YEAR).cast("timestamp"))
    holdout = test.count()
    out = None
    for name, part in [("first_half", train_rows.filter(pickup < cut)),
                       ("second_half", train_rows.filter(pickup >= cut))]:
        scored = models.score(models.fit(part, models.linear(100)), test)
        m = models.regression_metrics(scored).select(
            F.lit(name).alias("model"), F.lit(part.count()).cast("bigint").alias("train_rows"),
            F.lit(holdout).cast("bigint").alias("holdout_rows"), "rmse")
        out = m if out is None else out.unionByName(m)
    return out


def save_and_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the linear model, save it with its encoders, reload it and score every feature row."""
    train(spark, data_dir, "linear")
    return models.score(trained(spark, data_dir, "linear"), features_job(spark, data_dir), ["tripID"])


def training_pipeline_job(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Clean, build features, split, train the penalised model, predict the test rows, report residuals.

    Each stage starts from what the one before it wrote to ``work``, and a
    stage that finished there is not done again. Changed trips get another folder
    by default; with ``work``, name a new one for them.
    """
    work = work or trip_job_dir(spark, "duration_training", data_dir)

    def clean(path: str) -> None:
        clean_trips(read_table_file(spark, data_dir, "trips")).write.parquet(path)

    def build_features(path: str) -> None:
        rows = feats.trip_features(spark.read.parquet(cleaned))
        rows.withColumn("split", feats.split_label("tripID", seed=SPLIT_SEED)).write.partitionBy("split").parquet(path)

    def fit(path: str) -> None:
        models.save(models.fit(spark.read.parquet(f"{features}/split=train"), REGRESSORS["elastic_net"]()), path)

    def predict(path: str) -> None:
        models.score(models.load(model), spark.read.parquet(f"{features}/split=test")).write.parquet(path)

    cleaned = reuse(spark, f"{work}/cleaned", clean)
    features = reuse(spark, f"{work}/features", build_features)
    model = reuse(spark, f"{work}/model", fit)
    scored = spark.read.parquet(reuse(spark, f"{work}/predictions", predict))
    return scored.select("tripID", "duration", "prediction",
                         (F.col("duration") - F.col("prediction")).alias("residual"))


def score_pairs(scored: DataFrame) -> DataFrame:
    """Distinct integer (actual, prediction) pairs of the rows that got a prediction."""
    return (scored.filter(F.col("prediction").isNotNull()).select(F.col("duration").cast("int").alias("actual"),
                          F.col("prediction").cast("int").alias("prediction"))
            .groupBy("actual", "prediction").agg(F.count(F.lit(1)).alias("rows")))


def stream_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the decoded message stream with the saved forest; distinct pairs by error.

    After the forest was trained anew, the stream starts over with the new one.
    """
    rows = feats.trip_features(message_stream(spark, data_dir).withColumn("tripID", F.col("sequenceNumber")))
    model = trained(spark, data_dir, "forest")
    pairs = score_pairs(models.score(model, rows))
    used = saved(spark, trip_job_dir(spark, "model_forest", data_dir))
    out = live_result(spark, pairs, "scored_pairs", message_job_dir(spark, "scored_pairs", data_dir, used))
    return out.select("actual", "prediction").orderBy(F.abs(F.col("prediction") - F.col("actual")).asc_nulls_last())
