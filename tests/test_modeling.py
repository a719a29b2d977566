import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeshore.ml import clustering, features as feats, models
from lakeshore.plans import modeling, modeling_sql
from lakeshore.results import saved
from lakeshore.streaming.messages import decode_trip_messages
from tests.oracle import check_against_sql

CASES = [
    (modeling.features_job, modeling_sql.TRIP_FEATURES_SQL),
    (modeling.correlations_job, modeling_sql.DURATION_CORRELATIONS_SQL),
    (modeling.category_index_job, modeling_sql.CATEGORY_INDEX_SQL),
    (modeling.label_rank_job, modeling_sql.DURATION_LABEL_RANK_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_modeling_matches_sql(spark, data_root, job, sql, scale):
    data_dir = f"{data_root}/{scale}"
    check_against_sql(job(spark, data_dir), sql, data_dir, rel=1e-6)


@pytest.fixture(scope="module")
def split_rows(spark, data_root):
    return modeling.train_test(spark, f"{data_root}/sf0.01")


def _rmse_ratio(spark, scored, train, test):
    rmse = models.regression_metrics(scored).first().rmse
    base = models.baseline_rmse(train, test).first()[0]
    return rmse / base


def test_split_is_keyed_disjoint_and_complete(spark, data_root, scratch):
    rows = modeling.split_job(spark, f"{data_root}/sf0.01", out=f"{scratch}/split")
    n = rows.count()
    share = rows.filter("split = 'train'").count() / n
    assert abs(share - 0.7) <= 3 / math.sqrt(n)
    assert rows.select("tripID").distinct().count() == n
    again = modeling.split_job(spark, f"{data_root}/sf0.01", out=f"{scratch}/split2")
    assert rows.exceptAll(again).count() == 0
    moved = modeling.features_job(spark, f"{data_root}/sf0.01").repartition(7).withColumn(
        "split", feats.split_label("tripID", seed=modeling.SPLIT_SEED)).select("tripID", "split")
    assert rows.exceptAll(moved).count() == 0


@pytest.mark.parametrize("regressor,bound", [(lambda: models.linear(100), 0.7),
                                             (lambda: models.linear(10, 0.3, 0.8), 0.75),
                                             (lambda: models.forest(30, 3), 0.8)],
                         ids=["linear", "elastic_net", "forest"])
def test_models_beat_the_mean(spark, split_rows, regressor, bound):
    train, test = split_rows
    scored = models.score(models.fit(train, regressor()), test)
    assert scored.count() == test.count()
    assert _rmse_ratio(spark, scored, train, test) <= bound
    complete = test.dropna(subset=models.NUMERIC_FEATURES)
    assert scored.join(complete.select("tripID"), "tripID").filter("prediction is null").count() == 0


def test_forest_is_repeatable_and_in_range(spark, split_rows):
    train, test = split_rows
    a = models.score(models.fit(train, models.forest(30, 3)), test)
    b = models.score(models.fit(train, models.forest(30, 3)), test)
    assert a.exceptAll(b).count() == 0
    lo, hi = train.agg(F.min("duration"), F.max("duration")).first()
    assert a.filter((F.col("prediction") < lo) | (F.col("prediction") > hi)).count() == 0


def test_forest_tasks_get_a_limited_number_of_rows(spark, split_rows, monkeypatch):
    fitted = []
    monkeypatch.setattr(models, "ROWS_PER_TASK", 500)
    monkeypatch.setattr(models, "duration_pipeline", lambda regressor: type("Seen", (), {"fit": lambda self, rows: fitted.append(rows)})())
    models.fit(split_rows[0].coalesce(1), models.forest(30, 3))
    sizes = [r["count"] for r in fitted[0].groupBy(F.spark_partition_id()).count().collect()]
    complete = split_rows[0].dropna(subset=models.NUMERIC_FEATURES + ["PULocationID", "duration"]).count()
    assert sum(sizes) == complete and max(sizes) < 1000 < complete


def test_large_forest_does_not_depend_on_files(spark, split_rows, monkeypatch):
    monkeypatch.setattr(models, "ROWS_PER_TASK", 500)
    train, test = split_rows
    one, other = (models.score(models.fit(rows, models.forest(5, 3)), test) for rows in (train.coalesce(1), train.repartition(7)))
    assert one.exceptAll(other).count() == 0


def test_save_reload_scores_the_same(spark, split_rows, scratch):
    train, test = split_rows
    model = models.fit(train, models.linear(100))
    before = models.score(model, test)
    after = models.score(models.load(models.save(model, f"{scratch}/m")), test)
    diff = before.alias("a").join(after.alias("b"), "tripID").select(
        F.max(F.abs(F.col("a.prediction") - F.col("b.prediction")))).first()[0]
    assert diff is None or diff < 1e-6
    # A zone never seen in training and a NULL category still score.
    odd = test.limit(2).withColumn("PULocationID", F.lit(999999).cast("bigint"))
    assert models.score(model, odd).filter("prediction is null").count() == 0


def test_metrics_match_direct_formulas(spark):
    df = spark.createDataFrame([(1, 10, 12.0), (2, 20, 18.0), (3, 30, None), (4, 40, 41.0)],
                               "tripID long, duration long, prediction double")
    m = models.regression_metrics(df).first()
    err = np.array([2.0, -2.0, 1.0])
    y = np.array([10.0, 20.0, 40.0])
    assert m.rows == 3 and math.isclose(m.mse, (err ** 2).mean()) and math.isclose(m.rmse ** 2, m.mse)
    assert math.isclose(m.mae, np.abs(err).mean())
    assert math.isclose(m.r2, 1 - (err ** 2).sum() / ((y - y.mean()) ** 2).sum())


def test_closest_and_residuals(spark):
    df = spark.createDataFrame([(1, 10, 10.9), (2, 10, 10.2), (3, 20, 25.5), (4, 7, -0.5), (5, 30, None)],
                               "tripID long, duration long, prediction double")
    got = [tuple(r) for r in models.closest_predictions(df, 3).collect()]
    assert got == [(10, 10), (20, 25), (7, 0)]
    res = {r.tripID: r.residual for r in models.residuals(df).collect()}
    assert math.isclose(res[3], -5.5) and res[5] is None


def test_silhouette_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    pts = np.vstack([rng.normal(c, 1.0, size=(30, 3)) for c in (0, 5, 12)])
    rows = [(i, float(x), float(y), float(z)) for i, (x, y, z) in enumerate(pts)]
    df = spark.createDataFrame(rows, "tripID long, trip_distance double, duration double, fare double")
    _, assigned = clustering.cluster_trips(df, 3, 1)
    got = clustering.silhouette(assigned).first()
    a = assigned.orderBy("tripID").toPandas()
    X = a[["trip_distance", "duration", "fare"]].to_numpy()
    lab = a["cluster"].to_numpy()
    d = ((X[:, None, :] - X[None, :, :]) ** 2).sum(-1)
    s = []
    for i in range(len(X)):
        own = lab == lab[i]
        ai = d[i, own].mean()
        bi = min(d[i, lab == c].mean() for c in set(lab) if c != lab[i])
        s.append(0.0 if own.sum() == 1 else (bi - ai) / max(ai, bi))
    assert got.k == 3 and math.isclose(got.silhouette, float(np.mean(s)), rel_tol=1e-9)


def test_clusters_are_a_fixed_point(spark, data_root):
    out = modeling.clusters_job(spark, f"{data_root}/sf0.01")
    rows = modeling._cluster_rows(spark, f"{data_root}/sf0.01").join(
        out.filter("cluster is not null"), "tripID").toPandas()
    centres = rows.groupby("cluster")[["center_distance", "center_duration", "center_fare"]].first()
    means = rows.groupby("cluster")[["trip_distance", "duration", "fare"]].mean()
    assert np.allclose(centres.to_numpy(), means.to_numpy(), rtol=1e-9)
    X = rows[["trip_distance", "duration", "fare"]].to_numpy()
    C = centres.to_numpy()
    nearest = centres.index.to_numpy()[((X[:, None, :] - C[None, :, :]) ** 2).sum(-1).argmin(1)]
    assert (nearest == rows["cluster"].to_numpy()).mean() > 0.999
    assert modeling.silhouette_job(spark, f"{data_root}/sf0.01").first().silhouette > 0.5


def test_stream_scoring_equals_batch(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    streamed = modeling.stream_score_job(spark, data_dir)
    train, _ = modeling.train_test(spark, data_dir)
    model = models.fit(train, models.forest(30, 3))
    rows = feats.trip_features(decode_trip_messages(spark.read.parquet(f"{data_dir}/trip_messages.parquet"))
                               .withColumn("tripID", F.col("sequenceNumber")))
    batch = modeling.score_pairs(models.score(model, rows)).select("actual", "prediction")
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_training_pipeline_restarts_from_folders(spark, data_root, scratch):
    out = modeling.training_pipeline_job(spark, f"{data_root}/sf0.01", work=f"{scratch}/job")
    assert out.columns == ["tripID", "duration", "prediction", "residual"]
    features = saved(spark, f"{scratch}/job/features")
    train = spark.read.parquet(f"{features}/split=train")
    test = spark.read.parquet(f"{features}/split=test")
    assert _rmse_ratio(spark, out, train, test) <= 0.75
    again = models.score(models.load(saved(spark, f"{scratch}/job/model")), test)
    assert again.select("tripID", "prediction").exceptAll(out.select("tripID", "prediction")).count() == 0


def test_training_pipeline_goes_on_where_it_stopped(spark, data_root, scratch, monkeypatch):
    work, data_dir = f"{scratch}/job", f"{data_root}/sf0.001"

    def stop(*args, **kwargs):
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patch:
        patch.setattr(models, "score", stop)
        with pytest.raises(RuntimeError):
            modeling.training_pipeline_job(spark, data_dir, work=work)
    # The stages before the failure are finished, so neither cleaning nor training runs again.
    monkeypatch.setattr(modeling, "clean_trips", stop)
    monkeypatch.setattr(models, "fit", stop)
    first = modeling.training_pipeline_job(spark, data_dir, work=work)
    assert first.count() > 0
    monkeypatch.setattr(models, "score", stop)
    assert modeling.training_pipeline_job(spark, data_dir, work=work).exceptAll(first).count() == 0


def test_reports_use_the_saved_model(spark, data_root, monkeypatch):
    data_dir = f"{data_root}/sf0.001"
    scored = modeling.linear_model_job(spark, data_dir)
    modeling.forest_job(spark, data_dir)

    def stop(*args, **kwargs):
        raise AssertionError("trained although a model is saved")

    monkeypatch.setattr(models, "fit", stop)
    residuals = modeling.residuals_job(spark, data_dir)
    assert residuals.select("tripID", "fitted").exceptAll(scored.select("tripID", "prediction")).count() == 0
    assert residuals.count() == scored.count()
    assert modeling.closest_predictions_job(spark, data_dir).count() == 15
    assert modeling.stream_score_job(spark, data_dir).count() > 0


def test_added_trips_are_trained_on_and_scored(spark, data_root, scratch):
    trips = spark.read.parquet(f"{data_root}/sf0.001/trips.parquet")
    scored = []
    for part in (0, 1):
        trips.filter(F.pmod(F.xxhash64("tripID"), F.lit(2)) == part).write.mode("append").parquet(f"{scratch}/trips.parquet")
        assert modeling.residuals_job(spark, scratch).count() == modeling.train_test(spark, scratch)[1].count()
        scored.append(modeling.training_pipeline_job(spark, scratch).count())
    assert scored[0] < scored[1] == modeling.training_pipeline_job(spark, f"{data_root}/sf0.001").count()


def test_model_compare(spark, data_root):
    rows = {r.model: r for r in modeling.model_compare_job(spark, f"{data_root}/sf0.01").collect()}
    assert set(rows) == {"first_half", "second_half"}
    assert rows["first_half"].holdout_rows == rows["second_half"].holdout_rows
    a, b = rows["first_half"].rmse, rows["second_half"].rmse
    assert abs(a - b) / max(a, b) <= 0.2
    train, test = modeling.train_test(spark, f"{data_root}/sf0.01")
    assert max(a, b) <= 0.7 * models.baseline_rmse(train, test).first()[0]


def test_feature_vectors_have_unit_length(spark, data_root):
    for scale in ("sf0.01", "odd"):
        out = modeling.feature_vectors_job(spark, f"{data_root}/{scale}")
        assert out.filter(F.col("features").isNotNull()).select(F.size("features")).distinct().count() == 1
        square = F.aggregate("normalized", F.lit(0.0), lambda acc, x: acc + x * x)
        wrong = out.filter(F.col("normalized").isNotNull() & (F.isnan(square) | (F.abs(square - 1) > 1e-9)))
        assert wrong.count() == 0 and out.filter(F.col("normalized").isNotNull()).count() > 0


def test_clusters_keep_every_trip(spark, data_root):
    data_dir = f"{data_root}/odd"
    out = modeling.clusters_job(spark, data_dir)
    rows = modeling._cluster_rows(spark, data_dir)
    assert out.count() == rows.count()
    missing = "trip_distance is null or duration is null or fare is null"
    assert out.filter("cluster is null").count() == rows.filter(missing).count() > 0


def test_models_are_judged_on_the_same_rows(spark, data_root):
    rows = {r["model"]: r["rows"] for r in modeling.metrics_job(spark, f"{data_root}/odd").collect()}
    assert len(rows) == 3 and len(set(rows.values())) == 1



def test_stream_scoring_follows_a_new_forest(spark, data_root, scratch):
    """More trips mean a new forest; the stream's result then equals one batch scored with it."""
    source = f"{data_root}/sf0.001"
    trips = spark.read.parquet(f"{source}/trips.parquet")
    spark.read.parquet(f"{source}/trip_messages.parquet").write.parquet(f"{scratch}/trip_messages.parquet")
    trips.write.parquet(f"{scratch}/trips.parquet")
    first = modeling.stream_score_job(spark, scratch).collect()
    slower = trips.withColumn("tpep_dropoff_datetime", F.col("tpep_dropoff_datetime") + F.expr("interval 20 minutes"))
    slower.withColumn("tripID", -F.col("tripID")).write.mode("append").parquet(f"{scratch}/trips.parquet")
    streamed = modeling.stream_score_job(spark, scratch)
    rows = feats.trip_features(decode_trip_messages(spark.read.parquet(f"{scratch}/trip_messages.parquet"))
                               .withColumn("tripID", F.col("sequenceNumber")))
    scored = models.score(modeling.trained(spark, scratch, "forest"), rows)
    batch = modeling.score_pairs(scored).select("actual", "prediction")
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    assert sorted(first) != sorted(streamed.collect())


def test_clustering_goes_on_until_it_settles(spark):
    rows = spark.createDataFrame([(float(i * i % 977), i % 50, float(i % 13)) for i in range(2000)],
                                 "trip_distance double, duration int, fare double")
    usual, hurried = (clustering.cluster_trips(rows, max_iter=n)[1] for n in (200, 2))
    centres = ["center_trip_distance", "center_duration", "center_fare"]
    assert sorted(usual.select(centres).distinct().collect()) == sorted(hurried.select(centres).distinct().collect())
