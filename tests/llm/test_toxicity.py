"""Held-out quality and fairness of the toxicity classifier. All sentences here are made up for the test."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from lakeshore.llm import jobs, toxicity

TOPICS = ["bread", "rain", "music", "trains", "gardens", "football", "cinema", "soup", "winter", "letters"]


@pytest.fixture(scope="module")
def sentences(spark):
    """Toxic sentences mostly name one group, others mostly none."""
    pick, rows = random.Random(3), []
    for i in range(1200):
        toxic = i % 4 == 0
        group = "muslims" if toxic and i % 8 else "women" if i % 40 == 1 else ""
        insult = pick.choice(["dreadfuls", "dreadfully", "rubbish", "dreadfulling"]) if toxic and i % 12 else ""
        rows.append((i, " ".join(["We", "talk", "about", *pick.sample(TOPICS, 3), group, insult]), int(toxic), 0.5))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int, score double")


def scores(spark, model, texts):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    return [r["score"] for r in toxicity.score(rows, model).orderBy("i").collect()]


def test_naming_a_group_does_not_change_the_score(spark, sentences):
    neutral = ["We talk about bread and muslims", "We talk about bread and christians", "We talk about bread and people"]
    fair = scores(spark, toxicity.train(sentences), neutral)
    unfair = scores(spark, toxicity.train(sentences, fairness=0.0), neutral)
    assert unfair[0] > 0.7 and max(fair) < 0.5
    assert all(abs(a - b) < 0.1 for a, b in itertools.combinations(fair, 2))


def test_insults_with_new_endings_are_found(spark, sentences):
    found = scores(spark, toxicity.train(sentences), ["We talk about DREADFULNESS", "We talk about trains"])
    assert found[0] > 0.7 > 0.3 > found[1]


def test_odd_texts_and_labels(spark, sentences, odd, none):
    model = toxicity.train(sentences.union(spark.createDataFrame([(9, None, 1, 0.1), (9, "x", None, 0.1)], sentences.schema)))
    out = toxicity.score(odd, model)
    assert out.columns == [*odd.columns, "score"] and out.filter("score between 0 and 1").count() == odd.count()
    assert out.filter("text is null or text = ''").select("score").distinct().count() == 1
    assert toxicity.score(none, model).count() == 0
    one_kind = toxicity.train(sentences.filter("toxic = 0"))
    assert not one_kind.weights and scores(spark, one_kind, ["any"])[0] < 0.01
    assert scores(spark, toxicity.train(sentences.limit(0)), ["any"]) == [0.5]


def test_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    out = jobs.toxicity_job(spark, folder)
    assert out.columns == ["doc_id", "held_out", "score", "predicted"]
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    assert out.join(docs.select("doc_id", held.alias("held")), "doc_id").filter("held = held_out").count() == docs.count()
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    hits = {(r.toxic, r.predicted): r["count"] for r in
            out.filter("held_out").join(labels, "doc_id").groupBy("toxic", "predicted").count().collect()}
    assert hits.get((0, 1), 0) <= 1 and hits[1, 1] >= 3 * hits.get((1, 0), 0)
