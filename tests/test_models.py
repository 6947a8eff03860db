"""The Arrow-batched model path gives what the native stand-in gives."""

from pyspark.sql import functions as F

from marketlens.operators.models import BatchModel, stand_in_predictor
from marketlens.plans import news as NQ
from marketlens.plans import posts as Q
from marketlens.session import ship_package


def test_batched_stand_in_equals_native_for_posts(spark, odd):
    ship_package(spark)
    model = BatchModel("stand-in", stand_in_predictor, batch_size=7)
    got = {r.id: r.polarity for r in Q.post_sentiment(spark, odd, model=model).collect()}
    want = {r.id: r.polarity for r in Q.post_sentiment(spark, odd).collect()}
    assert got == want


def test_batched_stand_in_equals_native_for_news(spark, sf0001):
    ship_package(spark)
    model = BatchModel("stand-in", stand_in_predictor, batch_size=3)
    cols = ["Dt", "href", "News", "ranking", "label"]
    got = sorted(tuple(r) for r in NQ.news_sentiment(spark, sf0001, model=model).select(cols).collect())
    want = sorted(tuple(r) for r in NQ.news_sentiment(spark, sf0001).select(cols).collect())
    assert got == want


def test_null_texts_never_reach_the_model(spark):
    ship_package(spark)
    df = spark.createDataFrame([(1, "abc"), (2, None)], "id int, t string")
    model = BatchModel("stand-in", stand_in_predictor)
    rows = {r.id: r.l for r in df.select("id", model.logits(F.col("t")).alias("l")).collect()}
    assert rows[2] is None and len(rows[1]) == 3
