"""Jobs that train and apply learned text models."""

from __future__ import annotations

import os

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions import sentiment as sn
from postpulse.functions.time import hour_start
from postpulse.operators import learned, normalize
from postpulse.operators.partitioning import spread_if_narrow
from postpulse.operators.dedupe import wishes_once_per_id
from postpulse.session import new_run_dir
from postpulse.tables import Tables

HOLDOUT_MODULUS = 5


def holdout(labelled: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(train, held_out): sentences with `sentence_id % 5 == 0` are held out."""
    held = (F.col("sentence_id") % HOLDOUT_MODULUS) == 0
    return labelled.where(~held), labelled.where(held)


def train_sentiment_model(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Trains on the labelled sentences, saves the model, and returns
    (sentence_id, label, predicted) for the held-out sentences."""
    t = Tables(spark, tables_dir)
    train, held = holdout(t.sentence_labels)
    model = learned.train_sentence_model(train)
    model.write().overwrite().save(model_dir or os.path.join(new_run_dir(spark, "model"), "sentence_sentiment"))
    return learned.predicted_class(model, held).select("sentence_id", "label", "predicted")


def apply_sentiment_model(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Scores the feed's wishes with a saved sentence model (trained first when
    no model folder is given): length-weighted mean of sentence classes."""
    if model_dir is None:
        model_dir = os.path.join(new_run_dir(spark, "model"), "sentence_sentiment")
        train_sentiment_model(spark, tables_dir, model_dir)
    # Loaded once on the driver; its coefficients travel with the plan.
    model = LinearRegressionModel.load(model_dir)
    t = Tables(spark, tables_dir)
    wishes = normalize.wishes_once(t.post_feed).select("id", "text")
    sents = sn.sentence_rows(spread_if_narrow(wishes, t.post_feed))
    classes = learned.predicted_class(model, sents).withColumnRenamed("predicted", "class")
    scores = sn.weighted_score(classes)
    return wishes.select("id").join(scores, "id", "left").select("id", "sentiment")


def cluster_wish_texts(spark: SparkSession, tables_dir: str, k: int = 8) -> DataFrame:
    """(id, cluster) for every stored wish with text, by TF-IDF k-means."""
    wishes = wishes_once_per_id(Tables(spark, tables_dir).wishes)
    return learned.cluster_texts(wishes, k)


def categorize_wishes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(id, category) for every stored wish."""
    return learned.categorize(wishes_once_per_id(Tables(spark, tables_dir).wishes))


def extractive_summaries(spark: SparkSession, tables_dir: str, top: int = 3) -> DataFrame:
    """The most representative wish sentences of each hour of the feed."""
    posts = normalize.wishes_once(Tables(spark, tables_dir).post_feed)
    with_hour = posts.select("id", "text", hour_start("created_at").alias("hour"))
    return learned.summarize_by_hour(sn.sentence_rows(with_hour, "id", "text", keep=("hour",)), top)


def cluster_terms(spark: SparkSession, tables_dir: str, k: int = 8, top: int = 5) -> DataFrame:
    """(cluster, rank, term, n): the words that name each text cluster."""
    wishes = wishes_once_per_id(Tables(spark, tables_dir).wishes)
    return learned.cluster_terms(learned.cluster_texts(wishes, k), wishes, top=top)
