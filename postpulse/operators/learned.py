"""Learned text models: an in-domain sentence sentiment regressor, topical
clustering of wish texts, subject categories and extractive summaries.

Feature extraction is plain column expressions; models are Spark ML
estimators trained and applied as distributed jobs.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, IDF
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions.sentiment import MAX_CLASS, NEGATION_REACH, words

# Common English negation words. A word after one of these (within three
# words) counts with the opposite sign, so the model learns one weight per
# word that negation flips, instead of separate weights for "good" and
# "not good".
NEGATION_WORDS = [
    "not", "no", "never", "neither", "nor", "nothing", "nobody", "none", "cannot", "without",
    "don't", "doesn't", "didn't", "isn't", "aren't", "wasn't", "weren't", "can't", "won't",
    "wouldn't", "shouldn't", "couldn't", "haven't", "hasn't", "hadn't",
]
HASH_FEATURES = 1024
REGULARIZATION = 0.05


def _negated_flags(ws: Column) -> Column:
    negs = F.array(*[F.lit(w) for w in NEGATION_WORDS])
    return F.transform(
        ws,
        lambda w, i: F.exists(
            F.slice(ws, F.greatest(i - (NEGATION_REACH - 1), F.lit(1)), F.least(i, F.lit(NEGATION_REACH))),
            lambda x: F.array_contains(negs, x),
        ),
    )


def sentence_features(df: DataFrame, sentence: str = "sentence", num_features: int = HASH_FEATURES) -> DataFrame:
    """Adds `features`: hashed word counts, negated words counted as -1."""
    ws = words(sentence)
    zipped = F.arrays_zip(ws.alias("w"), _negated_flags(ws).alias("n"))
    with_words = df.withColumn("_z", zipped).select(
        "*",
        F.transform(F.filter("_z", lambda z: ~z["n"]), lambda z: z["w"]).alias("_pos"),
        F.transform(F.filter("_z", lambda z: z["n"]), lambda z: z["w"]).alias("_neg"),
    )
    pos = HashingTF(inputCol="_pos", outputCol="_a", numFeatures=num_features).transform(with_words)
    both = HashingTF(inputCol="_neg", outputCol="_b", numFeatures=num_features).transform(pos)
    signed = F.zip_with(vector_to_array("_a"), vector_to_array("_b"), lambda x, y: x - y)
    return both.withColumn("features", array_to_vector(signed)).drop("_z", "_pos", "_neg", "_a", "_b")


def train_sentence_model(labelled: DataFrame, reg: float = REGULARIZATION) -> LinearRegressionModel:
    """Fits a regularised least-squares model of the class from the features.

    The normal-equation solver makes one pass over the data (a
    features-by-features Gram matrix, aggregated across partitions).
    """
    lr = LinearRegression(labelCol="label", regParam=reg, elasticNetParam=0.0, solver="normal")
    return lr.fit(sentence_features(labelled).select("features", F.col("label").cast("double")))


def predicted_class(model: LinearRegressionModel, df: DataFrame, sentence: str = "sentence") -> DataFrame:
    """Adds `predicted`: the rounded prediction clamped to 0..4."""
    out = model.transform(sentence_features(df, sentence))
    cls = F.least(F.greatest(F.round("prediction"), F.lit(0)), F.lit(MAX_CLASS)).cast("int")
    return out.withColumn("predicted", cls).drop("features", "prediction")


def _tokens(text: str) -> Column:
    return F.regexp_extract_all(F.lower(F.col(text)), F.lit(r"[a-z][a-z']+"), 0)


def cluster_texts(docs: DataFrame, k: int = 8, text: str = "tweet_text", seed: int = 7) -> DataFrame:
    """(id, cluster): k-means over TF-IDF word weights (cosine distance)."""
    from pyspark.ml.clustering import KMeans

    tok = docs.where(F.col(text).isNotNull()).select("id", _tokens(text).alias("words"))
    tf = HashingTF(inputCol="words", outputCol="tf", numFeatures=1 << 14).transform(tok)
    idf = IDF(inputCol="tf", outputCol="features", minDocFreq=2).fit(tf)
    feats = idf.transform(tf)
    km = KMeans(k=k, seed=seed, distanceMeasure="cosine", featuresCol="features", predictionCol="cluster")
    model = km.fit(feats)
    return model.transform(feats).select("id", F.col("cluster").cast("int"))


def cluster_terms(clustered: DataFrame, docs: DataFrame, text: str = "tweet_text", top: int = 5) -> DataFrame:
    """(cluster, rank, term, n): the most frequent terms of each cluster."""
    terms = (
        docs.select("id", F.explode(_tokens(text)).alias("term"))
        .join(clustered, "id")
        .groupBy("cluster", "term")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    w = Window.partitionBy("cluster").orderBy(F.col("n").desc(), F.col("term").asc())
    return terms.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top).select("cluster", "rank", "term", "n")


# Subject categories and the word stems that signal them, matched at the start
# of a word of the lower-cased text.
CATEGORY_TERMS = {
    "health": ["health", "sick", "ill", "doctor", "hospital", "recover", "surgery", "cancer", "heal"],
    "exams": ["exam", "test", "school", "grade", "study", "class", "college", "universit", "homework"],
    "travel": ["travel", "trip", "flight", "vacation", "holiday", "beach", "visit", "journey"],
    "work": ["job", "work", "boss", "office", "interview", "career", "salary"],
    "family": ["family", "mom", "dad", "mother", "father", "sister", "brother", "baby", "kids"],
    "love": ["love", "crush", "boyfriend", "girlfriend", "date", "marry", "wedding"],
    "weather": ["rain", "snow", "sun", "weather", "storm", "summer", "winter"],
    "entertainment": ["movie", "show", "concert", "song", "music", "game", "party"],
}
OTHER = "other"


def categorize(docs: DataFrame, text: str = "tweet_text", categories: dict | None = None) -> DataFrame:
    """(id, category): every category whose stems occur; 'other' when none does.

    The category table is a small parameter turned into one regular
    expression per category, evaluated map-side with no join.
    """
    cats = categories or CATEGORY_TERMS
    lower = F.lower(F.col(text))
    flags = [
        F.when(lower.rlike(r"\b(" + "|".join(stems) + r")"), F.lit(name))
        for name, stems in sorted(cats.items())
    ]
    found = F.filter(F.array(*flags), lambda c: c.isNotNull())
    return docs.select(
        "id",
        F.explode(F.when(F.size(found) > 0, found).otherwise(F.array(F.lit(OTHER)))).alias("category"),
    )


def summarize_by_hour(sentences: DataFrame, top: int = 3) -> DataFrame:
    """(hour, rank, id, pos, sentence, score): the most representative sentences
    of each hour.

    A sentence's score is the mean, over its distinct words, of the share of
    the hour's sentences containing that word (a centroid score). Word
    frequencies are aggregated per (hour, word) before being joined back.
    """
    sw = sentences.select(
        "hour", "id", "pos", F.explode(F.array_distinct(_tokens("sentence"))).alias("word")
    )
    n_sent = sentences.groupBy("hour").agg(F.count(F.lit(1)).alias("n"))
    df_word = sw.groupBy("hour", "word").agg(F.count(F.lit(1)).alias("df"))
    scored = (
        sw.join(df_word, ["hour", "word"])
        .join(n_sent, "hour")
        .groupBy("hour", "id", "pos")
        .agg(F.avg(F.col("df") / F.col("n")).alias("score"))
    )
    w = Window.partitionBy("hour").orderBy(F.col("score").desc(), F.col("id").asc(), F.col("pos").asc())
    ranked = scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.join(sentences.select("id", "pos", "sentence"), ["id", "pos"]).select(
        "hour", "rank", "id", "pos", "sentence", "score"
    )

