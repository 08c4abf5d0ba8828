"""Opinion and activity reports over stored wishes and the landed feed.

Each report is one or two aggregates with partial aggregation before the
shuffle. Hot keys (one automated author, one dominant tag) are therefore
reduced map-side and never gathered into one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions import text as tx
from postpulse.functions.time import hour_start, stats_window_end, truncate_seconds, utc_date, utc_text
from postpulse.operators.dedupe import feed_once_per_id, wishes_once_per_id
from postpulse.operators.stats import NEUTRAL

DEFAULT_TOPICS = {"wishes": list(tx.WISH_TERMS)}


def _valid_score(c: str = "sentiment") -> Column:
    return F.col(c).isNotNull() & ~F.isnan(F.col(c))


def _mean_valid(c: str = "sentiment") -> Column:
    return F.avg(F.when(_valid_score(c), F.col(c)))


def sentiment_labels(wishes: DataFrame) -> DataFrame:
    """(id, sentiment, label) for every stored row."""
    return wishes.select("id", "sentiment", tx.sentiment_label("sentiment").alias("label"))


def unescape_quotes(wishes: DataFrame) -> DataFrame:
    """(id, tweet_text) with `&quot;` decoded; other entities kept."""
    return wishes.select("id", tx.unescape_quotes("tweet_text").alias("tweet_text"))


def utc_seconds(feed: DataFrame) -> DataFrame:
    """Arrival time truncated to the second and formatted as UTC text."""
    sec = truncate_seconds("received_at")
    return feed.select("id", "received_at", sec.alias("received_second"), utc_text(sec).alias("received_text"))


def opinion_by_hashtag(wishes: DataFrame, hashtag_links: DataFrame) -> DataFrame:
    """Per lower-cased tag: wishes carrying it, how many are scored, their mean,
    and how many are positive (> 2) or negative (< 2)."""
    stored = wishes_once_per_id(wishes).select("id", "sentiment")
    carried = (
        hashtag_links.select(F.col("tweet_id").alias("id"), tx.normalize_hashtag("hashtag").alias("hashtag"))
        .distinct()
    )
    valid = _valid_score()
    return (
        carried.join(stored, "id", "inner")
        .groupBy("hashtag")
        .agg(
            F.count(F.lit(1)).alias("wishes"),
            F.count_if(valid).alias("scored"),
            _mean_valid().alias("sentiment_average"),
            F.count_if(valid & (F.col("sentiment") > 2)).alias("positive"),
            F.count_if(valid & (F.col("sentiment") < 2)).alias("negative"),
        )
    )


def _label_counts() -> list[Column]:
    s = F.col("sentiment")
    invalid = s.isNull() | F.isnan(s)
    return [
        F.count_if(~invalid & (s <= 1)).alias("very_negative"),
        F.count_if(~invalid & (s > 1) & (s < 2)).alias("negative"),
        F.count_if(invalid | (s == 2)).alias("neutral"),
        F.count_if(~invalid & (s > 2) & (s < 3)).alias("positive"),
        F.count_if(~invalid & (s >= 3)).alias("very_positive"),
    ]


def sentiment_by_hour(wishes: DataFrame) -> DataFrame:
    """Per UTC hour: wishes, mean score and counts per display label."""
    stored = wishes_once_per_id(wishes).where(F.col("created_at").isNotNull())
    return stored.groupBy(hour_start("created_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("wishes"), _mean_valid().alias("sentiment_average"), *_label_counts()
    )


def opinion_by_term(scored_posts: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Per UTC hour and term: posts that carry it (case-sensitive substring),
    their mean score and the share of each display label."""
    terms = list(dict.fromkeys(terms))
    if not terms or not all(isinstance(t, str) and t.strip() for t in terms):
        raise ValueError("terms must be non-blank strings")
    carried = F.filter(F.array(*[F.lit(t) for t in terms]), lambda t: F.contains("text", t))
    rows = scored_posts.select(hour_start("created_at").alias("hour"), "sentiment", F.explode(carried).alias("term"))
    counts = rows.groupBy("hour", "term").agg(
        F.count(F.lit(1)).alias("posts"), _mean_valid().alias("sentiment_average"), *_label_counts()
    )
    labels = ["very_negative", "negative", "neutral", "positive", "very_positive"]
    return counts.select(
        "hour", "term", "posts", "sentiment_average", *[(F.col(c) / F.col("posts")).alias(c) for c in labels]
    )


def daily_mean_sentiment(wishes: DataFrame) -> DataFrame:
    """Per UTC day: wishes, scored wishes and the mean (2.0 when none is scored)."""
    stored = wishes_once_per_id(wishes).where(F.col("created_at").isNotNull())
    return (
        stored.groupBy(utc_date("created_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("wishes"), F.count_if(_valid_score()).alias("scored"), _mean_valid().alias("m"))
        .select("day", "wishes", "scored", F.when(F.col("scored") > 0, F.col("m")).otherwise(F.lit(NEUTRAL)).alias("sentiment_average"))
    )


def hashtag_daily_trend(wishes: DataFrame, hashtag_links: DataFrame, k: int = 10) -> DataFrame:
    """Per UTC day, the `k` most used lower-cased tags (repeats within a wish count).

    Counted per (day, tag) first; the ranking window then only sees one row
    per (day, tag), a size bounded by days times distinct tags.
    """
    stored = wishes_once_per_id(wishes).where(F.col("created_at").isNotNull()).select(
        "id", utc_date("created_at").alias("day")
    )
    counts = (
        hashtag_links.select(F.col("tweet_id").alias("id"), tx.normalize_hashtag("hashtag").alias("hashtag"))
        .join(stored, "id", "inner")
        .groupBy("day", "hashtag")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return rank_within(counts, ["day"], [F.col("count").desc(), F.col("hashtag").asc()], k).select(
        "day", "rank", "hashtag", "count"
    )


def rising_hashtags(wishes: DataFrame, hashtag_links: DataFrame, count: int = 10) -> DataFrame:
    """Per UTC hour, the `count` tags whose use grew most against the 24 hours before.

    rise = 24 * (wishes + 1) / (before + 24), so 1 is a tag's usual use, and a few
    wishes with a new tag don't outdo everything. Only tags above 1 are ranked, in
    hours that have a whole day of wishes before them.

    Counted per (hour, tag) first; the window over a tag then holds a row for each
    hour of its use, however popular it is.
    """
    stored = wishes_once_per_id(wishes).where(F.col("created_at").isNotNull())
    carried = hashtag_links.select(F.col("tweet_id").alias("id"), tx.normalize_hashtag("hashtag").alias("hashtag"))
    counts = (
        carried.distinct()
        .join(stored.select("id", hour_start("created_at").alias("hour")), "id")
        .groupBy("hour", "hashtag")
        .agg(F.count(F.lit(1)).alias("wishes"))
    )
    hour = 3600
    day_before = Window.partitionBy("hashtag").orderBy(F.unix_seconds("hour")).rangeBetween(-24 * hour, -hour)
    before = F.coalesce(F.sum("wishes").over(day_before), F.lit(0))
    first_full = wishes.select(F.min("created_at") + F.expr("interval 24 hours"))
    rising = (
        counts.withColumn("before", before)
        .withColumn("rise", 24 * (F.col("wishes") + 1) / (F.col("before") + 24))
        .where((F.col("rise") > 1) & (F.col("hour") >= first_full.scalar()))
    )
    order = [F.col("rise").desc(), F.col("wishes").desc(), F.col("hashtag").asc()]
    return rank_within(rising, ["hour"], order, count).select("hour", "rank", "hashtag", "wishes", "before", "rise")


def rank_within(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int) -> DataFrame:
    """Top `k` rows per key by `order`, numbered 1..k (partial limit before the shuffle)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def top_retweeted_origins(wishes: DataFrame, count: int = 20) -> DataFrame:
    """Original posts most often retweeted among stored wishes."""
    stored = wishes_once_per_id(wishes)
    counts = (
        stored.where(F.col("is_retweet"))
        .groupBy(F.col("retweet_tweet_id").alias("origin_id"))
        .agg(F.count(F.lit(1)).alias("retweets"))
    )
    ids = wishes.select(F.col("id").alias("origin_id")).distinct()
    flagged = counts.join(ids.withColumn("origin_stored", F.lit(True)), "origin_id", "left").select(
        "origin_id", "retweets", F.coalesce("origin_stored", F.lit(False)).alias("origin_stored")
    )
    return flagged.orderBy(F.col("retweets").desc(), F.col("origin_id").asc()).limit(count)


def author_activity(wishes: DataFrame) -> DataFrame:
    """Per author: wishes, retweets, first and last post time, mean score."""
    stored = wishes_once_per_id(wishes)
    return stored.groupBy("author").agg(
        F.count(F.lit(1)).alias("wishes"),
        F.count_if(F.coalesce(F.col("is_retweet"), F.lit(False))).alias("retweets"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
        _mean_valid().alias("sentiment_average"),
    )


def keyword_share_by_language(feed: DataFrame, terms=tx.WISH_TERMS) -> DataFrame:
    """Per source language (null its own group): posts, keyword matches, share."""
    match = F.coalesce(tx.contains_any("text", terms), F.lit(False))
    return (
        feed.groupBy("lang")
        .agg(F.count(F.lit(1)).alias("posts"), F.count_if(match).alias("matches"))
        .select("lang", "posts", "matches", (F.col("matches") / F.col("posts")).alias("match_share"))
    )


def topic_tracking(scored_posts: DataFrame, topics: Mapping[str, Sequence[str]] | None = None, lang: str = tx.WISH_LANG) -> DataFrame:
    """Per topic and UTC hour: matching posts (once per id) and their mean score.

    `scored_posts` must carry a `sentiment` column. Topics are a small
    parameter (name -> terms), expanded into one boolean column each, so a
    post is read once whatever the number of topics.
    """
    topics = dict(topics or DEFAULT_TOPICS)
    if not topics:
        raise ValueError("topics must not be empty")
    posts = scored_posts
    flags = [
        F.struct(F.lit(name).alias("topic"), F.coalesce(tx.contains_any("text", terms), F.lit(False)).alias("hit"))
        for name, terms in sorted(topics.items())
    ]
    exploded = posts.select(
        hour_start("created_at").alias("hour"), "sentiment", F.explode(F.array(*flags)).alias("t")
    ).where(F.col("t.hit"))
    return (
        exploded.groupBy("hour", F.col("t.topic").alias("topic"))
        .agg(F.count(F.lit(1)).alias("posts"), F.avg("sentiment").alias("m"))
        .select("hour", "topic", "posts", F.coalesce("m", F.lit(NEUTRAL)).alias("sentiment_average"))
    )


def english_posts_once(feed: DataFrame, lang: str = tx.WISH_LANG) -> DataFrame:
    """Posts in one language, once per id (first received, then smallest text)."""
    return feed_once_per_id(feed.where(tx.language_is("lang", lang)))
