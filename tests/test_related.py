"""Search by related rows, and scores by a model of one's own. All rows are made up for the tests."""

import os

import pytest
from pyspark.sql import functions as F

from postpulse import schemas
from postpulse.functions.scoring import model_score
from postpulse.operators.related import some_hashtag, some_mentioned_user, wish as wish_is
from postpulse.plans import feed, stored, upkeep
from tests.rows import B, feed_df, lexicon_df, post, wish, wishes_df, write_tables


@pytest.fixture()
def tables(spark, scratch):
    wishes = [wish(1, 10, "I wish", 0), wish(1, 10, "I wish", 0), wish(2, 11, None, 5), wish(3, 10, "hope", 9), wish(4, 99, "no author", 9)]
    mentions = [(B + 1, 11), (B + 1, 11), (B + 1, 12), (B + 2, 12), (B + 3, 77), (B + 4, 11)]
    tags = [(B + 1, "Hope"), (B + 1, "hope"), (B + 1, "rain"), (B + 2, "unknown"), (B + 3, "RAIN")]
    return write_tables(
        spark,
        os.path.join(scratch, "in"),
        wishes=wishes_df(spark, wishes),
        profiles=spark.createDataFrame([(10, "Ann", None), (11, "Bo", "b.png"), (12, "Cy", ""), (12, "Di", "x")], schemas.PROFILES),
        mention_links=spark.createDataFrame(mentions, schemas.MENTION_LINKS),
        hashtags=spark.createDataFrame([("hope",), ("rain",)], schemas.HASHTAGS),
        hashtag_links=spark.createDataFrame(tags, schemas.HASHTAG_LINKS),
        polarity_words=lexicon_df(spark),
        post_feed=feed_df(spark, [post(5, "I wish. It rains!"), post(6, "hope", created=1)]),
    )


def ids(df):
    return [r.id - B for r in df.collect()]


def test_conditions_combine_and_every_wish_is_found_by_one_or_its_opposite(spark, tables):
    search = lambda where, **more: ids(stored.search_related_wishes(spark, tables, where, **more))
    hope, rain = some_hashtag(F.col("hashtag") == "hope"), some_hashtag(F.col("hashtag") == "rain")
    pictured = some_mentioned_user(F.col("profile_picture_url") != "")
    assert search(rain) == [1, 3] and search(rain & ~hope) == [3] and search(hope | ~rain) == [1, 2]
    assert search(pictured) == [1] and search(~pictured) == [2, 3]
    texted = wish_is(F.col("tweet_text").contains("wish"))  # null for the second wish
    assert search(texted) == [1] and search(~texted) == [2, 3]
    by_ann = wish_is(F.col("username") == "Ann")
    assert search(by_ann & (pictured | rain), order_by=[F.col("id").desc()], limit=1) == [3]
    assert search(rain | ~rain, offset=2) == [3]


def test_a_wish_comes_with_all_its_users_and_tags(spark, tables):
    rows = {r.id - B: r for r in stored.search_related_wishes(spark, tables, wish_is(F.lit(True))).collect()}
    assert [tuple(u) for u in rows[1].mentioned_users] == [(11, "Bo", "b.png"), (12, "Cy", "")]
    assert rows[1].hashtags == ["hope", "rain"]
    assert rows[2].hashtags == [] and rows[3].mentioned_users == []


def always(value):
    return lambda: lambda sentences: [value] * len(sentences)


def test_rescoring_with_a_model(spark, tables, scratch):
    out = os.path.join(scratch, "out")
    threes = upkeep.rescore_stored_wishes(spark, tables, always(3), out).collect()
    assert len(threes) == 5 and {r.sentiment for r in threes if r.tweet_text} == {3.0}
    assert [r.sentiment for r in threes if r.tweet_text is None] == [None]
    # The next version takes the place of the first as a whole.
    by_length = lambda: lambda sentences: [min(len(s), 4) for s in sentences]
    assert {r.sentiment for r in upkeep.rescore_stored_wishes(spark, tables, by_length, out).collect()} == {4.0, None}
    with pytest.raises(Exception, match="class from 0 to 4"):
        upkeep.rescore_stored_wishes(spark, tables, always(5), out)
    assert sorted(os.listdir(os.path.join(out, "wishes")))[:2] == ["v000000", "v000001"]


def test_feed_scores_by_a_model_are_weighted_by_length(spark, tables):
    first_word = lambda: lambda sentences: [4 if s.startswith("It") else 0 for s in sentences]
    got = {r.id - B: r.sentiment for r in feed.score_sentiment(spark, tables, first_word).collect()}
    assert got == {5: pytest.approx(4 * 9 / 16), 6: 0.0}


def test_the_model_is_loaded_once_for_each_task(spark, scratch):
    """Two tasks with fifty batches each."""
    log = os.path.join(scratch, "loads")

    def load():
        with open(log, "a") as file:
            file.write("x")
        return lambda sentences: [2] * len(sentences)

    texts = spark.range(100).select(F.lit("a wish").alias("text")).repartition(2)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    try:
        assert texts.select(F.sum(model_score("text", load))).first()[0] == 200
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    with open(log) as file:
        assert file.read() == "xx"
