"""Jobs over the stored wish tables: timelines, lookups, rankings, opinion
reports, document export and the integrity audit.

Every job takes `(spark, tables_dir, ...)`; parameters default to values
derived from the data (the busiest wish, the most active user), and intervals
to the ten minutes before now.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.operators import analytics, audit, export, lookups, rankings, related
from postpulse.operators.related import Condition, some_hashtag, some_mentioned_user
from postpulse.plans import params
from postpulse.session import new_run_dir
from postpulse.tables import Tables


# Ids that no stored row carries: a lookup on an empty table returns no rows.
NO_ID = -1


def _or_none(value, fallback):
    return fallback if value is None else value


def wishes_with_author(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return lookups.wishes_with_author(t.wishes, t.profiles)


def wishes_in_interval(spark: SparkSession, tables_dir: str, start=None, end=None, now=None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return lookups.wishes_in_interval(t.wishes, t.profiles, start, end, now)


def latest_wishes(spark: SparkSession, tables_dir: str, count: int = 20) -> DataFrame:
    t = Tables(spark, tables_dir)
    return lookups.latest_wishes(t.wishes, t.profiles, count)


def wish_by_id(spark: SparkSession, tables_dir: str, wish_id: int | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    if wish_id is None:
        wish_id = _or_none(params.busiest_wish(t.wishes, t.hashtag_links), NO_ID)
    return lookups.wish_by_id(t.wishes, t.profiles, wish_id)


def wish_mentions(spark: SparkSession, tables_dir: str, wish_id: int | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    if wish_id is None:
        wish_id = _or_none(params.busiest_wish(t.wishes, t.mention_links), NO_ID)
    return lookups.wish_mentions(t.mention_links, t.profiles, wish_id)


def wish_hashtags(spark: SparkSession, tables_dir: str, wish_id: int | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    if wish_id is None:
        wish_id = _or_none(params.busiest_wish(t.wishes, t.hashtag_links), NO_ID)
    return lookups.wish_hashtags(t.hashtag_links, t.hashtags, wish_id)


def list_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookups.list_users(Tables(spark, tables_dir).profiles)


def user_by_id(spark: SparkSession, tables_dir: str, user_id: int | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    if user_id is None:
        user_id = _or_none(params.most_frequent(t.wishes, "author"), NO_ID)
    return lookups.user_by_id(t.profiles, user_id)


def user_wishes(spark: SparkSession, tables_dir: str, user_id: int | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    if user_id is None:
        user_id = _or_none(params.most_frequent(t.wishes, "author"), NO_ID)
    return lookups.user_wishes(t.wishes, t.profiles, user_id)


def user_mentioned_in(spark: SparkSession, tables_dir: str, user_id: int | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    if user_id is None:
        user_id = _or_none(params.most_frequent(t.mention_links, "user_id"), NO_ID)
    return lookups.user_mentioned_in(t.wishes, t.profiles, t.mention_links, user_id)


def hashtag_wishes(spark: SparkSession, tables_dir: str, tag: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    if tag is None:
        tag = _or_none(params.most_used_tag(t.hashtag_links), "").upper()
    return lookups.hashtag_wishes(t.wishes, t.profiles, t.hashtag_links, tag)


def search_wishes(
    spark: SparkSession, tables_dir: str, where=None, order_by=None, offset: int = 0, limit: int | None = None
) -> DataFrame:
    t = Tables(spark, tables_dir)
    return lookups.search_wishes(t.wishes, t.profiles, t.mention_links, t.hashtag_links, where, order_by, offset, limit)


def search_related_wishes(
    spark: SparkSession, tables_dir: str, where: Condition | None = None, order_by=None, offset: int = 0, limit: int | None = None
) -> DataFrame:
    """Wishes by conditions on themselves, their author, mentioned users and tags.

    By default, those with a tag that contains `hope` and a mentioned user with a picture.
    """
    t = Tables(spark, tables_dir)
    if where is None:
        where = some_hashtag(F.col("hashtag").contains("hope")) & some_mentioned_user(F.col("profile_picture_url") != "")
    tables = t.wishes, t.profiles, t.mention_links, t.hashtags, t.hashtag_links
    return related.search_related_wishes(*tables, where, order_by, offset, limit)


def hashtag_counts(spark: SparkSession, tables_dir: str, start=None, end=None, now=None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return rankings.hashtag_counts(t.wishes, t.hashtag_links, t.hashtags, start, end, now)


def top_hashtags(spark: SparkSession, tables_dir: str, count: int = 6, start=None, end=None, now=None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return rankings.top_hashtags(t.wishes, t.hashtag_links, t.hashtags, count, start, end, now)


def mention_counts(spark: SparkSession, tables_dir: str, start=None, end=None, now=None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return rankings.mention_counts(t.wishes, t.mention_links, t.profiles, start, end, now)


def top_mentions(spark: SparkSession, tables_dir: str, count: int = 6, start=None, end=None, now=None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return rankings.top_mentions(t.wishes, t.mention_links, t.profiles, count, start, end, now)


def sentiment_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.sentiment_labels(Tables(spark, tables_dir).wishes)


def unescape_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.unescape_quotes(Tables(spark, tables_dir).wishes)


def opinion_by_hashtag(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return analytics.opinion_by_hashtag(t.wishes, t.hashtag_links)


def sentiment_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.sentiment_by_hour(Tables(spark, tables_dir).wishes)


def daily_mean_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.daily_mean_sentiment(Tables(spark, tables_dir).wishes)


def hashtag_daily_trend(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    t = Tables(spark, tables_dir)
    return analytics.hashtag_daily_trend(t.wishes, t.hashtag_links, k)


def rising_hashtags(spark: SparkSession, tables_dir: str, count: int = 10) -> DataFrame:
    t = Tables(spark, tables_dir)
    return analytics.rising_hashtags(t.wishes, t.hashtag_links, count)


def top_retweeted_origins(spark: SparkSession, tables_dir: str, count: int = 20) -> DataFrame:
    return analytics.top_retweeted_origins(Tables(spark, tables_dir).wishes, count)


def author_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.author_activity(Tables(spark, tables_dir).wishes)


def integrity_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return audit.integrity_violations(t.profiles, t.wishes, t.mention_links, t.hashtags, t.hashtag_links)


def _export(spark: SparkSession, docs: DataFrame, kind: str, out_dir: str | None) -> DataFrame:
    """Writes the documents as JSON Lines and returns the written rows."""
    out = out_dir or os.path.join(new_run_dir(spark, "export"), kind)
    export.write_json_lines(docs, out)
    return docs


def export_wish_documents(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return _export(spark, export.wish_documents(t.wishes, t.profiles), "wishes", out_dir)


def export_user_documents(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return _export(spark, export.user_documents(t.profiles), "users", out_dir)


def export_ranking_documents(
    spark: SparkSession, tables_dir: str, count: int = 6, start=None, end=None, now=None, out_dir: str | None = None
) -> DataFrame:
    t = Tables(spark, tables_dir)
    docs = export.ranking_documents(
        rankings.top_hashtags(t.wishes, t.hashtag_links, t.hashtags, count, start, end, now),
        rankings.top_mentions(t.wishes, t.mention_links, t.profiles, count, start, end, now),
    )
    return _export(spark, docs, "rankings", out_dir)


def export_stats_documents(spark: SparkSession, tables_dir: str, density: str = "40s", out_dir: str | None = None) -> DataFrame:
    from postpulse.operators.stats import check_density

    t = Tables(spark, tables_dir)
    tier = {"40s": "stats_40s", "20m": "stats_20m", "1d": "stats_1d"}[check_density(density)]
    return _export(spark, export.stats_documents(t.read(tier)), f"stats_{density}", out_dir)


# DuckDB statements of what the jobs above return with their default
# parameters, over the tables registered as views under their own names. Those
# on an interval take the week that ends with the latest wish.

_STORED_ONCE = """
stored AS (
  SELECT * FROM wishes
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at ASC NULLS LAST, tweet_text ASC NULLS LAST,
    author ASC NULLS LAST, is_retweet ASC NULLS LAST, retweet_tweet_id ASC NULLS LAST, sentiment ASC NULLS LAST) = 1
),
prof AS (
  SELECT * FROM profiles
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY username ASC NULLS LAST, profile_picture_url ASC NULLS LAST) = 1
),
bounds AS (
  SELECT max(created_at) + INTERVAL 1 SECOND AS hi, max(created_at) + INTERVAL 1 SECOND - INTERVAL 168 HOUR AS lo FROM wishes
)"""

_WITH_AUTHOR_COLUMNS = """s.id, s.author, p.username, p.profile_picture_url, s.tweet_text, s.created_at,
       s.is_retweet, s.retweet_tweet_id, s.sentiment"""

WISHES_WITH_AUTHOR_SQL = f"""
WITH {_STORED_ONCE}
SELECT {_WITH_AUTHOR_COLUMNS}
FROM stored s JOIN prof p ON s.author = p.id
"""

WISHES_IN_INTERVAL_SQL = f"""
WITH {_STORED_ONCE},
inside AS (
  SELECT s.* FROM stored s, bounds b WHERE s.created_at >= b.lo AND s.created_at < b.hi
)
SELECT {_WITH_AUTHOR_COLUMNS}
FROM inside s JOIN prof p ON s.author = p.id
ORDER BY s.created_at DESC NULLS LAST, s.id DESC
"""

LATEST_WISHES_SQL = f"""
WITH {_STORED_ONCE}
SELECT {_WITH_AUTHOR_COLUMNS}
FROM stored s JOIN prof p ON s.author = p.id
ORDER BY s.created_at DESC NULLS LAST, s.id DESC
LIMIT 20
"""

LIST_USERS_SQL = """
SELECT id, username, profile_picture_url FROM profiles ORDER BY id, username NULLS LAST
"""

USER_WISHES_SQL = f"""
WITH {_STORED_ONCE},
busiest AS (
  SELECT author FROM wishes WHERE author IS NOT NULL GROUP BY author ORDER BY count(*) DESC, author LIMIT 1
)
SELECT {_WITH_AUTHOR_COLUMNS}
FROM stored s JOIN prof p ON s.author = p.id
WHERE s.author = (SELECT author FROM busiest)
"""

USER_BY_ID_SQL = f"""
WITH {_STORED_ONCE},
busiest AS (
  SELECT author FROM wishes WHERE author IS NOT NULL GROUP BY author ORDER BY count(*) DESC, author LIMIT 1
)
SELECT id, username, profile_picture_url FROM prof WHERE id = (SELECT author FROM busiest)
"""

USER_MENTIONED_IN_SQL = f"""
WITH {_STORED_ONCE},
target AS (
  SELECT user_id FROM mention_links GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 1
)
SELECT {_WITH_AUTHOR_COLUMNS}
FROM stored s JOIN prof p ON s.author = p.id
WHERE s.id IN (SELECT tweet_id FROM mention_links WHERE user_id = (SELECT user_id FROM target))
"""

HASHTAG_WISHES_SQL = f"""
WITH {_STORED_ONCE},
target AS (
  SELECT lower(hashtag) AS h FROM hashtag_links GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
)
SELECT {_WITH_AUTHOR_COLUMNS}
FROM stored s JOIN prof p ON s.author = p.id
WHERE s.id IN (SELECT tweet_id FROM hashtag_links WHERE lower(hashtag) = (SELECT h FROM target))
"""

WISH_BY_ID_SQL = f"""
WITH {_STORED_ONCE},
target AS (
  SELECT tweet_id FROM hashtag_links WHERE tweet_id IN (SELECT id FROM wishes)
  GROUP BY tweet_id ORDER BY count(*) DESC, tweet_id LIMIT 1
)
SELECT {_WITH_AUTHOR_COLUMNS}
FROM stored s JOIN prof p ON s.author = p.id
WHERE s.id = (SELECT tweet_id FROM target)
"""

WISH_MENTIONS_SQL = f"""
WITH {_STORED_ONCE},
target AS (
  SELECT tweet_id FROM mention_links WHERE tweet_id IN (SELECT id FROM wishes)
  GROUP BY tweet_id ORDER BY count(*) DESC, tweet_id LIMIT 1
)
SELECT id, username, profile_picture_url FROM prof
WHERE id IN (SELECT user_id FROM mention_links WHERE tweet_id = (SELECT tweet_id FROM target))
"""

WISH_HASHTAGS_SQL = """
WITH target AS (
  SELECT tweet_id FROM hashtag_links WHERE tweet_id IN (SELECT id FROM wishes)
  GROUP BY tweet_id ORDER BY count(*) DESC, tweet_id LIMIT 1
)
SELECT DISTINCT h.hashtag FROM hashtags h
WHERE lower(h.hashtag) IN (
  SELECT lower(hashtag) FROM hashtag_links WHERE tweet_id = (SELECT tweet_id FROM target)
)
"""

SEARCH_RELATED_WISHES_SQL = f"""
WITH {_STORED_ONCE},
named AS (
  SELECT m.tweet_id, array_agg({{'id': p.id, 'username': p.username, 'profile_picture_url': p.profile_picture_url}} ORDER BY p.id) AS users,
         bool_or(coalesce(p.profile_picture_url, '') <> '') AS with_picture
  FROM (SELECT DISTINCT tweet_id, user_id FROM mention_links) m JOIN prof p ON p.id = m.user_id GROUP BY 1
),
tags AS (
  SELECT tweet_id, array_agg(tag ORDER BY tag) AS tags, bool_or(contains(tag, 'hope')) AS with_hope
  FROM (SELECT DISTINCT tweet_id, lower(hashtag) AS tag FROM hashtag_links)
  WHERE tag IN (SELECT hashtag FROM hashtags WHERE hashtag IS NOT NULL) GROUP BY 1
)
SELECT {_WITH_AUTHOR_COLUMNS}, n.users AS mentioned_users, t.tags AS hashtags
FROM stored s JOIN prof p ON s.author = p.id JOIN named n ON n.tweet_id = s.id JOIN tags t ON t.tweet_id = s.id
WHERE with_picture AND with_hope
"""

SEARCH_WISHES_SQL = f"""
WITH {_STORED_ONCE},
m AS (SELECT tweet_id, list_sort(list_distinct(list(user_id))) AS ids FROM mention_links GROUP BY tweet_id),
t AS (SELECT tweet_id, list_sort(list_distinct(list(lower(hashtag)))) AS tags FROM hashtag_links GROUP BY tweet_id)
SELECT {_WITH_AUTHOR_COLUMNS},
       coalesce(m.ids, []::BIGINT[]) AS mentioned_user_ids,
       coalesce(t.tags, []::VARCHAR[]) AS hashtags
FROM stored s JOIN prof p ON s.author = p.id
LEFT JOIN m ON m.tweet_id = s.id
LEFT JOIN t ON t.tweet_id = s.id
ORDER BY s.id
"""

_QUALIFYING = """
qualifying AS (
  SELECT s.id FROM stored s, bounds b WHERE s.created_at >= b.lo AND s.created_at < b.hi
)"""

HASHTAG_COUNTS_SQL = f"""
WITH {_STORED_ONCE}, {_QUALIFYING},
per_tag AS (
  SELECT lower(l.hashtag) AS hashtag, count(*) AS count
  FROM hashtag_links l WHERE l.tweet_id IN (SELECT id FROM qualifying) GROUP BY 1
)
SELECT h.hashtag, p.count FROM hashtags h JOIN per_tag p ON p.hashtag = h.hashtag
ORDER BY p.count DESC, h.hashtag
"""

TOP_HASHTAGS_SQL = HASHTAG_COUNTS_SQL + "LIMIT 6\n"

MENTION_COUNTS_SQL = f"""
WITH {_STORED_ONCE}, {_QUALIFYING},
per_user AS (
  SELECT user_id, count(*) AS mention_count
  FROM mention_links WHERE tweet_id IN (SELECT id FROM qualifying) GROUP BY 1
)
SELECT u.user_id, p.username, p.profile_picture_url, u.mention_count
FROM per_user u JOIN prof p ON p.id = u.user_id
ORDER BY u.mention_count DESC, u.user_id
"""

TOP_MENTIONS_SQL = MENTION_COUNTS_SQL + "LIMIT 6\n"

SENTIMENT_LABEL_SQL = """
SELECT id, sentiment,
  CASE WHEN sentiment IS NULL OR isnan(sentiment) THEN 'neutral'
       WHEN sentiment <= 1 THEN 'very negative'
       WHEN sentiment < 2 THEN 'negative'
       WHEN sentiment = 2 THEN 'neutral'
       WHEN sentiment < 3 THEN 'positive'
       ELSE 'very positive' END AS label
FROM wishes
"""

UNESCAPE_QUOTES_SQL = """
SELECT id, replace(tweet_text, '&quot;', '"') AS tweet_text FROM wishes
"""

OPINION_BY_HASHTAG_SQL = f"""
WITH {_STORED_ONCE},
carried AS (SELECT DISTINCT tweet_id AS id, lower(hashtag) AS hashtag FROM hashtag_links),
j AS (SELECT c.hashtag, s.sentiment, (s.sentiment IS NOT NULL AND NOT isnan(s.sentiment)) AS ok
      FROM carried c JOIN stored s ON s.id = c.id)
SELECT hashtag, count(*) AS wishes, count(*) FILTER (WHERE ok) AS scored,
       avg(sentiment) FILTER (WHERE ok) AS sentiment_average,
       count(*) FILTER (WHERE ok AND sentiment > 2) AS positive,
       count(*) FILTER (WHERE ok AND sentiment < 2) AS negative
FROM j GROUP BY hashtag
"""

SENTIMENT_BY_HOUR_SQL = f"""
WITH {_STORED_ONCE},
j AS (SELECT timezone('UTC', date_trunc('hour', timezone('UTC', created_at))) AS hour, sentiment,
             (sentiment IS NOT NULL AND NOT isnan(sentiment)) AS ok
      FROM stored WHERE created_at IS NOT NULL)
SELECT hour, count(*) AS wishes, avg(sentiment) FILTER (WHERE ok) AS sentiment_average,
       count(*) FILTER (WHERE ok AND sentiment <= 1) AS very_negative,
       count(*) FILTER (WHERE ok AND sentiment > 1 AND sentiment < 2) AS negative,
       count(*) FILTER (WHERE NOT ok OR sentiment = 2) AS neutral,
       count(*) FILTER (WHERE ok AND sentiment > 2 AND sentiment < 3) AS positive,
       count(*) FILTER (WHERE ok AND sentiment >= 3) AS very_positive
FROM j GROUP BY hour
"""

DAILY_MEAN_SENTIMENT_SQL = f"""
WITH {_STORED_ONCE},
j AS (SELECT CAST(timezone('UTC', created_at) AS DATE) AS day, sentiment,
             (sentiment IS NOT NULL AND NOT isnan(sentiment)) AS ok
      FROM stored WHERE created_at IS NOT NULL)
SELECT day, count(*) AS wishes, count(*) FILTER (WHERE ok) AS scored,
       coalesce(avg(sentiment) FILTER (WHERE ok), 2.0) AS sentiment_average
FROM j GROUP BY day
"""

HASHTAG_DAILY_TREND_SQL = f"""
WITH {_STORED_ONCE},
c AS (
  SELECT CAST(timezone('UTC', s.created_at) AS DATE) AS day, lower(l.hashtag) AS hashtag, count(*) AS count
  FROM hashtag_links l JOIN stored s ON s.id = l.tweet_id
  WHERE s.created_at IS NOT NULL GROUP BY 1, 2
)
SELECT day, CAST(rank AS INTEGER) AS rank, hashtag, count FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY count DESC, hashtag) AS rank FROM c
) WHERE rank <= 10
"""

RISING_HASHTAGS_SQL = f"""
WITH {_STORED_ONCE},
carried AS (
  SELECT DISTINCT s.id, s.created_at, lower(l.hashtag) AS hashtag
  FROM hashtag_links l JOIN stored s ON s.id = l.tweet_id WHERE s.created_at IS NOT NULL
),
hours AS (
  SELECT to_timestamp(epoch(created_at)::BIGINT // 3600 * 3600) AS hour, hashtag, count(*) AS wishes
  FROM carried GROUP BY 1, 2
),
compared AS (
  SELECT h.hour, h.hashtag, h.wishes, count(c.id) AS before
  FROM hours h LEFT JOIN carried c
    ON c.hashtag = h.hashtag AND c.created_at < h.hour AND c.created_at >= h.hour - INTERVAL 24 HOURS
  GROUP BY ALL
),
rising AS (
  SELECT *, 24 * (wishes + 1) / (before + 24) AS rise FROM compared
  WHERE hour >= (SELECT min(created_at) + INTERVAL 24 HOURS FROM stored)
)
SELECT hour, CAST(rank AS INTEGER) AS rank, hashtag, wishes, before, rise FROM (
  SELECT *, row_number() OVER (PARTITION BY hour ORDER BY rise DESC, wishes DESC, hashtag) AS rank
  FROM rising WHERE rise > 1
) WHERE rank <= 10
"""

TOP_RETWEETED_ORIGINS_SQL = f"""
WITH {_STORED_ONCE}
SELECT retweet_tweet_id AS origin_id, count(*) AS retweets,
       coalesce(retweet_tweet_id IN (SELECT id FROM wishes), false) AS origin_stored
FROM stored WHERE is_retweet GROUP BY 1
ORDER BY retweets DESC, origin_id LIMIT 20
"""

AUTHOR_ACTIVITY_SQL = f"""
WITH {_STORED_ONCE}
SELECT author, count(*) AS wishes, count(*) FILTER (WHERE is_retweet) AS retweets,
       min(created_at) AS first_at, max(created_at) AS last_at,
       avg(sentiment) FILTER (WHERE sentiment IS NOT NULL AND NOT isnan(sentiment)) AS sentiment_average
FROM stored GROUP BY author
"""

INTEGRITY_AUDIT_SQL = """
SELECT 'pk_profiles' AS rule, 'profiles' AS table_name,
       (SELECT count(*) - count(DISTINCT id) FROM profiles WHERE id IS NOT NULL) AS n
UNION ALL SELECT 'pk_wishes', 'wishes', (SELECT count(*) - count(DISTINCT id) FROM wishes WHERE id IS NOT NULL)
UNION ALL SELECT 'pk_hashtags', 'hashtags',
       (SELECT count(*) - count(DISTINCT hashtag) FROM hashtags WHERE hashtag IS NOT NULL)
UNION ALL SELECT 'fk_wishes_author', 'wishes',
       (SELECT count(*) FROM wishes w WHERE NOT EXISTS (SELECT 1 FROM profiles p WHERE p.id = w.author))
UNION ALL SELECT 'fk_mention_tweet', 'mention_links',
       (SELECT count(*) FROM mention_links m WHERE NOT EXISTS (SELECT 1 FROM wishes w WHERE w.id = m.tweet_id))
UNION ALL SELECT 'fk_hashtag_tweet', 'hashtag_links',
       (SELECT count(*) FROM hashtag_links l WHERE NOT EXISTS (SELECT 1 FROM wishes w WHERE w.id = l.tweet_id))
UNION ALL SELECT 'fk_mention_user', 'mention_links',
       (SELECT count(*) FROM mention_links m WHERE NOT EXISTS (SELECT 1 FROM profiles p WHERE p.id = m.user_id))
UNION ALL SELECT 'fk_hashtag_tag', 'hashtag_links',
       (SELECT count(*) FROM hashtag_links l
        WHERE NOT EXISTS (SELECT 1 FROM hashtags h WHERE lower(h.hashtag) = lower(l.hashtag)))
UNION ALL SELECT 'nn_required', 'all',
       (SELECT count(*) FILTER (WHERE id IS NULL) + count(*) FILTER (WHERE username IS NULL) FROM profiles)
     + (SELECT count(*) FILTER (WHERE id IS NULL) + count(*) FILTER (WHERE author IS NULL) FROM wishes)
     + (SELECT count(*) FILTER (WHERE tweet_id IS NULL) + count(*) FILTER (WHERE user_id IS NULL) FROM mention_links)
     + (SELECT count(*) FILTER (WHERE tweet_id IS NULL) + count(*) FILTER (WHERE hashtag IS NULL) FROM hashtag_links)
UNION ALL SELECT 'len_username', 'profiles', (SELECT count(*) FROM profiles WHERE length(username) > 140)
UNION ALL SELECT 'len_hashtag', 'hashtags', (SELECT count(*) FROM hashtags WHERE length(hashtag) > 140)
UNION ALL SELECT 'len_link_hashtag', 'hashtag_links',
       (SELECT count(*) FROM hashtag_links WHERE length(hashtag) > 140)
"""
