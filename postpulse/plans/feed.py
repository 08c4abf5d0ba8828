"""Jobs over the landed post feed: selection, normalisation, sentiment
scoring, activity counts, dimension deltas and approximate dashboards.

Every job takes `(spark, tables_dir, ...)` and reads the whole feed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions import sentiment as sn
from postpulse.functions import text as tx
from postpulse.functions.scoring import Classifier, model_score
from postpulse.operators import analytics, approx, lateness, normalize, stats
from postpulse.operators.partitioning import spread_if_narrow
from postpulse.session import new_run_dir
from postpulse.sources import raw as rawsrc
from postpulse.sources.store import BatchStore
from postpulse.tables import Tables


def scored(df: DataFrame, polarity_words: DataFrame, text: str = "text", source: DataFrame | None = None) -> DataFrame:
    """Adds `sentiment` from the lexicon (inline when it fits, joined otherwise).

    `source` is the scan `df` derives from; when it is narrower than the
    cores, rows are spread before the CPU-heavy scoring.
    """
    return sn.score_column_or_join(spread_if_narrow(df, source), polarity_words, text)


def filter_language(spark: SparkSession, tables_dir: str, lang: str = tx.WISH_LANG) -> DataFrame:
    return normalize.filter_language(Tables(spark, tables_dir).post_feed, lang)


def filter_keywords(spark: SparkSession, tables_dir: str, terms=tx.WISH_TERMS) -> DataFrame:
    return normalize.filter_keywords(Tables(spark, tables_dir).post_feed, terms)


def filter_interval(spark: SparkSession, tables_dir: str, start=None, end=None, now=None) -> DataFrame:
    from postpulse.functions.time import in_interval, resolve_interval

    feed = Tables(spark, tables_dir).post_feed
    lo, hi = resolve_interval(start, end, now)
    return feed.where(in_interval("created_at", lo, hi))


def retweet_origin(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize.retweet_origin(Tables(spark, tables_dir).post_feed)


def utc_seconds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.utc_seconds(Tables(spark, tables_dir).post_feed)


def keyword_share_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.keyword_share_by_language(Tables(spark, tables_dir).post_feed)


def project_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize.project_authors(normalize.wish_rows(Tables(spark, tables_dir).post_feed))


def project_mentioned_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize.project_mentioned_users(normalize.wish_rows(Tables(spark, tables_dir).post_feed))


def user_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize.user_candidates(normalize.wish_rows(Tables(spark, tables_dir).post_feed))


def distinct_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize.distinct_users(normalize.wish_rows(Tables(spark, tables_dir).post_feed))


def new_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return normalize.new_users(normalize.wish_rows(t.post_feed), t.profiles)


def distinct_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize.distinct_hashtags(normalize.wish_rows(Tables(spark, tables_dir).post_feed))


def new_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return normalize.new_hashtags(normalize.wish_rows(t.post_feed), t.hashtags)


def incremental_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    posts = normalize.drop_stored(normalize.wish_rows(t.post_feed), t.wishes)
    return normalize.incremental_dimensions(posts, t.profiles, t.hashtags)


def dedupe_redeliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return normalize.dedupe_redeliveries(t.post_feed, t.wishes)


def explode_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize.explode_mentions(normalize.wishes_once(Tables(spark, tables_dir).post_feed))


def explode_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize.explode_hashtags(normalize.wishes_once(Tables(spark, tables_dir).post_feed))


def normalize_hashtag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize.normalize_hashtag(Tables(spark, tables_dir).hashtag_links)


def project_wishes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return normalize.project_wishes(scored(normalize.wish_rows(t.post_feed), t.polarity_words, source=t.post_feed))


def distinct_wishes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return normalize.project_wishes(scored(normalize.wishes_once(t.post_feed), t.polarity_words, source=t.post_feed))


def split_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    posts = normalize.wishes_once(Tables(spark, tables_dir).post_feed)
    return sn.sentence_rows(posts).select("id", F.col("pos").cast("int"), "sentence", F.col("n_chars").cast("int"))


def classify_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    sents = sn.sentence_rows(normalize.wishes_once(t.post_feed))
    lex = sn.Lexicon.from_table(t.polarity_words)
    if lex is not None:
        return sents.select("id", F.col("pos").cast("int"), lex.sentence_class("sentence").cast("int").alias("class"))
    classes = sn.LexiconJoinScorer(t.polarity_words).sentence_classes(sents.select("id", "pos", "sentence"))
    return classes.select("id", F.col("pos").cast("int"), "class")


def score_sentiment(spark: SparkSession, tables_dir: str, load_model: Callable[[], Classifier] | None = None) -> DataFrame:
    """Scores each of the feed's wishes with the lexicon, or with a model that `load_model` returns."""
    t = Tables(spark, tables_dir)
    if load_model is not None:
        wishes = spread_if_narrow(normalize.wishes_once(t.post_feed).select("id", "text"), t.post_feed)
        return wishes.select("id", model_score("text", load_model).alias("sentiment"))
    return scored(normalize.wishes_once(t.post_feed), t.polarity_words, source=t.post_feed).select("id", "sentiment")


def scorer_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    labelled = t.sentence_labels
    lex = sn.Lexicon.from_table(t.polarity_words)
    if lex is not None:
        classes = labelled.select("label", lex.sentence_class("sentence").alias("class"))
    else:
        rows = labelled.select(F.col("sentence_id").alias("id"), F.lit(0).alias("pos"), "sentence")
        classes = (
            sn.LexiconJoinScorer(t.polarity_words)
            .sentence_classes(rows)
            .join(labelled.select(F.col("sentence_id").alias("id"), "label"), "id")
        )
    return (
        classes.groupBy("label")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("class") == F.col("label")).alias("agree"),
            F.count_if(F.abs(F.col("class") - F.col("label")) <= 1).alias("within_one"),
        )
        .select("label", "n", "agree", "within_one", (F.col("agree") / F.col("n")).alias("agree_share"))
    )


def feed_batch_counts(spark: SparkSession, tables_dir: str, zero_is_neutral: bool = False) -> DataFrame:
    t = Tables(spark, tables_dir)
    feed = spread_if_narrow(t.post_feed)
    lex = sn.Lexicon.from_table(t.polarity_words)
    wish = tx.is_wish()
    if lex is not None:
        # Score only wish rows; the scorer never runs on other posts.
        posts = feed.withColumn("sentiment", F.when(wish, lex.score("text")))
    else:
        posts = feed.withColumn("sentiment", F.lit(None).cast("double"))
        scored_wishes = scored(normalize.wish_rows(feed), t.polarity_words)
        posts = posts.where(~wish).unionByName(scored_wishes)
    return stats.batch_counts(posts, zero_is_neutral)


def topic_tracking(spark: SparkSession, tables_dir: str, topics=None) -> DataFrame:
    t = Tables(spark, tables_dir)
    topics = dict(topics or analytics.DEFAULT_TOPICS)
    posts = analytics.english_posts_once(t.post_feed)
    any_topic = None
    for terms in topics.values():
        hit = tx.contains_any("text", terms)
        any_topic = hit if any_topic is None else any_topic | hit
    # Only posts matching some topic are scored.
    return analytics.topic_tracking(scored(posts.where(any_topic), t.polarity_words, source=t.post_feed), topics)


def opinion_by_term(spark: SparkSession, tables_dir: str, terms=tx.WISH_TERMS) -> DataFrame:
    t = Tables(spark, tables_dir)
    posts = analytics.english_posts_once(t.post_feed).where(tx.contains_any("text", terms))
    return analytics.opinion_by_term(scored(posts, t.polarity_words, source=t.post_feed), terms)


def approx_distinct_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_authors(Tables(spark, tables_dir).post_feed)


def approx_top_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_top_hashtags(normalize.wishes_once(Tables(spark, tables_dir).post_feed))


def sentiment_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return approx.sentiment_quantiles(scored(normalize.wishes_once(t.post_feed), t.polarity_words, source=t.post_feed))


def late_post_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lateness.late_post_report(Tables(spark, tables_dir).post_feed)


def parse_raw_statuses(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Typed statuses of the raw lines; malformed lines go to the store's quarantine."""
    posts, rejects = rawsrc.parse_raw_statuses(Tables(spark, tables_dir).raw_statuses)
    BatchStore(spark, store_dir or new_run_dir(spark, "raw")).write_batch("quarantine", rejects, 0)
    return posts


def raw_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, rejects = rawsrc.parse_raw_statuses(Tables(spark, tables_dir).raw_statuses)
    return rejects


# DuckDB statements of what the jobs above return with their default
# parameters, over the tables registered as views under their own names.

WISH_ROWS_CTE = """
wish_rows AS (
  SELECT * FROM post_feed
  WHERE lang = 'en' AND (contains(text, 'wish') OR contains(text, 'hope') OR contains(text, 'pray'))
),
wish_once AS (
  SELECT * FROM wish_rows
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at ASC NULLS LAST, text ASC NULLS LAST,
    created_at ASC NULLS LAST, lang ASC NULLS LAST, "user" ASC NULLS LAST, retweeted_id ASC NULLS LAST,
    mentions ASC NULLS LAST, hashtags ASC NULLS LAST) = 1
)"""

FILTER_LANGUAGE_SQL = "SELECT * FROM post_feed WHERE lang = 'en'"

FILTER_KEYWORDS_SQL = """
SELECT * FROM post_feed WHERE contains(text, 'wish') OR contains(text, 'hope') OR contains(text, 'pray')
"""

FILTER_INTERVAL_SQL = """
WITH b AS (SELECT max(created_at) + INTERVAL 1 SECOND AS hi FROM post_feed)
SELECT f.* FROM post_feed f, b WHERE f.created_at >= b.hi - INTERVAL 168 HOUR AND f.created_at < b.hi
"""

RETWEET_ORIGIN_SQL = """
SELECT id, retweeted_id IS NOT NULL AS is_retweet, coalesce(retweeted_id, id) AS retweet_tweet_id FROM post_feed
"""

UTC_SECONDS_SQL = """
SELECT id, received_at, date_trunc('second', received_at) AS received_second,
       strftime(timezone('UTC', date_trunc('second', received_at)), '%Y-%m-%d %H:%M:%S') AS received_text
FROM post_feed
"""

KEYWORD_SHARE_BY_LANGUAGE_SQL = """
SELECT lang, count(*) AS posts,
       count(*) FILTER (WHERE contains(text, 'wish') OR contains(text, 'hope') OR contains(text, 'pray')) AS matches,
       count(*) FILTER (WHERE contains(text, 'wish') OR contains(text, 'hope') OR contains(text, 'pray'))
         / count(*) AS match_share
FROM post_feed GROUP BY lang
"""

PROJECT_AUTHORS_SQL = f"""
WITH {WISH_ROWS_CTE}
SELECT "user".id AS id, "user".name AS username, "user".profile_image_url AS profile_picture_url FROM wish_rows
"""

PROJECT_MENTIONED_USERS_SQL = f"""
WITH {WISH_ROWS_CTE}
SELECT m.id AS id, m.name AS username, '' AS profile_picture_url
FROM (SELECT unnest(mentions) AS m FROM wish_rows)
"""

USER_CANDIDATES_SQL = f"""
WITH {WISH_ROWS_CTE}
SELECT "user".id AS id, "user".name AS username, "user".profile_image_url AS profile_picture_url,
       'author' AS source FROM wish_rows
UNION ALL
SELECT m.id, m.name, '', 'mention' FROM (SELECT unnest(mentions) AS m FROM wish_rows)
"""

_DISTINCT_USERS = f"""
{WISH_ROWS_CTE},
cand AS (
  SELECT "user".id AS id, "user".name AS username, "user".profile_image_url AS profile_picture_url,
         0 AS src, created_at, id AS post, received_at FROM wish_rows
  UNION ALL
  SELECT m.id, m.name, '', 1, created_at, post, received_at
  FROM (SELECT unnest(mentions) AS m, created_at, id AS post, received_at FROM wish_rows)
),
distinct_users AS (
  SELECT id, username, profile_picture_url FROM cand WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY src, created_at, post, received_at) = 1
)"""

DISTINCT_USERS_SQL = f"WITH {_DISTINCT_USERS} SELECT * FROM distinct_users"

NEW_USERS_SQL = f"""
WITH {_DISTINCT_USERS}
SELECT * FROM distinct_users WHERE id NOT IN (SELECT id FROM profiles WHERE id IS NOT NULL)
"""

_DISTINCT_HASHTAGS = f"""
{WISH_ROWS_CTE},
tags AS (
  SELECT DISTINCT lower(h) AS hashtag FROM (SELECT unnest(hashtags) AS h FROM wish_rows) WHERE h IS NOT NULL
)"""

DISTINCT_HASHTAGS_SQL = f"WITH {_DISTINCT_HASHTAGS} SELECT hashtag FROM tags"

NEW_HASHTAGS_SQL = f"""
WITH {_DISTINCT_HASHTAGS}
SELECT hashtag FROM tags WHERE hashtag NOT IN (SELECT hashtag FROM hashtags)
"""

DEDUPE_REDELIVERIES_SQL = """
SELECT * FROM post_feed WHERE id NOT IN (SELECT id FROM wishes WHERE id IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at ASC NULLS LAST, text ASC NULLS LAST,
  created_at ASC NULLS LAST, lang ASC NULLS LAST, "user" ASC NULLS LAST, retweeted_id ASC NULLS LAST,
  mentions ASC NULLS LAST, hashtags ASC NULLS LAST) = 1
"""

EXPLODE_MENTIONS_SQL = f"""
WITH {WISH_ROWS_CTE}
SELECT id AS tweet_id, m.id AS user_id FROM (SELECT id, unnest(mentions) AS m FROM wish_once)
"""

EXPLODE_HASHTAGS_SQL = f"""
WITH {WISH_ROWS_CTE}
SELECT tweet_id, hashtag FROM (SELECT id AS tweet_id, unnest(hashtags) AS hashtag FROM wish_once)
WHERE hashtag IS NOT NULL
"""

NORMALIZE_HASHTAG_SQL = "SELECT tweet_id, hashtag, lower(hashtag) AS normalized FROM hashtag_links"

WISH_LOG_LINES_SQL = f"""
WITH {WISH_ROWS_CTE}
SELECT id, 'ID: ' || CAST(id AS VARCHAR) || chr(10) || 'USER: ' || coalesce("user".name, 'null')
       || chr(10) || 'TWEET: ' || text || chr(10) || 'RETWEETED: '
       || CASE WHEN retweeted_id IS NOT NULL THEN 'true' ELSE 'false' END AS line
FROM wish_rows
"""

APPROX_DISTINCT_AUTHORS_SQL = """
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', created_at))) AS hour, count(DISTINCT "user".id) AS authors FROM post_feed GROUP BY 1
"""

LATE_POST_REPORT_SQL = """
WITH seen AS (
  SELECT id, created_at, received_at,
         max(created_at) OVER (ORDER BY epoch_us(received_at)
                               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM post_feed
)
SELECT id, created_at, received_at,
       to_timestamp(((epoch(created_at)::BIGINT - 20) // 40) * 40 + 60) AS window_end,
       (epoch_us(before) - epoch_us(created_at)) // 1000000 - 120 AS lateness_seconds
FROM seen WHERE epoch_us(before) - epoch_us(created_at) > 120000000
"""

_SENTENCES = f"""
{WISH_ROWS_CTE},
split AS (
  SELECT id, list_filter(
           list_transform(
             string_split_regex(regexp_replace(text, '([.!?]+)\\s+', '\\1' || chr(10), 'g'), '\\r\\n|\\r|\\n'),
             lambda p: regexp_replace(p, '^\\s+|\\s+$', '', 'g')),
           lambda p: length(p) > 0) AS sents
  FROM wish_once
),
sentences AS (
  SELECT id, CAST(pos - 1 AS INTEGER) AS pos, sents[pos] AS sentence, CAST(length(sents[pos]) AS INTEGER) AS n_chars
  FROM (SELECT id, sents, unnest(range(1, len(sents) + 1)) AS pos FROM split)
)"""

SPLIT_SENTENCES_SQL = f"WITH {_SENTENCES} SELECT id, pos, sentence, n_chars FROM sentences"

_CLASSES = f"""
{_SENTENCES},
lexicon AS (
  SELECT lower(regexp_replace(word, '^\\s+|\\s+$', '', 'g')) AS word, max(polarity) AS polarity,
         bool_or(negator) AS negator
  FROM polarity_words GROUP BY 1
),
words AS (
  SELECT id, pos, w, i FROM (
    SELECT id, pos, ws, unnest(range(1, len(ws) + 1)) AS i
    FROM (SELECT id, pos, regexp_extract_all(lower(sentence), '[a-z'']+') AS ws FROM sentences)
  ), LATERAL (SELECT ws[i] AS w)
),
flagged AS (
  SELECT w.id, w.pos, w.i, coalesce(l.polarity, 0) AS p, coalesce(l.negator, false) AS neg
  FROM words w LEFT JOIN lexicon l ON l.word = w.w
),
signed AS (
  SELECT id, pos,
         CASE WHEN bool_or(neg) OVER (PARTITION BY id, pos ORDER BY i ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
              THEN -p ELSE p END AS sp
  FROM flagged
),
classes AS (
  SELECT s.id, s.pos, s.n_chars,
         CAST(least(greatest(2 + coalesce(t.total, 0), 0), 4) AS INTEGER) AS class
  FROM sentences s LEFT JOIN (SELECT id, pos, sum(sp) AS total FROM signed GROUP BY 1, 2) t
    ON t.id = s.id AND t.pos = s.pos
)"""

CLASSIFY_SENTENCES_SQL = f"WITH {_CLASSES} SELECT id, pos, class FROM classes"

SCORE_SENTIMENT_SQL = f"""
WITH {_CLASSES},
scores AS (SELECT id, sum(class * n_chars) / sum(n_chars) AS sentiment FROM classes GROUP BY id)
SELECT o.id, s.sentiment FROM wish_once o LEFT JOIN scores s ON s.id = o.id
"""

DISTINCT_WISHES_SQL = f"""
WITH {_CLASSES},
scores AS (SELECT id, sum(class * n_chars) / sum(n_chars) AS sentiment FROM classes GROUP BY id)
SELECT o.id, o."user".id AS author, o.text AS tweet_text, date_trunc('second', o.created_at) AS created_at,
       o.retweeted_id IS NOT NULL AS is_retweet, coalesce(o.retweeted_id, o.id) AS retweet_tweet_id,
       s.sentiment
FROM wish_once o LEFT JOIN scores s ON s.id = o.id
"""


def text_scores_cte(source: str) -> str:
    """CTEs scoring every distinct text of `source` (a view or CTE with a
    `text` column) into `text_scores(text, sentiment)`."""
    return f"""
lexicon AS (
  SELECT lower(regexp_replace(word, '^\\s+|\\s+$', '', 'g')) AS word, max(polarity) AS polarity,
         bool_or(negator) AS negator
  FROM polarity_words GROUP BY 1
),
t_split AS (
  SELECT text, list_filter(
           list_transform(
             string_split_regex(regexp_replace(text, '([.!?]+)\\s+', '\\1' || chr(10), 'g'), '\\r\\n|\\r|\\n'),
             lambda p: regexp_replace(p, '^\\s+|\\s+$', '', 'g')),
           lambda p: length(p) > 0) AS sents
  FROM (SELECT DISTINCT text FROM {source} WHERE text IS NOT NULL)
),
t_sent AS (
  SELECT text, pos, sents[pos] AS sentence, length(sents[pos]) AS n_chars
  FROM (SELECT text, sents, unnest(range(1, len(sents) + 1)) AS pos FROM t_split)
),
t_words AS (
  SELECT text, pos, ws[i] AS w, i FROM (
    SELECT text, pos, ws, unnest(range(1, len(ws) + 1)) AS i
    FROM (SELECT text, pos, regexp_extract_all(lower(sentence), '[a-z'']+') AS ws FROM t_sent)
  )
),
t_signed AS (
  SELECT w.text, w.pos,
         CASE WHEN bool_or(coalesce(l.negator, false)) OVER (
                PARTITION BY w.text, w.pos ORDER BY w.i ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
              THEN -coalesce(l.polarity, 0) ELSE coalesce(l.polarity, 0) END AS sp
  FROM t_words w LEFT JOIN lexicon l ON l.word = w.w
),
t_class AS (
  SELECT s.text, s.pos, s.n_chars, least(greatest(2 + coalesce(t.total, 0), 0), 4) AS class
  FROM t_sent s LEFT JOIN (SELECT text, pos, sum(sp) AS total FROM t_signed GROUP BY 1, 2) t
    ON t.text = s.text AND t.pos = s.pos
),
text_scores AS (
  SELECT text, sum(class * n_chars) / sum(n_chars) AS sentiment FROM t_class GROUP BY text
)"""


IS_WISH_SQL = "(lang = 'en' AND (contains(text, 'wish') OR contains(text, 'hope') OR contains(text, 'pray')))"

PROJECT_WISHES_SQL = f"""
WITH {WISH_ROWS_CTE}, {text_scores_cte("wish_rows")}
SELECT r.id, r."user".id AS author, r.text AS tweet_text, date_trunc('second', r.created_at) AS created_at,
       r.retweeted_id IS NOT NULL AS is_retweet, coalesce(r.retweeted_id, r.id) AS retweet_tweet_id, s.sentiment
FROM wish_rows r LEFT JOIN text_scores s ON s.text = r.text
"""

FEED_SCORED_CTE = f"""
{WISH_ROWS_CTE}, {text_scores_cte("wish_rows")},
scored AS (
  SELECT f.created_at, f.lang, f.wish, CASE WHEN f.wish THEN s.sentiment END AS sentiment
  FROM (SELECT created_at, lang, text, coalesce({IS_WISH_SQL}, false) AS wish FROM post_feed) f
  LEFT JOIN text_scores s ON s.text = f.text
)"""

FEED_BATCH_COUNTS_SQL = f"""
WITH {FEED_SCORED_CTE}
SELECT count(*) AS tweets_total, count(*) FILTER (WHERE lang = 'en') AS tweets_english,
       count(*) FILTER (WHERE wish) AS wishes_total,
       coalesce(avg(sentiment) FILTER (WHERE wish), 2.0) AS sentiment_average
FROM scored
"""

TOPIC_TRACKING_SQL = f"""
WITH english AS (
  SELECT * FROM post_feed WHERE lang = 'en'
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at ASC NULLS LAST, text ASC NULLS LAST,
    created_at ASC NULLS LAST, lang ASC NULLS LAST, "user" ASC NULLS LAST, retweeted_id ASC NULLS LAST,
    mentions ASC NULLS LAST, hashtags ASC NULLS LAST) = 1
),
matching AS (
  SELECT * FROM english WHERE contains(text, 'wish') OR contains(text, 'hope') OR contains(text, 'pray')
),
{text_scores_cte("matching")}
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', m.created_at))) AS hour, 'wishes' AS topic, count(*) AS posts,
       coalesce(avg(s.sentiment), 2.0) AS sentiment_average
FROM matching m LEFT JOIN text_scores s ON s.text = m.text GROUP BY 1
"""

SCORER_AGREEMENT_SQL = """
WITH lexicon AS (
  SELECT lower(regexp_replace(word, '^\\s+|\\s+$', '', 'g')) AS word, max(polarity) AS polarity,
         bool_or(negator) AS negator
  FROM polarity_words GROUP BY 1
),
words AS (
  SELECT sentence_id, ws[i] AS w, i FROM (
    SELECT sentence_id, ws, unnest(range(1, len(ws) + 1)) AS i
    FROM (SELECT sentence_id, regexp_extract_all(lower(sentence), '[a-z'']+') AS ws FROM sentence_labels)
  )
),
signed AS (
  SELECT w.sentence_id,
         CASE WHEN bool_or(coalesce(l.negator, false)) OVER (
                PARTITION BY w.sentence_id ORDER BY w.i ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
              THEN -coalesce(l.polarity, 0) ELSE coalesce(l.polarity, 0) END AS sp
  FROM words w LEFT JOIN lexicon l ON l.word = w.w
),
classes AS (
  SELECT s.label, least(greatest(2 + coalesce(t.total, 0), 0), 4) AS class
  FROM sentence_labels s LEFT JOIN (SELECT sentence_id, sum(sp) AS total FROM signed GROUP BY 1) t
    ON t.sentence_id = s.sentence_id
)
SELECT label, count(*) AS n, count(*) FILTER (WHERE class = label) AS agree,
       count(*) FILTER (WHERE abs(class - label) <= 1) AS within_one,
       count(*) FILTER (WHERE class = label) / count(*) AS agree_share
FROM classes GROUP BY label
"""

INCREMENTAL_DIMENSIONS_SQL = f"""
WITH wish_rows AS (
  SELECT * FROM post_feed
  WHERE {IS_WISH_SQL} AND id NOT IN (SELECT id FROM wishes WHERE id IS NOT NULL)
),
cand AS (
  SELECT "user".id AS id, "user".name AS username, "user".profile_image_url AS profile_picture_url,
         0 AS src, created_at, id AS post, received_at FROM wish_rows
  UNION ALL
  SELECT m.id, m.name, '', 1, created_at, post, received_at
  FROM (SELECT unnest(mentions) AS m, created_at, id AS post, received_at FROM wish_rows)
),
users AS (
  SELECT id, username, profile_picture_url FROM cand WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY src, created_at, post, received_at) = 1
)
SELECT 'user' AS kind, CAST(id AS VARCHAR) AS key_text, id, username AS name, profile_picture_url AS picture
FROM users WHERE id NOT IN (SELECT id FROM profiles WHERE id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'hashtag', lower(h), CAST(NULL AS BIGINT), CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR)
FROM (SELECT unnest(hashtags) AS h FROM wish_rows)
WHERE h IS NOT NULL AND lower(h) NOT IN (SELECT hashtag FROM hashtags)
"""

PARSE_RAW_STATUSES_SQL = r"""
WITH j AS (
  SELECT line_id, CAST(payload AS JSON) AS d FROM raw_statuses WHERE json_valid(payload)
),
f AS (
  SELECT line_id, d,
         json_extract_string(d, '$.id') AS id_s,
         json_extract_string(d, '$.created_at') AS ca,
         json_extract_string(d, '$.user.id') AS uid_s
  FROM j
  WHERE json_type(d) = 'OBJECT' AND NOT list_contains(json_keys(d), 'delete')
)
SELECT line_id,
       CAST(id_s AS BIGINT) AS id,
       try_strptime(substr(ca, 5), '%b %d %H:%M:%S %z %Y') AS created_at,
       json_extract_string(d, '$.text') AS text,
       json_extract_string(d, '$.lang') AS lang,
       CAST(uid_s AS BIGINT) AS user_id,
       json_extract_string(d, '$.user.name') AS user_name,
       json_extract_string(d, '$.user.profile_image_url_https') AS profile_image_url,
       CASE WHEN regexp_matches(json_extract_string(d, '$.retweeted_status.id'), '^-?[0-9]{1,19}$')
            THEN TRY_CAST(json_extract_string(d, '$.retweeted_status.id') AS BIGINT) END AS retweeted_id,
       coalesce(list_transform(CAST(json_extract(d, '$.entities.user_mentions') AS JSON[]),
                lambda m: {'id': CASE WHEN regexp_matches(json_extract_string(m, '$.id'), '^-?[0-9]{1,19}$')
                                      THEN TRY_CAST(json_extract_string(m, '$.id') AS BIGINT) END,
                           'name': json_extract_string(m, '$.name')}), []) AS mentions,
       coalesce(list_transform(CAST(json_extract(d, '$.entities.hashtags') AS JSON[]),
                lambda h: json_extract_string(h, '$.text')), []) AS hashtags
FROM f
WHERE regexp_matches(id_s, '^-?[0-9]{1,19}$') AND TRY_CAST(id_s AS BIGINT) IS NOT NULL
  AND regexp_matches(ca, '^[A-Z][a-z]{2} [A-Z][a-z]{2} \d{2} \d{2}:\d{2}:\d{2} [+-]\d{4} \d{4}$')
  AND try_strptime(substr(ca, 5), '%b %d %H:%M:%S %z %Y') IS NOT NULL
  AND regexp_matches(uid_s, '^-?[0-9]{1,19}$') AND TRY_CAST(uid_s AS BIGINT) IS NOT NULL
"""

# The heavy-hitter job counts exactly, so its result is stated exactly here.
APPROX_TOP_HASHTAGS_SQL = f"""
WITH {WISH_ROWS_CTE},
occ AS (SELECT lower(h) AS hashtag FROM (SELECT unnest(hashtags) AS h FROM wish_once) WHERE h IS NOT NULL),
c AS (SELECT hashtag, count(*) AS count FROM occ GROUP BY 1)
SELECT hashtag, count FROM c WHERE count >= (SELECT count(*) FROM occ) * CAST(0.00375 AS DOUBLE)
"""

RAW_LINE_REJECTS_SQL = f"""
WITH statuses AS ({PARSE_RAW_STATUSES_SQL})
SELECT line_id, landed_file, payload FROM raw_statuses
WHERE NOT regexp_matches(payload, '^\\s*$')
  AND NOT coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT'
                        AND list_contains(json_keys(payload), 'delete') END, false)
  AND line_id NOT IN (SELECT line_id FROM statuses)
"""

OPINION_BY_TERM_SQL = f"""
WITH english AS (
  SELECT * FROM post_feed WHERE lang = 'en'
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at NULLS LAST, text NULLS LAST, created_at NULLS LAST) = 1
),
{text_scores_cte("english")},
carried AS (
  SELECT timezone('UTC', date_trunc('hour', timezone('UTC', e.created_at))) AS hour, t.term, s.sentiment
  FROM english e JOIN (VALUES ('wish'), ('hope'), ('pray')) t(term) ON contains(e.text, t.term)
  LEFT JOIN text_scores s ON s.text = e.text
)
SELECT hour, term, count(*) AS posts, avg(sentiment) AS sentiment_average,
       count(*) FILTER (WHERE sentiment <= 1) / count(*) AS very_negative,
       count(*) FILTER (WHERE sentiment > 1 AND sentiment < 2) / count(*) AS negative,
       count(*) FILTER (WHERE sentiment = 2) / count(*) AS neutral,
       count(*) FILTER (WHERE sentiment > 2 AND sentiment < 3) / count(*) AS positive,
       count(*) FILTER (WHERE sentiment >= 3) / count(*) AS very_positive
FROM carried GROUP BY hour, term
"""
