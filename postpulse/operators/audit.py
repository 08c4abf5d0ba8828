"""Data-quality audit of the stored tables against their declared rules.

Each rule is one aggregate (key repeats, not-null, length) or one anti-join
(references) and yields one `(rule, table_name, n)` row; the rules are
unioned into a single result. A clean store gives `n = 0` everywhere.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions import text as tx

MAX_TEXT = 140


def _row(rule: str, table: str, n: Column, df: DataFrame) -> DataFrame:
    return df.agg(F.coalesce(n, F.lit(0)).cast("bigint").alias("n")).select(
        F.lit(rule).alias("rule"), F.lit(table).alias("table_name"), "n"
    )


def _repeats(rule: str, table: str, df: DataFrame, key: str) -> DataFrame:
    """Rows beyond the first for each repeated key value."""
    per_key = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("c"))
    return _row(rule, table, F.sum(F.col("c") - 1), per_key)


def _orphans(rule: str, table: str, child: DataFrame, fk: Column, parent_keys: DataFrame) -> DataFrame:
    """Child rows whose reference matches no parent key (a null matches nothing)."""
    keyed = child.select(fk.alias("_k"))
    missing = keyed.join(parent_keys.select(F.col(parent_keys.columns[0]).alias("_k")).distinct(), "_k", "left_anti")
    return _row(rule, table, F.count(F.lit(1)), missing)


def _too_long(rule: str, table: str, df: DataFrame, col: str) -> DataFrame:
    return _row(rule, table, F.count_if(F.length(col) > MAX_TEXT), df)


def integrity_violations(profiles, wishes, mention_links, hashtags, hashtag_links) -> DataFrame:
    """One row per rule with the number of violating rows."""
    nulls = reduce(
        lambda a, b: a.unionByName(b),
        [
            df.select(F.count_if(F.col(c).isNull()).alias("n"))
            for df, c in [
                (profiles, "id"),
                (profiles, "username"),
                (wishes, "id"),
                (wishes, "author"),
                (mention_links, "tweet_id"),
                (mention_links, "user_id"),
                (hashtag_links, "tweet_id"),
                (hashtag_links, "hashtag"),
            ]
        ],
    )
    rules = [
        _repeats("pk_profiles", "profiles", profiles, "id"),
        _repeats("pk_wishes", "wishes", wishes, "id"),
        _repeats("pk_hashtags", "hashtags", hashtags, "hashtag"),
        _orphans("fk_wishes_author", "wishes", wishes, F.col("author"), profiles.select("id")),
        _orphans("fk_mention_tweet", "mention_links", mention_links, F.col("tweet_id"), wishes.select("id")),
        _orphans("fk_hashtag_tweet", "hashtag_links", hashtag_links, F.col("tweet_id"), wishes.select("id")),
        _orphans("fk_mention_user", "mention_links", mention_links, F.col("user_id"), profiles.select("id")),
        _orphans(
            "fk_hashtag_tag",
            "hashtag_links",
            hashtag_links,
            tx.normalize_hashtag("hashtag"),
            hashtags.select(tx.normalize_hashtag("hashtag").alias("h")),
        ),
        _row("nn_required", "all", F.sum("n"), nulls),
        _too_long("len_username", "profiles", profiles, "username"),
        _too_long("len_hashtag", "hashtags", hashtags, "hashtag"),
        _too_long("len_link_hashtag", "hashtag_links", hashtag_links, "hashtag"),
    ]
    return reduce(lambda a, b: a.unionByName(b), rules)
