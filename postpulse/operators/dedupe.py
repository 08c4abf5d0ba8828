"""Keep one row per key, chosen by a total order.

`first_per_key` uses `row_number() == 1` over the key. Spark plans that as a
partial window group limit before the shuffle, so a hot key (one account or
one post delivered many times) is cut to one row per input partition before
it is exchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RN = "__rn"


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)


def _then_every_column(df: DataFrame, first: Sequence[str], key: Sequence[str]) -> list[Column]:
    """`first` ascending, then every other column ascending: a total order, so
    the surviving copy never depends on the order rows arrive in. Nulls sort
    last everywhere."""
    rest = [c for c in df.columns if c not in first and c not in key]
    return [F.col(c).asc_nulls_last() for c in list(first) + rest]


def feed_once_per_id(feed: DataFrame) -> DataFrame:
    """One feed row per post id: earliest `received_at`, then smallest text.

    A null text sorts after every string; remaining ties are broken by the
    other columns.
    """
    return first_per_key(feed, ["id"], _then_every_column(feed, ["received_at", "text"], ["id"]))


def wishes_once_per_id(wishes: DataFrame) -> DataFrame:
    """One stored wish per id: earliest `created_at`, then smallest text,
    remaining ties broken by the other columns."""
    return first_per_key(wishes, ["id"], _then_every_column(wishes, ["created_at", "tweet_text"], ["id"]))


def profiles_once_per_id(profiles: DataFrame) -> DataFrame:
    """One stored user per id: the smallest username."""
    return first_per_key(
        profiles,
        ["id"],
        [F.col("username").asc_nulls_last(), F.col("profile_picture_url").asc_nulls_last()],
    )
