"""JDBC round trip against an in-process embedded Derby database (no server)."""

import uuid

from postpulse import schemas
from postpulse.sources.feed import append_jdbc, read_jdbc
from tests.rows import B, wish, wishes_df


def test_profiles_and_wishes_round_trip(spark):
    url = f"jdbc:derby:memory:pp{uuid.uuid4().hex[:8]};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    profiles = spark.createDataFrame([(7, "Ann", ""), (8, "Bo", None)], schemas.PROFILES)
    append_jdbc(profiles, url, "profiles", props)
    append_jdbc(profiles.limit(0), url, "profiles", props)
    back = read_jdbc(spark, url, "profiles", props, "id", 0, 10, 3)
    assert back.rdd.getNumPartitions() == 3
    assert sorted(tuple(r) for r in back.collect()) == [(7, "Ann", ""), (8, "Bo", None)]

    wishes = wishes_df(spark, [wish(1, 7, "I wish", 0), wish(2, 8, "hope", 40, True, B + 1, 3.5)])
    append_jdbc(wishes, url, "wishes", props)
    got = sorted((r.id, r.author, r.is_retweet, r.sentiment) for r in read_jdbc(spark, url, "wishes", props).collect())
    assert got == [(B + 1, 7, False, 2.0), (B + 2, 8, True, 3.5)]
