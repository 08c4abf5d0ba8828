"""Parse raw landed feed lines (one JSON status per line) into typed posts.

Lines are parsed with a declared schema, never inferred. Delete notices and
blank keep-alive lines are skipped; every other line that is not a valid
status goes to a reject output with its line id, file and payload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S = T.StringType()

# Ids may arrive as JSON numbers or as strings of digits, so they are read as
# text and validated before the cast.
_MENTION = T.StructType([T.StructField("id", _S), T.StructField("name", _S)])
_TAG = T.StructType([T.StructField("text", _S)])
STATUS_JSON = T.StructType(
    [
        T.StructField("id", _S),
        T.StructField("created_at", _S),
        T.StructField("text", _S),
        T.StructField("lang", _S),
        T.StructField(
            "user",
            T.StructType(
                [
                    T.StructField("id", _S),
                    T.StructField("name", _S),
                    T.StructField("profile_image_url_https", _S),
                ]
            ),
        ),
        # Kept as JSON text and parsed apart: a wrong type here is no fault.
        T.StructField("entities", _S),
        T.StructField("retweeted_status", _S),
        T.StructField("delete", _S),
        T.StructField("_corrupt", _S),
    ]
)
ENTITIES_JSON = T.StructType(
    [T.StructField("hashtags", T.ArrayType(_TAG)), T.StructField("user_mentions", T.ArrayType(_MENTION))]
)
NOTICE_JSON = "delete struct<status: struct<id: string>>, _corrupt string"
JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt", "allowSingleQuotes": "false"}

# The feed's time format, e.g. "Thu Mar 07 14:03:11 +0000 2024". Spark cannot
# parse the day name, so it is checked by the pattern and dropped.
CREATED_AT_FORM = r"^[A-Z][a-z]{2} [A-Z][a-z]{2} \d{2} \d{2}:\d{2}:\d{2} [+-]\d{4} \d{4}$"
CREATED_AT_FORMAT = "MMM dd HH:mm:ss Z yyyy"
DIGITS = r"^-?[0-9]{1,19}$"

POST_COLUMNS = [
    "line_id",
    "id",
    "created_at",
    "text",
    "lang",
    "user_id",
    "user_name",
    "profile_image_url",
    "retweeted_id",
    "mentions",
    "hashtags",
]


def _as_id(c: Column) -> Column:
    return F.when(c.rlike(DIGITS), c.try_cast("bigint"))


def _parse_time(c: Column) -> Column:
    return F.when(c.rlike(CREATED_AT_FORM), F.try_to_timestamp(F.substring(c, 5, 64), F.lit(CREATED_AT_FORMAT)))


def _parsed(raw: DataFrame, schema) -> DataFrame:
    """Adds `j`, the payload read with a declared schema.

    It passes through an explode of one element, so that filters and columns
    built on it use the parsed value instead of parsing the line again.
    """
    return raw.select("*", F.explode(F.array(F.from_json("payload", schema, JSON_OPTIONS))).alias("j"))


def _one_value(payload: str) -> Column:
    """Whether the line is one JSON value and nothing after it, which the parser would not notice."""
    followed = F.concat(F.lit("["), payload, F.lit(",0]"))
    return F.coalesce(F.json_array_length(followed) == 2, F.lit(False))


def classify_lines(raw: DataFrame) -> DataFrame:
    """Adds `j` (the parsed status) and `kind`: status, skip or reject.

    Blank lines and JSON objects with a member `delete`, whatever its value, are
    skipped. A status with text after its end is a reject.
    """
    parsed = _parsed(raw, STATUS_JSON)
    blank = F.coalesce(F.length(F.regexp_replace("payload", r"\s", "")) == 0, F.lit(True))
    whole = F.col("j._corrupt").isNull() & _one_value("payload")
    # Few lines name the member, so few have their members listed.
    is_delete = F.contains("payload", F.lit('"delete"')) & F.array_contains(F.json_object_keys("payload"), "delete") & whole
    valid = (
        whole
        & _as_id(F.col("j.id")).isNotNull()
        & _parse_time(F.col("j.created_at")).isNotNull()
        & _as_id(F.col("j.user.id")).isNotNull()
    )
    kind = F.when(blank | is_delete, F.lit("skip")).when(valid, F.lit("status")).otherwise(F.lit("reject"))
    return parsed.withColumn("kind", kind)


def statuses(classified: DataFrame) -> DataFrame:
    """Typed posts from lines classified as statuses."""
    j = F.col("j")
    entities = F.from_json(j["entities"], ENTITIES_JSON)
    return classified.where(F.col("kind") == "status").select(
        F.col("line_id"),
        _as_id(j["id"]).alias("id"),
        _parse_time(j["created_at"]).alias("created_at"),
        j["text"].alias("text"),
        j["lang"].alias("lang"),
        _as_id(j["user"]["id"]).alias("user_id"),
        j["user"]["name"].alias("user_name"),
        j["user"]["profile_image_url_https"].alias("profile_image_url"),
        _as_id(F.get_json_object(j["retweeted_status"], "$.id")).alias("retweeted_id"),
        F.coalesce(
            F.transform(
                entities["user_mentions"],
                lambda m: F.struct(_as_id(m["id"]).alias("id"), m["name"].alias("name")),
            ),
            F.array().cast("array<struct<id:bigint,name:string>>"),
        ).alias("mentions"),
        F.coalesce(
            F.transform(entities["hashtags"], lambda h: h["text"]),
            F.array().cast("array<string>"),
        ).alias("hashtags"),
    )


def rejects(classified: DataFrame) -> DataFrame:
    """Malformed lines, kept whole for the quarantine."""
    return classified.where(F.col("kind") == "reject").select("line_id", "landed_file", "payload")


def parse_raw_statuses(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(posts, rejects) of a raw-line DataFrame."""
    c = classify_lines(raw)
    return statuses(c), rejects(c)


def withdrawn_ids(raw: DataFrame) -> DataFrame:
    """The distinct post ids named by delete notices."""
    notices = _parsed(raw, NOTICE_JSON).where("j._corrupt is null")
    return notices.select(_as_id(F.col("j.delete.status.id")).alias("id")).where("id is not null").distinct()


def as_feed_posts(parsed: DataFrame) -> DataFrame:
    """Parsed statuses in the landed-feed shape (line order stands in for arrival)."""
    return parsed.select(
        "id",
        "created_at",
        F.lit(None).cast("timestamp").alias("received_at"),
        "text",
        "lang",
        F.struct(
            F.col("user_id").alias("id"),
            F.col("user_name").alias("name"),
            F.col("profile_image_url").alias("profile_image_url"),
        ).alias("user"),
        "retweeted_id",
        "mentions",
        "hashtags",
        "line_id",
    )
