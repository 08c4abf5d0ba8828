"""Column functions over post text, language and entities."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# The keywords that make an English post a "wish".
WISH_TERMS = ("wish", "hope", "pray")
WISH_LANG = "en"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def language_is(lang_col: str | Column = "lang", lang: str = WISH_LANG) -> Column:
    """Exact, case-sensitive language match; a null language never matches."""
    return _col(lang_col) == F.lit(lang)


def contains_any(text_col: str | Column = "text", terms: Iterable[str] = WISH_TERMS) -> Column:
    """True when the text holds any term as a case-sensitive substring.

    `spray` and `hopeless` match `pray` and `hope`; `Wish` does not match.
    A null text gives null, which filters treat as false.
    """
    terms = list(terms)
    if not terms:
        raise ValueError("terms must not be empty")
    text = _col(text_col)
    return reduce(lambda a, b: a | b, [text.contains(F.lit(t)) for t in terms])


def is_wish(
    lang_col: str | Column = "lang",
    text_col: str | Column = "text",
    lang: str = WISH_LANG,
    terms: Iterable[str] = WISH_TERMS,
) -> Column:
    """Boolean (never null) test for a wish: the language and any keyword."""
    return F.coalesce(language_is(lang_col, lang) & contains_any(text_col, terms), F.lit(False))


def normalize_hashtag(c: str | Column) -> Column:
    """Unicode lower-casing of a tag; accents and blanks stay as they are."""
    return F.lower(_col(c))


def unescape_quotes(c: str | Column) -> Column:
    """Decode only the `&quot;` entity; every other entity is kept."""
    return F.replace(_col(c), F.lit("&quot;"), F.lit('"'))


def sentiment_label(c: str | Column) -> Column:
    """Five display labels of a 0-4 score; NaN and null are neutral."""
    s = _col(c)
    return (
        F.when(s.isNull() | F.isnan(s), F.lit("neutral"))
        .when(s <= 1, F.lit("very negative"))
        .when(s < 2, F.lit("negative"))
        .when(s == 2, F.lit("neutral"))
        .when(s < 3, F.lit("positive"))
        .otherwise(F.lit("very positive"))
    )
