"""Features derived from titles, genre strings and rating timestamps."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratewright.functions.parsing import parse_number

SECONDS_PER_DAY = 86_400
TAG_SEPARATOR_PATTERN = r"\|"

# A larger gap between release and rating indicates that the title's year was parsed incorrectly.
MAX_PLAUSIBLE_YEARS = 200

# Half-star ratings from 0 to 5 fit in the low four bits of a recency key.
_RATING_BITS = 4


def release_year(title: Column | str) -> Column:
    """Parse the year from the four characters before the last, as in ``Tide (1995)``; null if not numeric."""
    return parse_number(F.substring(title, -5, 4), "[0-9]+", "int")


def epoch_day(ts: Column) -> Column:
    """Convert Unix seconds to whole days since the epoch."""
    return F.floor(ts / SECONDS_PER_DAY)


def utc_date(ts: Column) -> Column:
    """Convert Unix seconds to a UTC date. Using epoch days makes it independent of the session time zone."""
    return F.date_from_unix_date(epoch_day(ts).cast("int"))


def utc_year(ts: Column) -> Column:
    """Extract the UTC year from Unix seconds."""
    return F.year(utc_date(ts))


def tag_count(genres: Column | str) -> Column:
    """Count the pipe-separated entries in a genre string, including empty and duplicate entries."""
    return F.regexp_count(genres, F.lit(TAG_SEPARATOR_PATTERN)) + 1


def genre_tags(genres: Column | str) -> Column:
    """Split a genre string into distinct non-empty tags, trimmed and with ASCII letters lowercased."""
    lowercased = F.translate(genres, string.ascii_uppercase, string.ascii_lowercase)
    trimmed = F.transform(
        F.split(lowercased, TAG_SEPARATOR_PATTERN), lambda tag: F.trim(tag)
    )
    return F.array_distinct(F.array_remove(trimmed, ""))


def recency_key(ts: Column, rating: Column) -> Column:
    """Encode an integer sort key that orders ratings by timestamp (nulls first) and then by value.

    ``max`` over an integer uses a hash aggregate, whereas ``max`` over a struct requires a sort.
    """
    return F.shiftleft(F.coalesce(ts + 1, F.lit(0)), _RATING_BITS) + (rating * 2).cast(
        "bigint"
    )


def decode_recency_key(key: Column) -> list[Column]:
    """Decode a ``recency_key`` into its ``rating`` and ``ts`` columns."""
    return [
        (key % (1 << _RATING_BITS) / 2).alias("rating"),
        (F.nullif(F.shiftright(key, _RATING_BITS), F.lit(0)) - 1).alias("ts"),
    ]
