"""Parsing and validation of ``::``-delimited rating and movie lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = "::"

# Valid field formats after trimming spaces. Ratings range from 0 to 5 in half-star steps.
ID_PATTERN = "[0-9]{1,18}"
RATING_PATTERN = r"0*(?:[0-4](?:\.[05]0*)?|5(?:\.0+)?)"
SECONDS_PATTERN = "[0-9]{1,10}"

RATING_FIELDS = (
    ("user_id", ID_PATTERN, "bigint"),
    ("movie_id", ID_PATTERN, "bigint"),
    ("rating", RATING_PATTERN, "double"),
    ("ts", SECONDS_PATTERN, "bigint"),
)


def parse_number(text: Column, pattern: str, sql_type: str) -> Column:
    """Cast ``text`` to ``sql_type`` if it fully matches ``pattern`` after trimming spaces; otherwise null."""
    return F.when(text.rlike(rf"\A *{pattern} *\z"), F.trim(text).cast(sql_type))


def split_fixed(line: Column, num_fields: int) -> list[Column]:
    """Split a line into exactly ``num_fields`` fields. The last holds any remainder; missing fields are empty."""
    fields = F.split(line, SEPARATOR, num_fields)
    return [
        F.coalesce(F.get(fields, position), F.lit("")) for position in range(num_fields)
    ]


def is_rating_line(line: Column) -> Column:
    """Check whether a line consists of four valid rating fields."""
    line_pattern = SEPARATOR.join(f" *{pattern} *" for _, pattern, _ in RATING_FIELDS)
    return line.rlike(rf"\A{line_pattern}\z")


def parse_rating_fields(line: Column) -> list[Column]:
    """Parse a line validated by ``is_rating_line`` into four typed columns."""
    fields = F.split(line, SEPARATOR)
    return [
        F.get(fields, position).try_cast(sql_type).alias(name)
        for position, (name, _, sql_type) in enumerate(RATING_FIELDS)
    ]


def parse_rating_fields_lenient(line: Column) -> list[Column]:
    """Parse an unvalidated line. Malformed fields are null, and all are null unless there are exactly four."""
    fields = F.split(line, SEPARATOR, len(RATING_FIELDS) + 1)
    has_expected_field_count = F.size(fields) == len(RATING_FIELDS)
    return [
        F.when(
            has_expected_field_count,
            parse_number(F.get(fields, position), pattern, sql_type),
        ).alias(name)
        for position, (name, pattern, sql_type) in enumerate(RATING_FIELDS)
    ]


def parse_movie_fields(line: Column) -> list[Column]:
    """Parse a movie line into ``movie_id`` (null if malformed) and the raw ``title`` and ``genres``."""
    movie_id, title, genres = split_fixed(line, 3)
    return [
        parse_number(movie_id, ID_PATTERN, "bigint").alias("movie_id"),
        title.alias("title"),
        genres.alias("genres"),
    ]
