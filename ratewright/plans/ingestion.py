"""Ingestion of raw line deliveries into typed tables. Malformed lines are quarantined."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewright.functions.parsing import (
    is_rating_line,
    parse_movie_fields,
    parse_rating_fields,
    parse_rating_fields_lenient,
)
from ratewright.operators.joins import union_by_name
from ratewright.runtime.parallel import run_in_parallel
from ratewright.sources.lines import read_lines
from ratewright.sources.table import Table


@dataclass(frozen=True)
class ParseResult:
    """The typed rows of a delivery, and its malformed lines as ``(batch_no, line)``."""

    accepted: DataFrame
    quarantined: DataFrame


def parse_ratings(lines: DataFrame) -> ParseResult:
    """Parse ``user_id::movie_id::rating::ts`` lines, accepting those whose four fields are all valid."""
    is_valid = is_rating_line(F.col("line"))
    return ParseResult(
        lines.where(is_valid).select("batch_no", *parse_rating_fields(F.col("line"))),
        lines.where(~is_valid),
    )


def parse_movies(lines: DataFrame) -> ParseResult:
    """Reduce ``movie_id::title::genres`` lines to one row per movie, counting them as ``n_lines``.

    The latest batch wins, then the greatest title and genres, so the order of lines does not matter.
    """
    parsed = lines.select("*", *parse_movie_fields(F.col("line")))
    catalogue = (
        parsed.where("movie_id IS NOT NULL")
        .groupBy("movie_id")
        .agg(
            F.max(F.struct("batch_no", "title", "genres")).alias("winner"),
            F.count("*").alias("n_lines"),
        )
        .select(
            "movie_id", "winner.title", "winner.genres", "winner.batch_no", "n_lines"
        )
    )
    return ParseResult(
        catalogue, parsed.where("movie_id IS NULL").select("batch_no", "line")
    )


def ingest_ratings(spark: SparkSession, delivery: str, output: str) -> ParseResult:
    """Publish a delivery as ``ratings`` and ``rating_quarantine``. A rerun overwrites both."""
    return _publish(
        parse_ratings(read_lines(spark, delivery)),
        f"{output}/ratings",
        f"{output}/rating_quarantine",
    )


def ingest_movies(spark: SparkSession, delivery: str, output: str) -> ParseResult:
    """Publish a delivery as ``movies`` and ``movie_quarantine``. A rerun overwrites both."""
    return _publish(
        parse_movies(read_lines(spark, delivery)),
        f"{output}/movies",
        f"{output}/movie_quarantine",
    )


def get_line_outcomes(parsed: ParseResult) -> DataFrame:
    """Return one row per rating line, with any fields that could be parsed and an ``accepted`` flag."""
    rejected = parsed.quarantined.select(
        "batch_no", *parse_rating_fields_lenient(F.col("line"))
    )
    return union_by_name(
        [
            parsed.accepted.withColumn("accepted", F.lit(True)),
            rejected.withColumn("accepted", F.lit(False)),
        ]
    )


def _publish(parsed: ParseResult, table_path: str, quarantine_path: str) -> ParseResult:
    spark = parsed.accepted.sparkSession
    return ParseResult(
        *run_in_parallel(
            spark,
            partial(Table(spark, table_path).replace, parsed.accepted),
            partial(Table(spark, quarantine_path).replace, parsed.quarantined),
        )
    )
