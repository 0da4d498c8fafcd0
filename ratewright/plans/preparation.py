"""Jobs that publish the training and evaluation datasets."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewright.functions.statistics import has_missing_values
from ratewright.operators.enrichment import (
    filter_rated,
    deduplicate_rated_events,
    with_features,
)
from ratewright.operators.grids import create_literal_table
from ratewright.operators.holdout import (
    three_way_split,
    with_coverage,
    split_dev_validation,
)
from ratewright.operators.joins import lookup_join, union_by_name
from ratewright.plans.ingestion import ingest_movies, ingest_ratings
from ratewright.plans.settings import RunSettings
from ratewright.runtime.parallel import run_in_parallel
from ratewright.runtime.scratch import materialize, transient_scratch
from ratewright.sources.checked import QualityChecks, WriteReport, publish_checked
from ratewright.sources.dataset import RATING_COLUMNS
from ratewright.sources.table import Table

BASE_COLUMNS = (*RATING_COLUMNS, "title", "genres")


@transient_scratch()
def prepare_holdout(
    spark: SparkSession, rating_delivery: str, movie_delivery: str, output: str
) -> DataFrame:
    """Ingest raw files and publish the enriched ``holdout`` table, partitioned into working and validation sets.

    Also publishes the ingested tables, their quarantine tables and ``missing_values``.
    """
    ratings, movies = run_in_parallel(
        spark,
        partial(ingest_ratings, spark, rating_delivery, output),
        partial(ingest_movies, spark, movie_delivery, output),
    )
    enriched = with_features(split_dev_validation(ratings.accepted), movies.accepted)
    reordered = enriched.select(*enriched.drop("subset").columns, "subset")
    table = Table(spark, f"{output}/holdout")
    checks = _build_completeness_checks(
        has_missing_values(reordered.select(*BASE_COLUMNS)),
        F.col("subset") == "validation",
    )
    holdout = publish_checked(table, reordered, checks, "subset")
    publish_missing_values(table, output)
    return holdout


def publish_missing_values(written: Table, output: str) -> None:
    """Publish ``missing_values``: a row count and a missing-value flag for the working and validation sets.

    A missing value is a null in a base column. The counts come from the write report of the
    ``written`` table, so the ratings are not scanned again.
    """
    counts = WriteReport.of(written).counts
    rows = [
        (name, counts[name], counts[f"incomplete {name}"] > 0)
        for name in ("working", "validation")
    ]
    summary = create_literal_table(
        written.spark, rows, "subset string, n bigint, any_missing boolean"
    )
    Table(written.spark, f"{output}/missing_values").replace(summary)


@transient_scratch()
def publish_folds(
    ratings: DataFrame,
    output: str,
    settings: RunSettings = RunSettings(),
    movies: DataFrame | None = None,
) -> DataFrame:
    """Split the ratings and publish them as ``folds``, partitioned by fold to allow partition pruning.

    If ``movies`` is given, the write also collects the counts that ``publish_missing_values`` needs.
    """
    folds = three_way_split(ratings, settings.seed, settings.share)
    table = Table(ratings.sparkSession, f"{output}/folds")
    if movies is None:
        return table.replace(folds, "fold")
    # Usually few movies lack a title or genres, so joining only those avoids shuffling the ratings.
    complete_movies = movies.where(
        ~has_missing_values(movies.select("title", "genres"))
    )
    incomplete_ids = materialize(
        ratings.select("movie_id")
        .distinct()
        .join(complete_movies, "movie_id", "left_anti")
    )
    flagged = lookup_join(
        folds,
        incomplete_ids.withColumn("lacks_text", F.lit(True)),
        "movie_id",
        keys_from=ratings,
    )
    is_incomplete = has_missing_values(folds.select(*RATING_COLUMNS)) | F.isnotnull(
        "lacks_text"
    )
    checks = _build_completeness_checks(is_incomplete, F.col("fold") == "validation")
    return publish_checked(
        table, flagged, checks, "fold", only_observed=("lacks_text",)
    )


def build_holdout_from_feed(
    ratings: DataFrame, feed: DataFrame, output: str
) -> DataFrame:
    """Build a holdout set from the feed, excluding cold-start events whose user or movie is not in the history.

    Publishes ``holdout``, and ``train`` with the history plus the cold-start events. Returns each
    event with its coverage flags and assigned ``subset``.
    """
    spark = ratings.sparkSession
    history = filter_rated(ratings).select(*RATING_COLUMNS)
    flagged = with_coverage(
        deduplicate_rated_events(feed).select("event_id", *RATING_COLUMNS), history
    )
    events = materialize(
        flagged.selectExpr(
            "*", "if(user_known AND movie_known, 'holdout', 'train') AS subset"
        )
    )
    cold_start, holdout = (
        events.where(F.col("subset") == name) for name in ("train", "holdout")
    )
    run_in_parallel(
        spark,
        partial(
            Table(spark, f"{output}/train").replace,
            union_by_name([history, cold_start.select(*RATING_COLUMNS)]),
        ),
        partial(
            Table(spark, f"{output}/holdout").replace,
            holdout.select("event_id", *RATING_COLUMNS),
        ),
    )
    return events.drop("rating", "ts")


def _build_completeness_checks(
    is_incomplete: Column, is_validation: Column
) -> QualityChecks:
    subsets = {"working": ~is_validation, "validation": is_validation}
    return QualityChecks(
        counted=subsets
        | {
            f"incomplete {name}": in_subset & is_incomplete
            for name, in_subset in subsets.items()
        }
    )
