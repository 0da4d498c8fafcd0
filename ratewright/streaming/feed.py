"""Streaming jobs that maintain tables and statistics from the live rating feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewright.functions.features import SECONDS_PER_DAY, utc_date
from ratewright.functions.statistics import (
    mean,
    merge_moments,
    moments,
    regularized_bias,
    standard_error,
)
from ratewright.models.additive import DEFAULT_PENALTY
from ratewright.operators.enrichment import (
    enrich_totals,
    compute_global_mean,
    filter_rated,
    with_features,
)
from ratewright.sources.dataset import FEED_SCHEMA
from ratewright.sources.table import Table
from ratewright.streaming.job import StreamJob

# An event is late if it was received more than this long after its event time.
LATE_AFTER_SECONDS = SECONDS_PER_DAY


class FeedStreamJob(StreamJob):
    """Base class for jobs that read rating events from Parquet files in ``inbox``.

    Events and their duplicates can arrive arbitrarily late. A watermark would silently drop late
    events, so the deduplication state retains every event ID indefinitely.
    """

    def deliveries(self) -> DataFrame:
        """Return the raw event stream, including duplicates."""
        return self._parquet_stream(self.inbox, FEED_SCHEMA)

    def events(self) -> DataFrame:
        """Return the stream deduplicated by ``event_id``, regardless of how late duplicates arrive."""
        return self.deliveries().dropDuplicates(["event_id"])


class FeedEnrichmentJob(FeedStreamJob):
    """Appends deduplicated events to a table, enriched with movie features and an ``is_late`` flag."""

    table_name = "enriched_ratings"

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        output: str,
        movies: DataFrame,
        **options: object,
    ):
        super().__init__(spark, inbox, output, **options)
        self._movies = movies

    def stream(self) -> DataFrame:
        return self.events()

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        enriched_df = with_features(batch_df, self._movies).withColumn(
            "is_late", is_late()
        )
        self.table.append(enriched_df.drop("received_at"), batch_id)


class CurrentRatingsJob(FeedStreamJob):
    """Maintains the latest rating in the feed for each user and movie.

    The row with the highest ``(ts, event_id)`` is kept. Duplicates and arrival order do not affect
    a maximum, so this job needs no streaming state.
    """

    table_name = "current_ratings"

    def stream(self) -> DataFrame:
        return filter_rated(self.deliveries()).drop("received_at")

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df, batch_id)

    @staticmethod
    def merge(events_df: DataFrame) -> DataFrame:
        latest_df = events_df.groupBy("user_id", "movie_id").agg(
            F.max(F.struct("ts", "event_id", "rating")).alias("winner")
        )
        return latest_df.select(
            "user_id", "movie_id", "winner.event_id", "winner.rating", "winner.ts"
        )


class MovieEffectsJob(FeedStreamJob):
    """Maintains a running rating count and sum per movie.

    Every event changes the global mean and therefore every movie effect, so effects are computed
    on read and a micro-batch writes only the movies that it updated.
    """

    table_name = "movie_totals"
    output_mode = "update"

    def stream(self) -> DataFrame:
        by_movie = filter_rated(self.events()).groupBy("movie_id")
        return by_movie.agg(F.count("*").alias("n"), F.sum("rating").alias("total"))

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df, batch_id)

    @staticmethod
    def merge(totals_df: DataFrame) -> DataFrame:
        """Return the latest totals per movie. Counts only increase, so the latest row has the highest count."""
        return totals_df.groupBy("movie_id").agg(
            F.max("n").alias("n"), F.max_by("total", "n").alias("total")
        )

    def result(self, lam: float = DEFAULT_PENALTY) -> DataFrame:
        totals_df = self.table.read()
        _, mu = compute_global_mean(totals_df)
        return totals_df.select(
            "movie_id",
            "n",
            mean().alias("mean_rating"),
            regularized_bias(mu, lam).alias("effect"),
        )


class DailyGenreProfileJob(FeedStreamJob):
    """Maintains the rating count, mean and standard error per UTC day and genre string.

    Events that are late or lack a rating or timestamp are quarantined in ``set_aside`` with a ``reason``.
    Lateness uses each event's own ``ts`` and ``received_at``, so device clock skew cannot close a day early.
    """

    table_name = "daily_genres"

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        output: str,
        movies: DataFrame,
        **options: object,
    ):
        super().__init__(spark, inbox, output, **options)
        self._movies = movies
        self._set_aside = Table(spark, f"{output}/set_aside")

    def stream(self) -> DataFrame:
        reason = (
            F.when(F.isnull("rating"), "no_rating")
            .when(F.isnull("ts"), "no_time")
            .when(is_late(), "late")
        )
        return self.events().withColumn("reason", reason)

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        self._set_aside.append(batch_df.where("reason IS NOT NULL"), batch_id)
        by_movie_day = batch_df.where("reason IS NULL").groupBy(
            "movie_id", utc_date(F.col("ts")).alias("rated_on")
        )
        self.table.upsert(
            enrich_totals(by_movie_day.agg(*moments()), self._movies), batch_id
        )

    @staticmethod
    def merge(totals_df: DataFrame) -> DataFrame:
        merged_df = totals_df.groupBy("rated_on", "genres").agg(*merge_moments())
        return merged_df.withColumns({"mean_rating": mean(), "se": standard_error()})

    def result(self) -> DataFrame:
        return self.table.read().drop("total", "squares")


def is_late() -> Column:
    """Return whether an event was received more than a day after its event time; false if ``ts`` is null."""
    delay_micros = F.unix_micros("received_at") - F.col("ts") * 1_000_000
    return F.coalesce(delay_micros > LATE_AFTER_SECONDS * 1_000_000, F.lit(False))
