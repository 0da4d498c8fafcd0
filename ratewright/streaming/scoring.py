"""Streaming jobs that score live ratings, monitor model error and label served predictions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewright.functions.features import SECONDS_PER_DAY, epoch_day, utc_date
from ratewright.functions.statistics import mean, merge_moments, moments, sums
from ratewright.models.additive import TARGET_RMSE, AdditiveModel
from ratewright.operators.enrichment import filter_rated
from ratewright.operators.joins import (
    HOT_KEY_ROWS,
    lookup_join,
    union_by_name,
    stream_lookup_join,
)
from ratewright.operators.ranking import with_exclusive_cumsum
from ratewright.sources.dataset import REQUESTS_SCHEMA
from ratewright.streaming.feed import FeedStreamJob
from ratewright.streaming.lanes import SaltGrid
from ratewright.streaming.totals import RunningTotals

WINDOW_DAYS = 7


class ModelMonitorJob(FeedStreamJob):
    """Scores events with the model stored at ``model_path`` and tracks its error over seven-day sliding windows.

    Each micro-batch is pre-aggregated by day, then each day is merged into its seven windows. Windows are
    never finalized, so arbitrarily late events are still counted.
    """

    table_name = "windows"

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        output: str,
        model_path: str,
        movies: DataFrame,
        **options: object,
    ):
        super().__init__(spark, input_dir, output, **options)
        self._model = AdditiveModel.load(spark, model_path)
        self._movies = movies

    def stream(self) -> DataFrame:
        return self.events().dropna(subset=["rating", "ts"])

    def write(self, batch: DataFrame, batch_id: int) -> None:
        scored = self._model.residuals(batch, self._movies).where(
            "prediction IS NOT NULL"
        )
        daily_stats = scored.groupBy(utc_date(F.col("ts")).alias("day")).agg(
            *moments("residual"), F.count_if(F.col("n_unseen") > 0).alias("n_unseen")
        )
        window_starts = F.expr(
            f"explode(transform(sequence(0, {WINDOW_DAYS - 1}), back -> date_sub(day, back)))"
        )
        self.table.upsert(
            daily_stats.withColumn("window_start", window_starts), batch_id
        )

    @staticmethod
    def merge(totals: DataFrame) -> DataFrame:
        rmse = F.sqrt(F.col("squares") / F.col("n"))
        merged = totals.groupBy("window_start").agg(*merge_moments(), *sums("n_unseen"))
        return merged.withColumns(
            {"bias": mean(), "rmse": rmse, "meets_target": rmse <= TARGET_RMSE}
        )

    def result(self) -> DataFrame:
        return self.table.read().drop("total", "squares")


class UserEffectsJob(FeedStreamJob):
    """Scores each event using only the user's prior history, stores the prediction, then updates the user effect.

    ``model`` has movie and user effects. Its mean and movie effects stay fixed. Its user effects seed
    Spark's keyed state on the first run and are never read again, so users absent from a micro-batch
    add no cost. Set ``expected_users`` if you expect many times more users than the model contains.

    A user's events must first arrive in order of ``received_at`` and ``event_id``; duplicates may arrive
    at any time. A new event that sorts before an already scored one fails the job before any of its
    micro-batch is written.
    """

    table_name = "predictions"

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        output: str,
        model: AdditiveModel,
        expected_users: int = 0,
        **options: object,
    ):
        super().__init__(spark, input_dir, output, **options)
        self._model = model
        self._expected_users = expected_users
        self._totals = RunningTotals(spark, f"{output}/starting_totals")

    def stream(self) -> DataFrame:
        model = self._model
        initial_totals = model.effects["user_id"].withColumn(
            "total", F.col("effect") * (F.col("n") + model.lam)
        )
        self._totals.seed(
            initial_totals.withColumnRenamed("user_id", "key"), self._expected_users
        )

        baseline = F.lit(model.mu).cast("double") + F.zeroifnull("effect")
        events = stream_lookup_join(
            filter_rated(self.events()),
            model.effects["movie_id"],
            "movie_id",
            popularity="n",
        ).select(
            F.col("user_id").alias("key"),
            F.unix_micros("received_at").alias("time"),
            F.col("event_id").alias("id"),
            (F.col("rating") - baseline).alias("value"),
            baseline.alias("payload"),
        )
        return self._totals.track(events.dropna())

    def write(self, batch: DataFrame, batch_id: int) -> None:
        if not self.table.has_batch(batch_id):
            self.table.append(self._predicted(*self._totals.split(batch)), batch_id)

    def _predicted(self, events: DataFrame, prior_totals: DataFrame) -> DataFrame:
        cumsum_columns = {"batch_n": F.lit(1), "batch_total": F.col("value")}
        cumulative = with_exclusive_cumsum(
            events, ["position"], cumsum_columns, by=["key"]
        )
        ordering_error = F.raise_error(
            F.format_string(
                "Event %d of user %d arrived out of order", "position.id", "key"
            )
        )
        n_before = F.when(F.col("position") < F.col("last"), ordering_error).otherwise(
            F.zeroifnull("n") + F.col("batch_n")
        )
        effect = F.zeroifnull(
            F.try_divide(
                F.zeroifnull("total") + F.col("batch_total"), n_before + self._model.lam
            )
        )
        return lookup_join(cumulative, prior_totals, "key", keys_from=events).select(
            F.col("position.id").alias("event_id"),
            F.col("key").alias("user_id"),
            n_before.alias("n_before"),
            effect.alias("user_effect"),
            (F.col("payload") + effect).alias("prediction"),
        )


class RequestOutcomesJob(FeedStreamJob):
    """Joins each request in ``request_dir`` to ratings of the same user and movie within the next 24 hours.

    Either side may arrive arbitrarily late, so an unmatched request is never final. Each request is
    written immediately as unmatched, and that row is replaced when a match arrives. Duplicate events
    only produce duplicate matches, which the table removes, so no deduplication state is needed.
    """

    table_name = "outcomes"
    # Width in days of the join's time buckets. Only requests on a bucket's last day are replicated to the next one.
    period_days = 4

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        output: str,
        request_dir: str,
        **options: object,
    ):
        super().__init__(spark, input_dir, output, **options)
        self.request_inbox = str(request_dir)
        self._lanes = SaltGrid(spark, f"{output}/lanes", ["user_id", "movie_id"])

    def spread_busy_pairs(
        self, requests: DataFrame, events: DataFrame, rows_per_lane: int = HOT_KEY_ROWS
    ) -> None:
        """Salt the user-movie keys that are hot in the given historical data. Must be called before the first run."""
        if self.has_run():
            raise FileExistsError(
                f"The job in {self.output} already has state, which cannot be spread anew"
            )
        self._lanes.plan(requests, events, rows_per_lane)

    def stream(self) -> DataFrame:
        requests = self._parquet_stream(
            self.request_inbox, REQUESTS_SCHEMA
        ).withColumnRenamed("ts", "asked_ts")
        events = self.deliveries().dropna(subset=["rating", "ts"]).drop("received_at")
        # Include the period in the join key so that a hot key only compares rows that are close in time.
        first_period, last_period = (
            self._period(epoch_day(F.col("asked_ts")) + days) for days in (0, 1)
        )
        bucketed_requests = requests.withColumn(
            "period", F.explode(F.array_distinct(F.array(first_period, last_period)))
        )
        bucketed_events = events.withColumn(
            "period", self._period(epoch_day(F.col("ts")))
        )
        matches = (
            self._lanes.join(
                bucketed_requests,
                bucketed_events,
                ("request_id", "event_id"),
                also_on=["period"],
            )
            .withColumn("wait_seconds", F.col("ts") - F.col("asked_ts"))
            .where(F.col("wait_seconds").between(0, SECONDS_PER_DAY))
            .select("request_id", "event_id", "rating", "wait_seconds")
        )
        return union_by_name([matches, requests.select("request_id")])

    def write(self, batch: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch, batch_id)

    @staticmethod
    def merge(outcomes: DataFrame) -> DataFrame:
        matched = outcomes.where("event_id IS NOT NULL")
        pending = outcomes.where("event_id IS NULL")
        unmatched = pending.join(
            matched.select("request_id").distinct(), "request_id", "left_anti"
        )
        return matched.distinct().unionByName(unmatched)

    def _period(self, day: Column) -> Column:
        # A nullable key would change the state schema when a run starts with no new files on one side.
        return F.coalesce(F.floor(day / self.period_days), F.lit(0))
