"""The Parquet tables of a rating service, with their declared schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

RATINGS_SCHEMA = "user_id bigint, movie_id bigint, rating double, ts bigint"
MOVIES_SCHEMA = "movie_id bigint, title string, genres string"
LINES_SCHEMA = "batch_no int, line string"
FEED_SCHEMA = f"event_id bigint, {RATINGS_SCHEMA}, received_at timestamp"
REQUESTS_SCHEMA = "request_id bigint, user_id bigint, movie_id bigint, ts bigint"

RATING_COLUMNS = ("user_id", "movie_id", "rating", "ts")


@dataclass(frozen=True)
class Dataset:
    """A folder that holds one ``<name>.parquet`` file or folder per table."""

    spark: SparkSession
    folder: str

    @property
    def ratings(self) -> DataFrame:
        """The rating history. It may contain duplicates, and ``rating`` and ``ts`` may be null."""
        return self._read("ratings", RATINGS_SCHEMA)

    @property
    def movies(self) -> DataFrame:
        """The movie catalogue, one row per movie."""
        return self._read("movies", MOVIES_SCHEMA)

    @property
    def rating_lines(self) -> DataFrame:
        """Archived batches of raw rating lines."""
        return self._read("rating_lines", LINES_SCHEMA)

    @property
    def movie_lines(self) -> DataFrame:
        """Archived batches of raw movie lines."""
        return self._read("movie_lines", LINES_SCHEMA)

    @property
    def feed(self) -> DataFrame:
        """Live rating events. Rows with the same ``event_id`` are duplicates."""
        return self._read("rating_feed", FEED_SCHEMA)

    @property
    def requests(self) -> DataFrame:
        """Rating prediction requests; ``user_id`` is null for anonymous visitors."""
        return self._read("score_requests", REQUESTS_SCHEMA)

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")
