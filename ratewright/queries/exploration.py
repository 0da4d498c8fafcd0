"""Queries for the exploration report: histograms, trends and genre profiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewright.models.additive import fit_additive
from ratewright.operators.holdout import three_way_split, get_dev_set
from ratewright.operators.row_smoothing import smooth_rows
from ratewright.operators.smoothing import CONFIDENCE
from ratewright.plans import distributions, exploration, trends
from ratewright.queries import sql_fragments as sql
from ratewright.runtime.scratch import materialize, resolve_output_dir
from ratewright.sources.dataset import Dataset


def exploration_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all report tables for the dev set and return the per-group summary statistics."""
    data = Dataset(spark, data_dir)
    dev_df = materialize(get_dev_set(three_way_split(data.ratings)).drop("fold"))
    return exploration.publish_report(
        dev_df, data.movies, resolve_output_dir(spark, output)
    )


EXPLORATION_REPORT_SQL = f"WITH {sql.split()}" + " UNION ALL ".join(
    f"""
    SELECT '{section}' AS section, group_value, count(*) AS n, count(DISTINCT user_id) AS n_users,
           count(DISTINCT movie_id) AS n_movies, avg(rating) AS mean_rating, {sql.STANDARD_ERROR} AS se
    FROM (SELECT *, CAST({"NULL" if section == "all" else section} AS TEXT) AS group_value FROM enriched)
    WHERE fold != 'validation' GROUP BY group_value"""
    for section in ("all", *exploration.SECTIONS)
)


def _bin_counts_sql(scaled_values_sql: str) -> str:
    """Build a ``(bin_no, n)`` subquery from a subquery of values ``z`` in units of the bin width."""
    return f"""(
        WITH binned AS (SELECT CAST(greatest(ceil(z - 0.5), floor(min(z) OVER () - 0.5) + 1) AS BIGINT) AS bin_no
                        FROM ({scaled_values_sql}) WHERE z IS NOT NULL)
        SELECT every.bin_no, count(binned.bin_no) AS n
        FROM (SELECT unnest(generate_series(min(bin_no), max(bin_no))) AS bin_no FROM binned) every
        LEFT JOIN binned ON every.bin_no = binned.bin_no GROUP BY every.bin_no)"""


def _log_histogram_sql(key: str, count_col: str) -> str:
    return f"""
        WITH sizes AS (SELECT count(*) AS size FROM ratings GROUP BY {key}),
        width AS (SELECT (log10(max(size)) - log10(min(size))) / 29 AS w FROM sizes)
        SELECT bin_no, pow(10, (bin_no - 0.5) * w) AS low_edge, pow(10, (bin_no + 0.5) * w) AS high_edge,
               n AS {count_col}
        FROM {_bin_counts_sql("SELECT round(log10(size) / w, 9) AS z FROM sizes, width WHERE w > 0")}, width
        UNION ALL SELECT 0, size, size, count(*) FROM sizes, width WHERE w = 0 GROUP BY size"""


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of rating values in quarter-star bins."""
    return distributions.rating_histogram(Dataset(spark, data_dir).ratings)


RATING_HISTOGRAM_SQL = f"""
    SELECT bin_no / 4 AS centre, n, n / sum(n) OVER () AS row_share
    FROM {_bin_counts_sql("SELECT rating * 4 AS z FROM ratings")}"""


def release_year_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of ratings by movie release year, in two-year bins."""
    data = Dataset(spark, data_dir)
    return distributions.release_year_histogram(data.ratings, data.movies)


RELEASE_YEAR_HISTOGRAM_SQL = f"""
    WITH enriched AS {sql.features("ratings")}
    SELECT CAST(bin_no * 2 AS INT) AS centre, n FROM {_bin_counts_sql("SELECT year_released / 2 AS z FROM enriched")}"""


def movie_popularity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of movies by rating count, in 30 logarithmic bins."""
    return distributions.movie_popularity_histogram(Dataset(spark, data_dir).ratings)


MOVIE_POPULARITY_HISTOGRAM_SQL = _log_histogram_sql("movie_id", "n_movies")


def user_activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of users by rating count, in 30 logarithmic bins."""
    return distributions.user_activity_histogram(Dataset(spark, data_dir).ratings)


USER_ACTIVITY_HISTOGRAM_SQL = _log_histogram_sql("user_id", "n_users")


def yearly_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count, active and new users, mean rating and half-star share per year."""
    return trends.yearly_rating_trend(Dataset(spark, data_dir).ratings)


YEARLY_RATING_TREND_SQL = f"""
    SELECT {sql.UTC_YEAR} AS year_rated, count(*) AS n, count(DISTINCT user_id) AS n_users,
           count(DISTINCT user_id) FILTER (WHERE ts = first_ts) AS n_new_users, avg(rating) AS mean_rating,
           avg(CAST(rating != floor(rating) AS INT)) AS half_star_share
    FROM (SELECT *, min(ts) OVER (PARTITION BY user_id) AS first_ts FROM {sql.NON_NULL_RATINGS}) GROUP BY year_rated"""


def years_to_rate_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean rating by years since release, flagging groups that meet the minimum support."""
    data = Dataset(spark, data_dir)
    return trends.years_to_rate_means(data.ratings, data.movies)


YEARS_TO_RATE_MEANS_SQL = f"""
    SELECT years_to_rate, count(*) AS n, avg(rating) AS mean_rating,
           n >= 10000 OR n * 900 >= (SELECT count(rating) FROM ratings) AS supported
    FROM {sql.features(sql.NON_NULL_RATINGS)} GROUP BY years_to_rate"""


def supported_years_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratings whose ``years_to_rate`` group meets the minimum support."""
    data = Dataset(spark, data_dir)
    return trends.filter_supported_years(data.ratings, data.movies)


SUPPORTED_YEARS_ROWS_SQL = f"""
    SELECT user_id, movie_id, rating, ts, years_to_rate, count(*) OVER (PARTITION BY years_to_rate) AS group_size
    FROM {sql.features(sql.NON_NULL_RATINGS)} QUALIFY group_size >= 10000 OR group_size * 900 >= count(*) OVER ()"""


def years_trend_smooth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a local quadratic (LOESS) curve of mean rating against years since release."""
    data = Dataset(spark, data_dir)
    return trends.years_trend(data.ratings, data.movies)


def _local_quadratic_sql(rows: str) -> str:
    """Build SQL that fits one LOESS curve per ``tag`` of an enriched ratings subquery, using Cramer's rule."""
    return f"""
        WITH points AS (SELECT tag, years_to_rate AS x, avg(rating) AS y FROM {rows} WHERE x <= 200 GROUP BY tag, x),
        grid AS (SELECT tag, CAST(i + 1 AS INT) AS point_no, low + (high - low) * i / 79 AS x0, m
                 FROM (SELECT tag, min(x) AS low, max(x) AS high, count(*) AS m FROM points GROUP BY tag),
                      range(80) AS steps(i)
                 WHERE m >= 8),
        radii AS (SELECT tag, point_no, x0, list_sort(list(abs(x - x0)))[3 * m // 4] AS h
                  FROM grid JOIN points USING (tag) GROUP BY tag, point_no, x0, m),
        sums AS (SELECT tag, point_no, x0, sum(w * y) AS t0, sum(w * u * y) AS t1, sum(w * u ** 2 * y) AS t2,
                        sum(w) AS s0, sum(w * u) AS s1, sum(w * u ** 2) AS s2, sum(w * u ** 3) AS s3,
                        sum(w * u ** 4) AS s4
                 FROM (SELECT *, (x - x0) / h AS u, pow(1 - pow(abs(u), 3), 3) AS w FROM radii JOIN points USING (tag))
                 WHERE abs(u) < 1 GROUP BY ALL)
        SELECT tag, point_no, x0,
               (t0 * (s2 * s4 - s3 * s3) - t1 * (s1 * s4 - s2 * s3) + t2 * (s1 * s3 - s2 * s2))
               / (s0 * (s2 * s4 - s3 * s3) - s1 * (s1 * s4 - s2 * s3) + s2 * (s1 * s3 - s2 * s2)) AS fit
        FROM sums"""


_ONE_CURVE = f"(SELECT *, 'all' AS tag FROM {sql.features(sql.NON_NULL_RATINGS)})"

YEARS_TREND_SMOOTH_SQL = (
    f"SELECT * EXCLUDE (tag) FROM ({_local_quadratic_sql(_ONE_CURVE)})"
)


def rating_time_smooth(
    spark: SparkSession, data_dir: str, x: str = "ts", y: str = "rating"
) -> DataFrame:
    """Fit a local quadratic (LOESS) curve to individual ratings to show drift over time."""
    # Treat a timestamp of 0 as missing, since it comes from a clock that was never set.
    return smooth_rows(
        Dataset(spark, data_dir).ratings.withColumn("ts", F.nullif("ts", F.lit(0))),
        x,
        y,
    )


# The fit uses polynomials that are orthogonal under the weights, for numerical stability far from the data points.
RATING_TIME_SMOOTH_SQL = f"""
    WITH points AS (SELECT ts - min(ts) OVER () AS x, min(ts) OVER () AS origin, rating AS y
                    FROM {sql.NON_NULL_RATINGS} WHERE ts > 0),
    grid AS (SELECT CAST(i + 1 AS INT) AS point_no, origin, width * i / 79 AS at_x, m
             FROM (SELECT min(origin) AS origin, max(x) AS width, count(*) AS m FROM points), range(80) AS steps(i)
             WHERE m >= 8),
    radii AS (SELECT point_no, at_x, at_x + grid.origin AS x0, list_sort(list(abs(x - at_x)))[3 * m // 4] AS bandwidth
              FROM grid, points GROUP BY point_no, at_x, grid.origin, m),
    weighed AS (SELECT point_no, at_x, x, y, pow(1 - pow(abs(x - at_x) / bandwidth, 3), 3) AS w
                FROM radii, points WHERE abs(x - at_x) < bandwidth),
    lines AS (SELECT *, x - mean_x AS p, at_x - mean_x AS at_p, y - mean_y AS z
              FROM weighed JOIN (SELECT point_no, fsum(w * x) / fsum(w) AS mean_x, fsum(w * y) / fsum(w) AS mean_y
                                 FROM weighed GROUP BY point_no) USING (point_no)),
    parabolas AS (SELECT *, p * (p - skew) - spread AS q, at_p * (at_p - skew) - spread AS at_q
                  FROM lines JOIN (SELECT point_no, fsum(w * p ** 3) / fsum(w * p * p) AS skew,
                                          fsum(w * p * p) / fsum(w) AS spread
                                   FROM lines GROUP BY point_no) USING (point_no)),
    fits AS (SELECT point_no, mean_y + fsum(w * z * p) / fsum(w * p * p) * at_p
                                     + fsum(w * z * q) / fsum(w * q * q) * at_q AS fit
             FROM parabolas GROUP BY point_no, mean_y, at_p, at_q HAVING count(DISTINCT x) >= 3)
    SELECT point_no, x0, bandwidth, fit FROM radii LEFT JOIN fits USING (point_no)"""


def detrended_movie_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detrend each movie's mean rating by subtracting the overall trend at the times it was rated."""
    return trends.detrended_means(Dataset(spark, data_dir).ratings, "movie_id")


DETRENDED_MOVIE_MEANS_SQL = f"""
    WITH curve AS MATERIALIZED (
        SELECT x0, fit, coalesce((lead(fit) OVER onward - fit) / (lead(x0) OVER onward - x0), 0) AS slope
        FROM ({RATING_TIME_SMOOTH_SQL}) WHERE fit IS NOT NULL WINDOW onward AS (ORDER BY x0)),
    dated AS (SELECT movie_id, rating, greatest(ts, (SELECT min(x0) FROM curve)) AS x FROM {sql.NON_NULL_RATINGS} WHERE ts > 0)
    SELECT movie_id, count(*) AS n, avg(rating) AS mean_rating, avg(fit + slope * (x - x0)) AS usual_rating,
           mean_rating - usual_rating AS excess
    FROM dated ASOF LEFT JOIN curve ON x >= x0 GROUP BY movie_id"""


def residual_time_drift(
    spark: SparkSession, data_dir: str, confidence: float = CONFIDENCE
) -> DataFrame:
    """Smooth the movie-and-user model's residuals over time, flagging bias where the confidence band excludes 0."""
    ratings = Dataset(spark, data_dir).ratings
    residuals = materialize(
        fit_additive(ratings)
        .residuals(ratings.where("ts > 0"))
        .select("ts", "residual")
    )
    curve = smooth_rows(residuals, "ts", "residual", confidence=confidence)
    return curve.withColumn("is_biased", F.expr("0 NOT BETWEEN ci_low AND ci_high"))


def tag_years_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a LOESS curve of mean rating against years since release for each genre tag."""
    data = Dataset(spark, data_dir)
    return trends.tag_years_trends(data.ratings, data.movies)


TAG_YEARS_TRENDS_SQL = _local_quadratic_sql(
    f"(FROM {sql.features(sql.NON_NULL_RATINGS)} r JOIN {sql.MOVIE_TAGS} t USING (movie_id))"
)


def supported_years_trend_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the ``years_to_rate`` trend on groups that meet the minimum support, with a 95% confidence band."""
    data = Dataset(spark, data_dir)
    return trends.supported_years_trend(data.ratings, data.movies)


def genre_string_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count, tag count and sort position of each full genre string."""
    data = Dataset(spark, data_dir)
    return trends.genre_string_counts(data.ratings, data.movies)


GENRE_STRING_COUNTS_SQL = """
    SELECT genres, count(*) AS n, count(DISTINCT movie_id) AS n_movies,
           CAST(len(string_split(genres, '|')) AS INT) AS n_tags,
           row_number() OVER (ORDER BY genres NULLS LAST) AS place
    FROM ratings LEFT JOIN movies USING (movie_id) GROUP BY genres"""


def genre_tag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating, movie and user counts and the mean rating for each genre tag."""
    data = Dataset(spark, data_dir)
    return trends.genre_tag_profile(data.ratings, data.movies)


GENRE_TAG_PROFILE_SQL = f"""
    SELECT tag, count(*) AS n, count(DISTINCT movie_id) AS n_movies, count(DISTINCT user_id) AS n_users,
           avg(rating) AS mean_rating, {sql.STANDARD_ERROR} AS se
    FROM {sql.NON_NULL_RATINGS} r JOIN {sql.MOVIE_TAGS} t USING (movie_id) GROUP BY tag"""


def genre_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank genre strings with sufficient support and at most two tags by mean rating, with confidence intervals."""
    data = Dataset(spark, data_dir)
    return trends.genre_intervals(data.ratings, data.movies)


GENRE_INTERVALS_SQL = f"""
    SELECT * EXCLUDE (n_all), mean_rating - 2 * se AS ci_low, mean_rating + 2 * se AS ci_high,
           n >= 100000 OR n * 90 >= n_all AS is_major,
           CAST(row_number() OVER (ORDER BY mean_rating, genres) AS INT) AS place
    FROM (SELECT genres, count(*) AS n, sum(rating) / count(*) AS mean_rating, {sql.STANDARD_ERROR} AS se,
                 sum(count(*)) OVER () AS n_all
          FROM {sql.features(sql.NON_NULL_RATINGS)} GROUP BY genres)
    WHERE len(string_split(genres, '|')) <= 2 AND (n >= 10000 OR n * 900 >= n_all)"""


def popularity_rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rating statistics by movie popularity decile, where popularity is the rating count."""
    return trends.popularity_rating_profile(Dataset(spark, data_dir).ratings)


POPULARITY_RATING_PROFILE_SQL = f"""
    SELECT decile, count(*) AS n_movies, CAST(sum(n) AS BIGINT) AS n_ratings, min(n) AS min_count, max(n) AS max_count,
           sum(n) / (SELECT count(rating) FROM ratings) AS row_share, sum(total) / sum(n) AS mean_rating,
           avg(total / n) AS mean_of_means
    FROM (SELECT *, CAST(10 * (row_number() OVER (ORDER BY n, movie_id) - 1) // count(*) OVER () + 1 AS INT) AS decile
          FROM (SELECT movie_id, count(*) AS n, sum(rating) AS total FROM {sql.NON_NULL_RATINGS} GROUP BY movie_id))
    GROUP BY decile"""
