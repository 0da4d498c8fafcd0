"""Profiling and data quality queries for the stored ratings."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from ratewright.models.additive import fit_additive
from ratewright.operators.enrichment import with_features
from ratewright.operators.selection import exact_quantiles
from ratewright.plans import audits, profiling, reshaping, sketches
from ratewright.plans.tiling import TiledRatings
from ratewright.queries import sql_fragments as sql
from ratewright.runtime.scratch import materialize, resolve_output_dir
from ratewright.sources import export
from ratewright.sources.dataset import Dataset

PERCENTS = (0, 1, 5, 25, 50, 75, 95, 99, 100)

_QUANTILE_COLUMNS = ("rating", "ts", "residual")


def year_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each rating with title, genres, release year, rating year and years from release to rating."""
    data = Dataset(spark, data_dir)
    return with_features(data.ratings, data.movies)


YEAR_FEATURES_SQL = f"SELECT * FROM {sql.features('ratings')}"


def table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the ratings table: size, distinct users and movies, density, mean rating and presence of nulls."""
    return profiling.summarize_table(Dataset(spark, data_dir).ratings)


TABLE_SUMMARY_SQL = """
    SELECT count(*) AS n_rows, 4 AS n_columns, count(DISTINCT user_id) AS n_users,
           count(DISTINCT movie_id) AS n_movies, count(DISTINCT (user_id, movie_id)) AS n_pairs,
           n_pairs / nullif(n_users * n_movies, 0) AS density, avg(rating) AS mean_rating,
           least(count(rating), count(ts)) < count(*) AS any_missing
    FROM ratings"""


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type, null count, distinct count and range of each column of the enriched ratings."""
    data = Dataset(spark, data_dir)
    return profiling.column_profile(data.ratings, data.movies)


_COLUMN_TYPES = {
    "user_id": "bigint",
    "movie_id": "bigint",
    "rating": "double",
    "ts": "bigint",
    "title": "string",
    "genres": "string",
    "year_released": "int",
    "year_rated": "int",
    "years_to_rate": "int",
}

COLUMN_PROFILE_SQL = f"WITH enriched AS {sql.features('ratings')}" + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, {position} AS column_no, '{sql_type}' AS type_name,
           count(*) - count({name}) AS n_missing, count(DISTINCT [{name}]) AS n_distinct,
           min({"NULL" if sql_type == "string" else name}::DOUBLE) AS min_number,
           max({"NULL" if sql_type == "string" else name}::DOUBLE) AS max_number,
           min({name if sql_type == "string" else "NULL"}::TEXT) AS min_text,
           max({name if sql_type == "string" else "NULL"}::TEXT) AS max_text
    FROM enriched"""
    for position, (name, sql_type) in enumerate(_COLUMN_TYPES.items(), 1)
)


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first six enriched ratings in a deterministic order."""
    data = Dataset(spark, data_dir)
    return profiling.preview_rows(data.ratings, data.movies)


PREVIEW_ROWS_SQL = f"""
    SELECT CAST(row_number() OVER (ORDER BY user_id, movie_id, ts NULLS FIRST, rating NULLS FIRST) AS INT) AS row_no, *
    FROM {sql.features("ratings")} QUALIFY row_no <= 6"""


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations of the rating, user ID, movie ID and the three year features."""
    data = Dataset(spark, data_dir)
    return profiling.feature_correlations(data.ratings, data.movies)


CORRELATION_MATRIX_SQL = f"WITH enriched AS {sql.features('ratings')}" + " UNION ALL ".join(
    f"""
    SELECT '{a}' AS col_a, '{b}' AS col_b, count(*) AS n,
           CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS pearson_r
    FROM enriched WHERE {a} IS NOT NULL AND {b} IS NOT NULL"""
    for a, b in product(profiling.CORRELATED_COLUMNS, repeat=2)
)


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating count, mean, median and standard deviation for each rated or cataloged movie."""
    data = Dataset(spark, data_dir)
    return profiling.movie_rating_stats(data.ratings, data.movies)


MOVIE_RATING_STATS_SQL = f"""
    SELECT movie_id, title, count(rating) AS n, count(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating,
           median(rating) AS median_rating, stddev_samp(rating) AS sd_rating
    FROM {sql.NON_NULL_RATINGS} r FULL JOIN movies USING (movie_id) GROUP BY ALL"""


def user_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating count, mean, standard deviation and first and last timestamps for each user."""
    return profiling.user_rating_stats(Dataset(spark, data_dir).ratings)


USER_RATING_STATS_SQL = f"""
    SELECT user_id, count(*) AS n, count(DISTINCT movie_id) AS n_movies, avg(rating) AS mean_rating,
           stddev_samp(rating) AS sd_rating, min(ts) AS first_ts, max(ts) AS last_ts
    FROM {sql.NON_NULL_RATINGS} GROUP BY user_id"""


def rating_matrix_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user-by-movie matrix of latest ratings as one sparse row per user."""
    return reshaping.to_sparse_rows(Dataset(spark, data_dir).ratings)


_LATEST_RATINGS = f"""(
    FROM {sql.NON_NULL_RATINGS}
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC NULLS LAST, rating DESC) = 1)"""

RATING_MATRIX_ROWS_SQL = f"""
    SELECT user_id, list(movie_id ORDER BY movie_id) AS movie_ids, list(rating ORDER BY movie_id) AS cell_ratings,
           CAST(count(*) AS INT) AS n_movies
    FROM {_LATEST_RATINGS} GROUP BY user_id"""


def transpose_rating_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movie-by-user matrix of latest ratings, with each movie's row split into chunks of 256 users."""
    return reshaping.to_movie_chunks(Dataset(spark, data_dir).ratings)


TRANSPOSE_RATING_MATRIX_SQL = f"""
    SELECT movie_id, piece_no, list(user_id ORDER BY user_id) AS user_ids,
           list(rating ORDER BY user_id) AS cell_ratings, CAST(count(*) AS INT) AS n_users
    FROM (SELECT *, CAST((row_number() OVER (PARTITION BY movie_id ORDER BY user_id) + 255) // 256 AS INT) AS piece_no
          FROM {_LATEST_RATINGS})
    GROUP BY movie_id, piece_no"""


def rating_matrix_tiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the rating matrix as 256x256 tiles and return the transposed tiles with their density.

    Users and movies are ordered by descending rating count.
    """
    path = f"{resolve_output_dir(spark, output)}/rating_matrix"
    return TiledRatings.publish(Dataset(spark, data_dir).ratings, path).movie_tiles()


RATING_MATRIX_TILES_SQL = f"""
    WITH cells AS {_LATEST_RATINGS},
    of_movies AS (SELECT movie_id, row_number() OVER (ORDER BY count(*) DESC, movie_id) - 1 AS m,
                         least(256, count(*) OVER () - m // 256 * 256) AS height FROM cells GROUP BY movie_id),
    of_users AS (SELECT user_id, row_number() OVER (ORDER BY count(*) DESC, user_id) - 1 AS u,
                        least(256, count(*) OVER () - u // 256 * 256) AS width FROM cells GROUP BY user_id)
    SELECT m // 256 AS movie_block, u // 256 AS user_block, CAST(count(*) AS INT) AS n_cells,
           count(*) / (height * width) AS density, list(CAST(m % 256 AS INT) ORDER BY m, u) AS movie_offsets,
           list(CAST(u % 256 AS INT) ORDER BY m, u) AS user_offsets, list(rating ORDER BY m, u) AS cell_ratings
    FROM cells JOIN of_movies USING (movie_id) JOIN of_users USING (user_id)
    GROUP BY movie_block, user_block, height, width"""


def column_quantiles(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = PERCENTS
) -> DataFrame:
    """Compute exact quantiles of the rating, timestamp and residual, for cutoff dates and outlier thresholds."""
    ratings = Dataset(spark, data_dir).ratings
    residuals_df = materialize(
        fit_additive(ratings).residuals(ratings).select(*_QUANTILE_COLUMNS)
    )
    return exact_quantiles(
        residuals_df, _QUANTILE_COLUMNS, [percent / 100 for percent in percents]
    )


COLUMN_QUANTILES_SQL = f"""
    WITH {sql.fit(sql.NON_NULL_RATINGS, sql.ID_FACTORS)},
    scored AS (SELECT rating, ts, rating - prediction AS residual FROM {sql.predict(sql.NON_NULL_RATINGS, sql.ID_FACTORS)})
""" + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, {percent} / 100 AS probability, count({name}) AS n,
           quantile_cont({name}, {percent / 100}) AS quantile
    FROM scored""" for name, percent in product(_QUANTILE_COLUMNS, PERCENTS)
)


def pivot_wide(
    spark: SparkSession, data_dir: str, movie_ids: Sequence[int] | None = None
) -> DataFrame:
    """Pivot each user's latest ratings into one column per selected movie (default: the 20 most rated)."""
    return reshaping.pivot_by_movie(Dataset(spark, data_dir).ratings, movie_ids)


PIVOT_WIDE_SQL = f"""
    PIVOT (FROM {_LATEST_RATINGS} WHERE movie_id IN (
               SELECT movie_id FROM {sql.NON_NULL_RATINGS} GROUP BY movie_id ORDER BY count(*) DESC, movie_id LIMIT 20))
    ON 'movie_' || movie_id USING max(rating) GROUP BY user_id"""


def write_results(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export per-movie rating statistics to CSV, then read the export back and return it."""
    stats_df = movie_rating_stats(spark, data_dir)
    path = f"{resolve_output_dir(spark, output)}/movie_rating_stats"
    export.write_results(stats_df, path)
    return export.read_results(spark, path, stats_df.schema)


WRITE_RESULTS_SQL = MOVIE_RATING_STATS_SQL


def integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, duplicates, conflicting ratings, unknown or unrated movies, and release year violations."""
    data = Dataset(spark, data_dir)
    return audits.audit_integrity(data.ratings, data.movies)


_VIOLATIONS = {
    "null_rating": "ratings WHERE rating IS NULL",
    "null_ts": "ratings WHERE ts IS NULL",
    "repeated_row": "(FROM ratings EXCEPT ALL SELECT DISTINCT * FROM ratings)",
    "conflicting_pair": "(SELECT 1 FROM ratings GROUP BY user_id, movie_id HAVING count(DISTINCT rating) > 1)",
    "unlisted_movie": "ratings ANTI JOIN movies USING (movie_id)",
    "unrated_movie": "movies ANTI JOIN ratings USING (movie_id)",
    "no_release_year": f"movies WHERE {sql.RELEASE_YEAR} IS NULL",
    "rated_before_release": f"{sql.features('ratings')} WHERE years_to_rate < 0",
}

INTEGRITY_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS check_name, count(*) AS n, n = 0 AS passed FROM {rows}"
    for name, rows in _VIOLATIONS.items()
)


def title_year_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return movies with a missing or suspect release year, with counts of the affected ratings."""
    data = Dataset(spark, data_dir)
    return audits.audit_title_years(data.ratings, data.movies)


TITLE_YEAR_AUDIT_SQL = f"""
    SELECT movie_id, title, year_released,
           CASE WHEN year_released IS NULL THEN 'no_year'
                WHEN NOT regexp_full_match(right(title, 6), '[(][0-9][0-9][0-9][0-9][)]') THEN 'not_bracketed'
                WHEN n_early > 0 THEN 'rated_early' END AS problem,
           n_rows, n_early
    FROM (SELECT movie_id, title, {sql.RELEASE_YEAR} AS year_released, count(user_id) AS n_rows,
                 count(*) FILTER (WHERE {sql.UTC_YEAR} < {sql.RELEASE_YEAR}) AS n_early
          FROM movies LEFT JOIN ratings USING (movie_id) GROUP BY movie_id, title)
    WHERE problem IS NOT NULL"""


def approx_distinct_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate yearly and cumulative distinct user and movie counts from stored yearly sketches."""
    return sketches.publish_yearly_sketches(
        Dataset(spark, data_dir).ratings, resolve_output_dir(spark, output)
    )


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of ratings per user, ratings per movie and rating timestamps."""
    return sketches.activity_quantiles(Dataset(spark, data_dir).ratings)


def approx_heavy_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return heavy-hitter movies (at least 0.5% of all ratings) with approximate counts."""
    return sketches.find_heavy_hitter_movies(Dataset(spark, data_dir).ratings)
