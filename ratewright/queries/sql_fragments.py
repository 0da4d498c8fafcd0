"""DuckDB SQL fragments shared across query definitions."""

from collections.abc import Iterable, Sequence

ID_FACTORS = ("movie_id", "user_id")
FOUR_FACTORS = (*ID_FACTORS, "years_to_rate", "genres")
EXCLUDED_FACTOR_PENALTY = float("inf")

NON_NULL_RATINGS = "(SELECT * FROM ratings WHERE rating IS NOT NULL)"
DISTINCT_EVENTS = "(SELECT DISTINCT * FROM rating_feed)"
RATED_EVENTS = f"(SELECT * FROM {DISTINCT_EVENTS} WHERE rating IS NOT NULL)"

UTC_DATE = "(DATE '1970-01-01' + CAST(ts // 86400 AS INT))"
UTC_YEAR = f"CAST(year({UTC_DATE}) AS INT)"
RELEASE_YEAR = "CAST(nullif(regexp_extract(right(left(title, -1), 4), '^ *([0-9]+) *$', 1), '') AS INT)"
STANDARD_ERROR = "stddev_samp(rating) / sqrt(count(*))"
HOLDOUT_CONDITION = """picked AND bool_or(NOT picked) OVER (PARTITION BY user_id)
                              AND bool_or(NOT picked) OVER (PARTITION BY movie_id)"""

MOVIE_TAGS = """(
    SELECT DISTINCT movie_id,
           translate(trim(entry, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS tag
    FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS entry FROM movies)
    WHERE trim(entry, ' ') != '')"""

PARSED_RATING_LINES = r"""(
    SELECT *, coalesce(user_id + movie_id + rating + ts >= 0, false) AS accepted
    FROM (SELECT batch_no,
                 CASE WHEN regexp_full_match(f[1], '[0-9]{1,18}') THEN CAST(f[1] AS BIGINT) END AS user_id,
                 CASE WHEN regexp_full_match(f[2], '[0-9]{1,18}') THEN CAST(f[2] AS BIGINT) END AS movie_id,
                 CASE WHEN regexp_full_match(f[3], '[0-9]+(\.[05]0*)?') AND TRY_CAST(f[3] AS DOUBLE) <= 5
                      THEN CAST(f[3] AS DOUBLE) END AS rating,
                 CASE WHEN regexp_full_match(f[4], '[0-9]{1,10}') THEN CAST(f[4] AS BIGINT) END AS ts
          FROM (SELECT batch_no, CASE WHEN len(raw) = 4 THEN [trim(field, ' ') FOR field IN raw] END AS f
                FROM (SELECT batch_no, string_split(line, '::') AS raw FROM rating_lines))))"""
DELIVERED_RATINGS = (
    f"(SELECT * EXCLUDE (accepted) FROM {PARSED_RATING_LINES} WHERE accepted)"
)

DELIVERED_MOVIES = """(
    SELECT *, count(*) OVER (PARTITION BY movie_id) AS n_lines
    FROM (SELECT TRY_CAST(f[1] AS BIGINT) AS movie_id, coalesce(f[2], '') AS title,
                 coalesce(array_to_string(f[3:], '::'), '') AS genres, batch_no
          FROM (SELECT batch_no, string_split(line, '::') AS f FROM movie_lines)
          WHERE regexp_full_match(f[1], ' *[0-9]{1,18} *'))
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY batch_no DESC, title DESC, genres DESC) = 1)"""


def features(rows: str, movies: str = "movies") -> str:
    """Build a subquery that enriches ``rows`` with title, genres and the three year columns."""
    return f"""(
        SELECT *, year_rated - year_released AS years_to_rate
        FROM (SELECT r.*, title, genres, {RELEASE_YEAR} AS year_released, {UTC_YEAR} AS year_rated
              FROM {rows} r LEFT JOIN {movies} m USING (movie_id)))"""


def draw(
    rows: str, salt: str, seed: int = 1, percent: int = 10, by: str = "rating"
) -> str:
    """Build a subquery that adds the stratum (``band``) and sample flag (``picked``) to the rated ``rows``."""
    return f"""(
        SELECT *, (row_number() OVER (PARTITION BY band ORDER BY
                       md5('{salt}:{seed}:' || user_id || ':' || movie_id), rating, ts NULLS FIRST) - 1) * 100
                  < {percent} * count(*) OVER (PARTITION BY band) AS picked
        FROM (SELECT user_id, movie_id, rating, ts,
                     CAST(if({by} IS NULL, 0, greatest(1, len([edge FOR edge IN edges IF edge < {by}]))) AS INT) AS band
              FROM {rows},
                   (SELECT list_distinct(quantile_cont({by}, [0, 0.25, 0.5, 0.75, 1])) AS edges FROM {rows})))"""


def holdout(rows: str, salt: str, **sample_kwargs: int) -> str:
    """Build a subquery that adds the holdout flag (``held``) to the rated ``rows``."""
    return f"(SELECT user_id, movie_id, rating, ts, {HOLDOUT_CONDITION} AS held FROM {draw(rows, salt, **sample_kwargs)})"


def split(
    rows: str = NON_NULL_RATINGS, movies: str = "movies", **sample_kwargs: int
) -> str:
    """Build CTEs for ``folds`` and its enriched ``train``, ``test`` and ``validation`` subsets."""
    return f"""
        split_input AS MATERIALIZED (SELECT * FROM {rows}),
        outer_split AS MATERIALIZED {holdout("split_input", "outer", **sample_kwargs)},
        working AS (SELECT * EXCLUDE (held) FROM outer_split WHERE NOT held),
        folds AS MATERIALIZED (
            SELECT * EXCLUDE (held), 'validation' AS fold FROM outer_split WHERE held
            UNION ALL SELECT * EXCLUDE (held), if(held, 'test', 'train')
            FROM {holdout("working", "inner", **sample_kwargs)}),
        enriched AS MATERIALIZED {features("folds", movies)},
        train AS (SELECT * FROM enriched WHERE fold = 'train'),
        test AS (SELECT * FROM enriched WHERE fold = 'test'),
        validation AS (SELECT * FROM enriched WHERE fold = 'validation')"""


def penalty_settings(entries: Iterable[tuple[object, Sequence[float]]]) -> str:
    """Build a subquery with one ``(setting, penalties)`` row for each (label, per-factor penalties) pair."""
    rows = ", ".join(
        f"({label!r}, {[str(penalty) for penalty in penalties]}::DOUBLE[])"
        for label, penalties in entries
    )
    return f"(SELECT * FROM (VALUES {rows}) AS grid(setting, penalties))"


def shared_penalty_settings(*penalties: float) -> str:
    """Build a ``penalty_settings`` subquery where each row uses one penalty for all factors and as its label."""
    return penalty_settings((penalty, [penalty] * 4) for penalty in penalties)


def fit(
    rows: str,
    factors: Sequence[str],
    grid: str = shared_penalty_settings(5),
    where: str = "true",
) -> str:
    """Build the ``means`` and ``<factor>_effects`` CTEs, fitting the model once per row of ``grid``."""
    ctes = [
        f"fitted AS (SELECT {', '.join(factors)}, rating, setting, penalties FROM {rows}, {grid} WHERE {where})",
        "means AS (SELECT setting, avg(rating) AS mu, count(*) AS n_train FROM fitted GROUP BY setting)",
        "left_0 AS (SELECT fitted.*, rating - mu AS residual FROM fitted JOIN means USING (setting))",
    ]
    for i, factor in enumerate(factors):
        ctes.append(
            f"""
            {factor}_effects AS MATERIALIZED (
                SELECT setting, {factor}, count(*) AS n,
                       sum(residual) / (count(*) + any_value(penalties[{i + 1}])) AS effect
                FROM left_{i} GROUP BY setting, {factor}),
            left_{i + 1} AS (
                SELECT r.* REPLACE (residual - effect AS residual)
                FROM left_{i} r JOIN {factor}_effects e
                  ON r.setting = e.setting AND r.{factor} IS NOT DISTINCT FROM e.{factor})"""
        )
    return ", ".join(ctes)


def predict(rows: str, factors: Sequence[str]) -> str:
    """Build a subquery that scores ``rows`` once per fitted setting.

    Adds ``prediction``, ``n_unseen`` and each factor's count and effect.
    """
    terms = ", ".join(
        f"e_{name}.n AS {name}_n, coalesce(e_{name}.effect, 0) AS {name}_effect"
        for name in factors
    )
    joins = " ".join(
        f"LEFT JOIN {name}_effects e_{name} "
        f"ON e_{name}.setting = r.setting AND e_{name}.{name} IS NOT DISTINCT FROM r.{name}"
        for name in factors
    )
    return f"""(
        SELECT *, mu + {" + ".join(f"{name}_effect" for name in factors)} AS prediction,
               {" + ".join(f"CAST({name}_n IS NULL AS INT)" for name in factors)} AS n_unseen
        FROM (SELECT r.*, {terms} FROM (SELECT * FROM {rows} LEFT JOIN means ON true) r {joins}))"""


def rmse(prediction: str = "prediction", where: str = "true") -> str:
    """Build an aggregate expression for the root mean squared error over rows matching ``where``."""
    return f"sqrt(avg(pow(rating - {prediction}, 2)) FILTER (WHERE {where}))"


FULL_MODEL = fit(features(NON_NULL_RATINGS), FOUR_FACTORS)
SCORED_EVENTS = f"(SELECT * FROM {predict(features(RATED_EVENTS), FOUR_FACTORS)} WHERE mu IS NOT NULL)"
