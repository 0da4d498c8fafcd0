"""Movie and user effects fitted jointly by penalised least squares.

The single-pass additive model fits movie effects first and user effects on the residuals. Here both
minimise one objective: the sum of squared errors plus ``lam`` times the sum of squared effects.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewright.models.additive import DEFAULT_PENALTY, fit_additive
from ratewright.operators.enrichment import filter_rated
from ratewright.operators.joins import lookup_join, union_by_name
from ratewright.operators.linear_systems import conjugate_gradient
from ratewright.operators.routing import RoutedMatrix

TOLERANCE = 5e-5


def fit_joint_effects(
    ratings: DataFrame, lam: float = DEFAULT_PENALTY, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return ``(kind, entity_id, n, effect)`` for every rated movie and every user.

    Each effect is within ``tolerance`` of its optimum given all the others. User effects have a
    closed form given the movie effects, which reduces the problem to a linear system over movies.
    The conjugate gradient method solves it in a few passes, whereas alternating updates would need dozens.
    """
    rated = filter_rated(ratings).select("user_id", "movie_id", "rating")
    user_first_model = fit_additive(rated, factors=["user_id", "movie_id"], lam=lam)
    equations = user_first_model.effects["movie_id"].select(
        F.col("movie_id").alias("key"),
        (F.col("n") + lam).alias("scale"),
        ((F.col("n") + lam) * F.col("effect")).alias("rhs"),
    )

    def compute_user_adjustments(movie_effects: DataFrame) -> DataFrame:
        """Return the amount to subtract from each user's effect to account for the given movie effects."""
        terms = lookup_join(
            rated, movie_effects.withColumnRenamed("key", "movie_id"), "movie_id"
        )
        return terms.groupBy("user_id").agg(
            (F.sum("value") / (F.count("*") + lam)).alias("absorbed")
        )

    incidence = RoutedMatrix(
        rated.drop("rating").withColumn("value", F.lit(1.0)),
        "user_id",
        "movie_id",
        width=1,
    )

    def matvec(movie_effects: DataFrame) -> DataFrame:
        vectors = movie_effects.selectExpr("key AS movie_id", "array(value) AS vector")
        product = incidence.gram_product(vectors, 1, damping=lam).withColumnRenamed(
            "movie_id", "key"
        )
        terms = product.join(movie_effects, "key").join(equations, "key")
        return terms.selectExpr("key", "scale * value - vector[0] AS value")

    solution = conjugate_gradient(equations, matvec, tolerance)
    incidence.discard()
    movies = user_first_model.effects["movie_id"].join(
        solution.withColumnRenamed("key", "movie_id"), "movie_id"
    )
    users = user_first_model.effects["user_id"].join(
        compute_user_adjustments(solution), "user_id"
    )
    return union_by_name(
        [
            movies.selectExpr(
                "'movie' AS kind", "movie_id AS entity_id", "n", "value AS effect"
            ),
            users.selectExpr(
                "'user' AS kind",
                "user_id AS entity_id",
                "n",
                "effect - absorbed AS effect",
            ),
        ]
    )
