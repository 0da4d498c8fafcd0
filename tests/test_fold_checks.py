from ratewright.plans.preparation import publish_folds
from ratewright.runtime.session import session_settings, get_source_bytes
from ratewright.sources.checked import WriteReport
from ratewright.sources.dataset import MOVIES_SCHEMA, RATINGS_SCHEMA
from ratewright.sources.table import Table
from tests.costs import make_dated_movies, make_dense_ratings
from tests.support import plans_run


def test_counts_incomplete_rows_with_large_catalogue_without_shuffling_folds(
    spark, frame, tmp_path
):
    ratings = frame([*make_dense_ratings(20, 10), (1, 5, 3.0, None)], RATINGS_SCHEMA)
    movies = frame(
        [(1, None, "Kind 1"), (2, "Tide (1952)", None), *make_dated_movies(8_000)[3:]],
        MOVIES_SCHEMA,
    )
    broadcast_settings = {
        "spark.sql.autoBroadcastJoinThreshold": str(get_source_bytes(movies) // 10)
    }
    with session_settings(spark, broadcast_settings), plans_run(spark) as plans:
        publish_folds(ratings, str(tmp_path), movies=movies)
    counts = WriteReport.of(Table(spark, tmp_path / "folds")).counts
    assert counts["incomplete working"] + counts["incomplete validation"] == 3 * 20 + 1
    (write_plan,) = (plan for plan in plans if "CollectMetrics" in plan)
    assert "hashpartitioning" not in write_plan
