from ratewright.operators.audiences import count_users_per_label
from tests.costs import stages_without_broadcasts
from tests.support import assert_rows


def test_user_counts_are_exact_and_rows_per_task_are_bounded(spark, frame):
    rows = [
        *[(user, user % 500) for user in range(1, 6_000)],
        *[(0, movie) for movie in range(600)] * 3,
    ]
    labels = {movie: ["all", f"kind {movie % 3}"] for movie in range(500)} | {
        500: None,
        501: [],
    }
    tables = (
        frame(rows, "user_id bigint, movie_id bigint"),
        spark.createDataFrame(
            list(labels.items()), "movie_id bigint, labels array<string>"
        ),
    )
    label_users = {
        (label, user) for user, movie in rows for label in labels.get(movie) or []
    }
    expected = {
        label: sum(label == other for other, _ in label_users)
        for label in {label for label, _ in label_users}
    }
    with stages_without_broadcasts(spark) as stages:
        assert_rows(count_users_per_label(*tables, rows_per_task=400), expected.items())
    large_shuffle_stages = [
        stage for stage in stages if stage.shuffleReadRecords() > len(rows) / 2
    ]
    assert max(len(rows) / stage.numTasks() for stage in large_shuffle_stages) <= 400
