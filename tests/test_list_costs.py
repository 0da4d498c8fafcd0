from ratewright.operators import factor_search
from tests.support import assert_rows


def test_drops_user_factors_once_top_k_is_final(frame, monkeypatch):
    block_results = []
    merge_block = factor_search._with_block

    def merge_block_spy(*args):
        block_results.append(merge_block(*args))
        return block_results[-1]

    monkeypatch.setattr(factor_search, "_with_block", merge_block_spy)
    schema = "bigint, effect double, factors array<double>"
    users = frame([(1, 0.0, [1.0]), (2, 0.0, [-1.0])], f"user_id {schema}")
    movies = frame([(10, 0.0, [2.0]), (20, 0.0, [-3.0])], f"movie_id {schema}")
    top_k = factor_search.top_k_unseen_by_factors(
        users, frame([], "user_id bigint, movie_id bigint"), movies, 1, 1
    )
    assert_rows(top_k, [(1, 1, 10, 2.0), (2, 1, 20, 3.0)])
    assert [df.where("factors IS NOT NULL").count() for df in block_results] == [0]
