import random

from likeminded.plans import abuse
from tests.odd_tables import DAY, BASE_TIMESTAMP, write_tables
from tests.support import fetch_sql_rows


def test_abusive_accounts_are_flagged_with_expected_reasons(spark, tmp_path):
    """Users 100 to 159 are legitimate. Each synthetic abusive account triggers one signal."""
    rng = random.Random(2)
    base_ratings = {movie: rng.choice([1.5, 2.0, 4.0, 4.5]) for movie in range(120)}

    def make_normal_ratings(user, movies=None):
        return [
            (
                user,
                movie,
                base_ratings.get(movie, 3.0) + rng.choice([-0.5, 0.0, 0.5]),
                BASE_TIMESTAMP - rng.randrange(2, 2000) * DAY,
            )
            for movie in movies or rng.sample(range(120), 35)
        ]

    ratings = [row for user in range(100, 160) for row in make_normal_ratings(user)]
    ratings += make_normal_ratings(1, range(1000, 5000))
    ratings += [
        (*row[:3], BASE_TIMESTAMP - DAY)
        for row in make_normal_ratings(2, range(5000, 5450))
    ]
    ratings += [
        (3, movie, 3.0, timestamp) for _, movie, _, timestamp in make_normal_ratings(3)
    ]
    ratings += [
        (4, movie, 5.5 - rating, timestamp)
        for _, movie, rating, timestamp in make_normal_ratings(4)
    ]
    ratings += [(user, *row[1:]) for row in make_normal_ratings(5) for user in (5, 6)]
    ratings += make_normal_ratings(7) + [(7, 1, None, None), (8, 1, 10.0, 0)]
    low_rated_movies = [movie for movie in base_ratings if base_ratings[movie] < 3][:3]
    ratings += [
        (user, movie, 5.0, BASE_TIMESTAMP)
        for user in range(10, 16)
        for movie in low_rated_movies
    ]
    feed = [
        (event_id, 7, event_id, "retract", None, BASE_TIMESTAMP, BASE_TIMESTAMP)
        for event_id in range(20)
    ]

    data_dir = write_tables(tmp_path, ratings=ratings, rating_feed=feed * 2)
    accounts = abuse.suspect_rating_accounts(spark, data_dir).collect()
    assert {row.user_id: row.reasons for row in accounts if row.reasons} == {
        1: ["bulk_volume"],
        2: ["inhuman_pace"],
        3: ["one_value"],
        4: ["against_consensus"],
        5: ["copied_profile"],
        6: ["copied_profile"],
        7: ["retracts_often"],
    } | {user: ["joins_floods"] for user in range(10, 16)}
    assert all((row.score > 0.4) == (row.user_id < 100) for row in accounts)


def test_every_account_with_a_valid_rating_gets_one_score(cramped, odd_dir):
    raters_sql = """
        SELECT user_id FROM ratings WHERE rating BETWEEN 0.5 AND 5
        UNION SELECT user_id FROM rating_feed WHERE kind = 'rate' AND rating BETWEEN 0.5 AND 5"""
    accounts = abuse.suspect_rating_accounts(cramped, odd_dir).collect()
    assert sorted(row[:1] for row in accounts) == sorted(
        fetch_sql_rows(raters_sql, odd_dir)
    )
    assert all(0 <= row.score < 1 and None not in tuple(row) for row in accounts)
