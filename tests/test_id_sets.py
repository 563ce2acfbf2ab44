import pytest

from likeminded.operators.id_sets import IdSet
from likeminded.operators.selection import ratings_related_to_users
from tests.support import (
    RATINGS_SCHEMA,
    THREE_USER_RATINGS,
    assert_rows,
    get_physical_plan,
    table,
)

MEMBER_IDS = [-(2**63), -65, -1, 0, 63, 63, 64, 5 * 10**9, 2**63 - 1]
NON_MEMBER_IDS = [-64, -2, 1, 62, 65, 127, 5 * 10**9 + 64, 2**63 - 2]


@pytest.mark.parametrize("kind, convert", [("BIGINT", int), ("STRING", str)])
def test_marks_only_member_ids(any_layout, kind, convert):
    expected = [
        (convert(id_), id_ in MEMBER_IDS) for id_ in MEMBER_IDS + NON_MEMBER_IDS
    ] + [(None, False)]
    members_df = table(
        any_layout, [(convert(id_),) for id_ in MEMBER_IDS] + [(None,)], f"who {kind}"
    )
    users_df = table(any_layout, [row[:1] for row in expected], f"user_id {kind}")
    assert_rows(IdSet(members_df, "who").mark(users_df, "user_id", "found"), expected)


def test_large_id_set_lookup_does_not_shuffle_table(spark):
    even_ids = IdSet(spark.range(0, 6_000_000, 2), "id")
    marked = even_ids.mark(spark.range(5_999_000, 9_000_000), "id", "found")
    assert "Exchange" not in get_physical_plan(marked).partition("Range")[0]
    assert marked.where("found").count() == 500


def test_related_ratings_lookup_avoids_sort_merge_join(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    users = table(session, [(1,)], "user_id BIGINT")
    related = ratings_related_to_users(
        table(session, THREE_USER_RATINGS, RATINGS_SCHEMA), users
    )
    assert "SortMergeJoin" not in get_physical_plan(related)
    assert_rows(related, [row for row in THREE_USER_RATINGS if row[1] != 5])
