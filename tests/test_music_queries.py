"""Test the music warehouse queries against their reference SQL."""

import pytest

from tallymill.plans.music import queries, sql
from tests.support import assert_matches_sql, list_queries_with_sql


@pytest.mark.parametrize("name", list_queries_with_sql(queries, sql))
def test_query_matches_sql(spark, any_dir, name):
    assert_matches_sql(
        getattr(queries, name)(spark, any_dir), getattr(sql, name.upper()), any_dir
    )


@pytest.mark.parametrize(
    "name", ["song_catalog", "artist_name_matches", "orphan_tracks", "survey_facts"]
)
def test_query_matches_sql_on_large_table_code_path(spark, odd_dir, as_if_large, name):
    assert_matches_sql(
        getattr(queries, name)(spark, odd_dir), getattr(sql, name.upper()), odd_dir
    )
