"""Recommendations against brute force, over made-up ratings."""

import math
import re

import numpy as np
import pytest
from patternlab.plans import ratings as rp
from tests.oracle import assert_same_rows


def test_feed_changes_match_sql_and_the_merged_table(spark, sf):
    found = rp.feed_changes(spark, sf)
    assert_same_rows(found, sf, rp.FEED_CHANGES_SQL)


def test_recommended_movies_are_unrated_and_ranked(spark, sf_small):
    found = rp.top_recommendations(spark, sf_small, rank=5).collect()
    rated = {(r.user_id, r.movie_id) for r in rp.current_ratings(spark, sf_small).collect()}
    by = {}
    for r in found:
        assert (r.user_id, r.movie_id) not in rated
        by.setdefault(r.user_id, []).append((r.rank, -r.score))
    movies = len({m for _, m in rated})
    for user, own in by.items():
        assert [rank for rank, _ in sorted(own)] == list(range(1, len(own) + 1)) and sorted(own, key=lambda x: x[1]) == sorted(own)
        assert len(own) == min(10, movies - sum(u == user for u, _ in rated))
