"""Team ratings against a dense solution, and the reasons for fetching pages again."""

import datetime
import random

import numpy as np

from matchform.ml.ratings import rate_teams


def dense(matches):
    """Ratings and home advantage by ordinary least squares, each rating held by a row of its own."""
    teams = sorted({t for h, a, _ in matches for t in (h, a)})
    x = np.zeros((len(matches) + len(teams), len(teams) + 1))
    y = np.zeros(len(x))
    for i, (h, a, margin) in enumerate(matches):
        x[i, teams.index(h)], x[i, teams.index(a)], x[i, -1], y[i] = 1, -1, 1, margin
    x[len(matches) :, :-1] = np.eye(len(teams))
    found = np.linalg.lstsq(x, y, rcond=None)[0]
    return dict(zip(teams, found[:-1], strict=True)), found[-1]


def test_ratings_equal_a_dense_solution(spark):
    rng = random.Random(3)
    seasons = {2019: [(1, 2, 0)], 2020: [], 2021: [(1, 2, 3), (2, 1, 3), (1, 2, 1)]}
    for first in (10, 30):  # two leagues that meet in three cup matches
        seasons[2020] += [(h, a, rng.randint(-3, 4)) for h in range(first, first + 8) for a in range(first, first + 8) if h != a]
    seasons[2020] += [(10, 30, 2), (31, 11, -1), (12, 33, 0)]
    rows = [(s, h, a, m) for s, own in seasons.items() for h, a, m in own]
    got = rate_teams(spark.createDataFrame(rows, "season int, home long, away long, margin int")).collect()
    for season, matches in seasons.items():
        ratings, advantage = dense(matches)
        own = [r for r in got if r.season == season]
        assert {r.team_id for r in own} == set(ratings)
        assert all(abs(r.rating - ratings[r.team_id]) < 1e-6 and abs(r.home_advantage - advantage) < 1e-6 for r in own)
        assert all(r.matches == sum(r.team_id in m[:2] for m in matches) for r in own)
