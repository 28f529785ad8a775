"""Groups of regular partners and skills, against plain Python and a dense solution."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from segmentry.operators.graphs import components

SCALES = ["sf0.001", "odd"]


def expected_groups(rows) -> dict:
    teams, together, partners = defaultdict(set), defaultdict(set), defaultdict(set)
    for r in rows:
        if None not in (r["match_id"], r["team_id"], r["player_name"]) and r["player_name"] != "anonymous_player":
            teams[r["match_id"], r["team_id"]].add(r["player_name"])
    for (match, _), names in teams.items():
        for pair in combinations(sorted(names), 2):
            together[pair].add(match)
    for (a, b), matches in together.items():
        if len(matches) > 1:
            partners[a].add(b)
            partners[b].add(a)
    out, seen = {}, set()
    for start in partners:
        group, todo = set(), [start]
        while todo and start not in seen:
            if (one := todo.pop()) not in group:
                group.add(one)
                todo.extend(partners[one])
        seen |= group
        out |= {one: (min(group), len(group), len(partners[one])) for one in group}
    return out


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 300).selectExpr("id as a", "(id * 1) - 1 as b").union(spark.createDataFrame([(900, 901), (901, 901)], "a long, b long"))
    got = {r["id"]: r["component"] for r in components(links).collect()}
    assert got == {**{i: 0 for i in range(300)}, 900: 900, 901: 900}


def best_skills(rows) -> dict:
    """Newton's method on all players of a segment at once."""
    teams = defaultdict(lambda: [10**9, set()])
    for r in rows:
        ride, walk, time, place = r["player_dist_ride"], r["player_dist_walk"], r["player_survive_time"], r["team_placement"]
        moved = (ride is not None and ride != 0) or (walk is not None and walk != 0)
        if moved and time is not None and time <= 2400 and (place or 0) > 0 and r["party_size"] in (1, 2, 4):
            if r["match_id"] is not None and r["team_id"] is not None:
                team = teams[r["party_size"], r["match_id"], r["team_id"]]
                team[0] = min(team[0], place)
                team[1] |= {r["player_name"]} - {None, "anonymous_player"}
    out = {}
    for size in {k[0] for k in teams}:
        names = sorted({n for k, (_, members) in teams.items() if k[0] == size for n in members})
        at = {n: i for i, n in enumerate(names)}
        matches, played = defaultdict(list), defaultdict(set)
        for (party, match, _), (place, members) in teams.items():
            if party == size:
                matches[match].append((place, [at[n] for n in members]))
                for n in members:
                    played[n].add(match)
        skill = np.zeros(len(names))
        for _ in range(12):
            slope, bend = -skill, -np.eye(len(names))
            for own in matches.values():
                member = np.zeros((len(own), len(names)))
                for i, (_, ids) in enumerate(own):
                    member[i, ids] = 1
                place, strength = np.array([p for p, _ in own]), member @ skill
                left = (place[None, :] > place[:, None]) | np.eye(len(own), dtype=bool)
                odds = left * np.exp(strength)
                odds /= odds.sum(axis=1, keepdims=True)
                slope = slope + member.T @ (1 - odds.sum(axis=0))
                bend -= member.T @ (np.diag(odds.sum(axis=0)) - odds.T @ odds) @ member
            skill = skill - np.linalg.solve(bend, slope)
        out |= {(size, n): (len(played[n]), skill[at[n]]) for n in names}
    return out
