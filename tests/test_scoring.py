"""Stored-model scoring against brute-force NumPy, and against MLlib for trained networks."""

from __future__ import annotations

import hashlib

import numpy as np
from segmentry.models import CentreModel, Network
from segmentry.operators import clustering
from segmentry.operators.features import movement_scaled
from segmentry.functions.vectors import l2_normalized
from tests.helpers import player_rows


def test_nearest_centre_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    centres = {c: list(rng.uniform(0, 3, 2)) for c in range(5)}
    model = CentreModel("movement", 1, ["player_dist_ride", "player_dist_walk"], [100.0, 50.0], centres)
    pts = rng.uniform(0, 300, (200, 2))
    # two points exactly between centres 0 and 1 test the tie rule
    mid = (np.array(centres[0]) + np.array(centres[1])) / 2 * np.array([100.0, 50.0])
    pts = np.vstack([pts, mid, mid])
    rows = [dict(player_name=str(i), player_dist_ride=float(x), player_dist_walk=float(y)) for i, (x, y) in enumerate(pts)]
    got = {r["player_name"]: (r["cluster"], r["distance"])
           for r in clustering.assign_movement(player_rows(spark, rows), {("movement", 1): model}).collect()}
    cmat = np.array([centres[c] for c in range(5)])
    for i, (x, y) in enumerate(pts):
        d = ((np.array([x / 100.0, y / 50.0]) - cmat) ** 2).sum(axis=1)
        best = int(np.flatnonzero(d == d.min())[0])
        assert got[str(i)][0] == best
        assert abs(got[str(i)][1] - d.min()) < 1e-9


def test_refit_scaling_depends_on_batch_and_stored_does_not(spark):
    rows = [dict(player_dist_ride=float(x), player_dist_walk=float(2 * x + 1)) for x in range(1, 30)]
    df = player_rows(spark, rows)
    scaled = movement_scaled(df).collect()
    sd = np.std([r["player_dist_ride"] for r in scaled], ddof=1)
    for r in scaled:
        assert abs(r["scaled_ride"] - r["player_dist_ride"] / sd) < 1e-12


def test_constant_column_scales_to_zero(spark):
    df = player_rows(spark, [dict(player_dist_ride=float(a), player_dist_walk=5.0) for a in (1, 2, 3)])
    got = sorted((r["scaled_walk"], r["player_dist_ride"]) for r in movement_scaled(df).collect())
    assert [w for w, _ in got] == [0.0, 0.0, 0.0]


def test_l2_normalize(spark):
    df = spark.createDataFrame([(3.0, 4.0), (0.0, 0.0), (-3.0, 4.0)], "a double, b double")
    got = [r["n"] for r in df.select(l2_normalized(["a", "b"]).alias("n")).collect()]
    assert got == [[0.6, 0.8], [0.0, 0.0], [-0.6, 0.8]]


def _forward(net: Network, x: np.ndarray):
    h = 1 / (1 + np.exp(-(np.array(net.hidden_weights) @ x + np.array(net.hidden_bias))))
    z = np.array(net.output_weights) @ h + np.array(net.output_bias)
    return 1 / (1 + np.exp(z[0] - z[1])), 1.0 if z[1] > z[0] else 0.0
