"""k-means training laws on planted clusters, and the elbow sweep."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from segmentry.operators import clustering
from segmentry.schema import MIXED_FEATURES
from tests.helpers import player_rows


def planted(spark, size: int, k: int, per: int = 40, seed: int = 5):
    rng = np.random.default_rng(seed)
    centres = rng.uniform(500, 5000, (k, 2)) * np.arange(1, k + 1)[:, None]
    rows = []
    for c in centres:
        for _ in range(per):
            ride, walk = c + rng.normal(0, 5, 2)
            rows.append(dict(party_size=size, player_dist_ride=float(ride), player_dist_walk=float(walk)))
    return player_rows(spark, rows), centres


def test_planted_clusters_are_recovered(spark):
    df, centres = planted(spark, 2, 4)
    rows = clustering.movement_rows(df)
    fitted = clustering.fit_preset(rows, "movement", segments=[2])
    model = fitted[2][1]
    assert model.k == 4
    members = {r["cluster"]: r["n_members"] for r in clustering.membership(rows, {2: model}).collect()}
    assert sorted(members.values()) == [40, 40, 40, 40]
    # centres equal the scaled means of their members
    assigned = clustering.assign_with(rows, {2: model})
    means = assigned.groupBy("cluster").agg(F.avg("player_dist_ride").alias("r"), F.avg("player_dist_walk").alias("w")).collect()
    for m in means:
        c = model.centres[m["cluster"]]
        assert abs(c[0] - m["r"] / model.scales[0]) < 1e-6 + 1e-2 * abs(c[0])
        assert abs(c[1] - m["w"] / model.scales[1]) < 1e-6 + 1e-2 * abs(c[1])


def test_elbow_costs_are_bounded(spark):
    df, _ = planted(spark, 1, 3, per=20)
    rows = clustering.movement_rows(df).withColumn("player_dmg", F.lit(10)).withColumn("player_kills", F.lit(1))
    out = clustering.elbow_costs(rows, MIXED_FEATURES, ks=[2, 3], segments=[1]).collect()
    scaled = np.array([[r["player_dist_ride"], r["player_dist_walk"]] for r in rows.collect()])
    scaled = scaled / scaled.std(axis=0, ddof=1)
    total = ((scaled - scaled.mean(axis=0)) ** 2).sum()
    for r in out:
        assert r["n_rows"] == 60 and 0 <= r["cost"] <= total + 1e-9


def test_empty_segment_is_named(spark):
    import pytest

    from segmentry.operators.cleaning import require_segments

    df = player_rows(spark, [dict(party_size=1), dict(party_size=4)])
    with pytest.raises(ValueError, match="duo"):
        require_segments(df, "training")


def test_fits_that_start_on_few_rows_settle_on_all(spark):
    places = [(0.0, 0.0), (1000.0, 0.0), (0.0, 4000.0)]
    points = [(x + i % 7, y + i % 11, 0, 0) for i in range(600) for x, y in places]
    columns = ["player_dist_ride double", "player_dist_walk double", "player_dmg int", "player_kills int"]
    rows = spark.createDataFrame([(1, *p) for p in points], "party_size int, " + ", ".join(columns))
    out = clustering.elbow_costs(rows, MIXED_FEATURES, ks=[3], segments=[1], start_rows=60).collect()
    x = np.array(points, float)[:, :2]
    x /= x.std(axis=0, ddof=1)
    want = sum(((x[i::3] - x[i::3].mean(axis=0)) ** 2).sum() for i in range(3))
    assert [(r["party_size"], r["k"], r["n_rows"]) for r in out] == [(1, 3, 1800)]
    assert out[0]["cost"] == pytest.approx(want, rel=1e-6)
