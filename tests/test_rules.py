"""Cleaning rules, segments and labels on edge rows."""

from __future__ import annotations

import math

from segmentry.operators import cleaning, quality
from tests.helpers import player_rows

EDGE_ROWS = [
    dict(player_name="ride_only", player_dist_ride=10.0, player_dist_walk=0.0),
    dict(player_name="walk_only", player_dist_ride=0.0, player_dist_walk=10.0),
    dict(player_name="negative", player_dist_ride=-5.0, player_dist_walk=0.0),
    dict(player_name="time_2400", player_survive_time=2400.0),
    dict(player_name="no_move", player_dist_ride=0.0, player_dist_walk=0.0),
    dict(player_name="neg_zero", player_dist_ride=-0.0, player_dist_walk=0.0),
    dict(player_name="time_over", player_survive_time=2400.001),
    dict(player_name="placement_0", team_placement=0),
    dict(player_name="null_ride", player_dist_ride=None, player_dist_walk=3.0),
    dict(player_name="nan_ride", player_dist_ride=math.nan, player_dist_walk=0.0),
    dict(player_name="nan_time", player_survive_time=math.nan),
    dict(player_name="null_time", player_survive_time=None),
    dict(player_name="null_place", team_placement=None),
    dict(player_name="winner", team_placement=1),
]


def names(df):
    return sorted(r["player_name"] for r in df.collect())


def test_activity_rule_edges(spark):
    df = player_rows(spark, EDGE_ROWS)
    kept = names(cleaning.active_rows(df))
    assert kept == sorted(
        ["ride_only", "walk_only", "negative", "time_2400", "placement_0", "null_ride", "nan_ride", "null_place", "winner"]
    )


def test_ranked_rule_drops_placement_zero_and_null(spark):
    df = player_rows(spark, EDGE_ROWS)
    kept = names(cleaning.ranked_rows(df))
    assert "placement_0" not in kept and "null_place" not in kept and "winner" in kept


def test_segments_drop_other_sizes(spark):
    df = player_rows(spark, [dict(party_size=s, player_name=str(s)) for s in (1, 2, 3, 4, None)])
    rows = {r["player_name"]: r["segment"] for r in cleaning.with_segment(df).collect()}
    assert rows == {"1": "solo", "2": "duo", "4": "squad"}


def test_winner_label(spark):
    df = player_rows(spark, [dict(team_placement=p, player_name=str(p)) for p in (0, 1, 2, None)])
    got = {r["player_name"]: r["survived"] for r in cleaning.with_winner_label(df).collect()}
    assert got == {"0": 0, "1": 1, "2": 0, "None": None}


def test_rule_violations_never_count_nulls(spark):
    df = player_rows(spark, EDGE_ROWS)
    row = quality.rule_violations(df).collect()[0]
    assert row["n_rows"] == len(EDGE_ROWS)
    assert row["placement_zero"] == 1
    assert row["no_movement"] == 2  # 0/0 and -0.0/0
    assert row["over_time"] == 2  # 2400.001 and NaN


def test_combat_projection_follows_each_rows_segment(spark):
    df = player_rows(spark, [dict(party_size=2, player_assists=3), dict(party_size=1, player_assists=3)])
    rows = sorted(cleaning.combat_projection(df).collect(), key=lambda r: r["party_size"])
    assert rows[0]["player_assists"] is None and rows[1]["player_assists"] == 3


def test_earliest_copy_wins(spark):
    from pyspark.sql import functions as F

    df = player_rows(spark, [dict(player_dist_ride=math.nan), dict(player_dist_ride=math.nan), dict(player_name=None)])
    landed = df.withColumn("file_name", F.lit("b")).withColumn("loaded_at", F.to_timestamp(F.lit("2026-03-02 10:00:00")))
    earlier = landed.filter(F.col("player_name") == "p").limit(1).withColumn("file_name", F.lit("a"))
    out = cleaning.earliest_copies(landed.unionByName(earlier)).collect()
    by_name = {r["player_name"]: r for r in out}
    assert by_name["p"]["n_copies"] == 3 and by_name["p"]["file_name"] == "a"
    assert by_name[None]["n_copies"] == 1
