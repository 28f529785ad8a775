"""Builders for small player frames used across tests."""

from __future__ import annotations

import re

from segmentry.schema import PLAYER_COLUMNS, PLAYER_SCHEMA

DEFAULTS = dict(
    date="2026-03-02T10:00:00+0000", game_size=50, match_id="m1", match_mode="tpp", party_size=1,
    player_assists=0, player_dbno=0, player_dist_ride=100.0, player_dist_walk=200.0, player_dmg=50,
    player_kills=1, player_name="p", player_survive_time=600.0, team_id=1, team_placement=10,
)


def player_rows(spark, rows: list[dict]):
    """A player frame (15 columns) from partial rows; missing fields take plain defaults."""
    data = [tuple({**DEFAULTS, **r}[c] for c in PLAYER_COLUMNS) for r in rows]
    return spark.createDataFrame(data, PLAYER_SCHEMA)


def moves(df) -> int:
    """How often the plan of ``df`` moves rows between tasks by their keys."""
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def largest_method(df) -> int:
    """The size in bytes of the largest method that Spark generates for ``df``; Java compiles none above 8000."""
    code = df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "codegen")
    return max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code)))
