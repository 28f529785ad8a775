"""Player and match reports, ranks and the table refresh, against plain Python over whole tables."""

from __future__ import annotations

import datetime
import itertools
import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from segmentry.operators.ranking import ranking_quality, with_shared_ranks
from segmentry.plans import refresh, reports
from segmentry.plans.schemas import landed_player_rows
from segmentry.schema import PLAYER_COLUMNS
from segmentry.session import new_work_dir
from segmentry.sources import parts
from segmentry.sources.tables import match_stats
from tests.helpers import player_rows

SCALES = ["sf0.001", "odd"]


def plain(value):
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def copies_once(rows) -> list[dict]:
    return list({tuple(plain(r[c]) for c in PLAYER_COLUMNS): r.asDict() for r in rows}.values())


def real_time(text: str | None) -> str | None:
    if not text or not re.fullmatch(r"\d{4}-\d\d-\d\d(T\d\d:\d\d:\d\d\+0000| \d\d:\d\d:\d\d)", text):
        return None
    text = text[:19].replace("T", " ")
    try:
        datetime.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    return text


def expected_histories(assigned: list[dict]) -> dict:
    played = defaultdict(list)
    for r in assigned:
        time = real_time(r["date"])
        if time and r["player_name"] not in (None, "anonymous_player"):
            played[r["player_name"], r["party_size"]].append((time, r["match_id"] is not None, r["match_id"] or "", r["cluster"]))
    out = {}
    for key, rows in played.items():
        s = [r[-1] for r in sorted(rows)]
        switches = sum(a != b for a, b in zip(s, s[1:]))
        out[key] = (s, len(s), switches, switches / (len(s) - 1) if len(s) > 1 else None)
    return out


def test_equal_records_share_a_rank(spark):
    df = spark.createDataFrame([("a", 3, 1), ("a", 3, 1), ("a", 3, 2), ("a", 2, 0), ("b", 1, None)], "g string, x int, y int")
    got = with_shared_ranks(df, "g", {"x": "desc", "y": "asc"}).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, [("a", 3, 1, 1), ("a", 3, 1, 1), ("a", 3, 2, 3), ("a", 2, 0, 4), ("b", 1, None, 1)]))


def test_area_under_curve_equals_all_pairs(spark):
    rng = random.Random(2)
    rows = [(g, rng.choice([0.1, 0.2, 0.25, rng.random()]), rng.random() < p) for g, p in ((1, 0.1), (2, 0.5), (3, 0.0)) for _ in range(300)]
    rows += [(4, 0.5, i % 3 == 0) for i in range(30)]
    df = spark.createDataFrame(rows, "g int, score double, won boolean")
    got = {r["g"]: r["auc"] for r in ranking_quality(df, "g", "score", F.col("won")).collect()}
    for g in (1, 2, 3, 4):
        won, other = ([s for h, s, w in rows if h == g and w == side] for side in (True, False))
        wins = sum((a > b) + (a == b) / 2 for a, b in itertools.product(won, other))
        assert got[g] == (pytest.approx(wins / len(won) / len(other), abs=1e-12) if won else None)
    assert got[4] == 0.5


def agreed(votes) -> object:
    """The value of most different (player, file, value) votes, the larger of equals."""
    n = Counter(v for *_, v in set(votes) if v is not None)
    return max(n, key=lambda v: (n[v], v), default=None)


def test_refresh_adds_each_row_once(spark, data_root):
    tables_dir = f"{data_root}/odd"
    rows, stored = landed_player_rows(spark, tables_dir), match_stats(spark, tables_dir)
    known = {tuple(plain(r[c]) for c in PLAYER_COLUMNS) for r in stored.collect()}
    groups = defaultdict(list)
    for r in rows.collect():
        groups[tuple(plain(r[c]) for c in PLAYER_COLUMNS)].append((r["file_name"], r["line_no"]))
    want = {(*min(lines), len(lines)): key for key, lines in groups.items() if key not in known}
    added = refresh.refresh_player_table(spark, tables_dir).collect()
    assert {(r["file_name"], r["line_no"], r["n_lines"]): tuple(plain(r[c]) for c in PLAYER_COLUMNS) for r in added} == want

    # Files that come in several refreshes, one of them again, add the same rows in the end.
    table = new_work_dir(spark, "refresh-test")
    half = F.pmod(F.hash("file_name"), F.lit(2)) == 0
    for name, part in (("1", rows.filter(half)), ("2", rows.filter(~half)), ("2", rows.filter(~half)), ("3", rows)):
        last = refresh.refresh(part, stored, table, name)
    assert last.count() == 0
    stored_rows = parts.read_parts(spark, table, last.schema).collect()
    assert sorted(map(str, (tuple(plain(r[c]) for c in PLAYER_COLUMNS) for r in stored_rows))) == sorted(map(str, want.values()))


def test_refresh_knows_rows_with_nulls_and_nan(spark):
    lines = [("f", 1), ("f", 2), ("e", 9)]
    values = [dict(match_id=None, player_dist_ride=math.nan), dict(player_name=None), dict(player_name=None)]
    new = player_rows(spark, values).withColumn("_n", F.monotonically_increasing_id())
    rows = None
    for (file_name, line_no), value in zip(lines, values):
        one = player_rows(spark, [value]).select(F.lit(file_name).alias("file_name"), F.lit(line_no).cast("long").alias("line_no"), "*")
        rows = one if rows is None else rows.unionByName(one)
    got = refresh.unknown_rows(rows, new.filter("match_id is null")).collect()
    assert [(r["file_name"], r["line_no"], r["n_lines"]) for r in got] == [("e", 9, 2)]
