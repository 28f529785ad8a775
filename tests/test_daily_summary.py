"""The daily summary equals one built anew from all rows, whatever happened to earlier refreshes."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from segmentry.plans import daily_summary, refresh
from segmentry.plans.schemas import landed_player_rows
from segmentry.schema import PLAYER_COLUMNS
from segmentry.session import new_work_dir
from segmentry.sources import parts
from segmentry.sources.tables import match_stats
from tests.test_players import plain, real_time


def figures(rows, added: set) -> dict:
    """The summary in plain Python; ``added`` has the keys of the rows that a refresh brought in."""
    days = defaultdict(dict)
    for r in rows:
        if r["party_size"] in (1, 2, 4) and (time := real_time(r["date"])):
            days[time[:10], r["party_size"]][tuple(plain(r[c]) for c in PLAYER_COLUMNS)] = r
    out = {}
    for day, copies in days.items():
        own = list(copies.values())
        times = [t for r in own if (t := r["player_survive_time"]) is not None and not math.isnan(t)]
        out[day] = (
            len(own), sum(k in added for k in copies), len({r["match_id"] for r in own} - {None}),
            len({r["player_name"] for r in own} - {None, "anonymous_player"}), sum(r["player_kills"] or 0 for r in own),
            pytest.approx(sum(times) / len(times)) if times else None,
        )
    return out


def found(summary) -> dict:
    return {(str(r["match_day"]), r["party_size"]): tuple(r)[2:] for r in summary.collect()}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_summary_after_refreshes(spark, data_root, scale):
    tables_dir = f"{data_root}/{scale}"
    new, history = landed_player_rows(spark, tables_dir), match_stats(spark, tables_dir)
    keys = lambda rows: {tuple(plain(r[c]) for c in PLAYER_COLUMNS) for r in rows}
    old_rows, new_rows = history.collect(), new.collect()
    added = keys(new_rows) - keys(old_rows)
    want = figures(old_rows + new_rows, added)
    assert found(daily_summary.refresh_daily_summary(spark, tables_dir)) == want

    # The first refresh stops after it has added its players; the next one, under another name, makes up for it.
    root, half = new_work_dir(spark, "summary-test"), F.pmod(F.hash("file_name"), F.lit(2)) == 0
    refresh.refresh(new.filter(half), history, f"{root}/players", "1")
    daily_summary.refresh_summary(new.filter(~half), history, root, "2")
    again = found(daily_summary.refresh_summary(new, history, root, "3"))
    assert again == {day: (n, 0, *rest) for day, (n, _, *rest) in want.items()}


def test_untouched_days_are_not_written(spark, data_root):
    tables_dir, root = f"{data_root}/sf0.001", new_work_dir(spark, "summary-test")
    history = match_stats(spark, tables_dir)
    known = history.filter("party_size = 2 and date like '%T%'").first()
    one = spark.createDataFrame([known], history.schema).withColumn("player_name", F.lit("newcomer")).withColumn("line_no", F.lit(1).cast("long"))
    summary = daily_summary.refresh_summary(one, history, root, "1")
    written = spark.read.parquet(parts.complete_parts(spark, f"{root}/days")["after-1"]).collect()
    assert [(str(r["match_day"]), r["party_size"]) for r in written] == [(known["date"][:10], 2)]
    assert summary.filter("n_added > 0").count() == 1
