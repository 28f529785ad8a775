"""Reports over the whole player table move its rows no more often than they must."""

from __future__ import annotations

from pyspark.sql import functions as F

from segmentry.operators import cleaning, quality
from segmentry.plans import daily_summary
from tests.helpers import moves, player_rows


def landed_rows(spark):
    rows = player_rows(spark, [dict(match_id=f"m{i % 3}", player_name=f"p{i % 4}") for i in range(24)])
    landing = F.timestamp_seconds(F.lit(0))
    return rows.withColumns({"file_name": F.lit("a.csv"), "loaded_at": landing})


def test_a_redelivery_check_sorts_no_unmoved_rows(spark):
    kept = cleaning.earliest_copies(landed_rows(spark))
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert moves(kept) == 1 and "Aggregate" not in plan[plan.index("Exchange hashpartitioning"):]
    assert kept.agg(F.sum("n_copies")).first()[0] == 24 and kept.count() == 12


def test_distinct_rows_are_counted_in_one_move(spark):
    counts = quality.distinct_counts(landed_rows(spark))
    assert moves(counts) == 3  # rows, matches and handles
    assert counts.first().asDict() == dict(n_rows=24, n_distinct_rows=12, n_distinct_all=12, n_matches=3, n_handles=4)


def test_new_rows_move_no_whole_known_rows(spark):
    rows = daily_summary.with_match_day(landed_rows(spark))
    stored = daily_summary.daily_figures(rows)
    new = daily_summary.figures_with(rows.withColumn("player_kills", F.lit(9)).dropDuplicates(["match_id", "player_name"]), rows, stored)
    plan = new._jdf.queryExecution().optimizedPlan().toString()
    assert moves(stored) == 3  # rows, then what is distinct among them, then sums
    assert plan.count("RepartitionByExpression") == 2  # the new rows, and the rows of the stored figures
    before, after = stored.first(), new.first()
    assert (before["n_rows"], after["n_rows"]) == (12, 24)
    assert (after["n_matches"], after["n_players"]) == (before["n_matches"], before["n_players"]) == (3, 4)
