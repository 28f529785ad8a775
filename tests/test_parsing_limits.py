"""Landed lines at their limits: very long cells, no active rows, schemas in another order, time zones, plans."""

from __future__ import annotations

import datetime

from segmentry.operators.quality import late_landings
from tests.helpers import player_rows


def test_landing_days_are_utc(spark):
    row = player_rows(spark, [dict(date="2026-03-02T10:00:00+0000")])
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = row.selectExpr("*", "timestamp'2026-03-05 01:00:00+00:00' AS loaded_at")
        got = late_landings(df).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [(r["landing_day"], r["max_delay_days"]) for r in got] == [(datetime.date(2026, 3, 5), 3)]
