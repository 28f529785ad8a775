"""Keeping the player table current: new rows are added once, however often their files arrive."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentry.plans.schemas import landed_player_rows
from segmentry.schema import MATCH_START, PARSED_COLUMNS, PLAYER_COLUMNS
from segmentry.session import new_work_dir
from segmentry.sources import parts
from segmentry.sources.tables import match_stats

MATCH = "match_id"


def _equal(left: DataFrame, right: DataFrame, columns: list[str]) -> Column:
    """All ``columns`` are equal, null to null and NaN to NaN."""
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in columns])


def first_lines(rows: DataFrame) -> DataFrame:
    """One row per group of copies (equal player columns): its first line, and how many lines it has (``n_lines``).

    Rows are dealt out by match, in the order they come in: neighbours share most of their text and travel well compressed.
    """
    line = F.min(F.struct("file_name", "line_no")).alias("line")
    groups = rows.repartition(*MATCH_START).groupBy(*PLAYER_COLUMNS).agg(line, F.count("*").alias("n_lines"))
    return groups.select("line.*", *PLAYER_COLUMNS, "n_lines")


def unknown_rows(rows: DataFrame, known: DataFrame) -> DataFrame:
    """The groups of copies among ``rows`` that ``known`` has no copy of.

    A refresh brings few matches compared with those known. So the known rows
    are first reduced to these matches, which moves none of them while the
    list of matches is small; only what is left is compared in whole. Matches
    are listed by a hash, as numbers take far less room than ids.
    """
    groups = first_lines(rows)
    matches = rows.select(F.xxhash64(MATCH).alias("match")).distinct()
    same_matches = known.select(*PLAYER_COLUMNS).join(matches, F.xxhash64(known[MATCH]) == matches["match"], "left_semi")
    return groups.join(same_matches, _equal(groups, same_matches, PLAYER_COLUMNS), "left_anti")


def refresh(rows: DataFrame, stored: DataFrame, added: str, name: str) -> DataFrame:
    """Add to the table at ``added`` what neither it nor ``stored`` holds of ``rows``, as the part ``name``; return that part.

    The part counts once it is complete. A refresh that failed is run again;
    one that is repeated under another name finds its rows known.
    """
    spark = rows.sparkSession
    schema = first_lines(rows).schema
    known = stored.select(*PLAYER_COLUMNS).unionByName(parts.read_parts(spark, added, schema).select(*PLAYER_COLUMNS))
    parts.add_part(unknown_rows(rows, known), added, name)
    return spark.read.schema(schema).parquet(parts.complete_parts(spark, added)[name])


def refresh_player_table(spark: SparkSession, tables_dir: str, added: str | None = None, name: str = "landed") -> DataFrame:
    """Add newly landed rows to the player table; malformed lines are quarantined."""
    rows = landed_player_rows(spark, tables_dir)
    part = refresh(rows, match_stats(spark, tables_dir), added or new_work_dir(spark, "player-table"), name)
    return part.select(*PARSED_COLUMNS, "n_lines")
