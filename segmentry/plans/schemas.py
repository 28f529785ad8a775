"""Reading landed CSV files under schemas that the caller gives.

A file's header picks the schema whose names it has in the same order, so
files written in another column order yield right values, not shifted ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructType

from segmentry.functions import csvcells as C
from segmentry.schema import PLAYER_SCHEMA
from segmentry.session import new_work_dir
from segmentry.sources import landed
from segmentry.sources.files import read_text_lines
from segmentry.sources.tables import csv_lines

# The player columns as some collectors write them: identity first, statistics last.
STATS_LAST_SCHEMA = StructType([
    PLAYER_SCHEMA[name]
    for name in (
        "player_name", "match_id", "date", "game_size", "match_mode", "party_size", "team_id", "team_placement",
        "player_kills", "player_dmg", "player_dbno", "player_assists", "player_survive_time", "player_dist_walk",
        "player_dist_ride",
    )
])
PLAYER_SCHEMAS = [PLAYER_SCHEMA, STATS_LAST_SCHEMA]
NO_SCHEMA = -1


def _value(cell: Column, kind) -> tuple[Column, Column]:
    """A cell as a value of its column's type, and whether it is a bad one."""
    if isinstance(kind, IntegerType):
        return C.parse_int(cell), C.nonempty(cell) & ~C.valid_int(cell)
    if isinstance(kind, DoubleType):
        return C.parse_double(cell), C.nonempty(cell) & ~C.valid_double(cell)
    return C.parse_string(cell).cast(kind), F.lit(False)


def lines_under_schemas(lines: DataFrame, schemas: list[StructType]) -> DataFrame:
    """Every data line of ``lines`` with its typed columns, and the ``reason`` if it can't be read cleanly.

    A file whose first line is no header is read under the first schema. A
    header that fits no schema sends all lines of its file to quarantine
    (``no_schema``). Rows have the columns of the first schema, then any that
    only others have.
    """
    names = [[f.name for f in schema] for schema in schemas]
    split = landed.classify_lines(lines).select("file_name", "line_no", "line", "text", "cells")
    normal = F.transform("cells", lambda c: F.lower(F.trim(c)))
    is_header = reduce(lambda a, b: a | b, [F.array_sort(normal) == F.array(*map(F.lit, sorted(n))) for n in names])
    fitting = F.coalesce(*[F.when(normal == F.array(*map(F.lit, n)), i) for i, n in enumerate(names)], F.lit(NO_SCHEMA))
    # One row per file.
    files = split.filter("line_no = 1").select("file_name", F.when(is_header, fitting).otherwise(0).alias("schema")).distinct()
    data = split.filter(~C.is_blank(F.col("text")) & ~is_header).join(files, "file_name", "left")
    chosen = F.coalesce("schema", F.lit(0))
    values: dict[str, list[Column]] = {}
    bad: list[Column] = []
    for i, schema in enumerate(schemas):
        for place, column in enumerate(schema):
            value, wrong = _value(C.cell_at(F.col("cells"), place), column.dataType)
            values.setdefault(column.name, []).append(F.when(chosen == i, value))
            bad.append((chosen == i) & wrong)
    width = F.element_at(F.array(*[F.lit(len(n)) for n in names]), F.greatest(chosen, F.lit(0)) + 1)
    reason = (
        F.when(chosen == NO_SCHEMA, "no_schema")
        .when(F.size("cells") != width, "cell_count")
        .when(~F.is_valid_utf8("line"), "encoding")
        .when(reduce(lambda a, b: a | b, bad), "bad_value")
    )
    return data.select("file_name", "line_no", *[F.coalesce(*v).alias(n) for n, v in values.items()], reason.alias("reason"))


def rows_of(parsed: DataFrame) -> DataFrame:
    """The typed rows among parsed lines; a bad value leaves a null, every other failure the whole line."""
    return parsed.filter("reason is null or reason = 'bad_value'").drop("reason")


def parse_under_schemas(lines: DataFrame, schemas: list[StructType], out_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Parse ``lines`` once into a table under ``out_dir``; return its typed rows and its quarantined lines."""
    spark = lines.sparkSession
    path = f"{out_dir or new_work_dir(spark, 'landed')}/parsed"
    parsed = lines_under_schemas(lines, schemas)
    parsed.write.mode("errorifexists").parquet(path)
    table = spark.read.schema(parsed.schema).parquet(path)
    return rows_of(table), table.filter("reason is not null").select("file_name", "line_no", "reason")


def read_player_files(spark: SparkSession, paths: str | list[str], root: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Player rows of the CSV files at ``paths`` (files, folders or wildcards), in either of the two known column orders.

    Malformed lines and files in another order are quarantined in the table under ``out_dir``.
    """
    return parse_under_schemas(read_text_lines(spark, paths, root), PLAYER_SCHEMAS, out_dir)[0]


def landed_player_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same for lines that are already in the table ``csv_lines``."""
    return parse_under_schemas(csv_lines(spark, tables_dir), PLAYER_SCHEMAS)[0]
