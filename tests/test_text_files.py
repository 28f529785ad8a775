"""Landed files read in splits: exact line numbers, wildcards, odd names and bytes."""

from __future__ import annotations

import os

import pytest

from segmentry.plans import schemas
from segmentry.schema import PLAYER_COLUMNS
from segmentry.session import new_work_dir
from segmentry.sources import parts
from segmentry.streaming import jobs

HEADER = ",".join(PLAYER_COLUMNS)
# Made-up landed rows, each with a number of its own.
ROW = "2026-04-01T10:00:00+0000,20,m{n},fpp,1,0,1,5.5,124.5,91,1,name{n},172.5,11,3"


def write(root: str, name: str, content: bytes) -> None:
    path = os.path.join(root.removeprefix("file:"), name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as file:
        file.write(content)


@pytest.fixture
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


FILES = {
    "incoming/a b+é%.csv": "\n".join(f"line {i} {'x' * (i % 97)}" for i in range(700)).encode(),
    "incoming/b.csv": b"one\r\n\r\ntwo\r\n",
    "incoming/deep/c.csv": b"\n\n",
    "incoming/empty.csv": b"",
    "incoming/long.csv": b"y" * 5000 + b"\nlast\n",
}


def test_large_file_is_parsed_alike_in_batch_and_stream(spark, small_splits):
    work = new_work_dir(spark, "split-test")
    root = f"{work}/landing"
    write(root, "a.csv", "\n".join([HEADER, *[ROW.format(n=i) for i in range(2, 400)], "a,b"]).encode())
    batch = schemas.read_player_files(spark, f"{root}/*.csv", root)
    assert {r["line_no"]: r["match_id"] for r in batch.collect()} == {i: f"m{i}" for i in range(2, 400)}
    jobs.run_until_caught_up(jobs.ingest_landed_files(spark, root, f"{work}/lines", f"{work}/checkpoint"))
    assert sorted(map(str, jobs.ingested_players(spark, f"{work}/lines").select(batch.columns).collect())) == sorted(map(str, batch.collect()))
    assert [r["line_no"] for r in jobs.ingested_quarantine(spark, f"{work}/lines").collect()] == [400]


def test_parts_count_once_complete(spark):
    table = new_work_dir(spark, "parts-test")
    rows = spark.range(3)
    assert parts.read_parts(spark, table, rows.schema).count() == 0
    parts.add_part(rows, table, "a")
    parts.add_part(rows, table, "a")  # a repeated batch
    parts.add_part(rows, table, "b")
    rows.write.parquet(f"{table}/part=c/attempt=1")
    os.remove(f"{table.removeprefix('file:')}/part=c/attempt=1/_SUCCESS")  # an attempt that failed before its end
    assert parts.read_parts(spark, table, rows.schema).count() == 6
