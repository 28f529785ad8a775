"""Tables that grow by parts, each of which is added once.

A part is written by an attempt in a folder of its own, and counts from the
moment that Spark marks that folder as complete. An attempt that fails or is
repeated leaves nothing that readers see, and nothing is ever overwritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

COMPLETE = "_SUCCESS"


def complete_parts(spark: SparkSession, table: str) -> dict[str, str]:
    """The folder of each part of ``table`` that is complete, by the part's name, in the order of names."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(table)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return {}
    found = {}
    for marker in fs.globStatus(jvm.org.apache.hadoop.fs.Path(root, f"part=*/attempt=*/{COMPLETE}")) or []:
        attempt = marker.getPath().getParent()
        # Attempts at one part hold the same rows; the first by name stands for all.
        name = attempt.getParent().getName().removeprefix("part=")
        found[name] = min(found.get(name, attempt.toString()), attempt.toString())
    return dict(sorted(found.items()))


def add_part(df: DataFrame, table: str, name: str) -> None:
    """Add ``df`` to ``table`` as the part ``name``, unless that part is complete."""
    if name not in complete_parts(df.sparkSession, table):
        df.write.mode("errorifexists").parquet(f"{table}/part={name}/attempt={uuid.uuid4().hex}")


def read_parts(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """All complete parts of ``table``; no rows if there are none."""
    folders = list(complete_parts(spark, table).values())
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
