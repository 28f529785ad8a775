"""Running sums over the rows of a table in order, computed across partitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segmentry.session import new_work_dir


def with_sums_before(df: DataFrame, groups: Sequence[str], order: Sequence[Column], sums: dict[str, Column]) -> DataFrame:
    """Add, for each of ``sums``, its total over the rows of the same ``groups`` that come earlier in ``order``.

    Rows are dealt to partitions by ranges of their place, so each partition
    sums its own stretch and then adds the totals of the stretches before it.
    No task holds a whole group, however large. ``order`` should tell the rows
    of a group apart: count equal rows first, and sum the counts.

    The ranges come from a sample, so the dealt rows are written once to the
    shared folder and every later step reads the same ones.
    """
    spark = df.sparkSession
    places = [F.col(g) for g in groups] + list(order)
    path = new_work_dir(spark, "ordered-rows")
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = df.repartitionByRange(n, *places).withColumn("_stretch", F.spark_partition_id())
    dealt.write.parquet(path)
    rows = spark.read.schema(dealt.schema).parquet(path)
    totals = rows.groupBy("_stretch", *groups).agg(*[F.sum(c).alias(f"_{name}") for name, c in sums.items()])
    earlier = Window.partitionBy(*groups).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(
        F.col("_stretch").alias("_s"), *[F.col(g).alias(f"_g{i}") for i, g in enumerate(groups)],
        *[F.sum(f"_{name}").over(earlier).alias(f"_{name}") for name in sums],
    )
    within = Window.partitionBy("_stretch", *groups).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = rows.select("*", *[F.sum(c).over(within).alias(name) for name, c in sums.items()])
    same = F.col("_stretch") == F.col("_s")
    for i, g in enumerate(groups):
        same &= F.col(g).eqNullSafe(F.col(f"_g{i}"))
    zero = F.lit(0)
    return local.join(starts, same).select(
        *df.columns, *[(F.coalesce(name, zero) + F.coalesce(f"_{name}", zero)).alias(name) for name in sums]
    )
