"""Feature vectors as ``array<double>`` columns.

Vectors stay plain arrays of doubles outside MLlib so that they can be
compared, written to Parquet and scored with generated code. MLlib stages
convert them with ``array_to_vector`` only where a fit needs them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_double(name: str) -> Column:
    return F.col(name).cast("double")


def usable(names: list[str]) -> Column:
    """Every listed feature is present and is a number (not null, not NaN)."""
    conds = [F.col(n).isNotNull() & ~F.isnan(as_double(n)) for n in names]
    return reduce(lambda a, b: a & b, conds)


def present(names: list[str]) -> Column:
    """Every listed feature is non-null (NaN allowed)."""
    return reduce(lambda a, b: a & b, [F.col(n).isNotNull() for n in names])


def assemble(names: list[str]) -> Column:
    """The features as one array of doubles, in the order given."""
    return F.array(*[as_double(n) for n in names])


def sum_of_squares(values: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, [v * v for v in values])


def l2_normalized(names: list[str]) -> Column:
    """The row's feature vector divided by its Euclidean length; a zero vector stays zero."""
    values = [as_double(n) for n in names]
    norm = F.sqrt(sum_of_squares(values))
    return F.array(*[F.when(norm == 0, v).otherwise(v / norm) for v in values])


def scaled(value: Column, scale: Column) -> Column:
    """``value / scale`` without centring; 0 when the scale is 0 or unknown."""
    return F.when(scale.isNull() | (scale == 0), F.lit(0.0)).otherwise(value / scale)
