"""Scoring expressions for stored models: nearest centre and network output.

Each model becomes a native expression with its parameters as literals,
chosen per row by a CASE on the segment column. Rows are scored
independently, with no join, shuffle or Python in the plan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentry.functions.vectors import as_double, present, scaled, sum_of_squares
from segmentry.models import CentreModel, Network
from segmentry.schema import SEGMENT_COLUMN, WINNER_FEATURES

def nearest_of(xs: list[Column], centres: dict[int, list[float]]) -> Column:
    """struct(distance, cluster) of the centre nearest to point ``xs``.

    distance is the squared Euclidean distance summed in position order.
    Structs order by distance first, so ``array_min`` breaks ties toward
    the lower cluster number.
    """
    candidates = []
    for cluster in sorted(centres):
        terms = [(x - F.lit(float(c))) * (x - F.lit(float(c))) for x, c in zip(xs, centres[cluster])]
        dist = reduce(lambda a, b: a + b, terms)
        candidates.append(F.struct(dist.alias("distance"), F.lit(int(cluster)).alias("cluster")))
    return F.array_min(F.array(*candidates))


def stored_scaled(model: CentreModel) -> list[Column]:
    """The model's features divided by its stored scales."""
    return [scaled(F.col(f).cast("double"), F.lit(float(s))) for f, s in zip(model.features, model.scales)]


def nearest_stored_centre(models: dict[int, CentreModel], scale_cols: dict[int, list[Column]] | None = None) -> Column:
    """Per-row nearest centre of the row's segment model; null for segments without a model.

    ``scale_cols`` optionally replaces the stored scales of a segment with
    columns (for example deviations refitted on the batch being scored).
    """
    expr = None
    for size in sorted(models):
        model = models[size]
        if scale_cols is not None:
            xs = [scaled(F.col(f).cast("double"), s) for f, s in zip(model.features, scale_cols[size])]
        else:
            xs = stored_scaled(model)
        cond = F.col(SEGMENT_COLUMN) == size
        best = nearest_of(xs, model.centres)
        expr = F.when(cond, best) if expr is None else expr.when(cond, best)
    return expr


def _sigmoid(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def _parameters(net: Network) -> list[float]:
    """All numbers of a network: each unit's bias and then its weights, hidden units first."""
    units = [*zip(net.hidden_bias, net.hidden_weights), *zip(net.output_bias, net.output_weights)]
    return [float(value) for bias, weights in units for value in (bias, *weights)]


def _of_segment(nets: dict[int, Network]) -> Column:
    """The parameters of the network of the row's segment as a struct; zeros without one, so that it is never null."""
    numbers = lambda values: F.struct(*[F.lit(v).alias(f"p{i}") for i, v in enumerate(values)])
    expr = F
    for size in sorted(nets):
        expr = expr.when(F.col("_size") == size, numbers(_parameters(nets[size])))
    return expr.otherwise(numbers([0.0] * len(_parameters(nets[size]))))


def _unit(inputs: list[Column], start: int) -> Column:
    """The bias at place ``start`` of the parameters plus the weighted ``inputs``."""
    terms = [F.col(f"_net.p{start + 1 + i}") * x for i, x in enumerate(inputs)]
    return reduce(lambda a, b: a + b, terms, F.col(f"_net.p{start}"))


def with_win_scores(df: DataFrame, nets: dict[int, Network], probability: str = "probability",
                    prediction: str = "prediction") -> DataFrame:
    """Add the row's segment-network win probability and prediction.

    Inputs are the seven winner features divided by the row's Euclidean
    length. Hidden units are sigmoids; the output is a softmax over two
    units, so probability = 1 / (1 + exp(z_0 - z_1)) and prediction is 1.0
    when z_1 > z_0. Both are null for rows without a network or with a null
    feature.

    Inputs, hidden units and logits are projected in stages, so each is
    computed once per row. Nulls are set aside and the segment's parameters
    picked first: code that tests for them at every step grows past the size
    that Java compiles, and is then run many times slower.
    """
    n_in, n_hidden, _ = next(iter(nets.values())).layers
    size = F.coalesce(SEGMENT_COLUMN, F.lit(0))
    known = present(WINNER_FEATURES) & size.isin(*nets)
    values = [F.coalesce(as_double(f), F.lit(0.0)).alias(f"_value{i}") for i, f in enumerate(WINNER_FEATURES)]
    staged = df.select("*", size.alias("_size"), known.alias("_known"), *values)
    values = [F.col(f"_value{i}") for i in range(n_in)]
    staged = staged.select("*", F.sqrt(sum_of_squares(values)).alias("_norm"), _of_segment(nets).alias("_net"))
    staged = staged.withColumn("_length", F.when(F.col("_norm") == 0, F.lit(1.0)).otherwise(F.col("_norm")))  # zeros stay zeros
    staged = staged.select("*", *[F.coalesce(v / F.col("_length"), F.lit(0.0)).alias(f"_in{i}") for i, v in enumerate(values)])
    xs = [F.col(f"_in{i}") for i in range(n_in)]
    # Spark takes any quotient for nullable.
    hidden = [F.coalesce(_sigmoid(_unit(xs, t * (n_in + 1))), F.lit(0.0)) for t in range(n_hidden)]
    staged = staged.select("*", *[h.alias(f"_hidden{t}") for t, h in enumerate(hidden)])
    hs = [F.col(f"_hidden{t}") for t in range(n_hidden)]
    outputs = n_hidden * (n_in + 1)
    staged = staged.select("*", *[_unit(hs, outputs + o * (n_hidden + 1)).alias(f"_z{o}") for o in range(2)])
    z0, z1 = F.col("_z0"), F.col("_z1")
    return staged.select(
        *[F.col(c) for c in df.columns],
        F.when(F.col("_known"), F.lit(1.0) / (F.lit(1.0) + F.exp(z0 - z1))).alias(probability),
        F.when(F.col("_known"), (z1 > z0).cast("double")).alias(prediction),
    )
