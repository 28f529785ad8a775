"""Stored model parameters: k-means centres with their scales, and 7-5-2 networks.

Models are small (a few dozen numbers per segment), so their parameters are
collected to the driver once, checked for size, and turned into Column
expressions that every executor evaluates in generated code. Nothing row-sized
ever reaches the driver.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame

# Upper bound on parameter rows collected from a model table; a larger table is
# not a model and is refused rather than pulled onto the driver.
MAX_PARAMETER_ROWS = 100_000


def collect_bounded(df: DataFrame, what: str, limit: int = MAX_PARAMETER_ROWS) -> list:
    """Collect at most ``limit`` rows, failing when the frame holds more."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"{what} has more than {limit} rows; it is not a model table")
    return rows


@dataclass
class CentreModel:
    """One k-means model of one segment, in scaled units.

    ``features`` are in vector (position) order, ``scales`` are the divisors
    applied to raw features, and ``centres`` maps the 0-based cluster number
    to the centre coordinates.
    """

    model: str
    party_size: int
    features: list[str]
    scales: list[float]
    centres: dict[int, list[float]] = field(default_factory=dict)

    @property
    def k(self) -> int:
        return len(self.centres)

    def parameter_rows(self) -> list[tuple]:
        """(model, party_size, cluster, feature, position, value, scale) rows."""
        out = []
        for cluster in sorted(self.centres):
            for pos, (feat, value) in enumerate(zip(self.features, self.centres[cluster])):
                out.append((self.model, self.party_size, cluster, feat, pos, float(value), float(self.scales[pos])))
        return out


def centre_models_from_tables(centres: DataFrame, scales: DataFrame) -> dict[tuple[str, int], CentreModel]:
    """Build models from (model, party_size, cluster, feature, position, value) and
    (model, party_size, feature, scale) tables."""
    scale_rows = collect_bounded(scales.select("model", "party_size", "feature", "scale"), "model scales")
    scale_of = {(r["model"], r["party_size"], r["feature"]): r["scale"] for r in scale_rows}
    centre_rows = collect_bounded(
        centres.select("model", "party_size", "cluster", "feature", "position", "value"), "model centres"
    )
    grouped: dict[tuple[str, int], dict[int, dict[int, tuple[str, float]]]] = {}
    for r in centre_rows:
        grouped.setdefault((r["model"], r["party_size"]), {}).setdefault(r["cluster"], {})[r["position"]] = (
            r["feature"],
            r["value"],
        )
    models = {}
    for (model, size), clusters in grouped.items():
        positions = sorted(next(iter(clusters.values())))
        features = [clusters[min(clusters)][p][0] for p in positions]
        missing = [f for f in features if (model, size, f) not in scale_of]
        if missing:
            raise ValueError(f"no stored scale for {model} party_size {size}: {missing}")
        models[(model, size)] = CentreModel(
            model=model,
            party_size=size,
            features=features,
            scales=[float(scale_of[(model, size, f)]) for f in features],
            centres={c: [float(pos_map[p][1]) for p in positions] for c, pos_map in sorted(clusters.items())},
        )
    return models


def centre_models_frame(spark, models: dict[tuple[str, int], CentreModel]) -> DataFrame:
    rows = [row for key in sorted(models) for row in models[key].parameter_rows()]
    schema = "model string, party_size int, cluster int, feature string, position int, value double, scale double"
    return spark.createDataFrame(rows, schema)


@dataclass
class Network:
    """A feed-forward network with one sigmoid hidden layer and a softmax output.

    ``hidden_weights[t][f]`` connects input f to hidden unit t; ``output_weights[o][t]``
    connects hidden unit t to output o. Output 1 means the team won.
    """

    party_size: int
    hidden_weights: list[list[float]]
    hidden_bias: list[float]
    output_weights: list[list[float]]
    output_bias: list[float]

    @property
    def layers(self) -> list[int]:
        return [len(self.hidden_weights[0]), len(self.hidden_weights), len(self.output_weights)]

    @property
    def n_parameters(self) -> int:
        n_in, n_hidden, n_out = self.layers
        return n_in * n_hidden + n_hidden + n_hidden * n_out + n_out

    def weight_rows(self) -> list[tuple]:
        """(party_size, layer, to_unit, from_unit, weight) rows; from_unit None is the bias."""
        out = []
        for layer, weights, bias in ((1, self.hidden_weights, self.hidden_bias), (2, self.output_weights, self.output_bias)):
            for to_unit, row in enumerate(weights):
                for from_unit, w in enumerate(row):
                    out.append((self.party_size, layer, to_unit, from_unit, float(w)))
                out.append((self.party_size, layer, to_unit, None, float(bias[to_unit])))
        return out

    @classmethod
    def from_mllib_weights(cls, party_size: int, layers: list[int], flat: list[float]) -> "Network":
        """Unpack MLlib's flat weight vector: per layer a column-major (out x in) matrix, then the biases."""
        n_in, n_hidden, n_out = layers
        pos = 0

        def take(n_rows: int, n_cols: int):
            nonlocal pos
            matrix = [[flat[pos + c * n_rows + r] for c in range(n_cols)] for r in range(n_rows)]
            pos += n_rows * n_cols
            bias = list(flat[pos : pos + n_rows])
            pos += n_rows
            return matrix, bias

        w1, b1 = take(n_hidden, n_in)
        w2, b2 = take(n_out, n_hidden)
        return cls(party_size, w1, b1, w2, b2)


def networks_from_table(weights: DataFrame) -> dict[int, Network]:
    """Build one network per party_size from (party_size, layer, to_unit, from_unit, weight)."""
    rows = collect_bounded(weights.select("party_size", "layer", "to_unit", "from_unit", "weight"), "network weights")
    by_size: dict[int, list] = {}
    for r in rows:
        by_size.setdefault(r["party_size"], []).append(r)
    nets = {}
    for size, rs in by_size.items():
        def layer(n: int):
            units = sorted({r["to_unit"] for r in rs if r["layer"] == n})
            inputs = sorted({r["from_unit"] for r in rs if r["layer"] == n and r["from_unit"] is not None})
            w = [[0.0] * len(inputs) for _ in units]
            b = [0.0] * len(units)
            for r in rs:
                if r["layer"] != n:
                    continue
                if r["from_unit"] is None:
                    b[r["to_unit"]] = float(r["weight"])
                else:
                    w[r["to_unit"]][r["from_unit"]] = float(r["weight"])
            return w, b

        w1, b1 = layer(1)
        w2, b2 = layer(2)
        nets[size] = Network(size, w1, b1, w2, b2)
    return nets


def networks_frame(spark, nets: dict[int, Network]) -> DataFrame:
    rows = [row for size in sorted(nets) for row in nets[size].weight_rows()]
    return spark.createDataFrame(rows, "party_size int, layer int, to_unit int, from_unit int, weight double")
