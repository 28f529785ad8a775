"""What stored networks rely on, and placement models, against NumPy over whole tables."""

from __future__ import annotations

import numpy as np
import pytest

from segmentry.plans import placement
from tests.helpers import player_rows


def answers(net, values: np.ndarray) -> np.ndarray:
    length = np.linalg.norm(values, axis=1, keepdims=True)
    x = values / np.where(length == 0, 1, length)
    hidden = 1 / (1 + np.exp(-(x @ np.array(net.hidden_weights).T + net.hidden_bias)))
    z = hidden @ np.array(net.output_weights).T + net.output_bias
    return 1 / (1 + np.exp(z[:, 0] - z[:, 1]))


def test_placement_needs_rows_of_every_segment(spark):
    with pytest.raises(ValueError, match="squad"):
        placement.fit_placement(placement.placed_rows(player_rows(spark, [dict(party_size=s, match_id=str(m)) for s in (1, 2) for m in range(20)])))
