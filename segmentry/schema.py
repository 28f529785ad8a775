"""Player table schema, segment values and model presets."""

from __future__ import annotations

from pyspark.sql import types as T

# The 15 player columns in file order, with their Spark types.
PLAYER_FIELDS: list[tuple[str, T.DataType]] = [
    ("date", T.StringType()),
    ("game_size", T.IntegerType()),
    ("match_id", T.StringType()),
    ("match_mode", T.StringType()),
    ("party_size", T.IntegerType()),
    ("player_assists", T.IntegerType()),
    ("player_dbno", T.IntegerType()),
    ("player_dist_ride", T.DoubleType()),
    ("player_dist_walk", T.DoubleType()),
    ("player_dmg", T.IntegerType()),
    ("player_kills", T.IntegerType()),
    ("player_name", T.StringType()),
    ("player_survive_time", T.DoubleType()),
    ("team_id", T.IntegerType()),
    ("team_placement", T.IntegerType()),
]

PLAYER_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in PLAYER_FIELDS])
PLAYER_COLUMNS: list[str] = [n for n, _ in PLAYER_FIELDS]
# Copies agree in these. Rows dealt out by them stay beside others of their match, so they take little space on the way.
MATCH_START: list[str] = ["match_id", "date"]

# Landing metadata carried by the historic table after the 15 player columns.
LANDING_COLUMNS: list[str] = ["file_name", "loaded_at"]
TABLE_COLUMNS: list[str] = PLAYER_COLUMNS + LANDING_COLUMNS

# Columns of rows parsed from landed CSV lines: the line identity, then the player columns.
LINE_KEY: list[str] = ["file_name", "line_no"]
PARSED_COLUMNS: list[str] = LINE_KEY + PLAYER_COLUMNS

INT_COLUMNS = [n for n, t in PLAYER_FIELDS if isinstance(t, T.IntegerType)]
DOUBLE_COLUMNS = [n for n, t in PLAYER_FIELDS if isinstance(t, T.DoubleType)]
STRING_COLUMNS = [n for n, t in PLAYER_FIELDS if isinstance(t, T.StringType)]

# Segment key and its values: party_size 1 solo, 2 duo, 4 squad. Other sizes are not modelled.
SEGMENT_COLUMN = "party_size"
SEGMENTS: dict[int, str] = {1: "solo", 2: "duo", 4: "squad"}

# Winner-classifier inputs, in vector order.
WINNER_FEATURES: list[str] = [
    "player_assists",
    "player_dbno",
    "player_dist_ride",
    "player_dist_walk",
    "player_dmg",
    "player_kills",
    "player_survive_time",
]

MOVEMENT_FEATURES: list[str] = ["player_dist_ride", "player_dist_walk"]
COMBAT_FEATURES_SOLO: list[str] = ["player_dmg", "player_kills"]
COMBAT_FEATURES_TEAM: list[str] = ["player_assists", "player_dbno", "player_dmg", "player_kills"]
MIXED_FEATURES: list[str] = ["player_dist_ride", "player_dist_walk", "player_dmg", "player_kills"]


def combat_features(party_size: int) -> list[str]:
    """Combat features of a segment: solo players have no assists or knockdowns."""
    return COMBAT_FEATURES_SOLO if party_size == 1 else COMBAT_FEATURES_TEAM


# k-means presets: model name -> party_size -> (features in order, k).
KMEANS_PRESETS: dict[str, dict[int, tuple[list[str], int]]] = {
    "movement": {1: (MOVEMENT_FEATURES, 6), 2: (MOVEMENT_FEATURES, 4), 4: (MOVEMENT_FEATURES, 5)},
    "combat": {1: (COMBAT_FEATURES_SOLO, 5), 2: (COMBAT_FEATURES_TEAM, 5), 4: (COMBAT_FEATURES_TEAM, 4)},
    "mixed": {1: (MIXED_FEATURES, 3), 2: (MIXED_FEATURES, 4), 4: (MIXED_FEATURES, 5)},
}

KMEANS_SEED = 1
SPLIT_SEED = 1
TRAIN_PERCENT = 70
CLASSIFIER_SEED = 1234
MLP_LAYERS = [7, 5, 2]
MLP_MAX_ITER = 300
FOREST_TREES = 100
FOREST_MAX_DEPTH = 5
LOGISTIC_MAX_ITER = 100
