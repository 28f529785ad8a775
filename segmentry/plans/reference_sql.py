"""Reference SQL for jobs whose result SQL can state exactly.

Each ``sql/<name>.sql`` file is written for DuckDB over the tables registered
as views under their own names, and is named for what it computes. Tests run
it beside the Spark job and compare the results.
"""

from __future__ import annotations

from importlib import resources


def text(name: str) -> str:
    """The SQL of ``sql/<name>.sql``."""
    return resources.files("segmentry.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


# Job name -> SQL file computing its result.
BY_JOB: dict[str, str] = {
    "filter_active": "active_rows",
    "filter_ranked": "ranked_rows",
    "split_segments": "segment_rows",
    "project_movement": "movement_projection",
    "project_combat": "combat_projection",
    "winner_label": "winner_label",
    "rule_violations": "rule_violations",
    "cleaning_report": "cleaning_report",
    "row_count": "row_counts",
    "distinct_count": "distinct_counts",
    "column_sum": "combat_sums",
    "invalid_feature_report": "invalid_features",
    "feature_stddev": "feature_deviations",
    "majority_baseline": "majority_rates",
    "late_landing_report": "late_landings",
    "dedupe_player_rows": "earliest_copies",
    "head_sample": "first_rows",
    "cluster_centres": "centre_coordinates",
    "train_test_split": "match_split",
    "assign_movement": "movement_assignment",
}
