-- Every row with survived = 1 for a first-placed team, 0 for other placements, null without one.
SELECT *, CAST(team_placement = 1 AS INTEGER) AS survived FROM match_stats
