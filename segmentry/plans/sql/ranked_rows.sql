-- Active rows with a real team placement.
SELECT * FROM match_stats
WHERE (player_dist_ride <> 0 OR player_dist_walk <> 0) AND player_survive_time <= 2400 AND team_placement > 0
