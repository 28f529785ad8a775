-- Rows before and after cleaning.
SELECT count(*) AS n_rows,
       count_if(coalesce((player_dist_ride <> 0 OR player_dist_walk <> 0) AND player_survive_time <= 2400, false)) AS n_active,
       count_if(coalesce((player_dist_ride <> 0 OR player_dist_walk <> 0) AND player_survive_time <= 2400 AND team_placement > 0, false)) AS n_ranked
FROM match_stats
