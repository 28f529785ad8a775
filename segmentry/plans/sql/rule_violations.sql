-- Rows breaking each cleaning rule per party size.
SELECT party_size, count(*) AS n_rows,
       count_if(team_placement = 0) AS placement_zero,
       count_if(player_dist_ride = 0 AND player_dist_walk = 0) AS no_movement,
       count_if(player_survive_time > 2400) AS over_time
FROM match_stats GROUP BY party_size
