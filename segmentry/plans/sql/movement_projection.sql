-- Active segment rows reduced to segment, distances and placement.
SELECT party_size, player_dist_ride, player_dist_walk, team_placement FROM match_stats
WHERE party_size IN (1, 2, 4) AND (player_dist_ride <> 0 OR player_dist_walk <> 0) AND player_survive_time <= 2400
