-- Active segment rows reduced to their segment's combat features and placement.
SELECT party_size,
       CASE WHEN party_size <> 1 THEN player_assists END AS player_assists,
       CASE WHEN party_size <> 1 THEN player_dbno END AS player_dbno,
       player_dmg, player_kills, team_placement
FROM match_stats
WHERE party_size IN (1, 2, 4) AND (player_dist_ride <> 0 OR player_dist_walk <> 0) AND player_survive_time <= 2400
