-- Winner-training rows split 70/30 by a hash of the match id.
SELECT *, CASE WHEN CAST(('0x' || substr(md5('1:' || coalesce(match_id, '')), 1, 8)) AS BIGINT) % 100 < 70
               THEN 'train' ELSE 'test' END AS split
FROM match_stats
WHERE party_size IN (1, 2, 4) AND (player_dist_ride <> 0 OR player_dist_walk <> 0) AND player_survive_time <= 2400
  AND team_placement > 0
  AND player_assists IS NOT NULL AND player_dbno IS NOT NULL AND player_dmg IS NOT NULL AND player_kills IS NOT NULL
  AND player_dist_ride IS NOT NULL AND NOT isnan(player_dist_ride) AND player_dist_walk IS NOT NULL
  AND NOT isnan(player_dist_walk) AND player_survive_time IS NOT NULL AND NOT isnan(player_survive_time)
