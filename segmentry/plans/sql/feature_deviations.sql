-- Sample standard deviation of each winner feature per segment over active rows.
WITH v AS (
  SELECT party_size, f.feature, CASE WHEN NOT isnan(f.x) THEN f.x END AS x FROM match_stats,
  LATERAL (VALUES ('player_assists', CAST(player_assists AS DOUBLE)), ('player_dbno', CAST(player_dbno AS DOUBLE)),
                  ('player_dist_ride', player_dist_ride), ('player_dist_walk', player_dist_walk),
                  ('player_dmg', CAST(player_dmg AS DOUBLE)), ('player_kills', CAST(player_kills AS DOUBLE)),
                  ('player_survive_time', player_survive_time)) AS f(feature, x)
  WHERE party_size IN (1, 2, 4) AND (player_dist_ride <> 0 OR player_dist_walk <> 0) AND player_survive_time <= 2400)
SELECT party_size, feature, count(x) AS n, CASE WHEN count(x) >= 2 THEN stddev_samp(x) END AS stddev
FROM v GROUP BY party_size, feature
