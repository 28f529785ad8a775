-- Nulls, NaN and negatives per segment and winner feature.
WITH v AS (
  SELECT party_size, f.feature, f.x FROM match_stats,
  LATERAL (VALUES ('player_assists', CAST(player_assists AS DOUBLE)), ('player_dbno', CAST(player_dbno AS DOUBLE)),
                  ('player_dist_ride', player_dist_ride), ('player_dist_walk', player_dist_walk),
                  ('player_dmg', CAST(player_dmg AS DOUBLE)), ('player_kills', CAST(player_kills AS DOUBLE)),
                  ('player_survive_time', player_survive_time)) AS f(feature, x)
  WHERE party_size IN (1, 2, 4))
SELECT party_size, feature, count(*) AS n_rows, count_if(x IS NULL) AS n_null,
       count_if(isnan(x)) AS n_nan, count_if(x < 0 AND NOT isnan(x)) AS n_negative
FROM v GROUP BY party_size, feature
