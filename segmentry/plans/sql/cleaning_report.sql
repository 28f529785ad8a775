-- Rows surviving each cleaning step per party size.
WITH flags AS (
  SELECT party_size, team_placement,
         coalesce((player_dist_ride <> 0 OR player_dist_walk <> 0) AND player_survive_time <= 2400, false) AS active
  FROM match_stats)
SELECT party_size, count(*) AS n_rows, count_if(active) AS n_active,
       count_if(active AND coalesce(team_placement > 0, false)) AS n_ranked,
       count_if(active AND coalesce(team_placement = 1, false)) AS n_winners
FROM flags GROUP BY party_size
