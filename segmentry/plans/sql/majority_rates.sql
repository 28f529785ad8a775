-- Share of ranked rows in the larger class per segment.
WITH r AS (
  SELECT party_size, count(*) AS n_rows, count_if(team_placement = 1) AS n_winners FROM match_stats
  WHERE party_size IN (1, 2, 4) AND (player_dist_ride <> 0 OR player_dist_walk <> 0)
    AND player_survive_time <= 2400 AND team_placement > 0
  GROUP BY party_size)
SELECT party_size, n_rows, n_winners, greatest(n_winners, n_rows - n_winners) / n_rows AS majority_rate,
       CASE WHEN n_winners > n_rows - n_winners THEN 1 ELSE 0 END AS majority_class
FROM r
