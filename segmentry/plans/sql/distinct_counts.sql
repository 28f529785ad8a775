-- Exact distinct rows, matches and handles.
SELECT (SELECT count(*) FROM match_stats) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT date, game_size, match_id, match_mode, party_size, player_assists,
               player_dbno, player_dist_ride, player_dist_walk, player_dmg, player_kills, player_name,
               player_survive_time, team_id, team_placement FROM match_stats)) AS n_distinct_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM match_stats)) AS n_distinct_all,
       (SELECT count(DISTINCT match_id) FROM match_stats) AS n_matches,
       (SELECT count(DISTINCT player_name) FROM match_stats) AS n_handles
