-- One row per group of copies, keeping the earliest landed copy.
SELECT date, game_size, match_id, match_mode, party_size, player_assists, player_dbno, player_dist_ride,
       player_dist_walk, player_dmg, player_kills, player_name, player_survive_time, team_id, team_placement,
       arg_min(file_name, (loaded_at, file_name)) AS file_name, min(loaded_at) AS loaded_at, count(*) AS n_copies
FROM match_stats
GROUP BY ALL
