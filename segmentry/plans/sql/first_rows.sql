-- The first 1,000 rows in a fixed total order, nulls first in every key.
SELECT CAST(row_number() OVER (ORDER BY loaded_at NULLS FIRST, file_name NULLS FIRST, match_id NULLS FIRST, team_id NULLS FIRST, player_name NULLS FIRST, date NULLS FIRST, game_size NULLS FIRST, match_mode NULLS FIRST, party_size NULLS FIRST, player_assists NULLS FIRST, player_dbno NULLS FIRST, player_dist_ride NULLS FIRST, player_dist_walk NULLS FIRST, player_dmg NULLS FIRST, player_kills NULLS FIRST, player_survive_time NULLS FIRST, team_placement NULLS FIRST) AS INTEGER) AS rank, *
FROM match_stats
ORDER BY rank LIMIT 1000
