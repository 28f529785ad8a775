-- 64-bit totals of the combat columns.
SELECT CAST(sum(player_kills) AS BIGINT) AS sum_kills, CAST(sum(player_dmg) AS BIGINT) AS sum_dmg,
       CAST(sum(player_assists) AS BIGINT) AS sum_assists, CAST(sum(player_dbno) AS BIGINT) AS sum_dbno,
       count(player_kills) AS n_kills
FROM match_stats
