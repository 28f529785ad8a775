-- Rows of the modelled segments labelled solo, duo or squad.
SELECT *, CASE party_size WHEN 1 THEN 'solo' WHEN 2 THEN 'duo' WHEN 4 THEN 'squad' END AS segment
FROM match_stats WHERE party_size IN (1, 2, 4)
