-- Nearest stored movement centre of each active row, with stored scales.
WITH rows AS (
  SELECT *, row_number() OVER () AS rid FROM match_stats
  WHERE party_size IN (1, 2, 4) AND (player_dist_ride <> 0 OR player_dist_walk <> 0) AND player_survive_time <= 2400
    AND player_dist_ride IS NOT NULL AND NOT isnan(player_dist_ride)
    AND player_dist_walk IS NOT NULL AND NOT isnan(player_dist_walk)),
centre AS (
  SELECT c.party_size, c.cluster,
         max(CASE WHEN c.position = 0 THEN c.value END) AS v0, max(CASE WHEN c.position = 1 THEN c.value END) AS v1,
         max(CASE WHEN c.position = 0 THEN s.scale END) AS s0, max(CASE WHEN c.position = 1 THEN s.scale END) AS s1
  FROM model_centres c JOIN model_scales s USING (model, party_size, feature)
  WHERE c.model = 'movement' GROUP BY c.party_size, c.cluster),
d AS (
  SELECT r.rid, c.cluster,
         (r.player_dist_ride / c.s0 - c.v0) * (r.player_dist_ride / c.s0 - c.v0)
         + (r.player_dist_walk / c.s1 - c.v1) * (r.player_dist_walk / c.s1 - c.v1) AS distance
  FROM rows r JOIN centre c USING (party_size)),
best AS (
  SELECT rid, arg_min(cluster, (distance, cluster)) AS cluster, min(distance) AS distance FROM d GROUP BY rid)
SELECT r.* EXCLUDE (rid), CAST(b.cluster AS INTEGER) AS cluster, b.distance
FROM rows r JOIN best b USING (rid)
