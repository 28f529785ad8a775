-- Stored centres in scaled and original units.
SELECT c.model, c.party_size, c.cluster, c.feature, c.position, c.value AS scaled_value, c.value * s.scale AS value
FROM model_centres c LEFT JOIN model_scales s USING (model, party_size, feature)
