{store}
SELECT DISTINCT node_id FROM sensor ORDER BY node_id
