{store}
SELECT DISTINCT device_id FROM sensor WHERE device_id IS NOT NULL AND device_id <> '' ORDER BY device_id
