{store}
SELECT epoch_ms(timestamp) AS time_ms, node_id, device_id, metric_name, metric_value, msg_id, pos
FROM sensor ORDER BY timestamp DESC, msg_id DESC, pos DESC LIMIT 100
