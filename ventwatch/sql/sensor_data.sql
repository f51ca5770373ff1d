{store}
SELECT timestamp, day, node_id, device_id, metric_name, metric_value, msg_id, pos FROM sensor
