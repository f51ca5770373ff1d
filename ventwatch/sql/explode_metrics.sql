{common}
SELECT msg_id, pos, recv_ts, msg_type, group_id, node_id, device_id, payload_ts, metric_name,
       data_type, value_kind, value_text, value_double
FROM metrics
