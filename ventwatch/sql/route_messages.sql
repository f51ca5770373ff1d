{common}
SELECT msg_id, recv_ts, topic, group_id, msg_type, node_id, device_id FROM routed
