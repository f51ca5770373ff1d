{common}
SELECT msg_id, msg_type, node_id, parse_ok, payload_ts, seq, n_metrics FROM decoded
