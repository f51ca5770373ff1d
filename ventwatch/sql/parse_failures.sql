{common}
SELECT msg_id, recv_ts, msg_type, node_id, topic
FROM decoded WHERE msg_type IN ('NBIRTH', 'NDATA', 'DDATA', 'NCMD') AND NOT parse_ok
