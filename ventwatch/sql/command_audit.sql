{common}
SELECT msg_id, recv_ts, msg_type, node_id, CASE WHEN msg_type = 'NCMD' THEN '' ELSE device_id END AS device_id,
       topic
FROM routed WHERE msg_type IN ('NCMD', 'DCMD')
