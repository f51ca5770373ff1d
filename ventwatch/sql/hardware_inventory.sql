{common}
SELECT msg_id, pos, recv_ts, node_id, value_text AS hardware FROM metrics
WHERE msg_type = 'NBIRTH' AND contains(metric_name, 'Hardware')
