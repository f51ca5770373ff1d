{common}
SELECT msg_id, pos, recv_ts, node_id, metric_name, value_text FROM metrics
WHERE msg_type = 'NBIRTH' AND (contains(metric_name, 'Emergency_stop') OR contains(metric_name, 'Reboot')
                               OR contains(metric_name, 'Rebirth'))
