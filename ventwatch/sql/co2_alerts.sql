{common}
SELECT msg_id, pos, recv_ts, node_id, metric_name, value_double AS value_num FROM metrics
WHERE msg_type = 'NDATA' AND contains(metric_name, 'CO2') AND value_kind IN ('int', 'float')
  AND value_double > 5000
