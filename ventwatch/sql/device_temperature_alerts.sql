{common}
SELECT msg_id, pos, recv_ts, node_id, device_id, value_double AS value_num FROM metrics
WHERE msg_type = 'DDATA' AND metric_name = 'temperature' AND value_kind IN ('int', 'float')
  AND (value_double < -10 OR value_double > 60)
