{common}
SELECT * FROM (
    SELECT msg_id, pos, recv_ts, node_id, metric_name,
           CASE WHEN value_kind = 'int' THEN value_long ELSE trunc(value_double)::BIGINT END AS alarm_code
    FROM metrics
    WHERE msg_type = 'NDATA' AND contains(metric_name, 'Alarms') AND value_kind IN ('int', 'float'))
WHERE alarm_code <> 0
