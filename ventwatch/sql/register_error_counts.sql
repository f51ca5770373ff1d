WITH polls AS (SELECT DISTINCT * FROM register_polls)
SELECT p.unit_id, p.op, p.address, '0x' || upper(printf('%X', p.result_code)) AS error_code,
       max(m.field) AS field, count(*) AS failures, max(p.poll_ts) AS last_failure_ts,
       max(p.duration_ms) AS max_duration_ms
FROM polls p LEFT JOIN register_map m ON p.op = m.op AND p.address = m.address
WHERE p.result_code <> 0
GROUP BY 1, 2, 3, 4
