WITH polls AS (SELECT DISTINCT * FROM register_polls)
SELECT p.unit_id, p.cycle_id, p.op, p.address, p.poll_ts, m.field, p.raw,
       CASE WHEN p.result_code = 0 AND m.field IS NOT NULL
            THEN (CASE WHEN m.is_signed AND p.raw >= 32768 THEN p.raw - 65536 ELSE p.raw END) * m.scale
       END AS value,
       CASE WHEN p.result_code = 0 THEN
           CASE WHEN m.field = 'run_mode' THEN coalesce(
                    ['Stopped', 'Starting up', 'Starting reduced speed', 'Starting full speed',
                     'Starting normal run', 'Normal run', 'Support control heating',
                     'Support control cooling', 'CO2 run', 'Night cooling', 'Full speed stop',
                     'Stopping fan'][CASE WHEN p.raw BETWEEN 0 AND 11 THEN p.raw + 1 END], 'Unknown')
                WHEN m.field IN ('control_mode', 'commanded_mode') THEN coalesce(
                    ['Manual OFF', 'Manual reduced speed', 'Manual normal speed', 'Auto']
                    [CASE WHEN p.raw BETWEEN 0 AND 3 THEN p.raw + 1 END], 'Unknown')
           END
       END AS label,
       CASE WHEN p.result_code <> 0 THEN '0x' || upper(printf('%X', p.result_code)) END AS error_code,
       p.duration_ms
FROM polls p LEFT JOIN register_map m ON p.op = m.op AND p.address = m.address
