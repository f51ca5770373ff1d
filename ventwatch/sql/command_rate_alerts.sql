{common}
SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, commands FROM (
    SELECT time_bucket(INTERVAL 1 MINUTE, recv_ts) AS window_start, count(*) AS commands
    FROM routed WHERE msg_type IN ('NCMD', 'DCMD') GROUP BY 1)
WHERE commands > 10
