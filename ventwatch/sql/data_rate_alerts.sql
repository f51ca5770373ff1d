{common}
SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, messages FROM (
    SELECT time_bucket(INTERVAL 1 MINUTE, recv_ts) AS window_start, count(*) AS messages
    FROM routed WHERE msg_type IN ('NDATA', 'DDATA') GROUP BY 1)
WHERE messages > 1000
