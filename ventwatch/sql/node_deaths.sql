{common}, life AS (
    SELECT node_id, recv_ts, msg_id, msg_type,
           lag(recv_ts) OVER w AS prev_ts, lag(msg_id) OVER w AS prev_id, lag(msg_type) OVER w AS prev_type
    FROM routed WHERE msg_type IN ('NBIRTH', 'NDEATH') AND node_id <> ''
    WINDOW w AS (PARTITION BY node_id ORDER BY recv_ts, msg_id)
)
SELECT msg_id AS death_msg_id, node_id, recv_ts AS death_ts, prev_id AS birth_msg_id, prev_ts AS birth_ts,
       ((epoch_us(recv_ts) - epoch_us(prev_ts)) // 60000000)::BIGINT AS uptime_minutes,
       (epoch_us(recv_ts) - epoch_us(prev_ts)) // 60000000 < 5 AS unexpected
FROM life WHERE msg_type = 'NDEATH' AND prev_type = 'NBIRTH'
