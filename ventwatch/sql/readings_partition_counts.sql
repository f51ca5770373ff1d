{store}
SELECT table_name, day, count(*) AS readings, count(DISTINCT node_id) AS nodes, min(timestamp) AS first_ts,
       max(timestamp) AS last_ts
FROM readings GROUP BY table_name, day
