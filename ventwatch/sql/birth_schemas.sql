{store}
SELECT msg_id, pos, recv_ts, node_id, metric_name, table_name, column_type
FROM decls WHERE source = 'birth'
