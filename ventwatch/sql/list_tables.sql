{store}
SELECT table_name, column_type, CASE WHEN column_type = 'STRING' THEN 'status' ELSE 'value' END AS value_column
FROM catalog ORDER BY table_name
