WITH t AS (SELECT * FROM browse_nodes WHERE tree = 'station_category')
SELECT CAST(row_number() OVER (ORDER BY ordinal, node_id, name) AS INTEGER) AS pos, node_id, name,
       EXISTS (SELECT 1 FROM t c WHERE c.parent_id = t.node_id) AS has_children
FROM t WHERE parent_id IS NULL
